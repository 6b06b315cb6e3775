"""Loaders of the two warehouse layouts.

Each loader takes the raw sources and, optionally, the rows already in the
warehouse, and returns only the rows a refresh should insert. They are lazy
plans; ``reelhouse.plans.refresh`` validates and writes them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.current import current_rentals
from reelhouse.operators.writes import assign_keys, conform, insert_if_absent
from reelhouse.plans import layouts as L
from reelhouse.sources.tables import Sources

Warehouse = Mapping[str, DataFrame]


def _stored(wh: Warehouse | None, table: str) -> DataFrame | None:
    return None if wh is None else wh.get(table)


def snowflake_category(src: Sources, wh: Warehouse | None = None) -> DataFrame:
    """One row per category id, named by the name most of its film rows carry (ties: lowest name)."""
    votes = (
        src.film_category.select("film_id", "category_id", "category_name").distinct()
        .groupBy("category_id", "category_name").agg(F.count(F.lit(1)).alias("n"))
    )
    best = votes.groupBy("category_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("category_name").alias("name"))).alias("pick"))
    rows = best.select("category_id", F.col("pick.name").alias("name"))
    return conform(insert_if_absent(rows, _stored(wh, "dim_category"), ["category_id"]), L.DIM_CATEGORY.schema)


def warehouse_store(src: Sources, wh: Warehouse | None = None) -> DataFrame:
    """Each store with the city and country of its address, as stored."""
    rows = src.store.select("store_id", "address_id").join(
        src.address.select("address_id", "city", "country"), "address_id")
    return conform(insert_if_absent(rows, _stored(wh, "dim_store"), ["store_id"]), L.DIM_STORE.schema)


def time_rows(returned: DataFrame) -> DataFrame:
    """Time dimension rows from returned rentals: key = rental id, dated by the return."""
    d = F.to_date("return_date")
    return returned.select(
        F.col("rental_id").alias("time_id"), d.alias("date"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"))


def _returned(rental: DataFrame) -> DataFrame:
    return current_rentals(rental).where(F.col("return_date").isNotNull())


def returned_rentals(src: Sources) -> DataFrame:
    return _returned(src.rental)


def warehouse_time(src: Sources, wh: Warehouse | None = None) -> DataFrame:
    """One row per returned current rental not loaded yet; loaded ones drop out before versions are ranked."""
    stored = _stored(wh, "dim_time")
    loaded = None if stored is None else stored.select(F.col("time_id").alias("rental_id"))
    return conform(time_rows(_returned(insert_if_absent(src.rental, loaded, ["rental_id"]))), L.DIM_TIME.schema)


def _film_ids(src: Sources) -> DataFrame:
    return src.film.select("film_id")


def snowflake_film(src: Sources, wh: Warehouse | None = None) -> DataFrame:
    """Each film with each of its category ids; a film in two categories gives two rows."""
    pairs = src.film_category.select("film_id", "category_id").distinct()
    rows = src.film.select("film_id", "title").join(pairs, "film_id")
    return conform(insert_if_absent(rows, _stored(wh, "dim_film"), ["film_id"]), L.DIM_FILM_SNOWFLAKE.schema)


def star_film(src: Sources, wh: Warehouse | None = None, as_written: bool = False) -> DataFrame:
    """Each categorised film with the name of its lowest category id.

    as_written=True reproduces the original loader, which put the title in the
    category column and the category in the title column.
    """
    first = src.film_category.groupBy("film_id").agg(
        F.min(F.struct("category_id", "category_name")).alias("c"))
    rows = src.film.select("film_id", "title").join(first, "film_id").select(
        "film_id", F.col("c.category_name").alias("category_name"), "title")
    if as_written:
        rows = rows.select("film_id", F.col("title").alias("category_name"), F.col("category_name").alias("title"))
    return conform(insert_if_absent(rows, _stored(wh, "dim_film"), ["film_id"]), L.DIM_FILM_STAR.schema)


def actor_bridge(src: Sources, wh: Warehouse | None = None, layout: str = L.SNOWFLAKE) -> DataFrame:
    """Each credit of a known film, numbered consecutively in (film_id, actor_id) order.

    Against a stored bridge, stored credits are skipped and numbering continues
    after the largest stored bridge_id.
    """
    credits = (
        src.film_actor.select("actor_id", "film_id", "first_name", "last_name")
        .dropDuplicates(["actor_id", "film_id"])
        .join(_film_ids(src), "film_id", "left_semi")
    )
    stored = _stored(wh, "bridge_actor")
    fresh = insert_if_absent(credits, stored, ["actor_id", "film_id"])
    start = 1
    if stored is not None:
        top = stored.agg(F.max("bridge_id")).first()[0]
        start = (top or 0) + 1
    numbered = assign_keys(fresh, "bridge_id", ["film_id", "actor_id"], start=start)
    bridge_spec = L.BRIDGE_SNOWFLAKE if layout == L.SNOWFLAKE else L.BRIDGE_STAR
    return conform(numbered, bridge_spec.schema)


def qualifying_payments(src: Sources, loaded: DataFrame | None = None) -> DataFrame:
    """Payments of returned current rentals whose copy, film, staff member and store all exist.

    Carries the film of the copy, the store of the serving staff member and the
    rental's return_date, one row per payment_id. A rental qualifies with all of
    its payments or none; is_first marks its lowest-numbered one. ``loaded`` has
    one column of keys already in the warehouse: their payments drop out first,
    and only rentals that the others name are ranked and joined.
    """
    payments = src.payment.select("payment_id", "rental_id", "amount").where(F.col("rental_id").isNotNull())
    rental = src.rental
    if loaded is not None:
        payments = insert_if_absent(payments, loaded, loaded.columns)
        rental = rental.join(payments.select("rental_id").distinct(), "rental_id", "left_semi")
    rentals = _returned(rental).select("rental_id", "inventory_id", "staff_id", "return_date")
    copies = src.inventory.select("inventory_id", "film_id").join(_film_ids(src), "film_id", "left_semi")
    staff_store = src.staff.select("staff_id", "store_id").join(src.store.select("store_id"), "store_id",
                                                                 "left_semi")
    # One sort by rental and payment drops the copies, finds the first and serves the join, so that no task
    # holds a hash table of its payments.
    in_order = Window.partitionBy("rental_id").orderBy(F.col("payment_id").asc_nulls_last())
    payments = payments.select(
        "*", (F.row_number().over(in_order) == 1).alias("is_first"),
        F.lag("payment_id").over(in_order).alias("_before"),
    ).where(F.col("is_first") | ~F.col("payment_id").eqNullSafe(F.col("_before")))
    joined = payments.join(rentals, "rental_id").join(copies, "inventory_id").join(staff_store, "staff_id")
    return joined.select("rental_id", "film_id", "store_id", F.col("rental_id").alias("time_id"), "amount",
                         "payment_id", "return_date", "is_first")


def snowflake_fact(src: Sources, wh: Warehouse | None = None) -> DataFrame:
    """One fact row per qualifying payment; stored payment_ids are skipped."""
    return conform(qualifying_payments(src, _loaded_facts(wh, "payment_id")), L.FACT_SNOWFLAKE.schema)


def _loaded_facts(wh: Warehouse | None, key: str) -> DataFrame | None:
    stored = _stored(wh, "fact_rental")
    return None if stored is None else stored.select(key)


def star_fact_rows(src: Sources, loaded: DataFrame | None = None) -> DataFrame:
    """One row per returned rental with its lowest-numbered qualifying payment (keeps return_date)."""
    return qualifying_payments(src, loaded).where("is_first").drop("is_first")


def star_fact(src: Sources, wh: Warehouse | None = None) -> DataFrame:
    """One fact row per returned rental; stored rentals never gain another payment."""
    return conform(star_fact_rows(src, _loaded_facts(wh, "rental_id")), L.FACT_STAR.schema)


def dated_snowflake_fact(src: Sources) -> DataFrame:
    """Snowflake fact rows from an empty warehouse with the calendar date of their return."""
    return qualifying_payments(src).withColumn("date", F.to_date("return_date")).drop("return_date")


def dated_star_fact(src: Sources) -> DataFrame:
    """Star fact rows from an empty warehouse with the calendar date of their return."""
    return star_fact_rows(src).withColumn("date", F.to_date("return_date")).drop("return_date")


def build_layout(src: Sources, layout: str, wh: Warehouse | None = None,
                 bridge: DataFrame | None = None) -> dict[str, DataFrame]:
    """New rows of every table of one layout, in load order.

    A bridge already numbered for the same stored rows can be passed in to be reused.
    """
    if bridge is None:
        bridge = actor_bridge(src, wh, layout)
    if layout == L.SNOWFLAKE:
        return {
            "dim_category": snowflake_category(src, wh),
            "dim_store": warehouse_store(src, wh),
            "dim_time": warehouse_time(src, wh),
            "dim_film": snowflake_film(src, wh),
            "bridge_actor": conform(bridge, L.BRIDGE_SNOWFLAKE.schema),
            "fact_rental": snowflake_fact(src, wh),
        }
    return {
        "dim_store": warehouse_store(src, wh),
        "dim_time": warehouse_time(src, wh),
        "dim_film": star_film(src, wh),
        "fact_rental": star_fact(src, wh),
        "bridge_actor": conform(bridge, L.BRIDGE_STAR.schema),
    }


# Reference SQL (DuckDB dialect) over the raw tables, stating what each loader returns
# from an empty warehouse. Tests compare the loaders with it.

CURRENT_RENTAL_SQL = """
current_rental AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS version_rank
    FROM rental) WHERE version_rank = 1)"""

QUALIFYING_PAYMENT_SQL = """
qualifying_payment AS (
  SELECT DISTINCT p.payment_id, p.rental_id, p.amount, i.film_id, s.store_id, r.return_date
  FROM payment p
  JOIN current_rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film f ON i.film_id = f.film_id
  JOIN staff s ON r.staff_id = s.staff_id
  JOIN store st ON s.store_id = st.store_id
  WHERE r.return_date IS NOT NULL)"""

STAR_PAYMENT_SQL = """
star_payment AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY payment_id) AS pick
    FROM qualifying_payment) WHERE pick = 1)"""

SNOWFLAKE_CATEGORY_SQL = """
WITH votes AS (
  SELECT category_id, category_name, count(*) AS n
  FROM (SELECT DISTINCT film_id, category_id, category_name FROM film_category)
  GROUP BY ALL)
SELECT category_id, arg_min(category_name, (-n, category_name)) AS name FROM votes GROUP BY category_id
"""

WAREHOUSE_STORE_SQL = """
SELECT s.store_id, a.city, a.country FROM store s JOIN address a ON s.address_id = a.address_id
"""

WAREHOUSE_TIME_SQL = f"""
WITH {CURRENT_RENTAL_SQL}
SELECT rental_id AS time_id, CAST(return_date AS DATE) AS date,
       CAST(day(return_date) AS INT) AS day, CAST(month(return_date) AS INT) AS month,
       CAST(year(return_date) AS INT) AS year
FROM current_rental WHERE return_date IS NOT NULL
"""

SNOWFLAKE_FILM_SQL = """
SELECT DISTINCT f.film_id, c.category_id, f.title
FROM film f JOIN film_category c ON f.film_id = c.film_id
"""

STAR_FILM_SQL = """
SELECT f.film_id, arg_min(c.category_name, c.category_id) AS category_name, any_value(f.title) AS title
FROM film f JOIN film_category c ON f.film_id = c.film_id GROUP BY f.film_id
"""

ACTOR_BRIDGE_SQL = """
WITH credit AS (
  SELECT actor_id, film_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name
  FROM film_actor WHERE film_id IN (SELECT film_id FROM film) GROUP BY actor_id, film_id)
SELECT row_number() OVER (ORDER BY film_id, actor_id) AS bridge_id, actor_id, film_id, first_name, last_name
FROM credit
"""

SNOWFLAKE_FACT_SQL = f"""
WITH {CURRENT_RENTAL_SQL}, {QUALIFYING_PAYMENT_SQL}
SELECT rental_id, film_id, store_id, rental_id AS time_id, amount, payment_id FROM qualifying_payment
"""

STAR_FACT_SQL = f"""
WITH {CURRENT_RENTAL_SQL}, {QUALIFYING_PAYMENT_SQL}, {STAR_PAYMENT_SQL}
SELECT rental_id, film_id, store_id, rental_id AS time_id, amount, payment_id FROM star_payment
"""
