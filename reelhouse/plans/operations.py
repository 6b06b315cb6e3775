"""The rental desk's routines as bulk jobs over the call log.

Each routine that the desk calls one row at a time (rent a copy, return it,
sign a customer up, search titles) is applied here to a whole batch of logged
calls at once. Results equal applying the calls one by one in call_id order;
conflicts between calls of one batch are settled with joins and aggregates
keyed by the contested row, never by collecting calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import timing
from reelhouse.functions.text import (
    matches_prepared,
    norm_name,
    prepared_term,
    term_pieces,
    title_matches,
    title_pieces,
)
from reelhouse.operators.current import current_rentals
from reelhouse.operators.writes import assign_keys, get_or_create, update_by_key
from reelhouse.sources.tables import Sources

OK = "ok"
NOT_FOUND = "not_found"
ALREADY_RETURNED = "already_returned"
FEE_OVERFLOW = "fee_overflow"
INVALID = "invalid"
REJECTED = "rejected"

FEE_TYPE = "decimal(10,2)"

# A search term's titles are answered in so many parts, each by a task of its own.
TITLE_PARTS = 16
_ANSWER_TASKS = 128


def calls_of(calls: DataFrame, routine: str, *columns: str) -> DataFrame:
    """Logged calls of one routine (named exactly), one row per call_id, with the given columns.

    Repeated log rows are exact copies, so projecting first and then dropping
    equal rows keeps one row per call and aggregates only the columns needed.
    """
    return calls.where(F.col("routine") == F.lit(routine)).select("call_id", *columns).distinct()


def _copy_rates(src: Sources) -> DataFrame:
    """The rental rate of each copy's film (NULL when the film or rate is missing)."""
    return src.inventory.select("inventory_id", "film_id").join(
        src.film.select("film_id", "rental_rate"), "film_id", "left").drop("film_id")


def _return_calls_with_rentals(src: Sources, grace_days: int, made: DataFrame | None = None) -> DataFrame:
    returns = calls_of(src.routine_calls, "register_return", "rental_id", "called_at")
    # Only rentals that a call names are ranked by version.
    named = src.rental.join(returns.select("rental_id").distinct(), "rental_id", "left_semi")
    rental_columns = ["rental_date", "inventory_id", "customer_id", "return_date", "staff_id"]
    rentals = current_rentals(named).select("rental_id", *rental_columns, F.lit(True).alias("_found"))
    if made is not None:
        rentals = rentals.withColumn("_made_by", F.lit(None).cast("long")).unionByName(made.select(
            "rental_id", "rental_date", "inventory_id", "customer_id", F.lit(None).cast("timestamp_ntz").alias("return_date"),
            "staff_id", F.lit(True).alias("_found"), F.col("call_id").alias("_made_by")))
    joined = returns.join(rentals, "rental_id", "left")
    if made is not None:  # a rental is unknown to the calls before the one that made it
        known = F.col("_made_by").isNull() | (F.col("_made_by") < F.col("call_id"))
        joined = joined.withColumns({c: F.when(known, F.col(c)) for c in [*rental_columns, "_found"]}).drop("_made_by")
    joined = joined.join(_copy_rates(src), "inventory_id", "left")
    late = timing.days_late(F.col("rental_date"), F.col("called_at"), grace_days)
    return joined.select(
        "*",
        timing.whole_days(F.col("rental_date"), F.col("called_at")).alias("rental_days"),
        late.alias("days_late"),
        timing.fee(late, F.col("rental_rate")).alias("fee"),
    )


def late_fees(src: Sources, grace_days: int = timing.GRACE_DAYS) -> DataFrame:
    """Fee each logged return would carry: whole days beyond the grace period x the film's rate.

    Covers every return call naming a known rental, returned or not; fees are not capped.
    """
    rows = _return_calls_with_rentals(src, grace_days).where(F.col("_found"))
    return rows.select("call_id", "rental_id", "rental_days", "days_late", F.col("fee").cast(FEE_TYPE))


def return_outcomes(src: Sources, grace_days: int = timing.GRACE_DAYS, made: DataFrame | None = None) -> DataFrame:
    """Status and fee of every logged return call, as if applied one by one in call_id order.

    ``made`` are accepted rows of register_rentals from the same log; calls
    after them may return them.

    A rental open in the current state is closed by its first call whose fee fits
    the money type; its earlier calls overflowed and its later calls find it
    returned. The first accepted call per rental is an aggregate keyed by
    rental_id, so a rental with many calls is combined map-side.
    """
    rows = _return_calls_with_rentals(src, grace_days, made)
    overflow = F.coalesce(~timing.fits_money(F.col("fee")), F.lit(False))
    acceptable = F.col("_found") & F.col("return_date").isNull() & ~overflow
    first_ok = (
        rows.where(acceptable).groupBy("rental_id").agg(F.min("call_id").alias("_ok_call"))
    )
    decided = rows.join(first_ok, "rental_id", "left")
    status = (
        F.when(F.col("_found").isNull(), F.lit(NOT_FOUND))
        .when(F.col("return_date").isNotNull(), F.lit(ALREADY_RETURNED))
        .when(F.col("call_id") == F.col("_ok_call"), F.lit(OK))
        .when(F.col("call_id") > F.col("_ok_call"), F.lit(ALREADY_RETURNED))
        .otherwise(F.lit(FEE_OVERFLOW))
    )
    shown = F.when(status.isin(OK, FEE_OVERFLOW), F.col("fee"))
    return decided.select(
        "call_id", "rental_id", status.alias("status"), F.col("called_at").alias("returned_at"),
        shown.cast(FEE_TYPE).alias("fee"),
        # Carried for the table updates; not part of the reported outcome.
        F.col("inventory_id").alias("_inventory_id"), F.col("customer_id").alias("_customer_id"),
        F.col("staff_id").alias("_staff_id"),
    )


OUTCOME_COLUMNS = ("call_id", "rental_id", "status", "returned_at", "fee")


def apply_returns(rentals: DataFrame, inventory: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new rows of the rentals and copies that accepted returns change, and no others.

    A rental takes its call time as return_date. Its last_update is the call
    time too, or just after the stored one where that is later, so the new row
    is the newest version wherever it is appended, also when old extracts are
    merged again. A copy's last_update becomes its latest accepted return time.
    """
    ok = outcomes.where(F.col("status") == OK)
    closed = ok.select("rental_id", F.col("returned_at").alias("_returned_at"))
    after_stored = F.col("last_update") + F.expr("INTERVAL '0.000001' SECOND")
    new_rentals = current_rentals(rentals.join(closed, "rental_id")).withColumns({
        "return_date": F.col("_returned_at"),
        "last_update": F.greatest("_returned_at", after_stored),
    }).select(*rentals.columns)
    touched = ok.groupBy(F.col("_inventory_id").alias("inventory_id")).agg(
        F.max("returned_at").alias("last_update"))
    copies = inventory.join(touched.select("inventory_id"), "inventory_id", "left_semi")
    return new_rentals, update_by_key(copies, touched, "inventory_id", ["last_update"])


def late_fee_payments(src: Sources, outcomes: DataFrame) -> DataFrame:
    """One new payment per accepted return with a positive fee, numbered after the stored payments.

    The payment is booked to the staff member logged in for the call when the
    login is a staff username, else to the member who served the rental, else
    to the lowest-numbered member of the copy's store.
    """
    due = outcomes.where((F.col("status") == OK) & (F.col("fee") > 0))
    logins = src.staff.select(norm_name(F.col("username")).alias("_login"), F.col("staff_id").alias("_desk"))
    logins = logins.groupBy("_login").agg(F.min("_desk").alias("_desk"))
    callers = calls_of(src.routine_calls, "register_return", "db_user").select(
        "call_id", norm_name(F.col("db_user")).alias("_login"))
    members = src.staff.select(F.col("staff_id").alias("_staff_id"), F.lit(True).alias("_member")).distinct()
    stores = src.staff.groupBy("store_id").agg(F.min("staff_id").alias("_local"))
    copies = src.inventory.groupBy(F.col("inventory_id").alias("_inventory_id")).agg(F.min("store_id").alias("store_id"))
    top = src.payment.agg(F.max("payment_id")).first()[0] or 0
    rows = (
        due.join(callers, "call_id", "left").join(logins, "_login", "left")
        .join(members, "_staff_id", "left").join(copies, "_inventory_id", "left").join(stores, "store_id", "left")
        .select("call_id", "rental_id", F.col("_customer_id").alias("customer_id"),
                F.coalesce("_desk", F.when(F.col("_member"), F.col("_staff_id")), "_local").alias("staff_id"),
                F.col("fee").cast("decimal(5,2)").alias("amount"),
                F.col("returned_at").alias("payment_date"))
    )
    numbered = assign_keys(rows, "payment_id", ["call_id"], start=top + 1)
    return numbered.select("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date")


def staff_late_fee_collection(src: Sources) -> DataFrame:
    """Late fees booked per staff member and calendar month, from the late-fee payments of accepted returns."""
    fees = late_fee_payments(src, return_outcomes(src))
    return fees.groupBy("staff_id", F.year("payment_date").alias("year"), F.month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_fees"), F.sum("amount").cast("decimal(15,2)").alias("fees"))


def register_rentals(src: Sources, signed_up: DataFrame | None = None) -> DataFrame:
    """Validate every logged rental call and give accepted ones consecutive new rental ids.

    A copy already on loan, or requested twice in the batch, is still rented.
    ``signed_up`` holds customers from the same log (customer_id, call_id);
    calls after theirs may name them.
    """
    calls = calls_of(src.routine_calls, "register_rental", "called_at", "rental_date", "inventory_id",
                     "customer_id", "staff_id")
    copies = src.inventory.select("inventory_id", F.lit(True).alias("_copy")).dropDuplicates(["inventory_id"])
    patrons = src.patron.select("customer_id", F.lit(None).cast("long").alias("_signed_up_by")).dropDuplicates(["customer_id"])
    if signed_up is not None:
        patrons = patrons.unionByName(signed_up.select("customer_id", F.col("call_id").alias("_signed_up_by")))
    patrons = patrons.withColumn("_patron", F.lit(True))
    staff = src.staff.select("staff_id", F.lit(True).alias("_staff")).dropDuplicates(["staff_id"])
    checked = (
        calls.join(copies, "inventory_id", "left").join(patrons, "customer_id", "left")
        .join(staff, "staff_id", "left")
    )
    valid = (
        F.col("rental_date").isNotNull() & F.col("_copy").isNotNull()
        & F.col("_patron").isNotNull() & F.col("_staff").isNotNull()
        & (F.col("_signed_up_by").isNull() | (F.col("_signed_up_by") < F.col("call_id")))
    )
    checked = checked.withColumn("status", F.when(valid, F.lit(OK)).otherwise(F.lit(INVALID)))
    top = src.rental.agg(F.max("rental_id")).first()[0] or 0
    accepted = assign_keys(checked.where(F.col("status") == OK), "rental_id", ["call_id"], start=top + 1)
    rejected = checked.where(F.col("status") != OK).withColumn("rental_id", F.lit(None).cast("bigint"))
    cols = ["call_id", "status", "rental_id", "rental_date", "inventory_id", "customer_id", "staff_id", "called_at"]
    return accepted.select(*cols).unionByName(rejected.select(*cols))


def new_rental_rows(registered: DataFrame) -> DataFrame:
    """Rental rows to append for accepted calls: open, stamped with the call time."""
    return registered.where(F.col("status") == OK).select(
        "rental_id", "rental_date", "inventory_id", "customer_id",
        F.lit(None).cast("timestamp_ntz").alias("return_date"), "staff_id",
        F.col("called_at").alias("last_update"))


def onboard_customers(src: Sources, countries: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Apply sign-up calls: get or create country and city, add an address and an active customer.

    Returns (outcomes, new address rows, new patron rows, new countries). A new
    country named only with a known city is in no address, so pass the countries
    that earlier batches created as ``countries`` (country_id, country). Names match exactly
    and the lowest id wins among equal names. The country is resolved before
    the city, so an unknown city belongs to the (possibly new) country of the
    first call naming it; a known city keeps its country.
    """
    calls = calls_of(src.routine_calls, "insert_customer", "called_at", "store_id", "first_name", "last_name",
                     "email", "address", "address2", "district", "city_name", "country_name", "postal_code", "phone")
    status = F.when(F.col("city_name").isNull() | F.col("country_name").isNull(), F.lit(REJECTED)).otherwise(
        F.lit(OK))
    calls = calls.withColumn("status", status)
    ok = calls.where(F.col("status") == OK)
    addr = src.address
    top_address = addr.agg(F.max("address_id")).first()[0] or 0
    top_customer = src.patron.agg(F.max("customer_id")).first()[0] or 0

    known = addr.select("country_id", "country")
    if countries is not None:
        known = known.unionByName(countries.select("country_id", "country"))
    with_country, new_countries = get_or_create(
        ok, known.withColumnRenamed("country", "country_name"), "country_name", "country_id", "call_id")
    with_city, new_cities = get_or_create(
        with_country, addr.select(F.col("city").alias("city_name"), "city_id"), "city_name", "city_id", "call_id")
    # The country an address is filed under: a known city's own, or that of the first call naming a new city.
    known_home = addr.groupBy(F.col("city_id")).agg(F.min(F.struct("country_id", "country")).alias("_home"))
    new_home = new_cities.join(
        with_country.select(F.col("call_id").alias("first_call_id"), "country_id", "country_name"),
        "first_call_id").select("city_id", F.struct("country_id", F.col("country_name").alias("country")).alias(
            "_new_home"))
    resolved = with_city.join(known_home, "city_id", "left").join(new_home, "city_id", "left").select(
        "*",
        F.coalesce(F.col("_home.country_id"), F.col("_new_home.country_id")).alias("_address_country_id"),
        F.coalesce(F.col("_home.country"), F.col("_new_home.country")).alias("_address_country"),
    )

    numbered = assign_keys(resolved, "address_id", ["call_id"], start=top_address + 1)
    numbered = numbered.withColumn("customer_id", F.col("address_id") - F.lit(top_address) + F.lit(top_customer))
    outcome_cols = ["call_id", "status", "country_id", "city_id", "address_id", "customer_id"]
    rejected = calls.where(F.col("status") != OK).select(
        "call_id", "status", *[F.lit(None).cast("bigint").alias(c) for c in outcome_cols[2:]])
    outcomes = numbered.select(*outcome_cols).unionByName(rejected)
    addresses = numbered.select(
        "address_id", "address", "address2", "district", "city_id", F.col("city_name").alias("city"),
        F.col("_address_country_id").alias("country_id"), F.col("_address_country").alias("country"),
        "postal_code", "phone", F.col("called_at").alias("last_update"))
    patrons = numbered.select(
        "customer_id", "store_id", "first_name", "last_name", "email", "address_id",
        F.lit(1).alias("active"), F.to_date("called_at").alias("create_date"),
        F.col("called_at").alias("last_update"))
    return outcomes, addresses, patrons, new_countries.select("country_id", F.col("country_name").alias("country"))


def search_films(film: DataFrame, term: str | Column | None) -> DataFrame:
    """Films whose title contains the term, ignoring case, with '%' and '_' as wildcards."""
    t = term if isinstance(term, Column) else F.lit(term).cast("string")
    return film.where(title_matches(F.col("title"), t)).select("film_id", "title", "description", "release_year")


def search_calls_results(src: Sources) -> DataFrame:
    """Every logged title search paired with every film its term matches.

    Distinct terms are prepared once (pattern, wildcard flag, plain text) and
    matched against the lower-cased titles; the matches are joined back to the
    calls by term. A term meets only titles that hold a short piece of its plain
    text, the one that the fewest titles hold; terms without any meet every title.
    A common term can have many calls and many titles, whose product is never
    held: its titles are dealt into parts, and each title in turn meets the calls.
    """
    calls = src.routine_calls.where(F.col("routine") == F.lit("search_movie")).select(
        "call_id", "search_term").where(F.col("search_term").isNotNull()).distinct()
    parts = prepared_term(F.col("search_term"))
    terms = calls.select("search_term").distinct().select(
        "search_term", *[c.alias(f"_{name}") for name, c in parts.items()])
    films = src.film.select("film_id", F.lower("title").alias("_title")).withColumn(
        "_piece", F.explode(title_pieces(F.col("_title"))))
    held = films.groupBy("_piece").agg(F.count("*").alias("_n"))
    rarest = terms.select("search_term", F.explode(term_pieces(F.col("search_term"))).alias("_piece")).join(
        held, "_piece", "left").groupBy("search_term").agg(
        F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_piece")).alias("_rarest"))
    terms = terms.join(rarest, "search_term").withColumn("_piece", F.col("_rarest._piece"))
    hit = matches_prepared(F.col("_title"), F.col("_usable"), F.col("_wild"), F.col("_pattern"), F.col("_literal"))
    matches = terms.join(films, "_piece").where(hit).select(
        "search_term", F.pmod(F.xxhash64("film_id"), F.lit(TITLE_PARTS)).alias("_part"), "film_id")
    calls = calls.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(TITLE_PARTS - 1).cast("long"))))
    # The shuffle between the joins keeps one term's row from yielding all of its titles times all of its calls at
    # once. Its tasks are many, as the answers outgrow the rows read.
    matches = matches.repartition(_ANSWER_TASKS, "search_term", "_part")
    return matches.join(calls, ["search_term", "_part"]).select("call_id", "film_id")


def find_customers(patron: DataFrame, first_name: str | None) -> DataFrame:
    """Full rows of patrons with exactly this first name."""
    return patron.where(F.col("first_name") == F.lit(first_name).cast("string"))


def find_rental(rental: DataFrame, rental_id: int | None) -> DataFrame:
    """The current row of one rental; the filter reaches the scan before versions are ranked."""
    return current_rentals(rental.where(F.col("rental_id") == F.lit(rental_id).cast("bigint")))


# Reference SQL (DuckDB dialect) over the raw tables, for tests of the bulk jobs.

_DAY_US = "86400000000"
_DAYS_LATE = (f"CASE WHEN called_at > rental_date + INTERVAL 3 DAY THEN "
              f"CAST((epoch_us(called_at) - epoch_us(rental_date + INTERVAL 3 DAY)) // {_DAY_US} AS INT) "
              f"ELSE 0 END")

RETURN_CALLS_SQL = f"""
{{current}},
return_call AS (SELECT DISTINCT call_id, rental_id, called_at FROM routine_calls WHERE routine = 'register_return'),
priced AS (
  SELECT c.call_id, c.rental_id, c.called_at, r.rental_id IS NOT NULL AS found, r.return_date, r.rental_date,
         r.customer_id, f.rental_rate
  FROM return_call c LEFT JOIN current_rental r ON c.rental_id = r.rental_id
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film f ON i.film_id = f.film_id),
feed AS (
  SELECT *, CAST(days_late * rental_rate AS DECIMAL(10,2)) AS fee
  FROM (SELECT *, {_DAYS_LATE} AS days_late,
               CAST(trunc((epoch_us(called_at) - epoch_us(rental_date)) / {_DAY_US}.0) AS INT) AS rental_days
        FROM priced))"""

LATE_FEES_SQL = f"""
WITH {RETURN_CALLS_SQL.format(current='current_rental AS (' + '''
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS version_rank
    FROM rental) WHERE version_rank = 1)''')}
SELECT call_id, rental_id, rental_days, days_late, fee FROM feed WHERE found
"""

_OUTCOMES_SQL = LATE_FEES_SQL.split("SELECT call_id, rental_id, rental_days")[0] + """,
first_ok AS (
  SELECT rental_id, min(call_id) AS ok_call FROM feed
  WHERE found AND return_date IS NULL AND coalesce(fee <= 999.99, true) GROUP BY rental_id),
outcome AS (
  SELECT f.*, CASE WHEN NOT found THEN 'not_found'
                   WHEN return_date IS NOT NULL THEN 'already_returned'
                   WHEN call_id = ok_call THEN 'ok'
                   WHEN call_id > ok_call THEN 'already_returned'
                   ELSE 'fee_overflow' END AS status
  FROM feed f LEFT JOIN first_ok o ON f.rental_id = o.rental_id)
"""

REGISTER_RETURNS_SQL = _OUTCOMES_SQL + """
SELECT call_id, rental_id, status, called_at AS returned_at,
       CASE WHEN status IN ('ok', 'fee_overflow') THEN fee END AS fee
FROM outcome
"""

LATE_FEE_PAYMENTS_SQL = _OUTCOMES_SQL + """,
login AS (SELECT lower(trim(username)) AS login, min(staff_id) AS desk FROM staff GROUP BY 1),
caller AS (SELECT DISTINCT call_id, lower(trim(db_user)) AS login FROM routine_calls WHERE routine = 'register_return'),
due AS (
  SELECT o.call_id, o.rental_id, o.customer_id, coalesce(l.desk, m.staff_id, s.first_id) AS staff_id, o.fee, o.called_at
  FROM outcome o JOIN current_rental r ON o.rental_id = r.rental_id
  LEFT JOIN caller c ON o.call_id = c.call_id LEFT JOIN login l ON c.login = l.login
  LEFT JOIN (SELECT DISTINCT staff_id FROM staff) m ON r.staff_id = m.staff_id
  LEFT JOIN (SELECT inventory_id, min(store_id) AS store_id FROM inventory GROUP BY 1) i ON r.inventory_id = i.inventory_id
  LEFT JOIN (SELECT store_id, min(staff_id) AS first_id FROM staff GROUP BY 1) s ON i.store_id = s.store_id
  WHERE o.status = 'ok' AND o.fee > 0)
SELECT (SELECT max(payment_id) FROM payment) + row_number() OVER (ORDER BY call_id) AS payment_id,
       customer_id, staff_id, rental_id, CAST(fee AS DECIMAL(5,2)) AS amount, called_at AS payment_date
FROM due
"""

REGISTER_RENTALS_SQL = """
WITH c AS (SELECT DISTINCT call_id, rental_date, inventory_id, customer_id, staff_id
           FROM routine_calls WHERE routine = 'register_rental'),
v AS (SELECT c.*, coalesce(rental_date IS NOT NULL
                   AND inventory_id IN (SELECT inventory_id FROM inventory)
                   AND customer_id IN (SELECT customer_id FROM patron)
                   AND staff_id IN (SELECT staff_id FROM staff), false) AS ok FROM c)
SELECT call_id, CASE WHEN ok THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN ok THEN (SELECT max(rental_id) FROM rental) + row_number() OVER (PARTITION BY ok ORDER BY call_id)
       END AS rental_id, rental_date, inventory_id, customer_id, staff_id
FROM v
"""

ONBOARD_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT call_id, city_name, country_name FROM routine_calls WHERE routine = 'insert_customer'),
ok AS (SELECT * FROM c WHERE city_name IS NOT NULL AND country_name IS NOT NULL),
known_country AS (SELECT country AS name, min(country_id) AS id FROM address GROUP BY country),
known_city AS (SELECT city AS name, min(city_id) AS id FROM address GROUP BY city),
new_country AS (
  SELECT country_name AS name,
         (SELECT max(country_id) FROM address) + row_number() OVER (ORDER BY min(call_id)) AS id
  FROM ok WHERE country_name NOT IN (SELECT name FROM known_country) GROUP BY country_name),
new_city AS (
  SELECT city_name AS name, (SELECT max(city_id) FROM address) + row_number() OVER (ORDER BY min(call_id)) AS id
  FROM ok WHERE city_name NOT IN (SELECT name FROM known_city) GROUP BY city_name),
any_country AS (SELECT * FROM known_country UNION ALL SELECT * FROM new_country),
any_city AS (SELECT * FROM known_city UNION ALL SELECT * FROM new_city),
n AS (SELECT ok.call_id, k.id AS country_id, t.id AS city_id, row_number() OVER (ORDER BY ok.call_id) AS k
      FROM ok JOIN any_country k ON ok.country_name = k.name JOIN any_city t ON ok.city_name = t.name)
SELECT call_id, 'ok' AS status, country_id, city_id, (SELECT max(address_id) FROM address) + k AS address_id,
       (SELECT max(customer_id) FROM patron) + k AS customer_id FROM n
UNION ALL
SELECT call_id, 'rejected', NULL, NULL, NULL, NULL FROM c WHERE city_name IS NULL OR country_name IS NULL
"""

SEARCH_FILMS_SQL = """
SELECT film_id, title, description, release_year FROM film WHERE lower(title) LIKE '%ring%'
"""

SEARCH_CALLS_RESULTS_SQL = r"""
WITH s AS (SELECT DISTINCT call_id, search_term FROM routine_calls WHERE routine = 'search_movie')
SELECT s.call_id, f.film_id FROM s JOIN film f
  ON lower(f.title) LIKE lower('%' || s.search_term || '%') ESCAPE '\'
"""

FIND_CUSTOMERS_SQL = """
SELECT * FROM patron WHERE first_name = (SELECT first_name FROM patron ORDER BY customer_id LIMIT 1)
"""

FIND_RENTAL_SQL = """
SELECT * EXCLUDE (version_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS version_rank
  FROM rental WHERE rental_id = (SELECT max(rental_id) FROM rental)) WHERE version_rank = 1
"""

STAFF_LATE_FEE_COLLECTION_SQL = f"""
SELECT staff_id, CAST(year(payment_date) AS INT) AS year, CAST(month(payment_date) AS INT) AS month,
       count(*) AS n_fees, CAST(sum(amount) AS DECIMAL(15,2)) AS fees
FROM ({LATE_FEE_PAYMENTS_SQL}) GROUP BY 1, 2, 3
"""
