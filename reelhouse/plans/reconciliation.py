"""Cash received against sales reported.

Which payments the sales report leaves out and why, how reported months changed
afterwards, and which rental a payment without one was meant for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.current import current_rentals, distinct_payments
from reelhouse.plans.upkeep import RENTAL_SETTLEMENT_SQL, rental_settlement
from reelhouse.plans.warehouse import CURRENT_RENTAL_SQL, QUALIFYING_PAYMENT_SQL
from reelhouse.sources.tables import Sources


def _flaws(src: Sources, rentals: DataFrame) -> DataFrame:
    """``rentals`` with ``reason``, what keeps its payments out of the sales facts, or NULL."""
    films = src.film.select("film_id", F.lit(True).alias("has_film"))
    copies = src.inventory.join(films, "film_id", "left").select("inventory_id", F.lit(True).alias("has_copy"), "has_film")
    stores = src.store.select("store_id", F.lit(True).alias("has_store"))
    staff = src.staff.join(stores, "store_id", "left").select("staff_id", F.lit(True).alias("has_staff"), "has_store")
    reason = (F.when(F.col("has_copy").isNull(), "no_copy").when(F.col("has_film").isNull(), "no_film")
              .when(F.col("has_staff").isNull(), "no_staff").when(F.col("has_store").isNull(), "no_store")
              .when(F.col("return_date").isNull(), "open_rental"))
    return rentals.join(copies, "inventory_id", "left").join(staff, "staff_id", "left").select(
        *rentals.columns, reason.alias("reason"))


def unreported_payments(src: Sources) -> DataFrame:
    """Every payment without a row among the sales facts, with the first reason that applies."""
    payments = distinct_payments(src.payment).select("payment_id", "rental_id", "amount", "payment_date")
    rentals = _flaws(src, current_rentals(src.rental)).select("rental_id", F.coalesce("reason", F.lit("")).alias("reason"))
    # Payments that name no rental stay out of the join, where they would all meet in one task.
    named = payments.where(F.col("rental_id").isNotNull()).join(rentals, "rental_id", "left").where(
        F.col("reason").isNull() | (F.col("reason") != ""))
    unnamed = payments.where(F.col("rental_id").isNull()).withColumn("reason", F.lit(None).cast("string"))
    return named.unionByName(unnamed).select(
        "payment_id", F.coalesce("reason", F.lit("no_rental")).alias("reason"), "rental_id", "amount", "payment_date")


def _first_report(captured: Column) -> Column:
    """The first report that knows a row: the start of the month after it was captured."""
    return F.add_months(F.trunc(captured, "month"), 1)


def sales_restatements(src: Sources) -> DataFrame:
    """Each change of a month's sales between one monthly report and the next.

    Every payment adds its amount when a report first knows it and a version of
    its rental that makes it a sale, and takes it away when a newer version
    replaces that one. Summing these steps gives the changes of all reports at
    once, without building any report.
    """
    versions = src.rental.dropDuplicates(["rental_id", "last_update"]).withColumn("since", _first_report(F.col("last_update")))
    by_time = Window.partitionBy("rental_id").orderBy("last_update")
    # A version replaced before the next report was never in one.
    known = versions.withColumn("until", F.lead("since").over(by_time)).where(
        F.col("until").isNull() | (F.col("until") > F.col("since")))
    sales = _flaws(src, known).where(F.col("reason").isNull()).select("rental_id", "return_date", "since", "until")
    payments = distinct_payments(src.payment.where(F.col("rental_id").isNotNull())).select(
        "rental_id", "amount", _first_report(F.col("payment_date")).alias("paid"))
    steps = payments.join(sales, "rental_id").withColumn("since", F.greatest("since", "paid")).where(
        F.col("until").isNull() | (F.col("until") > F.col("since"))).select(
        F.year("return_date").alias("year"), F.month("return_date").alias("month"), F.explode(F.array(
            F.struct(F.col("since").alias("as_of"), F.col("amount").alias("amount")),
            F.struct(F.col("until").alias("as_of"), (-F.col("amount")).cast("decimal(5,2)").alias("amount")))).alias("s"))
    changes = steps.where(F.col("s.as_of").isNotNull()).groupBy("year", "month", F.col("s.as_of").alias("as_of")).agg(
        F.sum("s.amount").alias("change")).where(F.col("change") != 0)
    so_far = Window.partitionBy("year", "month").orderBy("as_of")
    return changes.select("year", "month", "as_of", F.sum("change").over(so_far).cast("decimal(15,2)").alias("revenue"),
                          F.col("change").cast("decimal(16,2)").alias("change"))


def match_stray_payments(src: Sources) -> DataFrame:
    """The unpaid rental that each payment without a known rental was meant for, or NULL.

    Payments are served in order of time, and each takes the latest returned
    rental of its customer with the right amount due that is still free. So
    rentals and payments pair up like brackets: counting rentals up and payments
    down, a payment closes the last event at its own level. Levels are counted
    over slices of the time order, and only what a slice leaves open is carried
    to the next, so a customer with very many rentals is spread over tasks.
    """
    current = current_rentals(src.rental)
    payments = distinct_payments(src.payment)
    named = payments.where(F.col("rental_id").isNotNull())
    stray = payments.where(F.col("rental_id").isNull()).unionByName(
        named.join(current.select("rental_id"), "rental_id", "left_anti").select(*payments.columns)).where("amount > 0")
    unpaid = current.where(F.col("return_date").isNotNull()).select("rental_id", "return_date").join(
        named.select("rental_id"), "rental_id", "left_anti").join(rental_settlement(src), "rental_id").where(
        F.col("customer_id").isNotNull() & F.col("due").isNotNull())
    events = unpaid.select("customer_id", F.col("due").alias("amount"), F.col("return_date").alias("at"),
                           F.lit(0).alias("pays"), F.col("rental_id").alias("id")).unionByName(
        stray.select("customer_id", F.col("amount").cast("decimal(12,2)").alias("amount"), F.col("payment_date").alias("at"),
                     F.lit(1).alias("pays"), F.col("payment_id").alias("id")))
    purse, order = ["customer_id", "amount"], ["at", "pays", "id"]
    # Checkpointed, so that a repeated task can't cut the slices elsewhere.
    sliced = events.repartitionByRange(*purse, *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    step = F.when(F.col("pays") == 1, -1).otherwise(1)
    before = sliced.groupBy(*purse, "slice").agg(F.sum(step).alias("rise")).select(*purse, "slice", F.coalesce(F.sum("rise").over(
        Window.partitionBy(*purse).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    inside = Window.partitionBy(*purse, "slice").orderBy(*order)
    # A rental's level is the count after it, a payment's the count before it.
    levels = sliced.withColumn("rise", F.sum(step).over(inside)).join(before, [*purse, "slice"]).withColumn(
        "level", F.col("base") + F.col("rise") + F.col("pays"))
    same = Window.partitionBy(*purse, "slice", "level").orderBy(*order)
    paired = levels.withColumn("rental", F.lag("id").over(same)).withColumn(
        "last", F.lead("id").over(same).isNull()).checkpoint()
    # At one level rentals and payments take turns: each slice leaves at most its first payment and its last rental.
    is_open = F.when(F.col("pays") == 1, F.col("rental").isNull()).otherwise(F.col("last"))
    across = Window.partitionBy(*purse, "level").orderBy(*order)
    carried = paired.where(is_open).withColumn("rental", F.when(F.lag("pays").over(across) == 0, F.lag("id").over(across)))
    return paired.where(~is_open).unionByName(carried).where("pays = 1").select(
        F.col("id").alias("payment_id"), "customer_id", F.col("amount").cast("decimal(5,2)").alias("amount"),
        F.col("rental").alias("matched_rental_id"))


def assign_rentals(payment: DataFrame, matches: DataFrame) -> DataFrame:
    """``payment`` with the matched rental_id in every copy of a matched payment."""
    found = matches.where(F.col("matched_rental_id").isNotNull()).select("payment_id", "matched_rental_id")
    return payment.join(found, "payment_id", "left").withColumn(
        "rental_id", F.coalesce("matched_rental_id", "rental_id")).select(*payment.columns)


UNREPORTED_PAYMENTS_SQL = f"""
WITH {CURRENT_RENTAL_SQL}, {QUALIFYING_PAYMENT_SQL}
SELECT DISTINCT p.payment_id,
       CASE WHEN r.rental_id IS NULL THEN 'no_rental'
            WHEN r.inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'no_copy'
            WHEN i.film_id NOT IN (SELECT film_id FROM film) THEN 'no_film'
            WHEN s.staff_id IS NULL THEN 'no_staff'
            WHEN s.store_id IS NULL OR s.store_id NOT IN (SELECT store_id FROM store) THEN 'no_store'
            ELSE 'open_rental' END AS reason,
       p.rental_id, p.amount, p.payment_date
FROM payment p LEFT JOIN current_rental r USING (rental_id)
LEFT JOIN inventory i USING (inventory_id) LEFT JOIN staff s ON s.staff_id = r.staff_id
WHERE p.payment_id NOT IN (SELECT payment_id FROM qualifying_payment)
"""

#: Builds the sales facts of every monthly report and compares each report with the one before.
SALES_RESTATEMENTS_SQL = """
WITH report AS (
  SELECT unnest(generate_series(date_trunc('month', least((SELECT min(last_update) FROM rental), (SELECT min(payment_date) FROM payment))),
    greatest((SELECT max(last_update) FROM rental), (SELECT max(payment_date) FROM payment)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t),
version AS (
  SELECT t, r.* FROM report JOIN rental r ON r.last_update < t
  QUALIFY row_number() OVER (PARTITION BY t, rental_id ORDER BY last_update DESC) = 1),
fact AS (
  SELECT v.t, date_trunc('month', v.return_date) AS m, p.amount
  FROM version v JOIN (SELECT DISTINCT * FROM payment) p ON p.rental_id = v.rental_id AND p.payment_date < v.t
  JOIN inventory USING (inventory_id) JOIN film USING (film_id)
  JOIN staff s ON s.staff_id = v.staff_id JOIN store st ON st.store_id = s.store_id
  WHERE v.return_date IS NOT NULL),
total AS (SELECT t, m, sum(amount) AS revenue FROM fact GROUP BY ALL),
grid AS (SELECT t, m, coalesce(revenue, 0) AS revenue FROM report CROSS JOIN (SELECT DISTINCT m FROM total) LEFT JOIN total USING (t, m)),
step AS (SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY m ORDER BY t), 0) AS change FROM grid)
SELECT CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, CAST(t AS DATE) AS as_of, revenue, change FROM step WHERE change <> 0
"""

#: Serves one payment after the other and remembers the rentals taken.
STRAY_PAYMENT_MATCHING_SQL = f"""
WITH RECURSIVE {CURRENT_RENTAL_SQL}, settled AS ({RENTAL_SETTLEMENT_SQL}),
unpaid AS (
  SELECT s.rental_id, s.customer_id, s.due, r.return_date FROM settled s JOIN current_rental r USING (rental_id)
  WHERE s.rental_id NOT IN (SELECT rental_id FROM payment WHERE rental_id IS NOT NULL)),
stray AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, amount ORDER BY payment_date, payment_id) AS n
  FROM (SELECT DISTINCT payment_id, customer_id, amount, payment_date FROM payment
        WHERE amount > 0 AND (rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM rental)))),
served AS (
  SELECT customer_id, amount, CAST(0 AS BIGINT) AS n, CAST(NULL AS BIGINT) AS payment_id, CAST(NULL AS BIGINT) AS rental, CAST([] AS BIGINT[]) AS taken
  FROM stray WHERE n = 1
  UNION ALL
  SELECT customer_id, amount, n, payment_id, rental, CASE WHEN rental IS NULL THEN taken ELSE list_append(taken, rental) END
  FROM (
    SELECT s.customer_id, s.amount, s.n, s.payment_id, d.taken, arg_max(u.rental_id, (u.return_date, u.rental_id)) AS rental
    FROM served d JOIN stray s ON s.customer_id = d.customer_id AND s.amount = d.amount AND s.n = d.n + 1
    LEFT JOIN unpaid u ON u.customer_id = s.customer_id AND u.due = s.amount AND u.return_date <= s.payment_date
     AND NOT list_contains(d.taken, u.rental_id)
    GROUP BY ALL))
SELECT payment_id, customer_id, amount, rental AS matched_rental_id FROM served WHERE n > 0
"""
