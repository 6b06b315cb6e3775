"""Keeping the books and the customer list in order.

What each rental should have brought against what was paid, when a store ran
out of a film, customers registered more than once or long gone, and how the
warehouse refreshes went.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import timing
from reelhouse.functions.text import email_norm
from reelhouse.operators.current import current_rentals, distinct_payments
from reelhouse.plans.analytics import SNAPSHOT_AT, _ts
from reelhouse.sources.tables import Sources


def rental_settlement(src: Sources) -> DataFrame:
    """Rate plus late fee of every returned rental, the sum paid for it, and the difference.

    The balance is positive where too little was paid, and NULL where the rate is unknown.
    """
    rates = src.inventory.select("inventory_id", "film_id").join(src.film.select("film_id", "rental_rate"), "film_id")
    paid = distinct_payments(src.payment.where(F.col("rental_id").isNotNull())).groupBy("rental_id").agg(
        F.sum("amount").alias("paid"))
    returned = current_rentals(src.rental).where(F.col("return_date").isNotNull()).withColumn(
        "days_late", timing.days_late(F.col("rental_date"), F.col("return_date")))
    due = (timing.fee(F.col("days_late"), F.col("rental_rate"), 12) + F.col("rental_rate")).cast("decimal(12,2)")
    settled = returned.join(rates, "inventory_id", "left").join(paid, "rental_id", "left").select(
        "rental_id", "customer_id", "days_late", due.alias("due"),
        F.coalesce("paid", F.lit(0)).cast("decimal(15,2)").alias("paid"))
    return settled.withColumn("balance", (F.col("due") - F.col("paid")).cast("decimal(16,2)"))


def film_stockouts(src: Sources, as_of: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Unbroken periods in which all copies of a film in a store were out on loan at once.

    Loans of a copy are first cut so that none overlaps an earlier one. Every
    loan then adds a copy at its start and takes it off at its end, and a
    running sum per film and store shows when all were out.
    """
    loans = current_rentals(src.rental).select(
        "inventory_id", F.col("rental_date").alias("start"), F.least("return_date", _ts(as_of)).alias("end")).where("start < end")
    earlier = Window.partitionBy("inventory_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = loans.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    copies = src.inventory.groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
    changes = apart.join(src.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id").select(
        "film_id", "store_id", F.explode(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("more")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("more")))).alias("c"))
    # A copy that comes back as another leaves cancels out here, so the period goes on.
    steps = changes.groupBy("film_id", "store_id", F.col("c.at").alias("at")).agg(F.sum("c.more").alias("more")).where("more != 0")
    in_time = Window.partitionBy("film_id", "store_id").orderBy("at")
    out = steps.select("film_id", "store_id", F.col("at").alias("started_at"), F.lead("at").over(in_time).alias("ended_at"),
                       F.sum("more").over(in_time).alias("copies"))
    return out.join(copies, ["film_id", "store_id", "copies"]).select("film_id", "store_id", "started_at", "ended_at", "copies")


def merged_customers(patron: DataFrame) -> DataFrame:
    """customer_id and merged_into, the lowest id with the same e-mail address, of each customer to merge away."""
    mails = patron.select("customer_id", email_norm(F.col("email")).alias("mail")).where(F.col("mail").isNotNull())
    firsts = mails.groupBy("mail").agg(F.min("customer_id").alias("merged_into"), F.count("*").alias("n")).where("n > 1")
    return mails.join(firsts, "mail").where("customer_id != merged_into").select("customer_id", "merged_into")


def move_to_survivors(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each merged customer_id replaced by the one it was merged into."""
    return rows.join(merged, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("merged_into", "customer_id")).select(*rows.columns)


def merge_report(src: Sources, merged: DataFrame) -> DataFrame:
    """Each customer merged away, with the number of rentals and payments that move."""
    rentals = current_rentals(src.rental).groupBy("customer_id").agg(F.count("*").alias("n_rentals"))
    payments = distinct_payments(src.payment).groupBy("customer_id").agg(F.count("*").alias("n_payments"))
    return merged.join(rentals, "customer_id", "left").join(payments, "customer_id", "left").select(
        "customer_id", "merged_into", F.coalesce("n_rentals", F.lit(0)).alias("n_rentals"),
        F.coalesce("n_payments", F.lit(0)).alias("n_payments"))


def customers_to_erase(src: Sources, cutoff: dt.datetime) -> DataFrame:
    """customer_id, address_id and last_rental of customers who joined before ``cutoff`` and have not rented since.

    Customers with a rental still open stay.
    """
    rentals = current_rentals(src.rental).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("rental_date").alias("last_rental"), F.max(F.col("return_date").isNull()).alias("renting"))
    return src.patron.where(F.col("create_date") < _ts(cutoff)).join(rentals, "customer_id", "left").where(
        ~F.coalesce("renting", F.lit(False)) & (F.col("last_rental").isNull() | (F.col("last_rental") < _ts(cutoff)))).select(
        "customer_id", "address_id", "last_rental")


def addresses_to_delete(src: Sources, erased: DataFrame) -> DataFrame:
    """address_id of the erased customers' addresses that no store and no other customer uses."""
    kept = src.patron.join(erased, "customer_id", "left_anti").select("address_id").unionByName(src.store.select("address_id"))
    return src.address.select("address_id").join(erased.where(F.col("address_id").isNotNull()), "address_id", "left_semi").join(
        kept, "address_id", "left_anti")


def without_contacts(patron: DataFrame, erased: DataFrame) -> DataFrame:
    """``patron`` with empty names and neither e-mail nor address for erased customers."""
    gone = F.col("gone").isNotNull()
    marked = patron.join(erased.select("customer_id", F.lit(True).alias("gone")), "customer_id", "left")
    for name in ("first_name", "last_name"):
        marked = marked.withColumn(name, F.when(gone, "").otherwise(F.col(name)))
    for name in ("email", "address_id"):
        marked = marked.withColumn(name, F.when(~gone, F.col(name)))
    return marked.select(*patron.columns)


def erasure_report(erased: DataFrame, deleted: DataFrame) -> DataFrame:
    """Each erased customer, the last rental, and whether the address was deleted."""
    # Customers without an address stay out of the join by address, where they would all meet in one task.
    moved_out = erased.where(F.col("address_id").isNotNull()).join(deleted, "address_id", "left_semi").select(
        "customer_id", F.lit(True).alias("address_deleted"))
    return erased.join(moved_out, "customer_id", "left").select(
        "customer_id", "last_rental", F.coalesce("address_deleted", F.lit(False)).alias("address_deleted"))


def refresh_history(log: DataFrame) -> DataFrame:
    """Rows added per table by each committed refresh, and the violations that stopped each rejected one.

    A refresh that logged neither has one row with n_rows 0. Entries are summed before they meet
    their run, so a run with very many violations doesn't land in one task.
    """
    entries = log.dropDuplicates(["entry_id"])

    def first(event: str):
        return F.min(F.when(F.col("event") == event, F.col("logged_at")))

    runs = entries.where(F.col("event").isin("committed", "rejected")).groupBy("layout", "run_id").agg(
        first("committed").alias("committed"), first("rejected").alias("rejected"))
    ended = runs.select(
        "layout", "run_id", F.when(F.col("committed").isNotNull(), "committed").otherwise("rejected").alias("status"),
        F.coalesce("committed", "rejected").alias("finished_at"))
    violation = F.col("event") == "violation"
    details = entries.where(F.col("event").isin("rows_added", "violation")).groupBy(
        "layout", "run_id", F.when(violation, "rejected").otherwise("committed").alias("status"), "table_name",
        *[F.when(violation, F.col(c)).alias(c) for c in ("check", "column_name", "key_value")]).agg(
        F.sum(F.coalesce("n_rows", F.lit(0))).alias("n_rows"))
    return ended.join(details, ["layout", "run_id", "status"], "left").select(
        "layout", "run_id", "status", "finished_at", "table_name", "check", "column_name", "key_value",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


_CURRENT = "(SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"

RENTAL_SETTLEMENT_SQL = f"""
SELECT r.rental_id, r.customer_id, d.days AS days_late,
       CAST(f.rental_rate * (1 + d.days) AS DECIMAL(12,2)) AS due, coalesce(p.paid, 0) AS paid,
       CAST(f.rental_rate * (1 + d.days) - coalesce(p.paid, 0) AS DECIMAL(16,2)) AS balance
FROM {_CURRENT} r
JOIN LATERAL (SELECT CAST(greatest(0, floor(epoch_us(r.return_date - r.rental_date - INTERVAL 3 DAY) / 86400000000)) AS INT) AS days) d ON true
LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f USING (film_id)
LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT payment_id, rental_id, amount FROM payment) GROUP BY 1) p
  ON p.rental_id = r.rental_id
WHERE r.return_date IS NOT NULL
"""

#: Looks at every moment at which anything changes, and counts the copies out just then.
FILM_STOCKOUTS_SQL = f"""
WITH loan AS (
  SELECT film_id, store_id, inventory_id, rental_date AS a, least(coalesce(return_date, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS b
  FROM {_CURRENT} JOIN inventory USING (inventory_id)),
moment AS (SELECT film_id, store_id, a AS t FROM loan WHERE a < b UNION SELECT film_id, store_id, b FROM loan WHERE a < b),
state AS (
  SELECT m.film_id, m.store_id, m.t, count(DISTINCT l.inventory_id) = any_value(c.n) AS gone, any_value(c.n) AS n
  FROM moment m JOIN (SELECT film_id, store_id, count(*) AS n FROM inventory GROUP BY ALL) c USING (film_id, store_id)
  LEFT JOIN loan l ON l.film_id = m.film_id AND l.store_id = m.store_id AND l.a <= m.t AND m.t < l.b
  GROUP BY ALL),
turn AS (SELECT *, lag(gone) OVER w AS was FROM state WINDOW w AS (PARTITION BY film_id, store_id ORDER BY t))
SELECT film_id, store_id, t AS started_at, until AS ended_at, n AS copies
FROM (SELECT *, lead(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS until FROM turn WHERE gone IS DISTINCT FROM coalesce(was, false))
WHERE gone
"""

CUSTOMER_MERGE_SQL = f"""
WITH mail AS (SELECT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS m FROM patron),
first AS (SELECT m, min(customer_id) AS merged_into FROM mail WHERE m <> '' GROUP BY m)
SELECT customer_id, merged_into,
       (SELECT count(*) FROM {_CURRENT} r WHERE r.customer_id = mail.customer_id) AS n_rentals,
       (SELECT count(DISTINCT payment_id) FROM payment p WHERE p.customer_id = mail.customer_id) AS n_payments
FROM mail JOIN first USING (m) WHERE customer_id <> merged_into
"""

CUSTOMER_ERASURE_SQL = f"""
WITH erased AS (
  SELECT customer_id, address_id, (SELECT max(rental_date) FROM {_CURRENT} r WHERE r.customer_id = p.customer_id) AS last_rental
  FROM patron p WHERE create_date < DATE '2024-01-01' AND NOT EXISTS (
    SELECT 1 FROM {_CURRENT} r
    WHERE r.customer_id = p.customer_id AND (r.return_date IS NULL OR r.rental_date >= TIMESTAMP '2024-01-01'))),
used AS (
  SELECT address_id FROM store UNION ALL
  SELECT address_id FROM patron WHERE customer_id NOT IN (SELECT customer_id FROM erased))
SELECT customer_id, last_rental,
       EXISTS (SELECT 1 FROM address a WHERE a.address_id = e.address_id)
       AND NOT EXISTS (SELECT 1 FROM used u WHERE u.address_id = e.address_id) AS address_deleted
FROM erased e
"""

WAREHOUSE_REFRESH_HISTORY_SQL = """
WITH entry AS (SELECT DISTINCT * FROM warehouse_log),
run AS (
  SELECT layout, run_id, CASE WHEN bool_or(event = 'committed') THEN 'committed' ELSE 'rejected' END AS status,
         coalesce(min(logged_at) FILTER (event = 'committed'), min(logged_at) FILTER (event = 'rejected')) AS finished_at
  FROM entry WHERE event IN ('committed', 'rejected') GROUP BY ALL)
SELECT r.layout, r.run_id, r.status, r.finished_at, e.table_name,
       CASE WHEN r.status = 'rejected' THEN e."check" END AS "check",
       CASE WHEN r.status = 'rejected' THEN e.column_name END AS column_name,
       CASE WHEN r.status = 'rejected' THEN e.key_value END AS key_value, CAST(coalesce(sum(e.n_rows), 0) AS BIGINT) AS n_rows
FROM run r LEFT JOIN entry e ON e.layout = r.layout AND e.run_id = r.run_id
 AND e.event = CASE r.status WHEN 'committed' THEN 'rows_added' ELSE 'violation' END
GROUP BY ALL
"""
