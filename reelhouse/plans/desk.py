"""The rental desk's books: raw extracts plus everything its jobs have committed since.

A ``Desk`` applies logged calls to the operational tables. Every run decides
the calls that no earlier run has applied, stages their outcomes together with
the rows they add or change, and commits all of it as one batch. A run that
stops half-way leaves nothing behind, and a repeated one finds its calls done.
New ids go on from the highest one in the extract and all batches, so a log
may be applied whole or in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.writes import append_rows, update_by_key
from reelhouse.plans import layouts as L
from reelhouse.plans import operations as ops
from reelhouse.plans import warehouse as W
from reelhouse.session import checkpoint_root
from reelhouse.sources import storage
from reelhouse.sources.tables import Sources

SIGN_UP = "insert_customer"
RENT = "register_rental"
RETURN = "register_return"


class Desk:
    """The operational tables in ``src`` with the batches committed under ``root``."""

    def __init__(self, src: Sources, root: str):
        self.src = src
        self.root = root

    def _stored(self) -> dict[str, DataFrame]:
        return storage.read_warehouse(self.src.spark, self.root, L.DESK)

    def tables(self, stored: dict[str, DataFrame] | None = None) -> Sources:
        """The raw tables as they stand now. Changed rentals are there in all their versions."""
        stored = stored or self._stored()
        added = {t: append_rows(self.src[t], stored[t]) for t in ("address", "patron", "rental", "payment")}
        returned = stored["inventory"].groupBy("inventory_id").agg(F.max("last_update").alias("last_update"))
        return self.src.override(
            **added, inventory=update_by_key(self.src.inventory, returned, "inventory_id", ["last_update"]))

    def outcomes(self, *routines: str) -> DataFrame:
        """The outcome of every applied call to these routines."""
        return self._stored()["outcome"].where(F.col("routine").isin(*routines))

    def _commit(self, rows: dict[str, DataFrame]) -> None:
        spark = self.src.spark
        batch = storage.next_batch_id(spark, self.root, L.DESK)
        storage.commit_batch(spark, self.root, batch, storage.stage_batch(spark, self.root, L.DESK, rows, batch))

    def apply(self, *routines: str) -> DataFrame:
        """Apply all logged calls to these routines that aren't applied yet; returns every outcome so far.

        Calls see what earlier ones in the log did: a rental may name a customer
        who signed up before it, a return a rental made before it.
        """
        stored = self._stored()
        # Copies are read from the extract: calls change nothing in them that decides a later call.
        src = self.tables(stored).override(inventory=self.src.inventory)
        pending = src.routine_calls.where(F.col("routine").isin(*routines)).join(
            stored["outcome"].select("call_id"), "call_id", "left_anti")
        if pending.isEmpty():
            return self.outcomes(*routines)
        src = src.override(routine_calls=pending)
        checkpoint_root(src.spark)
        outcomes: list[DataFrame] = []
        rows: dict[str, DataFrame] = {}
        signed_up = made = None
        if SIGN_UP in routines:
            decided, rows["address"], rows["patron"], rows["country"] = ops.onboard_customers(src, stored["country"])
            decided = decided.join(ops.calls_of(pending, SIGN_UP, "called_at"), "call_id").checkpoint()
            signed_up = decided.where(F.col("status") == ops.OK)
            outcomes.append(_as_outcomes(decided, SIGN_UP))
        if RENT in routines:
            decided = ops.register_rentals(src, signed_up).checkpoint()
            made = decided.where(F.col("status") == ops.OK)
            rows["rental"] = ops.new_rental_rows(decided)
            outcomes.append(_as_outcomes(decided, RENT))
        if RETURN in routines:
            decided = ops.return_outcomes(src, made=made).checkpoint()
            rentals = src.rental if made is None else append_rows(src.rental, rows["rental"])
            closed, rows["inventory"] = ops.apply_returns(rentals, src.inventory, decided)
            rows["rental"] = closed if made is None else rows["rental"].unionByName(closed)
            outcomes.append(_as_outcomes(decided.withColumnsRenamed({
                "returned_at": "called_at", "_inventory_id": "inventory_id", "_customer_id": "customer_id",
                "_staff_id": "staff_id"}), RETURN))
        rows["outcome"] = outcomes[0]
        for more in outcomes[1:]:
            rows["outcome"] = rows["outcome"].unionByName(more)
        self._commit(rows)
        return self.outcomes(*routines)

    def charge_late_fees(self) -> DataFrame:
        """Book a payment for each accepted return that owes a fee and has none yet; returns all booked so far."""
        returns = self.apply(RETURN)
        stored = self._stored()
        due = returns.join(stored["payment"].select("rental_id"), "rental_id", "left_anti").withColumnsRenamed({
            "called_at": "returned_at", "inventory_id": "_inventory_id", "customer_id": "_customer_id",
            "staff_id": "_staff_id"})
        payments = ops.late_fee_payments(self.tables(stored), due)
        if not payments.isEmpty():
            self._commit({"payment": payments})
        return self._stored()["payment"]


def _as_outcomes(decided: DataFrame, routine: str) -> DataFrame:
    """Rows of the outcome table; what a routine doesn't have is NULL."""
    rows = decided.withColumn("routine", F.lit(routine))
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in L.CALL_OUTCOME.schema.fields])


def call_log_replay(desk: Desk) -> DataFrame:
    """Apply the whole call log in call_id order; one row per call with the ids it was given and its fee."""
    return desk.apply(SIGN_UP, RENT, RETURN).select(
        "call_id", "routine", "status", F.when(F.col("routine") == SIGN_UP, F.col("customer_id")).alias("customer_id"),
        "rental_id", "fee")


def month_close(desk: Desk) -> DataFrame:
    """Apply the whole log and book its late fees; the sales that this has added per return date.

    Every added sale is a payment for a rental that the log closed: none counted
    while it was open. So only these rentals and their payments are joined.
    """
    desk.apply(SIGN_UP, RENT, RETURN)
    fees = desk.charge_late_fees().select("payment_id", F.lit(True).alias("is_fee"))
    closed = desk.outcomes(RETURN).where(F.col("status") == ops.OK).select("rental_id")
    now = desk.tables()
    added = W.qualifying_payments(now.override(
        inventory=desk.src.inventory, rental=now.rental.join(closed, "rental_id", "left_semi"),
        payment=now.payment.join(closed, "rental_id", "left_semi")))
    fee = F.when(F.col("is_fee"), F.col("amount")).otherwise(F.lit(0).cast("decimal(5,2)"))
    return added.join(fees, "payment_id", "left").groupBy(F.to_date("return_date").alias("date")).agg(
        F.count("*").alias("n_sales"), F.sum("amount").cast("decimal(15,2)").alias("revenue"),
        F.sum(fee).cast("decimal(15,2)").alias("late_fees"))


# Reference SQL (DuckDB dialect): each routine over the log and what the one before it made.

CALL_LOG_REPLAY_SQL = f"""
WITH signup AS ({ops.ONBOARD_CUSTOMERS_SQL}),
known_patron AS (
  SELECT customer_id, -1 AS since FROM patron
  UNION ALL SELECT customer_id, call_id FROM signup WHERE status = 'ok'),
rent AS (
  SELECT DISTINCT c.call_id, c.rental_date, c.inventory_id, coalesce(c.rental_date IS NOT NULL
         AND c.inventory_id IN (SELECT inventory_id FROM inventory) AND p.since < c.call_id
         AND c.staff_id IN (SELECT staff_id FROM staff), false) AS ok
  FROM routine_calls c LEFT JOIN known_patron p ON c.customer_id = p.customer_id WHERE routine = 'register_rental'),
rented AS (
  SELECT *, CASE WHEN ok THEN (SELECT max(rental_id) FROM rental)
                              + row_number() OVER (PARTITION BY ok ORDER BY call_id) END AS rental_id FROM rent),
known_rental AS (
  SELECT rental_id, rental_date, inventory_id, return_date, -1 AS since FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
  UNION ALL SELECT rental_id, rental_date, inventory_id, NULL, call_id FROM rented WHERE ok),
back AS (SELECT DISTINCT call_id, rental_id, called_at FROM routine_calls WHERE routine = 'register_return'),
priced AS (
  SELECT b.call_id, b.rental_id, r.rental_id IS NOT NULL AS found, r.return_date,
         CAST(f.rental_rate * CASE WHEN b.called_at > r.rental_date + INTERVAL 3 DAY
              THEN (epoch_us(b.called_at) - epoch_us(r.rental_date + INTERVAL 3 DAY)) // 86400000000
              ELSE 0 END AS DECIMAL(10,2)) AS fee
  FROM back b LEFT JOIN known_rental r ON b.rental_id = r.rental_id AND r.since < b.call_id
  LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film f ON i.film_id = f.film_id),
closing AS (
  SELECT rental_id, min(call_id) AS ok_call FROM priced
  WHERE found AND return_date IS NULL AND coalesce(fee <= 999.99, true) GROUP BY rental_id),
returned AS (
  SELECT p.*, CASE WHEN NOT found THEN 'not_found'
                   WHEN return_date IS NOT NULL OR call_id > ok_call THEN 'already_returned'
                   WHEN call_id = ok_call THEN 'ok' ELSE 'fee_overflow' END AS status
  FROM priced p LEFT JOIN closing USING (rental_id))
SELECT call_id, 'insert_customer' AS routine, status, customer_id, NULL AS rental_id, NULL AS fee FROM signup
UNION ALL
SELECT call_id, 'register_rental', CASE WHEN ok THEN 'ok' ELSE 'invalid' END, NULL, rental_id, NULL FROM rented
UNION ALL
SELECT call_id, 'register_return', status, NULL, rental_id, CASE WHEN status IN ('ok', 'fee_overflow') THEN fee END
FROM returned
"""

MONTH_CLOSE_SQL = f"""
WITH replay AS ({CALL_LOG_REPLAY_SQL}),
call AS (SELECT DISTINCT call_id, called_at, inventory_id, staff_id FROM routine_calls),
back AS (
  SELECT r.rental_id, r.call_id, r.fee, CAST(c.called_at AS DATE) AS date FROM replay r JOIN call c USING (call_id)
  WHERE r.routine = 'register_return' AND r.status = 'ok'),
held AS (
  SELECT rental_id, inventory_id, staff_id FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
  UNION ALL SELECT r.rental_id, c.inventory_id, c.staff_id FROM replay r JOIN call c USING (call_id)
  WHERE r.routine = 'register_rental' AND r.status = 'ok'),
paid AS (
  SELECT payment_id, rental_id, amount, 0 AS late FROM (SELECT DISTINCT * FROM payment)
  UNION ALL SELECT -call_id, rental_id, fee, fee FROM back WHERE fee > 0)
SELECT b.date, count(*) AS n_sales, CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue,
       CAST(sum(p.late) AS DECIMAL(15,2)) AS late_fees
FROM back b JOIN held h ON b.rental_id = h.rental_id JOIN paid p ON b.rental_id = p.rental_id
JOIN inventory i ON h.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN staff s ON h.staff_id = s.staff_id JOIN store t ON s.store_id = t.store_id
GROUP BY b.date
"""
