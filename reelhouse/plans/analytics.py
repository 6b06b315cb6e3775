"""Business analytics over the rental history: activity, customers, copies and revenue.

Every job starts from the current state of each rental (latest captured
version) and distinct payments, and is a composition of joins, aggregates
and windows. Hot keys (the walk-in house account, a busy store, a popular
copy) are handled by aggregating before any shuffle, by partial top-k limits,
or by splitting the key on time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import timing
from reelhouse.functions.text import digits_only, email_norm, tidy_words
from reelhouse.operators.cooccurrence import pair_counts
from reelhouse.operators.current import current_rentals, distinct_payments
from reelhouse.plans import warehouse as W
from reelhouse.sources.tables import Sources

SNAPSHOT_AT = dt.datetime(2025, 1, 1)
PERIOD_START = dt.datetime(2021, 1, 1)
PERIOD_END = dt.datetime(2025, 1, 1)
MONEY_SUM = "decimal(15,2)"


def _ts(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _rented_copies(src: Sources) -> DataFrame:
    """Current rentals whose copy is in inventory, with the copy's film and store."""
    return current_rentals(src.rental).join(
        src.inventory.select("inventory_id", "film_id", F.col("store_id").alias("copy_store_id")), "inventory_id")


# Activity ----------------------------------------------------------------------------------

def film_availability(src: Sources, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Copies per film and store, and how many are on loan at a given time."""
    t = _ts(at)
    out_now = current_rentals(src.rental).where(
        (F.col("rental_date") <= t) & (F.col("return_date").isNull() | (F.col("return_date") > t))
    ).select("inventory_id").distinct().withColumn("_out", F.lit(1))
    copies = src.inventory.select("inventory_id", "film_id", "store_id").join(out_now, "inventory_id", "left")
    agg = copies.groupBy("film_id", "store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count("_out").alias("on_loan"))
    return agg.select("film_id", "store_id", "copies", "on_loan", (F.col("copies") - F.col("on_loan")).alias("available"))


def staff_monthly_activity(src: Sources) -> DataFrame:
    """Rentals served and distinct customers per staff member and month."""
    r = current_rentals(src.rental).where(F.col("staff_id").isNotNull())
    return r.groupBy("staff_id", F.year("rental_date").alias("year"), F.month("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rentals"), F.countDistinct("customer_id").alias("n_customers"))


def late_return_rate_by_store(src: Sources) -> DataFrame:
    """Share of returns at least one whole day beyond the three-day grace, per copy's store and year."""
    r = _rented_copies(src).where(
        F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
    late = F.col("return_date") >= F.col("rental_date") + F.make_dt_interval(F.lit(timing.GRACE_DAYS + 1))
    agg = r.groupBy(F.col("copy_store_id").alias("store_id"), F.year("return_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_returned"), F.count(F.when(late, 1)).alias("n_late"))
    return agg.withColumn("late_rate", F.col("n_late") / F.col("n_returned"))


def unpaid_returned_rentals(src: Sources) -> DataFrame:
    """Returned rentals without any payment row."""
    paid = src.payment.select("rental_id").where(F.col("rental_id").isNotNull())
    r = W.returned_rentals(src).join(paid, "rental_id", "left_anti")
    return r.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")


def monthly_active_customers(src: Sources) -> DataFrame:
    """Distinct renting customers per copy's store and month."""
    r = _rented_copies(src).where(F.col("customer_id").isNotNull())
    return r.groupBy(F.col("copy_store_id").alias("store_id"), F.year("rental_date").alias("year"),
                     F.month("rental_date").alias("month")).agg(F.countDistinct("customer_id").alias("n_customers"))


def top_films_by_store(src: Sources, k: int = 10) -> DataFrame:
    """Each store's k most rented films by rentals of its own copies (ties: lower film_id first)."""
    counts = _rented_copies(src).groupBy(F.col("copy_store_id").alias("store_id"), "film_id").agg(
        F.count(F.lit(1)).alias("n_rentals"))
    order = Window.partitionBy("store_id").orderBy(F.col("n_rentals").desc(), F.col("film_id"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "store_id", "rank", "film_id", "n_rentals")


def copy_overlapping_rentals(src: Sources, bucket_days: int = 2) -> DataFrame:
    """Pairs of rentals of one copy whose loans overlap (double booking).

    Loans are cut into time buckets of bucket_days; a loan is listed in every
    bucket it covers (open loans up to the copy's last rental start) and each
    rental is matched only in the bucket where it starts. The join key is
    (copy, bucket), so a busy copy spreads over many tasks and candidates are
    limited to loans that are out at the same time.
    """
    r = current_rentals(src.rental).select("rental_id", "inventory_id", "rental_date", "return_date")
    r = r.where(F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date")))
    def bucket(c):
        return F.floor(F.unix_date(F.to_date(c)) / F.lit(bucket_days)).cast("bigint")

    r = r.withColumn("_b0", bucket(F.col("rental_date")))
    last_start = r.groupBy("inventory_id").agg(F.max("_b0").alias("_blast"))
    covering = r.join(last_start, "inventory_id").select(
        "inventory_id", F.col("rental_id").alias("rental_id_p"), F.col("rental_date").alias("start_p"),
        F.col("return_date").alias("end_p"),
        F.explode(F.sequence("_b0", F.least(F.coalesce(bucket(F.col("return_date")), F.col("_blast")),
                                            F.col("_blast")))).alias("_b"))
    starting = r.select("inventory_id", F.col("rental_id").alias("rental_id_q"), F.col("rental_date").alias("start_q"),
                        F.col("_b0").alias("_b"))
    precedes = (F.col("start_p") < F.col("start_q")) | (
        (F.col("start_p") == F.col("start_q")) & (F.col("rental_id_p") < F.col("rental_id_q")))
    pairs = covering.join(starting, ["inventory_id", "_b"]).where(
        precedes & (F.col("end_p").isNull() | (F.col("start_q") < F.col("end_p"))))
    return pairs.select(
        "inventory_id", F.least("rental_id_p", "rental_id_q").alias("rental_id_a"),
        F.greatest("rental_id_p", "rental_id_q").alias("rental_id_b"), F.col("start_q").alias("overlap_start"))


def inventory_utilization(src: Sources, start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END) -> DataFrame:
    """Per copy: rentals and the share of the period spent on loan (overlapping loans each count)."""
    s, e = _ts(start), _ts(end)
    period_hours = (end - start).total_seconds() / 3600.0
    r = current_rentals(src.rental)
    lo = F.greatest(F.col("rental_date"), s)
    hi = F.least(F.coalesce(F.col("return_date"), e), e)
    # Exact microseconds are summed and turned into hours once, so the result
    # does not depend on the order in which partial sums meet.
    micros = F.when(hi > lo, F.timestamp_diff("MICROSECOND", lo, hi)).otherwise(F.lit(0))
    per_copy = r.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n_rentals"), F.sum(micros).alias("_us"))
    out = src.inventory.select("inventory_id", "film_id", "store_id").join(per_copy, "inventory_id", "left")
    loan = F.coalesce(F.col("_us"), F.lit(0)) / F.lit(timing.MICROS_PER_HOUR)
    return out.select("inventory_id", "film_id", "store_id", F.coalesce("n_rentals", F.lit(0)).alias("n_rentals"),
                      loan.alias("loan_hours"), (loan / F.lit(period_hours)).alias("utilization"))


def overdue_rentals(src: Sources, as_of: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Open rentals past the grace period at as_of, with the fee accrued so far."""
    t = _ts(as_of)
    r = current_rentals(src.rental).where(F.col("return_date").isNull() & (F.col("rental_date") <= t))
    rates = src.inventory.select("inventory_id", "film_id").join(src.film.select("film_id", "rental_rate"), "film_id")
    late = timing.days_late(F.col("rental_date"), t)
    out = r.join(rates, "inventory_id", "left").withColumn("days_late", late).where(F.col("days_late") > 0)
    return out.select("rental_id", "customer_id", "inventory_id", "rental_date", "days_late",
                      timing.fee(F.col("days_late"), F.col("rental_rate"), 12).alias("accrued_fee"))


# Customers ---------------------------------------------------------------------------------

def duplicate_customers(src: Sources) -> DataFrame:
    """Patrons sharing a normalised e-mail address with at least one other patron."""
    p = src.patron.select("customer_id", email_norm(F.col("email")).alias("email_norm")).where(
        F.col("email_norm").isNotNull())
    sizes = p.groupBy("email_norm").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return p.join(sizes, "email_norm").select("email_norm", "customer_id", "group_size")


def normalized_contacts(src: Sources) -> DataFrame:
    """One clean contact record per patron."""
    phones = src.address.select("address_id", "phone")
    p = src.patron.join(phones, "address_id", "left")
    full = F.concat_ws(" ", tidy_words(F.col("first_name")), tidy_words(F.col("last_name")))
    return p.select("customer_id", email_norm(F.col("email")).alias("email_norm"), full.alias("full_name"),
                    digits_only(F.col("phone")).alias("phone_digits"))


def city_name_mismatches(src: Sources) -> DataFrame:
    """Sign-up calls whose city would be created anew though it matches a known one up to case and padding."""
    calls = src.routine_calls.where((F.col("routine") == "insert_customer") & F.col("city_name").isNotNull()).select(
        "call_id", "city_name").distinct()
    known = src.address.select("city", "city_id")
    exact = known.select(F.col("city").alias("city_name")).distinct()
    folded = known.groupBy(F.lower(F.trim("city")).alias("_fold")).agg(F.min("city_id").alias("matched_city_id"))
    return (
        calls.join(exact, "city_name", "left_anti")
        .join(folded, F.lower(F.trim(F.col("city_name"))) == F.col("_fold"))
        .select("call_id", "city_name", "matched_city_id")
    )


def customer_rental_gaps(src: Sources) -> DataFrame:
    """Mean and longest gap in hours between consecutive rentals of each customer.

    The mean telescopes to (last - first) / (n - 1). The longest gap is found
    per (customer, day) first, then across each customer's day summaries, so a
    customer with a huge history (the walk-in account) is spread over many tasks.
    """
    r = current_rentals(src.rental).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "rental_date", F.to_date("rental_date").alias("_day"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy("rental_date")
    gaps_in_day = r.withColumn("_gap", timing.hours_between(F.lag("rental_date").over(in_day), F.col("rental_date")))
    days = gaps_in_day.groupBy("customer_id", "_day").agg(
        F.min("rental_date").alias("_first"), F.max("rental_date").alias("_last"),
        F.max("_gap").alias("_inner"), F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy("customer_id").orderBy("_day")
    days = days.withColumn("_between", timing.hours_between(F.lag("_last").over(across), F.col("_first")))
    per = days.groupBy("customer_id").agg(
        F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.greatest(F.max("_inner"), F.max("_between")).alias("max_gap_hours"))
    per = per.where(F.col("_n") >= 2)
    return per.select(
        "customer_id", (F.col("_n") - 1).alias("n_gaps"),
        (timing.hours_between(F.col("_first"), F.col("_last")) / (F.col("_n") - 1)).alias("mean_gap_hours"),
        F.col("max_gap_hours").cast("double"))


def customer_lifetime_value(src: Sources) -> DataFrame:
    """Per patron: rentals, total paid, first and last rental."""
    rentals = current_rentals(src.rental).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rentals"), F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"))
    paid = distinct_payments(src.payment).groupBy("customer_id").agg(F.sum("amount").alias("total_paid"))
    out = src.patron.select("customer_id").join(rentals, "customer_id", "left").join(paid, "customer_id", "left")
    return out.select("customer_id", F.coalesce("n_rentals", F.lit(0)).alias("n_rentals"),
                      F.coalesce("total_paid", F.lit(0)).cast(MONEY_SUM).alias("total_paid"),
                      "first_rental", "last_rental")


def top_customers_by_store(src: Sources, k: int = 5) -> DataFrame:
    """Each home store's k customers with the largest total payments (ties: lower id first)."""
    totals = distinct_payments(src.payment).groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total"), F.count(F.lit(1)).alias("n_payments"))
    homes = src.patron.select("customer_id", "store_id").where(F.col("store_id").isNotNull())
    ranked = totals.join(homes, "customer_id")
    order = Window.partitionBy("store_id").orderBy(F.col("total").desc(), F.col("customer_id"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "store_id", "rank", "customer_id", "total", "n_payments")


def customer_cohort_retention(src: Sources) -> DataFrame:
    """Share of each first-rental-month cohort renting again n months later."""
    r = current_rentals(src.rental).where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc("rental_date", "month").alias("m"))
    active = r.distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("m", "cohort_month").cast("int")
    counts = active.join(cohorts, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def churned_customers(src: Sources, as_of: dt.datetime = SNAPSHOT_AT, days: int = 90) -> DataFrame:
    """Active patrons without a rental in the given number of days before as_of."""
    t = _ts(as_of)
    last = current_rentals(src.rental).where(F.col("rental_date") < t).groupBy("customer_id").agg(
        F.max("rental_date").alias("last_rental"))
    p = src.patron.where(F.col("active") == 1).select("customer_id").join(last, "customer_id", "left")
    cutoff = t - F.make_dt_interval(F.lit(days))
    churned = p.where(F.col("last_rental").isNull() | (F.col("last_rental") < cutoff))
    return churned.select("customer_id", "last_rental", timing.whole_days(F.col("last_rental"), t).alias("days_since"))


def cash_receipts_by_month(src: Sources) -> DataFrame:
    """Payments by payment month: count, gross receipts, refunds and net."""
    p = distinct_payments(src.payment)
    agg = p.groupBy(F.year("payment_date").alias("year"), F.month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0))).alias("gross"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(F.lit(0))).alias("refunds"))
    return agg.select("year", "month", "n_payments", F.col("gross").cast(MONEY_SUM),
                      F.col("refunds").cast(MONEY_SUM), (F.col("gross") + F.col("refunds")).cast(MONEY_SUM).alias("net"))


def payment_rental_mismatches(src: Sources) -> DataFrame:
    """Payments booked to a different customer than the one holding the rental they pay for.

    One row per distinct payment whose rental is known and whose customer_id
    differs from the current rental's non-NULL customer_id; a reconciliation
    list for the desk (house-account payments show up here too).
    """
    pay = distinct_payments(src.payment).where(F.col("rental_id").isNotNull()).select(
        "payment_id", "rental_id", F.col("customer_id").alias("paid_by"), "amount", "payment_date")
    held = current_rentals(src.rental).where(F.col("customer_id").isNotNull()).select(
        "rental_id", F.col("customer_id").alias("rented_by"))
    return pay.join(held, "rental_id").where(F.col("paid_by") != F.col("rented_by")).select(
        "payment_id", "rental_id", "paid_by", "rented_by", "amount", "payment_date")


# Co-rental ---------------------------------------------------------------------------------

def _customer_films(src: Sources) -> DataFrame:
    return _rented_copies(src).where(F.col("customer_id").isNotNull()).select("customer_id", "film_id").distinct()


def category_co_rental(src: Sources) -> DataFrame:
    """Per pair of categories, customers who rented films of both."""
    cats = src.film_category.select("film_id", "category_id").distinct()
    cust_cats = _customer_films(src).join(cats, "film_id").select("customer_id", "category_id").distinct()
    pairs = pair_counts(cust_cats, "customer_id", "category_id")
    return pairs.select(F.col("item_a").alias("category_a"), F.col("item_b").alias("category_b"),
                        F.col("n").alias("n_customers"))


def film_co_rental_pairs(src: Sources, min_customers: int = 5) -> DataFrame:
    """Film pairs rented by at least min_customers of the same customers."""
    pairs = pair_counts(_customer_films(src), "customer_id", "film_id", min_count=min_customers)
    return pairs.select(F.col("item_a").alias("film_a"), F.col("item_b").alias("film_b"),
                        F.col("n").alias("n_customers"))


# Revenue -----------------------------------------------------------------------------------

def _sales(src: Sources) -> DataFrame:
    return W.dated_snowflake_fact(src)


def rolling_28day_revenue_by_store(src: Sources) -> DataFrame:
    """Daily store revenue and its trailing 28-day total (the day and the 27 before it)."""
    daily = _sales(src).groupBy("store_id", "date").agg(F.sum("amount").alias("revenue_day"))
    trailing = Window.partitionBy("store_id").orderBy(F.unix_date("date")).rangeBetween(-27, 0)
    return daily.select("store_id", "date", F.col("revenue_day").cast(MONEY_SUM),
                        F.sum("revenue_day").over(trailing).cast(MONEY_SUM).alias("revenue_28d"))


def store_monthly_revenue(src: Sources) -> DataFrame:
    """Revenue, sales and rentals per store and month of return; each rental counts with its first payment."""
    return _sales(src).groupBy("store_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("n_sales"),
        F.count_if("is_first").alias("n_rentals"))


def revenue_rollup_geo(src: Sources) -> DataFrame:
    """Revenue rolled up over country, city and store with subtotals and a grand total."""
    by_store = _sales(src).groupBy("store_id").agg(F.sum("amount").alias("revenue"))
    places = W.warehouse_store(src)
    rows = by_store.join(places, "store_id")
    rolled = rows.rollup("country", "city", "store_id").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "store").when(F.col("_g") == 1, "city").when(F.col("_g") == 3, "country")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "country", "city", "store_id", "revenue")


def category_monthly_revenue(src: Sources) -> DataFrame:
    """Revenue per category and month of return; a film in two categories counts in both."""
    per_film = _sales(src).groupBy("film_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n_sales"))
    cats = src.film_category.select("film_id", "category_id").distinct()
    return per_film.join(cats, "film_id").groupBy("category_id", "year", "month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("n_sales").alias("n_sales"))


def actor_revenue(src: Sources) -> DataFrame:
    """Revenue of the films crediting each actor; a sale counts fully for every actor on its film."""
    per_film = _sales(src).groupBy("film_id").agg(F.sum("amount").alias("revenue"))
    credits = src.film_actor.select("actor_id", "film_id").distinct()
    return per_film.join(credits, "film_id").groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("n_films"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


# Reference SQL (DuckDB dialect) over the raw tables, for tests of the analytics jobs.

_CURRENT = W.CURRENT_RENTAL_SQL
_RENTED_COPY = f"""{_CURRENT},
rented_copy AS (SELECT r.*, i.film_id, i.store_id AS copy_store_id
                FROM current_rental r JOIN inventory i ON r.inventory_id = i.inventory_id)"""
_SALES = f"""{_CURRENT}, {W.QUALIFYING_PAYMENT_SQL},
sale AS (SELECT *, CAST(return_date AS DATE) AS date FROM qualifying_payment)"""
_HOUR_US = "3600000000.0"

FILM_AVAILABILITY_SQL = f"""
WITH {_CURRENT},
out_now AS (SELECT DISTINCT inventory_id FROM current_rental
            WHERE rental_date <= TIMESTAMP '2025-01-01 00:00:00'
              AND (return_date IS NULL OR return_date > TIMESTAMP '2025-01-01 00:00:00'))
SELECT film_id, store_id, count(*) AS copies, count(o.inventory_id) AS on_loan,
       count(*) - count(o.inventory_id) AS available
FROM inventory i LEFT JOIN out_now o ON i.inventory_id = o.inventory_id GROUP BY film_id, store_id
"""

STAFF_MONTHLY_ACTIVITY_SQL = f"""
WITH {_CURRENT}
SELECT staff_id, CAST(year(rental_date) AS INT) AS year, CAST(month(rental_date) AS INT) AS month,
       count(*) AS n_rentals, count(DISTINCT customer_id) AS n_customers
FROM current_rental WHERE staff_id IS NOT NULL GROUP BY 1, 2, 3
"""

LATE_RETURN_RATE_BY_STORE_SQL = f"""
WITH {_RENTED_COPY}
SELECT copy_store_id AS store_id, CAST(year(return_date) AS INT) AS year, count(*) AS n_returned,
       count(*) FILTER (WHERE return_date >= rental_date + INTERVAL 4 DAY) AS n_late,
       count(*) FILTER (WHERE return_date >= rental_date + INTERVAL 4 DAY) / count(*) AS late_rate
FROM rented_copy WHERE return_date IS NOT NULL AND return_date >= rental_date GROUP BY 1, 2
"""

UNPAID_RETURNED_RENTALS_SQL = f"""
WITH {_CURRENT}
SELECT rental_id, customer_id, inventory_id, rental_date, return_date FROM current_rental
WHERE return_date IS NOT NULL
  AND rental_id NOT IN (SELECT rental_id FROM payment WHERE rental_id IS NOT NULL)
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_RENTED_COPY}
SELECT copy_store_id AS store_id, CAST(year(rental_date) AS INT) AS year, CAST(month(rental_date) AS INT) AS month,
       count(DISTINCT customer_id) AS n_customers
FROM rented_copy WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_FILMS_BY_STORE_SQL = f"""
WITH {_RENTED_COPY},
counted AS (SELECT copy_store_id AS store_id, film_id, count(*) AS n_rentals FROM rented_copy GROUP BY 1, 2)
SELECT * FROM (
  SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY n_rentals DESC, film_id) AS INT) AS rank,
         film_id, n_rentals FROM counted) WHERE rank <= 10
"""

COPY_OVERLAPPING_RENTALS_SQL = f"""
WITH {_CURRENT},
loan AS (SELECT rental_id, inventory_id, rental_date, return_date FROM current_rental
         WHERE return_date IS NULL OR return_date > rental_date)
SELECT a.inventory_id, a.rental_id AS rental_id_a, b.rental_id AS rental_id_b,
       greatest(a.rental_date, b.rental_date) AS overlap_start
FROM loan a JOIN loan b ON a.inventory_id = b.inventory_id AND a.rental_id < b.rental_id
WHERE a.rental_date < coalesce(b.return_date, TIMESTAMP '9999-12-31')
  AND b.rental_date < coalesce(a.return_date, TIMESTAMP '9999-12-31')
"""

INVENTORY_UTILIZATION_SQL = f"""
WITH {_CURRENT},
part AS (SELECT inventory_id,
                greatest(rental_date, TIMESTAMP '2021-01-01') AS lo,
                least(coalesce(return_date, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS hi
         FROM current_rental),
per_copy AS (SELECT inventory_id, count(*) AS n,
                    sum(CASE WHEN hi > lo THEN epoch_us(hi) - epoch_us(lo) ELSE 0 END) / {_HOUR_US} AS h
             FROM part GROUP BY 1)
SELECT i.inventory_id, i.film_id, i.store_id, coalesce(n, 0) AS n_rentals, coalesce(h, 0.0) AS loan_hours,
       coalesce(h, 0.0) / 35064 AS utilization
FROM inventory i LEFT JOIN per_copy p ON i.inventory_id = p.inventory_id
"""

OVERDUE_RENTALS_SQL = f"""
WITH {_CURRENT},
c AS (SELECT r.*, f.rental_rate,
             CAST((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(r.rental_date + INTERVAL 3 DAY)) // 86400000000 AS INT)
               AS days_late
      FROM current_rental r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
      LEFT JOIN film f ON i.film_id = f.film_id
      WHERE r.return_date IS NULL AND r.rental_date <= TIMESTAMP '2025-01-01'
        AND TIMESTAMP '2025-01-01' > r.rental_date + INTERVAL 3 DAY)
SELECT rental_id, customer_id, inventory_id, rental_date, days_late,
       CAST(days_late * rental_rate AS DECIMAL(12,2)) AS accrued_fee
FROM c WHERE days_late > 0
"""

DUPLICATE_CUSTOMERS_SQL = """
WITH p AS (SELECT customer_id, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email_norm FROM patron),
s AS (SELECT email_norm, count(*) AS group_size FROM p WHERE email_norm IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT p.email_norm, customer_id, group_size FROM p JOIN s ON p.email_norm = s.email_norm
"""

NORMALIZED_CONTACTS_SQL = """
SELECT p.customer_id, nullif(lower(regexp_replace(p.email, '^\\s+|\\s+$', '', 'g')), '') AS email_norm,
       concat_ws(' ', regexp_replace(regexp_replace(p.first_name, '\\s+', ' ', 'g'), '^ | $', '', 'g'), regexp_replace(regexp_replace(p.last_name, '\\s+', ' ', 'g'), '^ | $', '', 'g'))
         AS full_name,
       nullif(regexp_replace(a.phone, '[^0-9]', '', 'g'), '') AS phone_digits
FROM patron p LEFT JOIN address a ON p.address_id = a.address_id
"""

CITY_NAME_MISMATCHES_SQL = """
WITH c AS (SELECT DISTINCT call_id, city_name FROM routine_calls
           WHERE routine = 'insert_customer' AND city_name IS NOT NULL)
SELECT call_id, city_name, min(a.city_id) AS matched_city_id
FROM c JOIN address a ON lower(trim(c.city_name)) = lower(trim(a.city))
WHERE c.city_name NOT IN (SELECT city FROM address)
GROUP BY call_id, city_name
"""

CUSTOMER_RENTAL_GAPS_SQL = f"""
WITH {_CURRENT},
g AS (SELECT customer_id,
             (epoch_us(rental_date) - epoch_us(lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date)))
               / {_HOUR_US} AS gap
      FROM current_rental WHERE customer_id IS NOT NULL)
SELECT customer_id, count(gap) AS n_gaps, avg(gap) AS mean_gap_hours, max(gap) AS max_gap_hours
FROM g GROUP BY 1 HAVING count(gap) >= 1
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_CURRENT},
r AS (SELECT customer_id, count(*) AS n, min(rental_date) AS f, max(rental_date) AS l FROM current_rental GROUP BY 1),
pay AS (SELECT customer_id, sum(amount) AS t FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
SELECT p.customer_id, coalesce(r.n, 0) AS n_rentals, CAST(coalesce(pay.t, 0) AS DECIMAL(15,2)) AS total_paid,
       r.f AS first_rental, r.l AS last_rental
FROM patron p LEFT JOIN r ON p.customer_id = r.customer_id LEFT JOIN pay ON p.customer_id = pay.customer_id
"""

TOP_CUSTOMERS_BY_STORE_SQL = """
WITH t AS (SELECT customer_id, sum(amount) AS total, count(*) AS n_payments
           FROM (SELECT DISTINCT * FROM payment) GROUP BY 1),
r AS (SELECT p.store_id, t.customer_id, t.total, t.n_payments,
             row_number() OVER (PARTITION BY p.store_id ORDER BY t.total DESC, t.customer_id) AS rank
      FROM t JOIN patron p ON t.customer_id = p.customer_id WHERE p.store_id IS NOT NULL)
SELECT store_id, CAST(rank AS INT) AS rank, customer_id, CAST(total AS DECIMAL(15,2)) AS total, n_payments
FROM r WHERE rank <= 5
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_CURRENT},
act AS (SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS m FROM current_rental
        WHERE customer_id IS NOT NULL),
coh AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
cnt AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_since,
               count(*) AS active_customers
        FROM act JOIN coh USING (customer_id) GROUP BY 1, 2)
SELECT cnt.cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention
FROM cnt JOIN size USING (cohort_month)
"""

CHURNED_CUSTOMERS_SQL = f"""
WITH {_CURRENT},
last AS (SELECT customer_id, max(rental_date) AS last_rental FROM current_rental
         WHERE rental_date < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT p.customer_id, l.last_rental,
       CAST(trunc((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(l.last_rental)) / 86400000000.0) AS INT) AS days_since
FROM patron p LEFT JOIN last l ON p.customer_id = l.customer_id
WHERE p.active = 1 AND (l.last_rental IS NULL OR l.last_rental < TIMESTAMP '2025-01-01' - INTERVAL 90 DAY)
"""

CASH_RECEIPTS_BY_MONTH_SQL = """
SELECT CAST(year(payment_date) AS INT) AS year, CAST(month(payment_date) AS INT) AS month, count(*) AS n_payments,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(15,2)) AS gross,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(15,2)) AS refunds,
       CAST(sum(amount) AS DECIMAL(15,2)) AS net
FROM (SELECT DISTINCT * FROM payment) GROUP BY 1, 2
"""

CATEGORY_CO_RENTAL_SQL = f"""
WITH {_RENTED_COPY},
cc AS (SELECT DISTINCT r.customer_id, c.category_id FROM rented_copy r JOIN film_category c ON r.film_id = c.film_id
       WHERE r.customer_id IS NOT NULL)
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS n_customers
FROM cc a JOIN cc b ON a.customer_id = b.customer_id AND a.category_id < b.category_id GROUP BY 1, 2
"""

FILM_CO_RENTAL_PAIRS_SQL = f"""
WITH {_RENTED_COPY},
cf AS (SELECT DISTINCT customer_id, film_id FROM rented_copy WHERE customer_id IS NOT NULL)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS n_customers
FROM cf a JOIN cf b ON a.customer_id = b.customer_id AND a.film_id < b.film_id GROUP BY 1, 2
HAVING count(*) >= 5
"""

ROLLING_28DAY_REVENUE_BY_STORE_SQL = f"""
WITH {_SALES},
d AS (SELECT store_id, date, sum(amount) AS r FROM sale GROUP BY 1, 2)
SELECT store_id, date, CAST(r AS DECIMAL(15,2)) AS revenue_day,
       CAST(sum(r) OVER (PARTITION BY store_id ORDER BY date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(15,2)) AS revenue_28d
FROM d
"""

STORE_MONTHLY_REVENUE_SQL = f"""
WITH {_SALES}
SELECT store_id, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       CAST(sum(amount) AS DECIMAL(15,2)) AS revenue, count(*) AS n_sales, count(DISTINCT rental_id) AS n_rentals
FROM sale GROUP BY 1, 2, 3
"""

REVENUE_ROLLUP_GEO_SQL = f"""
WITH {_SALES},
placed AS (SELECT a.country, a.city, s.store_id, sale.amount FROM sale
           JOIN store s ON sale.store_id = s.store_id JOIN address a ON s.address_id = a.address_id)
SELECT CASE grouping(country, city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
       ELSE 'all' END AS level, country, city, store_id, CAST(sum(amount) AS DECIMAL(15,2)) AS revenue
FROM placed GROUP BY ROLLUP (country, city, store_id)
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {_SALES},
fc AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT category_id, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       CAST(sum(amount) AS DECIMAL(15,2)) AS revenue, count(*) AS n_sales
FROM sale JOIN fc ON sale.film_id = fc.film_id GROUP BY 1, 2, 3
"""

ACTOR_REVENUE_SQL = f"""
WITH {_SALES},
fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT actor_id, count(DISTINCT fa.film_id) AS n_films, CAST(sum(amount) AS DECIMAL(15,2)) AS revenue
FROM sale JOIN fa ON sale.film_id = fa.film_id GROUP BY 1
"""

PAYMENT_RENTAL_MISMATCHES_SQL = f"""
WITH {_CURRENT}
SELECT p.payment_id, p.rental_id, p.customer_id AS paid_by, r.customer_id AS rented_by, p.amount, p.payment_date
FROM (SELECT DISTINCT * FROM payment) p JOIN current_rental r ON p.rental_id = r.rental_id
WHERE r.customer_id IS NOT NULL AND p.customer_id <> r.customer_id
"""
