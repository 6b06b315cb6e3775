"""Fast estimates and samples for dashboards and audits over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import timing
from reelhouse.operators.current import current_rentals
from reelhouse.sources.tables import Sources

_UNIT = float(1 << 53)


def _rented_copies(src: Sources) -> DataFrame:
    return current_rentals(src.rental).join(
        src.inventory.select("inventory_id", "film_id", F.col("store_id").alias("copy_store_id")), "inventory_id")


def approx_monthly_active_customers(src: Sources, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct renting customers per copy's store and month.

    Uses DataSketches HLL sketches: small groups stay in the sketch's exact
    coupon-list mode, large ones have a relative standard error of about
    1.04 / sqrt(2^lg_config_k) (0.8% at the default). Sketches are merged
    map-side, so a month of the walk-in account costs one sketch per task.
    """
    r = _rented_copies(src).where(F.col("customer_id").isNotNull())
    return r.groupBy(F.col("copy_store_id").alias("store_id"), F.year("rental_date").alias("year"),
                     F.month("rental_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("est_customers"))


def approx_loan_duration_quantiles(src: Sources, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile loan hours per film category (rank error <= n/accuracy)."""
    r = _rented_copies(src).where(F.col("return_date") >= F.col("rental_date")).select(
        "film_id", timing.hours_between(F.col("rental_date"), F.col("return_date")).alias("hours"))
    cats = src.film_category.select("film_id", "category_id").distinct()
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    agg = r.join(cats, "film_id").groupBy("category_id").agg(F.count(F.lit(1)).alias("n_loans"), q.alias("q"))
    return agg.select("category_id", "n_loans", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"),
                      F.col("q")[2].alias("p99_hours"))


def approx_top_films(src: Sources, share: float = 0.00075) -> DataFrame:
    """Films holding at least `share` of all counted rentals, with their rental counts.

    Films are reference data, so per-film counts are combined map-side and the
    count is exact; the threshold sits between the must-list (0.1%) and
    must-not-list (0.05%) shares.
    """
    counts = _rented_copies(src).groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(total * share)).select(
        "film_id", F.col("n").cast("double").alias("est_rentals"))


def rental_sample_by_store(src: Sources, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of current rentals within each copy's store.

    Each rental is kept when a hash of (rental_id, seed) falls below fraction,
    so the sample depends only on the data and the seed, never on partitioning.
    """
    r = current_rentals(src.rental).join(
        src.inventory.select("inventory_id", "store_id"), "inventory_id", "left")
    u = F.pmod(F.xxhash64(F.col("rental_id"), F.lit(seed)), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)
    return r.where(u < F.lit(fraction)).select("store_id", "rental_id", "rental_date", "customer_id", "return_date")


APPROX_TOP_FILMS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS k
                            FROM rental) WHERE k = 1),
c AS (SELECT i.film_id, count(*) AS n FROM cur JOIN inventory i ON cur.inventory_id = i.inventory_id GROUP BY 1)
SELECT film_id, CAST(n AS DOUBLE) AS est_rentals FROM c WHERE n >= (SELECT sum(n) FROM c) * 0.00075
"""
