"""Estimates within their promised error, models that score held-out rows, and streams that resume."""

from __future__ import annotations

import math
from decimal import Decimal
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.current import current_rentals
from reelhouse.plans import analytics, approx, models, quality
from reelhouse.sources.schemas import SOURCE_SCHEMAS
from reelhouse.sources.tables import SchemaMismatch, Sources, read_source
from reelhouse.streaming import rentals as stream_rentals


@pytest.fixture(scope="module")
def mid(spark, sf_mid):
    return Sources(spark, sf_mid)


def test_approx_distinct_within_five_percent(mid):
    exact = {(r["store_id"], r["year"], r["month"]): r["n_customers"]
             for r in analytics.monthly_active_customers(mid).collect()}
    est = {(r["store_id"], r["year"], r["month"]): r["est_customers"]
           for r in approx.approx_monthly_active_customers(mid).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_tolerance(spark, mid):
    rented = current_rentals(mid.rental).join(mid.inventory.select("inventory_id", "film_id"), "inventory_id")
    loans = rented.where(F.col("return_date") >= F.col("rental_date")).select(
        "film_id", ((F.unix_micros(F.col("return_date").cast("timestamp")) -
                     F.unix_micros(F.col("rental_date").cast("timestamp"))) / 3.6e9).alias("h"))
    cats = mid.film_category.select("film_id", "category_id").distinct()
    values = {}
    for r in loans.join(cats, "film_id").collect():
        values.setdefault(r["category_id"], []).append(r["h"])
    for r in approx.approx_loan_duration_quantiles(mid).collect():
        xs = sorted(values[r["category_id"]])
        n = len(xs)
        assert r["n_loans"] == n
        for q, got in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"]), (0.99, r["p99_hours"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(mid):
    first = approx.rental_sample_by_store(mid, 0.1, seed=3)
    again = approx.rental_sample_by_store(mid, 0.1, seed=3)
    ids = [r["rental_id"] for r in first.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r["rental_id"] for r in again.collect())
    strata = {r["store_id"]: r["n"] for r in current_rentals(mid.rental).join(
        mid.inventory.select("inventory_id", "store_id"), "inventory_id", "left")
        .groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["store_id"]: r["n"] for r in first.groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for store, n in strata.items():
        sd = math.sqrt(n * 0.1 * 0.9)
        assert abs(got.get(store, 0) - 0.1 * n) <= 4 * sd + 1


def test_top_films_thresholds(mid):
    counts = {r["film_id"]: r["n"] for r in current_rentals(mid.rental).join(
        mid.inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    listed = {r["film_id"]: r["est_rentals"] for r in approx.approx_top_films(mid).collect()}
    assert all(f in listed for f, n in counts.items() if n >= 0.001 * total)
    assert all(counts[f] >= 0.0005 * total for f in listed)
    assert all(abs(listed[f] - counts[f]) <= 0.0005 * total for f in listed)


def test_models_score_held_out_rows(mid):
    scored = models.late_return_model(mid)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.min("test_auc").alias("auc")).first()
    assert row["n"] > 0 and 0.0 <= row["auc"] <= 1.0
    recs = models.film_recommendations(mid, k=5)
    rented = current_rentals(mid.rental).join(mid.inventory.select("inventory_id", "film_id"), "inventory_id")
    assert recs.join(rented.select("customer_id", "film_id"), ["customer_id", "film_id"]).count() == 0
    assert recs.groupBy("customer_id").count().where(F.col("count") > 5).count() == 0
    segments = models.customer_segments(mid, k=4)
    assert segments.count() == mid.patron.count()
    assert segments.select("segment").distinct().count() <= 4
    forecast = models.store_demand_forecast(mid, horizon_days=14)
    assert forecast.count() == 14 * forecast.select("store_id").distinct().count()
    assert forecast.where(F.col("forecast_rentals") < 0).count() == 0


def test_stream_resumes_and_late_files_count_once(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-")
    arriving = f"{work}/arriving"
    rental = spark.read.parquet(f"{sf_small}/rental.parquet")
    # The extract arrives in two files, the second holding older versions than the first.
    newer = rental.where(F.col("last_update") >= F.lit("2023-01-01").cast("timestamp_ntz"))
    older = rental.where(F.col("last_update") < F.lit("2023-01-01").cast("timestamp_ntz"))
    newer.coalesce(1).write.parquet(f"{arriving}/part1")
    stream_rentals.rental_changes_stream(spark, f"{arriving}/*", f"{work}/state")
    older.coalesce(1).write.parquet(f"{arriving}/part2")
    stream_rentals.rental_changes_stream(spark, f"{arriving}/*", f"{work}/state")
    again = stream_rentals.rental_changes_stream(spark, f"{arriving}/*", f"{work}/state")
    batch = quality.rental_current_state(Sources(spark, sf_small), quality.rental_replica(spark, f"{work}/replica"))
    cols = batch.columns
    assert sorted(again.select(*cols).collect()) == sorted(batch.collect())
    shutil.rmtree(work)


def test_ingest_rejects_a_drifted_file(spark, sf_small):
    work = tempfile.mkdtemp(prefix="ingest-")
    raw = f"{work}/raw"
    os.makedirs(raw)
    for name in SOURCE_SCHEMAS:
        os.symlink(f"{sf_small}/{name}.parquet", f"{raw}/{name}.parquet")
    os.remove(f"{raw}/store.parquet")
    spark.read.parquet(f"{sf_small}/store.parquet").withColumn("store_id", F.col("store_id").cast("string")) \
        .write.parquet(f"{raw}/store.parquet")
    with pytest.raises(SchemaMismatch):
        quality.source_ingest(spark, raw, f"{work}/staged")
    assert not os.path.exists(f"{work}/staged")
    # Nor may a later file of a table lack a column, have one more or another type.
    store = spark.read.parquet(f"{sf_small}/store.parquet")
    for n, other in enumerate((store.drop("address_id"), store.withColumn("extra", F.lit(1)),
                               store.withColumn("address_id", F.col("address_id").cast("int")))):
        path = f"{work}/more{n}/store.parquet"
        store.coalesce(1).write.parquet(path)
        other.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch):
            read_source(spark, f"{work}/more{n}", "store")
    shutil.rmtree(work)


@pytest.mark.parametrize("block, tile", [(3, 4), (100, 100)])
def test_best_films_are_the_same_in_any_tiling(spark, block, tile):
    # Made-up factors; items 2 and 3 are alike, so their scores tie.
    films = [(i, [float(i * i % 7 if i != 3 else 4), 1.0]) for i in range(11)]
    customers = [(u, [1.0 if u % 2 else -1.0, 0.5], [u, 10]) for u in range(8)]
    got = models.best_unrented(spark.createDataFrame(customers, "user int, features array<float>, rented array<int>"),
                               spark.createDataFrame(films, "item int, features array<float>"), 3, block, tile)
    want = set()
    for user, (a, b), rented in customers:
        ranked = sorted((-(a * x + b * y), i) for i, (x, y) in films if i not in rented)
        want |= {(user, i, -s, n) for n, (s, i) in enumerate(ranked[:3], 1)}
    assert set(map(tuple, got.select("user", "item", "score", "rank").collect())) == want


def test_customers_meet_only_tiles_that_can_hold_better_films(spark):
    # Made-up factors: films of lengths 9, 8 | 4, 3 | 2, 1 in tiles of two.
    tiles = spark.createDataFrame([(i, n, i // 2) for i, n in enumerate([9.0, 8.0, 4.0, 3.0, 2.0, 1.0])],
                                  "item int, length double, tile long")
    customers = spark.createDataFrame([(u, [0.6, 0.8], []) for u in range(4)],
                                      "user int, features array<float>, rented array<int>")
    # User 0 has two better than any later film, 1 and 2 may find better or equal ones, 3 has rented film 0.
    found = spark.createDataFrame([(0, 0, 9.0), (0, 1, 5.0), (1, 0, 9.0), (1, 1, 3.0), (2, 0, 2.5), (2, 1, 2.0), (3, 1, 8.0)],
                                  "user int, item int, score double")
    reach = {r["user"]: r["reach"] for r in models.tiles_in_reach(customers, found, tiles, 2).collect()}
    assert reach == {1: 1, 2: 2, 3: 2}


def test_late_return_history_counts_only_loans_that_are_back(spark):
    import datetime as dt

    from builders import base_shop, sources

    # Made-up loans: the first is back, late, in March; the others are each back the next day.
    shop = base_shop()
    loans = [(dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 20))] + [
        (dt.datetime(2024, m, 10), dt.datetime(2024, m, 11)) for m in (2, 3, 4)]
    shop["rental"] = [{"rental_id": i, "rental_date": a, "inventory_id": 11, "customer_id": 1, "return_date": b,
                       "staff_id": 1, "last_update": b} for i, (a, b) in enumerate(loans, 1)]
    rows = models.late_return_features(sources(spark, **shop)).collect()
    assert {r["rental_id"]: (r["prior_rentals"], r["prior_late"]) for r in rows} == {
        1: (0, 0), 2: (0, 0), 3: (1, 0), 4: (3, 1)}


def test_late_return_model_learns_a_real_signal(spark):
    import datetime as dt

    from builders import base_shop, sources

    # Made-up history: copies of film 1 always come back a week late, film 2 the next day.
    shop = base_shop()
    rows = []
    start = dt.datetime(2024, 1, 1, 10)
    for i in range(400):
        at = start + dt.timedelta(hours=11 * i)
        late = i % 2 == 0
        rows.append({"rental_id": i + 1, "rental_date": at, "inventory_id": 11 if late else 12, "customer_id": 1,
                     "return_date": at + dt.timedelta(days=7 if late else 1), "staff_id": 1,
                     "last_update": at + dt.timedelta(days=7)})
    shop["rental"] = rows
    scored = models.late_return_model(sources(spark, **shop), test_from=dt.datetime(2024, 4, 1))
    row = scored.agg(F.first("test_auc").alias("auc"), F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("late") == F.col("predicted_late")).cast("double")).alias("acc")).first()
    assert row["n"] > 50 and row["auc"] > 0.95 and row["acc"] > 0.95


def test_streamed_returns_revise_decisions_when_an_earlier_call_arrives_late(spark):
    import datetime as dt

    from builders import T0, base_shop, frame, sources
    from reelhouse.streaming import calls as stream_calls

    # Made-up calls: call 5 arrives first and returns rental 1; call 3 for the same rental arrives later.
    shop = base_shop()
    shop["rental"] = [{"rental_id": 1, "rental_date": T0, "inventory_id": 11, "customer_id": 1, "staff_id": 1,
                       "last_update": T0}]
    src = sources(spark, **shop)
    work = tempfile.mkdtemp(prefix="returns-stream-")

    def call(cid, days):
        return {"call_id": cid, "called_at": T0 + dt.timedelta(days=days), "db_user": "ann",
                "routine": "register_return", "rental_id": 1}

    frame(spark, "routine_calls", [call(5, 6)]).coalesce(1).write.parquet(f"{work}/in/a")
    first = stream_calls.streaming_register_returns(spark, f"{work}/in/*", src, f"{work}/state", f"{work}/out1")
    assert {r["call_id"]: r["status"] for r in first.collect()} == {5: "ok"}
    frame(spark, "routine_calls", [call(3, 4), call(5, 6)]).coalesce(1).write.parquet(f"{work}/in/b")
    second = stream_calls.streaming_register_returns(spark, f"{work}/in/*", src, f"{work}/state", f"{work}/out2")
    got = {r["call_id"]: (r["status"], r["fee"]) for r in second.collect()}
    assert got == {3: ("ok", Decimal("2.99")), 5: ("already_returned", None)}
    shutil.rmtree(work)
