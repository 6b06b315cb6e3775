"""Learned models over the rental history, built with Spark ML.

Features are computed with DataFrame expressions; training and scoring run
distributed in Spark ML. Each job returns scored rows, not a model object, so
its output can be stored and compared like any other table.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import timing
from reelhouse.operators.current import current_rentals, distinct_payments
from reelhouse.operators.writes import assign_keys
from reelhouse.session import checkpoint_root
from reelhouse.sources.tables import Sources

SNAPSHOT_AT = dt.datetime(2025, 1, 1)
TEST_FROM = dt.datetime(2024, 7, 1)
_PRIOR_WEIGHT = 5.0


def _ts(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# Late returns ------------------------------------------------------------------------------

def late_return_features(src: Sources) -> DataFrame:
    """Returned rentals with what is known when the copy leaves the desk, and whether it came back late."""
    r = current_rentals(src.rental).where(
        F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
    copies = src.inventory.select("inventory_id", "film_id", F.col("store_id").alias("copy_store_id"))
    films = src.film.select("film_id", "rental_duration", "rental_rate", "length", "replacement_cost", "rating")
    patrons = src.patron.select("customer_id", "create_date", "active")
    late = F.col("return_date") >= F.col("rental_date") + F.make_dt_interval(F.lit(timing.GRACE_DAYS + 1))
    base = (
        r.join(copies, "inventory_id").join(films, "film_id", "left").join(patrons, "customer_id", "left")
        .withColumn("label", late.cast("double")).withColumn("_month", F.trunc("rental_date", "month"))
    )
    # The customer's rentals that came back in earlier months, and the late ones
    # among them: loans still out say nothing yet. Summarised per (customer,
    # month) first, so even the walk-in account is a few dozen rows.
    returned = base.select("customer_id", F.trunc("return_date", "month").alias("_month"), F.lit(1).alias("_n"),
                           F.col("label").alias("_late"))
    rented = base.select("customer_id", "_month", F.lit(0).alias("_n"), F.lit(0.0).alias("_late"))
    monthly = returned.unionByName(rented).groupBy("customer_id", "_month").agg(
        F.sum("_n").alias("_n"), F.sum("_late").alias("_late"))
    earlier = Window.partitionBy("customer_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    history = monthly.select(
        "customer_id", "_month",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("double").alias("prior_rentals"),
        F.coalesce(F.sum("_late").over(earlier), F.lit(0.0)).alias("prior_late"))
    base = base.join(history, ["customer_id", "_month"], "left")
    return base.select(
        "rental_id", "rental_date", "label",
        F.hour("rental_date").cast("double").alias("hour"),
        F.dayofweek("rental_date").cast("double").alias("weekday"),
        F.month("rental_date").cast("double").alias("month"),
        F.coalesce(F.col("rental_duration"), F.lit(0)).cast("double").alias("rental_duration"),
        F.coalesce(F.col("rental_rate"), F.lit(0)).cast("double").alias("rental_rate"),
        F.coalesce(F.col("length"), F.lit(0)).cast("double").alias("length"),
        F.coalesce(F.col("replacement_cost"), F.lit(0)).cast("double").alias("replacement_cost"),
        F.coalesce(F.col("rating"), F.lit("unknown")).alias("rating"),
        F.coalesce(F.datediff(F.to_date("rental_date"), "create_date"), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce("prior_rentals", F.lit(0.0)).alias("prior_rentals"),
        F.coalesce("prior_late", F.lit(0.0)).alias("prior_late"),
        # The customer's own late share so far, pulled toward one third for short histories.
        ((F.coalesce("prior_late", F.lit(0.0)) + F.lit(_PRIOR_WEIGHT / 3.0))
         / (F.coalesce("prior_rentals", F.lit(0.0)) + F.lit(_PRIOR_WEIGHT))).alias("prior_late_rate"),
    )


def late_return_model(src: Sources, test_from: dt.datetime = TEST_FROM) -> DataFrame:
    """Logistic regression trained on rentals before test_from and scored on those after.

    Returns (rental_id, rental_date, late, probability_late, predicted_late,
    test_auc) for every held-out rental; test_auc is the held-out ROC AUC.
    """
    # Fitting scans the features several times; checkpoint them once to the shared folder.
    checkpoint_root(src.spark)
    data = late_return_features(src).checkpoint()
    cut = _ts(test_from)
    train = data.where(F.col("rental_date") < cut)
    test = data.where(F.col("rental_date") >= cut)
    numeric = ["hour", "weekday", "month", "rental_duration", "rental_rate", "length", "replacement_cost",
               "tenure_days", "prior_rentals", "prior_late", "prior_late_rate"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="rating", outputCol="rating_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["rating_ix"], outputCols=["rating_vec"]),
        VectorAssembler(inputCols=numeric + ["rating_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return scored.select(
        "rental_id", "rental_date", F.col("label").cast("boolean").alias("late"),
        vector_to_array("probability")[1].alias("probability_late"),
        F.col("prediction").cast("boolean").alias("predicted_late"), F.lit(auc).alias("test_auc"))


# Recommendations ---------------------------------------------------------------------------

def _best_of_tile(k: int, chunk: int = 256):
    """Scores a block of customers against a tile of films, and keeps each customer's k best unrented ones."""

    def score(customers: pd.DataFrame, films: pd.DataFrame) -> pd.DataFrame:
        films = films.sort_values("item")
        items = films["item"].to_numpy()
        parts = [pd.DataFrame({"user": [], "item": [], "score": []})]
        if len(films):
            factors = np.vstack(films["features"].to_numpy()).astype(np.float32)
            for lo in range(0, len(customers), chunk):
                part = customers.iloc[lo:lo + chunk]
                scores = np.vstack(part["features"].to_numpy()).astype(np.float32) @ factors.T
                for row, rented in enumerate(part["rented"]):
                    at = np.searchsorted(items, rented).clip(max=len(items) - 1)
                    scores[row, at[items[at] == rented]] = -np.inf
                least = max(len(items) - k, 0)
                enough = np.partition(scores, least, axis=1)[:, least:least + 1]
                row, column = np.nonzero((scores >= enough) & np.isfinite(scores))
                # Of equal scores the lower film comes first.
                order = np.lexsort((column, -scores[row, column], row))
                row, column = row[order], column[order]
                keep = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, column = row[keep], column[keep]
                parts.append(pd.DataFrame({"user": part["user"].to_numpy()[row], "item": items[column],
                                           "score": scores[row, column]}))
        return pd.concat(parts).astype({"user": "int32", "item": "int32", "score": "float64"})

    return score


def _best_of_tiles(customers: DataFrame, films: DataFrame, k: int) -> DataFrame:
    """The k best unrented films of every (block, tile) that customers and films share."""
    return customers.groupBy("block", "tile").cogroup(films.groupBy("block", "tile")).applyInPandas(
        _best_of_tile(k), "user int, item int, score double")


def _length(features: str):
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def tiles_in_reach(customers: DataFrame, found: DataFrame, tiles: DataFrame, k: int) -> DataFrame:
    """Customers for whom films of later tiles could still be among the k best, with the last such tile as ``reach``.

    ``found`` holds each customer's best of tile 0, ``tiles`` the films with
    their length and tile, longest first. A score is at most the product of
    the customer's length and the film's, so a tile whose longest film stays
    below the customer's k-th score so far holds nothing better, nor do those after it.
    """
    longest = tiles.where("tile > 0").groupBy("tile").agg(F.max("length").alias("length")).agg(
        F.collect_list(F.struct("tile", "length")).alias("_longest"))
    kth = found.groupBy("user").agg(F.count(F.lit(1)).alias("_n"), F.min("score").alias("_kth"))
    # Scores are 32-bit products, which rounding can lift a little over the bound.
    most = _length("features") * 1.00001
    reached = F.filter("_longest", lambda t: (F.coalesce("_n", F.lit(0)) < k) | (t["length"] * most >= F.col("_kth")))
    return customers.join(kth, "user", "left").crossJoin(F.broadcast(longest)).withColumn(
        "reach", F.array_max(F.transform(reached, lambda t: t["tile"]))).where("reach > 0").select(
        *customers.columns, "reach")


def best_unrented(customers: DataFrame, films: DataFrame, k: int, block: int = 16_384, tile: int = 16_384) -> DataFrame:
    """The k films of highest score that each customer has not rented: user, item, score and rank.

    ``customers`` holds user, features and rented (items), ``films`` item and
    features; users are numbered from 0. Films are dealt into tiles by the length of their
    factors, longest first, and customers into blocks; each pair of a block and
    a tile is one group, which multiplies their factors and keeps the k best.
    Every customer meets the first tile, and later ones only as far as a film
    there could still be among the k best. The best of all tiles are then
    ranked per customer (ties: lower item).
    """
    def each_block(tiles: DataFrame, blocks: int) -> DataFrame:
        return tiles.select("item", "features", "tile", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    tiles = assign_keys(films.withColumn("length", _length("features")).withColumn("_short", -F.col("length")),
                        "_place", ["_short", "item"], start=0).withColumn("tile", F.floor(F.col("_place") / tile))
    blocks = (customers.agg(F.max("user")).first()[0] or 0) // block + 1
    scored = _best_of_tiles(
        customers.select("user", "features", "rented", F.floor(F.col("user") / block).cast("int").alias("block"),
                         F.lit(0).cast("long").alias("tile")),
        each_block(tiles.where("tile = 0"), blocks), k).checkpoint()
    left = tiles_in_reach(customers.select("user", "features", "rented"), scored, tiles, k).checkpoint()
    if n_left := left.count():
        blocks = (n_left - 1) // block + 1
        dealt = left.select("user", "features", "rented", F.pmod(F.hash("user"), F.lit(blocks)).alias("block"),
                            F.explode(F.sequence(F.lit(1).cast("long"), F.col("reach"))).alias("tile"))
        scored = scored.unionByName(_best_of_tiles(dealt, each_block(tiles.where("tile > 0"), blocks), k))
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k)


def film_recommendations(src: Sources, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Top-k films each customer has not rented, from implicit-feedback ALS on rental counts.

    The best are exact: only films that can't be among a customer's k best go
    unscored. Customers and films get consecutive numbers first, as ALS takes
    32-bit ids only.
    """
    rented = current_rentals(src.rental).where(F.col("customer_id").isNotNull()).join(
        src.inventory.select("inventory_id", "film_id"), "inventory_id")
    checkpoint_root(src.spark)
    counts = rented.groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).cast("float").alias("n")).checkpoint()
    users = assign_keys(counts.select("customer_id").distinct(), "user", ["customer_id"], start=0)
    items = assign_keys(counts.select("film_id").distinct(), "item", ["film_id"], start=0)
    ratings = counts.join(users, "customer_id").join(items, "film_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), "n").checkpoint()
    als = ALS(userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(ratings)
    histories = ratings.groupBy("user").agg(F.collect_list("item").alias("rented"))
    customers = model.userFactors.withColumnRenamed("id", "user").join(histories, "user")
    best = best_unrented(customers, model.itemFactors.withColumnRenamed("id", "item"), k)
    return best.join(users, "user").join(items, "item").select("customer_id", "rank", "film_id", "score")


# Segments ----------------------------------------------------------------------------------

def customer_segments(src: Sources, k: int = 4, as_of: dt.datetime = SNAPSHOT_AT, seed: int = 11) -> DataFrame:
    """K-means segments on recency, frequency and spending (log-scaled and standardised)."""
    t = _ts(as_of)
    rentals = current_rentals(src.rental).where(F.col("rental_date") < t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.max("rental_date").alias("_last"))
    spend = distinct_payments(src.payment).groupBy("customer_id").agg(F.sum("amount").alias("_spent"))
    rfm = src.patron.select("customer_id").join(rentals, "customer_id", "left").join(spend, "customer_id", "left")
    rfm = rfm.select(
        "customer_id",
        F.coalesce(timing.whole_days(F.col("_last"), t), F.lit(3650)).alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).alias("frequency"),
        F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(15,2)").alias("monetary"))
    feats = rfm.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    checkpoint_root(src.spark)
    feats = feats.checkpoint()
    scored = pipeline.fit(feats).transform(feats)
    return scored.select("customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int"))


# Demand ------------------------------------------------------------------------------------

def store_demand_forecast(src: Sources, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Daily rentals per copy's store for the horizon after the last rental day.

    Seasonal-naive with trend: each future day gets the mean of the same weekday
    over the last history_weeks weeks, scaled by the ratio of the last four
    weeks to the four weeks before them.
    """
    r = current_rentals(src.rental).join(src.inventory.select("inventory_id", "store_id"), "inventory_id")
    daily = r.groupBy("store_id", F.to_date("rental_date").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    last = daily.agg(F.max("date")).first()[0]
    stores = daily.select("store_id").distinct().withColumn("last_day", F.lit(last))
    window_days = history_weeks * 7
    # Every store x day of the history window, zero-filled.
    grid = stores.select(
        "store_id", "last_day",
        F.explode(F.sequence(F.date_sub("last_day", window_days - 1), F.col("last_day"))).alias("date"))
    hist = grid.join(daily, ["store_id", "date"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    age = F.datediff("last_day", "date")
    trend = hist.groupBy("store_id").agg(
        F.sum(F.when(age < 28, F.col("n"))).alias("_recent"),
        F.sum(F.when((age >= 28) & (age < 56), F.col("n"))).alias("_before"))
    trend = trend.select("store_id", F.when(F.col("_before") > 0, F.col("_recent") / F.col("_before"))
                         .otherwise(F.lit(1.0)).alias("trend"))
    by_weekday = hist.groupBy("store_id", F.dayofweek("date").alias("weekday")).agg(F.avg("n").alias("level"))
    future = stores.select(
        "store_id", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias(
            "date"))
    out = future.withColumn("weekday", F.dayofweek("date")).join(by_weekday, ["store_id", "weekday"], "left").join(
        trend, "store_id", "left")
    return out.select("store_id", "date",
                      (F.coalesce("level", F.lit(0.0)) * F.coalesce("trend", F.lit(1.0))).alias("forecast_rentals"))
