"""Streaming jobs over the routine call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.text import norm_name
from reelhouse.plans import access
from reelhouse.plans import operations as ops
from reelhouse.sources import storage
from reelhouse.sources.schemas import SOURCE_SCHEMAS
from reelhouse.sources.tables import Sources
from reelhouse.streaming.landing import file_stream, land, latest_updates, read_landed

_CALLS = SOURCE_SCHEMAS["routine_calls"]


def _hour(at: Column) -> Column:
    """The hour a zoneless timestamp lies in, whatever the session's time zone."""
    return F.concat(F.substring(at.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def start_calls_per_hour(spark: SparkSession, calls_path: str, work_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Stateful hourly counts per routine, emitted in update mode as calls arrive.

    Repeated calls are dropped by call_id. There is no watermark, so a late
    call still lands in its own hour; the state holds one row per (routine,
    hour) plus the call ids seen.
    """
    calls = file_stream(spark, calls_path, _CALLS).dropDuplicates(["call_id"])
    hourly = calls.groupBy("routine", _hour(F.col("called_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.size(F.collect_set(norm_name(F.col("db_user")))).cast("bigint").alias("n_users"))
    log = f"{work_dir}/hourly_updates"

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(log)

    writer = hourly.writeStream.outputMode("update").foreachBatch(append_updates).option(
        "checkpointLocation", f"{work_dir}/_checkpoints/hourly")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def calls_per_hour_now(spark: SparkSession, work_dir: str) -> DataFrame:
    """Latest hourly totals emitted so far."""
    updates = spark.read.parquet(f"{work_dir}/hourly_updates")
    return latest_updates(updates, ["routine", "hour"]).select(
        "routine", F.col("hour").cast("timestamp_ntz").alias("hour"), "n_calls", "n_users")


def streaming_calls_per_hour(spark: SparkSession, calls_path: str, work_dir: str) -> DataFrame:
    start_calls_per_hour(spark, calls_path, work_dir, True).awaitTermination()
    return calls_per_hour_now(spark, work_dir)


def start_unauthorized_alerts(spark: SparkSession, calls_path: str, grants: DataFrame, work_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Alert once per call made without execute rights.

    The rights table comes from the declared grants (batch); each
    streamed call is joined to it, however large it is. Alerts go to an exactly-once Parquet log, so a restart never repeats one.
    """
    rights = access.execute_rights(grants).select(
        F.col("principal").alias("db_user"), "routine").distinct().withColumn("_allowed", F.lit(True))
    calls = file_stream(spark, calls_path, _CALLS).dropDuplicates(["call_id"]).select(
        "call_id", norm_name(F.col("db_user")).alias("db_user"), norm_name(F.col("routine")).alias("routine"),
        "called_at")
    denied = calls.join(rights, ["db_user", "routine"], "left").where(
        F.col("_allowed").isNull()).drop("_allowed")
    return land(denied, f"{work_dir}/alerts", f"{work_dir}/_checkpoints/alerts", available_now)


def streaming_unauthorized_calls(spark: SparkSession, calls_path: str, grants: DataFrame,
                                 work_dir: str) -> DataFrame:
    start_unauthorized_alerts(spark, calls_path, grants, work_dir, True).awaitTermination()
    schema = "call_id bigint, db_user string, routine string, called_at timestamp_ntz"
    return read_landed(spark, f"{work_dir}/alerts", schema).dropDuplicates(["call_id"])


_OUTCOME_SCHEMA = ("call_id long, rental_id long, status string, returned_at timestamp_ntz, fee decimal(10,2), "
                   "_inventory_id long, _customer_id long, _staff_id long, batch_id long")


def start_return_calls(spark: SparkSession, calls_path: str, src: Sources, work_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Decide return calls as they stream in, re-deciding only the rentals each micro-batch touches.

    Every micro-batch appends its calls to a call log, then recomputes the
    outcomes of all logged calls on the rentals named in the batch (in call_id
    order, so a lower call_id arriving late still takes precedence) and
    appends them tagged with the batch id. Readers take the newest outcome per
    call. A replayed batch appends identical rows, which collapse.
    """
    calls = file_stream(spark, calls_path, _CALLS).where(F.col("routine") == "register_return")
    log = f"{work_dir}/return_calls"
    outcomes = f"{work_dir}/return_outcomes"

    def decide(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(log)
        touched = batch.select("rental_id").where(F.col("rental_id").isNotNull()).distinct()
        logged = spark.read.schema(_CALLS).parquet(log)
        relevant = logged.join(touched, "rental_id", "left_semi").unionByName(
            batch.where(F.col("rental_id").isNull()))
        decided = ops.return_outcomes(src.override(routine_calls=relevant))
        decided.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(outcomes)

    writer = calls.writeStream.foreachBatch(decide).option("checkpointLocation", f"{work_dir}/_checkpoints/returns")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def returns_now(spark: SparkSession, src: Sources, work_dir: str, applied_dir: str) -> DataFrame:
    """Newest outcome of every return call so far; writes the rental and inventory rows they change to applied_dir."""
    updates = spark.read.schema(_OUTCOME_SCHEMA).parquet(f"{work_dir}/return_outcomes")
    decided = storage.save_table(latest_updates(updates, ["call_id"]), f"{applied_dir}/outcomes")
    rentals, inventory = ops.apply_returns(src.rental, src.inventory, decided)
    storage.save_table(rentals, f"{applied_dir}/rental")
    storage.save_table(inventory, f"{applied_dir}/inventory")
    return decided.select(*ops.OUTCOME_COLUMNS)


def streaming_register_returns(spark: SparkSession, calls_path: str, src: Sources, work_dir: str,
                               applied_dir: str) -> DataFrame:
    start_return_calls(spark, calls_path, src, work_dir, True).awaitTermination()
    return returns_now(spark, src, work_dir, applied_dir)


# Reference SQL (DuckDB dialect) for the final state of the hourly counts.

STREAMING_CALLS_PER_HOUR_SQL = """
SELECT routine, date_trunc('hour', called_at) AS hour, count(*) AS n_calls,
       count(DISTINCT lower(trim(db_user))) AS n_users
FROM (SELECT DISTINCT * FROM routine_calls) GROUP BY 1, 2
"""
