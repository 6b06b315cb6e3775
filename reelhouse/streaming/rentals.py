"""Streaming jobs over the rental and payment change extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.sources.schemas import SOURCE_SCHEMAS
from reelhouse.sources.tables import Sources
from reelhouse.streaming.landing import file_stream, latest_updates


_RENTAL_COLUMNS = ("rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
                   "last_update")
_STATE_TABLE_SCHEMA = ("rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
                       "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz, versions int, "
                       "batch_id long")


def start_rental_changes(spark: SparkSession, rental_path: str, work_dir: str, available_now: bool = True,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert the rental change stream into a current-state table keyed by rental_id.

    A stateful aggregation per rental keeps the version with the greatest
    last_update and the set of distinct last_update values seen, so an older
    version arriving late never wins and exact repeats change nothing. Each
    micro-batch appends the changed rentals' current rows tagged with its batch
    id; the checkpoint makes a restart resume where it stopped, and a replayed
    batch only rewrites identical rows.
    """
    stream = file_stream(spark, rental_path, SOURCE_SCHEMAS["rental"], files_per_trigger)
    current = stream.groupBy("rental_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in _RENTAL_COLUMNS if c != "rental_id"]), "last_update").alias("row"),
        F.collect_set("last_update").alias("seen"))
    log = f"{work_dir}/rental_state_updates"

    def append_state(batch: DataFrame, batch_id: int) -> None:
        batch.select("rental_id", *[F.col("row")[c].alias(c) for c in _RENTAL_COLUMNS if c != "rental_id"],
                     F.size("seen").cast("int").alias("versions"),
                     F.lit(batch_id).cast("long").alias("batch_id")).write.mode("append").parquet(log)

    writer = current.writeStream.outputMode("update").foreachBatch(append_state).option(
        "checkpointLocation", f"{work_dir}/_checkpoints/rental")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rental_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current-state table: per rental the newest upserted row."""
    updates = spark.read.schema(_STATE_TABLE_SCHEMA).parquet(f"{work_dir}/rental_state_updates")
    return latest_updates(updates, ["rental_id"]).select(*_RENTAL_COLUMNS, "versions")


def rental_changes_stream(spark: SparkSession, rental_path: str, work_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available in the extract stream, then return the current state."""
    start_rental_changes(spark, rental_path, work_dir, True, files_per_trigger).awaitTermination()
    return current_rental_table(spark, work_dir)


_EPOCH = dt.datetime(1970, 1, 1)
_CONTRIBUTION_SCHEMA = "rental_id long, day int, cents long, n_rows long, batch_id long"


def _micros(c):
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def _sale_events(spark: SparkSession, rental_path: str, payment_path: str, dims: Sources) -> DataFrame:
    """Rental versions and payments as one stream of per-rental events.

    Each rental version carries whether it can make sales at all: its copy's
    film exists and its staff member's store exists (static tables, joined to
    the stream without holding state).
    """
    copies = dims.inventory.select("inventory_id", "film_id").join(dims.film.select("film_id"), "film_id",
                                                                   "left_semi").select(
        "inventory_id", F.lit(True).alias("_copy_ok"))
    desks = dims.staff.select("staff_id", "store_id").join(dims.store.select("store_id"), "store_id",
                                                           "left_semi").select(
        "staff_id", F.lit(True).alias("_desk_ok"))
    rentals = (
        file_stream(spark, rental_path, SOURCE_SCHEMAS["rental"])
        .join(copies, "inventory_id", "left").join(desks, "staff_id", "left")
        .select("rental_id", _micros(F.col("last_update")).alias("version"),
                F.unix_date(F.to_date("return_date")).alias("return_day"),
                (F.col("_copy_ok").isNotNull() & F.col("_desk_ok").isNotNull()).alias("qualifies"),
                F.lit(None).cast("long").alias("payment_id"), F.lit(None).cast("long").alias("cents"))
    )
    payments = (
        file_stream(spark, payment_path, SOURCE_SCHEMAS["payment"]).where(F.col("rental_id").isNotNull())
        .select("rental_id", F.lit(None).cast("long").alias("version"), F.lit(None).cast("int").alias("return_day"),
                F.lit(None).cast("boolean").alias("qualifies"), "payment_id",
                (F.col("amount") * 100).cast("long").alias("cents"))
    )
    return rentals.unionByName(payments)


def start_sales_by_date(spark: SparkSession, rental_path: str, payment_path: str, dims: Sources, work_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain each rental's contribution to the daily sales report as rentals and payments stream in.

    A stateful aggregation keyed by rental keeps the newest version (by
    last_update, never by arrival) and the set of distinct payments, so late
    or repeated rows, and payments that arrive before their rental's returned
    version, are all handled; there is no watermark, so nothing is dropped
    for lateness. Every micro-batch appends the changed rentals' contributions
    (return day, amount, payment count) tagged with its batch id; a replayed
    batch writes the same rows again, which readers collapse.
    """
    events = _sale_events(spark, rental_path, payment_path, dims)
    per_rental = events.groupBy("rental_id").agg(
        F.max_by(F.struct("return_day", "qualifies"), "version").alias("current"),
        F.collect_set(F.when(F.col("payment_id").isNotNull(), F.struct("payment_id", "cents"))).alias("paid"))
    log = f"{work_dir}/sales_contributions"

    def append_contributions(batch: DataFrame, batch_id: int) -> None:
        sells = F.col("current.qualifies") & F.col("current.return_day").isNotNull() & (F.size("paid") > 0)
        batch.select(
            "rental_id", F.when(sells, F.col("current.return_day")).alias("day"),
            F.aggregate("paid", F.lit(0).cast("long"), lambda acc, p: acc + p["cents"]).alias("cents"),
            F.size("paid").cast("long").alias("n_rows"), F.lit(batch_id).cast("long").alias("batch_id"),
        ).write.mode("append").parquet(log)

    writer = per_rental.writeStream.outputMode("update").foreachBatch(append_contributions).option(
        "checkpointLocation", f"{work_dir}/_checkpoints/sales")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sales_by_date_now(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current daily totals from the newest contribution of every rental."""
    contributions = spark.read.schema(_CONTRIBUTION_SCHEMA).parquet(f"{work_dir}/sales_contributions")
    current = latest_updates(contributions, ["rental_id"]).where(F.col("day").isNotNull())
    totals = current.groupBy("day").agg(F.sum("cents").alias("cents"))
    date = F.date_from_unix_date("day")
    return totals.select(
        (F.col("cents").cast("decimal(20,0)") / F.lit(100)).cast("decimal(15,2)").alias("revenue"),
        F.month(date).alias("month"), date.alias("date")).orderBy("month", "date")


def streaming_sales_by_date(spark: SparkSession, rental_path: str, payment_path: str, dims: Sources,
                            work_dir: str) -> DataFrame:
    """Process everything available on both streams, then return the daily totals."""
    start_sales_by_date(spark, rental_path, payment_path, dims, work_dir, True).awaitTermination()
    return sales_by_date_now(spark, work_dir)
