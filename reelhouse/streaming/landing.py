"""Reading extracts as streams and landing them exactly once.

A landed log is a Parquet file-sink folder: Spark records every committed
micro-batch in the folder's metadata log and readers only see committed
files, so a stream stopped at any point and restarted from its checkpoint
neither loses nor doubles rows. Late rows are landed like any others; no
watermark ever drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in a folder (or matching a glob pattern)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def single_file_pattern(path: str) -> str:
    """A glob that matches exactly one existing file, for streaming a single extract."""
    return f"{path[:-1]}[{path[-1]}]"


def land(stream: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = True,
         name: str | None = None) -> StreamingQuery:
    """Append the stream's rows to a Parquet log with exactly-once commits."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(log_dir)


def read_landed(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """Committed rows of a landed log (files of unfinished micro-batches are never listed)."""
    return spark.read.schema(schema).parquet(log_dir)


def latest_updates(updates: DataFrame, key: list[str]) -> DataFrame:
    """From an update-mode log tagged with batch_id, the newest row per key.

    A micro-batch replayed after a restart writes the same rows again, so
    repeats collapse and the log stays correct without deleting anything.
    """
    newest = updates.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return updates.join(newest, key + ["batch_id"]).drop("batch_id").distinct()
