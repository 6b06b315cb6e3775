"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.session import scratch_path


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, purpose: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under spark.checkpoint.dir and read it back.

    Later steps read the files instead of repeating the work, and lost
    executors cost a reread, not a recomputation. With ``free_shuffles``, Spark
    deletes the shuffle files behind ``df`` once it is written, instead of when
    the driver next collects its garbage.
    """
    path, conf = scratch_path(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
