"""A stored copy of a table, brought up to date by key.

Rows lie in buckets of neighbouring keys, so a bucket never outgrows a task and
changes to recent rows touch few of them. A merge reads the buckets that hold
changed keys, writes new files for those that really change, and then commits
with one small file that says which run's files each bucket is now made of. A
run that stops earlier changes nothing for readers; running it again merges the
same rows again. One merge may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.storage import path_exists

BUCKET_KEYS = 1 << 20
_COMMIT = "version long, run string, bucket long"


class Replica:
    """The newest version of each row, and when each of its versions was captured."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, newest: str,
                 bucket_keys: int = BUCKET_KEYS):
        self.spark, self.root, self.key, self.newest, self.bucket_keys = spark, root.rstrip("/"), key, newest, bucket_keys
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField("captured", T.ArrayType(schema[newest].dataType))])

    def _commits(self) -> DataFrame:
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _COMMIT)
        return self.spark.read.schema(_COMMIT).parquet(path)

    def _bucket(self) -> Column:
        return F.floor(F.col(self.key) / self.bucket_keys)

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        """As many values at most as the table has folders, which Spark lists on the driver anyway."""
        return [r[0] for r in rows.select(self._bucket().alias("b")).distinct().collect()]

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of these buckets, or all, with ``captured``: the distinct capture times seen."""
        newest = self._commits().groupBy("bucket").agg(F.max_by("run", "version").alias("run"))
        wanted = None if buckets is None else set(buckets)
        paths = [f"{self.root}/rows/run={run}/bucket={bucket}" for bucket, run in newest.collect()
                 if wanted is None or bucket in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, extract: DataFrame) -> DataFrame:
        """Take in captured versions, in any order and repeated; returns the rows they change.

        Each comes as it is now, with ``old``, the row it replaces; NULL for new ones.
        """
        extract = extract.where(F.col(self.key).isNotNull())
        run = uuid.uuid4().hex
        row = F.struct(*self.columns)
        fresh = extract.groupBy(self.key).agg(
            F.max_by(row, self.newest).alias("_new"), F.collect_set(self.newest).alias("_seen"))
        held = self.read(self._buckets_of(extract)).select(
            self.key, row.alias("old"), F.col("captured").alias("_known"))
        newer = F.col("old").isNull() | (F.col(f"_new.{self.newest}") > F.col(f"old.{self.newest}"))
        both = fresh.join(held, self.key, "left").withColumn(
            "captured", F.array_sort(F.array_union("_seen", F.coalesce("_known", F.array_except("_seen", "_seen")))))
        changed = both.where(F.col("old").isNull() | (F.size("captured") > F.size("_known"))).select(
            F.when(newer, F.col("_new")).otherwise(F.col("old")).alias("now"), "captured", "old", newer.alias("newer"))
        path = f"{self.root}/changes/run={run}"
        changed.select("now.*", "captured", "old", "newer").write.parquet(path)
        changes = self.spark.read.parquet(path)
        buckets = self._buckets_of(changes)
        if buckets:
            kept = self.read(buckets).join(changes.select(self.key), self.key, "left_anti")
            kept.unionByName(changes.select(*self.schema.fieldNames())).withColumn("bucket", self._bucket()).repartition(
                "bucket").sortWithinPartitions("bucket", self.key).write.partitionBy("bucket").parquet(
                f"{self.root}/rows/run={run}")
            version = (self._commits().agg(F.max("version")).first()[0] or 0) + 1
            self.spark.createDataFrame([(version, run, b) for b in buckets], _COMMIT).coalesce(1).write.mode(
                "append").parquet(f"{self.root}/_commits")
        return changes.where("newer").select(*self.columns, "old")
