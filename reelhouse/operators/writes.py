"""Table write semantics on plain Parquet: inserts that skip keys, keyed updates and
consecutive surrogate keys.

All of them are DataFrame -> DataFrame functions; nothing here touches storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33.
_ROW_BITS = 33


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast rows to a target schema, as an INSERT ... SELECT does."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """The target with rows appended after casting them to the target's types."""
    return target.unionByName(conform(rows, target.schema))


def insert_if_absent(rows: DataFrame, existing: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows whose key is not stored yet (NOT EXISTS). Duplicates within rows survive."""
    if existing is None:
        return rows
    return rows.join(existing.select(*key), list(key), "left_anti")


def insert_skip_conflicts(rows: DataFrame, existing: DataFrame | None, key: Sequence[str],
                          order_by: Sequence[Column | str]) -> DataFrame:
    """Rows whose key is not stored yet, keeping the first row per key in order_by (ON CONFLICT DO NOTHING)."""
    fresh = insert_if_absent(rows, existing, key)
    first = Window.partitionBy(*key).orderBy(*order_by)
    return fresh.withColumn("_conflict_rank", F.row_number().over(first)).where("_conflict_rank = 1").drop(
        "_conflict_rank")


def update_by_key(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """UPDATE target SET columns = changes.columns WHERE key matches; unmatched keys stay as they are.

    changes must hold at most one row per key. A matched change may set NULL.
    """
    renamed = changes.select(F.col(key), F.lit(True).alias("_matched"),
                             *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(renamed, key, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def assign_keys(rows: DataFrame, id_col: str, order_by: Sequence[str], start: int | Column = 1,
                num_buckets: int | None = None) -> DataFrame:
    """Number rows start, start+1, ... in ascending order_by, with no gaps (SERIAL / RETURNING).

    order_by must be a total order over rows. Rows are range-partitioned on it and
    sorted within each partition, so every partition holds one contiguous slice of
    the order. Each row's position in its slice comes from
    monotonically_increasing_id; the slice sizes (one row per partition) are summed
    into offsets and broadcast back. The tagged rows are checkpointed to the shared
    checkpoint folder first, so the numbering cannot change if a task is retried.
    Numbers do not depend on how the input was partitioned.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        rows.repartitionByRange(buckets, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select("*",
                F.shiftright(F.col("_mid"), _ROW_BITS).alias("_slice"),
                F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1).alias("_pos"))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven bound, safe to broadcast.
    offsets = (
        tagged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
        .select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_slice")
        .withColumn(id_col, (first + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_slice", "_pos", "_offset")
    )


def get_or_create(requests: DataFrame, known: DataFrame, name_col: str, id_col: str,
                  order_col: str) -> tuple[DataFrame, DataFrame]:
    """Look names up in a dimension and create the missing ones (SELECT ... INTO, else INSERT ... RETURNING).

    requests holds name_col and order_col (the order requests are applied in);
    known holds (name_col, id_col) pairs, names possibly repeated. Each request
    gets the lowest known id of its name; a name not known gets a new id after
    the largest known id, numbered in order of the first request naming it.
    Returns (requests with id_col, new entries with name_col, id_col and the
    first request's order value as ``first_<order_col>``).
    """
    lookup = known.groupBy(name_col).agg(F.min(id_col).alias(id_col))
    resolved = requests.join(lookup, name_col, "left")
    top = known.agg(F.max(id_col)).first()[0] or 0
    first_col = f"first_{order_col}"
    missing = resolved.where(F.col(id_col).isNull()).groupBy(name_col).agg(F.min(order_col).alias(first_col))
    created = assign_keys(missing, id_col, [first_col], start=top + 1)
    filled = resolved.join(created.select(name_col, F.col(id_col).alias("_created_id")), name_col, "left")
    filled = filled.withColumn(id_col, F.coalesce(F.col(id_col), F.col("_created_id"))).drop("_created_id")
    return filled, created
