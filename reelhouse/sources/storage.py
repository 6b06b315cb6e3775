"""Table storage on plain Parquet with all-or-nothing batches, for warehouses and the rental desk.

A folder holds one sub-folder per table, an ``_attempts`` table of
batch numbers started and a ``_commits`` table.
Every job writes its new rows for each table under ``batch_id=<n>`` and,
only after all tables are written, appends one row for batch n to
``_commits``. Readers see only committed batches, so a run stopped mid-write
leaves nothing visible, and a rerun takes a fresh batch number instead of
touching the partial one. Nothing is ever updated in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.writes import conform
from reelhouse.plans.layouts import TABLES

_COMMITS = "_commits"
_RESET = "_reset"  # in a commit record: readers ignore this batch and all before it
_COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_added", T.LongType(), False),
])


def _table_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(_COMMIT_SCHEMA).parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # only an absent folder counts as empty
            raise
        return False


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    path = _table_dir(root, _COMMITS)
    if not path_exists(spark, path):
        return []
    commits = spark.read.schema(_COMMIT_SCHEMA).parquet(path).select("batch_id", "table_name").distinct().collect()
    emptied = max((r[0] for r in commits if r[1] == _RESET), default=-1)
    return sorted({r[0] for r in commits if r[0] > emptied})


_ATTEMPTS = "_attempts"
_ATTEMPT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("started_at", T.TimestampNTZType(), False),
])


def _all_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch numbers ever started in this warehouse, committed or not (two tiny tables, no data scan)."""
    seen: set[int] = set(committed_batches(spark, root))
    path = _table_dir(root, _ATTEMPTS)
    if path_exists(spark, path):
        seen |= {r[0] for r in spark.read.schema(_ATTEMPT_SCHEMA).parquet(path).select("batch_id").collect()}
    return sorted(seen)


def _record_attempt(spark: SparkSession, root: str, batch_id: int) -> None:
    now = _dt.datetime.now().replace(microsecond=0)
    spark.createDataFrame([(batch_id, now)], _ATTEMPT_SCHEMA).coalesce(1).write.mode("append").parquet(
        _table_dir(root, _ATTEMPTS))


def warehouse_create(spark: SparkSession, root: str, layout: str) -> dict[str, DataFrame]:
    """Create the empty tables of a layout and return them."""
    specs = TABLES[layout]
    if committed_batches(spark, root):
        raise FileExistsError(f"{root} already holds a warehouse")
    _write_batch(spark, root, layout, {s.name: spark.createDataFrame([], s.schema) for s in specs},
                 next_batch_id(spark, root, layout))
    return read_warehouse(spark, root, layout)


def warehouse_reset(spark: SparkSession, root: str, layout: str) -> dict[str, DataFrame]:
    """Empty a warehouse in place: a record hides all earlier batches from readers; no file is deleted."""
    batch_id = next_batch_id(spark, root, layout)
    _record_attempt(spark, root, batch_id)
    now = _dt.datetime.now().replace(microsecond=0)
    spark.createDataFrame([(batch_id, now, _RESET, 0)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        _table_dir(root, _COMMITS))
    return read_warehouse(spark, root, layout)


def read_warehouse(spark: SparkSession, root: str, layout: str) -> dict[str, DataFrame]:
    """Committed rows of every table; an absent warehouse reads as empty tables."""
    batches = committed_batches(spark, root)
    out: dict[str, DataFrame] = {}
    for s in TABLES[layout]:
        if not batches:
            out[s.name] = spark.createDataFrame([], s.schema)
            continue
        path = _table_dir(root, s.name)
        if not path_exists(spark, path):  # no batch has had rows for it
            out[s.name] = spark.createDataFrame([], s.schema)
            continue
        df = spark.read.schema(s.schema.add("batch_id", T.LongType())).parquet(path)
        out[s.name] = df.where(F.col("batch_id").isin(batches)).drop("batch_id")
    return out


def next_batch_id(spark: SparkSession, root: str, layout: str) -> int:
    """A batch number never used before in this warehouse, committed or not.

    Every staged batch is recorded before its rows are written, and the chosen
    number is also probed directly and skipped while any table has its folder.
    """
    n = max(_all_batches(spark, root), default=0) + 1
    while any(path_exists(spark, f"{_table_dir(root, s.name)}/batch_id={n}") for s in TABLES[layout]):
        n += 1
    return n


def stage_batch(spark: SparkSession, root: str, layout: str, rows: dict[str, DataFrame],
                batch_id: int) -> dict[str, DataFrame]:
    """Write one batch of new rows without committing it; return the staged rows.

    Tables without an entry in ``rows`` get none. Readers do not see a staged
    batch until commit_batch runs.
    """
    _record_attempt(spark, root, batch_id)
    staged: dict[str, DataFrame] = {}
    for s in TABLES[layout]:
        if s.name not in rows:
            continue
        target = f"{_table_dir(root, s.name)}/batch_id={batch_id}"
        conform(rows[s.name], s.schema).write.mode("errorifexists").parquet(target)
        staged[s.name] = spark.read.schema(s.schema).parquet(target)
    return staged


def commit_batch(spark: SparkSession, root: str, batch_id: int, staged: dict[str, DataFrame],
                 replace: bool = False) -> dict[str, int]:
    """Make a staged batch visible by appending its commit record.

    With ``replace``, the same record hides all earlier batches.
    """
    counts = {name: df.count() for name, df in staged.items()}
    now = _dt.datetime.now().replace(microsecond=0)
    records = [(batch_id, now, t, n) for t, n in counts.items()]
    if replace:
        records.append((batch_id - 1, now, _RESET, 0))
    marker = spark.createDataFrame(records, _COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(_table_dir(root, _COMMITS))
    return counts


def _write_batch(spark: SparkSession, root: str, layout: str, rows: dict[str, DataFrame],
                 batch_id: int) -> dict[str, int]:
    return commit_batch(spark, root, batch_id, stage_batch(spark, root, layout, rows, batch_id))


def append_batch(spark: SparkSession, root: str, layout: str, rows: dict[str, DataFrame]) -> dict[str, int]:
    """Write one batch of new rows to every table of a layout, then commit it."""
    return _write_batch(spark, root, layout, rows, next_batch_id(spark, root, layout))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table once to a new folder and read it back (cuts the lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
