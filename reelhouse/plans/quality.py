"""Source data quality: ingest with declared schemas, key and reference checks, current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.checks import key_text
from reelhouse.operators.current import RENTAL_COLUMNS
from reelhouse.sources import storage
from reelhouse.sources.replica import BUCKET_KEYS, Replica
from reelhouse.sources.schemas import SOURCE_KEYS, SOURCE_REFERENCES, SOURCE_SCHEMAS
from reelhouse.sources.tables import Sources, read_source, verify_schemas

RAW_TABLES = tuple(SOURCE_SCHEMAS)


def source_ingest(spark: SparkSession, base_dir: str, staged_dir: str) -> DataFrame:
    """Verify every raw table against its declared schema, stage a copy of each, report row counts.

    All schemas are checked before anything is written, so one drifted file
    stops the whole ingest. Counts come from the staged copies.
    """
    verify_schemas(spark, base_dir, RAW_TABLES)
    parts = []
    for name in RAW_TABLES:
        staged = storage.save_table(read_source(spark, base_dir, name, verify=False), f"{staged_dir}/{name}")
        # One pass: collapse equal rows, then count rows and groups.
        groups = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(groups.agg(F.sum("_copies").cast("bigint").alias("rows_read"),
                                F.count(F.lit(1)).alias("rows_distinct"))
                     .select(F.lit(name).alias("table_name"), "rows_read", "rows_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_key_violations(src: Sources) -> DataFrame:
    """Natural keys that are NULL or shared by two or more distinct rows, per raw table."""
    parts = []
    for name, key in SOURCE_KEYS.items():
        rows = src[name].distinct()
        counted = rows.groupBy(key_text(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        bad = counted.where(F.col("key_value").isNull() | (F.col("n_rows") >= 2))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_orphan_references(src: Sources) -> DataFrame:
    """Non-NULL references naming no parent row, counted over distinct child rows."""
    parts = []
    for child, column, parent, parent_key in SOURCE_REFERENCES:
        rows = src[child].distinct().where(F.col(column).isNotNull())
        parents = src[parent].select(F.col(parent_key).alias(column)).distinct()
        orphans = rows.join(parents, column, "left_anti").groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows"))
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                    F.lit(parent).alias("parent_table"), "value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rental_replica(spark: SparkSession, root: str, bucket_keys: int = BUCKET_KEYS) -> Replica:
    """The stored current state of all rentals."""
    return Replica(spark, root, SOURCE_SCHEMAS["rental"], "rental_id", "last_update", bucket_keys)


def rental_current_state(src: Sources, replica: Replica) -> DataFrame:
    """Merge the extract into the replica; one row per rental with how many versions of it were captured."""
    replica.merge(src.rental)
    return replica.read().select(*RENTAL_COLUMNS, F.size("captured").alias("versions"))


def rental_replica_sync(src: Sources, replica: Replica, since: dt.datetime) -> DataFrame:
    """Bring the replica up to date with the rows captured at or after ``since``; one row per changed rental.

    An empty replica is first filled with what was captured before.
    """
    is_new = F.col("last_update") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz")
    if replica.read().isEmpty():
        replica.merge(src.rental.where(~is_new))
    return replica.merge(src.rental.where(is_new)).select(
        "rental_id", F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        F.col("old.return_date").alias("old_return_date"), "return_date", "last_update")


SOURCE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS rows_distinct" for n in RAW_TABLES)


def _key_sql(name: str, key: tuple[str, ...]) -> str:
    text = " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    return (f"SELECT '{name}' AS table_name, {text} AS key_value, count(*) AS n_rows "
            f"FROM (SELECT DISTINCT * FROM {name}) GROUP BY 2 HAVING {text} IS NULL OR count(*) >= 2")


SOURCE_KEY_VIOLATIONS_SQL = " UNION ALL ".join(_key_sql(n, k) for n, k in SOURCE_KEYS.items())

SOURCE_ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, {col} AS value, "
    f"count(*) AS n_rows FROM (SELECT DISTINCT * FROM {c}) WHERE {col} IS NOT NULL "
    f"AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pk in SOURCE_REFERENCES)

RENTAL_CURRENT_STATE_SQL = """
SELECT * EXCLUDE (version_rank, n) , CAST(n AS INT) AS versions FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS version_rank,
         count(DISTINCT last_update) OVER (PARTITION BY rental_id) AS n
  FROM rental) WHERE version_rank = 1
"""

RENTAL_REPLICA_SYNC_SQL = """
WITH later AS (
  SELECT * FROM rental WHERE last_update >= TIMESTAMP '2024-07-01'
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
held AS (
  SELECT * FROM rental WHERE last_update < TIMESTAMP '2024-07-01'
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT l.rental_id, CASE WHEN h.rental_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       h.return_date AS old_return_date, l.return_date, l.last_update
FROM later l LEFT JOIN held h ON l.rental_id = h.rental_id
"""
