"""Load a whole snowflake warehouse anew, setting bad rows aside instead of refusing the load.

Tables are checked in load order. A row whose parent is missing, or has itself
been set aside, is set aside too, so the loaded tables hold together. What is
set aside goes to a quarantine table together with the checks it failed. One
commit record replaces all earlier rows by the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.checks import COLUMN_LIMIT, FOREIGN_KEY, PRIMARY_KEY, key_text
from reelhouse.plans import layouts as L
from reelhouse.plans import warehouse as W
from reelhouse.session import scratch_path
from reelhouse.sources import storage
from reelhouse.sources.tables import Sources

# The other loaders make one row per key.
_MAY_REPEAT_KEYS = (L.DIM_FILM_SNOWFLAKE.name,)


def failed_checks(rows: DataFrame, spec: L.TableSpec, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failed``, an array of (check, column_name); ``loaded`` has the tables before this one."""
    bad = {(COLUMN_LIMIT, c): F.length(F.rtrim(F.col(c))) > n for c, n in spec.limits.items()}
    if spec.name in _MAY_REPEAT_KEYS:
        key = list(spec.primary_key)
        repeated = rows.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1").withColumn("_repeated", F.lit(True))
        rows = rows.join(repeated.drop("_n"), key, "left")
        bad[PRIMARY_KEY, ",".join(key)] = F.col("_repeated")
    for column, table, parent_key in spec.references:
        parents = loaded[table].select(F.col(parent_key).alias(column)).distinct()
        rows = rows.join(parents.withColumn(f"_has_{column}", F.lit(True)), column, "left")
        bad[FOREIGN_KEY, column] = F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()
    failed = F.array(*[F.when(F.coalesce(is_bad, F.lit(False)), F.struct(
        F.lit(check).alias("check"), F.lit(column).alias("column_name"))) for (check, column), is_bad in bad.items()])
    none = F.array().cast("array<struct<check: string, column_name: string>>")
    return rows.select(*spec.schema.fieldNames(), (F.array_compact(failed) if bad else none).alias("failed"))


def rebuild(spark: SparkSession, src: Sources, root: str) -> DataFrame:
    """Replace the warehouse at ``root``; returns its quarantine table, a row per failed check with the row as JSON."""
    work = scratch_path(spark, "rebuild")
    loaded: dict[str, DataFrame] = {}
    aside = []
    for name, rows in W.build_layout(src, L.SNOWFLAKE).items():
        spec = L.spec(L.SNOWFLAKE, name)
        judged = storage.save_table(failed_checks(rows, spec, loaded), f"{work}/{name}")
        loaded[name] = judged.where(F.size("failed") == 0).drop("failed")
        aside.append(judged.where(F.size("failed") > 0).select(
            F.explode("failed").alias("f"), F.lit(name).alias("table_name"), key_text(spec.row_key).alias("key_value"),
            F.to_json(F.struct(*spec.schema.fieldNames())).alias("row")).select(
            "f.check", "table_name", "f.column_name", "key_value", "row"))
    quarantine = aside[0]
    for more in aside[1:]:
        quarantine = quarantine.unionByName(more)
    batch = storage.next_batch_id(spark, root, L.REBUILT)
    staged = storage.stage_batch(spark, root, L.REBUILT, {**loaded, L.QUARANTINE.name: quarantine}, batch)
    storage.commit_batch(spark, root, batch, staged, replace=True)
    return storage.read_warehouse(spark, root, L.REBUILT)[L.QUARANTINE.name]


# Reference SQL (DuckDB dialect): the loaders' rows, checked table by table.

WAREHOUSE_REBUILD_SQL = f"""
WITH category AS (SELECT *, length(rtrim(name)) > 25 AS long_name FROM ({W.SNOWFLAKE_CATEGORY_SQL})),
store AS (SELECT *, length(rtrim(city)) > 50 AS long_city, length(rtrim(country)) > 50 AS long_country
          FROM ({W.WAREHOUSE_STORE_SQL})),
film AS (
  SELECT *, count(*) OVER (PARTITION BY film_id) > 1 AS repeated, length(rtrim(title)) > 255 AS long_title,
         category_id NOT IN (SELECT category_id FROM category WHERE NOT long_name) AS no_category
  FROM ({W.SNOWFLAKE_FILM_SQL})),
good_film AS (SELECT film_id FROM film WHERE NOT (repeated OR long_title OR no_category)),
actor AS (
  SELECT *, length(rtrim(first_name)) > 45 AS long_first, length(rtrim(last_name)) > 45 AS long_last,
         film_id NOT IN (SELECT film_id FROM good_film) AS no_film
  FROM ({W.ACTOR_BRIDGE_SQL})),
fact AS (
  SELECT *, film_id NOT IN (SELECT film_id FROM good_film) AS no_film,
         store_id NOT IN (SELECT store_id FROM store WHERE NOT (long_city OR long_country)) AS no_store,
         time_id NOT IN (SELECT time_id FROM ({W.WAREHOUSE_TIME_SQL})) AS no_time
  FROM ({W.SNOWFLAKE_FACT_SQL}))
SELECT 'column_limit' AS "check", 'dim_category' AS table_name, 'name' AS column_name,
       CAST(category_id AS VARCHAR) AS key_value FROM category WHERE long_name
UNION ALL SELECT 'column_limit', 'dim_store', 'city', CAST(store_id AS VARCHAR) FROM store WHERE long_city
UNION ALL SELECT 'column_limit', 'dim_store', 'country', CAST(store_id AS VARCHAR) FROM store WHERE long_country
UNION ALL SELECT 'primary_key', 'dim_film', 'film_id', film_id || ',' || category_id FROM film WHERE repeated
UNION ALL SELECT 'column_limit', 'dim_film', 'title', film_id || ',' || category_id FROM film WHERE long_title
UNION ALL SELECT 'foreign_key', 'dim_film', 'category_id', film_id || ',' || category_id FROM film WHERE no_category
UNION ALL SELECT 'column_limit', 'bridge_actor', 'first_name', actor_id || ',' || film_id FROM actor WHERE long_first
UNION ALL SELECT 'column_limit', 'bridge_actor', 'last_name', actor_id || ',' || film_id FROM actor WHERE long_last
UNION ALL SELECT 'foreign_key', 'bridge_actor', 'film_id', actor_id || ',' || film_id FROM actor WHERE no_film
UNION ALL SELECT 'foreign_key', 'fact_rental', 'film_id', CAST(payment_id AS VARCHAR) FROM fact WHERE no_film
UNION ALL SELECT 'foreign_key', 'fact_rental', 'store_id', CAST(payment_id AS VARCHAR) FROM fact WHERE no_store
UNION ALL SELECT 'foreign_key', 'fact_rental', 'time_id', CAST(payment_id AS VARCHAR) FROM fact WHERE no_time
"""
