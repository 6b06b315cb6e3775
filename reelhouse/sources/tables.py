"""Reading the raw extracts with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as pa_fs
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from reelhouse.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _footers(declared: dict[str, dict[str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For tasks: how each file's columns differ from its table's; NULL where pyarrow doesn't know the file system."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[str | None] = []
            for table, file in zip(*batch.to_pydict().values(), strict=True):
                try:
                    system, path = pa_fs.FileSystem.from_uri(file)
                except pa.ArrowInvalid:
                    found.append(None)
                    continue
                actual = from_arrow_schema(parquet.read_schema(path, filesystem=system), prefer_timestamp_ntz=True)
                found.append(_difference(_shape(actual), declared[table]))
            yield pa.record_batch({"file": batch.column("file"), "difference": pa.array(found, pa.string())})

    return compare


def _difference(actual: dict[str, str], wanted: dict[str, str]) -> str:
    if actual == wanted:
        return ""
    retyped = sorted(c for c in set(wanted) & set(actual) if wanted[c] != actual[c])
    return (f"missing={sorted(set(wanted) - set(actual))} unexpected={sorted(set(actual) - set(wanted))} "
            f"retyped={[(c, actual[c], wanted[c]) for c in retyped]}")


# Tables already checked in this process, by path and the exact set of files listed.
_VERIFIED: set[tuple[str, int]] = set()


def verify_schemas(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Raise SchemaMismatch unless every file of these tables has exactly the declared columns and types.

    One job reads the Parquet footers of all files, wherever columns stand in them. A table
    whose listing hasn't changed since its last check is skipped. Where only
    Spark can open the files, it merges their schemas instead, which finds
    columns that are new or of another type anywhere, or missing everywhere.
    """
    files: list[tuple[str, str]] = []
    checked = set()
    for name in names:
        path = table_path(base_dir, name)
        listed = sorted(spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path).inputFiles())
        key = (path, hash(tuple(listed)))
        if key not in _VERIFIED:
            checked.add(key)
            files += [(name, file) for file in listed]
    if not files:
        return
    declared = {name: _shape(SOURCE_SCHEMAS[name]) for name, _ in files}
    rows = spark.createDataFrame(files, "name string, file string").mapInArrow(
        _footers(declared), "file string, difference string").where("difference IS NULL OR difference != ''").collect()
    wrong = {r["file"]: r["difference"] for r in rows if r["difference"]}
    unopened = {r["file"] for r in rows if r["difference"] is None}
    for name in {name for name, file in files if file in unopened}:
        merged = spark.read.option("mergeSchema", True).parquet(table_path(base_dir, name)).schema
        if difference := _difference(_shape(merged), declared[name]):
            wrong[table_path(base_dir, name)] = difference
    if wrong:
        raise SchemaMismatch("; ".join(f"{file}: {difference}" for file, difference in sorted(wrong.items())))
    _VERIFIED.update(checked)


def read_source(spark: SparkSession, base_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read one raw table under its declared schema, which all of its files must have."""
    if verify:
        verify_schemas(spark, base_dir, [name])
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(base_dir, name))


class Sources:
    """Lazy accessor for the raw tables in one folder: ``src.rental``, ``src["film"]``."""

    def __init__(self, spark: SparkSession, base_dir: str, verify: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.verify = verify
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.base_dir, name, self.verify)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def override(self, **frames: DataFrame) -> "Sources":
        """A copy whose named tables are replaced, e.g. by the outcome of a batch job."""
        other = Sources(self.spark, self.base_dir, self.verify)
        other._frames = {**self._frames, **frames}
        return other
