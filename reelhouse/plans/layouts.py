"""Table specs of the two warehouse layouts: columns, keys, references and limits.

The snowflake layout keeps categories in their own dimension and loads one
fact row per payment. The star layout folds the category name into the film
dimension and loads one fact row per rental.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from reelhouse.sources.schemas import SOURCE_SCHEMAS

SNOWFLAKE = "snowflake"
STAR = "star"
LAYOUTS = (SNOWFLAKE, STAR)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType, bool], ...]  # (name, type, nullable)
    primary_key: tuple[str, ...]
    row_key: tuple[str, ...]  # what identifies a row in violation reports
    limits: dict[str, int] = field(default_factory=dict)  # string columns and their max length
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in self.columns])

    @property
    def required(self) -> list[str]:
        return [n for n, _, nullable in self.columns if not nullable]


_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()

DIM_CATEGORY = TableSpec(
    "dim_category", (("category_id", _L, False), ("name", _S, False)),
    ("category_id",), ("category_id",), {"name": 25})

DIM_STORE = TableSpec(
    "dim_store", (("store_id", _L, False), ("city", _S, False), ("country", _S, False)),
    ("store_id",), ("store_id",), {"city": 50, "country": 50})

DIM_TIME = TableSpec(
    "dim_time",
    (("time_id", _L, False), ("date", T.DateType(), False), ("day", _I, False), ("month", _I, False),
     ("year", _I, False)),
    ("time_id",), ("time_id",))

DIM_FILM_SNOWFLAKE = TableSpec(
    "dim_film", (("film_id", _L, False), ("category_id", _L, True), ("title", _S, False)),
    ("film_id",), ("film_id", "category_id"), {"title": 255},
    (("category_id", "dim_category", "category_id"),))

DIM_FILM_STAR = TableSpec(
    "dim_film", (("film_id", _L, False), ("category_name", _S, False), ("title", _S, False)),
    ("film_id",), ("film_id",), {"category_name": 150, "title": 255})

_BRIDGE_COLUMNS_HEAD = (("bridge_id", _L, False), ("actor_id", _L, True))
_NAMES = (("first_name", _S, False), ("last_name", _S, False))

BRIDGE_SNOWFLAKE = TableSpec(
    "bridge_actor", _BRIDGE_COLUMNS_HEAD + (("film_id", _L, True),) + _NAMES,
    ("bridge_id",), ("actor_id", "film_id"), {"first_name": 45, "last_name": 45},
    (("film_id", "dim_film", "film_id"),))

BRIDGE_STAR = TableSpec(
    "bridge_actor", _BRIDGE_COLUMNS_HEAD + (("film_id", _L, False),) + _NAMES,
    ("bridge_id",), ("actor_id", "film_id"), {"first_name": 45, "last_name": 45})

_FACT_COLUMNS = (
    ("rental_id", _L, True), ("film_id", _L, True), ("store_id", _L, True), ("time_id", _L, True),
    ("amount", T.DecimalType(5, 2), False), ("payment_id", _L, True),
)
_FACT_REFERENCES = (("store_id", "dim_store", "store_id"), ("time_id", "dim_time", "time_id"))

FACT_SNOWFLAKE = TableSpec(
    "fact_rental", _FACT_COLUMNS, (), ("payment_id",), {},
    (("film_id", "dim_film", "film_id"),) + _FACT_REFERENCES)

# The star layout joins the film source table, not its film dimension, when loading facts.
FACT_STAR = TableSpec(
    "fact_rental", tuple((n, t, False if n == "rental_id" else nl) for n, t, nl in _FACT_COLUMNS),
    ("rental_id",), ("rental_id",), {},
    (("film_id", "film", "film_id"),) + _FACT_REFERENCES)

# A rebuilt snowflake warehouse also keeps the rows that it set aside, once per check they failed.
REBUILT = "rebuilt"
QUARANTINE = TableSpec(
    "quarantine", (("check", _S, False), ("table_name", _S, False), ("column_name", _S, False), ("key_value", _S, True),
                   ("row", _S, False)), (), ("key_value",))

# What the rental desk's jobs have done since the extract: the outcome of each applied call, and new
# rows for the raw tables. Countries are listed, as one without an address is in no raw table.
DESK = "desk"

CALL_OUTCOME = TableSpec(
    "outcome",
    (("call_id", _L, False), ("routine", _S, False), ("status", _S, False), ("called_at", T.TimestampNTZType(), True),
     ("country_id", _L, True), ("city_id", _L, True), ("address_id", _L, True), ("customer_id", _L, True),
     ("rental_id", _L, True), ("rental_date", T.TimestampNTZType(), True), ("inventory_id", _L, True),
     ("staff_id", _L, True), ("fee", T.DecimalType(10, 2), True)),
    ("call_id",), ("call_id",))

COUNTRY = TableSpec("country", (("country_id", _L, False), ("country", _S, False)), ("country_id",), ("country_id",))


def _raw(name: str, key: str) -> TableSpec:
    return TableSpec(name, tuple((f.name, f.dataType, True) for f in SOURCE_SCHEMAS[name].fields), (key,), (key,))


# Load order matters: parents before children.
TABLES: dict[str, tuple[TableSpec, ...]] = {
    SNOWFLAKE: (DIM_CATEGORY, DIM_STORE, DIM_TIME, DIM_FILM_SNOWFLAKE, BRIDGE_SNOWFLAKE, FACT_SNOWFLAKE),
    STAR: (DIM_STORE, DIM_TIME, DIM_FILM_STAR, FACT_STAR, BRIDGE_STAR),
    REBUILT: (DIM_CATEGORY, DIM_STORE, DIM_TIME, DIM_FILM_SNOWFLAKE, BRIDGE_SNOWFLAKE, FACT_SNOWFLAKE, QUARANTINE),
    DESK: (CALL_OUTCOME, COUNTRY, _raw("address", "address_id"), _raw("patron", "customer_id"),
           _raw("rental", "rental_id"), _raw("inventory", "inventory_id"), _raw("payment", "payment_id")),
}


def spec(layout: str, table: str) -> TableSpec:
    for s in TABLES[layout]:
        if s.name == table:
            return s
    raise KeyError(f"{layout}.{table}")
