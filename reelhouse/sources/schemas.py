"""Declared schemas of the raw operational extracts.

Every raw table is read with one of these schemas instead of the schema that
happens to be in the file, so a file that drifts (renamed column, changed
type) is caught before any job uses it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_MONEY = T.DecimalType(5, 2)
_RATE = T.DecimalType(4, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "rental": _struct(
        ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
        ("return_date", _TS), ("staff_id", _L), ("last_update", _TS),
    ),
    "payment": _struct(
        ("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
        ("amount", _MONEY), ("payment_date", _TS),
    ),
    "patron": _struct(
        ("customer_id", _L), ("store_id", _L), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("address_id", _L), ("active", _I), ("create_date", _D), ("last_update", _TS),
    ),
    "address": _struct(
        ("address_id", _L), ("address", _S), ("address2", _S), ("district", _S), ("city_id", _L),
        ("city", _S), ("country_id", _L), ("country", _S), ("postal_code", _S), ("phone", _S),
        ("last_update", _TS),
    ),
    "inventory": _struct(("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _TS)),
    "store": _struct(("store_id", _L), ("manager_staff_id", _L), ("address_id", _L), ("last_update", _TS)),
    "staff": _struct(
        ("staff_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("store_id", _L),
        ("active", _I), ("username", _S), ("last_update", _TS),
    ),
    "film": _struct(
        ("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
        ("rental_duration", _I), ("rental_rate", _RATE), ("length", _I),
        ("replacement_cost", _MONEY), ("rating", _S), ("special_features", T.ArrayType(_S, True)),
        ("last_update", _TS),
    ),
    "film_category": _struct(("film_id", _L), ("category_id", _L), ("category_name", _S), ("last_update", _TS)),
    "film_actor": _struct(
        ("film_id", _L), ("actor_id", _L), ("first_name", _S), ("last_name", _S), ("last_update", _TS),
    ),
    "access_grants": _struct(
        ("grantee", _S), ("privilege", _S), ("object_type", _S), ("object_schema", _S),
        ("object_name", _S), ("grantor", _S), ("with_grant_option", T.BooleanType()),
    ),
    "routine_calls": _struct(
        ("call_id", _L), ("called_at", _TS), ("db_user", _S), ("routine", _S), ("store_id", _L),
        ("staff_id", _L), ("customer_id", _L), ("inventory_id", _L), ("rental_id", _L),
        ("rental_date", _TS), ("search_term", _S), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("address", _S), ("address2", _S), ("district", _S), ("city_name", _S),
        ("country_name", _S), ("postal_code", _S), ("phone", _S),
    ),
}

# Natural keys of the raw tables, in the order they are reported.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "rental": ("rental_id",),
    "payment": ("payment_id",),
    "patron": ("customer_id",),
    "address": ("address_id",),
    "inventory": ("inventory_id",),
    "store": ("store_id",),
    "staff": ("staff_id",),
    "film": ("film_id",),
    "film_category": ("film_id", "category_id"),
    "film_actor": ("film_id", "actor_id"),
    "routine_calls": ("call_id",),
}

# References between raw tables: (child, column, parent, parent column).
SOURCE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "patron", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "patron", "customer_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("patron", "store_id", "store", "store_id"),
    ("patron", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("staff", "store_id", "store", "store_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
)
