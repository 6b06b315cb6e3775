"""Small hand-built source tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from reelhouse.sources.schemas import SOURCE_SCHEMAS
from reelhouse.sources.tables import Sources

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
STAMP = dt.datetime(2024, 12, 31, 0, 0, 0)


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """A Sources whose every raw table is built from rows (absent tables are empty)."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS}
    return Sources(spark, "/nonexistent").override(**frames)


def money(x: str) -> Decimal:
    return Decimal(x)


def base_shop() -> dict[str, list[dict]]:
    """One store with one address, two staff, two films with copies and categories, two actors."""
    return {
        "address": [
            {"address_id": 1, "address": "1 Main St", "city_id": 10, "city": "Springfield", "country_id": 100,
             "country": "Freedonia", "phone": "(555) 010-2030", "last_update": STAMP},
            {"address_id": 2, "address": "2 Side St", "city_id": 11, "city": "Shelbyville", "country_id": 100,
             "country": "Freedonia", "last_update": STAMP},
        ],
        "store": [
            {"store_id": 1, "manager_staff_id": 1, "address_id": 1, "last_update": STAMP},
            {"store_id": 2, "manager_staff_id": 2, "address_id": 2, "last_update": STAMP},
        ],
        "staff": [
            {"staff_id": 1, "first_name": "Ann", "last_name": "Lee", "store_id": 2, "active": 1, "username": "ann",
             "last_update": STAMP},
            {"staff_id": 2, "first_name": "Bo", "last_name": "Kim", "store_id": 1, "active": 0, "username": "bo",
             "last_update": STAMP},
        ],
        "film": [
            {"film_id": 1, "title": "ALPHA", "rental_rate": money("2.99"), "rental_duration": 3,
             "replacement_cost": money("19.99"), "rating": "PG", "last_update": STAMP},
            {"film_id": 2, "title": "ACTION HERO", "rental_rate": money("0.99"), "rental_duration": 3,
             "replacement_cost": money("9.99"), "rating": "R", "last_update": STAMP},
        ],
        "film_category": [
            {"film_id": 1, "category_id": 7, "category_name": "Drama", "last_update": STAMP},
            {"film_id": 2, "category_id": 1, "category_name": "Action", "last_update": STAMP},
        ],
        "film_actor": [
            {"film_id": 1, "actor_id": 5, "first_name": "Pat", "last_name": "Doe", "last_update": STAMP},
            {"film_id": 2, "actor_id": 5, "first_name": "Pat", "last_name": "Doe", "last_update": STAMP},
            {"film_id": 2, "actor_id": 6, "first_name": "Sam", "last_name": "Roe", "last_update": STAMP},
        ],
        "inventory": [
            {"inventory_id": 11, "film_id": 1, "store_id": 1, "last_update": STAMP},
            {"inventory_id": 12, "film_id": 2, "store_id": 1, "last_update": STAMP},
        ],
        "patron": [
            {"customer_id": 1, "store_id": 1, "first_name": "Walk", "last_name": "In", "active": 1,
             "create_date": dt.date(2020, 1, 1), "last_update": STAMP},
        ],
    }
