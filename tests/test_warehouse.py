"""Warehouse loaders, checks, numbering and the all-or-nothing refresh.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from reelhouse.sources.schemas import SOURCE_SCHEMAS
from reelhouse.sources.tables import SchemaMismatch, read_source
from decimal import Decimal

from pyspark.sql import functions as F

from builders import T0, base_shop, money, sources
from reelhouse.operators.writes import assign_keys
from reelhouse.plans import layouts as L
from reelhouse.plans import reports
from reelhouse.plans import warehouse as W
from reelhouse.sources import storage


def _shop_with_sales():
    shop = base_shop()
    day = dt.timedelta(days=1)
    shop["rental"] = [
        # returned, two payments, served by staff 1 who works at store 2
        {"rental_id": 1, "rental_date": T0, "inventory_id": 11, "customer_id": 1, "return_date": T0 + day,
         "staff_id": 1, "last_update": T0 + day},
        # open but prepaid: no fact
        {"rental_id": 2, "rental_date": T0, "inventory_id": 12, "customer_id": 1, "return_date": None,
         "staff_id": 2, "last_update": T0},
        # returned, never paid: a time row, no fact
        {"rental_id": 3, "rental_date": T0, "inventory_id": 12, "customer_id": 1, "return_date": T0 + 2 * day,
         "staff_id": 2, "last_update": T0 + 2 * day},
    ]
    shop["payment"] = [
        {"payment_id": 1, "customer_id": 1, "staff_id": 1, "rental_id": 1, "amount": money("2.99"),
         "payment_date": T0},
        {"payment_id": 2, "customer_id": 1, "staff_id": 1, "rental_id": 1, "amount": money("1.00"),
         "payment_date": T0},
        {"payment_id": 2, "customer_id": 1, "staff_id": 1, "rental_id": 1, "amount": money("1.00"),
         "payment_date": T0},
        {"payment_id": 3, "customer_id": 1, "staff_id": 2, "rental_id": 2, "amount": money("0.99"),
         "payment_date": T0},
    ]
    return shop


def test_snowflake_keeps_every_payment_star_the_lowest(spark):
    src = sources(spark, **_shop_with_sales())
    snow = W.snowflake_fact(src).collect()
    assert sorted((r["payment_id"], r["amount"]) for r in snow) == [(1, Decimal("2.99")), (2, Decimal("1.00"))]
    assert {r["store_id"] for r in snow} == {2}  # the serving staff member's store, not the copy's
    star = W.star_fact(src).collect()
    assert [(r["rental_id"], r["payment_id"], r["amount"]) for r in star] == [(1, 1, Decimal("2.99"))]
    assert sorted(r["time_id"] for r in W.warehouse_time(src).collect()) == [1, 3]


def test_star_film_takes_title_and_lowest_category(spark):
    shop = base_shop()
    shop["film_category"].append({"film_id": 1, "category_id": 2, "category_name": "Animation", "last_update": T0})
    src = sources(spark, **shop)
    rows = {r["film_id"]: (r["category_name"], r["title"]) for r in W.star_film(src).collect()}
    assert rows[1] == ("Animation", "ALPHA")
    swapped = {r["film_id"]: (r["category_name"], r["title"]) for r in W.star_film(src, as_written=True).collect()}
    assert swapped[1] == ("ALPHA", "Animation")
    assert W.snowflake_film(src).where(F.col("film_id") == 1).count() == 2


def test_report_orders_month_then_date(spark):
    fact = spark.createDataFrame([(1, Decimal("1.00")), (2, Decimal("2.00")), (3, Decimal("3.00"))],
                                 "time_id long, amount decimal(5,2)")
    time = spark.createDataFrame(
        [(1, dt.date(2022, 2, 1), 1, 2, 2022), (2, dt.date(2023, 1, 5), 5, 1, 2023),
         (3, dt.date(2023, 1, 6), 6, 1, 2023)], L.DIM_TIME.schema)
    daily = [(r["month"], r["date"]) for r in reports.sales_by_date(fact, time).collect()]
    assert daily == [(1, dt.date(2023, 1, 5)), (1, dt.date(2023, 1, 6)), (2, dt.date(2022, 2, 1))]
    assert reports.sales_by_month(fact, time).count() == 2


def test_consecutive_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("a"), (F.col("id") % 3).alias("b"))
    one = assign_keys(rows.repartition(1), "k", ["a", "b"], start=1)
    many = assign_keys(rows.repartition(8), "k", ["a", "b"], start=1, num_buckets=5)
    left = sorted((r["a"], r["b"], r["k"]) for r in one.collect())
    right = sorted((r["a"], r["b"], r["k"]) for r in many.collect())
    assert left == right
    ordered = sorted(left)
    assert [k for _, _, k in ordered] == list(range(1, 5001))


def _clean_shop():
    shop = _shop_with_sales()
    shop["staff"][0]["store_id"] = 1
    return shop


def test_write_operators(spark):
    from reelhouse.operators.writes import append_rows, insert_if_absent, insert_skip_conflicts, update_by_key

    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([(2, "x"), (3, "y"), (3, "z"), (4, None)], "k int, v string")
    assert sorted(tuple(r) for r in insert_if_absent(batch, stored, ["k"]).collect()) == [
        (3, "y"), (3, "z"), (4, None)]
    first = insert_skip_conflicts(batch, stored, ["k"], [F.col("v").asc_nulls_last()]).collect()
    assert sorted(tuple(r) for r in first) == [(3, "y"), (4, None)]
    both = append_rows(stored, batch.where("k = 4"))
    assert both.schema["k"].dataType.simpleString() == "bigint" and both.count() == 3
    changes = spark.createDataFrame([(1, None), (9, "q")], "k long, v string")
    updated = sorted(tuple(r) for r in update_by_key(stored, changes, "k", ["v"]).collect())
    assert updated == [(1, None), (2, "b")]  # a matched change may set NULL; unmatched keys do nothing


def test_payment_rental_mismatches(spark):
    from reelhouse.plans import analytics

    shop = _shop_with_sales()
    shop["payment"].append({"payment_id": 9, "customer_id": 7, "staff_id": 1, "rental_id": 3,
                            "amount": money("1.99"), "payment_date": T0})
    shop["payment"].append({"payment_id": 10, "customer_id": 7, "staff_id": 1, "rental_id": 404,
                            "amount": money("1.99"), "payment_date": T0})
    got = [(r["payment_id"], r["paid_by"], r["rented_by"])
           for r in analytics.payment_rental_mismatches(sources(spark, **shop)).collect()]
    assert got == [(9, 7, 1)]


def test_create_and_reset_give_empty_typed_tables(spark):
    root = tempfile.mkdtemp(prefix="wh-create-")
    for layout in L.LAYOUTS:
        made = storage.warehouse_create(spark, f"{root}/{layout}", layout)
        assert set(made) == {s.name for s in L.TABLES[layout]}
        assert all(df.count() == 0 for df in made.values())
        assert made["fact_rental"].schema["amount"].dataType.simpleString() == "decimal(5,2)"
        again = storage.warehouse_reset(spark, f"{root}/{layout}", layout)
        assert all(df.count() == 0 for df in again.values())
        assert storage.committed_batches(spark, f"{root}/{layout}") == []
        storage.append_batch(spark, f"{root}/{layout}", layout, made)
        assert len(storage.committed_batches(spark, f"{root}/{layout}")) == 1


def test_every_part_of_a_table_is_checked(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    good = spark.createDataFrame([(1, 1, 1, None)], SOURCE_SCHEMAS["store"])
    changed = {"retyped": good.withColumn("store_id", F.col("store_id").cast("string")),
               "extra": good.withColumn("more", F.lit(1)), "missing": good.drop("address_id")}
    for name, second in changed.items():
        path = f"{folder}/{name}/store.parquet"
        good.write.parquet(path)
        second.write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch):
            read_source(spark, f"{folder}/{name}", "store")
