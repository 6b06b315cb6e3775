"""Jobs stay exact when one copy and one customer each hold about a third of all rentals.

The tables here are made up for the test and written to a scratch folder, so
each job runs end to end and is compared with its reference SQL in DuckDB.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from builders import STAMP, base_shop, frame, money
from conftest import assert_same
from reelhouse import jobs
from reelhouse.plans import analytics, reports
from reelhouse.plans import warehouse as W
from reelhouse.sources.schemas import SOURCE_SCHEMAS


@pytest.fixture(scope="module")
def skewed_dir(spark):
    rng = random.Random(31)
    shop = base_shop()
    shop["inventory"] += [{"inventory_id": 20 + i, "film_id": 1 + i % 2, "store_id": 1 + i % 2, "last_update": STAMP}
                          for i in range(30)]
    shop["patron"] += [{"customer_id": c, "store_id": 1 + c % 2, "first_name": "P", "last_name": f"N{c}",
                        "active": 1, "create_date": dt.date(2020, 1, 1), "last_update": STAMP} for c in range(2, 40)]
    start = dt.datetime(2022, 1, 1)
    rentals, payments = [], []
    for rid in range(1, 1501):
        hot_copy, hot_customer = rng.random() < 0.34, rng.random() < 0.34
        at = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 60))
        back = None if rng.random() < 0.05 else at + dt.timedelta(hours=rng.randint(1, 240))
        rentals.append({"rental_id": rid, "rental_date": at, "inventory_id": 11 if hot_copy else rng.randint(20, 49),
                        "customer_id": 1 if hot_customer else rng.randint(2, 39), "return_date": back,
                        "staff_id": 1 + rid % 2, "last_update": back or at})
        if back is not None:
            payments.append({"payment_id": rid, "customer_id": rentals[-1]["customer_id"], "staff_id": 1,
                             "rental_id": rid, "amount": money("2.99"), "payment_date": back})
    shop["rental"], shop["payment"] = rentals, payments
    root = tempfile.mkdtemp(prefix="skewed-")
    for name in SOURCE_SCHEMAS:
        frame(spark, name, shop.get(name, [])).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


CASES = {
    "copy_overlapping_rentals": (jobs.copy_overlapping_rentals, analytics.COPY_OVERLAPPING_RENTALS_SQL),
    "customer_rental_gaps": (jobs.customer_rental_gaps, analytics.CUSTOMER_RENTAL_GAPS_SQL),
    "film_co_rental_pairs": (jobs.film_co_rental_pairs, analytics.FILM_CO_RENTAL_PAIRS_SQL),
    "category_co_rental": (jobs.category_co_rental, analytics.CATEGORY_CO_RENTAL_SQL),
    "top_customers_by_store": (jobs.top_customers_by_store, analytics.TOP_CUSTOMERS_BY_STORE_SQL),
    "monthly_active_customers": (jobs.monthly_active_customers, analytics.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "inventory_utilization": (jobs.inventory_utilization, analytics.INVENTORY_UTILIZATION_SQL),
    "sales_by_date": (jobs.sales_by_date, reports.SALES_BY_DATE_SQL),
    "snowflake_fact": (jobs.snowflake_fact, W.SNOWFLAKE_FACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_tables_give_exact_results(spark, skewed_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, skewed_dir), skewed_dir, sql)
