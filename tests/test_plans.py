"""Physical plans stay on the fast path: no cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelhouse import jobs

LAZY_JOBS = [
    "sales_by_date", "sales_by_month", "layout_revenue_gap", "snowflake_category", "warehouse_store",
    "warehouse_time", "snowflake_film", "star_film", "snowflake_fact", "star_fact", "late_fees",
    "search_films", "search_calls_results", "effective_privileges", "audit_calls", "unauthorized_calls_daily",
    "unused_execute_rights", "stale_logins", "film_availability", "staff_monthly_activity",
    "late_return_rate_by_store", "unpaid_returned_rentals", "monthly_active_customers", "top_films_by_store",
    "copy_overlapping_rentals", "inventory_utilization", "overdue_rentals", "duplicate_customers",
    "normalized_contacts", "city_name_mismatches", "customer_rental_gaps", "customer_lifetime_value",
    "top_customers_by_store", "customer_cohort_retention", "churned_customers", "cash_receipts_by_month",
    "category_co_rental", "film_co_rental_pairs", "rolling_28day_revenue_by_store", "store_monthly_revenue",
    "revenue_rollup_geo", "category_monthly_revenue", "actor_revenue", "payment_rental_mismatches",
    "source_key_violations", "source_orphan_references", "approx_monthly_active_customers",
    "approx_loan_duration_quantiles", "approx_top_films", "rental_sample_by_store",
]

# Pattern matching of titles against logged terms has no equi-join key.
NESTED_LOOP_ALLOWED = {"search_calls_results"}
# The block matrix multiply of pair counts runs numpy per task on Arrow batches.
GROUPED_PANDAS_ALLOWED = {"category_co_rental", "film_co_rental_pairs"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_slow_operators(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    if name not in NESTED_LOOP_ALLOWED:
        assert "BroadcastNestedLoopJoin" not in plan
    if name not in GROUPED_PANDAS_ALLOWED:
        assert "FlatMapGroupsInPandas" not in plan


def test_flagship_scans_only_the_columns_it_needs(spark, sf_small):
    plan = _plan(jobs.sales_by_date(spark, sf_small))
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas, plan
    joined = " ".join(schemas)
    for unused in ("customer_id", "payment_date", "title", "first_name", "username", "manager_staff_id"):
        assert unused not in joined, unused
    assert "WindowGroupLimit" in plan


def test_point_lookup_reaches_the_scan(spark, sf_small):
    from reelhouse.plans import operations as ops
    from reelhouse.sources.tables import Sources

    plan = _plan(ops.find_rental(Sources(spark, sf_small).rental, 42))
    assert "PushedFilters: [IsNotNull(rental_id), EqualTo(rental_id,42)]" in plan


@pytest.mark.parametrize("name, hash_tables", [("star_fact", 0), ("store_monthly_revenue", 2), ("layout_revenue_gap", 4)])
def test_no_task_holds_a_hash_table_of_its_payments(spark, sf_small, name, hash_tables):
    # What is left adds up amounts by date or store, before and after the shuffle.
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert plan.split("\n\n")[0].count("HashAggregate") == hash_tables
