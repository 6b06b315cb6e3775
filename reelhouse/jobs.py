"""Ready-to-run jobs: each takes a session and the folder holding the raw extracts.

These are the entry points a scheduler calls; each returns a lazy DataFrame
(writing jobs return their outcome rows after the write).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import access, approx, desk, graphs, layouts, models, quality, rebuild, reconciliation, refresh, reports, upkeep
from reelhouse.plans import analytics as A
from reelhouse.plans import operations as ops
from reelhouse.plans import warehouse as W
from reelhouse.session import scratch_path
from reelhouse.sources import storage
from reelhouse.sources.replica import Replica
from reelhouse.sources.tables import Sources, table_path
from reelhouse.streaming import calls as stream_calls
from reelhouse.streaming import landing
from reelhouse.streaming import rentals as stream_rentals


def _src(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(spark, base_dir)


# Warehouse rows from an empty warehouse -------------------------------------------------

def snowflake_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.snowflake_category(_src(spark, base_dir))


def warehouse_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.warehouse_store(_src(spark, base_dir))


def warehouse_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.warehouse_time(_src(spark, base_dir))


def snowflake_film(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.snowflake_film(_src(spark, base_dir))


def star_film(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.star_film(_src(spark, base_dir))


def actor_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.actor_bridge(_src(spark, base_dir))


def snowflake_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.snowflake_fact(_src(spark, base_dir))


def star_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.star_fact(_src(spark, base_dir))


# Reports ----------------------------------------------------------------------------------

def sales_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sales_by_date_from_sources(_src(spark, base_dir))


def sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sales_by_month_from_sources(_src(spark, base_dir))


def layout_revenue_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.layout_revenue_gap(_src(spark, base_dir))


# Integrity and loading -------------------------------------------------------------------

def warehouse_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.warehouse_missing_values(_src(spark, base_dir))


def warehouse_limit_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.warehouse_limit_violations(_src(spark, base_dir))


def _refresh(spark: SparkSession, base_dir: str, layout: str) -> DataFrame:
    root = scratch_path(spark, f"{layout}-warehouse")
    return refresh.refresh(spark, _src(spark, base_dir), root, layout, f"{root}-violations")


def snowflake_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh a new snowflake warehouse under the checkpoint folder; returns the violations."""
    return _refresh(spark, base_dir, layouts.SNOWFLAKE)


def star_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh a new star warehouse under the checkpoint folder; returns the violations."""
    return _refresh(spark, base_dir, layouts.STAR)


def warehouse_rebuild(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the snowflake warehouse at ``root``, or a new one, anew; returns what failed which check."""
    return rebuild.rebuild(spark, _src(spark, base_dir), root or scratch_path(spark, "snowflake-warehouse")).drop("row")


# Rental operations -------------------------------------------------------------------------

def late_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.late_fees(_src(spark, base_dir))


def _desk(spark: SparkSession, base_dir: str, store: str | None) -> desk.Desk:
    return desk.Desk(_src(spark, base_dir), store or scratch_path(spark, "desk"))


# These jobs commit what they do to ``store``, where later runs find it; without one they use a new folder.

def register_returns(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Decide every return call and close the rentals that came back; returns the outcomes."""
    return _desk(spark, base_dir, store).apply(desk.RETURN).select(
        "call_id", "rental_id", "status", F.col("called_at").alias("returned_at"), "fee")


def late_fee_payments(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Register returns, then add a payment for each positive late fee; returns these payments."""
    return _desk(spark, base_dir, store).charge_late_fees()


def register_rentals(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Decide every rental call and add the accepted rentals; returns the outcomes."""
    return _desk(spark, base_dir, store).apply(desk.RENT).select(
        "call_id", "status", "rental_id", "rental_date", "inventory_id", "customer_id", "staff_id")


def onboard_customers(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Apply every sign-up call, adding customers, addresses, cities and countries; returns the outcomes."""
    return _desk(spark, base_dir, store).apply(desk.SIGN_UP).select(
        "call_id", "status", "country_id", "city_id", "address_id", "customer_id")


def call_log_replay(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Apply sign-ups, rentals and returns in the order of the log; returns the outcomes."""
    return desk.call_log_replay(_desk(spark, base_dir, store))


def month_close(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Apply the whole log and book its late fees; returns the sales this adds per return date."""
    return desk.month_close(_desk(spark, base_dir, store))


def staff_late_fee_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.staff_late_fee_collection(_src(spark, base_dir))


SEARCH_TERM = "ring"


def search_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.search_films(_src(spark, base_dir).film, SEARCH_TERM)


def search_calls_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.search_calls_results(_src(spark, base_dir))


def find_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers sharing the first name of the lowest-numbered patron."""
    patron = _src(spark, base_dir).patron
    name = patron.orderBy("customer_id").select("first_name").first()
    return ops.find_customers(patron, name[0] if name else None)


def find_rental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row of the highest-numbered rental."""
    rental = _src(spark, base_dir).rental
    top = rental.agg(F.max("rental_id")).first()[0]
    return ops.find_rental(rental, top)


# Access audit ------------------------------------------------------------------------------

def effective_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.effective_roles(_src(spark, base_dir).access_grants)


def effective_privileges(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.effective_privileges(_src(spark, base_dir).access_grants)


def audit_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return access.audit_calls(src.routine_calls, src.access_grants)


def unauthorized_calls_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return access.unauthorized_calls_daily(src.routine_calls, src.access_grants)


def unused_execute_rights(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return access.unused_execute_rights(src.routine_calls, src.access_grants)


def stale_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _src(spark, base_dir)
    return access.stale_logins(src.access_grants, src.staff)


def role_membership_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.role_membership_cycles(_src(spark, base_dir).access_grants)


# Analytics ---------------------------------------------------------------------------------

def _analytics(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(_src(spark, base_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


film_availability = _analytics(A.film_availability)
staff_monthly_activity = _analytics(A.staff_monthly_activity)
late_return_rate_by_store = _analytics(A.late_return_rate_by_store)
unpaid_returned_rentals = _analytics(A.unpaid_returned_rentals)
monthly_active_customers = _analytics(A.monthly_active_customers)
top_films_by_store = _analytics(A.top_films_by_store)
copy_overlapping_rentals = _analytics(A.copy_overlapping_rentals)
inventory_utilization = _analytics(A.inventory_utilization)
overdue_rentals = _analytics(A.overdue_rentals)
duplicate_customers = _analytics(A.duplicate_customers)
normalized_contacts = _analytics(A.normalized_contacts)
city_name_mismatches = _analytics(A.city_name_mismatches)
customer_rental_gaps = _analytics(A.customer_rental_gaps)
customer_lifetime_value = _analytics(A.customer_lifetime_value)
top_customers_by_store = _analytics(A.top_customers_by_store)
customer_cohort_retention = _analytics(A.customer_cohort_retention)
churned_customers = _analytics(A.churned_customers)
cash_receipts_by_month = _analytics(A.cash_receipts_by_month)
category_co_rental = _analytics(A.category_co_rental)
film_co_rental_pairs = _analytics(A.film_co_rental_pairs)
rolling_28day_revenue_by_store = _analytics(A.rolling_28day_revenue_by_store)
store_monthly_revenue = _analytics(A.store_monthly_revenue)
revenue_rollup_geo = _analytics(A.revenue_rollup_geo)
category_monthly_revenue = _analytics(A.category_monthly_revenue)
actor_revenue = _analytics(A.actor_revenue)
payment_rental_mismatches = _analytics(A.payment_rental_mismatches)


# Upkeep ------------------------------------------------------------------------------------

rental_settlement = _analytics(upkeep.rental_settlement)
film_stockouts = _analytics(upkeep.film_stockouts)


def customer_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write patron, rental and payment with repeated customers merged into one; returns who was merged."""
    src = _src(spark, base_dir)
    out = scratch_path(spark, "customer-merge")
    merged = storage.save_table(upkeep.merged_customers(src.patron), f"{out}/merged")
    storage.save_table(src.patron.join(merged, "customer_id", "left_anti"), f"{out}/patron")
    storage.save_table(upkeep.move_to_survivors(src.rental, merged), f"{out}/rental")
    storage.save_table(upkeep.move_to_survivors(src.payment, merged), f"{out}/payment")
    return upkeep.merge_report(src, merged)


ERASE_BEFORE = dt.datetime(2024, 1, 1)


def customer_erasure(spark: SparkSession, base_dir: str, cutoff: dt.datetime = ERASE_BEFORE) -> DataFrame:
    """Write patron and address without the contact data of customers long gone; returns who was erased."""
    src = _src(spark, base_dir)
    out = scratch_path(spark, "customer-erasure")
    erased = storage.save_table(upkeep.customers_to_erase(src, cutoff), f"{out}/erased")
    deleted = storage.save_table(upkeep.addresses_to_delete(src, erased), f"{out}/deleted-addresses")
    storage.save_table(upkeep.without_contacts(src.patron, erased), f"{out}/patron")
    storage.save_table(src.address.join(deleted, "address_id", "left_anti"), f"{out}/address")
    return upkeep.erasure_report(erased, deleted)


def warehouse_refresh_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return upkeep.refresh_history(spark.read.parquet(table_path(base_dir, "warehouse_log")))


# Reconciliation ----------------------------------------------------------------------------

unreported_payments = _analytics(reconciliation.unreported_payments)
sales_restatements = _analytics(reconciliation.sales_restatements)


def stray_payment_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write payment with the rentals found for stray payments; returns each of them with its rental."""
    src = _src(spark, base_dir)
    out = scratch_path(spark, "stray-payments")
    matches = storage.save_table(reconciliation.match_stray_payments(src), f"{out}/matches")
    storage.save_table(reconciliation.assign_rentals(src.payment, matches), f"{out}/payment")
    return matches


# Source quality ----------------------------------------------------------------------------

def source_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verify and stage the raw tables under the checkpoint folder; returns the row counts."""
    return quality.source_ingest(spark, base_dir, scratch_path(spark, "staged-sources"))


def source_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.source_key_violations(_src(spark, base_dir))


def source_orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.source_orphan_references(_src(spark, base_dir))


def _replica(spark: SparkSession, store: str | None) -> Replica:
    return quality.rental_replica(spark, store or scratch_path(spark, "rental-replica"))


def rental_current_state(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge the rental extract into the replica in ``store``, or in a new one; returns all current rentals."""
    return quality.rental_current_state(_src(spark, base_dir), _replica(spark, store))


LAST_SYNC = dt.datetime(2024, 7, 1)


def rental_replica_sync(spark: SparkSession, base_dir: str, store: str | None = None,
                        since: dt.datetime = LAST_SYNC) -> DataFrame:
    """Merge what was captured since the last synchronisation into the replica; returns the changes."""
    return quality.rental_replica_sync(_src(spark, base_dir), _replica(spark, store), since)


# Links -------------------------------------------------------------------------------------

def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return graphs.customer_identity_clusters(_src(spark, base_dir).patron)


def actor_collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graphs.actor_collaboration_components(_src(spark, base_dir).film_actor)


def actor_separation_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degrees of separation from the lowest-numbered credited actor."""
    credits = _src(spark, base_dir).film_actor
    source = credits.agg(F.min("actor_id")).first()[0]
    return graphs.actor_separation_degrees(credits, source)


# Estimates, samples and models -------------------------------------------------------------

approx_monthly_active_customers = _analytics(approx.approx_monthly_active_customers)
approx_loan_duration_quantiles = _analytics(approx.approx_loan_duration_quantiles)
approx_top_films = _analytics(approx.approx_top_films)
rental_sample_by_store = _analytics(approx.rental_sample_by_store)
late_return_model = _analytics(models.late_return_model)
film_recommendations = _analytics(models.film_recommendations)
customer_segments = _analytics(models.customer_segments)
store_demand_forecast = _analytics(models.store_demand_forecast)


# Streams -----------------------------------------------------------------------------------
# The extracts are single files here; a deployment points the same functions at the
# folders new files arrive in.

def _stream_path(base_dir: str, name: str) -> str:
    return landing.single_file_pattern(table_path(base_dir, name))


def rental_changes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "rental-changes-stream")
    return stream_rentals.rental_changes_stream(spark, _stream_path(base_dir, "rental"), work)


def streaming_sales_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "sales-stream")
    return stream_rentals.streaming_sales_by_date(
        spark, _stream_path(base_dir, "rental"), _stream_path(base_dir, "payment"), _src(spark, base_dir), work)


def streaming_register_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "returns-stream")
    return stream_calls.streaming_register_returns(
        spark, _stream_path(base_dir, "routine_calls"), _src(spark, base_dir), work, f"{work}/applied")


def streaming_calls_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "calls-per-hour-stream")
    return stream_calls.streaming_calls_per_hour(spark, _stream_path(base_dir, "routine_calls"), work)


def streaming_unauthorized_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "unauthorized-stream")
    return stream_calls.streaming_unauthorized_calls(
        spark, _stream_path(base_dir, "routine_calls"), _src(spark, base_dir).access_grants, work)
