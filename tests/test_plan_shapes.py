"""Physical plans: built-in expressions only, no nested-loop joins, pruned scans, skew handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.operators import marts
from claimlens.operators.conform import survive_customers
from claimlens.plans.fact import build_fact
from claimlens.plans.incremental import as_instant
from claimlens.sources import read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_nested_loop_join(spark, tiny_dir):
    plan = _plan(build_fact(read_sources(spark, tiny_dir)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_survivorship_limits_each_id_before_the_shuffle(spark, tiny_dir):
    plan = _plan(survive_customers(read_sources(spark, tiny_dir).customers))
    partial = plan.find("Partial")
    assert "WindowGroupLimit" in plan and partial > plan.find("Exchange")


def test_marts_aggregate_partially_before_shuffling(spark, tiny_dir):
    plan = _plan(marts.country_summary(build_fact(read_sources(spark, tiny_dir))))
    shuffle = plan.find("Exchange hashpartitioning(claim_country")
    assert 0 < shuffle < plan.find("partial_", shuffle)


def test_scans_read_only_the_needed_columns(spark, tiny_dir):
    plan = _plan(marts.kpi_summary(build_fact(read_sources(spark, tiny_dir))))
    claims_scan = [line for line in plan.splitlines() if "claims.parquet" in line][0]
    assert "ingested_at" not in claims_scan
    plan = _plan(build_fact(read_sources(spark, tiny_dir)))
    customers_scan = [line for line in plan.splitlines() if "customers.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(customer_id)]" in customers_scan


def test_hot_customers_are_salted(spark, small_dir):
    fact = build_fact(read_sources(spark, small_dir), fanout={1_000_007: 8}, partitions=8)
    logical = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in logical and "_fanout" in logical


def test_refresh_window_filters_reach_the_scan(spark, tiny_dir):
    claims = read_sources(spark, tiny_dir).claims
    window = claims.where(F.col("ingested_at") > as_instant(1_600_000_000_000_000))
    scan = [line for line in _plan(window).splitlines() if "claims.parquet" in line][0]
    assert "GreaterThan(ingested_at" in scan


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary", "product_summary", "risk_summary", "country_summary", "status_summary", "monthly_summary",
        "property_casualty_portfolio", "claim_totals", "status_counts", "approval_rate", "premium_commission",
        "version_usage", "join_fanout_histogram", "version_boundary_claims", "monthly_product_summary",
        "country_product_rollup", "claim_severity_bands", "unmatched_product_claims",
    ],
)
def test_jobs_without_customer_columns_do_not_read_customers(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    assert "claims.parquet" in plan and "customers.parquet" not in plan


@pytest.mark.parametrize("name", ["customer_tier_summary", "customer_summary", "top_customers_by_amount"])
def test_claims_are_added_up_before_they_meet_the_customers(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    lookup = plan.index("Join [customer_id")
    assert "partial_sum" in plan[lookup : plan.index("claims.parquet")] and "_salt" not in plan


# Jobs that write or stream run actions when called; the rest return lazy plans.
WRITING_JOBS = {
    "fact_claims_build", "fact_quality_gate", "claims_reporting_batch", "portfolio_csv_export",
    "dashboard_feed_from_csv", "customer_dimension_merge", "incremental_fact_refresh", "mart_catalog",
    "parquet_mart_sink", "csv_mart_source", "streaming_fact_claims", "streaming_monthly_summary",
    "streaming_country_summary", "daily_claims_with_lateness_cutoff", "stage_row_counts", "claims_feed_cleansing",
    "claims_reserve_projection", "anonymised_claims_release", "reporting_run_comparison",
}
LAZY_JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    and name not in WRITING_JOBS
)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_products_or_python_in_any_job(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name}: {node}"
