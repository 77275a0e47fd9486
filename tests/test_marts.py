"""Mart measures, edge cases and reconciliation laws."""

# Every customer, claim and product row below is made up for the tests.

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import STANDARD_PRODUCTS, claims, customers, products
from claimlens.operators import marts, rollups
from claimlens.plans.fact import build_fact
from claimlens.rules import BusinessRules
from claimlens.sources import read_sources
from claimlens.sources.tables import Sources


def _fact(spark, claim_rows, customer_rows=(), product_rows=STANDARD_PRODUCTS):
    return build_fact(
        Sources(claims(spark, claim_rows), customers(spark, list(customer_rows)), products(spark, product_rows)),
        fanout={},
    )


def test_kpis_on_empty_input(spark):
    got = marts.kpi_summary(_fact(spark, [])).collect()
    assert len(got) == 1
    row = got[0].asDict()
    assert row["total_claims"] == 0 and row["approved_claims"] == 0 and row["pending_claims"] == 0
    assert row["approval_rate"] == 0.0 and row["rejection_rate"] == 0.0
    assert row["total_claim_amount"] is None and row["average_claim_amount"] is None
    assert marts.country_summary(_fact(spark, [])).count() == 0


def test_published_rounding_and_commission(spark):
    rows = [(i, 1, "2021-01-01", "HOME", 1.0, "APPROVED" if i < 99 else "PENDING", "AT") for i in range(288)]
    hl = marts.kpi_summary(_fact(spark, rows)).first()
    assert hl["approval_rate"] == 34.38
    est = spark.createDataFrame([(6398, 1639, 6)], "claim_count long, avg_premium int, commission_rate int")
    got = est.select(*marts.premium_and_commission()).first()
    assert got["estimated_premium"] == 10486322 and got["estimated_commission"] == pytest.approx(629179.32, abs=1e-9)


def test_null_amounts_and_portfolio_average(spark):
    rows = [(1, 1, "2021-01-01", "HEALTH", 10.0, "APPROVED", "AT"), (2, 1, "2021-01-01", "HEALTH", None, "PENDING", "AT")]
    fact = _fact(spark, rows)
    hl = marts.health_life_portfolio(fact).first()
    assert (hl["claim_count"], hl["total_claim_amount"], hl["average_claim_amount"]) == (2, 10.0, 10.0)
    kpis = {
        r["portfolio"]: r.asDict()
        for r in rollups.portfolio_kpis(
            rollups.portfolio_rows(marts.health_life_portfolio(fact), marts.property_casualty_portfolio(fact))
        ).collect()
    }
    assert kpis["health_life"]["average_claim"] == 5.0
    assert kpis["property_casualty"]["total_claims"] == 0 and kpis["property_casualty"]["approval_rate"] == 0.0


def test_tier_mart_weights_by_claim_and_counts_dangling_ids(spark):
    k = [(1, "Customer_1", "AT", "2020-01-01", "GOLD", 100.0), (2, "Customer_2", "AT", "2020-01-01", "GOLD", 500.0)]
    rows = [(i, 1, "2021-01-01", "AUTO", 1.0, "APPROVED", "AT") for i in range(3)]
    rows += [(3, 2, "2021-01-01", "AUTO", 1.0, "APPROVED", "AT"), (4, 99, "2021-01-01", "AUTO", 1.0, "APPROVED", "AT")]
    got = {r["customer_tier"]: r.asDict() for r in marts.customer_tier_summary(_fact(spark, rows, k)).collect()}
    assert got["GOLD"]["average_customer_lifetime_value"] == 200.0
    assert got["GOLD"]["claims_per_customer"] == 2.0
    assert got["UNKNOWN"]["unique_customers"] == 1


def test_customer_summary_splits_by_claim_country(spark):
    k = [(1, "Customer_1", "AT", "2020-01-01", None, 7.0)]
    rows = [(1, 1, "2021-01-01", "AUTO", 1.0, "APPROVED", "AT"), (2, 1, "2021-02-01", "AUTO", 1.0, "APPROVED", "DE")]
    got = marts.customer_summary(_fact(spark, rows, k)).collect()
    assert sorted((r["claim_country"], r["tier"], r["lifetime_value"]) for r in got) == [("AT", None, 7.0), ("DE", None, 7.0)]


def test_custom_rules_reach_the_marts(spark):
    rules = BusinessRules(claim_status={"approved": "PAID", "rejected": "REJECTED", "pending": "PENDING"})
    rows = [(1, 1, "2021-01-01", "AUTO", 1.0, "PAID", "AT"), (2, 1, "2021-01-01", "AUTO", 1.0, "APPROVED", "AT")]
    got = marts.kpi_summary(_fact(spark, rows), rules).first()
    assert got["approved_claims"] == 1 and got["approval_rate"] == 50.0


def test_marts_reconcile_with_the_kpis(spark, small_dir):
    fact = build_fact(read_sources(spark, small_dir))
    total = marts.kpi_summary(fact).first()["total_claims"]
    for name in ("product_summary", "risk_summary", "customer_tier_summary", "country_summary",
                 "status_summary", "monthly_summary", "customer_summary"):
        mart = marts.MART_BUILDERS[name](fact, BusinessRules())
        assert mart.agg(F.sum("claim_count")).first()[0] == total, name
    rollup = marts.country_product_rollup(fact)
    for level in ("country_product", "country", "all"):
        assert rollup.where(F.col("level") == level).agg(F.sum("claim_count")).first()[0] == total
    monthly_by_product = marts.monthly_product_summary(fact).groupBy("claim_month").agg(F.sum("claim_count").alias("n"))
    monthly = marts.monthly_summary(fact).select("claim_month", F.col("claim_count").alias("n"))
    assert sorted(map(tuple, monthly_by_product.collect()), key=str) == sorted(map(tuple, monthly.collect()), key=str)


def test_approximate_quantiles_meet_the_rank_tolerance(spark, small_dir):
    src = read_sources(spark, small_dir)
    approx = {r["claim_type"]: r.asDict() for r in marts.claim_amount_quantiles_approx(src.claims).collect()}
    amounts = {}
    for r in src.claims.select("claim_type", "claim_amount").collect():
        if r["claim_amount"] is not None:
            amounts.setdefault(r["claim_type"], []).append(r["claim_amount"])
    for claim_type, values in amounts.items():
        arr = np.array(values)
        n = len(arr)
        assert approx[claim_type]["claims"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = approx[claim_type][col]
            assert (arr <= v).sum() >= (q - 0.01) * n
            assert (arr >= v).sum() >= (1 - q - 0.01) * n


def test_approximate_distinct_customers_are_within_five_percent(spark, small_dir):
    fact = build_fact(read_sources(spark, small_dir))
    approx = {r["customer_tier"]: r["unique_customers_approx"] for r in marts.approx_unique_customers_by_tier(fact).collect()}
    exact = {r["customer_tier"]: r["unique_customers"] for r in marts.customer_tier_summary(fact).collect()}
    assert approx.keys() == exact.keys()
    for tier, n in exact.items():
        assert abs(approx[tier] - n) <= (1 if n < 20 else 0.05 * n), tier


def test_top_customers_rank_by_amount_then_id(spark):
    k = [(1, "Customer_1", "AT", None, "GOLD", 1.0)]
    rows = [(1, 2, "2021-01-01", "AUTO", 5.0, "APPROVED", "AT"), (2, 1, "2021-01-01", "AUTO", 5.0, "APPROVED", "AT"),
            (3, 3, "2021-01-01", "AUTO", None, "APPROVED", "AT"), (4, None, "2021-01-01", "AUTO", 99.0, "APPROVED", "AT")]
    got = [tuple(r) for r in marts.top_customers_by_amount(_fact(spark, rows, k), k=2).collect()]
    assert got == [(1, 1, "Customer_1", "GOLD", 1, 5.0), (2, 2, None, None, 1, 5.0)]
