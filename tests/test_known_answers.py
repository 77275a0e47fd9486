"""Jobs over three small tables, with every expected row written by hand."""

# Every claim, customer and product row below is made up for the tests.

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import STANDARD_PRODUCTS, claims, customers, d, products, utc
from claimlens import jobs
from claimlens.operators import marts

CLAIMS = [
    (1, 7, "2020-01-01", "AUTO", 100.0, "APPROVED", "AT"),
    (2, 7, "2020-07-01 08:00", "HOME", 50.0, "REJECTED", "AT"),
    (3, None, "2021-03-15", "LIFE", -10.0, "PENDING", "DE"),  # between two versions
    (4, 42, "2018-12-31", "AUTO", None, "VOID", None),  # no such customer
    (4, 8, "2019-05-05", "HEALTH", 200.0, "APPROVED", "DE"),  # same claim id
    (5, 8, None, "auto", 0.0, None, "AT"),
]
CUSTOMERS = [
    (7, "Customer_7", "AT", "2020-01-01", "GOLD", 10.0),
    (7, "Alias_7", "AT", "2021-01-01", "SILVER", 20.0),
    (8, "Customer_8", "DE", "2019-01-01", None, 5.0),
    (None, "Customer_", "DE", "2018-01-01", "BRONZE", -1.0),
    (None, None, "AT", None, "DIAMOND", None),
    (9, "Nine", "DE", "2020-02-02", "GOLD", None),
]
AUTO_1, AUTO_2, HOME_2 = ("AUTO", "Auto Cover", 1), ("AUTO", "Auto Cover", 2), ("HOME", "Home Cover", 2)

ANSWERS = {
    "stage_row_counts": [("claims", 6), ("customers", 6), ("products", 8), ("clean_customers", 3), ("enriched_claims", 6), ("fact", 6)],
    "value_frequencies": [
        ("claims", "claim_type", "AUTO", 2), ("claims", "claim_type", "HEALTH", 1), ("claims", "claim_type", "HOME", 1),
        ("claims", "claim_type", "LIFE", 1), ("claims", "claim_type", "auto", 1),
        ("claims", "country", "AT", 3), ("claims", "country", "DE", 2), ("claims", "country", None, 1),
        ("claims", "status", "APPROVED", 2), ("claims", "status", "PENDING", 1), ("claims", "status", "REJECTED", 1),
        ("claims", "status", "VOID", 1), ("claims", "status", None, 1),
        ("customers", "country", "AT", 3), ("customers", "country", "DE", 3),
        ("customers", "tier", "GOLD", 2), ("customers", "tier", "BRONZE", 1), ("customers", "tier", "DIAMOND", 1),
        ("customers", "tier", "SILVER", 1), ("customers", "tier", None, 1),
    ],
    "date_range": [(d("2018-12-31"), d("2021-03-15"))],
    "key_cardinality": [(4, 4)],
    "amount_statistics": [(-10.0, 200.0, 68.0, 340.0)],
    "duplicate_group_summary": [(7, 2, d("2020-01-01"), d("2021-01-01")), (None, 2, d("2018-01-01"), d("2018-01-01"))],
    "orphan_breakdown": [(2, 1)],
    "canonical_name_distribution": [(True, 2), (False, 2), (None, 2)],
    "canonical_per_duplicate_histogram": [(1, 1)],
    "conformance_audit": [(6, 2, 3, 3, 0, 0)],
    "match_status_distribution": [("MATCHED", 4), ("UNMATCHED", 2)],
    "fact_coverage": [(6, 2, 2)],
    "version_usage": [("AUTO", 1, 1), ("AUTO", 2, 1), ("HEALTH", 1, 1), ("HOME", 2, 1), ("LIFE", None, 1), ("auto", None, 1)],
    "join_fanout_histogram": [(0, 1, 2), (1, 1, 2), (2, 2, 1)],
    "version_history": [
        (code, version, d(start), d(end), end is None) for code, version, start, end in sorted(STANDARD_PRODUCTS, key=lambda p: p[:2])
    ],
    "version_boundary_claims": [("AUTO", 1, 0, 1), ("AUTO", 2, 0, 0), ("HEALTH", 1, 0, 0), ("HOME", 2, 1, 1)],
    "lost_keys": [(3, 2, 3, 0)],
    "duplicate_key_groups": [("claims", "claim_id", 1), ("customers", "customer_id", 2), ("products", "product_code,version", 0)],
    "negative_values": [("claims", "claim_amount", 1), ("customers", "lifetime_value", 1)],
    "domain_violations": [("claims", "status", 1), ("claims", "claim_type", 1), ("customers", "tier", 1)],
    "claims_quality_report": [(6, 1, 1, 1, 1)],
    "fact_reconciliation": [(6, 6, True, 1, 2, 2)],
    "claim_totals": [(6, 340.0, 68.0)],
    "status_counts": [(2, 1, 1)],
    "approval_rate": [(6, 2, 33.33)],
    "premium_commission": [
        ("AUTO", 1, 1, 1000, 5, 1000, 50.0), ("AUTO", 2, 1, 1000, 5, 1000, 50.0), ("HEALTH", 1, 1, 1000, 5, 1000, 50.0),
        ("HOME", 2, 1, 1000, 5, 1000, 50.0), (None, None, 2, None, None, None, None),
    ],
    "customer_tier_summary": [("GOLD", 2, 150.0, 75.0, 10.0, 1, 2.0), ("UNKNOWN", 4, 190.0, 190 / 3, 5.0, 2, 2.0)],
    "portfolio_by_country": [("health_life", "DE", 1, 200.0), ("property_casualty", "AT", 2, 150.0), ("property_casualty", None, 1, 0.0)],
    "portfolio_by_category": [("health_life", "UNKNOWN", 1), ("property_casualty", "LOW", 3)],
    "portfolio_approval_by_category": [("health_life", "UNKNOWN", 100.0), ("property_casualty", "LOW", 33.33)],
    "portfolio_preview": [
        ("health_life", 1, "UNKNOWN", "DE", "HEALTH", "Health Cover", None, 1, 200.0, 100.0, 1),
        ("property_casualty", 1, "LOW", "AT", *AUTO_2, 1, 100.0, 100.0, 3),
        ("property_casualty", 2, "LOW", "AT", *HOME_2, 1, 50.0, 0.0, 3),
        ("property_casualty", 3, "LOW", None, *AUTO_1, 1, None, 0.0, 3),
    ],
    "customer_id_recovery": [(*c[:3], d(c[3]), *c[4:], "none" if c[0] is None else "delivered") for c in CUSTOMERS],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("known"))
    claims(spark, CLAIMS).repartition(3).write.parquet(os.path.join(folder, "claims.parquet"))
    customers(spark, CUSTOMERS).write.parquet(os.path.join(folder, "customers.parquet"))
    products(spark, STANDARD_PRODUCTS).write.parquet(os.path.join(folder, "products.parquet"))
    return folder


@pytest.mark.parametrize("name", ANSWERS)
def test_known_answer(spark, tables, name):
    found = sorted(map(tuple, getattr(jobs, name)(spark, tables).collect()), key=repr)
    assert found == sorted(ANSWERS[name], key=repr)


def test_rows_of_the_filters(spark, tables):
    ids = lambda df, *c: sorted(map(tuple, df.select(*c).collect()), key=repr)
    assert ids(jobs.valid_key_filter(spark, tables), "customer_id") == [(7,), (7,), (8,), (9,)]
    tiers = [(1, "GOLD"), (2, "GOLD"), (3, "UNKNOWN"), (4, "UNKNOWN"), (4, "UNKNOWN"), (5, "UNKNOWN")]
    assert ids(jobs.default_tier(spark, tables), "claim_id", "customer_tier") == tiers
    portfolios = [("health_life", 4), ("property_casualty", 1), ("property_casualty", 2), ("property_casualty", 4)]
    assert ids(jobs.portfolio_filter(spark, tables), "portfolio", "claim_id") == portfolios
    nulls = {(r[0], r[1]): r[2] for r in jobs.null_counts(spark, tables).where("null_count > 0").collect()}
    assert nulls == {
        ("claims", "customer_id"): 1, ("claims", "claim_date"): 1, ("claims", "claim_amount"): 1, ("claims", "status"): 1,
        ("claims", "country"): 1, ("customers", "customer_id"): 2, ("customers", "name"): 1, ("customers", "registration_date"): 1,
        ("customers", "tier"): 1, ("customers", "lifetime_value"): 2, ("products", "end_date"): 4,
    }


def test_unique_customers_with_negative_and_very_large_ids(spark):
    ids = [-1, 0, 1, -(2**63), 2**63 - 1, 2**63 - 1, None, None]
    fact = spark.createDataFrame(
        [(i, c, "GOLD" if c else None, 1.0, dt.date(2020, 1, 1), 2.0) for i, c in enumerate(ids)],
        "claim_id long, customer_id long, tier string, claim_amount double, claim_date date, lifetime_value double",
    )
    found = {r["customer_tier"]: r["unique_customers"] for r in marts.customer_tier_summary(fact).collect()}
    assert found == {"GOLD": 4, "UNKNOWN": 1}


def test_run_comparison_finds_the_claims_that_came_later(spark, tables, tmp_path):
    late = (6, 7, "2020-01-02", "AUTO", 1.0, "APPROVED", "AT", utc("2025-01-01"))
    rows = [(*c, utc("2024-12-31 23:59")) for c in CLAIMS]
    claims(spark, [*rows, late]).write.parquet(str(tmp_path / "claims.parquet"))
    for name in ("customers", "products"):
        os.symlink(os.path.join(tables, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    found = jobs.reporting_run_comparison(spark, str(tmp_path)).where("measure in ('claim_count', 'total_claims', 'latest_claim_date')")
    assert sorted((r["mart"], r["group_key"], r["later_value"] - r["earlier_value"]) for r in found.where("earlier_value is not null").collect()) == [
        ("country_summary", ["AT"], 1.0), ("customer_summary", ["7", "Customer_7", "GOLD", "AT"], 1.0), ("customer_tier_summary", ["GOLD"], 1.0),
        ("kpi_summary", [], 1.0), ("monthly_summary", ["2020-01"], 1.0), ("product_summary", ["AUTO", "Auto Cover", "2", "LOW"], 1.0),
        ("property_casualty_portfolio", ["AT", "LOW", "AUTO", "Auto Cover", "2"], 1.0), ("risk_summary", ["LOW"], 1.0), ("status_summary", ["APPROVED"], 1.0),
    ]


def test_the_yearly_limit_is_used_up_in_claim_order(spark, tmp_path):
    rows = [
        (1, 7, "2020-01-01 10:00", "AUTO", 1_600_000.0, "APPROVED", "AT"), (2, 7, "2020-01-01 09:00", "AUTO", 300_000.5, "APPROVED", "AT"),
        (4, 7, "2020-03-01", "AUTO", 900_000.0, "APPROVED", "AT"), (3, 7, "2020-03-01", "AUTO", 250_000.0, "approved", "AT"),
        (5, 7, "2020-04-01", "AUTO", 100_000.01, "APPROVED", "AT"), (6, 7, "2021-01-01", "AUTO", 100_000.0, "APPROVED", "AT"),
        (7, 7, "2021-01-01", "AUTO", 100_000.25, "APPROVED", "AT"), (8, 7, "2021-01-02", "AUTO", 5e6, "PENDING", "AT"),
        (9, 7, None, "AUTO", 5e6, "APPROVED", "AT"), (10, 7, "2021-01-02", "AUTO", float("nan"), "APPROVED", "AT"),
    ]
    for name, df in (("claims", claims(spark, rows)), ("customers", customers(spark, [])), ("products", products(spark, STANDARD_PRODUCTS))):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r["claim_id"]: (r["claim_year"], r["recovered_amount"], r["retained_amount"]) for r in jobs.reinsurance_recoveries(spark, str(tmp_path)).collect()}
    assert found == {
        2: (2020, 200_000.5, 100_000.0), 1: (2020, 1_500_000.0, 100_000.0), 3: (2020, 150_000.0, 100_000.0),
        4: (2020, 149_999.5, 750_000.5), 5: (2020, 0.0, 100_000.01), 7: (2021, 0.25, 100_000.0),
    }


def test_overlapping_versions_are_repaired(spark, tmp_path):
    rows = [
        ("AUTO", 1, "2019-01-01", None), ("AUTO", 2, "2020-01-01", "2020-01-31"), ("AUTO", 2, "2020-01-01", "2020-01-31"),
        ("AUTO", 0, "2019-06-01", "2019-06-30"), ("AUTO", 9, None, None), ("AUTO", 9, "2020-02-02", "2020-02-01"),
        ("HOME", 1, "2019-01-01", "2019-03-31"), ("HOME", 2, "2019-03-31", "2019-04-30"), ("HOME", 3, "2019-06-01", None),
    ]
    table = products(spark, rows)
    for name, df in (("claims", claims(spark, [])), ("customers", customers(spark, [])), ("products", table)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    repaired = jobs.product_version_repair(spark, str(tmp_path))
    key = lambda df: sorted((r["product_code"], str(r["effective_date"]), str(r["end_date"]), r["version"], r["is_current"]) for r in df.collect())
    assert key(repaired) == [
        ("AUTO", "2019-01-01", "2019-12-31", 1, False), ("AUTO", "2020-01-01", "2020-01-31", 2, False), ("AUTO", "2020-02-01", "None", 1, True),
        ("HOME", "2019-01-01", "2019-03-30", 1, False), ("HOME", "2019-03-31", "2019-04-30", 2, False), ("HOME", "2019-06-01", "None", 3, True),
    ]
    assert key(jobs.repair.repaired_versions(repaired)) == key(repaired)
    unused = jobs.repair.versions_never_in_force(table).orderBy(F.col("effective_date").asc_nulls_first())
    assert [(r["version"], str(r["effective_date"])) for r in unused.collect()] == [(9, "None"), (0, "2019-06-01"), (9, "2020-02-02")]


def test_lost_customer_ids_are_recovered(spark, tmp_path):
    rows = [
        (7, "x", "AT", "2020-01-01", "GOLD", 1.0), (7, "y", "AT", "2020-01-01", "GOLD", 1.0), (None, "z", "AT", "2020-01-01", "GOLD", 1.0),
        (8, "x", "DE", "2020-01-01", "GOLD", 1.0), (9, "x", "DE", "2020-01-01", "GOLD", 1.0), (None, "w", "DE", "2020-01-01", "GOLD", 1.0),
        *((None, f"Customer_{n}", None, None, None, None) for n in ("12", "-3", "0", "-0", "012", " 5", "5 ", "9" * 19, "+1", "")),
    ]
    for name, df in (("claims", claims(spark, [])), ("customers", customers(spark, rows)), ("products", products(spark, STANDARD_PRODUCTS))):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.customer_id_recovery(spark, str(tmp_path))
    assert found.count() == len(rows)
    new = {(r["name"], r["customer_id"], r["id_source"]) for r in found.where("id_source <> 'delivered'").collect()}
    none = {(f"Customer_{n}", None, "none") for n in ("-0", "012", " 5", "5 ", "9" * 19, "+1", "")}
    assert new == {("z", 7, "attributes"), ("w", None, "none"), ("Customer_12", 12, "name"), ("Customer_-3", -3, "name"), ("Customer_0", 0, "name"), *none}
