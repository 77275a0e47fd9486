"""Quality checks, reports, reconciliation and the gate on hand-built tables."""

# Every customer, claim and product row below is made up for the tests.

from __future__ import annotations

import pytest

from builders import claims, customers, products
from claimlens.operators import quality
from claimlens.operators.integrity import dangling_keys, duplicate_records, orphan_claims
from claimlens.plans.fact import build_fact
from claimlens.rules import BusinessRules
from claimlens.sources import read_sources


def test_duplicate_groups_count_null_keys_as_one_group(spark):
    rows = [(k, "x", "AT", None, None, None) for k in (1, 1, 1, None, None, 2)]
    report = quality.customers_quality_report(customers(spark, rows)).first()
    assert report["duplicate_customer_ids"] == 2
    assert report["null_customer_ids"] == 2
    assert report["row_count"] == 6


def test_reports_are_zero_on_empty_tables(spark):
    empty_claims = claims(spark, [])
    assert quality.claims_quality_report(empty_claims).first().asDict() == {
        "row_count": 0,
        "duplicate_claim_ids": 0,
        "negative_claim_amounts": 0,
        "invalid_status": 0,
        "invalid_claim_type": 0,
    }
    assert quality.products_quality_report(products(spark, [])).first()["row_count"] == 0
    assert dangling_keys(empty_claims, customers(spark, [])).first()["dangling_claims"] == 0


def test_domain_checks_are_exact_and_an_empty_list_rejects_everything(spark):
    c = claims(
        spark,
        [
            (1, 1, "2020-01-01", "auto", -1.0, "approved", "AT"),
            (2, 1, "2020-01-01", "Home ", -0.0, None, "AT"),
            (3, 1, "2020-01-01", None, float("nan"), "VOID", "AT"),
            (4, 1, "2020-01-01", "AUTO", None, "APPROVED", "AT"),
        ],
    )
    r = quality.claims_quality_report(c).first()
    assert (r["invalid_claim_type"], r["invalid_status"], r["negative_claim_amounts"]) == (2, 2, 1)
    k = customers(spark, [(1, "a", "AT", None, "Gold", 1.0), (2, "b", "AT", None, None, 1.0)])
    assert quality.customers_quality_report(k, BusinessRules(customer_tiers=())).first()["invalid_tier"] == 1


def test_overlap_rules(spark):
    rows = [
        ("HOME", 1, "2020-01-01", "2020-03-31"),
        ("HOME", 2, "2020-03-31", "2020-12-31"),  # touches its neighbour
        ("HOME", 3, "2020-06-01", "2020-06-30"),  # inside version 2: not adjacent to 1
        ("AUTO", 1, "2020-01-01", None),
        ("AUTO", 2, "2021-01-01", None),  # overlaps an open version, not by the neighbour rule
        ("PET", 1, None, None),
    ]
    got = quality.version_overlaps(products(spark, rows)).first()
    assert (got["neighbour_overlaps"], got["strict_overlaps"]) == (2, 3)


def test_invalid_ranges_and_current_counts(spark):
    rows = [
        ("TRAVEL", 1, "2021-01-01", "2020-01-01", False),
        ("HOME", 1, "2020-07-01", "2020-07-01", True),  # one-day version is valid
        ("HOME", 2, "2020-07-02", None, True),
        ("PET", 1, None, None, None),
    ]
    p = products(spark, rows)
    assert quality.invalid_date_ranges(p).first()["invalid_date_ranges"] == 2
    # HOME has two current rows, TRAVEL none; PET has only NULLs and is not counted.
    assert quality.current_version_violations(p).first()["invalid_current_version_codes"] == 2


def test_gate_raises_and_names_the_conditions(spark):
    fact = claims(spark, [(1, 1, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT")] * 2).withColumnRenamed(
        "country", "claim_country"
    )
    fact = fact.selectExpr("*", "CAST(NULL AS STRING) AS product_code", "'MATCHED' AS customer_match_status")
    raw = claims(spark, [(1, 1, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT")])
    gate = quality.fact_quality_gate(quality.fact_reconciliation(fact, raw))
    assert gate.first().asDict() == {"row_count_reconciliation": False, "duplicate_claim_ids": 1, "passed": False}
    with pytest.raises(quality.GateFailedError, match="row count differs.*1 claim ids"):
        quality.enforce_gate(gate)


def test_orphans_and_duplicates(spark):
    c = claims(
        spark,
        [
            (1, None, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT"),
            (2, 5, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT"),
            (2, 5, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT"),
            (3, 6, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT"),
        ],
    )
    k = customers(
        spark,
        [
            (6, "Customer_6", "AT", "2020-01-02", None, None),
            (6, "Customer_6", "AT", None, None, None),
            (6, "Customer_6", "AT", "2020-01-01", None, None),
            (None, None, None, None, None, None),
            (None, None, None, None, None, None),
        ],
    )
    assert sorted(r["claim_id"] for r in orphan_claims(c, k).collect()) == [1, 2, 2]
    assert dangling_keys(c, k).first()["dangling_claims"] == 2
    dates = [r["registration_date"] for r in duplicate_records(k).collect()]
    assert [str(x) for x in dates] == ["2020-01-01", "2020-01-02", "None"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reconciliation_shortcut_equals_the_full_count(spark, folder, request):
    src = read_sources(spark, request.getfixturevalue(folder))
    fact = build_fact(src)
    full = quality.fact_reconciliation(fact, src.claims).first().asDict()
    raw = quality.claims_quality_report(src.claims).first()
    counts = fact.agg(*quality.fact_row_counts()).first().asDict()
    quick = quality.reconcile_counts(fact, counts, raw["row_count"], raw["duplicate_claim_ids"])
    assert quick == full
    assert quality.gate_verdict(quick) == quality.fact_quality_gate(quality.fact_reconciliation(fact, src.claims)).first().asDict()
