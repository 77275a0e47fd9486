"""Claim analysis, cleansing and review jobs on small made-up claims, and the building blocks they share."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from builders import STANDARD_PRODUCTS, claims, customers, products, utc
from claimlens import jobs
from claimlens.operators import cleansing, marts, release, reserving, review, trends
from claimlens.operators.conform import survive_customers
from claimlens.plans import dimension
from claimlens.plans.fact import build_fact
from claimlens.sources import read_sources
from claimlens.streaming.claims import batch_fact


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_marts_from_subtotals_equal_marts_from_the_fact(spark, tiny_dir, workdir):
    path = os.path.join(workdir, "fact")
    build_fact(read_sources(spark, tiny_dir)).write.parquet(path)
    fact = spark.read.parquet(path)
    groups = marts.claim_groups(fact)
    for name in sorted(marts.GROUPED_MARTS):
        build = marts.MART_BUILDERS[name]
        assert _rows(build(groups)) == _rows(build(fact)), name


def test_a_micro_batch_spreads_its_hot_customer(spark, tiny_dir):
    source = read_sources(spark, tiny_dir)
    batch = claims(spark, [(i, 7 if i % 2 else i, "2020-01-01", "AUTO", 1.0, "PENDING", "PT") for i in range(40)])
    fact = batch_fact(batch, survive_customers(source.customers), source.products)
    assert "_fanout" in fact._jdf.queryExecution().optimizedPlan().toString()
    assert fact.count() == 40


def test_dimension_merges_store_only_the_delivery(spark, workdir):
    first = customers(spark, [(1, "A", "PT", "2020-01-01", "GOLD", 1.0), (2, "B", "PT", "2020-01-01", None, 2.0)])
    newer = customers(spark, [(1, "A", "ES", "2021-01-01", "GOLD", 1.0), (None, "C", "PT", "2021-01-01", None, 3.0)])
    table, compact = os.path.join(workdir, "table"), os.path.join(workdir, "compact")
    dimension.merge_deliveries(spark, table, {"first": first, "newer": newer, "first again": first})
    assert spark.read.parquet(os.path.join(table, "delivery=newer")).count() == 1
    dimension.merge_delivery(compact, "all", dimension.current_dimension(spark, table))
    for folder in (table, compact):
        stored = dimension.current_dimension(spark, folder).orderBy("customer_id").collect()
        assert [(r.customer_id, r.country) for r in stored] == [(1, "ES"), (2, "PT")]


def test_severity_bands_put_edges_in_the_upper_band(spark):
    amounts = [-1.0, 0.0, 9_999.99, 10_000.0, 1_000_000.0, None, float("nan")]
    fact = spark.createDataFrame([("AUTO", 1, a) for a in amounts], "product_code string, product_version int, claim_amount double")
    got = {r.amount_band: (r.claim_count, r.total_claim_amount, r.claim_share) for r in trends.claim_severity_bands(fact).collect()}
    assert got == {
        0: (1, -1.0, 14.29),
        1: (2, 9_999.99, 28.57),
        2: (1, 10_000.0, 14.29),
        6: (1, 1_000_000.0, 14.29),
        None: (2, None, 28.57),
    }


def test_frequency_counts_a_repeated_delivery_once(spark):
    rows = [(1, 7, "2020-01-01"), (1, 7, "2020-01-01"), (2, 7, "2020-05-01"), (3, 8, "2020-05-01"), (4, 8, None), (5, None, "2020-01-01")]
    got = trends.customer_claim_frequency_histogram(claims(spark, [(*r, "AUTO", 1.0, "PENDING", "PT") for r in rows]))
    assert _rows(got) == sorted([(2020, 2, 1), (2020, 1, 1), (None, 1, 1)], key=str)


def test_version_transition_day_belongs_to_the_new_version(spark):
    days = ["2018-12-01", "2018-12-02", "2018-12-31", "2019-01-01", "2019-01-30", "2019-01-31"]
    frame = claims(spark, [(i, 1, day, "AUTO", 10.0 * i, "PENDING", "PT") for i, day in enumerate(days)])
    got = trends.version_transition_claims(frame, products(spark, STANDARD_PRODUCTS[:3])).collect()
    assert [(r.claims_before, r.claims_after, r.average_amount_before, r.average_amount_after) for r in got] == [(2, 2, 15.0, 35.0)]


def test_cleansing_accepts_or_quarantines_every_row(spark):
    old, new = utc("2024-01-01"), utc("2024-02-01")
    feed = claims(
        spark,
        [
            (1, 1, "2024-01-01", " au to", 5.0, "approved", "pt ", old),
            (1, 1, "2024-01-01", "AUTO", 5.0, "APPROVED", "PT", new),
            (1, 1, "2024-01-01", "AUTO", -5.0, "LOST", "PT", utc("2024-03-01")),
            (2, None, None, " ", None, None, None, old),
            (3, 1, "2024-01-01", "BOAT", 5.0, "PENDING", "PT", old),
        ],
    )
    checked = cleansing.check_claims(feed)
    accepted = cleansing.accepted_claims(checked)
    assert [(r.claim_id, r.claim_type, r.ingested_at.month) for r in accepted.orderBy("claim_id").collect()] == [(1, "AUTO", 2), (2, None, 1)]
    refused = {(r.claim_id, r.claim_type, tuple(r.reasons)) for r in cleansing.quarantined_claims(checked).collect()}
    assert refused == {
        (1, " au to", ("repeated_claim",)),
        (1, "AUTO", ("unknown_status", "negative_amount")),
        (3, "BOAT", ("unknown_claim_type",)),
    }
    again = cleansing.accepted_claims(cleansing.check_claims(accepted))
    assert _rows(again) == _rows(accepted)


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 1.0], [float(i % 701) for i in range(5_000)]])
def test_exact_median(spark, values):
    frame = spark.createDataFrame([("a", v) for v in values] + [("a", None), (None, 9.0)], "k string, v double")
    ranked, n = sorted(values), len(values)
    expected = (ranked[(n - 1) // 2] + ranked[n // 2]) / 2
    assert _rows(review.exact_medians(frame, "k", "v")) == sorted([("a", expected), (None, 9.0)], key=str)


def test_review_reasons_at_their_borders(spark):
    # Five claims within 30 days for customer 1, spread over 31 for customer 2; amounts differ unless stated.
    rows = [(i, 1, f"2024-01-{d:02d}", 10.0 + i) for i, d in enumerate((1, 2, 3, 4, 30))]
    rows += [(10 + i, 2, f"2024-01-{d:02d}", 30.0 + i) for i, d in enumerate((1, 2, 3, 4, 31))]
    rows += [(20, 3, "2024-01-01", 50.0), (21, 3, "2024-01-31", 50.0), (22, 4, "2024-01-01", 60.0), (23, 4, "2024-02-01", 60.0)]
    rows += [(24, None, "2024-01-01", 9_999.0), (24, None, "2024-01-01", 9_999.0)]
    got = review.fraud_review_queue(claims(spark, [(*r[:3], "AUTO", r[3], "PENDING", "PT") for r in rows])).collect()
    assert [(r.claim_id, r.frequent, r.large, r.repeated) for r in got] == [
        (24, False, True, False),
        (20, False, False, True),
        (21, False, False, True),
        (4, True, False, False),
    ]


def test_small_groups_are_merged_or_withheld(spark):
    rows = [(2024, "AUTO", "PT", "GOLD", "PENDING", 100.0, i) for i in range(3)]
    rows += [(2024, "AUTO", None, "GOLD", "PENDING", 200.0, i) for i in range(2)]
    rows += [(2024, "AUTO", "ES", "GOLD", "PENDING", 300.0, i) for i in (1, 1, 2, 3)]
    rows += [(2024, "HOME", "ES", "GOLD", "PENDING", 400.0, 1)]
    schema = "claim_year int, claim_type string, claim_country string, customer_tier string, status string, claim_amount double, customer_id long"
    got = release.anonymised_claims(spark.createDataFrame(rows, schema), k=3)
    assert sorted((r.claim_country, r.claim_amount) for r in got.collect()) == [("ES", 300.0)] * 4 + [("PT", 100.0)] * 3
    merged = release.anonymised_claims(spark.createDataFrame(rows[:5] + [(*rows[4][:6], 9)], schema), k=4)
    assert [(r.claim_country, r.claim_amount) for r in merged.orderBy("claim_amount").collect()] == [("OTHER", 100.0)] * 3 + [("OTHER", 200.0)] * 3


def test_reserve_projection_equals_plain_chain_ladder(spark, tiny_dir):
    """The same method in plain Python over the smallest claims table."""
    last = reserving.parse_quarter("2024-Q4")
    cells = defaultdict(float)
    for r in read_sources(spark, tiny_dir).claims.selectExpr(
        "claim_type", "claim_amount", "year(claim_date) * 4 + quarter(claim_date) - 1 AS o",
        "year(to_utc_timestamp(ingested_at, current_timezone())) * 4 + quarter(to_utc_timestamp(ingested_at, current_timezone())) - 1 AS i",
    ).collect():
        if r.o is not None and r.claim_amount is not None:
            cells[r.claim_type, r.o, max(r.i - r.o, 0)] += r.claim_amount

    def upto(kind, o, d):
        return sum(a for (k, q, e), a in cells.items() if k == kind and q == o and e <= d)

    expected = {}
    for kind in {k for k, _, _ in cells}:
        quarters = sorted({q for k, q, _ in cells if k == kind and q <= last})
        growth = {}
        for d in range(last - quarters[0] + 1) if quarters else ():
            old = [o for o in quarters if o + d + 1 <= last]
            base = sum(upto(kind, o, d) for o in old)
            growth[d] = sum(upto(kind, o, d + 1) for o in old) / base if base else 1.0
        for o in quarters:
            now = projected = upto(kind, o, last - o)
            for d in range(last - o, last - quarters[0] + 1):
                projected *= growth[d]
            expected[kind, f"{o // 4}-Q{o % 4 + 1}"] = (now, projected, upto(kind, o, 10_000))
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.claims_reserve_projection(spark, tiny_dir).collect()}
    assert got.keys() == expected.keys() and got
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-4), key
