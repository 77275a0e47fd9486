"""Customer enrichment (with salting of hot keys) and the effective-date product join."""

# Every customer, claim and product row below is made up for the tests.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import STANDARD_PRODUCTS, claims, customers, products
from claimlens.operators.conform import normalize_validity_dates, survive_customers
from claimlens.operators.lookups import (
    enrich_claims,
    enriched_claim_columns,
    hot_key_fanout,
    resolve_product_versions,
    skew_safe_join,
)
from claimlens.plans.fact import build_fact
from claimlens.sources import read_sources
from claimlens.sources.tables import Sources


def _resolve(spark, claim_rows, product_rows=STANDARD_PRODUCTS, **kw):
    enriched = enrich_claims(claims(spark, claim_rows), survive_customers(customers(spark, [])), fanout={})
    return resolve_product_versions(enriched, normalize_validity_dates(products(spark, product_rows)), **kw)


def test_bounds_are_inclusive_and_gaps_stay_unmatched(spark):
    rows = [
        (1, 9, "2018-12-31 23:59", "AUTO", 1.0, "APPROVED", "AT"),
        (2, 9, "2019-01-01", "AUTO", 1.0, "APPROVED", "AT"),
        (3, 9, "2021-03-15", "LIFE", 1.0, "APPROVED", "AT"),
        (4, 9, "2011-12-31", "AUTO", 1.0, "APPROVED", "AT"),
        (5, 9, None, "AUTO", 1.0, "APPROVED", "AT"),
        (6, 9, "2020-07-01 08:00", "HOME", 1.0, "APPROVED", "AT"),
        (7, 9, "2020-01-01", "auto", 1.0, "APPROVED", "AT"),
    ]
    got = {r["claim_id"]: r["product_version"] for r in _resolve(spark, rows).collect()}
    assert got == {1: 1, 2: 2, 3: None, 4: None, 5: None, 6: 2, 7: None}


def test_overlapping_versions_multiply_rows(spark):
    prods = STANDARD_PRODUCTS + [("AUTO", 3, "2019-06-01", "2019-06-30"), ("AUTO", 4, None, None)]
    rows = [(1, 9, "2019-06-10", "AUTO", 1.0, "APPROVED", "AT"), (2, 9, "2019-07-10", "AUTO", 1.0, "APPROVED", "AT")]
    got = sorted((r["claim_id"], r["product_version"]) for r in _resolve(spark, rows, prods).collect())
    assert got == [(1, 2), (1, 3), (2, 2)]


def test_month_bucket_join_equals_broadcast_join(spark, tiny_dir):
    src = read_sources(spark, tiny_dir)
    enriched = enrich_claims(src.claims, survive_customers(src.customers), fanout={})
    dated = normalize_validity_dates(src.products)
    broadcast = resolve_product_versions(enriched, dated)
    bucketed = resolve_product_versions(enriched, dated, broadcast_rows=0)
    assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, bucketed.collect()), key=str)


def test_a_hot_product_month_is_spread_over_tasks(spark):
    # Half of the made-up claims fall into one month of AUTO; some have no type or date.
    rows = [(i, 9, "2020-05-10" if i % 2 else f"20{10 + i % 13}-0{1 + i % 9}-01", "AUTO", 1.0, "APPROVED", "AT") for i in range(4_000)]
    rows += [(5_000 + i, 9, None if i % 2 else "2020-05-10", "HOME" if i % 2 else None, 1.0, "APPROVED", "AT") for i in range(400)]
    table = enriched_claim_columns(claims(spark, rows))
    dated = normalize_validity_dates(products(spark, STANDARD_PRODUCTS))
    options = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        by_month = resolve_product_versions(table, dated, broadcast_rows=0)
        per_task = [r["count"] for r in by_month.groupBy(F.spark_partition_id()).count().collect()]
        found = sorted(map(tuple, by_month.collect()), key=str)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 4_400 and max(per_task) < 0.15 * 4_400
    assert found == sorted(map(tuple, resolve_product_versions(table, dated).collect()), key=str)


def test_salting_does_not_change_the_result(spark, small_dir):
    src = read_sources(spark, small_dir)
    fanout = hot_key_fanout(src.claims, "customer_id", partitions=64)
    # The fleet account holds about a tenth of the claims: several partitions' worth at 64.
    assert fanout and max(fanout.values()) >= 4
    plain = build_fact(src, fanout={}, partitions=64)
    salted = build_fact(src, fanout=fanout, partitions=64)
    assert plain.count() == salted.count() == src.claims.count()
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)


def test_hot_keys_are_only_keys_above_an_average_partition(spark, small_dir):
    claims = read_sources(spark, small_dir).claims
    total = claims.count()
    for partitions in (8, 64, 512):
        fanout = hot_key_fanout(claims, "customer_id", partitions)
        counts = dict(claims.where("customer_id IS NOT NULL").groupBy("customer_id").count().collect())
        expected = {k for k, n in counts.items() if n > total / partitions}
        assert set(fanout) == expected
        assert sum(fanout.values()) <= partitions + len(fanout)


def test_null_ids_and_unknown_ids_stay_unmatched(spark):
    c = claims(
        spark,
        [
            (1, None, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT"),
            (2, 42, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT"),
            (3, 7, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT"),
            (3, 7, "2020-01-01", "AUTO", 1.0, "APPROVED", "AT"),
        ],
    )
    k = customers(spark, [(None, "Customer_", "AT", None, "GOLD", 1.0), (7, "Customer_7", "DE", None, None, 5.0)])
    enriched = enrich_claims(c, survive_customers(k))
    got = sorted((r["claim_id"], r["customer_match_status"], r["tier"]) for r in enriched.collect())
    assert got == [(1, "UNMATCHED", None), (2, "UNMATCHED", None), (3, "MATCHED", None), (3, "MATCHED", None)]


def test_claim_date_keeps_the_wall_clock_date_in_any_session_zone(spark):
    rows = [(1, 9, "2019-01-01 23:30", "AUTO", 1.0, "APPROVED", "AT")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _resolve(spark, rows).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got["claim_date"] == dt.date(2019, 1, 1) and got["product_version"] == 2


def test_fact_keeps_one_row_per_claim_on_clean_tables(spark, small_dir):
    src = read_sources(spark, small_dir)
    fact = build_fact(Sources(src.claims, src.customers, src.products))
    assert fact.count() == src.claims.count()
    assert fact.select("claim_id").distinct().count() == src.claims.select("claim_id").distinct().count()


def test_skew_safe_join_equals_a_plain_join_for_every_join_type(spark):
    # Made-up probe rows: key 1 is hot, key NULL is frequent, key 3 has no partner, rows repeat.
    left = spark.createDataFrame(
        [(i, 1 if i % 3 else None, i % 5) for i in range(300)] + [(1000, 3, 0), (1001, 2, 1), (1001, 2, 1)],
        "claim_id long, customer_id long, claim_date int",
    )
    right = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "customer_id long, label string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = left.join(right, on="customer_id", how=how)
        salted = skew_safe_join(left, right, "customer_id", how, fanout={1: 7}, partitions=16)
        cols = plain.columns
        assert sorted(map(tuple, salted.select(*cols).collect()), key=str) == sorted(
            map(tuple, plain.collect()), key=str
        ), how
