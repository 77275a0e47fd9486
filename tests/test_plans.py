"""The batch job, CSV round trip, incremental refresh and the customer dimension merge."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimlens.operators import marts, rollups
from claimlens.operators.conform import survive_customers
from claimlens.operators.quality import GateFailedError
from claimlens.plans import dimension, export, incremental
from claimlens.plans.fact import build_fact
from claimlens.sources import MissingColumnsError, check_sources, read_sources
from claimlens.sources.csv_marts import HEALTH_LIFE_SCHEMA, PROPERTY_CASUALTY_SCHEMA, read_csv, write_csv
from claimlens.sources.tables import Sources


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_missing_column_stops_before_reading_rows(spark, tiny_dir, workdir):
    src = read_sources(spark, tiny_dir)
    broken = os.path.join(workdir, "claims.parquet")
    src.claims.drop("status").write.parquet(broken)
    with pytest.raises(MissingColumnsError, match="claims: status"):
        check_sources(spark, Sources(spark.read.parquet(broken), src.customers, src.products))


def test_csv_export_round_trip_and_dashboard_feed(spark, small_dir, workdir):
    fact = build_fact(read_sources(spark, small_dir))
    root = os.path.join(workdir, "csv")
    written = {r["portfolio"]: r["row_count"] for r in export.export_portfolios(fact, root).collect()}
    mart = marts.property_casualty_portfolio(fact)
    back = read_csv(spark, os.path.join(root, "property_casualty"), PROPERTY_CASUALTY_SCHEMA)
    assert written["property_casualty"] == mart.count()
    assert _rows(back) == _rows(mart)
    with open(next(p for p in sorted(os.scandir(os.path.join(root, "health_life")), key=lambda e: e.name)
                   if p.name.endswith(".csv")).path) as handle:
        assert handle.readline().strip().startswith("customer_tier,claim_country,product_code")
    direct = rollups.portfolio_kpis(
        rollups.portfolio_rows(marts.health_life_portfolio(fact), marts.property_casualty_portfolio(fact))
    )
    assert _rows(export.dashboard_feed(spark, root)) == _rows(direct)


def test_incremental_refresh_survives_a_stop_and_repeats_nothing(spark, small_dir, workdir):
    src = read_sources(spark, small_dir)
    store = os.path.join(workdir, "store")
    cuts = src.claims.select(F.percentile_approx(F.unix_micros("ingested_at"), [0.3, 0.6]).alias("q")).first()["q"]
    first = incremental.refresh_fact(spark, src, store, upto=int(cuts[0]))
    assert first["run"] == 1
    # A run that dies after writing data but before recording itself leaves a partition that must be ignored.
    build_fact(src).write.parquet(os.path.join(store, "fact", "run=2"))
    assert incremental.stored_fact(spark, store).count() == first["fact_rows"]
    second = incremental.refresh_fact(spark, src, store, upto=int(cuts[1]))
    assert second["run"] == 2 and second["low_watermark_micros"] == first["high_watermark_micros"]
    incremental.refresh_fact(spark, src, store)
    assert incremental.refresh_fact(spark, src, store)["run"] is None
    stored = incremental.stored_fact(spark, store)
    assert _rows(stored) == _rows(build_fact(src))


def test_dimension_merge_is_order_free_and_idempotent(spark, small_dir, workdir):
    customers = read_sources(spark, small_dir).customers
    expected = _rows(survive_customers(customers))
    by_year = dimension.yearly_deliveries(customers)
    some = dict(list(by_year.items())[:4]) | {"even": customers.where("customer_id % 2 = 0"), "all": customers}
    forward = dimension.merge_deliveries(spark, os.path.join(workdir, "a"), some)
    assert _rows(forward) == expected
    halves = [customers.where("customer_id % 3 = 0"), customers.where("customer_id % 3 <> 0 OR customer_id IS NULL")]
    store = os.path.join(workdir, "b")
    dimension.merge_deliveries(spark, store, {"second": halves[1], "first": halves[0]})
    for name in ("first", "sent again"):
        assert _rows(dimension.merge_deliveries(spark, store, {name: halves[0]})) == expected


def test_refresh_upto_accepts_aware_datetimes(spark, tiny_dir, workdir):
    src = read_sources(spark, tiny_dir)
    got = incremental.refresh_fact(spark, src, os.path.join(workdir, "s"), upto=dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc))
    assert got["run"] is None


def test_csv_round_trip_keeps_awkward_text_and_numbers(spark, workdir):
    # Made-up mart rows with text that needs quoting and numbers that print in exponent form.
    rows = [
        ("GOLD", "A,T", 'say "hi"', "two\nlines", 1, 1.6e8, 1.6e8, 1, 0, 0, 100.0),
        ("", None, "HOME", "Home", 2, 12345678.91, 6172839.455, 0, 1, 1, 0.0),
        (None, "DE", "LIFE", None, 3, None, None, 0, 0, 3, 0.0),
    ]
    mart = spark.createDataFrame(rows, HEALTH_LIFE_SCHEMA)
    path = os.path.join(workdir, "hl")
    write_csv(mart, path)
    back = read_csv(spark, path, HEALTH_LIFE_SCHEMA)
    assert _rows(back) == _rows(mart)


def test_schema_report_lists_every_required_column(spark, tiny_dir):
    report = {(r["table_name"], r["column_name"]): (r["present"], r["source_type"])
              for r in check_sources(spark, read_sources(spark, tiny_dir)).collect()}
    assert len(report) == 7 + 6 + 9
    assert all(present for present, _ in report.values())
    assert report[("claims", "claim_date")][1] == "timestamp_ntz"
    assert report[("products", "effective_date")][1] == "string"
    assert ("claims", "ingested_at") not in report
