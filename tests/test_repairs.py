"""Edge cases of the jobs: future-dated claims, large version tables, changed dimensions, empty tables, odd text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.operators import marts
from claimlens.operators.conform import normalize_validity_dates, survive_customers
from claimlens.plans import incremental
from claimlens.plans.fact import build_fact
from claimlens.sources import read_sources
from claimlens.sources.csv_marts import PROPERTY_CASUALTY_SCHEMA, read_csv, write_csv
from claimlens.sources.tables import Sources
from claimlens.streaming import claims as streaming
from claimlens.streaming.sources import read_claims_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _day(text):
    return F.lit(text).cast("timestamp_ntz")


def test_future_dated_claim_does_not_hide_later_arrivals(spark, tiny_dir, workdir):
    claims = spark.read.parquet(f"{tiny_dir}/claims.parquet").where("claim_date is not null").limit(1)
    first = claims.withColumn("claim_date", _day("2030-01-01")).withColumn("ingested_at", F.lit("2023-01-01").cast("timestamp"))
    second = claims.withColumn("claim_date", _day("2023-01-02")).withColumn("ingested_at", F.lit("2023-01-03").cast("timestamp"))
    landing, work = os.path.join(workdir, "landing"), os.path.join(workdir, "daily")
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(landing)
        daily, late = streaming.run_daily_claims_with_cutoff(read_claims_stream(spark, landing), work, 7)
    assert sorted((str(r[0]), r[1]) for r in daily.collect()) == [("2023-01-02", 1), ("2030-01-01", 1)]
    assert late.count() == 0


def test_month_buckets_give_the_same_fact_and_stay_bounded(spark, tiny_dir):
    s = read_sources(spark, tiny_dir)
    far = s.products.withColumn("end_date", F.coalesce("end_date", F.lit("9999-12-31")))
    for products in (s.products, far):
        own = Sources(s.claims, s.customers, products)
        assert _rows(build_fact(own, broadcast_rows=0)) == _rows(build_fact(own))


def test_large_version_table_can_be_joined_to_a_stream(spark, tiny_dir, workdir, monkeypatch):
    s = read_sources(spark, tiny_dir)
    resolve = streaming.resolve_product_versions
    monkeypatch.setattr(streaming, "resolve_product_versions", lambda e, p: resolve(e, p, broadcast_rows=0))
    stream = read_claims_stream(spark, f"{tiny_dir}/claims.parquet")
    sink, checkpoint = os.path.join(workdir, "fact"), os.path.join(workdir, "checkpoint")
    found = streaming.run_fact_stream(stream, survive_customers(s.customers), s.products, sink, checkpoint)
    assert _rows(found) == _rows(build_fact(s))


def test_refresh_corrects_rows_of_changed_customers_and_products(spark, tiny_dir, workdir):
    s = read_sources(spark, tiny_dir)
    middle = s.claims.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    incremental.refresh_fact(spark, s, workdir, upto=middle)
    customers = s.customers.withColumn("tier", F.when(F.col("customer_id") % 3 == 0, F.lit("GOLD")).otherwise(F.col("tier")))
    products = s.products.withColumn("avg_premium", F.when(F.col("product_code") == "AUTO", 1).otherwise(F.col("avg_premium")))
    for now in (Sources(s.claims, customers, s.products), Sources(s.claims, customers, products), s):
        incremental.refresh_fact(spark, now, workdir)
        assert _rows(incremental.stored_fact(spark, workdir)) == _rows(build_fact(now))
    assert incremental.refresh_fact(spark, s, workdir)["run"] is None


def test_csv_round_trip_keeps_outer_blanks(spark, workdir):
    row = [" AT " if f.dataType.simpleString() == "string" else None for f in PROPERTY_CASUALTY_SCHEMA]
    mart = spark.createDataFrame([row], PROPERTY_CASUALTY_SCHEMA)
    write_csv(mart, os.path.join(workdir, "mart"))
    assert _rows(read_csv(spark, os.path.join(workdir, "mart"), PROPERTY_CASUALTY_SCHEMA)) == [tuple(row)]


@pytest.mark.parametrize(
    "text, valid",
    [("2020-01-01", True), ("2020-01-01 12:30:00", True), ("2020-01-01T12:30:00.5Z", True)]
    + [(t, False) for t in ("2020-01-01 junk", "2020-01-01Txx", "2020-01-01 ", "2020-01-01 25:00:00", "2020-01-01\n")],
)
def test_only_real_times_may_follow_a_date(spark, tiny_dir, text, valid):
    products = spark.read.parquet(f"{tiny_dir}/products.parquet").limit(1).withColumn("effective_date", F.lit(text))
    assert (normalize_validity_dates(products).first()["effective_date"] is not None) == valid


def test_lifetime_value_is_averaged_unrounded(spark, tiny_dir):
    fact = build_fact(read_sources(spark, tiny_dir)).limit(3).withColumn("tier", F.lit("GOLD"))
    values = F.element_at(F.array(F.lit(0.005), F.lit(0.015), F.lit(float("nan"))), F.row_number().over(_any_order()))
    summary = marts.customer_tier_summary(fact.withColumn("lifetime_value", values)).first()
    assert summary["average_customer_lifetime_value"] == pytest.approx(0.01)


def _any_order():
    from pyspark.sql import Window

    return Window.orderBy("claim_id")


def test_jobs_on_empty_tables(spark, tiny_dir, workdir):
    for name in ("claims", "customers", "products"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(f"{workdir}/{name}.parquet")
    assert jobs.customer_dimension_merge(spark, workdir).count() == 0
    refreshed = jobs.incremental_fact_refresh(spark, workdir)
    assert refreshed.count() == 0 and refreshed.columns == jobs.fact_claims_build(spark, workdir).columns
    assert [tuple(r) for r in jobs.country_product_rollup(spark, workdir).collect()] == [("all", None, None, 0, None, 0, 0.0)]
