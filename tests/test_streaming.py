"""Streaming jobs: restart from the checkpoint with new files, lateness split, running summaries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.functions.dates import wall_clock_utc_micros
from claimlens.operators import marts
from claimlens.plans.fact import build_fact
from claimlens.sources import read_sources
from claimlens.streaming import claims as streaming
from claimlens.specs import spec_sql
from claimlens.streaming.sinks import write_batch, written_batches
from claimlens.streaming.sources import read_claims_stream
from support import compare


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _split_claims(spark, tables_dir, folder):
    """Writes the claims as two arrival batches (by ingestion time) into ``folder``; returns paths."""
    claims = spark.read.parquet(f"{tables_dir}/claims.parquet")
    cut = claims.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = claims.where(F.unix_micros("ingested_at") <= cut)
    late = claims.where(F.unix_micros("ingested_at") > cut)
    staging = folder + "_staging"
    early.write.parquet(os.path.join(staging, "a"))
    late.write.parquet(os.path.join(staging, "b"))
    os.makedirs(folder)
    return staging


def _land(staging, name, folder):
    for entry in os.scandir(os.path.join(staging, name)):
        if entry.name.endswith(".parquet"):
            os.rename(entry.path, os.path.join(folder, f"{name}-{entry.name}"))


def test_fact_stream_restarts_without_loss_or_repeats(spark, small_dir, workdir):
    src = read_sources(spark, small_dir)
    landing = os.path.join(workdir, "landing")
    staging = _split_claims(spark, small_dir, landing)
    clean = streaming.materialize_customers(src.customers, os.path.join(workdir, "clean"))
    sink, checkpoint = os.path.join(workdir, "fact"), os.path.join(workdir, "checkpoint")

    _land(staging, "a", landing)
    stream = read_claims_stream(spark, landing)
    first = streaming.run_fact_stream(stream, clean, src.products, sink, checkpoint).count()
    _land(staging, "b", landing)
    # A fresh query on the same checkpoint picks up only the new file.
    stream = read_claims_stream(spark, landing)
    final = streaming.run_fact_stream(stream, clean, src.products, sink, checkpoint)
    assert 0 < first < final.count()
    assert _rows(final) == _rows(build_fact(src))


def test_monthly_summary_stream_counts_late_claims_in_their_month(spark, small_dir, workdir):
    src = read_sources(spark, small_dir)
    landing = os.path.join(workdir, "landing")
    staging = _split_claims(spark, small_dir, landing)
    clean = streaming.materialize_customers(src.customers, os.path.join(workdir, "clean"))
    work = os.path.join(workdir, "monthly")
    _land(staging, "a", landing)
    streaming.run_monthly_summary_stream(read_claims_stream(spark, landing), clean, src.products, work)
    _land(staging, "b", landing)
    final = streaming.run_monthly_summary_stream(read_claims_stream(spark, landing), clean, src.products, work)
    assert _rows(final) == _rows(marts.monthly_summary(build_fact(src)))


def test_lateness_cutoff_splits_rows(spark, small_dir, workdir):
    claims = spark.read.parquet(f"{small_dir}/claims.parquet")
    daily, late = streaming.run_daily_claims_with_cutoff(read_claims_stream(spark, f"{small_dir}/claims.parquet"), workdir, 7)
    deadline = wall_clock_utc_micros(F.col("claim_date")) + F.lit(7 * 86_400_000_000)
    expected_late = claims.where(~F.coalesce(F.unix_micros("ingested_at") <= deadline, F.lit(False)))
    assert _rows(late) == _rows(expected_late)
    on_time = claims.count() - expected_late.count()
    assert daily.agg(F.sum("claim_count")).first()[0] == on_time


def test_ingestion_time_jobs_do_not_depend_on_the_session_zone(spark, small_dir, workdir):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            stream = read_claims_stream(spark, f"{small_dir}/claims.parquet")
            daily, late = streaming.run_daily_claims_with_cutoff(stream, os.path.join(workdir, zone.replace("/", "_")), 7)
            results.append((_rows(daily), late.count(), _rows(jobs.late_arrival_profile(spark, small_dir))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]


def test_daily_counts_over_two_arrivals(spark, small_dir, workdir):
    landing = os.path.join(workdir, "landing")
    staging = _split_claims(spark, small_dir, landing)
    work = os.path.join(workdir, "daily")
    _land(staging, "a", landing)
    first, _ = streaming.run_daily_claims_with_cutoff(read_claims_stream(spark, landing), work, 7)
    first.collect()
    _land(staging, "b", landing)
    final, late = streaming.run_daily_claims_with_cutoff(read_claims_stream(spark, landing), work, 7)
    problems = compare(final, small_dir, spec_sql("daily_claims_with_lateness_cutoff"))
    assert not problems, problems
    assert late.count() + final.agg(F.sum("claim_count")).first()[0] == spark.read.parquet(f"{small_dir}/claims.parquet").count()


def test_a_replayed_batch_replaces_its_own_rows(spark, workdir):
    table = os.path.join(workdir, "table")
    # Made-up subtotals of three micro-batches.
    first, second, third = (spark.createDataFrame(r, "k string, n long") for r in ([("a", 1), ("b", 1)], [("a", 2)], [(None, 7)]))
    write_batch(first, table, 0)
    write_batch(second, table, 1)
    write_batch(second, table, 1)
    # What a stopped write leaves behind is no part of the table.
    third.write.parquet(os.path.join(table, "batch_id=2", "_temporary", "0"))
    assert _rows(written_batches(spark, table)) == [("a", 1), ("a", 2), ("b", 1)]
    write_batch(third, table, 2)
    assert _rows(written_batches(spark, table)) == [("a", 1), ("a", 2), ("b", 1), (None, 7)]
