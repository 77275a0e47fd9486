"""Streaming claim jobs: fact rows as claims arrive, running summaries, daily counts with a lateness cutoff.

Each micro-batch is resolved as a table of its own, exactly as the batch fact
is: its hot customer ids are measured and salted, and its claims are joined to
the conformed customers and the product versions in force. The customer
dimension is materialised once per job start, so a micro-batch joins against
stored rows instead of re-running survivorship.

The summaries keep no state in Spark. Counts and amounts add up, so every
micro-batch writes its own small subtotals and readers add them up; a claim that
arrives months late simply adds to its month.

Every query keeps a checkpoint and writes each micro-batch to a partition of its
own (late rows: Spark's own file sink), so a restart from the checkpoint neither
loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.dates import MICROS_PER_DAY, event_time_utc_micros, utc_date
from claimlens.functions.measures import MONEY
from claimlens.operators.conform import normalize_validity_dates, survive_customers
from claimlens.operators.lookups import enrich_claims, measure_fanout, resolve_product_versions
from claimlens.operators.marts import claim_groups, country_summary, monthly_summary, with_month
from claimlens.plans.workspace import join_path
from claimlens.rules import DEFAULT_RULES, BusinessRules
from claimlens.streaming.sinks import write_batch, written_batches

# Columns of a claim that its fact rows are made of.
CLAIM_COLUMNS = ("claim_id", "customer_id", "claim_date", "claim_type", "claim_amount", "status", "country")


def materialize_customers(customers: DataFrame, path: str) -> DataFrame:
    """Write the conformed customer dimension once and return it read back."""
    survive_customers(customers).write.parquet(path)
    return customers.sparkSession.read.parquet(path)


def batch_fact(claims: DataFrame, clean_customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows of one micro-batch of claims, hot customer ids spread over many tasks."""
    partitions = max(2, int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    fanout = measure_fanout(claims, "customer_id", partitions)
    enriched = enrich_claims(claims, clean_customers, fanout, partitions)
    return resolve_product_versions(enriched, normalize_validity_dates(products))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batches(
    stream: DataFrame, table: str, checkpoint: str, resolve: Callable[[DataFrame], DataFrame]
) -> None:
    """Write ``resolve`` of every available micro-batch to ``table``."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(resolve(batch), table, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def run_fact_stream(
    claims_stream: DataFrame, clean_customers: DataFrame, products: DataFrame, sink: str, checkpoint: str
) -> DataFrame:
    """Append fact rows of every available claim to the table at ``sink``; returns all its rows."""
    _write_batches(
        claims_stream.select(*CLAIM_COLUMNS),
        sink,
        checkpoint,
        lambda batch: batch_fact(batch, clean_customers, products),
    )
    return written_batches(claims_stream.sparkSession, sink)


def run_monthly_summary_stream(
    claims_stream: DataFrame,
    clean_customers: DataFrame,
    products: DataFrame,
    work: str,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Monthly summary kept current as claims stream in; late claims update past months."""
    subtotals = join_path(work, "monthly_subtotals")
    _write_batches(
        claims_stream.select(*CLAIM_COLUMNS),
        subtotals,
        join_path(work, "monthly_checkpoint"),
        lambda batch: claim_groups(
            with_month(batch_fact(batch, clean_customers, products)), ("claim_month", "status")
        ),
    )
    return monthly_summary(written_batches(claims_stream.sparkSession, subtotals), rules)


def run_country_summary_stream(
    claims_stream: DataFrame,
    clean_customers: DataFrame,
    products: DataFrame,
    work: str,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Per-country totals kept current as claims stream in."""
    subtotals = join_path(work, "country_subtotals")
    _write_batches(
        claims_stream.select(*CLAIM_COLUMNS),
        subtotals,
        join_path(work, "country_checkpoint"),
        lambda batch: claim_groups(batch_fact(batch, clean_customers, products), ("claim_country", "status")),
    )
    return country_summary(written_batches(claims_stream.sparkSession, subtotals), rules)


def on_time(claim_micros: F.Column, ingest_micros: F.Column, lateness_days: int) -> F.Column:
    """True when a row arrived no later than its claim time plus the allowed lateness (NULLs are late)."""
    deadline = claim_micros + F.lit(lateness_days * MICROS_PER_DAY)
    return F.coalesce(ingest_micros <= deadline, F.lit(False))


def run_daily_claims_with_cutoff(claims_stream: DataFrame, work: str, lateness_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Daily on-time claim counts, closing each day after the allowed lateness.

    A row is on time when ``ingested_at`` is at most ``claim_date`` (a wall
    clock read as UTC) plus ``lateness_days``. The on-time test alone closes a
    day: there is no watermark, which would follow the newest claim date and
    silently drop on-time rows after a single future-dated claim. Late rows go
    unchanged to their own Parquet sink, so every row is in exactly one output.

    Returns ``(daily, late_rows)`` read back from the two sinks.
    """
    spark = claims_stream.sparkSession
    types = {f.name: f.dataType for f in claims_stream.schema.fields}
    claim_micros = event_time_utc_micros(F.col("claim_date"), types["claim_date"])
    ingest_micros = event_time_utc_micros(F.col("ingested_at"), types["ingested_at"])
    arrived = on_time(claim_micros, ingest_micros, lateness_days)

    late_path = join_path(work, "late_rows")
    late_query = (
        claims_stream.where(~arrived)
        .writeStream.format("parquet")
        .option("checkpointLocation", join_path(work, "late_checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start(late_path)
    )

    day = utc_date(F.timestamp_micros(claim_micros)).alias("claim_day")
    amount = F.sum(F.col("claim_amount").cast(MONEY)).alias("amount")
    subtotals = join_path(work, "daily_subtotals")
    _write_batches(
        claims_stream.where(arrived),
        subtotals,
        join_path(work, "daily_checkpoint"),
        lambda batch: batch.groupBy(day).agg(F.count(F.lit(1)).alias("claims"), amount),
    )
    _run(late_query)
    daily = written_batches(spark, subtotals).groupBy("claim_day").agg(
        F.sum("claims").alias("claim_count"), F.sum("amount").cast("double").alias("total_claim_amount")
    )
    return daily, spark.read.parquet(late_path)
