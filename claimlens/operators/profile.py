"""Profiling queries over the sources and the built stages.

Each returns a small DataFrame computed by Spark aggregates; none limits the
rows it covers. Where an order is part of the answer it is a total order,
so the output is the same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.dates import calendar_date, month_text, utc_date
from claimlens.functions.measures import count_where, money_mean, money_sum, percent
from claimlens.operators.conform import flag_canonical_name, normalize_validity_dates
from claimlens.operators.integrity import orphan_claims
from claimlens.operators.lookups import enriched_claim_columns, resolve_product_versions
from claimlens.operators.quality import sum_rows
from claimlens.operators.repeats import may_repeat

# Categorical columns profiled by value_frequencies, per table.
PROFILED_COLUMNS = (
    ("claims", "claim_type"),
    ("claims", "status"),
    ("claims", "country"),
    ("customers", "tier"),
    ("customers", "country"),
)


def stage_row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        for name, df in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequencies(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per distinct value of each profiled column, most frequent first."""
    out = None
    for table, column in PROFILED_COLUMNS:
        part = (
            tables[table]
            .groupBy(F.col(column).cast("string").alias("value"))
            .count()
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                F.col("count").cast("long").alias("row_count"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy(
        "table_name", "column_name", F.col("row_count").desc(), F.col("value").asc_nulls_last()
    )


def date_range(claims: DataFrame) -> DataFrame:
    """One row: earliest and latest calendar claim date."""
    types = {f.name: f.dataType for f in claims.schema.fields}
    d = calendar_date(F.col("claim_date"), types["claim_date"])
    return claims.agg(F.min(d).alias("min_claim_date"), F.max(d).alias("max_claim_date"))


def key_cardinality(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customer ids on each side, NULL counting as one value when present."""
    # count_distinct skips NULL; add one when a NULL id is present.
    ids = F.count_distinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int"))
    a = claims.agg(F.coalesce(ids, F.lit(0)).alias("claim_customer_ids"))
    b = customers.agg(F.coalesce(ids, F.lit(0)).alias("customer_ids"))
    return sum_rows([a, b], ["claim_customer_ids", "customer_ids"])


def amount_statistics(claims: DataFrame) -> DataFrame:
    """One row: min, max, mean and total of non-NULL claim amounts."""
    return claims.agg(
        F.min("claim_amount").alias("min_amount"),
        F.max("claim_amount").alias("max_amount"),
        money_mean("claim_amount").alias("avg_amount"),
        money_sum("claim_amount").alias("total_amount"),
    )


def duplicate_group_summary(customers: DataFrame) -> DataFrame:
    """Every id (NULL included) held by two or more rows: size and registration span."""
    return (
        customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("registration_date").alias("min_registration_date"),
            F.max("registration_date").alias("max_registration_date"),
        )
        .where(F.col("record_count") > 1)
    )


def orphan_breakdown(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: orphan claims and how many of them have no customer id at all."""
    return orphan_claims(claims, customers).agg(
        F.count(F.lit(1)).cast("long").alias("orphan_claims"),
        count_where(F.col("customer_id").isNull()).cast("long").alias("null_customer_id"),
    )


def canonical_name_distribution(customers: DataFrame) -> DataFrame:
    """Rows per value of the canonical-name flag (true, false, NULL)."""
    return (
        flag_canonical_name(customers)
        .groupBy("is_canonical_name")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )


def canonical_per_duplicate_histogram(customers: DataFrame) -> DataFrame:
    """For repeated non-NULL ids: how many ids have 0, 1, 2… canonical-name rows."""
    per_id = (
        flag_canonical_name(customers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            count_where(F.col("is_canonical_name")).cast("long").alias("canonical_records"),
        )
        .where(F.col("_rows") > 1)
    )
    return (
        per_id.groupBy("canonical_records")
        .agg(F.count(F.lit(1)).cast("long").alias("id_count"))
        .orderBy("canonical_records")
    )


def conformance_audit(customers: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """One row: raw rows and NULL ids, then conformed rows, ids, NULL ids and repeated ids."""
    raw = customers.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_where(F.col("customer_id").isNull()).alias("raw_null_ids"),
    )
    clean = clean_customers.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("customer_id").alias("clean_distinct_ids"),
        count_where(F.col("customer_id").isNull()).alias("clean_null_ids"),
    )
    repeated = (
        clean_customers.groupBy("customer_id")
        .count()
        .agg(count_where(F.col("customer_id").isNotNull() & (F.col("count") > 1)).alias("clean_repeated_ids"))
    )
    return sum_rows(
        [raw, clean, repeated],
        ["raw_rows", "raw_null_ids", "clean_rows", "clean_distinct_ids", "clean_null_ids", "clean_repeated_ids"],
    )


def match_status_distribution(enriched: DataFrame) -> DataFrame:
    """Rows per customer match status."""
    return enriched.groupBy("customer_match_status").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def fact_coverage(fact: DataFrame) -> DataFrame:
    """One row: fact rows, rows without a product version, rows without a customer."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("total_claims"),
        count_where(F.col("product_code").isNull()).cast("long").alias("unmatched_products"),
        count_where(F.col("customer_match_status") == "UNMATCHED").cast("long").alias("unmatched_customers"),
    )


def version_usage(fact: DataFrame) -> DataFrame:
    """Fact rows per claim type and resolved version, in key order (NULL last)."""
    return (
        fact.groupBy("claim_type", "product_version")
        .agg(F.count(F.lit(1)).cast("long").alias("claim_count"))
        .orderBy(F.col("claim_type").asc_nulls_last(), F.col("product_version").asc_nulls_last())
    )


def join_fanout_histogram(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Claims by (versions matched, fact rows): overlaps show up as joined_rows > 1.

    How many versions a claim matches depends only on its type and day, so they
    are looked up once for each such pair. Only claims whose id may be on
    several rows are looked up and added up one by one.
    """
    claims = enriched_claim_columns(claims).select("claim_id", "claim_type", "claim_date")
    dated = normalize_validity_dates(products)
    shared = may_repeat(claims, "claim_id")
    matched = count_where(F.col("product_code").isNotNull()).cast("long").alias("matched_versions")
    joined = F.count(F.lit(1)).cast("long").alias("joined_rows")
    days = claims.where(~shared).groupBy("claim_type", "claim_date").agg(F.count(F.lit(1)).alias("claims"))
    per_day = resolve_product_versions(days, dated).groupBy("claim_type", "claim_date", "claims").agg(matched, joined)
    per_claim = resolve_product_versions(claims.where(shared), dated).groupBy("claim_id").agg(matched, joined)
    return (
        per_day.select("matched_versions", "joined_rows", "claims")
        .unionByName(per_claim.select("matched_versions", "joined_rows", F.lit(1).cast("long").alias("claims")))
        .groupBy("matched_versions", "joined_rows")
        .agg(F.sum("claims").alias("claims"))
        .orderBy("matched_versions", "joined_rows")
    )


def version_history(products: DataFrame) -> DataFrame:
    """All versions with normalised dates, by code then version (NULL last)."""
    return (
        normalize_validity_dates(products)
        .select("product_code", "version", "effective_date", "end_date", "is_current")
        .orderBy(F.col("product_code").asc_nulls_last(), F.col("version").asc_nulls_last())
    )


def version_boundary_claims(fact: DataFrame) -> DataFrame:
    """Per resolved version: fact rows on its first day and on its last day."""
    return (
        fact.where(F.col("product_code").isNotNull())
        .groupBy("product_code", "product_version")
        .agg(
            count_where(F.col("claim_date") == F.col("product_effective_date")).cast("long").alias("first_day_claims"),
            count_where(F.col("claim_date") == F.col("product_end_date")).cast("long").alias("last_day_claims"),
        )
    )


def unmatched_product_claims(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with no product version, with the first reason that applies.

    ``unknown_type``: the claim type is NULL or no product has that exact code;
    ``no_date``: the claim date is NULL; otherwise ``no_version_on_date``. The
    distinct codes are a tiny set, joined as a semi-lookup.
    """
    codes = products.select(F.col("product_code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    unmatched = fact.where(F.col("product_code").isNull()).select("claim_id", "claim_type", "claim_date")
    flagged = unmatched.join(codes, unmatched["claim_type"] == codes["_code"], "left")
    reason = (
        F.when(F.col("_code").isNull(), F.lit("unknown_type"))
        .when(F.col("claim_date").isNull(), F.lit("no_date"))
        .otherwise(F.lit("no_version_on_date"))
    )
    return flagged.select("claim_id", "claim_type", "claim_date", reason.alias("reason"))


def late_arrival_profile(claims: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per claim month: claims, claims arriving over ``late_after_days`` late, max delay, late share."""
    types = {f.name: f.dataType for f in claims.schema.fields}
    day = calendar_date(F.col("claim_date"), types["claim_date"])
    delay = F.datediff(utc_date(F.col("ingested_at")), day)
    rows = claims.select(month_text(day).alias("claim_month"), delay.alias("_delay"))
    agg = rows.groupBy("claim_month").agg(
        F.count(F.lit(1)).cast("long").alias("claims"),
        count_where(F.col("_delay") > late_after_days).cast("long").alias("late_claims"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )
    return agg.select("*", percent(F.col("late_claims"), F.col("claims")).alias("late_share"))
