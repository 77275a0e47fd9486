"""Data-quality checks, one-row reports, fact reconciliation and the publish gate.

Each report is a handful of aggregates over one table. Row-level counts come
from one global aggregate (no shuffle); repeated keys come from a
``groupBy(key).count()`` that shuffles only the key, and of claim ids only those
that may repeat. The partial results are
stacked with ``unionByName`` and summed into one row, so no cross join is
needed and every count is 0 on empty input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.measures import count_where
from claimlens.operators.conform import normalize_validity_dates
from claimlens.operators.repeats import may_repeat
from claimlens.rules import DEFAULT_RULES, BusinessRules

# Natural keys of the three sources, in key order.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "claims": ("claim_id",),
    "customers": ("customer_id",),
    "products": ("product_code", "version"),
}

_FAR_FUTURE = "9999-12-31"


class GateFailedError(RuntimeError):
    """The claim fact may not be published."""


def outside(col: Column, allowed: Sequence[str]) -> Column:
    """True for a non-NULL value that is not exactly one of ``allowed``."""
    if not allowed:
        return col.isNotNull()
    return col.isNotNull() & ~col.isin(list(allowed))


def sum_rows(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Stack one-row partial results and add them up into one row (0 when absent)."""
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns))


def count_duplicate_groups(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """One row: key values (NULLs grouping together) held by two or more rows."""
    return df.groupBy(*keys).count().agg(count_where(F.col("count") > 1).cast("long").alias(alias))


def count_repeated_claims(df: DataFrame, alias: str) -> DataFrame:
    """:func:`count_duplicate_groups` of the claim ids, which are expected to be unique."""
    return count_duplicate_groups(df.where(may_repeat(df, "claim_id")), ["claim_id"], alias)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): NULL count and the table's row count.

    One aggregate per table counts the NULLs of all its columns at once; the
    wide row is then unpivoted. Empty text and NaN are values, not NULLs.
    """
    parts = []
    for table, df in tables.items():
        names = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *(count_where(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(names)),
        )
        stack = F.explode(
            F.array(
                *(
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                    for i, c in enumerate(names)
                )
            )
        ).alias("_c")
        parts.append(
            wide.select(F.col("_rows"), stack).select(
                F.lit(table).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_c.null_count").cast("long").alias("null_count"),
                F.col("_rows").cast("long").alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per source: key columns and the number of repeated key values."""
    parts = []
    for table, keys in NATURAL_KEYS.items():
        if table not in tables:
            continue
        if keys == ("claim_id",):
            groups = count_repeated_claims(tables[table], "duplicate_groups")
        else:
            groups = count_duplicate_groups(tables[table], keys, "duplicate_groups")
        parts.append(
            groups.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                "duplicate_groups",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def negative_values(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Negative claim amounts and negative lifetime values (NULL, 0, -0 and NaN pass)."""
    checks = [
        ("claims", "claim_amount", claims),
        ("customers", "lifetime_value", customers),
    ]
    out = None
    for table, column, df in checks:
        part = df.agg(count_where(F.col(column) < 0).cast("long").alias("negative_count")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "negative_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _check_row(table: str, column: str, violations: F.Column) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), violations.alias("violations")
    )


def domain_violations(
    claims: DataFrame, customers: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Non-NULL values outside their allowed lists (exact text)."""
    claim_part = claims.agg(
        count_where(outside(F.col("status"), rules.allowed_statuses)).cast("long").alias("s"),
        count_where(outside(F.col("claim_type"), rules.allowed_claim_types)).cast("long").alias("t"),
    ).select(
        F.explode(
            F.array(
                _check_row("claims", "status", F.col("s")),
                _check_row("claims", "claim_type", F.col("t")),
            )
        ).alias("r")
    ).select("r.*")
    tier_part = customers.agg(
        count_where(outside(F.col("tier"), rules.customer_tiers)).cast("long").alias("violations")
    ).select(F.lit("customers").alias("table_name"), F.lit("tier").alias("column_name"), "violations")
    return claim_part.unionByName(tier_part)


def _version_order() -> Window:
    """Versions of one code by start date (NULL first), then version; rest breaks ties."""
    return Window.partitionBy("product_code").orderBy(
        F.col("effective_date").asc_nulls_first(),
        F.col("version").asc_nulls_first(),
        F.col("end_date").asc_nulls_first(),
    )


def overlap_flags(products_dated: DataFrame) -> DataFrame:
    """Products with ``neighbour_overlap`` and ``strict_overlap`` flags.

    Neighbour: a closed version ends on or after the next version's start.
    Strict: a version starts on or before the latest end among the earlier
    versions (an open end counts as unbounded), which also catches overlaps
    with versions that are not adjacent.
    """
    order = _version_order()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    start, end = F.col("effective_date"), F.col("end_date")
    next_start = F.lead(start).over(order)
    latest_end = F.max(
        F.when(start.isNotNull(), F.coalesce(end, F.to_date(F.lit(_FAR_FUTURE))))
    ).over(earlier)
    return products_dated.select(
        "*",
        (end.isNotNull() & next_start.isNotNull() & (end >= next_start)).alias("neighbour_overlap"),
        (start.isNotNull() & latest_end.isNotNull() & (start <= latest_end)).alias("strict_overlap"),
    )


def version_overlaps(products: DataFrame) -> DataFrame:
    """One row: versions overlapping their neighbour, and overlapping any earlier version."""
    flags = overlap_flags(normalize_validity_dates(products))
    return flags.agg(
        count_where(F.col("neighbour_overlap")).cast("long").alias("neighbour_overlaps"),
        count_where(F.col("strict_overlap")).cast("long").alias("strict_overlaps"),
    )


def invalid_range(products_dated: DataFrame) -> Column:
    start, end = F.col("effective_date"), F.col("end_date")
    return start.isNull() | (end.isNotNull() & (end < start))


def invalid_date_ranges(products: DataFrame) -> DataFrame:
    """One row: versions with no start, or an end before the start."""
    dated = normalize_validity_dates(products)
    return dated.agg(count_where(invalid_range(dated)).cast("long").alias("invalid_date_ranges"))


def _invalid_current_codes(products: DataFrame, alias: str) -> DataFrame:
    per_code = products.groupBy("product_code").agg(
        F.sum(F.col("is_current").cast("int")).alias("current_versions")
    )
    return per_code.agg(
        count_where(F.col("current_versions").isNotNull() & (F.col("current_versions") != 1))
        .cast("long")
        .alias(alias)
    )


def current_version_violations(products: DataFrame) -> DataFrame:
    """One row: product codes whose number of current versions is known and not 1."""
    return _invalid_current_codes(products, "invalid_current_version_codes")


def claims_quality_report(claims: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One row: rows, repeated claim ids, negative amounts, invalid statuses and types."""
    rows = claims.agg(
        F.count(F.lit(1)).alias("row_count"),
        count_where(F.col("claim_amount") < 0).alias("negative_claim_amounts"),
        count_where(outside(F.col("status"), rules.allowed_statuses)).alias("invalid_status"),
        count_where(outside(F.col("claim_type"), rules.allowed_claim_types)).alias("invalid_claim_type"),
    )
    dups = count_repeated_claims(claims, "duplicate_claim_ids")
    return sum_rows(
        [rows, dups],
        ["row_count", "duplicate_claim_ids", "negative_claim_amounts", "invalid_status", "invalid_claim_type"],
    )


def customers_quality_report(customers: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One row: rows, repeated ids (NULL as one value), NULL ids and invalid tiers."""
    rows = customers.agg(
        F.count(F.lit(1)).alias("row_count"),
        count_where(F.col("customer_id").isNull()).alias("null_customer_ids"),
        count_where(outside(F.col("tier"), rules.customer_tiers)).alias("invalid_tier"),
    )
    dups = count_duplicate_groups(customers, ["customer_id"], "duplicate_customer_ids")
    return sum_rows([rows, dups], ["row_count", "duplicate_customer_ids", "null_customer_ids", "invalid_tier"])


def products_quality_report(products: DataFrame) -> DataFrame:
    """One row: rows, repeated (code, version) pairs, invalid ranges, overlaps, current-count errors."""
    dated = normalize_validity_dates(products)
    flags = overlap_flags(dated)
    rows = flags.agg(
        F.count(F.lit(1)).alias("row_count"),
        count_where(invalid_range(flags)).alias("invalid_date_ranges"),
        count_where(F.col("neighbour_overlap")).alias("overlapping_product_versions"),
    )
    dups = count_duplicate_groups(products, ["product_code", "version"], "duplicate_product_versions")
    current = _invalid_current_codes(products, "products_with_invalid_current_version_count")
    return sum_rows(
        [rows, dups, current],
        [
            "row_count",
            "duplicate_product_versions",
            "invalid_date_ranges",
            "overlapping_product_versions",
            "products_with_invalid_current_version_count",
        ],
    )


def fact_row_counts() -> list[Column]:
    """What the reconciliation counts on the fact's rows, from ``product_code`` and ``customer_match_status``."""
    return [
        F.count(F.lit(1)).alias("fact_row_count"),
        count_where(F.col("product_code").isNull()).alias("unmatched_products"),
        count_where(F.col("customer_match_status") == "UNMATCHED").alias("unmatched_customers"),
    ]


def fact_reconciliation(fact: DataFrame, claims: DataFrame, counts: dict | None = None) -> DataFrame:
    """One row comparing the fact with the raw claims.

    The fact must keep one row per claim: equal row counts and no claim id on
    two fact rows. Unmatched customers and products are reported alongside.
    ``counts`` holds :func:`fact_row_counts` if they were taken while the fact
    was written; only its claim ids are read then.
    """
    if counts is None:
        rows = fact.agg(*fact_row_counts())
    else:
        rows = fact.sparkSession.range(1).select(*(F.lit(n).cast("long").alias(c) for c, n in counts.items()))
    raw = claims.agg(F.count(F.lit(1)).alias("raw_claim_count"))
    totals = sum_rows(
        [rows, raw, count_repeated_claims(fact, "duplicate_claim_ids")],
        ["fact_row_count", "raw_claim_count", "duplicate_claim_ids", "unmatched_products", "unmatched_customers"],
    )
    return totals.select(
        "fact_row_count",
        "raw_claim_count",
        (F.col("fact_row_count") == F.col("raw_claim_count")).alias("row_count_reconciliation"),
        "duplicate_claim_ids",
        "unmatched_products",
        "unmatched_customers",
    )


def reconcile_counts(fact: DataFrame, counts: dict, raw_rows: int, raw_duplicate_ids: int) -> dict:
    """The reconciliation row from ``counts``, the :func:`fact_row_counts` taken while the fact was written.

    Every claims row yields at least one fact row (both joins are left
    joins). When the fact has exactly as many rows as the claims, each claim
    yielded exactly one row with its own claim id, so the repeated ids of the
    fact are those of the claims. Only otherwise is the fact read for them.
    """
    same = counts["fact_row_count"] == raw_rows
    duplicates = raw_duplicate_ids if same else count_repeated_claims(fact, "d").first()["d"]
    return {
        "fact_row_count": counts["fact_row_count"],
        "raw_claim_count": raw_rows,
        "row_count_reconciliation": same,
        "duplicate_claim_ids": duplicates,
        "unmatched_products": counts["unmatched_products"],
        "unmatched_customers": counts["unmatched_customers"],
    }


def fact_quality_gate(reconciliation: DataFrame) -> DataFrame:
    """One row: the two publishing conditions and ``passed``."""
    return reconciliation.select(
        "row_count_reconciliation",
        "duplicate_claim_ids",
        (F.col("row_count_reconciliation") & (F.col("duplicate_claim_ids") == 0)).alias("passed"),
    )


def enforce_gate(gate: DataFrame) -> dict:
    """Evaluate the one-row gate; raise naming the failed conditions when it did not pass."""
    return enforce_verdict(gate.first().asDict())


def gate_verdict(reconciliation: dict) -> dict:
    """The gate row for an already evaluated reconciliation."""
    return {
        "row_count_reconciliation": reconciliation["row_count_reconciliation"],
        "duplicate_claim_ids": reconciliation["duplicate_claim_ids"],
        "passed": bool(reconciliation["row_count_reconciliation"]) and reconciliation["duplicate_claim_ids"] == 0,
    }


def enforce_verdict(verdict: dict) -> dict:
    """Raise naming the failed conditions unless the verdict passed."""
    if not verdict["passed"]:
        failed = []
        if not verdict["row_count_reconciliation"]:
            failed.append("fact row count differs from the claims row count")
        if verdict["duplicate_claim_ids"]:
            failed.append(f"{verdict['duplicate_claim_ids']} claim ids are on more than one fact row")
        raise GateFailedError("claim fact rejected: " + "; ".join(failed))
    return verdict
