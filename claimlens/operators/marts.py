"""Reporting marts over the claim fact.

Every mart is a single ``groupBy().agg()`` (or a global ``agg``) over the fact,
so Spark plans a partial aggregate before the shuffle and a final one after
it: a country with most of the claims or a customer with a third of them is
collapsed inside each task and never travels as raw rows. NULL keys form
their own group, key text is compared exactly and no mart is sorted.

Counts and amounts add up, so most marts can also be built from
:func:`claim_groups`, a small table of subtotals made in one pass over the
fact. :func:`additive` gives both the same columns to add up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.dates import month_text
from claimlens.functions.measures import (
    MONEY,
    approval_rate,
    claim_totals,
    count_equal,
    count_of,
    fine_mean,
    money_mean,
    percent,
    premium_and_commission,
    rate,
)
from claimlens.operators.conform import default_tier, portfolio_filter
from claimlens.rules import DEFAULT_RULES, BusinessRules

MART_NAMES = (
    "kpi_summary",
    "product_summary",
    "risk_summary",
    "customer_tier_summary",
    "country_summary",
    "status_summary",
    "monthly_summary",
    "customer_summary",
    "health_life_portfolio",
    "property_casualty_portfolio",
)


TOTAL_COLUMNS = ("claim_count", "total_claim_amount", "approved_claims")

# Keys of the subtotals. The claim month is left out: with it, every task would send on many more groups.
GROUP_KEYS = (
    "claim_country",
    "tier",
    "status",
    "product_code",
    "product_name",
    "product_version",
    "risk_category",
)
# Marts whose keys are all among GROUP_KEYS.
GROUPED_MARTS = frozenset(
    {
        "kpi_summary",
        "product_summary",
        "risk_summary",
        "country_summary",
        "status_summary",
        "health_life_portfolio",
        "property_casualty_portfolio",
    }
)


def additive(fact: DataFrame) -> DataFrame:
    """The fact with the figures that marts add up; subtotals from :func:`claim_groups` have them already."""
    if "rows" in fact.columns:
        return fact
    return fact.select(
        "*",
        F.lit(1).cast("long").alias("rows"),
        F.col("claim_id").isNotNull().cast("long").alias("claims"),
        F.col("claim_amount").cast(MONEY).alias("amount"),
        F.col("claim_amount").isNotNull().cast("long").alias("amounts"),
        F.col("claim_date").alias("latest_claim_date"),
    )


def claim_groups(fact: DataFrame, keys: tuple[str, ...] = GROUP_KEYS) -> DataFrame:
    """Subtotals of the fact per ``keys``: rows, claims, exact amount and number of amounts, latest date, lowest premium and rate.

    ``fact`` may itself hold subtotals, by more keys.
    """
    return (
        additive(fact)
        .groupBy(*keys)
        .agg(
            *(F.sum(c).alias(c) for c in ("rows", "claims", "amount", "amounts")),
            F.max("latest_claim_date").alias("latest_claim_date"),
            F.min("avg_premium").alias("avg_premium"),
            F.min("commission_rate").alias("commission_rate"),
        )
    )


def added_totals() -> list[Column]:
    """``claim_count``, ``total_claim_amount`` and ``average_claim_amount`` of :func:`additive` rows."""
    total = F.sum("amount").cast("double")
    return [
        F.coalesce(F.sum("claims"), F.lit(0)).alias("claim_count"),
        total.alias("total_claim_amount"),
        F.try_divide(total, F.sum("amounts").cast("double")).alias("average_claim_amount"),
    ]


def added_status(status: str) -> Column:
    """Rows with exactly this status among :func:`additive` rows."""
    return F.coalesce(F.sum(F.when(F.col("status") == F.lit(status), F.col("rows"))), F.lit(0))


def kpi_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One row: claim count, amounts, status counts and status rates."""
    claim_count, *amounts = added_totals()
    base = additive(fact).agg(
        claim_count.alias("total_claims"),
        *amounts,
        added_status(rules.approved).alias("approved_claims"),
        added_status(rules.rejected).alias("rejected_claims"),
        added_status(rules.pending).alias("pending_claims"),
    )
    return base.select(
        "total_claims",
        "total_claim_amount",
        "average_claim_amount",
        "approved_claims",
        "rejected_claims",
        "pending_claims",
        percent(F.col("approved_claims"), F.col("total_claims")).alias("approval_rate"),
        percent(F.col("rejected_claims"), F.col("total_claims")).alias("rejection_rate"),
        percent(F.col("pending_claims"), F.col("total_claims")).alias("pending_rate"),
    )


def product_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per product version: totals, approvals and estimated premium and commission."""
    agg = additive(fact).groupBy("product_code", "product_name", "product_version", "risk_category").agg(
        *added_totals(),
        added_status(rules.approved).alias("approved_claims"),
        added_status(rules.rejected).alias("rejected_claims"),
        F.min("avg_premium").alias("avg_premium"),
        F.min("commission_rate").alias("commission_rate"),
    )
    return agg.select(
        "product_code",
        "product_name",
        "product_version",
        "risk_category",
        "claim_count",
        "total_claim_amount",
        "average_claim_amount",
        "approved_claims",
        "rejected_claims",
        "avg_premium",
        "commission_rate",
        approval_rate(),
        *premium_and_commission(),
    )


def risk_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per product risk category: totals and approvals."""
    agg = additive(fact).groupBy("risk_category").agg(
        *added_totals(), added_status(rules.approved).alias("approved_claims")
    )
    return agg.select("*", approval_rate())


def customer_tier_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per customer tier (NULL as the unknown label): totals, claim-weighted value, customers.

    The fact is added up per customer first. Each customer is then one row of
    its tier, so counting rows gives the exact number of different customers.
    """
    tiered = default_tier(additive(fact), rules.unknown_customer_tier)
    per_customer = tiered.groupBy("customer_tier", "customer_id").agg(
        *(F.sum(c).alias(c) for c in ("rows", "claims", "amount", "amounts")), F.max("lifetime_value").alias("lifetime_value")
    )
    agg = per_customer.groupBy("customer_tier").agg(
        *added_totals(),
        fine_mean("lifetime_value", F.col("rows")).alias("average_customer_lifetime_value"),
        F.count("customer_id").alias("unique_customers"),
    )
    return agg.select(
        "*", rate(F.col("claim_count"), F.col("unique_customers")).alias("claims_per_customer")
    )


def country_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per claim country (exact text): totals, approvals and rejections."""
    agg = additive(fact).groupBy("claim_country").agg(
        *added_totals(),
        added_status(rules.approved).alias("approved_claims"),
        added_status(rules.rejected).alias("rejected_claims"),
    )
    return agg.select("*", approval_rate())


def status_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per status value: totals and its share of all claims.

    The share needs the grand total; it is a window over the aggregated rows
    (one per distinct status), not a second pass over the fact.
    """
    agg = additive(fact).groupBy("status").agg(*added_totals())
    everything = Window.partitionBy()
    return agg.select(
        "*",
        percent(F.col("claim_count"), F.sum("claim_count").over(everything)).alias("claim_percentage"),
    )


def with_month(fact: DataFrame) -> DataFrame:
    """The fact with ``claim_month`` (yyyy-MM of the claim date); subtotals by month have it already."""
    if "claim_month" in fact.columns:
        return fact
    return fact.withColumn("claim_month", month_text(F.col("claim_date")))


def monthly_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per calendar month (yyyy-MM) of the claim date: totals and approvals."""
    months = additive(with_month(fact))
    agg = months.groupBy("claim_month").agg(*added_totals(), added_status(rules.approved).alias("approved_claims"))
    return agg.select("*", approval_rate())


def customer_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per customer, name, tier and claim country: totals, latest claim and lifetime value."""
    return additive(fact).groupBy("customer_id", "customer_name", "tier", "claim_country").agg(
        *added_totals(),
        F.max("latest_claim_date").alias("latest_claim_date"),
        F.max("lifetime_value").alias("lifetime_value"),
    )


def health_life_portfolio(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Health and life report by tier, claim country and product."""
    rows = default_tier(portfolio_filter(additive(fact), rules.portfolio("health_life")), rules.unknown_customer_tier)
    agg = rows.groupBy("customer_tier", "claim_country", "product_code", "product_name").agg(
        *added_totals(),
        added_status(rules.approved).alias("approved_claims"),
        added_status(rules.rejected).alias("rejected_claims"),
        added_status(rules.pending).alias("pending_claims"),
    )
    return agg.select("*", approval_rate())


def property_casualty_portfolio(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Property and casualty report by country, risk and product version, with estimates."""
    rows = portfolio_filter(additive(fact), rules.portfolio("property_casualty"))
    agg = rows.groupBy(
        "claim_country", "risk_category", "product_code", "product_name", "product_version"
    ).agg(
        *added_totals(),
        added_status(rules.approved).alias("approved_claims"),
        added_status(rules.rejected).alias("rejected_claims"),
        F.min("avg_premium").alias("avg_premium"),
        F.min("commission_rate").alias("commission_rate"),
    )
    return agg.select(
        "claim_country",
        "risk_category",
        "product_code",
        "product_name",
        "product_version",
        "claim_count",
        "total_claim_amount",
        "average_claim_amount",
        "approved_claims",
        "rejected_claims",
        "avg_premium",
        "commission_rate",
        approval_rate(),
        *premium_and_commission(),
    )


MART_BUILDERS: dict[str, Callable[[DataFrame, BusinessRules], DataFrame]] = {
    "kpi_summary": kpi_summary,
    "product_summary": product_summary,
    "risk_summary": risk_summary,
    "customer_tier_summary": customer_tier_summary,
    "country_summary": country_summary,
    "status_summary": status_summary,
    "monthly_summary": monthly_summary,
    "customer_summary": customer_summary,
    "health_life_portfolio": health_life_portfolio,
    "property_casualty_portfolio": property_casualty_portfolio,
}


def build_marts(fact: DataFrame, groups: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """All ten marts, lazily: seven from ``groups`` (:func:`claim_groups` of the fact), three from the fact itself.

    Keep ``groups`` stored or cached, or each of the seven makes it again.
    """
    return {name: build(groups if name in GROUPED_MARTS else fact, rules) for name, build in MART_BUILDERS.items()}


def mart_claim_count_column(name: str) -> str:
    return "total_claims" if name == "kpi_summary" else "claim_count"


# Further aggregates over the fact.


def top_customers_by_amount(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customer ids with the largest total claim amount.

    Per-id totals are a partial+final aggregate; the top ``k`` is taken by
    ``orderBy().limit()``, which keeps only ``k`` rows per task before merging.
    """
    # Name and tier come from the one surviving customer row (or are NULL for
    # an unmatched id), so they are constant per id and can join the grouping
    # key; this keeps the aggregate a hash aggregate.
    per_id = (
        additive(fact).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_name", "tier")
        .agg(*added_totals()[:2])
    )
    top = per_id.orderBy(F.col("total_claim_amount").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    order = Window.orderBy(F.col("total_claim_amount").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        "customer_name",
        "tier",
        "claim_count",
        "total_claim_amount",
    )


def country_product_rollup(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Claims by country and product with country subtotals and a grand total, which an empty fact has too.

    The fact is aggregated once; the subtotals add up its few groups.
    """
    groups = fact.groupBy("claim_country", "product_code").agg(
        count_of("claim_id").alias("claims"),
        F.sum(F.col("claim_amount").cast(MONEY)).alias("amount"),
        count_equal("status", rules.approved).alias("approved"),
    )
    totals = (
        F.coalesce(F.sum("claims"), F.lit(0)).alias("claim_count"),
        F.sum("amount").cast("double").alias("total_claim_amount"),
        F.coalesce(F.sum("approved"), F.lit(0)).alias("approved_claims"),
    )
    no_text = F.lit(None).cast("string")
    levels = [
        groups.groupBy("claim_country", "product_code").agg(*totals).select(F.lit("country_product").alias("level"), "*"),
        groups.groupBy("claim_country")
        .agg(*totals)
        .select(F.lit("country").alias("level"), "claim_country", no_text.alias("product_code"), *TOTAL_COLUMNS),
        groups.agg(*totals).select(
            F.lit("all").alias("level"), no_text.alias("claim_country"), no_text.alias("product_code"), *TOTAL_COLUMNS
        ),
    ]
    return levels[0].unionByName(levels[1]).unionByName(levels[2]).select("*", approval_rate())


def monthly_product_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Per claim month and resolved product: totals and approvals."""
    agg = fact.groupBy(month_text(F.col("claim_date")).alias("claim_month"), "product_code").agg(
        *claim_totals(), count_equal("status", rules.approved).alias("approved_claims")
    )
    return agg.select("*", approval_rate())


def approx_unique_customers_by_tier(
    fact: DataFrame, rules: BusinessRules = DEFAULT_RULES, rsd: float = 0.01
) -> DataFrame:
    """Per tier: exact claim count and a HyperLogLog++ estimate of distinct customers.

    The sketch merges in the partial aggregate, so no per-tier id set is ever
    shuffled; ``rsd`` 0.01 keeps the estimate well inside a 5% error.
    """
    tiered = default_tier(fact, rules.unknown_customer_tier)
    return tiered.groupBy("customer_tier").agg(
        count_of("claim_id").alias("claim_count"),
        F.approx_count_distinct("customer_id", rsd).alias("unique_customers_approx"),
    )


def claim_amount_quantiles_approx(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per claim type: non-NULL amount count and approximate p50, p90 and p99.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    about ``1/accuracy``, far inside a one-percentile tolerance.
    """
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    agg = claims.groupBy("claim_type").agg(count_of("claim_amount").alias("claims"), q.alias("_q"))
    return agg.select(
        "claim_type",
        "claims",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# Shared measures as one-row reports over the whole fact.


def totals_summary(fact: DataFrame) -> DataFrame:
    """One row: claim count, total and mean amount."""
    return fact.agg(*claim_totals())


def status_counts_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One row: claims with each of the three statuses (exact text)."""
    return fact.agg(
        count_equal("status", rules.approved).alias("approved_claims"),
        count_equal("status", rules.rejected).alias("rejected_claims"),
        count_equal("status", rules.pending).alias("pending_claims"),
    )


def approval_rate_summary(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One row: claims, approvals and the approval rate over the whole fact."""
    agg = fact.agg(
        count_of("claim_id").alias("claim_count"), count_equal("status", rules.approved).alias("approved_claims")
    )
    return agg.select("*", approval_rate())


def premium_commission_by_version(fact: DataFrame) -> DataFrame:
    """Per resolved product version: claims and estimated premium and commission."""
    agg = fact.groupBy("product_code", "product_version").agg(
        count_of("claim_id").alias("claim_count"),
        F.min("avg_premium").alias("avg_premium"),
        F.min("commission_rate").alias("commission_rate"),
    )
    return agg.select("*", *premium_and_commission())


def portfolio_fact_rows(fact: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Fact rows of every portfolio, labelled with the portfolio name (a row can belong to several)."""
    code = F.col("product_code")
    names = [F.when(code.isin(*codes), F.lit(name)) for name, codes in rules.portfolios.items()]
    return fact.select(F.explode(F.array_compact(F.array(*names))).alias("portfolio"), *fact.columns)


def mart_summary(mart_frames: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: its name, rows and the sum of its claim count column."""
    parts = []
    for name in MART_NAMES:
        if name in mart_frames:
            parts.append(
                mart_frames[name].agg(
                    F.lit(name).alias("mart"),
                    F.count(F.lit(1)).cast("long").alias("row_count"),
                    F.coalesce(F.sum(mart_claim_count_column(name)), F.lit(0)).cast("long").alias("claim_count"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
