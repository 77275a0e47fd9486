"""Dashboard roll-ups of the two portfolio marts.

The marts are already aggregated, so these are small second-level
aggregates. Ratios are recomputed from summed parts, never averaged, and a
NULL measure counts as 0. Money is re-summed at fixed point so the figures do
not depend on the order in which mart rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.measures import money_sum, percent

PORTFOLIO_ORDER = ("health_life", "property_casualty")

# Group keys of each portfolio mart, in mart column order.
PORTFOLIO_KEYS = {
    "health_life": ("customer_tier", "claim_country", "product_code", "product_name"),
    "property_casualty": ("claim_country", "risk_category", "product_code", "product_name", "product_version"),
}

PORTFOLIO_ROW_COLUMNS = (
    "portfolio",
    "category",
    "claim_country",
    "product_code",
    "product_name",
    "product_version",
    "claim_count",
    "total_claim_amount",
    "approved_claims",
    "approval_rate",
)


def portfolio_rows(health_life: DataFrame, property_casualty: DataFrame) -> DataFrame:
    """Both portfolio marts as one frame with a ``portfolio`` label and a ``category``."""

    def shape(df: DataFrame, name: str, category: str, has_version: bool) -> DataFrame:
        return df.select(
            F.lit(name).alias("portfolio"),
            F.col(category).cast("string").alias("category"),
            F.col("claim_country").cast("string"),
            F.col("product_code").cast("string"),
            F.col("product_name").cast("string"),
            (F.col("product_version") if has_version else F.lit(None)).cast("int").alias("product_version"),
            F.col("claim_count").cast("long"),
            F.col("total_claim_amount").cast("double"),
            F.col("approved_claims").cast("long"),
            F.col("approval_rate").cast("double"),
        )

    return shape(health_life, "health_life", "customer_tier", False).unionByName(
        shape(property_casualty, "property_casualty", "risk_category", True)
    )


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0))


def portfolio_kpis(rows: DataFrame) -> DataFrame:
    """One row per portfolio, also for an empty mart: totals, average claim, approvals.

    A global aggregate always yields one row, so each portfolio's figures are
    conditional sums inside it, unpivoted afterwards.
    """
    measures = []
    for i, name in enumerate(PORTFOLIO_ORDER):
        mine = F.col("portfolio") == F.lit(name)
        measures += [
            F.sum(F.when(mine, _zero("claim_count"))).alias(f"c{i}"),
            money_sum(F.when(mine, _zero("total_claim_amount"))).alias(f"a{i}"),
            F.sum(F.when(mine, _zero("approved_claims"))).alias(f"p{i}"),
        ]
    wide = rows.agg(*measures)
    per = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("portfolio"),
                    F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("total_claims"),
                    F.coalesce(F.col(f"a{i}"), F.lit(0.0)).cast("double").alias("total_amount"),
                    F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("long").alias("approved_claims"),
                )
                for i, name in enumerate(PORTFOLIO_ORDER)
            )
        )
    ).alias("r")
    flat = wide.select(per).select("r.*")
    return flat.select(
        "portfolio",
        "total_claims",
        "total_amount",
        F.coalesce(F.try_divide(F.col("total_amount"), F.col("total_claims").cast("double")), F.lit(0.0)).alias(
            "average_claim"
        ),
        "approved_claims",
        percent(F.col("approved_claims"), F.col("total_claims")).alias("approval_rate"),
    )


def portfolio_by_country(rows: DataFrame) -> DataFrame:
    """Claims and amounts per portfolio and country, biggest countries first."""
    return (
        rows.groupBy("portfolio", "claim_country")
        .agg(
            F.coalesce(F.sum(_zero("claim_count")), F.lit(0)).cast("long").alias("claim_count"),
            money_sum(_zero("total_claim_amount")).alias("total_claim_amount"),
        )
        .orderBy("portfolio", F.col("claim_count").desc(), F.col("claim_country").asc_nulls_last())
    )


def portfolio_by_category(rows: DataFrame) -> DataFrame:
    """Claims per portfolio and category (tier or risk), biggest first."""
    return (
        rows.groupBy("portfolio", "category")
        .agg(F.coalesce(F.sum(_zero("claim_count")), F.lit(0)).cast("long").alias("claim_count"))
        .orderBy("portfolio", F.col("claim_count").desc(), F.col("category").asc_nulls_last())
    )


def portfolio_approval_by_category(rows: DataFrame) -> DataFrame:
    """Approval rate per portfolio and category from summed counts."""
    agg = rows.groupBy("portfolio", "category").agg(
        F.sum(_zero("approved_claims")).alias("_approved"), F.sum(_zero("claim_count")).alias("_claims")
    )
    return agg.select("portfolio", "category", percent(F.col("_approved"), F.col("_claims")).alias("approval_rate"))


def portfolio_preview(health_life: DataFrame, property_casualty: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of each mart in group-key order (NULL last), with the mart size.

    ``row_number() <= n`` is planned as a per-task group limit before the
    shuffle, so each task forwards at most ``n`` rows per portfolio.
    """
    rows = portfolio_rows(health_life, property_casualty)
    # Sort keys differ per portfolio: express each as a portfolio-conditional column.
    is_hl = F.col("portfolio") == F.lit("health_life")
    k = [
        F.when(is_hl, F.col("category")).otherwise(F.col("claim_country")).asc_nulls_last(),
        F.when(is_hl, F.col("claim_country")).otherwise(F.col("category")).asc_nulls_last(),
        F.col("product_code").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("product_version").asc_nulls_last(),
    ]
    order = Window.partitionBy("portfolio").orderBy(*k)
    first = rows.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= n)
    sizes = rows.groupBy("portfolio").agg(F.count(F.lit(1)).cast("long").alias("mart_rows"))
    return first.join(sizes, on="portfolio", how="inner").select(
        "portfolio",
        "position",
        "category",
        "claim_country",
        "product_code",
        "product_name",
        "product_version",
        "claim_count",
        "total_claim_amount",
        "approval_rate",
        "mart_rows",
    )
