"""Claims for outside analysis, in groups that are never traceable to fewer than ``k`` customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.conform import default_tier

OTHER_COUNTRIES = "OTHER"
RELEASED_COLUMNS = ("claim_year", "claim_type", "claim_country", "customer_tier", "status", "claim_amount")
GROUP = ("claim_year", "claim_type", "claim_country", "customer_tier")
WIDE_GROUP = ("claim_year", "claim_type", "customer_tier")


def coarse_claims(enriched: DataFrame, unknown_tier: str) -> DataFrame:
    """Enriched claims with only the released columns (amounts in whole hundreds) and the customer id."""
    return default_tier(enriched, unknown_tier).select(
        F.year("claim_date").alias("claim_year"),
        "claim_type",
        "claim_country",
        "customer_tier",
        "status",
        F.round("claim_amount", -2).alias("claim_amount"),
        "customer_id",
    )


def released_groups(coarse: DataFrame, k: int) -> DataFrame:
    """The groups whose claims may be released, with the country to show (``released_country``).

    Customers are made distinct before they are counted, so a group with most
    of the claims is counted by many tasks.
    """
    members = coarse.select(*GROUP, "customer_id").distinct()
    sizes = members.groupBy(*GROUP).agg(F.count("customer_id").alias("_customers"))
    small = sizes.where(F.col("_customers") < k).select(*(F.col(c).alias(f"_{c}") for c in GROUP))
    in_small = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    wide = (
        members.join(small, in_small, "left_semi")
        .groupBy(*WIDE_GROUP)
        .agg(F.count_distinct("customer_id").alias("_together"))
        .where(F.col("_together") >= k)
    )
    same_wide = [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in WIDE_GROUP]
    merged = small.join(wide, same_wide, "left_semi").select(
        *(F.col(f"_{c}").alias(c) for c in GROUP), F.lit(OTHER_COUNTRIES).alias("released_country")
    )
    whole = sizes.where(F.col("_customers") >= k).select(*GROUP, F.col("claim_country").alias("released_country"))
    return whole.unionByName(merged)


def anonymised_claims(coarse: DataFrame, k: int = 5) -> DataFrame:
    """One row per released claim.

    A group is the claims of one year, type, country and tier. Groups of fewer
    than ``k`` customers are put together over their countries, shown as
    ``OTHER``; what is still too small is withheld. ``coarse`` is read several
    times, so store it first.
    """
    groups = released_groups(coarse, k).select(*(F.col(c).alias(f"_{c}") for c in GROUP), "released_country")
    return (
        coarse.join(groups, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP])
        .withColumn("claim_country", F.col("released_country"))
        .select(*RELEASED_COLUMNS)
    )
