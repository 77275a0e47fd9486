"""Claim patterns over time: severity per product version, claim frequency, effect of version changes.

Each report first collapses the claims to a table whose size does not follow
their number (bands per version, claims per day), and only then compares,
ranks or joins, so no hot customer, product or day reaches one task as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.dates import calendar_date
from claimlens.functions.measures import MONEY, count_of, money_sum, percent
from claimlens.operators.conform import normalize_validity_dates

SEVERITY_EDGES = (0, 10_000, 25_000, 50_000, 100_000, 1_000_000)


def claim_severity_bands(fact: DataFrame, edges: Sequence[float] = SEVERITY_EDGES) -> DataFrame:
    """Fact rows and amounts per product version and amount band, with the band's share of the version.

    The band is the number of ``edges`` at or below the amount: 0 below the
    first edge, ``len(edges)`` from the last one on. A NULL or NaN amount has
    the NULL band. Claims without a version form a group of their own.
    """
    amount = F.col("claim_amount")
    reached = sum((F.when(amount >= edge, 1).otherwise(0) for edge in edges), F.lit(0))
    band = F.when(amount.isNotNull() & ~F.isnan(amount), reached)
    bands = fact.groupBy("product_code", "product_version", band.alias("amount_band")).agg(
        F.count(F.lit(1)).alias("claim_count"), money_sum("claim_amount").alias("total_claim_amount")
    )
    of_version = F.sum("claim_count").over(Window.partitionBy("product_code", "product_version"))
    return bands.select("*", percent(F.col("claim_count"), of_version).alias("claim_share"))


def customer_claim_frequency_histogram(claims: DataFrame) -> DataFrame:
    """Per calendar year, how many customers have exactly 1, 2, 3 ... different claims.

    Claims without a date form the NULL year; claims without a customer are
    left out. A claim delivered several times counts once.
    """
    day = calendar_date(F.col("claim_date"), claims.schema["claim_date"].dataType)
    per_customer = (
        claims.where(F.col("customer_id").isNotNull())
        .groupBy(F.year(day).alias("claim_year"), "customer_id")
        .agg(F.count_distinct("claim_id").alias("claims_per_customer"))
    )
    return per_customer.groupBy("claim_year", "claims_per_customer").agg(
        F.count(F.lit(1)).alias("customer_count")
    )


def version_transition_claims(claims: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Claims in the ``days`` before and after each version change of a product, with both premiums.

    A change is a start date of a product code later than its first one. The
    day of the change belongs to the time after it, and a claim near two
    changes counts for both. Changes without claims are kept. The premium is the
    lowest one of the versions that start on the same day.
    """
    by_start = Window.partitionBy("product_code").orderBy("change_date")
    changes = (
        normalize_validity_dates(products)
        .where(F.col("effective_date").isNotNull())
        .groupBy("product_code", F.col("effective_date").alias("change_date"))
        .agg(F.min("avg_premium").alias("premium_after"))
        .withColumn("premium_before", F.lag("premium_after").over(by_start))
        .withColumn("_start", F.row_number().over(by_start))
        .where(F.col("_start") > 1)
    )
    # One row per product and day, however many claims there are.
    day = calendar_date(F.col("claim_date"), claims.schema["claim_date"].dataType)
    daily = claims.groupBy(F.col("claim_type"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("claim_amount").cast(MONEY)).alias("amount"),
        count_of("claim_amount").alias("amounts"),
    )
    near = (
        (F.col("claim_type") == F.col("product_code"))
        & (F.col("day") >= F.date_sub("change_date", days))
        & (F.col("day") < F.date_add("change_date", days))
    )
    before, after = F.col("day") < F.col("change_date"), F.col("day") >= F.col("change_date")

    def total(side, column):
        return F.sum(F.when(side, F.col(column)))

    def mean(side):
        return F.try_divide(total(side, "amount").cast("double"), total(side, "amounts").cast("double"))

    return (
        changes.join(daily, near, "left")
        .groupBy("product_code", "change_date", "premium_before", "premium_after")
        .agg(
            F.coalesce(total(before, "n"), F.lit(0)).alias("claims_before"),
            F.coalesce(total(after, "n"), F.lit(0)).alias("claims_after"),
            mean(before).alias("average_amount_before"),
            mean(after).alias("average_amount_after"),
        )
    )
