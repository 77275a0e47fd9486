"""The fraud review queue: claims that are frequent, unusually large or repeated.

Whether a claim is frequent depends only on its customer and day, and whether
it is repeated only on its customer, type, amount and day. Both are worked out
on tables with at most one row per such key and day, so a customer with a
third of all claims is a few thousand days in a window, never its claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.dates import calendar_date

QUEUE_KEY = ("claim_id", "customer_id", "claim_date", "claim_type", "claim_amount")


def frequent_days(claims: DataFrame, min_claims: int, days: int) -> DataFrame:
    """(customer_id, claim_date) with at least ``min_claims`` different claims in the ``days`` ending there.

    Each claim counts from its date for ``days`` days, or until its own next
    date, so it never counts twice. Starts and ends are summed per day and the
    running sum over a customer's days is the number of open claims.
    """
    dated = claims.select("customer_id", "claim_id", "claim_date").where(
        F.col("customer_id").isNotNull() & F.col("claim_date").isNotNull()
    )
    next_date = F.lead("claim_date").over(Window.partitionBy("customer_id", "claim_id").orderBy("claim_date"))
    steps = (
        dated.distinct()
        .withColumn("_end", F.least(F.date_add("claim_date", days), next_date))
        .select(
            "customer_id",
            F.inline(
                F.array(
                    F.struct(F.col("claim_date"), F.lit(1).alias("step"), F.lit(1).alias("claims")),
                    F.struct(F.col("_end").alias("claim_date"), F.lit(-1).alias("step"), F.lit(0).alias("claims")),
                )
            ),
        )
    )
    per_day = steps.groupBy("customer_id", "claim_date").agg(F.sum("step").alias("step"), F.sum("claims").alias("claims"))
    so_far = Window.partitionBy("customer_id").orderBy("claim_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_day.withColumn("_open", F.sum("step").over(so_far))
        .where((F.col("_open") >= min_claims) & (F.col("claims") > 0))
        .select("customer_id", "claim_date")
    )


def repeated_days(claims: DataFrame, days: int) -> DataFrame:
    """(customer_id, claim_type, claim_amount, claim_date) that different claims share within ``days`` days."""
    keys = ("customer_id", "claim_type", "claim_amount")
    per_day = (
        claims.where(" AND ".join(f"{c} IS NOT NULL" for c in (*keys, "claim_date")))
        .groupBy(*keys, "claim_date")
        .agg(F.min("claim_id").alias("_low"), F.max("claim_id").alias("_high"))
    )
    near = Window.partitionBy(*keys).orderBy(F.unix_date("claim_date")).rangeBetween(-days, days)
    return (
        per_day.withColumn("_differ", F.min("_low").over(near) != F.max("_high").over(near))
        .where("_differ")
        .select(*keys, "claim_date")
    )


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """(``key``, ``median``) of the non-NULL values per key; an even count takes the mean of the middle two.

    A sketch first brackets the middle 2% of each key's values (its rank error
    is far smaller). Only those are then ranked exactly, after counting equal ones.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(key).alias("_key"), F.col(value).alias("_value"))
    bounds = values.groupBy("_key").agg(
        F.percentile_approx("_value", [0.49, 0.51], 10_000).alias("_bounds"), F.count(F.lit(1)).alias("_all")
    )
    low, high = F.col("_bounds")[0], F.col("_bounds")[1]
    # All values below the bracket count as one value of their own.
    counted = (
        values.join(bounds.withColumnRenamed("_key", "_bounds_key"), F.expr("_key <=> _bounds_key"))
        .where(F.col("_value") <= high)
        .groupBy("_key", "_all", F.when(F.col("_value") >= low, F.col("_value")).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    upto = Window.partitionBy("_key").orderBy(F.col("_value").asc_nulls_first())
    ranked = counted.withColumn("_last", F.sum("_n").over(upto.rowsBetween(Window.unboundedPreceding, 0)))

    def at(rank):
        return F.min(F.when(F.col("_last") >= rank, F.col("_value")))

    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    return ranked.groupBy(F.col("_key").alias(key)).agg(((at(lower) + at(upper)) / 2).alias("median"))


def fraud_review_queue(
    claims: DataFrame, min_claims: int = 5, days: int = 30, large_factor: float = 5.0
) -> DataFrame:
    """Claims with a reason for review, those with most reasons first, then by amount.

    ``frequent``: the customer has at least ``min_claims`` different claims in
    the ``days`` days ending on the claim's. ``large``: the amount is above
    ``large_factor`` times the median of its type. ``repeated``: another claim of
    the same customer, type and amount is at most ``days`` days away. A reason
    is false where a value it needs is NULL. Rows delivered twice count once.
    """
    day = calendar_date(F.col("claim_date"), claims.schema["claim_date"].dataType)
    once = claims.withColumn("claim_date", day).select(*QUEUE_KEY).distinct()
    frequent = frequent_days(once, min_claims, days).withColumn("_frequent", F.lit(True))
    repeated = repeated_days(once, days).withColumn("_repeated", F.lit(True))
    medians = exact_medians(once.where(F.col("claim_type").isNotNull()), "claim_type", "claim_amount")
    reasons = {
        "frequent": F.coalesce(F.col("_frequent"), F.lit(False)),
        "large": F.coalesce(F.col("claim_amount") > F.col("median") * large_factor, F.lit(False)),
        "repeated": F.coalesce(F.col("_repeated"), F.lit(False)),
    }
    return (
        once.join(frequent, ["customer_id", "claim_date"], "left")
        .join(repeated, ["customer_id", "claim_type", "claim_amount", "claim_date"], "left")
        .join(medians, "claim_type", "left")
        .select(*QUEUE_KEY, *(reason.alias(name) for name, reason in reasons.items()))
        .withColumn("reason_count", sum((F.col(name).cast("int") for name in reasons), F.lit(0)))
        .where(F.col("reason_count") > 0)
        .orderBy(F.desc("reason_count"), F.desc_nulls_last("claim_amount"), "claim_id")
    )
