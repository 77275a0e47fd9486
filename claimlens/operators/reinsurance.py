"""What reinsurers owe for large claims, under a retention per claim and a limit per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.measures import MONEY
from claimlens.rules import DEFAULT_RULES, BusinessRules

RETENTION = 100_000
YEARLY_LIMIT = 2_000_000


def reinsurance_recoveries(
    accepted: DataFrame, retention: int = RETENTION, yearly_limit: int = YEARLY_LIMIT, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """One row per approved claim above the retention, with what is recovered and what stays with the insurer.

    ``accepted`` holds cleansed claims. The excess of each claim uses up the
    limit of its year in order of claim date and time, then claim id. What
    earlier claims have used is the total of the earlier days, from one row per
    day, plus the earlier claims of the same day, so no task gets a whole year.
    """
    amount = F.col("claim_amount")
    large = accepted.where(
        (F.col("status") == rules.approved) & F.col("claim_date").isNotNull() & ~F.isnan(amount) & (amount > retention)
    ).select(
        "*",
        F.year("claim_date").alias("claim_year"),
        F.to_date("claim_date").alias("_day"),
        (amount.cast(MONEY) - retention).alias("_excess"),
    )
    before = lambda w: F.coalesce(F.sum("_excess").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = large.groupBy("claim_year", "_day").agg(F.sum("_excess").alias("_excess"))
    days = days.select("_day", before(Window.partitionBy("claim_year").orderBy("_day")).alias("_earlier_days"))
    same_day = before(Window.partitionBy("_day").orderBy("claim_date", "claim_id"))
    used = large.withColumn("_same_day", same_day).join(days, "_day")
    available = F.greatest(F.lit(yearly_limit) - F.col("_earlier_days") - F.col("_same_day"), F.lit(0))
    recovered = F.least("_excess", available)
    return used.select(
        "claim_id",
        "claim_year",
        "claim_date",
        "claim_type",
        "claim_amount",
        recovered.cast("double").alias("recovered_amount"),
        (amount.cast(MONEY) - recovered).cast("double").alias("retained_amount"),
    )
