"""Shared measures of the reporting marts, as plain Column expressions.

Money is summed as a fixed-point decimal and only then turned into a double,
so a total does not depend on how rows were split across tasks or in which
order partial sums were merged. Rates divide first and multiply by 100 after,
and round half up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money holds cents; sums are exact at this scale before the final cast.
MONEY_SCALE = 2
MONEY = DecimalType(28, MONEY_SCALE)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_sum(col: str | Column) -> Column:
    """Exact sum of non-NULL amounts as a double; NULL when there is none."""
    return F.sum(_c(col).cast(MONEY)).cast("double")


def money_mean(col: str | Column) -> Column:
    """Mean of non-NULL amounts: the exact sum divided by their count."""
    c = _c(col)
    return F.try_divide(money_sum(c), F.count(c).cast("double"))


def fine_mean(col: str | Column, rows: Column) -> Column:
    """Mean of values that need not be whole cents, each counting for ``rows`` rows; NULL and NaN count for nothing."""
    value = F.when(~F.isnan(_c(col)), _c(col)).cast(DecimalType(38, 6))
    return F.try_divide(F.sum(value * rows).cast("double"), F.sum(F.when(value.isNotNull(), rows)).cast("double"))


def count_of(col: str | Column) -> Column:
    """Rows where the column is not NULL."""
    return F.count(_c(col))


def count_equal(col: str | Column, value: str) -> Column:
    """Rows whose value equals ``value`` exactly; 0 on empty input."""
    return F.count(F.when(_c(col) == F.lit(value), F.lit(1)))


def count_where(cond: Column) -> Column:
    """Rows where the condition is true; 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def rate(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """numerator / denominator (× scale), half-up to 2 places; 0 for a 0 denominator."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if scale != 1.0:
        ratio = ratio * F.lit(scale)
    return F.round(F.coalesce(ratio, F.lit(0.0)), 2)


def percent(numerator: Column, denominator: Column) -> Column:
    """Share in percent: divide, then multiply by 100, then round half up."""
    return rate(numerator, denominator, 100.0)


def claim_totals(claim_id: str = "claim_id", amount: str = "claim_amount") -> list[Column]:
    """``claim_count``, ``total_claim_amount`` and ``average_claim_amount``."""
    return [
        count_of(claim_id).alias("claim_count"),
        money_sum(amount).alias("total_claim_amount"),
        money_mean(amount).alias("average_claim_amount"),
    ]


def approval_rate(approved: str = "approved_claims", count: str = "claim_count") -> Column:
    return percent(F.col(approved), F.col(count)).alias("approval_rate")


def premium_and_commission(
    count: str = "claim_count", premium: str = "avg_premium", commission: str = "commission_rate"
) -> list[Column]:
    """Estimated premium (count × premium) and commission (premium × rate ÷ 100)."""
    est = (F.col(count).cast("long") * F.col(premium).cast("long")).alias("estimated_premium")
    comm = (
        F.col(count).cast("long") * F.col(premium).cast("long") * F.col(commission).cast("long")
    ).cast("double") / F.lit(100.0)
    return [est, comm.alias("estimated_commission")]
