"""Loss development and projected final amounts per claim quarter (the chain-ladder method).

Quarters are whole numbers, year x 4 + quarter - 1. The claims are summed per
type, claim quarter and delay first; everything after that works on this
table, whose size follows the years covered and not the number of claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.dates import calendar_date, utc_date
from claimlens.functions.measures import MONEY


def quarter_index(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day) - 1


def parse_quarter(text: str) -> int:
    """The number of a quarter written like ``2024-Q4``."""
    year, quarter = text.split("-Q")
    return int(year) * 4 + int(quarter) - 1


def reported_amounts(claims: DataFrame) -> DataFrame:
    """Exact amounts by claim type, claim quarter and delay (quarters until ingestion, at least 0).

    Claims without a date or an amount are left out; repeated rows count.
    """
    occurred = quarter_index(calendar_date(F.col("claim_date"), claims.schema["claim_date"].dataType))
    delay = F.greatest(quarter_index(utc_date(F.col("ingested_at"))) - occurred, F.lit(0))
    return (
        claims.where(F.col("claim_date").isNotNull() & F.col("claim_amount").isNotNull())
        .groupBy("claim_type", occurred.alias("quarter"), delay.alias("delay"))
        .agg(F.sum(F.col("claim_amount").cast(MONEY)).alias("amount"))
    )


def development_triangle(reported: DataFrame, valuation: str) -> DataFrame:
    """Amount reported up to each delay, for every delay a claim quarter has reached by ``valuation``."""
    last = F.lit(parse_quarter(valuation))
    cells = (
        reported.where(F.col("quarter") <= last)
        .select("claim_type", "quarter")
        .distinct()
        .withColumn("delay", F.explode(F.sequence(F.lit(0), last - F.col("quarter"))))
    )
    known = reported.select(
        F.col("claim_type").alias("_type"), F.col("quarter").alias("_quarter"), F.col("delay").alias("_delay"), "amount"
    )
    same_cell = (
        F.col("claim_type").eqNullSafe(F.col("_type"))
        & (F.col("quarter") == F.col("_quarter"))
        & (F.col("delay") == F.col("_delay"))
    )
    so_far = Window.partitionBy("claim_type", "quarter").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    return cells.join(known, same_cell, "left").select(
        "claim_type",
        "quarter",
        "delay",
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(MONEY).alias("reported_amount"),
    )


def projected_reserves(reported: DataFrame, triangle: DataFrame) -> DataFrame:
    """Reported, projected and so far known amounts per claim type and quarter.

    The factor of a delay is what all quarters old enough had reported one
    quarter later, divided by what they had reported by then; 1 without such
    amounts. A quarter's newest amount is multiplied by the factors still ahead.
    """
    quarter = Window.partitionBy("claim_type", "quarter").orderBy("delay")
    steps = triangle.withColumn("_next", F.lead("reported_amount").over(quarter))
    factors = steps.groupBy("claim_type", "delay").agg(
        F.coalesce(
            F.try_divide(
                F.sum("_next").cast("double"),
                F.sum(F.when(F.col("_next").isNotNull(), F.col("reported_amount"))).cast("double"),
            ),
            F.lit(1.0),
        ).alias("_factor")
    )
    ahead = Window.partitionBy("claim_type").orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, 0)
    growth = factors.select(
        F.col("claim_type").alias("_type"), F.col("delay").alias("_delay"), F.product("_factor").over(ahead).alias("_growth")
    )
    newest = steps.where(F.col("_next").isNull())
    to_date = reported.groupBy(F.col("claim_type").alias("_all_type"), F.col("quarter").alias("_all_quarter")).agg(
        F.sum("amount").cast("double").alias("amount_to_date")
    )
    amount = F.col("reported_amount").cast("double")
    year = F.floor(F.col("quarter") / 4).cast("int")
    return (
        newest.join(growth, F.col("claim_type").eqNullSafe(F.col("_type")) & (F.col("delay") == F.col("_delay")))
        .join(
            to_date,
            F.col("claim_type").eqNullSafe(F.col("_all_type")) & (F.col("quarter") == F.col("_all_quarter")),
        )
        .select(
            "claim_type",
            F.format_string("%04d-Q%d", year, F.col("quarter") % 4 + 1).alias("claim_quarter"),
            amount.alias("reported_amount"),
            (amount * F.col("_growth")).alias("projected_amount"),
            "amount_to_date",
        )
    )
