"""Telling apart rows whose id is surely unique, so that only the others are shuffled by it.

Claim ids are given out in order of arrival, so a task sees mostly neighbouring
ids. One bit per id then tells more cheaply than the id itself which ids occur:
each task sends a bitmap for each range of 32,768 ids it has seen. A range with
as many bits as rows holds no id twice, and none of its rows needs to move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BYTES = 4096
# What one id takes in a shuffle, roughly.
ROW_BYTES = 16
# Beyond so many ranges with repeated ids, all rows count as suspects.
MAX_RANGES = 10_000


def may_repeat(df: DataFrame, key: str) -> Column:
    """A condition on rows of ``df`` that holds wherever another row has the same integer ``key``.

    Rows without a key always meet it. Where ids are too scattered for bitmaps
    to pay, every row does. Runs up to two jobs over the key column; the driver
    receives MAX_RANGES numbers at most.
    """
    ids = df.select(key, F.bitmap_bucket_number(F.col(key)).alias("_range"), F.spark_partition_id().alias("_task"))
    size = ids.agg(F.count("*").alias("rows"), F.approx_count_distinct(F.xxhash64("_range", "_task")).alias("bitmaps")).first()
    if size["bitmaps"] * BITMAP_BYTES > size["rows"] * ROW_BYTES:
        return F.lit(True)
    seen = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(key))))
    repeated = (
        ids.where(F.col(key).isNotNull())
        .groupBy("_range")
        .agg(F.count("*").alias("rows"), seen.alias("ids"))
        .where(F.col("rows") > F.col("ids"))
        .select("_range")
    )
    ranges = [r["_range"] for r in repeated.limit(MAX_RANGES + 1).collect()]
    if len(ranges) > MAX_RANGES:
        return F.lit(True)
    return F.col(key).isNull() | F.bitmap_bucket_number(F.col(key)).isin(ranges)
