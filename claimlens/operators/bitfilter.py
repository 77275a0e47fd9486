"""Bloom filters built and queried with Spark's own functions.

A filter is one array of 64-bit words in a scalar subquery, so Spark hands it to
the tasks with their code and rows are tested where they are, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 16
SLOTS_PER_ROW = 2
MAX_BITS = 1 << 27  # 16 MB


def filter_bits(rows: int) -> int:
    """Size of a filter for so many rows, up to MAX_BITS; a fuller filter only lets more rows through."""
    return -(-min(max(rows, 1) * BITS_PER_ROW, MAX_BITS) // 64) * 64


def slots(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in range(SLOTS_PER_ROW)]


def among(keys: DataFrame) -> Callable[[Column], Column]:
    """A condition on a column that holds for every value in the one column of ``keys``, and for few others; never NULL."""
    bits = filter_bits(keys.count())
    hit = bit_array(keys.select(F.explode(F.array(*slots(F.col(keys.columns[0]), bits))).alias("slot")), bits)
    return lambda key: F.coalesce(may_hold(hit, key, bits), F.lit(False))


def bit_array(hit: DataFrame, bits: int) -> Column:
    """The filter in which each ``slot`` of ``hit`` is set."""
    words = hit.select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("word"))
    empty = hit.sparkSession.range(bits // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("word"))
    return (
        words.union(empty)
        .groupBy("at")
        .agg(F.bit_or("word").alias("word"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]))
        .scalar()
    )


def may_hold(words: Column, key: Column, bits: int) -> Column:
    """Whether all slots of ``key`` are set."""
    return reduce(
        lambda a, b: a & b,
        [F.getbit(F.get(words, F.shiftright(s, 6).cast("int")), F.pmod(s, F.lit(64)).cast("int")) == 1 for s in slots(key, bits)],
    )
