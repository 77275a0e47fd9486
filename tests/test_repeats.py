"""The filter that keeps surely unique ids out of the shuffle."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.operators.quality import count_repeated_claims
from claimlens.operators.repeats import may_repeat


def _table(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "claim_id long").repartitionByRange(4, "claim_id")


def test_unique_ids_are_never_suspects(spark):
    for first in (0, -50_000, 2**63 - 100_001):
        table = spark.range(first, first + 100_000, 1, 4).withColumnRenamed("id", "claim_id")
        assert table.where(may_repeat(table, "claim_id")).count() == 0
        assert count_repeated_claims(table, "n").first()["n"] == 0


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None],
        [None, None, 5],
        [*range(40_000), 7, 39_999, 39_999, None, None],
        [*range(-20_000, 20_000), 0, -1, -20_000],
        [-(2**63), -(2**63), 2**63 - 1, 0, 0],  # too scattered for bitmaps
    ],
)
def test_every_repeated_id_is_a_suspect(spark, ids):
    table = _table(spark, ids)
    counts = Counter(ids)
    suspects = Counter(r["claim_id"] for r in table.where(may_repeat(table, "claim_id")).collect())
    assert all(suspects[i] == n for i, n in counts.items() if n > 1)
    rest = table.where(~may_repeat(table, "claim_id"))
    assert rest.count() + suspects.total() == len(ids)
    assert count_repeated_claims(table, "n").first()["n"] == sum(n > 1 for n in counts.values())


def test_only_a_range_with_a_repeated_id_is_shuffled(spark):
    table = spark.range(0, 400_000, 1, 4).union(spark.range(5, 6)).select(F.col("id").alias("claim_id"))
    assert table.where(may_repeat(table, "claim_id")).count() <= 32_769
