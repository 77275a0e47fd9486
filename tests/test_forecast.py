"""Forecast of pending claims: the weights are the true minimum, and one-sided or missing history has a defined result."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimlens.operators.forecast import CODES, fit_approval_weights, forecast_claims

SCHEMA = "claim_id long, claim_type string, claim_country string, tier string, claim_amount double, status string"
# Made-up claims; every code also occurs as NULL.
DECIDED = [
    (i, ("AUTO", "HOME", None)[i % 3], ("AT", "DE", None, "CH")[i % 4], ("GOLD", None)[i % 5 > 2], amount, ("APPROVED", "REJECTED")[i * i % 7 > 3])
    for i, amount in enumerate([10.0, None, 2500.0, 0.0, float("nan"), 80.5, 1e6, 99.0, 7.0, 310.0, 42.0, 1e4] * 3)
]
PENDING = [(100, "AUTO", "AT", "GOLD", 50.0, "PENDING"), (101, None, "XX", None, None, "PENDING"), (102, "HOME", None, None, float("nan"), "PENDING")]


def _forecast(spark, decided):
    weights = fit_approval_weights(spark.createDataFrame(decided, SCHEMA), F.col("status") == "APPROVED")
    found = forecast_claims(spark.createDataFrame(PENDING, SCHEMA), weights).orderBy("claim_id").collect()
    return {(r[0], r[1]): r[2] for r in weights.collect()}, found


def _x(amount):
    return 0.0 if amount is None or math.isnan(amount) else math.log(1 + amount)


def _p(weights, row):
    z = weights["intercept", None] + weights["log_amount", None] * _x(row[4])
    return 1 / (1 + math.exp(-z - sum(weights.get((code, row[i + 1]), 0.0) for i, code in enumerate(CODES))))


def test_weights_are_where_the_loss_is_flat(spark):
    weights, found = _forecast(spark, DECIDED)
    assert len(weights) == 2 + 3 + 4 + 2
    for (feature, value), weight in weights.items():
        slope = 0.0 if feature == "intercept" else weight
        for row in DECIDED:
            miss = _p(weights, row) - (row[5] == "APPROVED")
            if feature == "intercept":
                slope += miss
            elif feature == "log_amount":
                slope += miss * _x(row[4])
            elif row[CODES.index(feature) + 1] == value:
                slope += miss
        assert slope == pytest.approx(0, abs=1e-6), (feature, value)
    for row, pending in zip(found, PENDING, strict=True):
        assert row["approval_probability"] == pytest.approx(_p(weights, pending))
    assert found[0]["expected_amount"] == pytest.approx(50 * found[0]["approval_probability"])
    assert found[1]["expected_amount"] is None


@pytest.mark.parametrize("status, expected", [("APPROVED", 1.0), ("REJECTED", 0.0), (None, None)])
def test_one_sided_or_no_history(spark, status, expected):
    _, found = _forecast(spark, [r for r in DECIDED if r[5] == status])
    assert [r["approval_probability"] for r in found] == [expected] * 3
