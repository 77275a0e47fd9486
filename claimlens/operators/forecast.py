"""Forecast of pending claims: how likely each is approved, learned from the decided ones.

The model is a logistic regression with one weight for each claim type, claim
country and customer tier, and one for the logarithm of the amount. It is a
small table of weights. Fitting it takes a few passes over the decided claims,
in which every task adds up its rows per combination of the three codes, so the
driver receives sums whose number depends on the codes and not on the claims.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODES = ("claim_type", "claim_country", "tier")
INTERCEPT, AMOUNT = "intercept", "log_amount"
WEIGHTS_SCHEMA = "feature string, value string, weight double"
MAX_PASSES = 100


def amount_term(amount: Column) -> Column:
    """ln(1 + amount), or 0 for an amount that is missing, not a number or infinite."""
    known = amount.isNotNull() & ~F.isnan(amount) & (amount < float("inf"))
    return F.when(known, F.log1p(amount)).otherwise(0.0)


def _with_code_weights(claims: DataFrame, weights: DataFrame) -> DataFrame:
    """``claims`` with ``_codes``, the sum of their codes' weights; a code without a weight counts as 0."""
    total = F.lit(0.0)
    for code in CODES:
        own = weights.where(F.col("feature") == code).select(F.col("value").alias(f"_{code}"), F.col("weight").alias(f"_w_{code}"))
        claims = claims.join(F.broadcast(own), F.col(code).eqNullSafe(F.col(f"_{code}")), "left").drop(f"_{code}")
        total += F.coalesce(F.col(f"_w_{code}"), F.lit(0.0))
    return claims.withColumn("_codes", total).drop(*(f"_w_{code}" for code in CODES))


def _one_pass(decided: DataFrame, weights: DataFrame, b: float, a: float) -> list:
    """Per combination of codes: the loss and its first and second derivatives, added up over the claims."""
    x, y = F.col("_x"), F.col("_approved")
    z = F.col("_codes") + F.lit(b) + F.lit(a) * x
    p = 1 / (1 + F.exp(-F.col("_z")))
    rows = _with_code_weights(decided, weights).withColumn("_z", z).withColumn("_miss", p - y).withColumn("_curve", p * (1 - p))
    loss = F.greatest(F.col("_z"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("_z"))) - y * F.col("_z")
    sums = {"loss": loss, "g": F.col("_miss"), "gx": F.col("_miss") * x, "h": F.col("_curve"), "hx": F.col("_curve") * x, "hxx": F.col("_curve") * x * x}
    return rows.groupBy(*CODES).agg(*(F.sum(v).alias(k) for k, v in sums.items())).collect()


def fit_approval_weights(decided: DataFrame, approved: Column) -> DataFrame:
    """Weights that explain best which of the ``decided`` claims were ``approved``.

    They minimise the log loss plus half the sum of the squared weights; the
    intercept is free. Returns ``feature``, ``value`` and ``weight``. When all
    claims were decided alike the intercept is infinite, so the forecast is 1
    or 0; without any claim it is NULL. ``decided`` is read several times, so
    it should be a stored table.
    """
    spark = decided.sparkSession
    rows = decided.select(*CODES, amount_term(F.col("claim_amount")).alias("_x"), approved.cast("double").alias("_approved"))
    cells = rows.groupBy(*CODES).agg(F.count("*").alias("n"), F.sum("_approved").alias("yes")).collect()
    names = [(code, value) for code in CODES for value in sorted({c[code] for c in cells}, key=lambda v: (v is None, v or ""))]
    place = {name: i + 2 for i, name in enumerate(names)}

    def table(theta: np.ndarray, intercept: float | None) -> DataFrame:
        found = [(INTERCEPT, None, intercept), (AMOUNT, None, float(theta[1]))]
        return spark.createDataFrame(found + [(*name, float(theta[i])) for name, i in place.items()], WEIGHTS_SCHEMA)

    n, yes = sum(c["n"] for c in cells), sum(c["yes"] for c in cells)
    now = np.zeros(len(place) + 2)
    if yes in (0, n):
        return table(now, None if n == 0 else float("inf") if yes else float("-inf"))
    now[0] = np.log(yes / (n - yes))
    penalty = np.ones(len(now))
    penalty[0] = 0
    best, step = np.inf, np.zeros(len(now))
    for _ in range(MAX_PASSES):
        slope, curve = penalty * now, np.diag(penalty)
        loss = penalty @ now**2 / 2
        for cell in _one_pass(rows, table(now, float(now[0])), float(now[0]), float(now[1])):
            at = [0, *(place[code, cell[code]] for code in CODES)]
            loss += cell["loss"]
            slope[at] += cell["g"]
            slope[1] += cell["gx"]
            curve[np.ix_(at, at)] += cell["h"]
            curve[1, at] += cell["hx"]
            curve[at, 1] += cell["hx"]
            curve[1, 1] += cell["hxx"]
        if loss > best + 1e-9 * abs(best):  # the last step went too far: go half of it back
            step /= 2
            now = now - step
            continue
        best, step = loss, -np.linalg.solve(curve, slope)
        now = now + step
        if np.abs(step).max() < 1e-9:
            return table(now, float(now[0]))
    raise ArithmeticError(f"the weights did not settle within {MAX_PASSES} passes")


def forecast_claims(pending: DataFrame, weights: DataFrame) -> DataFrame:
    """``approval_probability`` and ``expected_amount`` of each claim, under the weights of :func:`fit_approval_weights`."""
    b, a = (weights.where(F.col("feature") == name).select("weight").scalar() for name in (INTERCEPT, AMOUNT))
    p = 1 / (1 + F.exp(-(F.col("_codes") + b + a * amount_term(F.col("claim_amount")))))
    return (
        _with_code_weights(pending, weights)
        .withColumn("approval_probability", p)
        .select("claim_id", "claim_type", "claim_amount", "approval_probability", (F.col("claim_amount") * F.col("approval_probability")).alias("expected_amount"))
    )
