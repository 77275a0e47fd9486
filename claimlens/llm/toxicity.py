"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the machine learns a short vector per term, and the
product of two vectors is the weight of the pair. Pairs that matter only
together, such as an insult and the mention of a group, are thus learned, which
additive weights cannot do.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import labelled_sample, list_arrays, map_texts, words

TRAINING_ROWS = 20_000
HASH_BITS = 20
STEM_BYTES = 5
MAX_TERMS = 2_048
MIN_DOCS = 5


def hashed_terms(text: bytes | None) -> np.ndarray:
    """Buckets of the different words of a text, and of their first letters, which inflected forms share."""
    found = set(words(text))
    found |= {b"^" + w[:STEM_BYTES] for w in found if len(w) > STEM_BYTES}
    return np.fromiter(map(crc32, found), np.uint32, len(found)) & ((1 << HASH_BITS) - 1)


@dataclass
class FactorizationMachine:
    """Logistic model: bias, a weight and a factor vector for each kept bucket."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _columns(self) -> np.ndarray:
        """Bucket to column; buckets that are not in the model share one column of zeros."""
        if not hasattr(self, "_lookup"):
            self._lookup = np.full(1 << HASH_BITS, len(self.buckets), np.int32)
            self._lookup[self.buckets] = np.arange(len(self.buckets))
        return self._lookup

    def presence(self, documents: list[np.ndarray]) -> np.ndarray:
        """One row per document, one column per kept bucket, 1 where the document has it."""
        out = np.zeros((len(documents), len(self.buckets) + 1), np.uint8)
        for row, terms in zip(out, documents, strict=True):
            row[self._columns()[terms]] = 1
        return out[:, :-1]

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - x @ self.factors**2  # x is 0 or 1, so its square is itself
        return self.bias + x @ self.weights + pairs.sum(axis=1) / 2

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        return sigmoid(self.logits(self.presence(documents).astype(np.float32)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    documents: list[np.ndarray],
    labels: np.ndarray,
    rank: int = 8,
    epochs: int = 15,
    batch: int = 256,
    rate: float = 0.05,
    penalty: float = 1e-4,
    seed: int = 7,
) -> FactorizationMachine:
    """Minimise the logistic loss with per-weight step sizes (AdaGrad).

    Of the buckets in at least MIN_DOCS documents, the MAX_TERMS that differ
    most between the classes are kept. Without rows of both classes the model
    has only a bias, the smoothed share of label 1.
    """
    y = np.asarray(labels, np.float32)
    share = (y.sum() + 0.5) / (len(y) + 1)
    seen = {c: np.zeros(1 << HASH_BITS, np.float64) for c in (0, 1)}
    for terms, label in zip(documents, y, strict=True):
        seen[int(label)][np.unique(terms)] += 1
    total = seen[0] + seen[1]
    gap = np.abs(seen[1] - total * share) / np.sqrt(total * share * (1 - share) + 1)
    usable = np.flatnonzero(total >= MIN_DOCS) if 0 < y.sum() < len(y) else np.array([], np.int64)
    buckets = np.sort(usable[np.argsort(-gap[usable], kind="stable")[:MAX_TERMS]])
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        buckets, float(np.log(share / (1 - share))), np.zeros(len(buckets), np.float32), rng.normal(0, 0.01, (len(buckets), rank)).astype(np.float32)
    )
    if not len(buckets):
        return model
    steps = [np.full_like(p, 1e-6) for p in (model.weights, model.factors)]
    bias_step = 1e-6
    present = model.presence(documents)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch):
            rows = order[start : start + batch]
            x = present[rows].astype(np.float32)
            error = (sigmoid(model.logits(x)) - y[rows]) / len(rows)
            error_x = x * error[:, None]
            slopes = (
                error_x.sum(axis=0) + penalty * model.weights,
                error_x.T @ (x @ model.factors) - error_x.sum(axis=0)[:, None] * model.factors + penalty * model.factors,
            )
            for value, slope, step in zip((model.weights, model.factors), slopes, steps, strict=True):
                step += slope**2
                value -= rate * slope / np.sqrt(step)
            bias_step += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(bias_step)
    return model


def train(docs: DataFrame, labels: DataFrame, usable: Column, target: str = "toxic", rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled documents whose ``doc_id`` meets ``usable``; the tasks hash the texts."""
    sample = labelled_sample(docs, labels, target, usable, rows)
    hashed = map_texts(
        sample, lambda texts: [(hashed_terms(t).astype(np.int32),) for t in texts], T.StructType().add("terms", T.ArrayType(T.IntegerType())), ["target"]
    ).select("found.terms", "page.target").toArrow()
    return fit(list_arrays(hashed["terms"]), hashed["target"].to_numpy())


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, keep: list[str]) -> DataFrame:
    """The ``keep`` columns as struct ``page``, and ``found.score``, the probability that the text is toxic.

    Every row and the whole text count. Null and empty texts have no terms and
    get the score of the bias alone.
    """

    def work(texts: list[bytes | None]) -> list[tuple[float]]:
        return [(s,) for i in range(0, len(texts), 512) for s in model.scores([hashed_terms(t) for t in texts[i : i + 512]]).tolist()]

    return map_texts(docs, work, T.StructType().add("score", T.DoubleType()), keep)
