"""Quality scores from a naive Bayes support vector machine.

A text is described by which character n-grams it has. Each indicator is scaled
by the log-ratio of how common the n-gram is in good and in bad texts, and a
linear machine with hinge loss is fitted to the scaled indicators by dual
coordinate descent. Its margins are turned into probabilities by a logistic
curve fitted on documents that the machine did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import labelled_sample, list_arrays, map_texts

TRAINING_ROWS = 8_000
HASH_BITS = 16
WIDTH = (1 << HASH_BITS) + 5  # hashed n-grams, then runs of a repeated word by their length
ACCEPT = 0.7


def ngrams(text: bytes | None) -> np.ndarray:
    """Sorted buckets of the n-grams that a text has.

    N-grams are runs of one to four bytes as written, so case, signs and
    separators count. A run of the same word is an n-gram of its own, one for
    each length up to four, whatever the word is.
    """
    if not text:
        return np.zeros(0, np.int64)
    a = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs, codes = [a], a
    for n in (2, 3, 4):
        codes = codes[:-1] << 8 | a[n - 1 :]
        runs.append(codes ^ np.uint32(n * 0x9E3779B9 & 0xFFFFFFFF))
    words = text.split()
    again = np.fromiter(map(bytes.__eq__, words[1:], words[:-1]), bool, max(len(words) - 1, 0))
    repeats = []
    for n in (2, 3, 4):
        if again.any():
            repeats.append(n)
        again = again[:-1] & again[1:]
    hashed = np.concatenate(runs) * np.uint32(0x85EBCA6B) >> np.uint32(32 - HASH_BITS)
    present = np.zeros(WIDTH, bool)
    present[hashed] = True
    present[[n + (1 << HASH_BITS) for n in repeats]] = True
    return np.flatnonzero(present)


@dataclass
class QualityModel:
    """Weights of the scaled indicators, and the slope and offset of the logistic curve."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: bytes | None) -> float:
        return float(self.probability(margin(self.weights, ngrams(text))))

    def probability(self, value: float) -> float:
        return 1 / (1 + np.exp(-np.clip(self.slope * value + self.offset, -30, 30)))


def margin(weights: np.ndarray, grams: np.ndarray) -> float:
    """Weighted sum over the n-grams of a text, relative to their number, so that length does not count."""
    return float(weights[grams].sum() / np.sqrt(max(len(grams), 1)))


def log_count_ratios(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each bucket, log of its smoothed share among label 1 over that among label 0."""
    counts = np.ones((2, WIDTH))
    for grams, label in zip(documents, labels, strict=True):
        counts[int(label), grams] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0]).astype(np.float32)


def descend(documents: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float, epochs: int, seed: int) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; each class has the same total cost. Returns weights on plain indicators."""
    y = np.where(labels > 0, 1.0, -1.0)
    limit = cost * len(y) / 2 / np.where(labels > 0, labels.sum(), (1 - labels).sum())
    scaled = [ratios[g] / np.float32(max(len(g), 1) ** 0.5) for g in documents]
    norms = np.array([max(float(x @ x), 1e-9) for x in scaled])
    alpha, w = np.zeros(len(y)), np.zeros(WIDTH)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(y)):
            slope = y[i] * (w[documents[i]] @ scaled[i]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), limit[i])
            if new != alpha[i]:
                w[documents[i]] += (new - alpha[i]) * y[i] * scaled[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3 * cost:
            break
    return w * ratios


def fit(documents: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> QualityModel:
    """Fit on four fifths of the documents and set the logistic curve on the last fifth.

    Without documents of both classes every text gets the smoothed share of label 1.
    """
    labels = np.asarray(labels, np.float64)
    order = np.random.default_rng(seed).permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    if len(set(labels[held])) < 2 or len(set(labels[used])) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros(WIDTH), 0.0, float(np.log(share / (1 - share))))
    chosen = [documents[i] for i in used]
    weights = descend(chosen, labels[used], log_count_ratios(chosen, labels[used]), cost, epochs, seed)
    x, y = np.array([margin(weights, documents[i]) for i in held]), labels[held]
    # Smoothed targets keep the curve finite when the margins separate the classes.
    y = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    curve, inputs = np.zeros(2), np.stack([x, np.ones_like(x)])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        curve -= np.linalg.solve((inputs * p * (1 - p)) @ inputs.T + 1e-6 * np.eye(2), inputs @ (p - y) + 1e-6 * curve)
    return QualityModel(weights.astype(np.float32), float(curve[0]), float(curve[1]))


def train(docs: DataFrame, labels: DataFrame, usable: Column, target: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents whose ``doc_id`` meets ``usable``; the tasks extract the n-grams."""
    sample = labelled_sample(docs, labels, target, usable, rows)
    found = T.StructType().add("ngrams", T.ArrayType(T.IntegerType()))
    table = map_texts(sample, lambda texts: [(ngrams(t),) for t in texts], found, ["target"]).select("found.ngrams", "page.target").toArrow()
    return fit(list_arrays(table["ngrams"]), table["target"].to_numpy())


def quality_scores(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns as struct ``page``, and ``found.score``, the probability that the text is good.

    Every row and the whole text count. Null and empty texts have no n-grams and
    get the score of a margin of zero.
    """
    return map_texts(docs, lambda texts: [(model.score(t),) for t in texts], T.StructType().add("score", T.DoubleType()), keep)


def keep_good(docs: DataFrame, model: QualityModel, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accept``, with all their columns."""
    return quality_scores(docs, model, docs.columns).where(F.col("found.score") >= accept).select("page.*")
