"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams, of one to three
bytes, that occur in both (a blended-spectrum presence kernel). A few hundred
training texts serve as Nyström landmarks: a text is described by its kernel
values against them, and one kernel ridge regression per language separates it
from the rest. As the kernel is a scaled product of presence vectors, landmarks
and regression weights multiply into one matrix, and a batch of texts is scored
by matrix products.

Long texts hold almost every n-gram, whatever their language. They are
therefore cut into pieces of equal size, all of which are scored and averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import map_texts

TRAINING_ROWS = 4_000
LANDMARKS = 256
PIECE_BYTES = 1_000
UNKNOWN = "und"
# Pieces scored together hold so many n-gram flags at most; landmarks in many scripts have many n-grams.
BATCH_FLAGS = 16 << 20

# A-Z become a-z; control characters, blanks, digits and ASCII punctuation become one blank.
_LETTER_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_LETTER = regex.compile(r"\p{L}")


def grams(text: bytes) -> np.ndarray:
    """Codes of all n-grams of one to three bytes of a text, repeats included; each length has its own range."""
    a = np.frombuffer(text.translate(_LETTER_BYTES), np.uint8).astype(np.uint32)
    two = a[:-1] << 8 | a[1:]
    return np.concatenate([a, two + (1 << 8), (two[:-1] << 8 | a[2:]) + (1 << 8) + (1 << 16)])


def has_letter(text: bytes | None) -> bool:
    return bool(text) and _LETTER.search(text.decode("utf-8", "replace")) is not None


@dataclass
class KernelClassifier:
    """Languages, the n-grams of the landmarks, and their summed regression weights per language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def presence(self, pieces: list[bytes]) -> np.ndarray:
        """A row per piece over ``codes``, 1 where the piece has the n-gram, scaled to unit length."""
        if not hasattr(self, "_lookup"):
            self._lookup = np.full((1 << 8) + (1 << 16) + (1 << 24), len(self.codes), np.uint32)
            self._lookup[self.codes] = np.arange(len(self.codes))
        out = np.zeros((len(pieces), len(self.codes) + 1), np.float32)
        for row, piece in zip(out, pieces, strict=True):
            row[self._lookup[grams(piece)]] = 1
        out[:, -1] = 0  # where all unknown n-grams went
        out /= np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))
        return out[:, :-1]

    def batches(self, pieces: list[bytes]) -> list[list[bytes]]:
        size = max(1, min(256, BATCH_FLAGS // (len(self.codes) + 1)))
        return [pieces[i : i + size] for i in range(0, len(pieces), size)]

    def predict(self, texts: list[bytes | None]) -> list[tuple[str, float]]:
        """Language and a score from 0 to 1 for each text; ``und`` and 0 without any letter or training."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        out = []
        for text in texts:
            if not has_letter(text):
                out.append((UNKNOWN, 0.0))
                continue
            values = np.zeros(len(self.languages))
            pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
            for batch in self.batches(pieces):
                values += (self.presence(batch) @ self.weights).sum(axis=0)
            odds = np.exp(4 * (values - values.max()) / len(pieces))
            out.append((self.languages[int(values.argmax())], float(1 / odds.sum())))
        return out


def fit(texts: list[bytes], languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-2, seed: int = 7) -> KernelClassifier:
    """Choose landmarks evenly over the languages and solve one ridge regression per language."""
    names = sorted(set(languages))
    if not names:
        return KernelClassifier([], np.zeros(1, np.uint32), np.zeros((1, 0), np.float32))
    label = np.array([names.index(x) for x in languages])
    order = np.random.default_rng(seed).permutation(len(texts))
    turn = np.zeros(len(texts), np.int64)  # the how-manyth of its language a text is
    for k in range(len(names)):
        turn[order[label[order] == k]] = np.arange((label == k).sum())
    chosen = np.lexsort((label, turn))[:landmarks]
    codes = np.unique(np.concatenate([grams(texts[i]) for i in chosen]))
    kernel_of = KernelClassifier(names, codes, np.zeros((len(codes), 0), np.float32))
    marks = kernel_of.presence([texts[i] for i in chosen])
    kernel = np.concatenate([kernel_of.presence(batch) @ marks.T for batch in kernel_of.batches(texts)]).astype(np.float64)
    against_rest = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = 1 / np.bincount(label)[label][:, None]  # every language weighs the same
    left = kernel.T @ (kernel * balance) + ridge * (marks @ marks.T).astype(np.float64) + 1e-6 * np.eye(len(chosen))
    solved = np.linalg.solve(left, kernel.T @ (against_rest * balance))
    return KernelClassifier(names, codes, (marks.T @ solved).astype(np.float32))


def train(docs: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> KernelClassifier:
    """Fit on about ``rows`` documents at most, with a known ``lang`` and a ``doc_id`` that meets ``usable``.

    Every language gets an equal share of them, chosen by a hash of the id; one
    with fewer documents gives all it has, however large the table is.
    Of each one a single piece is used, at a place that follows from a hash of
    the text, so the size of the sample is bounded whatever the length of texts.
    """
    known = docs.where(usable & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", F.col("lang").alias("target"))
    sizes = known.groupBy("target").agg(F.count("*").alias("size"))
    share = rows / max(sizes.count(), 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(sizes), "target").where(place * F.col("size") < share)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PIECE_BYTES, F.lit(1))).cast("int") + 1
    pieces = sample.where(F.length("text") > 0).select(F.substring("text", start, F.lit(PIECE_BYTES)).alias("piece"), "target").toArrow()
    return fit([t.encode() for t in pieces["piece"].to_pylist()], pieces["target"].to_pylist())


def languages(docs: DataFrame, model: KernelClassifier, keep: list[str]) -> DataFrame:
    """The ``keep`` columns as struct ``page``, and ``found.lang_pred`` and ``found.score`` of the whole text."""
    found = T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType())

    return map_texts(docs, model.predict, found, keep)
