"""Language-model scores from a hidden Markov model.

Latent states emit symbols: each frequent word is one, and the other words
share a symbol with those of the same ending. Baum-Welch learns the states.
In every round all tasks count expected transitions and emissions over their
part of the corpus, Spark adds the counts up, and the driver turns them into
the next parameters, which have a fixed size. A scaled forward recursion then
gives the exact likelihood of each whole text, and every word within a shared
symbol its own probability from the word counts of the whole corpus.

The vocabulary grows with the corpus. Tasks hold its most frequent words only;
the counts of all others are joined to the documents they occur in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import map_texts, small_batches, stored

STATES = 8
ROUNDS = 4
SYMBOL_WORDS = 1 << 14  # frequent words with a symbol of their own
ENDINGS = 1 << 10  # shared symbols
COMMON_WORDS = 1 << 19  # words whose counts every task holds
SEGMENT = 64  # tokens that Baum-Welch counts in one go
CONTEXT = 8  # tokens that it reads before and after these, so that counts hardly depend on the cuts
SMOOTHING = 0.1
END = b" "  # no word holds a blank


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space in lower case (A-Z only), then the end of the text."""
    return [*(text or b"").lower().split(), END]


def ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


@dataclass
class Vocabulary:
    """The most frequent words in order, and the totals of the whole corpus."""

    places: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    ending_total: np.ndarray
    ending_distinct: np.ndarray

    def __post_init__(self):
        own = min(len(self.places), SYMBOL_WORDS)
        self.own = own
        self.symbols = np.array([i if i < own else own + ending(w) for i, w in enumerate(self.places)], np.uint16)
        self.frequencies = np.concatenate([self.counts[:own], self.ending_total]).astype(np.float64)
        self.logs = np.log10(np.append(self.counts, 1) + SMOOTHING)
        self.ending_logs = np.log10(self.ending_total + SMOOTHING * (self.ending_distinct + 1))

    def read(self, text: bytes | None) -> tuple[int, int, float, float, bytes, list[dict]]:
        """One text as ``_READ`` describes it."""
        found = tokens(text)
        at = np.fromiter(map(self.places.get, found, repeat(-1)), np.int64, len(found))
        rare = [found[i] for i in np.flatnonzero(at < 0)]
        symbols = np.append(self.symbols, 0)[at] if rare else self.symbols[at]
        if rare:
            symbols[at < 0] = [self.own + ending(w) for w in rare]
        logs = np.where(at < 0, 0.0, self.logs[at])
        shared = symbols >= self.own
        return (
            len(found),
            len(found) - len(rare),
            float(logs.sum() - len(found) * np.log10(self.total + SMOOTHING * (self.distinct + 1))),
            float(logs[shared].sum() - self.ending_logs[symbols[shared] - self.own].sum()),
            symbols.astype("<u2").tobytes(),
            [{"word": w, "times": n} for w, n in Counter(rare).items()],
        )


# Tokens, how many of them tasks know, their part of the base score and of the probabilities within shared symbols,
# the symbols as 16-bit numbers, and the words whose counts must be looked up.
_READ = (
    T.StructType()
    .add("n_tokens", T.LongType())
    .add("n_known", T.LongType())
    .add("base", T.DoubleType())
    .add("inside", T.DoubleType())
    .add("symbols", T.BinaryType())
    .add("rare", T.ArrayType(T.StructType().add("word", T.BinaryType()).add("times", T.LongType())))
)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Stored table of ``word`` and ``times`` over all rows of ``docs``; tasks add up before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in small_batches(batches, "text", 8 << 20):
            for text in batch.column("text").to_pylist():
                counts.update(tokens(text))
            if len(counts) > 500_000:
                yield _word_counts(counts)
                counts.clear()
        yield _word_counts(counts)

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return stored(texts.mapInArrow(run, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times")), "token_counts")


def _word_counts(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "times"])


def build_vocabulary(counts: DataFrame, common_words: int = COMMON_WORDS) -> tuple[Vocabulary, int]:
    """The vocabulary of stored token counts, and the count from which words are in it.

    That count follows from a histogram on a logarithmic scale, so at most
    ``common_words`` words reach the driver whatever the size of the corpus.
    """

    def by_ending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endings = [ending(w) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(endings, pa.int64()), batch.column("times")], ["ending", "times"])

    size = F.floor(F.log2("times") * 32)
    histogram = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.min("times").alias("least")).orderBy(F.desc("size")).collect()
    least, kept = 1 << 62, 0
    for row in histogram:
        kept += row["words"]
        if kept > common_words:
            break
        least = row["least"]
    common = counts.where(F.col("times") >= least).toArrow().to_pylist()
    common.sort(key=lambda r: (-r["times"], r["word"]))
    own = [r["word"] for r in common[:SYMBOL_WORDS]]
    others = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in own], "word binary")), "word", "left_anti") if own else counts
    endings = others.mapInArrow(by_ending, "ending long, times long").groupBy("ending").agg(F.sum("times").alias("total"), F.count("*").alias("distinct"))
    totals, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in endings.collect():
        totals[row["ending"]], distinct[row["ending"]] = row["total"], row["distinct"]
    whole = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    places = {r["word"]: i for i, r in enumerate(common)}
    return Vocabulary(places, np.array([r["times"] for r in common], np.int64), whole[0], whole[1], totals, distinct), least


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbol by state

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact likelihood of each whole symbol sequence, all read in step, longest first."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order]).astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        total, state = np.zeros(len(texts)), np.broadcast_to(self.start, (len(texts), len(self.start)))
        for t in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -t, side="left"))
            state = (state[:active] if t == 0 else state[:active] @ self.moves) * self.emits[flat[begins[:active] + t]]
            scale = state.sum(axis=1)
            state = state / scale[:, None]
            total[:active] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


def first_model(frequencies: np.ndarray, states: int, seed: int = 7) -> HiddenMarkovModel:
    """States that stay as they are most of the time and prefer words at random."""
    emits = (frequencies + SMOOTHING)[:, None] * np.exp(np.random.default_rng(seed).normal(0, 1, (len(frequencies), states)))
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return HiddenMarkovModel(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))


def _segments(texts: list[np.ndarray], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into columns of SEGMENT tokens with CONTEXT more on both sides, and which columns begin a text."""
    counts = np.array([-(-len(t) // SEGMENT) for t in texts])
    sizes = counts * SEGMENT + 2 * CONTEXT
    padded = np.full(int(sizes.sum()), padding)
    begins = np.cumsum(sizes) - sizes
    for at, text in zip(begins + CONTEXT, texts, strict=True):
        padded[at : at + len(text)] = text
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return padded[np.repeat(begins, counts) + place * SEGMENT + np.arange(SEGMENT + 2 * CONTEXT)[:, None]], place == 0


def expected_counts(model: HiddenMarkovModel, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over all texts.

    Texts are read in segments side by side. Every token and every move counts
    once, moves from one segment to the next among them, and only the first
    token of a text is a start.
    """
    width, states = model.emits.shape
    seen, first = _segments(texts, width)  # a symbol past the last one marks padding
    real = (seen < width).astype(np.float32)[:, :, None]
    emitted = np.concatenate([model.emits, np.ones((1, states))]).astype(np.float32)[seen]
    start, moves = model.start.astype(np.float32), model.moves.astype(np.float32)
    ahead, scale = np.empty_like(emitted), np.empty((*seen.shape, 1), np.float32)
    before = np.linalg.matrix_power(model.moves, SEGMENT)[0].astype(np.float32)  # the usual mix of states within a text
    for t in range(len(seen)):
        now = np.broadcast_to(before, emitted[0].shape) if t == 0 else ahead[t - 1] @ moves
        if t == CONTEXT:
            now[first] = start
        now = now * emitted[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        ahead[t] = now / scale[t]
    back, moved = np.ones_like(ahead[0]), np.zeros((states, states))
    share = np.empty((SEGMENT, *ahead[0].shape), np.float32)
    for t in range(len(seen) - 1, CONTEXT - 1, -1):
        later = emitted[t] * back / scale[t]
        if t < CONTEXT + SEGMENT:
            share[t - CONTEXT] = ahead[t] * back * real[t]
            moved += (ahead[t - 1] * (real[t] * real[t - 1])).T @ later
        back = later @ moves.T
    symbols = seen[CONTEXT : CONTEXT + SEGMENT].ravel()
    emissions = np.stack([np.bincount(symbols, share[:, :, s].ravel(), width + 1)[:-1] for s in range(states)], axis=1)
    return share[0, first].sum(axis=0).astype(np.float64), moved * model.moves, emissions


def next_model(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray, frequencies: np.ndarray) -> HiddenMarkovModel:
    """Parameters from expected counts; each state's emissions lean a little on the frequencies of the corpus."""
    emits = emissions + 10 * ((frequencies + SMOOTHING) / (frequencies + SMOOTHING).sum())[:, None]
    return HiddenMarkovModel((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def baum_welch(texts: DataFrame, frequencies: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Learn from the ``symbols`` of all rows. Only sums of expected counts, of a fixed size, leave the tasks."""
    width, names = len(frequencies), [f"state{i}" for i in range(states)]
    model = first_model(frequencies, states)
    for _ in range(rounds):
        run = _counter(model, names)
        sums = texts.select("symbols").mapInArrow(run, ", ".join(["row int", *(f"{n} double" for n in names)]))
        table = sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        counts = np.zeros((width + states + 1, states))
        counts[table["row"].to_numpy()] = np.stack([table[n].to_numpy() for n in names], axis=1) if len(table) else 0
        model = next_model(counts[-1], counts[width:-1], counts[:width], frequencies)
    return model


def _counter(model: HiddenMarkovModel, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in small_batches(batches, "symbols", 1 << 19):
            starts, moves, emissions = expected_counts(model, _symbols(batch))
            counts = np.concatenate([emissions, moves, starts[None]])
            sums = counts if sums is None else sums + counts
        if sums is not None:
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *[pa.array(c) for c in sums[used].T]], ["row", *names])

    return run


def _symbols(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(s, "<u2") for s in batch.column("symbols").to_pylist()]


def corpus_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not ``held_out`` (a condition on ``doc_id``) and score all.

    One row per document: doc_id, held_out, n_tokens, n_known (tokens whose word
    was learned), train_tokens, base_score (word frequencies alone) and score,
    the log10 probability of the text. Null texts are empty; an empty text is
    one token, its end. Without training documents all words are unknown.
    """
    counts = count_tokens(docs.where(~held_out))
    vocabulary, least = build_vocabulary(counts)
    read = stored(
        map_texts(docs, lambda texts: [vocabulary.read(t) for t in texts], _READ, ["doc_id"])
        .select("page.doc_id", "found.*")
        .select(F.monotonically_increasing_id().alias("row"), held_out.alias("held_out"), "*"),
        "read_texts",
    )
    model = baum_welch(read.where(~F.col("held_out")), vocabulary.frequencies)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "symbols", 4 << 20):
            values = pa.array(model.log10_likelihoods(_symbols(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*batch.schema.names[:-1], "path"])

    kept = f"row long, held_out boolean, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base double, inside double"
    scored = read.select(*[c.split()[0] for c in kept.split(", ")], "symbols").mapInArrow(score, f"{kept}, path double")
    times = F.coalesce("times", F.lit(0))
    rare = (
        read.select("row", F.explode("rare").alias("r"))
        .select("row", "r.word", F.col("r.times").alias("in_text"))
        .join(counts.where(F.col("times") < least), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("in_text") * F.log10(times + SMOOTHING)).alias("rare_logs"),
            F.sum(F.when(times > 0, F.col("in_text")).otherwise(0)).alias("rare_known"),
        )
    )
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"),
        (F.col("path") + F.col("inside") + logs).alias("score"),
    )
