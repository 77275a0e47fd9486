"""Benchmark decontamination with suffix arrays over the training texts.

Each task turns its documents into shards: the words of many documents in a
row, with a suffix array. Every suffix of every benchmark item is looked up by
binary search, one word deeper at a time, which gives its longest verbatim
match and all its places. A document with a whole window of benchmark words is
contaminated and can be removed.

Only runs of benchmark words can match, so a shard keeps those and skips the
rest before sorting. The benchmark is cut into blocks of bounded size that
visit the documents one after the other. The driver holds one block at a time:
what a block finds is stored before the next one is fetched.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import map_texts, stored, words

WINDOW = 10
SHARD_WORDS = 2_000_000
BLOCK_BYTES = 8 << 20

OVERLAP = (
    T.StructType()
    .add("n_words", T.LongType())
    .add("passages", T.ArrayType(T.ArrayType(T.LongType())))
    .add("longest_match", T.LongType())
    .add("items", T.ArrayType(T.StringType()))
)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` ordered by the suffixes that start there, compared on at least ``depth`` words."""
    _, rank = np.unique(text, return_inverse=True)
    order, width = np.argsort(rank, kind="stable"), 1
    while width < depth and len(text) and rank.max() < len(text) - 1:
        later = np.zeros(len(text), np.int64)
        later[:-width] = rank[width:] + 1
        keys = rank * np.int64(len(text) + 1) + later
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        width *= 2
    return order


class BenchmarkBlock:
    """Benchmark items as one row of word numbers, ready to be searched for in shards of training text."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[int, set[str]] = {}  # by the suffix that begins the window
        text: list[int] = [0]
        sizes: dict[int, int] = {}
        first: dict[tuple[int, ...], int] = {}  # equal windows are looked up once
        for item, content in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(content)]
            size = min(window, len(numbers))
            for i in range(len(numbers) - size + 1 if size else 0):
                at = first.setdefault(tuple(numbers[i : i + size]), len(text) + i)
                sizes[at] = size
                self.items.setdefault(at, set()).update([item] if item is not None else [])
            text += [*numbers, 0]
        self.text = np.array(text, np.int64)
        self.sizes = np.zeros(len(text), np.int64)  # words of the window that begins at a place, 0 for none
        self.sizes[list(sizes)] = list(sizes.values())
        self.shortest = min(sizes.values(), default=0)
        ends = np.flatnonzero(self.text == 0)
        self.longest = int(np.diff(ends).max(initial=1)) - 1

    def numbers(self, content: bytes | None) -> np.ndarray:
        found = words(content)
        return np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found))

    def search(self, documents: list[np.ndarray]) -> list[tuple[list[list[int]], int, set[str]]]:
        """For each document of a shard: matched passages as [first word, end], the longest match, and the items."""
        out: list[tuple[list[list[int]], int, set[str]]] = [([], 0, set()) for _ in documents]
        if not self.shortest:
            return out
        shard = np.concatenate([x for d in documents for x in (d, [0])]).astype(np.int64)
        gaps = np.flatnonzero(shard == 0)
        lengths = np.diff(gaps, prepend=-1)  # of each run of benchmark words, with the gap that ends it
        runs = np.flatnonzero(lengths > self.shortest)
        if not len(runs):
            return out
        lengths = lengths[runs]
        begins = gaps[runs] - lengths + 1
        places = np.repeat(begins - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        text = shard[places]
        order = suffix_array(text, self.longest)
        text = np.concatenate([text, np.zeros(self.longest + 1, np.int64)])

        suffixes = np.flatnonzero(self.text)
        low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(order))
        match = np.zeros(len(order) + 1, np.int64)  # longest match of each suffix of the shard, by rank
        hit = np.zeros(len(text) + 1, np.int64)  # +1 where a matched window begins, -1 where it ends
        pairs = []
        for depth in range(self.longest):
            wanted = self.text[suffixes + depth]
            low, high = _bounds(text, order, depth, low, high, wanted)
            going = (wanted > 0) & (low < high)
            suffixes, low, high = suffixes[going], low[going], high[going]
            if not len(suffixes):
                break
            if depth + 1 >= self.shortest:
                covered = np.cumsum(np.bincount(low, minlength=len(match)) - np.bincount(high, minlength=len(match)))
                match[covered > 0] = depth + 1
            for k in np.flatnonzero(self.sizes[suffixes] == depth + 1):
                at = order[low[k] : high[k]]
                hit[at] += 1  # a place begins one window of each size at most
                hit[at + depth + 1] -= 1
                pairs.append((int(suffixes[k]), at))
        ends = np.cumsum([len(d) + 1 for d in documents])
        inside = np.concatenate([[0], np.cumsum(hit)[: len(order)] > 0, [0]]).astype(np.int8)
        edges = np.diff(inside)
        for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
            first, size = int(places[a]), int(b - a)
            d = int(np.searchsorted(ends, first, side="right"))
            start = first - int(ends[d] - len(documents[d]) - 1)
            out[d][0].append([start, start + size])
        longest = np.zeros(len(documents), np.int64)
        np.maximum.at(longest, np.searchsorted(ends, places[order], side="right"), match[:-1])
        for suffix, at in pairs:
            for d in np.unique(np.searchsorted(ends, places[at], side="right")).tolist():
                out[d][2].update(self.items[suffix])
        return [(spans, int(n) if spans else 0, items) for (spans, _, items), n in zip(out, longest, strict=True)]


def _bounds(
    text: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Narrow each range of the suffix array to the suffixes whose word at ``depth`` is the wanted one."""
    found = []
    for after in (0, 1):
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            middle = (a + b) // 2
            smaller = text[order[np.minimum(middle, len(order) - 1)] + depth] < wanted + after
            a = np.where(open_ & smaller, middle + 1, a)
            b = np.where(open_ & ~smaller, middle, b)
        found.append(a)
    return found[0], found[1]


def _block_count(benchmark: DataFrame, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` of text the benchmark fills."""
    return (benchmark.agg(F.sum(F.length(F.col("text").cast("binary")))).first()[0] or 0) // block_bytes + 1


def _block(benchmark: DataFrame, i: int, blocks: int, window: int) -> BenchmarkBlock:
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).toArrow()
    return BenchmarkBlock(zip(part["item"].to_pylist(), part["text"].to_pylist(), strict=True), window)


def _block_findings(texts: DataFrame, block: BenchmarkBlock) -> DataFrame:
    """Stored table of what one block finds: ``row`` and the overlap of each document with a match."""
    found = map_texts(texts, _searcher(block), OVERLAP, ["row"]).where(F.size("found.passages") > 0)
    return stored(found.select("page.row", "found.passages", "found.longest_match", "found.items"), "benchmark_findings")


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Where documents repeat benchmark items word for word.

    Returns one row per document: struct ``page`` with the ``keep`` columns,
    ``n_words``, ``passages`` (arrays of first word and end of each matched
    stretch, in order and apart from each other), ``longest_match`` in words, and
    ``items``, the sorted distinct ids of items with a matched window.

    A window is ``window`` consecutive words of an item, or the whole item if it
    is shorter; items without words have none. Null texts have no words. The
    words of an item without an id count as matched, but name no item.
    """
    blocks = _block_count(benchmark, block_bytes)
    if blocks == 1:
        return map_texts(docs, _searcher(_block(benchmark, 0, 1, window)), OVERLAP, keep).select("page", "found.*")
    # Stored, so that every block sees the same row numbers.
    columns = list(dict.fromkeys([*keep, "text"]))
    counted = map_texts(docs, lambda texts: [(len(words(t)),) for t in texts], T.StructType().add("n_words", T.LongType()), columns)
    rows = stored(counted.select(F.monotonically_increasing_id().alias("row"), "page", "found.n_words"), "benchmark_documents")
    texts = rows.select("row", "page.text")
    findings = reduce(DataFrame.union, [_block_findings(texts, _block(benchmark, i, blocks, window)) for i in range(blocks)])
    merged = findings.groupBy("row").agg(
        _joined(F.flatten(F.collect_list("passages"))).alias("passages"),
        F.max("longest_match").alias("longest_match"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    nothing = F.array().cast(OVERLAP["passages"].dataType), F.array().cast(OVERLAP["items"].dataType)
    return rows.join(merged, "row", "left").select(
        F.struct(*[F.col("page")[c].alias(c) for c in keep]).alias("page"),
        "n_words",
        F.coalesce("passages", nothing[0]).alias("passages"),
        F.coalesce("longest_match", F.lit(0)).alias("longest_match"),
        F.coalesce("items", nothing[1]).alias("items"),
    )


def _joined(passages: Column) -> Column:
    """The passages in order, those that overlap or touch put together."""

    def add(done: Column, p: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.array(last[0], F.greatest(last[1], p[1]))))
        return F.when((F.size(done) > 0) & (last[1] >= p[0]), longer).otherwise(F.concat(done, F.array(p)))

    return F.aggregate(F.array_sort(passages), F.array().cast(OVERLAP["passages"].dataType), add)


def _searcher(block: BenchmarkBlock):
    def work(texts: list[bytes | None]) -> list[tuple]:
        out, shard, size = [], [], 0
        for i, text in enumerate(texts):
            shard.append(block.numbers(text))
            size += len(shard[-1])
            if size >= SHARD_WORDS or i == len(texts) - 1:
                out += [(len(d), *found[:2], sorted(found[2])) for d, found in zip(shard, block.search(shard), strict=True)]
                shard, size = [], 0
        return out

    return work


def words_hit(passages: Column) -> Column:
    """How many different words lie in the passages, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        F.array_sort(passages),
        start,
        lambda a, p: F.struct(
            (a["hit"] + F.greatest(F.lit(0), p[1] - F.greatest(p[0], a["upto"]))).alias("hit"), F.greatest(a["upto"], p[1]).alias("upto")
        ),
        lambda a: a["hit"],
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no whole benchmark window."""
    return benchmark_overlap(docs, benchmark, docs.columns, window).where(F.size("passages") == 0).select("page.*")
