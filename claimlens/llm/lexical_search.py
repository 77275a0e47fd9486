"""Ranked search of documents by the words of benchmark items, over a length-stratified index.

A document's score depends on its length only through a whole number, its
normaliser, and documents with equal normalisers form a stratum. Within one, the
impact of a term is the same wherever it occurs equally often, so it is computed
once for each number of occurrences. The highest impacts bound what any document
of the stratum can score for an item. Strata are visited by falling bound, until
the bound is below the scores already found.

The texts are read once. What is kept of them, and dealt out again by normaliser,
are the terms that items ask for. The items are cut into blocks of bounded size,
and the driver holds one block at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import list_arrays, map_texts, stored, words

BLOCK_BYTES = 8 << 20
INDEX_POSTINGS = 4_000_000
# Strata visited in the first round; each later round visits twice as many.
FIRST_STRATA = 4

_TERMS = (
    T.StructType()
    .add("n", T.LongType())
    .add("terms", T.ArrayType(T.LongType()))
    .add("occurrences", T.ArrayType(T.LongType()))
)
_FOUND = "item long, doc_id long, score long"


class ItemBlock:
    """Some items, as the numbers of their terms and how often each stands in the item."""

    def __init__(self, ids: list, texts: list[bytes | None]):
        self.ids = ids
        self.vocabulary: dict[bytes, int] = {}
        self.items = [Counter(self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(t)) for t in texts]

    def terms(self, texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Of each text the number of its terms, and which of the items' terms it holds how often."""
        for text in texts:
            found = words(text)
            numbers = np.fromiter(map(self.vocabulary.get, found, repeat(-1)), np.int64, len(found))
            yield len(found), *np.unique(numbers[numbers >= 0], return_counts=True)


class StratifiedIndex:
    """Postings of some documents by term, stratum and number of occurrences."""

    def __init__(self, ids: np.ndarray, normalisers: np.ndarray, sizes: np.ndarray, terms: np.ndarray, occurrences: np.ndarray, weights: np.ndarray):
        self.ids = ids
        strata, stratum = np.unique(normalisers, return_inverse=True)
        self.strata = len(strata)
        documents = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((-occurrences, stratum[documents], terms))
        self.documents, terms, occurrences = documents[order], terms[order], occurrences[order]
        self.stratum = stratum[self.documents]
        new = np.ones(len(terms), bool)  # a posting that opens a group of equal term, stratum and occurrences
        new[1:] = (np.diff(terms) != 0) | (np.diff(self.stratum) != 0) | (np.diff(occurrences) != 0)
        often = occurrences[new]
        impacts = weights[terms[new]] * (1_000_000_000 * often // (1000 * often + 8 * strata[self.stratum[new]]))
        self.impacts = impacts[np.cumsum(new) - 1]
        self.begins = np.searchsorted(terms, np.arange(len(weights) + 1))

    def search(self, item: Counter, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for an item, of those that reach ``bar`` and score above 0."""
        spans = [(n, slice(self.begins[t], self.begins[t + 1])) for t, n in item.items() if self.begins[t] < self.begins[t + 1]]
        bounds = np.zeros(self.strata, np.int64)
        for n, span in spans:
            at, first = np.unique(self.stratum[span], return_index=True)  # the first posting has the highest impact
            bounds[at] += n * self.impacts[span][first]
        order = np.argsort(-bounds, kind="stable")
        scores = np.zeros(len(self.ids), np.int64)
        visited, width = 0, FIRST_STRATA
        while visited < self.strata and bounds[order[visited]] >= max(bar, 1):
            now = np.zeros(self.strata, bool)
            now[order[visited : visited + width]] = True
            for n, span in spans:
                chosen = now[self.stratum[span]]
                scores[self.documents[span][chosen]] += n * self.impacts[span][chosen]
            visited, width = visited + width, width * 2
            if len(scores) > k:
                bar = max(bar, np.partition(scores, -k)[-k])
        at = np.flatnonzero(scores >= max(bar, 1))
        at = at[np.lexsort((self.ids[at], -scores[at]))[:k]]
        return self.ids[at], scores[at]


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[ItemBlock]:
    """The items in blocks of about ``block_bytes`` of text, each fetched when it is asked for."""
    rows = items.select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    for i in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow()
        yield ItemBlock(part["item_id"].to_pylist(), part["text"].to_pylist())


def _search_index(items: list[Counter], weights: np.ndarray, k: int):
    """Searches the documents of a task in indexes of bounded size and keeps the best of them for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for table in _tables(batches):
            ids, normalisers = (table[c].to_numpy() for c in ("doc_id", "normaliser"))
            terms, occurrences = (list_arrays(table[c]) for c in ("terms", "occurrences"))
            index = StratifiedIndex(ids, normalisers, np.array([len(t) for t in terms]), np.concatenate(terms), np.concatenate(occurrences), weights)
            for i, item in enumerate(items):
                old_ids, old = best[i]
                new_ids, new = index.search(item, k, int(old[-1]) if len(old) == k else 0)
                ids, scores = np.concatenate([old_ids, new_ids]), np.concatenate([old, new])
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
        numbers = np.repeat(np.arange(len(items)), [len(b[0]) for b in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*best, strict=True) if best else ([], []))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (numbers, *columns)], ["item", "doc_id", "score"])

    return run


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += len(batch["terms"].flatten())
        if size >= INDEX_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, block: ItemBlock, id_type: T.DataType, k: int) -> DataFrame:
    kept = stored(map_texts(docs, block.terms, _TERMS, ["doc_id"]).where("found.n > 0").select("page.doc_id", "found.*"), "lexical_search")
    documents, length = kept.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = kept.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    weights = np.zeros(len(block.vocabulary), np.int64)
    for row in held_by.select("term", weight.alias("weight")).toLocalIterator():  # one row a term of the block at most
        weights[row["term"]] = row["weight"]
    normaliser = F.expr(f"25 + (75 * n * {documents}L) div {max(length, 1)}L")
    # Equal normalisers come together, and a very common one is divided by doc_id.
    dealt = kept.where("doc_id is not null and size(terms) > 0").select("doc_id", normaliser.alias("normaliser"), "terms", "occurrences")
    found = dealt.repartitionByRange("normaliser", "doc_id").mapInArrow(_search_index(block.items, weights, k), _FOUND)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = T.StructType().add("item", T.LongType()).add("item_id", id_type)
    names = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), ids)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents that fit each item best: item_id, rank, doc_id and score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. With N documents that have terms, L terms in all of them, n in
    one, and df documents with a term, the term weighs
    floor(1000 * ln((2N + 2) / (2df + 1))). A document where it occurs tf times
    gets that weight times 10^9 tf div (1000 tf + 8m), where its normaliser m is
    25 + 75nN div L. A term counts as often as it stands in the item.

    Equal scores are ordered by doc_id. Documents that share no term with an item
    are not returned for it; neither are documents without an id, which do count in
    N, L and df. Null texts have no terms. Each row of ``items`` is an item of its own.
    """
    blocks = _item_blocks(items, block_bytes)
    return reduce(DataFrame.union, (stored(_search_block(docs, b, items.schema["item_id"].dataType, k), "lexical_search") for b in blocks))
