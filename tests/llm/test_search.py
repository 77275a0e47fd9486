"""Searches of vectors and texts against scoring everything."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import lexical_search
from claimlens.llm.lexical_search import ranked_documents
from claimlens.llm.vector_search import ImpactIndex, nearest_vectors

VECTORS = "vec_id long, embedding array<float>, score double"


def _nearest(rows, asked, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    out = []
    for q in filter(asked, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("cell_rows", [7, 2048])
def test_nearest_vectors(spark, cell_rows):
    rng = np.random.default_rng(3)
    clean = [(i, [float(np.float32(x)) for x in rng.normal(size=8) / 3]) for i in range(120)]
    clean += [(200 + i, clean[10][1]) for i in range(12)] + [(300, [0.0] * 8), (301, [1e4] * 8)]
    odd = [(400, None), (405, [0.1, None] + [0.0] * 6), (410, [float("nan")] * 8), (415, [float("inf")] * 8), (None, [0.5] * 8)]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in clean + odd], VECTORS).repartition(3)
    found = nearest_vectors(table, F.col("vec_id") % 5 == 0, cell_rows=cell_rows).collect()
    assert sorted(map(tuple, found)) == _nearest(clean, lambda i: i % 5 == 0, 5)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [0.5, 0.5], 0.0), (1, [0.5], 0.0), (2, [], 0.0)], VECTORS)
    found = nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 128 * 128), (0, 2, 2, 0)]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(table, F.lit(False)).count() == 0


def test_reading_stops_before_the_last_segment():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * rng.normal(size=(2_000, 64)) / 8).astype(np.int64)
    vectors[1_000:1_020] = vectors[:20] + rng.integers(-3, 4, (20, 64))
    index = ImpactIndex(np.arange(2_000), vectors)
    marked = index.candidates(np.arange(20), vectors[:20], 1)
    assert 20 <= marked.sum() < 0.05 * marked.size
    assert all(marked[i, 1_000 + i] for i in range(20))


def _ranked(docs, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, length = len(counts), sum(n for _, _, n in counts)
    df = Counter(w for _, c, _ in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c, n in counts:
            m = 25 + 75 * n * n_docs // length
            weights = ((math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))), c[w]) for w in terms(text) if w in c)
            scores.append((-sum(w * (10**9 * tf // (1000 * tf + 8 * m)) for w, tf in weights), doc))
        best = sorted((s, d) for s, d in scores if s < 0 and d is not None)[:k]
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(out, key=repr)


@pytest.fixture()
def corpus(spark):
    rng = random.Random(5)
    common, rare = [f"w{i}" for i in range(30)], [f"Rare{i}" for i in range(200)]
    docs = [(i, " ".join(rng.choices(common, k=rng.choice([5, 5, 20, 60]))) + " " + " ".join(rng.choices(rare, k=3))) for i in range(150)]
    docs += [(500 + i, "W1 w1, w2!") for i in range(30)] + [(600, None), (601, ""), (602, "漢字 é w3"), (603, "w1 " * 5_000), (None, "w1 w2")]
    items = [(i, " ".join(rng.choices(common, k=6) + rng.choices(rare, k=2))) for i in range(20)]
    items += [(30, "w1 w2 w2"), (30, "漢字"), (None, "w3"), (31, None), (32, ""), (33, "absent")]
    return docs, items


@pytest.mark.parametrize(("block_bytes", "postings"), [(1 << 20, 1 << 20), (300, 20)])
def test_ranked_documents(spark, corpus, monkeypatch, block_bytes, postings):
    monkeypatch.setattr(lexical_search, "INDEX_POSTINGS", postings)
    docs, items = corpus
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms", "'x' as item").repartition(3)
    found = ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"), 10, block_bytes).collect()
    assert sorted(map(tuple, found), key=repr) == _ranked(docs, items, 10)


def test_search_of_odd_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "quick fox word")], "item_id long, text string")
    docs = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, ranked_documents(odd_docs, items).collect()), key=repr) == _ranked(docs, [(1, "quick fox word")], 10)
    assert ranked_documents(odd_docs.limit(0), items).count() == 0
    assert ranked_documents(odd_docs, items.limit(0)).count() == 0
