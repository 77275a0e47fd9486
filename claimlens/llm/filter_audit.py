"""How text filters interact: what each one removes in every order they could run in.

The filters applied so far are a state in the lattice of subsets, and one order
is a path through it, from no filter to all of them. An edge of the lattice
removes the same documents whatever path it lies on, so 80 edges describe all
120 orders of five filters. Counting the paths that reach an edge and those that
leave it gives the weight of its removals in the Shapley value of its filter;
the steps of a single order are read from the same edges.

The corpus is read once. From then on only counts per part and set of failed
filters matter, 32 rows a part at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import map_texts, stored

FILTERS = "ABCDE"
STATES = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(0x41, 0x5B))
CONTINUATIONS = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no character
COUNTS = ("docs", "good", "toxic")

_CHECKED = T.StructType().add("text_key", T.BinaryType()).add("failed", T.IntegerType())


def _failed(texts: list[bytes | None]) -> Iterator[tuple[bytes, int]]:
    """A digest of each text, and the bits of the filters A to D that it fails."""
    for text in texts:
        text = text or b""
        words = text.split()
        characters = len(text.translate(None, CONTINUATIONS))
        fails = [
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * characters,
            len(text.translate(None, b"#$%&*|")) < len(text),
        ]
        yield hashlib.sha256(text).digest(), sum(1 << i for i, failed in enumerate(fails) if failed)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and set of ``failed`` filters: all, good and toxic ones."""
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    part = F.coalesce(F.col("page.source").cast("string"), F.lit("")).alias("part")
    checked = map_texts(docs, _failed, _CHECKED, ["doc_id", "source"]).select("page.doc_id", part, "found.*")
    marks = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    rows = stored(checked.join(known, "doc_id", "left").select(*checked.columns, *marks), "filter_audit")
    # Every document counts as a copy at first; then the first of each text moves back. So a text's copies never meet.
    firsts = rows.groupBy("text_key").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")
    totals = [
        _totals(rows, F.col("failed") + COPY, 1),
        _totals(firsts, F.col("failed") + COPY, -1),
        _totals(firsts, F.col("failed"), 1),
    ]
    every = totals[0].union(totals[1]).union(totals[2])
    return every.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in COUNTS))


def _totals(rows: DataFrame, failed: Column, sign: int) -> DataFrame:
    sums = {"docs": F.count("*"), "good": F.sum("good"), "toxic": F.sum("toxic")}
    return rows.groupBy("part", failed.alias("failed")).agg(*((sign * sums[c]).alias(c) for c in COUNTS))


def path_counts() -> tuple[list[int], list[int]]:
    """For each state, the partial orders that reach it from no filter, and those that lead from it to all filters."""
    reaching, leaving = [1] + [0] * (STATES - 1), [0] * (STATES - 1) + [1]
    bits = [1 << i for i in range(len(FILTERS))]
    for state in range(1, STATES):
        reaching[state] = sum(reaching[state ^ b] for b in bits if state & b)
    for state in reversed(range(STATES - 1)):
        leaving[state] = sum(leaving[state | b] for b in bits if not state & b)
    return reaching, leaving


def _survivors(count: str) -> Column:
    """For each state, the documents that pass all its filters."""
    passing = lambda state: F.filter("cells", lambda c: c["failed"].bitwiseAND(state) == 0)
    add = lambda state: F.aggregate(passing(state), F.lit(0).cast("long"), lambda total, c: total + c[count])
    return F.transform(F.sequence(F.lit(0), F.lit(STATES - 1)), add)


def _removed(count: str, state: Column, bit: Column) -> Column:
    """What the edge from ``state`` that adds the filter ``bit`` removes."""
    return F.get(count, state) - F.get(count, state.bitwiseOR(bit))


def audit_orders(counts: DataFrame) -> DataFrame:
    """Every step of every order of the filters, per part, from :func:`failure_counts`."""
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))
    parts = parts.select("part", *(_survivors(c).alias(c) for c in COUNTS))
    reaching, leaving = path_counts()
    shapley = []
    for i in range(len(FILTERS)):
        edges = [(s, s | 1 << i) for s in range(STATES) if not s & 1 << i]
        shapley.append(sum((reaching[a] * leaving[b] * _removed("docs", F.lit(a), F.lit(1 << i)) for a, b in edges), F.lit(0)))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = (
        parts.select("*", F.array(*shapley).alias("values"))
        .select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    )
    places = [F.locate(name, F.col("filter_order")) for name in FILTERS]
    before = sum((F.when(at < F.col("step"), 1 << i).otherwise(0) for i, at in enumerate(places)), F.lit(0))
    number = F.position(F.substring("filter_order", F.col("step"), F.lit(1)), F.lit(FILTERS)) - 1
    steps = steps.select("*", before.alias("before"), number.alias("number")).withColumn("bit", F.expr("shiftleft(1, number)"))
    state, bit = F.col("before"), F.col("bit")
    removed = _removed("docs", state, bit)
    return steps.select(
        "part",
        "filter_order",
        "step",
        F.get("docs", state.bitwiseOR(bit)).alias("kept"),
        removed.alias("removed"),
        (_removed("docs", F.lit(0), bit) - removed).alias("redundant"),
        _removed("docs", F.lit(STATES - 1) - bit, bit).alias("unique_fails"),
        _removed("good", state, bit).alias("good_lost"),
        _removed("toxic", state, bit).alias("toxic_lost"),
        F.get("values", F.col("number")).alias("shapley"),
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per source of the documents.

    The filters: A drops texts of fewer than 50 words; B those with fewer than 65
    different words in 100; C those with more than 5 capitals A-Z in 100
    characters; D those with one of ``#$%&*|``; E every text that a document with
    a smaller id has as well.

    Returns for each part (source), order and step: documents ``kept`` after
    the step and ``removed`` by it, ``redundant`` (failing its filter but removed
    earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (labelled documents removed by it), and ``shapley``, the
    removals of its filter added up over all orders.

    A null text counts as empty, and a null source as an empty one. Of rows that
    repeat an id and its text, one counts as the first, and null ids come before
    all others. Documents without a label are neither good nor toxic. No
    documents give no rows.
    """
    return audit_orders(failure_counts(docs, labels))
