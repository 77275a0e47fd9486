"""Counts of the filter orders against running every order over the documents."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from claimlens.llm.filter_audit import filter_interactions

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in earlier,
    }
    return {name for name, failed in fails.items() if failed}


def _run_all_orders(docs, labels):
    """(part, order, step) -> the figures, by filtering lists of documents."""
    seen, rows = set(), []
    for doc, text, part in sorted(docs, key=lambda d: d[0]):
        rows.append((part or "", _failed(text or "", seen), labels.get(doc, (0, 0))))
        seen.add(text or "")
    out = {}
    for part in {r[0] for r in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            every = left
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[name] += len(gone)
                failing = sum(name in r[1] for r in every)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(r[1] == {name} for r in every),
                    sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone),
                ]
        for key, figures in out.items():
            if key[0] == part:
                figures.append(shapley[key[1][key[2] - 1]])
    return out


@pytest.fixture(scope="module")
def long_prose():
    return " ".join(f"word{i}" for i in range(60))


def test_every_order_of_the_filters(spark, long_prose):
    texts = [
        long_prose, long_prose, long_prose + " $5", long_prose.upper(), "same " * 70, "SHORT & LOUD", None, "", " \n", "漢字 😀 é",
        long_prose + " ", long_prose, "A" + "b" * 19, "AB" + "b" * 18, " ".join(f"w{i % 39}" for i in range(60)), "x|" * 5_000,
    ]
    docs = [(i * 3 % 17, t, (None, "", "a", "b")[i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, (i + 1) % 3 - 1 or None) for i in range(0, 17, 2)}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as failed", "2 as docs", "'x' as part").repartition(3)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_interactions(table, marks).collect()
    wanted = _run_all_orders(docs, labels)
    assert len(found) == len(wanted) == 3 * 600
    for r in found:
        assert [r[c] for c in COLUMNS] == wanted[r["part"], r["filter_order"], r["step"]]


def test_odd_and_empty_documents(spark, odd_docs):
    labels = spark.createDataFrame([(1, None, 1), (2, 1, None), (2, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_interactions(odd_docs, labels).where("filter_order = 'EDCBA'")
    totals = found.where("step = 1").selectExpr("sum(kept)", "sum(removed)", "sum(toxic_lost)").first()
    n = odd_docs.selectExpr("coalesce(text, '') as text")
    assert tuple(totals)[:2] == (n.distinct().count(), n.count() - n.distinct().count())
    assert filter_interactions(odd_docs.limit(0), labels).count() == 0
    assert filter_interactions(odd_docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0
