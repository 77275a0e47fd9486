"""Small made-up documents with every odd case the corpus operators must define."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, page string, found string, kept string"
PROSE = "the quick brown fox jumps over the lazy dog while seven grey geese watch from a cold and quiet river bank today"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank, repeated, very long and non-Latin texts, and columns named like results."""
    texts = [
        (1, PROSE), (2, PROSE), (2, PROSE), (3, PROSE.replace(" ", "\t\n", 3)), (4, PROSE + " again"), (5, None), (6, ""),
        (7, " \n "), (8, "漢字 и кириллица 😀"), (9, "word"), (None, PROSE), (None, None), (10, "x" * 50_000), (11, (PROSE + "\n") * 2_000),
        (12, "<|endoftext|> it's 12.5%   off!!"),
    ]
    rows = [(i, t, None if i in (1, None) else "en", None if i == 3 else "s", None, 0.5, "p", None, "k") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
