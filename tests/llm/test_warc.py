"""WARC archives: round trip of payloads, revisits, and the order of the capture index."""

from __future__ import annotations

import base64
import hashlib
import os
import random

from pyspark.sql import functions as F

from claimlens.llm import warc


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(1)
    for k in range(8):
        rows = [(i, "", f"u{rng.randrange(4)}", f"t{rng.randrange(3)}", "", None, 0, "", "a", i) for i in range(rng.randrange(30))]
        runs = [sorted(rows[i::k], key=warc._order) for i in range(k)]
        assert list(warc.LoserTree(runs)) == (sorted(rows, key=warc._order) if k else [])


def test_pages_survive_the_archives(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n\r\n", "x" * 100_000, "<p>a</p>"]
    urls = ["http://B.example.com/x?q=1", "http://a.example.com/\nX: y", None, "no url", "http://[bad", "http://a.example.com/", "http://a.example.com/"]
    rows = [(i if i else None, urls[i], h, i % 3, "extra") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, at long, digest string").repartition(3)
    pages = pages.withColumn("captured_at", F.timestamp_seconds("at"))
    warc.write_archives(pages, os.path.join(tmp_path, "w"))
    index = warc.read_archives(spark, os.path.join(tmp_path, "w"))
    found = {r["page_id"]: r for r in index.collect()}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        payload, r = (text or "").encode(), found[i if i else None]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {3: 2, 6: 1}
    ordered = warc.capture_histories(index, range_rows=2).orderBy("range", "position").collect()
    keys = [(r["url_key"], r["captured_at"]) for r in ordered]
    assert len(keys) == len(html) and keys == sorted(keys)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    assert warc.archive_and_index(pages, os.path.join(tmp_path, "w")).count() == 0
