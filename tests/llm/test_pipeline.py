"""The corpus pipeline over odd and empty documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def folder(spark, odd_docs, tmp_path):
    # Made-up labels and a benchmark item that stands in one document.
    docs = odd_docs.select("*", F.lit("mine").alias("n_lines"), F.lit(1).alias("a.b"))
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(i, int(i != 9), 0) for i in range(1, 13)] + [(None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    spark.createDataFrame([(1, "漢字 и кириллица")], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_the_columns_of_odd_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert {(r["n_lines"], r["a.b"], r["kept"]) for r in rows} == {("mine", 1, "k")}, name
        assert len(rows) == docs.count() if name == "line dedup" else 0 < len(rows) < docs.count(), name


def test_whole_pipeline(spark, folder, tmp_path):
    found = corpus_pipeline.run(spark, folder)
    rows = found.collect()
    assert found.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"] and rows and all(r["round_trip"] for r in rows)
    empty = tmp_path / "empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
