"""From raw documents to training tokens, in stages that each write their result before the next one reads it.

Every stage is a function of (spark, docs, tables_dir). ``tables_dir`` holds the
tables that go with the documents: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import bpe, decontaminate, jaccard, line_dedup, quality
from claimlens.llm.common import read_table, stored
from claimlens.llm.queries import vocabulary_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the labelled ones among them."""
    model = quality.train(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return quality.keep_good(docs, model)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that are boilerplate on their site; ``n_chars`` follows the text."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("page"), "source", "text")
    own = {"text": F.col("text"), "n_chars": F.coalesce(F.char_length("text").cast("long"), F.lit(0))}
    return line_dedup.drop_boilerplate(packed).select(*[own.get(c, F.col("page")[c]).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    found = bpe.encode_documents(docs.select("doc_id", "text"), vocabulary_path(), ["doc_id", "text"])
    same = F.col("found.decoded") == F.coalesce("page.text", F.lit("")).cast("binary")
    return found.select("page.doc_id", "found.n_tokens", F.col("found.ids").alias("token_ids"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_site_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
