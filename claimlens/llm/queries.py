"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import bpe, decontaminate, hmm, language_id, quality, toxicity
from claimlens.llm.common import fold, read_table
from claimlens.llm.exact_dedup import exact_duplicates
from claimlens.llm.filter_audit import filter_interactions
from claimlens.llm.jaccard import similar_documents
from claimlens.llm.lexical_search import ranked_documents
from claimlens.llm.line_dedup import drop_boilerplate
from claimlens.llm.vector_search import nearest_vectors
from claimlens.llm.warc import archive_and_index
from claimlens.plans.workspace import run_folder

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word."""
    found = decontaminate.benchmark_overlap(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"]
    )
    hit = decontaminate.words_hit(F.col("passages"))
    return found.select(
        F.col("page.doc_id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
        "longest_match",
        "passages",
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    found = bpe.encode_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary_path(), ["doc_id"])
    return found.select("page.doc_id", "found.*")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under a language model learned on nine tenths of them."""
    return hmm.corpus_scores(read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 10) == 0)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned on four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    part = fold(F.col("doc_id"), 5)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), part != 0)
    score = F.col("found.score")
    return toxicity.toxicity_scores(docs, model, ["doc_id"]).select(
        "page.doc_id", (fold(F.col("page.doc_id"), 5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned on three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs, fold(F.col("doc_id"), 4) != 2)
    return language_id.languages(docs, model, ["doc_id"]).select(
        "page.doc_id", (fold(F.col("page.doc_id"), 4) == 2).alias("held_out"), "found.lang_pred", "found.score"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned on three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels"), fold(F.col("doc_id"), 4) != 2)
    score = F.col("found.score")
    return quality.quality_scores(docs, model, ["doc_id"]).select(
        "page.doc_id",
        (fold(F.col("page.doc_id"), 4) == 2).alias("held_out"),
        score.alias("score"),
        (score >= quality.ACCEPT).cast("int").alias("predicted"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as written to WARC archives and read back, in order of URL and time."""
    # The table has no capture times, so pages count as captured one second after the other.
    seconds = F.lit(1_700_000_000) + F.coalesce("page_id", F.lit(0))
    pages = read_table(spark, tables_dir, "pages").withColumn("captured_at", F.timestamp_seconds(seconds))
    return archive_and_index(pages, run_folder(spark, "page_archives")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "url_key", "captured_at", "archive", "range", "position"
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its site."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run in."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def item_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
