"""Sinks of streaming jobs: one partition of a Parquet table for each micro-batch.

A micro-batch that is replayed after a restart holds the same rows and replaces
its own partition, so the table keeps each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.workspace import join_path


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write what one micro-batch adds to ``table``."""
    rows.write.mode("overwrite").parquet(join_path(table, f"batch_id={batch_id}"))


def written_batches(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all micro-batches in ``table``."""
    return spark.read.parquet(table).drop("batch_id")
