"""Helpers that several corpus operators share: stored intermediates, samples and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimlens.plans.workspace import join_path, run_folder

# Bytes of a word stay, A-Z become a-z, every other ASCII byte becomes a blank. Bytes from 0x80 up
# only occur inside UTF-8 letters and signs, so they count as word bytes.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.translate(_WORD_BYTES).split() if text else []


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, job: str, *folders: str) -> DataFrame:
    """``df`` written once as Parquet in the shared working folder and read back.

    Rows with equal values in the ``folders`` columns share a folder, which can be read on its own.

    This cuts lineage in a way that survives lost executors, and gives Spark the
    true size of the data when it later chooses between join strategies.
    """
    path = run_folder(df.sparkSession, job)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts``. A null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, usable: Column, limit: int) -> DataFrame:
    """(text, target) of at most ``limit`` labelled documents, chosen by a hash of their id.

    ``usable`` is a condition on ``doc_id``. The chosen ids are few by
    construction, so they are broadcast and the documents are never shuffled.
    """
    chosen = (
        labels.select("doc_id", F.col(target).alias("target"))
        .where(usable & F.col("doc_id").isNotNull() & F.col("target").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "target")
        .limit(limit)
        .dropDuplicates(["doc_id"])
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "target")


def list_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a list column as arrays that share its memory."""
    return [row.values.to_numpy() for chunk in column.chunks for row in chunk]


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds about ``max_bytes`` at most, one row at least.

    Documents range from nothing to megabytes, so a fixed number of rows does not bound memory.
    """
    for batch in batches:
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for i, n in enumerate(lengths):
            if i > start and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    work: Callable[[list[bytes | None]], Iterable],
    found: T.StructType,
    keep: list[str],
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """``page`` (a struct of the ``keep`` columns) and ``found`` (what ``work`` makes of the text), row by row.

    ``work`` gets the UTF-8 texts of a batch and returns one dict or tuple of
    ``found``'s fields for each. Packing the columns lets callers keep any
    column names without clashes.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("page"), F.col("text").cast("binary").alias("text")
    )
    schema = T.StructType([rows.schema["page"], T.StructField("found", found)])
    names = found.names
    arrow_type = to_arrow_schema(T.StructType([T.StructField("found", found)])).field("found").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", max_bytes):
            columns = list(zip(*work(batch.column("text").to_pylist()), strict=True))
            values = [pa.array(v, f.type) for v, f in zip(columns, arrow_type, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.StructArray.from_arrays(values, names)], ["page", "found"])

    return rows.mapInArrow(run, schema)
