"""Exact duplicate removal in two passes over a Bloom filter, with built-in functions only.

Pass one counts how many rows fall on each filter slot and keeps the slots hit
more than once as a bit array. Pass two looks every row up in it: a row with a
slot of its own cannot have a copy and goes straight to the result, and only
the others are shuffled and compared exactly.

Texts are read once. From then on the job works on fingerprints (id and
digest). A filter serves a bounded number of rows. The fingerprints of larger
inputs are stored by slice of the digest space, each slice with its own filter
and read on its own, so what is read grows in proportion to the rows. The
number of files grows faster: every task writes one for each slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored
from claimlens.operators.bitfilter import BITS_PER_ROW, MAX_BITS, bit_array, filter_bits, may_hold, slots

SLICE_ROWS = MAX_BITS // BITS_PER_ROW


def normalised_text(text: Column) -> Column:
    """Text with every run of ASCII white space replaced by one blank; null counts as empty."""
    # Single blanks are left alone: replacing them by themselves would only cost time.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _resolve(prints: DataFrame, bits: int) -> DataFrame:
    """The result for one slice of the digest space."""
    digest = F.col("text_sha256")
    hits = prints.select(F.explode(F.array(*slots(digest, bits))).alias("slot")).groupBy("slot").count()
    shared = bit_array(hits.where("count > 1"), bits)
    marked = prints.withColumn("maybe_repeated", may_hold(shared, digest, bits))
    single = marked.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    repeated = marked.where("maybe_repeated")
    # Stored, so that the join below shuffles both sides or none: only then can Spark split a text that holds
    # a third of all rows.
    groups = stored(
        repeated.groupBy("text_sha256").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"), F.count("*").alias("group_size")
        ),
        "exact_duplicates",
    )
    compared = repeated.join(groups, "text_sha256", "left").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
    return single.unionByName(compared)


def exact_duplicates(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Which documents are copies of another one.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, keep_id (the id of the row that stays), group_size,
    kept, and text_sha256 of the normalised text (white-space runs as one
    blank, null as empty).

    The smallest doc_id of a group stays. Null ids come last, and among rows
    that share the smallest id exactly one stays. An empty table gives an empty
    result.
    """
    prints = stored(
        docs.select("doc_id", F.sha2(normalised_text(F.col("text")).cast("binary"), 256).alias("text_sha256")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "exact_duplicates",
    )
    rows = prints.count()
    slices = rows // slice_rows + 1
    bits = filter_bits(rows // slices)
    if slices == 1:
        return _resolve(prints, bits)
    slice_of = F.pmod(F.xxhash64("text_sha256", F.lit(-1)), F.lit(slices))
    sliced = stored(prints.withColumn("slice", slice_of), "exact_duplicates", "slice")
    return reduce(DataFrame.unionByName, [_resolve(sliced.where(F.col("slice") == i).drop("slice"), bits) for i in range(slices)])
