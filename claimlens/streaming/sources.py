"""Claims read as a stream.

The stream source is Spark's file source over the claims Parquet location.
The schema is taken from the location once (a footer read) and fixed, as a
streaming source requires. ``max_files_per_trigger`` bounds each micro-batch
when new files land in bulk or a backlog is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Files in one micro-batch at most.
MAX_FILES_PER_TRIGGER = 1_000


def read_claims_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A streaming DataFrame over the claims Parquet files at ``path``."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _split_if_file(spark, path)
    if name is not None:
        # The file source watches folders; a single file is its folder filtered to that name.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _split_if_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(parent, file name)`` when ``path`` is a file, else ``(path, None)``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None
