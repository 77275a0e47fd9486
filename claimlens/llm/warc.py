"""WARC archives of captured pages, and a capture index in global order.

Writing: one record per capture. Captures with equal payloads are stored once;
the others become revisit records that point to the first. Spark's text writer
makes the files, as a WARC record ends with two line breaks, so archives can go
to any store that Spark can write to.

Reading: each task unpacks archives record by record and lists what it finds.
The index is then put in order by URL key and time in an external merge: tasks
sort the captures they hold and cut these runs at common splitting keys, and
for every range between two keys one task merges its pieces of all runs with a
loser tree. The keys include time and id, so a URL with very many captures is
spread over several ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import stored

RECORD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 0
RANGE_ROWS = 50_000
SAMPLES_PER_RANGE = 32

_INDEX = (
    "page_id long, url string, url_key string, captured_at string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, record_offset long"
)
_COLUMNS = [c.split()[0] for c in _INDEX.split(", ")]


def base32_sha1(content: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: each five hex digits make four base32 digits."""
    digest = F.sha1(content)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(row_id: Column, url: Column, captured_at: Column, payload: Column) -> Column:
    """The text of a WARC record without its end; ``first`` and ``digest`` are columns of the row."""
    revisit = F.col("first") != row_id
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(RECORD_END),
    )
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:capture:"),
        F.coalesce(row_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "),
        F.coalesce(F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20"),  # a line break would end the header
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:capture:"),
                F.col("first").cast("string"),
                F.lit(">"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
    )
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length(payload))
    return F.concat(head, size.cast("string"), F.lit(RECORD_END), http, F.when(revisit, "").otherwise(payload))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html, captured_at) to gzipped WARC files in a new folder.

    The payload is the html in UTF-8, empty for null. Of captures with equal
    payloads of at least ``min_revisit_bytes``, the one with the smallest
    page_id is a response and the others revisit it. Rows that repeat that id
    are responses too, and so is every row without an id.
    """
    rows = pages.select("page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", base32_sha1(F.col("html").cast("binary"))
    )
    repeated = stored(
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .select("digest", "first"),
        "repeated_payloads",
    )
    joined = rows.join(repeated, "digest", "left").withColumn("first", F.coalesce("first", "page_id"))
    record = _record(F.col("page_id"), F.col("url"), F.col("captured_at"), F.col("html"))
    joined.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", RECORD_END).option(
        "zlib.compress.level", "BEST_SPEED"
    ).text(path)


def url_key(url: str) -> str:
    """Sortable form of a URL: host labels from the right, then path and query, all in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _id(value: str) -> int | None:
    number = value.removeprefix("<urn:capture:").removesuffix(">")
    return int(number) if number else None


def records(content: bytes, archive: str) -> Iterator[tuple]:
    """Index entries of one gzipped archive, unpacked record by record. A payload that its digest denies is an error."""
    with gzip.open(io.BytesIO(content)) as file:
        offset = 0
        while line := file.readline():
            size, head = len(line), {}
            while (line := file.readline()) != b"\r\n":
                if not line:
                    raise ValueError(f"{archive}: a record header at {offset} is cut off")
                size += len(line)
                name, _, value = line.decode().partition(":")
                head[name] = value.strip()
            block = file.read(int(head["Content-Length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
            if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{archive}: the payload at {offset} does not match its digest")
            url = head["WARC-Target-URI"]
            yield (
                _id(head["WARC-Record-ID"]), url, url_key(url), head["WARC-Date"], head["WARC-Type"],
                _id(head.get("WARC-Refers-To", "")), int(http.rpartition(b":")[2]), digest, archive, offset,
            )
            offset += size + 2 + len(block) + len(file.read(4))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, in no particular order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                yield from _in_batches(records(content.as_py(), archive.as_py().rpartition("/")[2]))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _INDEX)


_ARROW = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in _INDEX.split(", ")])


def _in_batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield _batch(kept)
            kept = []
    if kept:
        yield _batch(kept)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW)


def _order(row: tuple) -> tuple:
    """URL key, time, id (null first), archive and offset: no two records are equal in all of them."""
    return row[2], row[3], -1 if row[0] is None else row[0], row[8], row[9]


class LoserTree:
    """Merges sorted runs. Inner nodes hold the loser of each match, so a new front row plays only up its own path."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.front = [next(r, None) for r in self.runs]
        self.keys = [None if x is None else _order(x) for x in self.front]
        self.losers = [-1] * max(len(runs), 1)
        for i in range(len(runs)):
            self._play(i)

    def _beats(self, a: int, b: int) -> bool:
        return self.keys[b] is None or (self.keys[a] is not None and self.keys[a] <= self.keys[b])

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if not self._beats(winner, other):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (row := self.front[top := self.losers[0]]) is not None:
            yield row
            self.front[top] = after = next(self.runs[top], None)
            self.keys[top] = None if after is None else _order(after)
            self._play(top)


def capture_histories(index: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """The rows of a stored ``index`` in global order of URL key and time.

    ``range`` numbers the key ranges and ``position`` the rows within each, so
    sorting by the two gives every URL's captures in a row, oldest first.
    """
    ranges = index.count() // range_rows + 1
    every = max(range_rows // SAMPLES_PER_RANGE, 1)
    # Some SAMPLES_PER_RANGE keys for each range: a number that is tiny next to the index.
    sample = index.where(F.pmod(F.xxhash64("archive", "record_offset"), F.lit(every)) == 0).toArrow() if ranges > 1 else None
    keys = sorted(_order(tuple(r[c] for c in _COLUMNS)) for r in sample.to_pylist()) if sample else []
    splits = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []
    piece_type = pa.list_(pa.struct(list(_ARROW)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = sorted(zip(*[batch[c].to_pylist() for c in _COLUMNS], strict=True), key=_order)
            pieces: dict[int, list[dict]] = {}
            for row in run:
                pieces.setdefault(bisect_right(splits, _order(row)), []).append(dict(zip(_COLUMNS, row, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int32()), pa.array(pieces.values(), piece_type)], ["range", "run"])

    def merge(pieces: pa.Table) -> pa.Table:
        tree = LoserTree([[tuple(r.values()) for r in run] for run in pieces["run"].to_pylist()])
        merged = pa.Table.from_batches(_in_batches(iter(tree)), _ARROW)
        where = [pa.array([pieces["range"][0].as_py()] * len(merged), pa.int32()), pa.array(range(len(merged)), pa.int64())]
        return pa.table([*where, *merged.columns], ["range", "position", *_COLUMNS])

    runs = index.select(*_COLUMNS).mapInArrow(cut, f"range int, run array<struct<{', '.join(c.replace(' ', ': ') for c in _INDEX.split(', '))}>>")
    return runs.groupBy("range").applyInArrow(merge, f"range int, position long, {_INDEX}")


def archive_and_index(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives in ``path``, read them back, and return their captures in global order."""
    write_archives(pages, path)
    return capture_histories(stored(read_archives(pages.sparkSession, path), "capture_index"))
