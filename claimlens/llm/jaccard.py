"""Similarity join of documents on their word n-grams, with an exact check of every pair that counts.

1. Documents with the same n-grams form one class, of which one text goes on.
2. Each text gets a min-hash signature, cut into the labels of several trees (an
   LSH forest). The label prefix is as long as it can be for similar texts to
   share one in some tree with the target recall. All texts that share a prefix
   are compared, however many they are, and linked if their signatures agree
   well enough.
3. The links only gather texts into clusters. Within a cluster all texts are
   compared exactly, by matrix products over their common n-grams.

A large cluster is cut into blocks, and each pair of blocks is a piece of work
of its own. Tasks return counts and one edge per text instead of pairs, so the
output grows with the texts and not with the square of a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import map_texts, stored, words
from claimlens.llm.components import connected_components
from claimlens.operators.bitfilter import bit_array, filter_bits, may_hold, slots

WORDS = 5
SIMILARITY = 0.8
TREES = 12
DEPTH = 8  # min-hashes in the label of a tree
RECALL = 0.995
SKETCH = TREES * DEPTH // 2  # min-hashes that are compared when texts share a prefix
BLOCK_TEXTS = 1_024

_SLOPES, _OFFSETS = (
    np.random.default_rng(11 + i).integers(0, 1 << 32, (TREES * DEPTH, 1), dtype=np.uint32) | np.uint32(1 - i) for i in (0, 1)
)


def ngrams(text: bytes | None, n: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``n`` words; a shorter text has one run, a text without words none."""
    found = words(text)
    w = np.fromiter(map(crc32, found), np.uint64, len(found)) * np.uint64(0x9E3779B97F4A7C15)
    w ^= w >> np.uint64(29)
    size = min(n, len(w))
    runs = np.zeros(len(w) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        runs = (runs ^ w[i : i + len(runs)]) * np.uint64(0xBF58476D1CE4E5B9)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def signature(grams: np.ndarray) -> np.ndarray:
    """Min-hashes of a set, 16 bits each, as one label per tree."""
    if not len(grams):
        return np.zeros((TREES, DEPTH), ">u2")
    low = np.full((TREES * DEPTH, 1), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(grams), 4_096):
        hashed = _SLOPES * grams[i : i + 4_096].astype(np.uint32) + _OFFSETS
        low = np.minimum(low, hashed.min(axis=1, keepdims=True))
    # The smallest values are all close to zero: mix them before keeping 16 bits.
    return ((low * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(">u2").reshape(TREES, DEPTH)


def prefix_depth(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that texts of this similarity share in at least one tree with the given probability."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _prints(docs: DataFrame) -> DataFrame:
    """Stored table with a row per document: row, doc_id, text_hash, set_key, and its signature."""
    found = T.StructType().add("set_key", T.BinaryType()).add("signature", T.BinaryType())

    def work(texts: list[bytes | None]) -> list[tuple[bytes, bytes]]:
        sets = [ngrams(t) for t in texts]
        return [(hashlib.blake2b(s.tobytes(), digest_size=16).digest(), signature(s).tobytes()) for s in sets]

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return stored(
        map_texts(rows, work, found, ["doc_id", "text_hash"]).select(F.monotonically_increasing_id().alias("row"), "page.*", "found.*"),
        "similar_documents",
    )


def _forest(sketches: np.ndarray, agree: int) -> np.ndarray:
    """For each row a row it equals in ``agree`` columns at least, or itself.

    All rows that such pairs join, directly or through others, hang together. A
    row is compared with those that were not reached before it, so many near
    copies take one step.
    """
    to, rest, columns, reached = np.arange(len(sketches)), np.arange(len(sketches)), np.ascontiguousarray(sketches.T), []
    while len(rest):
        if reached:
            i = reached.pop()
        else:
            i, rest, columns = rest[0], rest[1:], columns[:, 1:]
        close = (columns == sketches[i][:, None]).sum(axis=0, dtype=np.uint8) >= agree
        if close.any():
            to[rest[close]] = i
            reached.extend(rest[close])
            rest, columns = rest[~close], columns[:, ~close]
    return to


def _sketches(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(-1, SKETCH)


def neighbours(leaves: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that join all texts of (node, signature) which share a prefix in some tree and have similar signatures.

    The texts of a prefix lie side by side and are compared all with all, each
    piece by itself where they are spread over several batches. These pieces then
    meet two by two.
    """
    # A margin of 0.3 is five standard deviations: hardly any pair that is similar enough is missed.
    depth, agree = prefix_depth(similarity), int(np.ceil((similarity - 0.3) * SKETCH))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, node = (batch.column(c).to_numpy() for c in ("key", "node"))
            sketch = _sketches(b"".join(batch.column("sketch").to_pylist()))
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
            ends = np.append(starts[1:], len(key))[: len(starts)]
            to = np.arange(len(key))
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                to[start:end] = start + _forest(sketch[start:end], agree)
            new = np.flatnonzero(to != np.arange(len(key)))
            out = [{"links": [{"a": a, "b": b} for a, b in zip(node[to[new]], node[new], strict=True)]}]
            # The first and the last prefix of a batch may go on in others.
            for start, end in {(s[0], e[0]) for s, e in ((starts[:1], ends[:1]), (starts[-1:], ends[-1:])) if len(s)}:
                out.append({"key": key[start], "piece": node[start], "nodes": node[start:end], "sketches": sketch[start:end].tobytes()})
            yield pa.RecordBatch.from_pylist(out, _PIECE_ARROW)

    def between(table: pa.Table) -> pa.Table:
        node = np.concatenate([row.values.to_numpy() for row in table["nodes"]])
        to = _forest(_sketches(b"".join(table["sketches"].to_pylist())), agree)
        new = np.flatnonzero(to != np.arange(len(to)))
        return pa.table([node[to[new]], node[new]], ["a", "b"])

    prefixes = [F.xxhash64(F.lit(i), F.substring("signature", 1 + 2 * i * DEPTH, 2 * depth)) for i in range(TREES)]
    found = stored(
        leaves.select("node", F.substring("signature", 1, 2 * SKETCH).alias("sketch"), F.explode(F.array(*prefixes)).alias("key"))
        .repartitionByRange("key", "node")
        .sortWithinPartitions("key", "node")
        .mapInArrow(within, _PIECE),
        "similar_documents",
    )
    pieces = found.where("key is not null")
    others = pieces.groupBy("key").agg(F.collect_list("piece").alias("others")).where(F.size("others") > 1)
    pairs = pieces.join(others, "key").withColumn("other", F.explode("others")).where("other <> piece")
    return found.select(F.inline("links")).union(
        pairs.groupBy("key", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high")).applyInArrow(between, "a long, b long")
    )


_PIECE = "links array<struct<a: long, b: long>>, key long, piece long, nodes array<long>, sketches binary"
_PIECE_ARROW = pa.schema(
    [("links", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))), ("key", pa.int64()), ("piece", pa.int64())]
    + [("nodes", pa.list_(pa.int64())), ("sketches", pa.binary())]
)


def common_ngrams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left shares with each on the right."""
    out = np.zeros((len(left), len(right)), np.float32)
    sides = []
    for sets in (left, right):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        sides.append((np.concatenate([*sets, np.zeros(0, np.uint64)]), owner))
    shared = np.intersect1d(sides[0][0], sides[1][0])
    columns = [np.searchsorted(shared, grams) for grams, _ in sides]
    known = [c < len(shared) for c in columns]
    for k, (grams, _) in enumerate(sides):
        known[k][known[k]] = shared[columns[k][known[k]]] == grams[known[k]]
    for start in range(0, len(shared), 4_096):
        parts = []
        for (_, owner), column, ok, sets in zip(sides, columns, known, (left, right), strict=True):
            x = np.zeros((len(sets), min(4_096, len(shared) - start)), np.float32)
            inside = ok & (column >= start) & (column < start + 4_096)
            x[owner[inside], column[inside] - start] = 1
            parts.append(x)
        out += parts[0] @ parts[1].T
    return out


def similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Whether the Jaccard similarity of each pair of sets reaches ``similarity``."""
    common = common_ngrams(left, right)
    sizes = [np.array([len(s) for s in sets], np.float32) for sets in (left, right)]
    return common >= similarity * (sizes[0][:, None] + sizes[1] - common) - 1e-3


_LINKS = "node long, root long, links long"


def _roots(pairs: np.ndarray) -> np.ndarray:
    """The first member of each one's group, given which members are linked."""
    root = np.arange(len(pairs))
    while True:
        new = np.minimum(root, np.where(pairs, root, len(pairs)).min(axis=1, initial=len(pairs)))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_rows(nodes: np.ndarray, copies: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
    """A row for each node with a link: its root, and how many documents it is linked with."""
    links = pairs @ copies
    some = links > 0
    return [nodes[some], nodes[_roots(pairs)][some], links[some]]


def _compare_clusters(similarity: float):
    """Bundles of clusters: links within each block, and the n-grams of blocks that must meet others."""

    def run(table: pa.Table) -> pa.Table:
        # The table may repeat a text whose row is repeated as a whole.
        _, first = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(first)
        group = np.stack([table["cluster"].to_numpy(), table["block"].to_numpy()], axis=1)
        nodes, copies, blocks = (table[c].to_numpy() for c in ("node", "copies", "blocks"))
        out = []
        for key in np.unique(group, axis=0):
            at = np.flatnonzero((group == key).all(axis=1))
            sets = [ngrams(table["text"][int(i)].as_py()) for i in at]
            pairs = similar(sets, sets, similarity)
            np.fill_diagonal(pairs, False)
            node, root, links = _link_rows(nodes[at], copies[at], pairs)
            many = blocks[at[0]] > 1
            out.append(
                {
                    "cluster": key[0], "block": key[1], "blocks": blocks[at[0]],
                    "found": [{"node": a, "root": b, "links": c} for a, b, c in zip(node, root, links, strict=True)],
                    "nodes": nodes[at] if many else None, "copies": copies[at] if many else None,
                    "sizes": [len(s) for s in sets] if many else None, "sets": np.concatenate(sets).tobytes() if many else None,
                }
            )
        return pa.Table.from_pylist(out, _BLOCK_ARROW)

    return run


_BLOCK = (
    "cluster long, block long, blocks long, found array<struct<node: long, root: long, links: long>>, "
    "nodes array<long>, copies array<long>, sizes array<long>, sets binary"
)
_BLOCK_ARROW = pa.schema(
    [("cluster", pa.int64()), ("block", pa.int64()), ("blocks", pa.int64())]
    + [("found", pa.list_(pa.struct([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])))]
    + [(c, pa.list_(pa.int64())) for c in ("nodes", "copies", "sizes")]
    + [("sets", pa.binary())]
)


def _compare_blocks(similarity: float):
    """Two different blocks of one cluster: links between them."""

    def run(table: pa.Table) -> pa.Table:
        sides = []
        for row in table.sort_by("block").to_pylist():
            sets = np.split(np.frombuffer(row["sets"], np.uint64), np.cumsum(row["sizes"])[:-1])
            sides.append((np.array(row["nodes"]), np.array(row["copies"]), sets))
        (nodes, copies, left), (more_nodes, more_copies, right) = sides
        pairs = np.zeros((len(left) + len(right),) * 2, bool)
        pairs[: len(left), len(left) :] = similar(left, right, similarity)
        pairs |= pairs.T
        return pa.table(_link_rows(np.concatenate([nodes, more_nodes]), np.concatenate([copies, more_copies]), pairs), ["node", "root", "links"])

    return run


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Groups of documents whose sets of five-word runs are similar.

    Reads ``doc_id`` and ``text``. Returns one row per input row: doc_id,
    class_id, the smallest doc_id of all documents it is linked with directly or
    through others, and n_links, the number of other documents whose Jaccard
    similarity to it is at least ``similarity``.

    Texts with equal sets, texts without words among them, are similar. A
    document without links is its own class. Null ids are only a class_id if no
    linked document has an id.
    """
    prints = _prints(docs)
    texts = stored(
        prints.groupBy("set_key").agg(F.min("row").alias("node"), F.count("*").alias("copies")), "similar_documents"
    )
    leaves = prints.select(F.col("row").alias("node"), "signature").join(texts.select("node"), "node", "left_semi")
    clusters = connected_components(neighbours(leaves, similarity)).withColumnRenamed("root", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block_texts).alias("blocks"))
    members = stored(
        clusters.join(sizes, "cluster")
        .join(texts.select("node", "copies"), "node")
        .join(prints.select(F.col("row").alias("node"), "text_hash", F.col("doc_id").alias("first_id")), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))),
        "similar_documents",
    )
    n_members = members.count()
    bundles, bits = n_members // block_texts + 1, filter_bits(n_members)
    # Most documents are in no cluster: the filter keeps their texts out of the join's shuffle.
    wanted = bit_array(members.select(F.explode(F.array(*slots(F.col("text_hash"), bits))).alias("slot")), bits)
    content = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).where(
        may_hold(wanted, F.col("text_hash"), bits)
    )
    blocks = stored(
        members.join(content, (members["text_hash"] == content["text_hash"]) & members["first_id"].eqNullSafe(content["doc_id"]))
        .select("cluster", "block", "blocks", "node", "copies", "text")
        .groupBy(F.pmod(F.xxhash64("cluster", "block"), F.lit(bundles)))
        .applyInArrow(_compare_clusters(similarity), _BLOCK),
        "similar_documents",
    )
    inside = blocks.select(F.inline("found"))
    between = (
        blocks.where("blocks > 1")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("other <> block")
        .groupBy("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInArrow(_compare_blocks(similarity), _LINKS)
    )
    found = stored(inside.union(between), "similar_documents")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    # Only texts with copies or links need more than their own row says.
    groups = (
        texts.join(links, "node", "left")
        .where("copies > 1 or links is not null")
        .join(roots, "node", "left")
        .select("set_key", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    groups = stored(groups, "similar_documents")
    rows = prints.select("doc_id", "set_key").join(groups, "set_key", "left")
    first = stored(rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id")), "similar_documents")
    named = stored(groups.join(first, "root").select("set_key", "class_id", "n_links"), "similar_documents")
    return (
        prints.select("doc_id", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of their class, with all their columns.

    Rows without an id cannot be told apart by it and stay.
    """
    others = similar_documents(docs, similarity).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(stored(others, "similar_documents"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
