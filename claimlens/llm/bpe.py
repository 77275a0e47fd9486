"""Byte-pair encoding and decoding that encodes text shared between documents once.

A rolling hash cuts every text into chunks at places that depend only on the
bytes around them, so copies and shared passages give the same chunks wherever
they occur. A task encodes each different chunk once and reuses its token ids.

Chunks end anywhere, even inside a word, so the ids around each join may be
wrong. They are repaired by encoding the text around the join again, out to the
nearest places on both sides where separate and joint encoding must agree: the
gap between a visible ASCII character and a blank, which no token crosses. The
result equals that of encoding the whole text.

Documents with a common line are brought together before encoding, so that
copies meet in one task; Spark splits the groups that are too large for one.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.common import map_texts

# How byte-level vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 1_024  # average; a power of two
CACHE_BYTES = 64 << 20

IN_FULL = T.StructType().add("n_tokens", T.LongType()).add("ids", T.BinaryType()).add("decoded", T.BinaryType())
DIGESTS = T.StructType().add("n_tokens", T.LongType()).add("ids_sha256", T.StringType()).add("decoded_sha256", T.StringType())

_FIRST_GAP = re.compile(rb"[\x21-\x7e](?=[ \t-\r])")
_LAST_GAP = re.compile(rb".*[\x21-\x7e](?=[ \t-\r])", re.DOTALL)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token ids by bytes, and special tokens by text, from the JSON file of a byte-level BPE tokenizer.

    Fails if the merges are not in the order of their ids, which this encoder relies on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Printable Latin-1 characters stand for their own byte, the others for characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ids = content["model"]["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not in the order of their token ids")
    return {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in special}, special


class ChunkEncoder:
    """Encodes and decodes whole texts, keeping the ids of the chunks it has met."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.encoding = tiktoken.Encoding("chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.special = frozenset(special)
        self.known: dict[bytes, tuple[np.ndarray, int, int] | None] = {}
        self.known_bytes = 0

    def _encode(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode(), allowed_special=self.special, disallowed_special=())

    def _chunk(self, chunk: bytes) -> tuple[np.ndarray, int, int] | None:
        """Ids between the first and last gap of a chunk, and those two places; None without a gap."""
        if chunk in self.known:
            return self.known[chunk]
        first = _FIRST_GAP.search(chunk)
        if first is None:
            entry = None
        else:
            start, end = first.end(), _LAST_GAP.match(chunk).end()
            entry = (self._encode(chunk[start:end]), start, end)
        if self.known_bytes > CACHE_BYTES:
            self.known.clear()
            self.known_bytes = 0
        self.known[chunk] = entry
        self.known_bytes += 5 * len(chunk)
        return entry

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a whole UTF-8 text."""
        parts, open_ = [], b""  # open_: text since the last gap, whose ids depend on what follows
        for chunk in chunks(text):
            entry = self._chunk(chunk)
            if entry is None:
                open_ += chunk
                continue
            ids, start, end = entry
            parts += [self._encode(open_ + chunk[:start]), ids]
            open_ = chunk[end:]
        return np.concatenate([*parts, self._encode(open_)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of token ids in UTF-8; broken characters become U+FFFD."""
        text = b"".join(map(self.pieces.__getitem__, ids.tolist()))
        return text.decode("utf-8", "replace").encode()


def chunks(text: bytes) -> list[bytes]:
    """Cut where a hash of the last eight bytes is a multiple of CHUNK_BYTES, never inside a character."""
    if len(text) < 16:
        return [text]
    windows = np.ndarray((len(text) - 8,), "<u8", text, strides=(1,))
    cut = windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CHUNK_BYTES.bit_length() + 1) == 0
    following = np.frombuffer(text, np.uint8)[8:]
    ends = [0, *(np.flatnonzero(cut & (following & 0xC0 != 0x80)) + 8).tolist(), len(text)]
    return [text[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def bring_copies_together(docs: DataFrame) -> DataFrame:
    """``docs`` dealt out by the smallest hash of their lines, which copies and near copies mostly share.

    The rebalance hint lets Spark split a group that holds much of the data.
    """
    line = F.array_min(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.xxhash64(x)))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("page"), line.alias("likeness"))
    return packed.hint("rebalance", F.col("likeness")).select("page.*")


def encode_documents(docs: DataFrame, vocabulary: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns as struct ``page``; ``found`` has ``ids`` (little-endian 32-bit), their number, and the decoded text.

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file; only
    the driver reads it. Every row and the whole text count. A null text is
    encoded as an empty one and has no ids.
    """
    return _with_encoder(docs, vocabulary, keep, IN_FULL, _in_full)


def encode_digests(docs: DataFrame, vocabulary: str, keep: list[str]) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests in place of the ids and the decoded text."""
    return _with_encoder(docs, vocabulary, keep, DIGESTS, _digests)


def _in_full(n: int, ids: bytes, decoded: bytes) -> tuple[int, bytes, bytes]:
    return n, ids, decoded


def _digests(n: int, ids: bytes, decoded: bytes) -> tuple[int, str, str]:
    return n, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def _with_encoder(docs: DataFrame, vocabulary: str, keep: list[str], found: T.StructType, shape) -> DataFrame:
    ranks, special = read_vocabulary(vocabulary)
    made: list[ChunkEncoder] = []

    def work(texts: list[bytes | None]) -> list[tuple]:
        if not made:
            made.append(ChunkEncoder(ranks, special))
        out = []
        for text in texts:
            ids = made[0].encode(text or b"")
            out.append(shape(len(ids), ids.astype("<u4").tobytes(), made[0].decode(ids)))
        return out

    return map_texts(bring_copies_together(docs), work, found, keep, max_bytes=4 << 20)
