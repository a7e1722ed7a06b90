"""Byte-level BPE: token ids of texts from a table of ranks, and texts from their ids.

A text is split by a pattern, and each match is encoded on its own: while neighbouring tokens
form an entry of the table, the pair of lowest rank, the leftmost of equals, becomes one token.  A
segment tree over the byte positions of the match keeps the lowest pair at its root.  A merge changes
the pairs of at most three live positions, each a walk to the root, so that a match of a million bytes
takes seconds.  Each distinct match is worked out once.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, types as T

from .words import in_parts

# The split pattern that belongs to the rank tables.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 62
KEPT = 1_000_000  # encoded matches that a worker remembers before it starts anew
AT_ONCE = 1 << 20  # characters of one text that are split together


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from lines of base64 and a number."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Known(dict):
    """Encoded matches; a new one is worked out when it is first looked up."""

    def __init__(self, merged: Callable[[bytes], list[int]]):
        self.merged = merged

    def __missing__(self, match: str) -> bytes:
        ids = self[match] = array("I", self.merged(match.encode())).tobytes()
        return ids


class BytePairs:
    """Encodes and decodes under one table of ranks, which must hold all single bytes."""

    END_OF_WORD = regex.compile(r"(?<=\S)\s")  # no match of the split pattern spans such a place

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        self.ranks = read_ranks(ranks_file)
        self.pattern = regex.compile(pattern)
        self.known = Known(self.merged)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def merged(self, data: bytes) -> list[int]:
        """Token ids of one match."""
        if data in self.ranks:
            return [self.ranks[data]]
        ranks, n = self.ranks, len(data)
        leaves = 1 << (n - 1).bit_length()
        # A node holds rank * leaves + position of the lowest pair below it: the leftmost of equals.
        tree = [NO_PAIR] * (2 * leaves)
        for at in range(n - 1):
            pair = data[at : at + 2]
            if pair in ranks:
                tree[leaves + at] = ranks[pair] * leaves + at
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = [*range(1, n + 1), n], [*range(-1, n)]  # the live neighbours of a position
        while tree[1] != NO_PAIR:
            at = tree[1] & (leaves - 1)
            gone = after[at]
            end = after[at] = after[gone]
            before[end] = at
            for start, stop in ((gone, 0), (at, after[end] if end < n else 0), (before[at], end)):
                if start < 0:
                    continue
                pair = data[start:stop]
                low = ranks[pair] * leaves + start if pair in ranks else NO_PAIR
                node = leaves + start
                while tree[node] != low:
                    tree[node] = low
                    if node == 1:
                        break
                    other = tree[node ^ 1]
                    if other < low:
                        low = other
                    node >>= 1
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[data[at : after[at]]])
            at = after[at]
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > KEPT:
            self.known.clear()
        out, start = [], 0
        while start < len(text):
            cut = self.END_OF_WORD.search(text, start + AT_ONCE) if len(text) - start > AT_ONCE else None
            end = cut.start() if cut else len(text)
            out.append(b"".join(map(self.known.__getitem__, self.pattern.findall(text, start, end))))
            start = end
        return b"".join(out)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes behind each element of a binary array of ids."""
        every = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
        ends = np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False), dtype=np.int64) // 4
        lists = pa.LargeListArray.from_arrays(np.concatenate(([0], ends)), self.tokens.take(pa.array(every)))
        return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.binary())


@lru_cache(maxsize=2)
def _coder(ranks_file: str, pattern: str) -> BytePairs:
    """One per worker process, which keeps what it has learnt from one task to the next."""
    return BytePairs(ranks_file, pattern)


def _encode(ranks_file: str, pattern: str, text_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_file, pattern)
        for batch in in_parts(batches, text_column):
            ids = [coder.encode(text) if text else b"" for text in batch.column(text_column).to_pylist()]
            counts = pa.array([len(one) // 4 for one in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, counts, pa.array(ids, pa.binary())],
                names=[*batch.schema.names, "n_tokens", "token_ids"],
            )

    return run


def _decode(ranks_file: str, pattern: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_file, pattern)
        for batch in in_parts(batches, "token_ids"):
            ids = pc.fill_null(batch.column("token_ids"), b"")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, coder.decode(ids)], names=[*batch.schema.names, "decoded"]
            )

    return run


def encode_texts(docs: DataFrame, ranks_file: str, text_column: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``n_tokens`` (long) and ``token_ids`` (binary: little-endian unsigned 32-bit numbers),
    which replace columns of those names.

    Texts are taken whole and hold no special tokens: strings that look like one are ordinary text.  A
    null or empty text has no tokens.
    """
    docs = docs.drop("n_tokens", "token_ids")
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())]
    return docs.mapInArrow(_encode(ranks_file, pattern, text_column), T.StructType([*docs.schema.fields, *added]))


def decode_texts(encoded: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` with ``decoded`` (binary), the bytes that its ``token_ids`` stand for; no ids, no bytes.

    The bytes of a whole text are UTF-8; those of a part of its ids may begin or end inside a character.
    """
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(_decode(ranks_file, pattern), schema)
