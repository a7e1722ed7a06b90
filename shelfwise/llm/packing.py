"""Packing token sequences of documents into fixed-length training sequences.

Best-fit packing in levels: every task tokenises its documents and packs their pieces best-fit,
nearly full sequences are final, and the others move up a tree as single items that fewer tasks
pack again, until one task holds what is left or nothing more joins.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .storage import stored
from .words import in_parts

PIECE = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>"
SEQUENCE = f"length long, pieces array<{PIECE}>"
FIELDS = ("doc_id", "piece", "start", "length", "ids_crc32", "offset")
KEPT = 1_600_000  # encoded words a worker remembers before it starts anew
AT_ONCE = 100_000  # pieces or sequences that one task packs together


class WordEncoder:
    """Token ids of texts under a tokenizer that lower-cases, and whose tokens never span ASCII white
    space nor mix letters with marks, so that each distinct word needs encoding only once.

    Ids are little-endian unsigned 32-bit numbers.  Words of plain Latin letters go straight to the
    tokenizer's model; all others take its whole way.
    """

    LETTERS = re.compile("[a-zß-öø-ÿ]+")  # lower-case letters that normalisation leaves alone

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.whole = Tokenizer.from_file(tokenizer_file)
        self.plain = Tokenizer(self.whole.model)
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.marks = {mark: self._ids(self.whole, [mark])[0] for mark in (".", ",")}
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _ids(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def _learn(self, words: set[bytes]) -> None:
        plain, marked, other = set(), [], []
        for word in words:
            text = word.decode()
            mark = text[-1] if text[-1] in self.marks else ""
            core = word[:-1] if mark else word
            if self.LETTERS.fullmatch(text, 0, len(text) - len(mark)):
                plain.add(core)
                if mark:
                    marked.append((word, core, self.marks[mark]))
            else:
                other.append(word)
        new = list(plain.difference(self.known))
        self.known.update(zip(new, self._ids(self.plain, [w.decode().translate(self.as_bytes) for w in new]), strict=True))
        self.known.update((word, self.known[core] + ids) for word, core, ids in marked)
        self.known.update(zip(other, self._ids(self.whole, [w.decode() for w in other]), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = []
        for text in texts:
            data = text.encode() if text else b""
            # Special tokens are told from ordinary text by their case.
            words.append((data if b"<|" in data else data.lower()).split())
        if len(self.known) > KEPT:
            self.known.clear()
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One per worker process, which keeps the words it knows from one task to the next."""
    return WordEncoder(tokenizer_file)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still takes it."""
    bins = np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    free = 0  # bit n: there is a bin with n free
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        bins[item] = chosen
        left = room - length
        if left:
            open_bins[left].append(chosen)
            free |= 1 << left
    return bins


def _packed(lengths: np.ndarray, pieces: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Sequences of the items, each a list of pieces, with every piece's offset set anew."""
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    pieces = pieces.take(pa.array(order))
    flat = pieces.flatten()
    ends = np.cumsum(np.diff(pieces.offsets.to_numpy()))  # by item, in flat pieces
    last = np.flatnonzero(np.append(np.diff(bins[order]) != 0, len(order) > 0))
    bounds = np.concatenate(([0], ends[last])).astype(np.int32)
    size = flat.field("length").to_numpy()
    totals = np.concatenate(([0], np.cumsum(size)))
    offsets = totals[:-1] - np.repeat(totals[bounds[:-1]], np.diff(bounds))
    fields = [flat.field(name) for name in FIELDS[:-1]] + [pa.array(offsets, pa.int64())]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.diff(totals[bounds]), pa.int64()),
            pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, names=list(FIELDS))),
        ],
        names=["length", "pieces"],
    )


def _tokenise_and_pack(tokenizer_file: str, capacity: int, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = [np.array(c) for c in zip(*rows, strict=True)]
        fields = [pa.array(c, pa.int32() if n == "piece" else pa.int64())
                  for n, c in zip(FIELDS, [*columns, np.zeros(len(rows))], strict=True)]
        flat = pa.StructArray.from_arrays(fields, names=list(FIELDS))
        single = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32)), flat)
        return _packed(columns[3], single, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows = _encoder(tokenizer_file), []
        for batch in in_parts(batches, "text"):
            texts = batch.column("text").to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if len(rows) >= AT_ONCE:
                yield pack(rows)
                rows = []
        if rows:
            yield pack(rows)

    return run


def _pack_again(capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            pieces = table.column("pieces").combine_chunks()
            yield _packed(table.column("length").to_numpy(), pieces, capacity)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    nearly_full: float = 0.995,
) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and ``end_id``; only one longer than ``capacity`` is cut, into
    pieces of ``capacity`` and a last one.  Every piece stands whole in one sequence of at most
    ``capacity`` tokens, without gaps.  ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit numbers.  A null or empty text is a document of ``end_id``
    alone.  Rows that repeat are packed as often as they occur; null ids stay null.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    level = stored(docs.mapInArrow(_tokenise_and_pack(tokenizer_file, capacity, end_id), SEQUENCE), "packed")
    done, full = [], F.col("length") >= math.ceil(nearly_full * capacity)
    before = None
    while True:
        rest = level.where(~full)
        count = rest.count()
        tasks = math.ceil(count / AT_ONCE)
        if count < 2 or (before is not None and (tasks == 1 == before[1] or count > 0.95 * before[0])):
            done.append(level)
            break
        done.append(level.where(full))
        # A wide fan-in: what one task can hold at once is packed together.
        spread = rest.repartition(tasks, F.xxhash64("length", F.col("pieces")[0]["doc_id"]))
        level = stored(spread.mapInArrow(_pack_again(capacity), SEQUENCE), "packed")
        before = (count, tasks)
    sequences = reduce(DataFrame.unionByName, done).withColumn("sequence_id", F.monotonically_increasing_id())
    return sequences.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
