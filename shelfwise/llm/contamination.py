"""Benchmark passages inside training documents, found with suffix arrays of the training text.

Each batch of documents is a shard: the words that occur in the benchmark at all become numbers,
stretches of such words long enough to hold a match make a suffix array, and every suffix of every
benchmark item is looked up in it by binary search.  Matches that continue each other join into
the longest verbatim match.  No row moves between machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .words import in_parts, split_words

BLOCK_BYTES = 32 << 20  # benchmark text sent to the executors at once; more takes further passes
MATCH = "struct<item_id:string,item_word:long,doc_word:long,n_words:long>"
ADDED = {"n_words": "long", "hit_spans": "array<long>", "matches": f"array<{MATCH}>"}

# Bytes of words (digits, letters and all of non-ASCII) stay, A-Z in lower case; others part words.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[0x30:0x3A] = range(0x30, 0x3A)
_FOLD[0x61:0x7B] = range(0x61, 0x7B)
_FOLD[0x41:0x5B] = range(0x61, 0x7B)
_FOLD[0x80:] = range(0x80, 256)


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased alphanumeric words of all texts and their bounds (null: none)."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    folded = _FOLD[np.frombuffer(data or b"", np.uint8)]
    return split_words(
        pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, pa.py_buffer(folded)], offset=texts.offset)
    )


class Benchmark:
    """Items of a benchmark as numbered words, with the suffixes to look up."""

    def __init__(self, item_ids: list[str], texts: list[str], width: int):
        words, bounds = plain_words(pa.array(texts, pa.string()))
        coded = words.dictionary_encode()
        self.vocabulary, codes = coded.dictionary, coded.indices.to_numpy()
        sizes = np.diff(bounds)
        self.item_ids = item_ids
        self.searches = []  # (window length, windows as rows of word numbers, item, first word)
        for length in sorted(set(np.minimum(sizes[sizes > 0], width).tolist())):
            items = np.flatnonzero(sizes >= width if length == width else sizes == length)
            starts = np.concatenate([np.arange(bounds[i], bounds[i + 1] - length + 1) for i in items])
            owner = np.repeat(items, sizes[items] - length + 1)
            self.searches.append(
                (length, codes[starts[:, None] + np.arange(length)], owner, starts - bounds[owner])
            )
        self.shortest = min((s[0] for s in self.searches), default=0)


def _blocks(benchmark: DataFrame, width: int) -> Iterator[Benchmark]:
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Benchmark(ids, texts, width)
            ids, texts, size = [], [], 0
    yield Benchmark(ids, texts, width)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` or more numbers from there on, by rank doubling."""
    ranks = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    order, reach = np.argsort(ranks, kind="stable"), 1
    while reach < depth:
        after = np.zeros(len(ranks), np.int64)
        after[:-reach] = ranks[reach:] + 1
        keys = ranks * (len(ranks) + 1) + after
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        ranks[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        reach *= 2
        if ranks[order[-1]] == len(ranks) - 1:
            break
    return order


def _compare(codes: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """-1, 0 or 1: how the numbers from each start on compare with each window."""
    differ = codes[starts[:, None] + np.arange(windows.shape[1])] - windows
    first = (differ != 0).argmax(axis=1)
    return np.sign(differ[np.arange(len(differ)), first])


def _ranges(codes: np.ndarray, order: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the part of the suffix array that begins with it."""
    ends = []
    for beyond in (0, 1):
        low = np.zeros(len(windows), np.int64)
        high = np.full(len(windows), len(order), np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            before = _compare(codes, order[np.minimum(middle, len(order) - 1)], windows) < beyond
            open_ = low < high
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        ends.append(low)
    return ends[0], ends[1]


def _occurrences(words: pa.Array, bounds: np.ndarray, benchmark: Benchmark) -> np.ndarray:
    """Rows (word position, item, item's word, window length) of every window's every occurrence."""
    codes = pc.fill_null(pc.index_in(words, value_set=benchmark.vocabulary), -1).to_numpy(zero_copy_only=False)
    known = np.flatnonzero(codes >= 0)
    parted = np.ones(len(known), bool)
    parted[1:] = (np.diff(known) > 1) | np.isin(known[1:], bounds)
    runs = np.flatnonzero(parted)
    sizes = np.diff(np.append(runs, len(known)))
    long = sizes >= max(benchmark.shortest, 1)
    at = known[np.repeat(long, sizes)]
    if not len(at):
        return np.zeros((0, 4), np.int64)
    # Stretches stand one after another, each followed by a number that no window has.
    text = np.full(len(at) + int(long.sum()) + max(s[0] for s in benchmark.searches), -1, np.int64)
    place = np.arange(len(at)) + np.repeat(np.arange(long.sum()), sizes[long])
    text[place] = codes[at]
    origin = np.zeros(len(text), np.int64)
    origin[place] = at
    order = suffix_array(text, max(s[0] for s in benchmark.searches))
    order = order[order < len(at) + long.sum()]
    found = []
    for length, windows, items, item_words in benchmark.searches:
        low, high = _ranges(text, order, windows)
        many = high - low
        which = np.repeat(np.arange(len(windows)), many)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many) + low[which]
        found.append(
            np.stack([origin[order[rank]], items[which], item_words[which], np.full(len(which), length)], axis=1)
        )
    return np.concatenate(found)


def _longest(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (text, item, item's word, text's word, words) of the longest match per text and item."""
    found = found[np.lexsort((found[:, 0], found[:, 0] - found[:, 2], found[:, 1]))]
    position, item, item_word, length = found.T
    text = np.searchsorted(bounds, position, "right") - 1
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(position) != 1) | (np.diff(item_word) != 1) | (np.diff(item) != 0) | (np.diff(text) != 0)
    starts = np.flatnonzero(new)
    words = np.diff(np.append(starts, len(found))) + length[starts] - 1
    rows = np.stack([text[starts], item[starts], item_word[starts], position[starts] - bounds[text[starts]], words], 1)
    rows = rows[np.lexsort((rows[:, 3], -rows[:, 4], rows[:, 1], rows[:, 0]))]
    first = np.ones(len(rows), bool)
    first[1:] = (np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 1]) != 0)
    return rows[first]


def _search(benchmark: Benchmark, text_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, text_column):
            words, bounds = plain_words(batch.column(text_column))
            found = _occurrences(words, bounds, benchmark)
            spans, matches = (batch.column(c).to_pylist() for c in ("hit_spans", "matches"))
            texts = np.searchsorted(bounds, found[:, 0], "right") - 1
            for text in np.unique(texts).tolist():
                own = found[texts == text] - [bounds[text], 0, 0, 0]
                edges = np.zeros(int(bounds[text + 1] - bounds[text]) + 1, np.int64)
                for start, end in zip(spans[text][::2], spans[text][1::2], strict=True):
                    edges[start] += 1
                    edges[end] -= 1
                np.add.at(edges, own[:, 0], 1)
                np.add.at(edges, own[:, 0] + own[:, 3], -1)
                hit = np.concatenate(([0], np.cumsum(edges) > 0)).astype(np.int8)
                spans[text] = np.flatnonzero(np.diff(hit)).tolist()
            for text, item, item_word, doc_word, n_words in _longest(found, bounds).tolist():
                matches[text].append(
                    {"item_id": benchmark.item_ids[item], "item_word": item_word, "doc_word": doc_word, "n_words": n_words}
                )
            added = [
                pa.array(np.diff(bounds), pa.int64()),
                pa.array(spans, batch.schema.field("hit_spans").type),
                pa.array(matches, batch.schema.field("matches").type),
            ]
            kept = [name for name in batch.schema.names if name not in ADDED]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), *added], names=[*kept, *ADDED]
            )

    return run


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    width: int = 10,
) -> DataFrame:
    """``docs`` with the benchmark passages each text repeats word for word.

    A window is ``width`` consecutive words of an item; an item of fewer words, but not none, is
    one window.  Added columns, which replace those of the same name: ``n_words`` (long);
    ``hit_spans``, word positions [from, to, from, to, ...] that lie inside an occurrence of a
    window, as sorted spans; ``matches``, per item found its longest match and both places.
    Null and empty texts have no words and no hits.  Items without an id are ignored; rows of an
    item that repeat, or share an id, count as one item.
    """
    columns = [c for c in docs.columns if c not in ADDED]
    out = docs.select(
        *columns, *(F.array().cast(kind).alias(c) if c != "n_words" else F.lit(0).cast(kind).alias(c)
                    for c, kind in ADDED.items())
    )
    items = benchmark.select(F.col(item_id_column).cast("string"), F.col(item_text_column)).dropna()
    for block in _blocks(items, width):
        out = out.mapInArrow(_search(block, text_column), out.schema)
    return out


def n_hit_words() -> F.Column:
    """Words inside any occurrence, from ``hit_spans``."""
    return F.aggregate(
        F.transform("hit_spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x
    )


def found_items() -> F.Column:
    """Sorted ids of the items found, from ``matches``."""
    return F.sort_array(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage."""
    found = benchmark_matches(docs, benchmark, text_column).where(F.size("matches") == 0)
    return found.select(*[c for c in found.columns if c in docs.columns and c not in ADDED])
