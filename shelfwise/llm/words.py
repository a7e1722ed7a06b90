"""Words and word shingles of Arrow text columns, as flat arrays.

The functions work on a whole batch of texts at once: every word of the batch stands in one
flat array, and ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

BATCH_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def in_parts(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, so that memory use doesn't
    follow the length of the texts (a longer text makes a batch of its own)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The white-space separated words of all texts, and the bounds of each text (null: none)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    bounds = np.concatenate(([0], np.cumsum(real)))[lists.offsets.to_numpy()]
    return flat.filter(pa.array(real)), bounds


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser (splitmix64): spreads every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    if not len(coded):
        return np.zeros(0, np.uint64)
    distinct = hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy()]


def shingles(word_hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text each belongs to.

    A text with fewer words, but not none, is one shingle.
    """
    counts = np.diff(bounds)
    rolled = rolling(word_hashes, width)
    texts = np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, 0))
    first = np.repeat(bounds[:-1] - np.cumsum(np.maximum(counts - width + 1, 0))
                      + np.maximum(counts - width + 1, 0), np.maximum(counts - width + 1, 0))
    out = rolled[first + np.arange(len(texts))] if len(texts) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            inside = counts[short] > k
            whole[inside] = whole[inside] * _ODD + word_hashes[bounds[short[inside]] + k]
        out = np.concatenate([out, mixed(whole + counts[short].astype(np.uint64))])
        texts = np.concatenate([texts, short])
    return out, texts


def rolling(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on (across texts; callers keep to bounds)."""
    n = max(len(word_hashes) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _ODD + word_hashes[k : k + n]
    return mixed(out)


def bags(found: np.ndarray, texts: np.ndarray, n_texts: int) -> list[bytes]:
    """Each text's shingles as sorted hashes; the n-th copy of a shingle has a hash of its own, which
    makes overlaps of multisets overlaps of sets."""
    order = np.lexsort((found, texts))
    found, texts = found[order], texts[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (texts[1:] != texts[:-1])
    starts = np.flatnonzero(new)
    copy = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    found = mixed(found + copy.astype(np.uint64) * _ODD)
    ends = np.searchsorted(texts, np.arange(n_texts + 1))
    return [np.sort(found[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, similarity): the weighted Jaccard similarity of the bags ``left`` and ``right``."""
    for batch in in_parts(batches, "left"):
        out = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right)])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(shared / (len(both) - shared))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(out, pa.float64())], names=["a", "b", "similarity"]
        )
