"""Exact token counts of every prefix of a text, for budgets and truncation without re-encoding.

A byte-pair encoder joins neighbouring pieces only when the vocabulary holds the joined piece, so
a text falls apart into chunks at every place no vocabulary piece spans.  Inside a chunk the count
of each prefix follows by dynamic programming: the encoding of a prefix is the encoding of a
shorter one plus one last piece, and that piece is the only one which, encoded together with the
piece before it, stays as it is.  Each distinct chunk of a batch is worked out once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from sentencepiece import SentencePieceProcessor

from .words import in_parts

SPACE = "▁"  # how the vocabulary writes a space
KEPT = 400_000  # chunks and piece pairs remembered by a worker before it starts anew


class PrefixCounter:
    """Prefix token counts under a sentencepiece byte-pair model with byte fallback."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        plain = [
            i for i in range(size)
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        ]
        self.pieces = {self.model.id_to_piece(i) for i in plain}
        self.longest = max(map(len, self.pieces))
        self.spanned = {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.lead = len(self.model.encode("\n"))
        self.known: dict[str, bytes] = {}
        self.stays: dict[tuple[str, str], bool] = {}

    def chunks(self, text: str) -> list[str]:
        """The text with its leading space mark, cut before each run of spaces and, in long runs
        without any, wherever no piece spans the cut."""
        found = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        if max(map(len, found)) <= 4 * self.longest:
            return found
        out = []
        for chunk in found:
            cuts = [i for i in range(1, len(chunk)) if chunk[i - 1 : i + 1] not in self.spanned]
            out += [chunk[a:b] for a, b in zip([0, *cuts], [*cuts, len(chunk)], strict=True)]
        return out

    def tables(self, texts: list[str]) -> list[bytes]:
        """For each text the change of its token count with each character, as signed bytes; the
        leading space mark has the first."""
        chunked = [self.chunks(text) if text else [] for text in texts]
        if len(self.known) > KEPT:
            self.known.clear()
        self._learn(set().union(*chunked).difference(self.known))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in chunked]

    def _follows(self, before: str, piece: str) -> bool:
        """Whether the encoder leaves ``piece`` whole after ``before`` (empty: nothing can join)."""
        key = (before, piece)
        found = self.stays.get(key)
        if found is None:
            if len(self.stays) > KEPT:
                self.stays.clear()
            # A line feed keeps the encoder's own leading space away from the pair.
            got = self.model.encode("\n" + before + piece, out_type=str)
            found = self.stays[key] = got[self.lead :] == ([before, piece] if before else [piece])
        return found

    def _learn(self, chunks: set[str]) -> None:
        """Works out new chunks in sorted order, each from where it parts from the one before."""
        before, counts, last, steps = "", [0], [""], bytearray()
        for chunk in sorted(chunks):
            same = 0
            for a, b in zip(before, chunk):
                if a != b:
                    break
                same += 1
            del counts[same + 1 :], last[same + 1 :], steps[same:]
            for end in range(same + 1, len(chunk) + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = chunk[start:end]
                    if piece in self.pieces and self._follows(last[start], piece):
                        count = counts[start] + 1
                        break
                else:  # the last character is not in the vocabulary: a token for each of its bytes
                    count, piece = counts[-1] + len(chunk[end - 1].encode()), ""
                steps.append((count - counts[-1]) & 255)
                counts.append(count)
                last.append(piece)
            self.known[chunk] = bytes(steps)
            before = chunk


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PrefixCounter:
    """One per worker process, which keeps the chunks it knows from one task to the next."""
    return PrefixCounter(model_file)


def _count(model_file: str, text_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in in_parts(batches, text_column):
            tables = counter.tables(batch.column(text_column).to_pylist())
            totals = [int(np.frombuffer(table, np.int8).sum(dtype=np.int64)) for table in tables]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(totals, pa.int64()), pa.array(tables, pa.binary())],
                names=[*batch.schema.names, "n_tokens", "token_steps"],
            )

    return run


def token_counts(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (long) and ``token_steps`` (binary), which replace columns of
    those names.

    ``token_steps`` holds one signed byte for a leading space mark and one for each character: the
    change of the token count, so that the first ``i + 1`` bytes add up to the tokens of the text's
    first ``i`` characters (see ``prefix_tokens`` and ``fitting_prefix``).  Counts are without
    begin and end tokens.  A null or empty text has 0 tokens and an empty table.
    """
    docs = docs.drop("n_tokens", "token_steps")
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("token_steps", T.BinaryType())]
    return docs.mapInArrow(_count(model_file, text_column), T.StructType([*docs.schema.fields, *added]))


def prefix_tokens(token_steps: bytes, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` characters."""
    if not token_steps or n_chars <= 0:
        return 0
    return int(np.frombuffer(token_steps, np.int8)[: n_chars + 1].sum(dtype=np.int64))


def fitting_prefix(token_steps: bytes, budget: int) -> int:
    """The most characters whose tokens fit into ``budget``."""
    counts = np.cumsum(np.frombuffer(token_steps, np.int8), dtype=np.int64)[1:]
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def over_budget(limit: int) -> F.Column:
    """Whether a counted document has more than ``limit`` tokens."""
    return F.col("n_tokens") > limit
