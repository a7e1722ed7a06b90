"""Toxicity scores from a weighted lexicon matched in one pass over the text.

Texts are folded first: look-alike letters of other scripts, accents and digits written for letters
become plain letters, everything else a space.  The lexicon holds word stems that labelled toxic
documents use and clean ones do not, weighted by log-odds; words and phrases that only clean
documents use are exceptions, which cancel the stems inside them.  One Aho-Corasick automaton finds
both.  The weight found, taken relative to the text's length, gives a probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .words import in_parts

# Digits and signs written for letters, and letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("0134578@", "oieastba", strict=True)) | dict(
    zip("авекмнорстухіјѕԁɡαεικνορτυχ", "abekmhopctyxijsdgaeiknoptux", strict=True)
)
# Harmless phrases that contain words of many lexicons.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "pathetic fallacy")
STEMS = range(4, 7)
MIN_EVIDENCE = 20.0  # likelihood ratio (G squared) that a stem needs


class _Fold(dict):
    """Translation table that works out each character once."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = LOOK_ALIKES.get(char, char)
        parts = [c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c)]
        self[code] = out = "".join(LOOK_ALIKES.get(c, c) if c.isalnum() else " " for c in parts)
        return out


def folded_words(text: str, table: _Fold) -> list[str]:
    return text.translate(table).split()


class Lexicon(NamedTuple):
    """Stems with their weights, exceptions, and the curve from weight and length to probability."""

    stems: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)


class Matcher:
    def __init__(self, lexicon: Lexicon):
        self.fold, self.curve = _Fold(), lexicon.curve
        self.automaton = ahocorasick.Automaton()
        for stem, weight in lexicon.stems.items():
            self.automaton.add_word(f" {stem}", (len(stem), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        self.automaton.make_automaton()

    def found(self, words: list[str]) -> list[tuple[int, float]]:
        """(place, weight) of the stems outside exceptions, in the words joined by spaces."""
        if not len(self.automaton):
            return []
        hits, excused = [], []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                excused.append((end - length, end))
            else:
                hits.append((end - length + 1, weight))
        return [(at, w) for at, w in hits if not any(a <= at <= b for a, b in excused)]

    def features(self, text: str | None) -> tuple[float, float, int]:
        """(total weight, weight relative to length, stems found)."""
        words = folded_words(text or "", self.fold)
        hits = self.found(words)
        total = sum(weight for _, weight in hits)
        return math.log1p(total), math.log1p(100 * total / len(words)) if words else 0.0, len(hits)

    def probability(self, total: float, relative: float) -> float:
        base, a, b = self.curve
        return 1 / (1 + math.exp(-(base + a * total + b * relative)))


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct word stems of each labelled text."""
    fold = _Fold()
    for batch in in_parts(batches, "text"):
        stems, toxic = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            own = {word[:n] for word in set(folded_words(text or "", fold)) for n in STEMS if len(word) >= n}
            stems += own
            toxic += [label] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array(toxic, pa.int32())], names=["stem", "toxic"])


def _words_of(stems: dict[str, float]) -> Callable:
    """The words of each labelled text that begin with a lexicon stem."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = _Fold()
        for batch in in_parts(batches, "text"):
            words, toxic = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                own = [w for w in set(folded_words(text or "", fold)) if any(w[:n] in stems for n in STEMS)]
                words += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int32())], names=["word", "toxic"])

    return run


def learn_lexicon(labelled: DataFrame, max_documents: int = 5000, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Fits a lexicon to ``labelled`` (text, toxic 0/1).

    It reads at most about ``max_documents`` distinct texts, chosen by hash; rows without a label
    are ignored.  Without toxic or without clean texts the lexicon is empty and scores are constant.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("text", F.col("toxic").cast("int"))
    n = labelled.count()
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < math.ceil(1e6 * min(1.0, max_documents / max(n, 1)))
    sample = labelled.where(share).dropDuplicates(["text"]).cache()
    try:
        clean, bad = (sample.where(F.col("toxic") == label).count() for label in (0, 1))
        if not clean or not bad:
            return Lexicon({}, exceptions, (math.log((bad + 0.5) / (clean + 0.5)), 0.0, 0.0))
        stems = _select_stems(sample, clean, bad)
        innocent = sample.mapInArrow(_words_of(stems), "word string, toxic int").groupBy("word").agg(
            F.sum("toxic").alias("bad"), F.count("*").alias("n")
        ).where("bad = 0 and n >= 2")
        lexicon = Lexicon(stems, (*exceptions, *(row.word for row in innocent.collect())))
        scored = sample.select("toxic", "text").mapInArrow(_features(lexicon, ["toxic"]), "toxic int, total double, relative double, n_hits long")
        rows = np.array(scored.select("total", "relative", "toxic").collect(), float)
        return lexicon._replace(curve=_fit_curve(rows[:, :2], rows[:, 2]))
    finally:
        sample.unpersist()


def _select_stems(sample: DataFrame, clean: int, bad: int) -> dict[str, float]:
    """The shortest stems that toxic texts use far more than their share explains."""
    counts = sample.mapInArrow(_stems, "stem string, toxic int").groupBy("stem").agg(
        F.sum("toxic").alias("b"), F.count("*").alias("n")
    )
    rate = bad / (bad + clean)
    b, n = F.col("b"), F.col("n")
    evidence = 2 * (b * F.log(b / (n * rate)) + F.when(n > b, (n - b) * F.log((n - b) / (n * (1 - rate)))).otherwise(0))
    odds = F.log(((b + 0.5) / (bad + 1)) / ((n - b + 0.5) / (clean + 1)))
    found = counts.where((b >= 3) & (b > 0.7 * n) & (evidence >= MIN_EVIDENCE)).select("stem", odds.alias("weight"))
    stems: dict[str, float] = {}
    for stem, weight in sorted(found.orderBy(F.desc("weight")).limit(5000).collect(), key=lambda r: len(r.stem)):
        if not any(stem[:k] in stems for k in STEMS):
            stems[stem] = weight
    return stems


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a small ridge that keeps separable data finite."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = np.diag([1e-3, 0.05, 0.05])
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ beta)
    return tuple(beta.tolist())


def _features(lexicon: Lexicon, kept: list[str], scored: bool = False) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in in_parts(batches, "text"):
            found = [matcher.features(text) for text in batch.column("text").to_pylist()]
            total, relative, n_hits = (list(c) for c in zip(*found, strict=True))
            if scored:
                values = {"score": pa.array([matcher.probability(a, b) for a, b in zip(total, relative, strict=True)], pa.float64())}
            else:
                values = {"total": pa.array(total, pa.float64()), "relative": pa.array(relative, pa.float64())}
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *values.values(), pa.array(n_hits, pa.int64())], names=[*kept, *values, "n_hits"]
            )

    return run


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, score, n_hits) per row: the probability that the text is toxic, and the lexicon
    stems found.  Null and empty texts score as texts without any stem."""
    texts = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    schema = T.StructType(
        [texts.schema[id_column], T.StructField("score", T.DoubleType()), T.StructField("n_hits", T.LongType())]
    )
    return texts.mapInArrow(_features(lexicon, [id_column], scored=True), schema)
