"""Rule-based text quality: a table of thresholds compiled into one Spark projection.

Everything is built-in Spark expressions over the row at hand; no shuffle, no user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he at this are or his from "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur "
    "el los del se las por con no una su para al es lo como y"
).split()


class Rule(NamedTuple):
    """Documents pass when ``low <= metric <= high`` (None: unbounded, NULL metric: passes)."""

    name: str
    metric: str
    low: float | None
    high: float | None


RULES = (
    Rule("too_few_words", "n_words", 50, None),
    Rule("repeated_phrases", "repeat_ratio", None, 0.5),
    Rule("odd_word_length", "mean_word_length", 2, 14),
    Rule("symbols", "symbol_ratio", None, 0.1),
    Rule("shouting", "exclamation_ratio", None, 0.2),
    Rule("no_function_words", "stop_word_ratio", 0.02, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.3),
)


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _repeated(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, counted once per place.

    A window is one long: the upper 40 bits of its hash over its place.  Sorting brings equal
    windows together; neighbours that agree in the hash are repeats.
    """
    place_bits = 24
    hash_mask = -(1 << place_bits)
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.lit(hash_mask))
        .bitwiseOR(i.cast("long")),
    )

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.lit(hash_mask)) == 0, F.lit(False))

    def places(ordered: Column) -> Column:
        found = F.filter(
            ordered, lambda w, i: same(w, F.get(ordered, i - 1)) | same(w, F.get(ordered, i + 1))
        )
        return F.sort_array(F.transform(found, lambda w: w.bitwiseAND(F.lit((1 << place_bits) - 1))))

    covered = F.aggregate(
        _with(F.sort_array(windows), places),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(-3).cast("long").alias("last")),
        lambda seen, at: F.struct(
            (seen["total"] + F.least(F.lit(3).cast("long"), at - seen["last"])).alias("total"), at.alias("last")
        ),
        lambda seen: seen["total"],
    )
    return covered


def _count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts over one text; null and blank texts have no words, lines or symbols."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))).alias("n_stop_words"),
        )

    words = F.filter(F.split(text, GAPS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.char_length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    counted = _with(words, of_words)
    in_lines = _with(
        lines,
        lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup")),
    )
    return F.struct(
        counted.alias("words"),
        in_lines.alias("lines"),
        F.char_length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, "!").alias("n_exclamations"),
    )


def verdict(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of all counts and ratios of one text, ``failed_rules`` and ``kept``."""

    def judged(m: Column) -> Column:
        n = m["words"]["n_words"]
        found = {
            "n_words": n,
            "word_chars": m["word_chars"],
            "n_symbols": m["n_symbols"],
            "n_dup_lines": m["lines"]["n_dup"].cast("long"),
            "n_repeat_words": m["words"]["n_repeat_words"],
            "mean_word_length": F.try_divide(m["word_chars"], n),
            "symbol_ratio": F.try_divide(m["n_symbols"], n),
            "exclamation_ratio": F.try_divide(m["n_exclamations"], n),
            "stop_word_ratio": F.try_divide(m["words"]["n_stop_words"], n),
            "repeat_ratio": F.try_divide(m["words"]["n_repeat_words"], n),
            "dup_line_ratio": F.try_divide(m["lines"]["n_dup"], m["lines"]["n_lines"]),
        }

        def broken(rule: Rule) -> Column:
            outside = F.lit(False)
            if rule.low is not None:
                outside = outside | (found[rule.metric] < rule.low)
            if rule.high is not None:
                outside = outside | (found[rule.metric] > rule.high)
            return F.when(outside, F.lit(rule.name))

        failed = F.array_compact(F.array(*[broken(rule) for rule in rules]))
        return F.struct(
            *[metric.alias(name) for name, metric in found.items()],
            failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept"),
        )

    return _with(measures(text), judged)


def quality_rules(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with its counts, ratios, ``failed_rules`` (array of rule names) and ``kept``.

    Added: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), mean_word_length,
    symbol_ratio, exclamation_ratio, stop_word_ratio, repeat_ratio, dup_line_ratio (double).
    Columns of ``docs`` with these names are replaced.  Ratios of texts without words are null;
    such texts fail for having too few words.
    """
    held = "verdict"
    while held in docs.columns:
        held += "_"
    judged = docs.withColumn(held, verdict(F.col(text_column), rules))
    added = judged.select(f"{held}.*").columns
    return judged.select(*[c for c in docs.columns if c not in added], f"{held}.*")


def passing(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule."""
    return docs.where(verdict(F.col(text_column), rules)["kept"])
