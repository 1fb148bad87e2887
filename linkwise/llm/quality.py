"""Text quality rules as one Spark projection.

A rule is a row of a threshold table: a measure of the text and the range in
which the text passes. :func:`score_quality` compiles the table into plain
column expressions, so a corpus is judged in a single pass without a shuffle
and without user functions. A null text counts as empty.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "der", "die", "und", "das", "zu", "von",
              "le", "la", "les", "de", "des", "et", "un", "une", "el", "que", "y", "en", "los", "las")
_STOP_FORMS = tuple(f for w in STOP_WORDS for f in (w, w.capitalize()))


class Rule(NamedTuple):
    """A text of at least ``from_words`` words passes when ``low <= measure <= high``.

    None leaves that side open; shorter texts pass, as their ratios say little.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbol_ratio", None, 0.05),
    Rule("stop_word_ratio", 0.01, None, from_words=100),
    Rule("dup_line_ratio", None, 0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body refers to it repeatedly."""
    return F.transform(F.array(value), body)[0]


def _shifted(a: Column, by: int) -> Column:
    """The array moved by one place (by = 1: next elements, -1: previous ones), padded with null."""
    return F.slice(a, 2, F.size(a)) if by > 0 else F.concat(F.array(F.lit(None)), a)


def repeated_window_words(words: Column, n: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text, first one included.

    Windows are compared by 64-bit hashes. Only texts with a repeated window
    take the sorting path.
    """
    starts = F.sequence(F.lit(0), n - WINDOW)
    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)),
                  lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            after = F.zip_with(s, _shifted(s, 1), lambda a, b: F.struct(
                a["h"].alias("h"), a["i"].alias("i"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("same")))
            both = F.zip_with(after, F.transform(_shifted(s, -1), lambda x: x["h"]), lambda a, b: F.when(
                a["same"] | F.coalesce(a["h"] == b, F.lit(False)), a["i"]))
            return F.array_sort(F.filter(both, lambda i: i.isNotNull()))

        def total(p: Column) -> Column:
            steps = F.zip_with(p, _shifted(p, 1), lambda a, b: F.when(
                a.isNotNull(), F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))).otherwise(0))
            return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

        return _let(_let(placed, repeats), total)

    found = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(n <= WINDOW, 0).otherwise(found).cast("long")


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one condition on the measure columns."""
    passed = F.lit(True)
    for r in rules:
        short = F.col("n_words") < r.from_words
        if r.low is not None:
            passed = passed & (short | (F.col(r.measure) >= r.low))
        if r.high is not None:
            passed = passed & (short | (F.col(r.measure) <= r.high))
    return passed


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: counts, ratios, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    repeated five-word windows. ``kept``: the base holds and so does every
    rule. Ratios of a text without words are 0. Other input columns are
    ignored, whatever their names; repeated rows are judged each on its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.btrim(text, F.lit(WHITE))
    none = F.array().cast("array<string>")
    d = docs.select(
        F.col(id_col).alias("doc_id"),
        F.when(bare == "", none).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    n = F.size("words")
    d = d.select(
        "doc_id", n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), n).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(*_STOP_FORMS))).alias("n_stop"))
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    d = d.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "word_chars").alias("symbol_ratio"),
        share("n_stop", "n_words").alias("stop_word_ratio"),
        share("n_dup_lines", "n_lines").alias("dup_line_ratio"))
    return d.withColumn("kept", ~F.col("base_failed") & compile_rules(rules))
