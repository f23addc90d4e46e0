"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression over the whole text.  A rule is
a row of :data:`RULES`: a measure and the range in which it must lie.  Ranges
are wide, so that prose of any supported language passes and only boilerplate,
symbol soup and repetitive text go.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaloop.llm.words import SPACE_CLASS

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"
#: More elements than any array holds; a greater length would overflow in slice().
_ALL = 1 << 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from had has have he her his in is it not of on or she that the they this to was were "
    "which will with you auf auch aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im "
    "ist mit nach nicht sich sie sind und von war wie wird zu zum zur au aux avec ce cette dans de du elle en est et il "
    "ils je la le les leur mais ne nous ont ou par pas plus pour que qui sa se ses son sont sur un une vous al como con "
    "del el ella ellos entre esta este ha hay las lo los más muy no o para pero por ser si sin sobre su sus todo una y ya"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``, both included."""

    measure: str
    least: float
    most: float


RULES = (
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("stop_word_share", 0.01, 1.0),
    Rule("duplicate_line_share", 0.0, 0.5),
    Rule("ellipsis_line_share", 0.0, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _joined_with_later(hashes: Column, distance: int) -> Column:
    """Hash of each element with the one ``distance`` places on."""
    return _let(
        hashes, lambda h: F.zip_with(h, F.slice(h, distance + 1, _ALL), lambda a, b: F.xxhash64(a, b))
    )


def _covered(starts: Column) -> Column:
    """Words that windows with these ascending first words cover."""
    steps = F.zip_with(starts, F.slice(starts, 2, _ALL), lambda a, b: F.least(F.lit(WINDOW_WORDS), b - a))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)


def _repeated_starts(placed: Column) -> Column:
    """First words of the windows that share their hash, from (hash, place) in order."""
    pairs = F.zip_with(
        placed,
        F.slice(placed, 2, _ALL),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    return F.array_sort(F.array_distinct(F.flatten(pairs)))


def _words_in_repeats(words: Column) -> Column:
    """Words that lie in eight-word windows found twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for distance in (1, 2, 4):
        hashes = _joined_with_later(hashes, distance)
    windows = _let(hashes, lambda h: F.slice(h, 1, F.greatest(F.lit(0), F.size(h) - (WINDOW_WORDS - 1))))

    def count(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(_let(placed, _repeated_starts), _covered)
        return F.when(F.size(F.array_distinct(w)) < F.size(w), repeated).otherwise(F.lit(0).cast("long"))

    return _let(windows, count)


def _counts(text: Column, words: Column, lines: Column) -> Column:
    """All counts of one text."""
    ellipsis = rf"(?:\.\.\.|…)[{SPACE_CLASS}]*\z"
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(lines, lambda line: line.rlike(ellipsis))).cast("long").alias("n_ellipsis_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _words_in_repeats(words).alias("n_repeat_words"),
    )


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts and the ratios that rules refer to in the struct ``quality``.

    A null text counts as empty.  Ratios of a text without words or lines are 0.
    The counts come out of a generator, through which the optimiser neither
    repeats nor pushes them: a filter on them doesn't compute them again.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE_CLASS}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    counts = _let(words, lambda w: _let(lines, lambda n: _counts(text, w, n)))
    counted = docs.select("*", F.explode(F.array(counts)).alias("quality"))

    def share(part: str, whole: str) -> Column:
        part, whole = F.col(f"quality.{part}"), F.col(f"quality.{whole}")
        return F.when(whole > 0, part / whole).otherwise(0.0)

    ratios = {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "ellipsis_line_share": share("n_ellipsis_lines", "n_lines"),
    }
    quality = F.col("quality")
    for name, ratio in ratios.items():
        quality = quality.withField(name, ratio)
    return counted.withColumn("quality", quality)


def with_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the struct ``quality``: measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words and texts in which more
    than 30 % of the words lie in eight-word windows that occur twice or more.
    ``kept`` also asks for every rule of the table.  Empty and null texts fail.
    """
    q = "quality."
    passed = reduce(
        lambda a, b: a & b, [F.col(q + r.measure).between(r.least, r.most) for r in rules], F.lit(True)
    )
    failed = (F.col(q + "n_words") < MIN_WORDS) | (
        100 * F.col(q + "n_repeat_words") > MAX_REPEAT_PERCENT * F.col(q + "n_words")
    )
    quality = F.col("quality").withField("base_failed", failed).withField("kept", ~failed & passed)
    return measures(docs.drop("quality")).withColumn("quality", quality)


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: doc_id, every measure, ``base_failed`` and ``kept``."""
    return with_verdicts(docs.select("doc_id", "text"), rules).select("doc_id", "quality.*")
