"""Line-first cleaning: drop lines that break a rule, then reject documents that lose too much.

Every line of a document is judged alone by three rules. All go by the line's
length, so that a long paragraph is not lost to a single mention:

* punctuation: at least three symbols, and more than a tenth of the line's characters;
* navigation: three or more separators such as ``|`` or ``»``, and at least one for every five words,
  as menus and flattened tables have;
* boilerplate: phrases that belong to a page's frame, such as a cookie notice, make up a fifth of
  the line's characters or more.

Lines that break a rule are removed. A document is rejected when more than
``max_removed`` of its characters went with them, or when the document-level
floor fails: fewer than 50 words, or more than half of its words inside
three-word windows that the text repeats.

NULL and empty texts have no words and are rejected. The other columns pass
through, whatever their names.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_of, words, written

SYMBOLS = "!#$%&*+/<=>?@[]^_{|}~\\"
SEPARATORS = "|»·"  # all below U+0100, where Java tests a character class in one step
# Phrases of page frames, in lower case.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "cookie policy",
    "enable javascript",
    "forgot your password",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
)
MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_REMOVED = 0.3


def occurring(text: Column, characters: str) -> Column:
    """The characters of ``text`` that are in ``characters``, in order."""
    return F.regexp_replace(text, "[^" + re.sub(r"([\\\[\]^&-])", r"\\\1", characters) + "]+", "")


def breaks_rule(line: Column, marks: Column) -> Column:
    """True for a line that fails a rule; ``marks`` holds the line's symbols and separators."""
    symbols = F.length(F.translate(marks, "»·", ""))
    separators = F.length(marks) - F.length(F.translate(marks, SEPARATORS, ""))
    phrased = reduce(Column.__or__, [F.contains(F.lower(line), F.lit(phrase)) for phrase in BOILERPLATE])
    rest = F.regexp_replace(F.lower(line), "|".join(BOILERPLATE), "")
    return (
        ((symbols >= 3) & (symbols * 10 > F.length(line)))
        | ((separators >= 3) & (separators * 5 >= F.size(words(line))))
        | (phrased & (F.length(rest) * 5 <= F.length(F.lower(line)) * 4))
    )


def sorted_windows(ws: Column, bits: Column) -> Column:
    """Every three-word window as one number, equal windows side by side.

    The lowest ``bits`` hold the window's position, the rest comes from the hash
    of its words.
    """
    starts = F.when(F.size(ws) >= 3, F.sequence(F.lit(0), F.size(ws) - 3)).otherwise(F.array().cast("array<int>"))
    return F.sort_array(
        F.transform(
            starts,
            lambda i: F.call_function("shiftleft", F.xxhash64(ws[i], ws[i + 1], ws[i + 2]), bits).bitwiseOR(i.cast("long")),
        )
    )


def repeated_positions(ws: Column, windows: Column, bits: Column) -> Column:
    """Sorted positions of the windows that the text holds more than once."""
    position = lambda w: w.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

    def same(a: Column, b: Column) -> Column:
        i, j = position(a), position(b)
        equal_hash = F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0
        return equal_hash & (ws[i] == ws[j]) & (ws[i + 1] == ws[j + 1]) & (ws[i + 2] == ws[j + 2])

    repeated = F.filter(windows, lambda w, k: same(w, F.get(windows, k - 1)) | same(w, F.get(windows, k + 1)))
    return F.sort_array(F.transform(repeated, position))


def union_length(starts: Column) -> Column:
    """Words covered by the three-word windows that begin at the sorted ``starts``."""
    added = F.transform(starts, lambda i, k: F.coalesce(F.least(F.lit(3), i - F.get(starts, k - 1)), F.lit(3)))
    return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)


def apply_rules(
    docs: DataFrame, text_column: str = "text", max_removed: float = MAX_REMOVED, prefix: str = "rule_"
) -> DataFrame:
    """Add the measures, the cleaned text and the verdict to every document.

    New columns, each named with ``prefix``: ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, removed, kept, cleaned``. They
    replace input columns of the same name.
    """
    text, p = text_of(text_column), prefix
    col = lambda name: F.col(p + name)
    # Each step is a projection of its own, so that no array is computed twice.
    lines = docs.withColumns(
        {
            f"{p}words": words(text),
            f"{p}bits": F.length(F.bin(F.length(text))),
            f"{p}lines": F.split(text, "\n"),
            f"{p}marks": F.split(occurring(text, SYMBOLS + SEPARATORS + "\n"), "\n"),
        }
    )
    judged = lines.withColumns(
        {
            f"{p}windows": sorted_windows(col("words"), col("bits")),
            f"{p}with_word": F.filter(col("lines"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            f"{p}cleaned": F.array_join(
                F.filter(col("lines"), lambda line, k: ~breaks_rule(line, col("marks")[k])), "\n"
            ),
        }
    )
    counted = judged.withColumn(f"{p}repeated", repeated_positions(col("words"), col("windows"), col("bits"))).withColumns(
        {
            f"{p}n_words": F.size(col("words")).cast("long"),
            f"{p}word_chars": F.length(F.array_join(col("words"), "")).cast("long"),
            f"{p}n_symbols": F.length(occurring(F.array_join(col("marks"), ""), "#*$%&|<>")).cast("long"),
            f"{p}n_dup_lines": (F.size(col("with_word")) - F.size(F.array_distinct(col("with_word")))).cast("long"),
            f"{p}n_repeat_words": union_length(col("repeated")),
            f"{p}removed": F.coalesce(1 - F.length(col("cleaned")) / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)),
        }
    )
    failed = (col("n_words") < MIN_WORDS) | (col("n_repeat_words") > MAX_REPEATED * col("n_words"))
    return (
        counted.withColumn(f"{p}base_failed", failed)
        .withColumn(f"{p}kept", ~col("base_failed") & (col("removed") <= max_removed))
        .drop(*(p + c for c in ("words", "lines", "marks", "windows", "bits", "with_word", "repeated")))
    )


def cleaned(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents that the rules keep, with cleaned texts and their own columns only.

    The verdicts are written before they filter: a filter on them would
    otherwise be planned as one expression that repeats every measure.
    """
    judged = apply_rules(docs, text_column, **options).withColumn(text_column, F.col("rule_cleaned"))
    return written(judged.select(*docs.columns, "rule_kept"), "judged").where("rule_kept").select(*docs.columns)
