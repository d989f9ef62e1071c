"""Statistics of one text as Spark column expressions, all evaluated inside the scan's stage.

``with_text_counts`` adds the counts that the quality rules and the quality
classifier share. A word is a run of characters other than space, tab, line
feed, vertical tab, form feed and carriage return; a NULL text has no words.
Nothing is exploded or shuffled: a document's words stay in one array, so the
memory of a row grows with its own text only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def lines_of(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NOT_SPACE))


def window_hashes(words: Column) -> Column:
    """A 64-bit hash of every run of five consecutive words, made from the hashes of the words."""

    def windows(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))

    return let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def covered_by_repeats(hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice, each word counted once.

    Windows are sorted by hash so that equal ones are neighbours; the positions
    of the repeated ones, in order, then add five words each, less the overlap
    with the window before.
    """

    def repeated(ordered: Column) -> Column:
        same = lambda p, at: F.coalesce(F.get(ordered, at)["h"] == p["h"], F.lit(False))
        return F.filter(ordered, lambda p, k: same(p, k - 1) | same(p, k + 1))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    positions = F.sort_array(F.transform(let(ordered, repeated), lambda p: p["i"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    return F.aggregate(
        positions,
        start,
        lambda acc, i: F.struct(
            i.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("total")
        ),
        lambda acc: acc["total"],
    )


def n_repeat_words(hashes: Column) -> Column:
    """Words in five-word windows that occur twice or more in the text, the first occurrence included.

    ``hashes`` should be a column of its own: outside lambdas Spark compiles
    the search for repeats, which most texts don't have, into a primitive hash set.
    """
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(repeats, covered_by_repeats(hashes)).otherwise(0).cast("long")


WORD_COUNTS = {"n_words": F.size, "word_chars": lambda words: F.length(F.array_join(words, ""))}


def with_text_counts(
    docs: DataFrame, text: str = "text", more: dict[str, Callable[[Column], Column]] | None = None
) -> DataFrame:
    """Add one long column per count; input columns of those names are replaced.

    n_words, word_chars (code points in words), n_repeat_words, n_symbols
    (``#*$%&|<>``), n_lines and n_dup_lines (lines with a word; those equal to an
    earlier line). ``more`` names further counts as functions of the word array.
    The text is split once; the word array lives only while its row is read.
    """
    counts = WORD_COUNTS | (more or {})
    by_word = let(
        words_of(F.col(text)),
        lambda words: F.struct(
            window_hashes(words).alias("windows"), *[f(words).cast("long").alias(k) for k, f in counts.items()]
        ),
    )
    by_line = let(
        lines_of(F.col(text)),
        lambda lines: F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        ),
    )
    counted = docs.withColumns({"_by_word": by_word, "_by_line": by_line})
    return counted.withColumns(
        {k: F.col(f"_by_word.{k}") for k in counts}
        | {"n_repeat_words": n_repeat_words(F.col("_by_word.windows"))}
        | {k: F.col(f"_by_line.{k}") for k in ("n_lines", "n_dup_lines")}
        | {"n_symbols": F.coalesce(F.regexp_count(F.col(text), F.lit(SYMBOLS)), F.lit(0)).cast("long")}
    ).drop("_by_word", "_by_line")
