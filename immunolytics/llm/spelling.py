"""Spelling variants of words: near words found by pivotal grams, and the common form each variant stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. All bigrams have one order, rare ones first. The three first bigrams of a
word in this order are its prefix, and two of them that don't overlap are its
pivots. One edit spoils at most one pivot. Of two near words, take that whose
prefix ends earlier in the order: its other pivot is in the prefix of the second
word, moved by one place at most.

The index holds each pivot with what else must be left alone. If the edit is on
one side of the pivot, the other side stays, and so does half of the edited side.
Pivot, place and kept text make one key, so a join on it yields few pairs beside
the near ones, which an edit distance confirms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from immunolytics.llm.storage import saved

LETTERS = "A-Za-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
PREFIX, PIVOTS, SHORTEST = 3, 2, 4
MOST_COUNTS, WORDS_AT_ONCE = 200_000, 1_000


def lowered(text: str) -> str:
    """``text`` with A to Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts; NULL texts have none.

    Words are runs of Latin letters, A to Z in lower case. Each task counts before
    it sends anything, in a table of bounded size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(RUN.findall(lowered(text.as_py() or "")))
                if len(counts) > MOST_COUNTS:
                    yield of_counts(counts)
                    counts = Counter()
        yield of_counts(counts)

    def of_counts(counts: Counter[str]) -> pa.RecordBatch:
        kept = [(w, n) for w, n in counts.items() if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_order(words: DataFrame) -> dict[str, int]:
    """The number of words with each bigram. Words of 90 letters have 8,100 bigrams at most, however many words there are."""
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    return dict(map(tuple, words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()))


def prefix_of(word: str, order: dict[str, int]) -> tuple[list[int], tuple[int, str]]:
    """The places of the prefix's bigrams, and the last of these in the order.

    Repeats of a bigram count up to the fifth: a pivot is among the first three of
    its kind, and an edit can put two more before it.
    """
    grams = sorted((order[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    last = grams[PREFIX - 1][:2]
    seen: Counter[str] = Counter()
    places = []
    for n, gram, i in grams:
        if (n, gram) > last:
            break
        seen[gram] += 1
        if seen[gram] <= PREFIX + 2:
            places.append(i)
    return places, last


def pivots_of(word: str, order: dict[str, int]) -> list[int]:
    """The places of two bigrams of the prefix that don't overlap and that the fewest words have.

    ``best[c][k]`` is the cheapest choice of ``c`` among the first ``k`` from the left.
    """
    grams = sorted((order[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))[:PREFIX]
    places = sorted(i for _, _, i in grams)
    best = [[(0, [])] * (PREFIX + 1)] + [[(float("inf"), [])] for _ in range(PIVOTS)]
    for k, i in enumerate(places, 1):
        apart = sum(p <= i - 2 for p in places[:k])
        for c in range(1, PIVOTS + 1):
            cost, chosen = best[c - 1][apart]
            best[c].append(min(best[c][k - 1], (cost + order[word[i : i + 2]], [*chosen, i])))
    return best[PIVOTS][PREFIX][1]


def windows(i: int, length: int) -> list[tuple[int, int]]:
    """The parts of a word that an edit may touch if the bigram at ``i`` is left alone: halves of what is left and right of it."""
    left, right = i // 2, i + 2 + (length - i - 2) // 2
    return [(0, left), (left, i), (i + 2, right), (right, length)]


def key(length: int, i: int, window: int, before: str, after: str) -> int:
    """A 64-bit key of an untouched pivot and the text kept around a window."""
    return xxh3_64_intdigest(f"{length} {i} {window} {before} {after}".encode()) - 2**63


def pivot_keys(word: str, order: dict[str, int]) -> set[int]:
    """Keys under which a word waits for its near words."""
    n = len(word)
    return {key(n, i, k, word[:x], word[y:]) for i in pivots_of(word, order) for k, (x, y) in enumerate(windows(i, n))}


def prefix_keys(word: str, order: dict[str, int]) -> set[int]:
    """Keys of all near words that could have a pivot in this word's prefix."""
    found = set()
    for place in prefix_of(word, order)[0]:
        for longer in (-1, 0, 1):
            n = len(word) - longer
            for k in range(4):
                i = place - longer if k < 2 else place
                if 0 <= i <= n - 2:
                    x, y = windows(i, n)[k]
                    if y + longer >= x and (y > x or longer == 1):
                        found.add(key(n, i, k, word[:x], word[y + longer :]))
    return found


def keyed(words: DataFrame, keys_of, order: dict[str, int]) -> DataFrame:
    """A row for each key of each word, with the word's last prefix bigram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), WORDS_AT_ONCE):
                part = batch.slice(at, WORDS_AT_ONCE)
                keys = [list(keys_of(word, order)) for word in part.column("word").to_pylist()]
                last = pa.array(["%019d%s" % prefix_of(word, order)[1] for word in part.column("word").to_pylist()])
                of = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
                columns = [pa.array([k for own in keys for k in own], pa.int64()), last.take(of), part.column("word").take(of), part.column("n").take(of)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "last", "word", "n"])

    return words.mapInArrow(run, "key long, last string, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: each pair of near words among the distinct ``words``, once from either side.

    Words need four letters, or two of their bigrams might not lie apart.
    """
    order = gram_order(words)
    waiting = keyed(words, pivot_keys, order).alias("a")
    asking = keyed(words, prefix_keys, order).alias("b")
    met = waiting.join(asking, F.expr("a.key = b.key AND a.last <= b.last AND a.word != b.word"))
    pairs = met.where("levenshtein(a.word, b.word, 1) = 1").selectExpr("a.word", "a.n", "b.word near", "b.n near_n")
    both = pairs.unionByName(pairs.selectExpr("near word", "near_n n", "word near", "n near_n"))
    return both.select("word", "near", "near_n").distinct()


def roots_of(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of ``form`` after ``form`` ends. Each step doubles the links behind it."""
    roots = saved(forms.selectExpr("word", "form root"))
    while True:
        further = roots.selectExpr("word root", "root further")
        ahead = saved(roots.join(further, "root", "left").selectExpr("word", "coalesce(further, root) root", "further IS NOT NULL moved"))
        roots = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each of the distinct ``words`` with their counts ``n``.

    A word's form is its most frequent near word, the first in code-point order
    among equals, if that is at least ``times`` as frequent as the word; else NULL.
    """
    words = saved(words.select("word", F.col("n").cast("long")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    top_n = -F.col("top.less")
    known = words.join(near, "word", "left").withColumn("form_n", F.when(top_n >= times * F.col("n"), top_n))
    known = saved(known.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("top.near"))))
    roots = roots_of(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
