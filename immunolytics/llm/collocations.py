"""Phrases of two to four words whose words stand together far more often than apart.

Phrases are counted in a HAT-trie: a shallow trie of words, whose leaves are hash
tables of what follows. A table that grows too large bursts into a trie node with
a table per next word. Most words are rare, and a table for each would take more
time and memory than its few phrases, so rare first words share one container.

When a task's trie is full, its subtrees leave in order as runs of phrases with
their counts, shorter phrases being the sums of their subtrees, and Spark merges
the runs of all tasks. It deals them out by the whole phrase, so that a frequent
first word doesn't burden one task.

A phrase is no more frequent than any part of it. So single words and pairs are
counted first, and longer phrases only where all their pairs may be frequent. The
frequent pairs travel to the tasks as a bit table of fixed size. With very many of
them it rules out less, and no phrase is ever lost.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.llm.storage import saved

MARKS = re.compile(rb"[.,;:!?\n-\r]+")
TABLE_BITS, SPREAD = 1 << 26, 1_000_003
LONGEST, ID_BITS = 4, 21
WORD, REST = (1 << ID_BITS) - 1, (1 << (LONGEST - 1) * ID_BITS) - 1
SECOND, THIRD = 2 * ID_BITS, ID_BITS
MOST_ENTRIES, BURST, RARE, TOKENS_AT_ONCE, CHARACTERS_AT_ONCE = 300_000, 20_000, 8, 300_000, 1 << 20
ROWS_AT_ONCE = 50_000


class WordIds(dict):
    """A number for each word (in UTF-8) from 1 on, in order of appearance. The full stop that ends a piece is 0."""

    def __init__(self):
        super().__init__({b".": 0})
        self.words = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.words)
        self.words.append(word)
        return n


class Container(dict):
    """A leaf of the trie: what follows, three word numbers in one, and how often."""

    __slots__ = ()


def word_order(firsts: np.ndarray, rests: np.ndarray) -> np.ndarray:
    """The order of phrases by their words. Words and pairs fit into one number, which sorts faster."""
    if (rests & (1 << SECOND) - 1).any():
        return np.lexsort((rests, firsts))
    return np.argsort(firsts << ID_BITS | rests >> SECOND)


class PhraseTrie:
    """Counts phrases of up to four word numbers, each given as its first word and the others packed into one number."""

    def __init__(self, burst: int = BURST):
        self.root, self.shared, self.size, self.burst = {}, [], 0, burst

    def add(self, firsts: np.ndarray, rests: np.ndarray) -> None:
        """Count phrases; equal ones go in together, and those with the same first word one after the other."""
        order = word_order(firsts, rests)
        firsts, rests = firsts[order], rests[order]
        other = np.r_[True, firsts[1:] != firsts[:-1]][: len(firsts)]
        starts = np.flatnonzero(other | np.r_[True, rests[1:] != rests[:-1]][: len(rests)])
        times = np.diff(np.r_[starts, len(firsts)])
        firsts, rests, other = firsts[starts], rests[starts], other[starts]
        sizes = np.diff(np.r_[np.flatnonzero(other), len(starts)])
        rare = np.repeat(sizes < RARE, sizes)
        self.shared.append((firsts[rare], rests[rare], times[rare]))
        self.size += int(rare.sum())
        firsts, rests, times = firsts[~rare][other[~rare]], rests[~rare].tolist(), times[~rare].tolist()
        bounds = np.r_[0, np.cumsum(sizes[sizes >= RARE])].tolist()
        for word, a, b in zip(firsts.tolist(), bounds, bounds[1:]):
            child = self.root.get(word)
            if child is None:
                child = self.root[word] = Container(zip(rests[a:b], times[a:b]))
                self.size += b - a
            else:
                for rest, n in zip(rests[a:b], times[a:b]):
                    self.put(self.root, word, rest, n)
            if child.__class__ is Container and len(child) > self.burst and rests[b - 1] & (1 << SECOND) - 1:
                self.root[word] = self.divided(child)

    def put(self, node: dict, word: int, rest: int, n: int) -> None:
        """Add to the count of one phrase below a node."""
        child = node.get(word)
        while child.__class__ is dict:
            node, word, rest = child, rest >> SECOND, rest << ID_BITS & REST
            child = node.get(word)
        if child is None:
            child = node[word] = Container()
        before = child.get(rest, 0)
        child[rest] = before + n
        self.size += not before

    @staticmethod
    def divided(container: Container) -> dict:
        """A trie node with a container for each next word."""
        node: dict = {}
        for rest, n in container.items():
            node.setdefault(rest >> SECOND, Container())[rest << ID_BITS & REST] = n
        return node

    def leaves(self, node: dict, depth: int = 0, path: int = 0) -> Iterator[tuple[int, int, Container]]:
        """Each container, with the number of nodes below the root and the words that lead to it."""
        for word, child in node.items():
            if child.__class__ is dict:
                yield from self.leaves(child, depth + 1, (path | word) << ID_BITS)
            else:
                yield depth, path | word, child

    def spill(self, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A run in order for each length from ``shortest`` on: phrases, a column for each word, and their counts.

        A phrase that begins longer ones counts with them. The trie is empty afterwards.
        """
        depths, paths, sizes, rests, counts = [], [], [], [], []
        for depth, path, child in self.leaves(self.root):
            depths.append(depth)
            paths.append(path)
            sizes.append(len(child))
            rests += child
            counts += child.values()
        depth, path = (np.repeat(np.array(x, np.int64), sizes) for x in (depths, paths))
        rest = path << (LONGEST - 1 - depth) * ID_BITS & REST | np.array(rests, np.int64) >> depth * ID_BITS
        parts = [(path >> depth * ID_BITS, rest, np.array(counts, np.int64)), *self.shared]
        self.root, self.shared, self.size = {}, [], 0
        firsts, rest, counts = (np.concatenate(x) for x in zip(*parts))
        order = word_order(firsts, rest)
        firsts, rest, counts = firsts[order], rest[order], counts[order]
        words = [firsts, *(rest >> k * ID_BITS & WORD for k in range(LONGEST - 2, -1, -1))]
        new = np.arange(len(counts)) == 0
        for k, word in enumerate(words):
            new[1:] |= word[1:] != word[:-1]
            starts = np.flatnonzero(new)
            if k + 1 >= shortest and len(starts):
                whole = word[starts] > 0
                yield np.stack([w[starts[whole]] for w in words[: k + 1]]), np.add.reduceat(counts, starts)[whole]


class PhraseCounter:
    """Counts the phrases of one language within a task, the longer ones if there is a table of frequent pairs."""

    def __init__(self, lang: str, table: np.ndarray | None):
        self.lang, self.table, self.texts, self.waiting = lang, table, [], 0
        self.start()

    def start(self) -> None:
        self.ids, self.trie, self.checksums = WordIds(), PhraseTrie(), np.zeros(1, np.int64)

    @property
    def held(self) -> int:
        """How much is in memory: phrases, words and the waiting text, by about its words."""
        return self.trie.size + len(self.ids) + self.waiting // 8

    def add(self, text: str) -> Iterator[pa.RecordBatch]:
        """Take in a text; texts are counted together once there are enough."""
        self.texts.append(text)
        self.waiting += len(text)
        if self.waiting > CHARACTERS_AT_ONCE:
            yield from self.count()

    def count(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Count the waiting texts. The trie leaves when it is full or this is the ``last`` call."""
        # Bytes are lower-cased in A-Z only, and split at ASCII white space only.
        tokens = MARKS.sub(b" . ", b"\n".join(text.encode() for text in (*self.texts, "")).lower()).split()
        self.texts, self.waiting = [], 0
        for at in range(0, len(tokens), TOKENS_AT_ONCE):
            part = tokens[at : at + TOKENS_AT_ONCE + LONGEST - 1]
            ids = np.array([*map(self.ids.__getitem__, part), 0, 0, 0], np.int64)
            self.trie.add(*(self.pairs(ids) if self.table is None else self.longer(ids)))
            if self.trie.size > MOST_ENTRIES or len(self.ids.words) + TOKENS_AT_ONCE > WORD:
                yield from self.runs()
        if last:
            yield from self.runs()

    def pairs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word with the next one of its piece, if there is one."""
        at = np.flatnonzero(ids[:TOKENS_AT_ONCE])
        return ids[at], ids[at + 1] << SECOND

    def longer(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each word on three or four words, as far as all pairs of neighbours may be frequent."""
        new = self.ids.words[len(self.checksums) :]
        self.checksums = np.r_[self.checksums, np.array([zlib.crc32(w) for w in new], np.int64)]
        sums = self.checksums[ids]
        bit = (zlib.crc32(self.lang.encode()) + SPREAD * sums[:-1] + sums[1:]) % TABLE_BITS
        linked = (ids[:-1] > 0) & (ids[1:] > 0) & (self.table[bit >> 3] >> (bit & 7) & 1 > 0)
        at = np.flatnonzero(linked[:-2] & linked[1:-1])
        at = at[at < TOKENS_AT_ONCE]
        return ids[at], ids[at + 1] << SECOND | ids[at + 2] << THIRD | np.where(linked[at + 2], ids[at + 3], 0)

    def runs(self) -> Iterator[pa.RecordBatch]:
        words = pa.array(self.ids.words, pa.string())
        for phrases, counts in self.trie.spill(1 if self.table is None else 3):
            for at in range(0, len(counts), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                joined = pc.binary_join_element_wise(*(words.take(pa.array(w[part])) for w in phrases), " ")
                yield pa.RecordBatch.from_arrays([pa.repeat(self.lang, len(joined)), joined, pa.array(counts[part])], ["lang", "phrase", "f"])
        self.start()


def count_batch(counters: dict[str, PhraseCounter], batch: pa.RecordBatch, table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count the texts of a batch. The largest counters leave as soon as those of all languages together hold too much."""
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
        counter = counters.get(lang) or counters.setdefault(lang, PhraseCounter(lang, table))
        yield from counter.add(text.as_py() or "")
        while not counter.waiting and sum(c.held for c in counters.values()) > MOST_ENTRIES:
            yield from counters.pop(max(counters, key=lambda x: counters[x].held)).count(last=True)


def count_phrases(docs: DataFrame, table=None) -> DataFrame:
    """``lang``, ``phrase`` and its count ``f`` over all texts: words and pairs, or with a broadcast ``table`` phrases of three and four words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}
        bits = np.frombuffer(table.value, np.uint8) if table else None
        for batch in batches:
            yield from count_batch(counters, batch, bits)
        while counters:
            yield from counters.popitem()[1].count(last=True)

    return docs.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def bit_table(pairs: DataFrame) -> bytearray:
    """A table of 8 MB, however many ``pairs`` there are, with a bit set for each pair."""
    first, second = (F.crc32(F.split_part("phrase", F.lit(" "), F.lit(k))) for k in (1, 2))
    at = (F.crc32("lang") + SPREAD * first + second) % TABLE_BITS
    part = pairs.select((at / 32768).cast("long").alias("part"), (at % 32768).alias("bit"))
    table = bytearray(TABLE_BITS // 8)
    for row in part.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        table[row.part * 4096 : row.part * 4096 + 4096] = row.bits
    return table


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``least`` times (``lang``, ``phrase``, ``f``, ``size``), and all words ``n`` per ``lang``."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    size = F.size(F.split("phrase", " "))
    short = count_phrases(texts).withColumn("size", size)
    kept = saved(short.groupBy("lang", F.when(F.col("f") >= least, F.col("phrase")).alias("phrase"), "size").agg(F.sum("f").alias("f")))
    totals = kept.where("size = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    short = kept.where("phrase IS NOT NULL")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(short.where("size = 2")))
    long = count_phrases(texts, table).where(F.col("f") >= least).withColumn("size", size)
    return saved(short.select("lang", "phrase", "f", "size").unionByName(long)), totals


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n``
    all words of the language. The score is 2,000,000 a / (l + r), rounded down: a
    million if the parts never stand apart. Phrases that mostly occur inside one
    longer phrase are left out. A NULL language is ``und``, a NULL text has no words.
    """
    frequent, totals = frequent_phrases(docs, least)
    candidates = frequent.where("size > 1").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    part = lambda name: frequent.selectExpr("lang", f"phrase {name}_part", f"f {name}")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).selectExpr(
        "lang", "phrase", "a", "cut", "array_join(slice(words, 1, cut), ' ') l_part", "array_join(slice(words, cut + 1, size), ' ') r_part"
    )
    score = "CAST(CAST(a AS DECIMAL(19, 0)) * 2000000 DIV (CAST(l AS DECIMAL(19, 0)) + r) AS BIGINT)"
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).withColumn("score", F.expr(score))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w")).select("lang", "phrase", "a", "w.*")
    inner = "transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))"
    inside = (
        candidates.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
        .select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("a").cast("decimal(19,0)").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    free = weakest.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * CAST(a AS DECIMAL(19, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
