"""Approximate nearest neighbours by cosine, with forests of hash strings.

Each tree gives a vector a string of 64 bits: the sides of 64 random planes on which
it lies. A tree is the array of all strings in order, so the vectors that share a
string's first bits stand together. A query first descends to its longest matches
in every tree. It then ascends in all trees at once, one bit less at a time, and
meets more candidates. It stops where a vector as near as the last of its best
``k`` so far would have escaped all trees with a probability below ``missed``. So
near copies are found among few candidates, and hard cases take as many as
they need, at any size of the table.

Vectors are dealt into blocks of bounded size. Each block has a forest of its own,
which every query visits; queries stream past, so no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 64, 64
BLOCK_NUMBERS, LEAST_BLOCKS, QUERIES_AT_ONCE = 1 << 23, 8, 256


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors times a power of two each, so that squares neither overflow nor vanish; cosines stay the same to the bit."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(vectors, -exponent[:, None])


class Forest:
    """Sorted hash strings of a block of vectors, tree by tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES):
        self.ids, self.vectors = ids, scaled(vectors)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.planes = np.random.default_rng(7).standard_normal((trees, vectors.shape[1], BITS))
        self.order, self.strings = [], []
        for planes in self.planes:
            strings = self.strings_of(self.vectors, planes)
            self.order.append(np.argsort(strings, kind="stable").astype(np.int32))
            self.strings.append(strings[self.order[-1]])

    @staticmethod
    def strings_of(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ planes > 0, axis=1).view(">u8")[:, 0].astype(np.uint64)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings that share the first ``b`` bits with each query begin and end: arrays by tree, ``b`` and query."""
        rest = np.array([2 ** (BITS - b) - 1 for b in range(BITS + 1)], np.uint64)[:, None]
        found = []
        for planes, strings in zip(self.planes, self.strings, strict=True):
            own = self.strings_of(queries, planes)
            found.append((np.searchsorted(strings, own & ~rest, "left"), np.searchsorted(strings, own | rest, "right")))
        return tuple(np.stack(x) for x in zip(*found, strict=True))

    def cosines(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Row by row, so that equal vectors have equal cosines wherever they stand."""
        return (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * np.sqrt((query**2).sum()))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, missed: float) -> Iterator[tuple[int, int, float]]:
        """Query, neighbour and cosine: the best ``k`` that each query meets in this block, itself excepted."""
        queries = scaled(queries)
        begins, ends = self.ranges(queries)
        met = (ends - begins).sum(axis=0)
        for q, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
            bits, seen = BITS, 0
            while True:
                while bits and met[bits, q] < max(2 * seen, k + 1):
                    bits -= 1
                seen, new = met[bits, q], np.zeros(len(self.ids), bool)
                for order, a, b in zip(self.order, begins[:, bits, q], ends[:, bits, q], strict=True):
                    new[order[a:b]] = True
                rows = np.flatnonzero(new & (self.ids != query_id))
                scores = self.cosines(rows, query)
                best = np.lexsort((self.ids[rows], -scores))[:k]
                if not bits:
                    break
                if len(best) == k:
                    alike = 1 - np.arccos(np.clip(scores[best[-1]], -1, 1)) / np.pi
                    if (1 - alike**bits) ** len(self.order) < missed:
                        break
            yield from zip([query_id] * len(best), self.ids[rows[best]], scores[best], strict=True)


def search_blocks(batches: Iterator[pa.RecordBatch], k: int, missed: float) -> Iterator[pa.RecordBatch]:
    """Answers per block from rows in order: a block's vectors by id, then its queries."""

    def rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
        return batch.column("id").to_numpy(), values.reshape(len(batch), -1)

    place, parts, forest = None, [], None
    for whole in batches:
        keys = np.stack([whole.column(c).cast(pa.int64()).to_numpy() for c in ("length", "block", "asks")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            length, block, asks = keys[a]
            if place != (length, block):
                place, parts, forest = (length, block), [], None
            if not asks:
                parts.append(rows_of(whole.slice(a, b - a)))
                continue
            if forest is None and parts:
                ids, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
                _, first = np.unique(ids, return_index=True)
                forest, parts = Forest(ids[first], vectors[first]), []
            for at in range(a, b, QUERIES_AT_ONCE) if forest else ():
                found = list(forest.nearest(*rows_of(whole.slice(at, min(b - at, QUERIES_AT_ONCE))), k, missed))
                columns = zip(*found, strict=True) if found else ([], [], [])
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (double) of the rows that have a direction: no NULL, infinite or undefined number, and not all zero."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, missed: float = 0.05, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest ``vectors`` found for each of the ``queries``, nearest first.

    ``score`` is the cosine in double precision; ties go to the smaller id. A
    query's own id is no neighbour of it. Vectors of another length than the
    query's are no candidates, and those without an id or a direction take no
    part. Of rows that repeat an id, the smallest vector counts.
    """
    candidates, asked = (usable(df, id_column, vector_column) for df in (vectors, queries))
    size = candidates.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-size // BLOCK_NUMBERS))
    asked = asked.groupBy("id", F.size("vector").alias("length")).agg(F.min("vector").alias("vector"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = candidates.select(F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    rows = dealt.unionByName(asked.select("length", every.alias("block"), F.lit(True).alias("asks"), "id", "vector"))
    placed = rows.repartitionById(blocks, F.col("block")).sortWithinPartitions("length", "block", "asks", "id", "vector")
    found = placed.mapInArrow(lambda batches: search_blocks(batches, k, missed), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
