"""Packing documents into training sequences of a fixed window, by non-negative least squares.

Documents are cut into pieces: full windows, and one shorter rest. Rests are
counted by length in steps of 8 tokens. The shallow combinations of at most
three lengths that fill a window exactly are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the counts.
Repeats are rounded down; what remains is packed greedily, largest first. All of
this happens on the histogram, whose size is fixed. Spark then hands each piece
its place: pieces of one length are numbered in parallel and matched to the
slots that the combinations have for that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.llm.storage import saved, stored
from immunolytics.llm.subwords import END, ID_BYTES, encoder
from immunolytics.llm.word_hashes import slices

WINDOW = 2048
STEP = 8
SALTS = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``window`` tokens: its place in the document, checksum and, if asked for, ids.

    A document is its text's ids and the end id 1; a NULL text has the end id only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in slices(batch, "text", 1 << 20):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder(tokenizer_path).encode(part.column("text").to_pylist()), strict=True):
                    ids += END
                    for at in range(0, len(ids), window * ID_BYTES):
                        piece = ids[at : at + window * ID_BYTES]
                        place = (at // ID_BYTES, len(piece) // ID_BYTES, zlib.crc32(piece), len(ids) // ID_BYTES)
                        rows.append((doc_id, *place, piece if with_ids else None))
                types = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    [c.split()[0] for c in PIECES.split(", ")],
                )

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces if with_ids else pieces.drop("ids")


def combinations(bins: int) -> list[tuple[int, ...]]:
    """Up to three lengths, largest first, that add up to ``bins``."""
    pairs = [(a, bins - a) for a in range((bins + 1) // 2, bins)]
    triples = [(a, b, bins - a - b) for a in range(1, bins - 1) for b in range((bins - a + 1) // 2, min(a, bins - a - 1) + 1)]
    return [(bins,), *pairs, *triples]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 600) -> np.ndarray:
    """x >= 0 that nearly minimises |a x - b|, by accelerated projected gradients."""
    rate = 1 / max(1.0, a.sum(axis=0).max() * a.sum(axis=1).max())
    x = ahead = np.zeros(a.shape[1])
    for k in range(rounds):
        new = np.maximum(0, ahead - rate * ((a @ ahead - b) @ a))
        ahead = new + k / (k + 3) * (new - x)
        x = new
    return x


def pack_histogram(counts: dict[int, int], bins: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and their repeats, which use every counted length exactly as often as it occurs."""
    left = np.array([counts.get(i, 0) for i in range(bins + 1)], np.int64)
    packed = []
    if left.sum():
        mixes = [m for m in combinations(bins) if all(left[i] for i in m)]
        use = np.zeros((bins + 1, len(mixes)))
        for k, m in enumerate(mixes):
            np.add.at(use[:, k], list(m), 1)
        scale = left.max()
        repeats = np.floor(non_negative_least_squares(use, left / scale) * scale).astype(np.int64) if mixes else []
        for m, n in zip(mixes, repeats, strict=True):
            if n := int(min([n, *(left[i] // m.count(i) for i in m)])):
                packed.append((m, n))
                np.subtract.at(left, list(m), n)
    while left.any():
        mix, room = [], bins
        while (fits := np.flatnonzero(left[: room + 1] > np.bincount(mix, minlength=bins + 1)[: room + 1])).size:
            mix.append(int(fits[-1]))
            room -= mix[-1]
        n = int(min(left[i] // mix.count(i) for i in mix))
        packed.append((tuple(mix), n))
        np.subtract.at(left, mix, n)
    return packed


def pack(pieces: DataFrame, window: int = WINDOW, step: int = STEP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and a ``length`` up to ``window``.

    No sequence exceeds the window and offsets have no gaps. Pieces of equal
    length, also of repeated rows, take different places.
    """
    bins = window // step
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS))
    sized = pieces.drop("sequence_id", "offset").withColumns({"_bin": F.ceil(F.col("length") / step).cast("int"), "_salt": salt})
    counts = sorted(map(tuple, sized.groupBy("_bin", "_salt").count().collect()))
    before, totals = {}, {}
    for size, part, n in counts:
        before[size, part] = totals.get(size, 0)
        totals[size] = totals.get(size, 0) + n
    packed = pack_histogram(totals, bins)
    firsts = list(accumulate((n for _, n in packed), initial=0))
    slots: dict[int, list[tuple[int, int, int]]] = {}
    for (mix, n), first in zip(packed, firsts, strict=False):
        for size in set(mix):
            slots.setdefault(size, []).append((n, mix.count(size), first))
    starts = {size: list(accumulate((n * c for n, c, _ in x), initial=0)) for size, x in slots.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("_bin", "_salt", "_rank")]
            sequence = []
            for size, part, rank in zip(*columns, strict=True):
                rank += before[size, part] - 1
                k = bisect_right(starts[size], rank) - 1
                n, _, first = slots[size][k]
                sequence.append(first + (rank - starts[size][k]) % n)
            yield batch.append_column("sequence_id", pa.array(sequence, pa.int64()))

    ranked = sized.withColumn("_rank", F.row_number().over(Window.partitionBy("_bin", "_salt").orderBy("doc_id", "start")))
    placed = ranked.mapInArrow(place, ranked.withColumn("sequence_id", F.lit(0).cast("long")).schema)
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_salt", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long")
    return placed.withColumn("offset", offset).drop("_bin", "_salt", "_rank")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and offset and, if asked for, its ids; texts are encoded once.

    Ids join their pieces after packing, so that its sorts don't move them.
    """
    pieces = cut_documents(docs, tokenizer_path, window, with_ids)
    if not with_ids:
        return pack(saved(pieces), window)
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), window).join(pieces.select("_piece", "ids"), "_piece").drop("_piece")
