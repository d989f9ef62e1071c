"""Hashes of the words of many texts at once, straight from an Arrow string buffer.

A word is a run of bytes other than the six ASCII white-space characters;
upper-case A to Z count as lower case. Work on bytes is safe here because no
part of a longer UTF-8 character looks like an ASCII character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, so that every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with about ``max_bytes`` of text each, with the text's bytes and offsets; NULL counts as empty.

    A longer text is a part of its own.
    """
    texts = batch.column(column).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word in order, each word's length in bytes, and the first word of each text plus the total."""
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] |= ~space[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    place[space] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, BASE))
    hashes = np.add.reduceat(BYTE_VALUES[data] * powers[place], starts)
    lengths = np.add.reduceat((~space).astype(np.int64), starts)
    return mix(hashes), lengths, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first shingle of each text plus the total.

    A text of fewer words gives its whole sequence as one shingle, a text without words none.
    """
    counts = np.diff(firsts)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.r_[0, np.cumsum(shingles)]
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], shingles) + np.repeat(firsts[:-1], shingles)
    length = np.repeat(np.minimum(counts, size), shingles)
    padded = np.r_[words, np.zeros(size, np.uint64)]
    total = length.astype(np.uint64) * GOLDEN
    for k in range(size):
        total = mix(total + np.where(k < length, padded[at + k], np.uint64(0)))
    return total, bounds
