"""Token-id files with keyed access through a minimal perfect hash.

A file holds the ids of consecutive documents as raw little-endian numbers, of
16 bits if the vocabulary allows and else of 32, then the documents' keys and starts, then the index. The index sends
each key to a number below the count of keys, where the record's number and 32
fingerprint bits of the key stand. A lookup so reads a few bytes at known places,
whatever the size of the file, and an absent key is refused, but for one in four
billion. Files are written one per Spark partition, in key order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.llm.storage import new_folder, opened, saved
from immunolytics.llm.subwords import END, ID_BYTES, encoder
from immunolytics.llm.word_hashes import GOLDEN, mix, slices

NO_KEY = -(2**63)
FOOTER = struct.Struct("<8s5Q")
MAGIC = b"TOKENS01"


class PerfectHash:
    """Distinct keys to the numbers 0 to n - 1.

    Every level has two bits a key. Keys that meet no other on a level take
    their bit there, the rest go on to the next; a key's number is the rank of its bit.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = np.cumsum(np.r_[0, np.concatenate([*levels, np.zeros(0, np.uint8)]).astype(np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        left = keys.view(np.uint64)
        while len(left):
            at = cls.place(left, len(levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            levels.append(alone.astype(np.uint8))
            left = left[~alone[at]]
        return cls(levels)

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.full(1, level + 1, np.uint64) * GOLDEN) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some of the keys that the index wasn't built for, any number for the others."""
        found, before = np.full(len(keys), -1), 0
        for level, bits in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            at = self.place(keys[open_].view(np.uint64), level, len(bits))
            hit = bits[at] == 1
            found[open_[hit]] = self.ranks[before + at[hit]]
            before += len(bits)
        return found


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64)) >> np.uint64(32)).astype("<u4")


class TokenFile:
    """Reads one file; only the parts that a lookup needs."""

    def __init__(self, address: str):
        store, path = opened(address)
        self.file = store.open_input_file(path)
        size = self.file.size()
        magic, self.width, self.n_ids, self.n_docs, n_keys, n_levels = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{address} is not a token file")
        at = self.n_ids * self.width
        self.keys, at = self._array(at, self.n_docs, "<i8")
        self.starts, at = self._array(at, self.n_docs + 1, "<i8")
        self.slots, at = self._array(at, 2 * n_keys, "<u4")
        sizes, at = self._array(at, n_levels, "<i8")
        levels = []
        for n in sizes:
            bits, at = self._array(at, -(-int(n) // 8), np.uint8)
            levels.append(np.unpackbits(bits)[:n])
        self.index = PerfectHash(levels)

    def _array(self, at: int, n: int, kind: str) -> tuple[np.ndarray, int]:
        size = n * np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at(size, at), kind), at + size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first record of each key, -1 if there is none."""
        slot = self.index.find(keys)
        if not len(self.slots):
            return slot
        record, mark = self.slots.reshape(-1, 2)[slot].T
        return np.where((slot >= 0) & (mark == fingerprint(keys)), record.astype(np.int64), -1)

    def ids(self, record: int) -> bytes:
        """The ids of one record, as little-endian unsigned 32-bit numbers."""
        start, end = self.starts[record : record + 2]
        raw = self.file.read_at(int(end - start) * self.width, int(start) * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4").tobytes()


def write_file(address: str, records: Iterator[tuple[int, bytes]], width: int) -> tuple[int, int, int]:
    """Write (key, ids) records that come in key order, with ``width`` bytes an id; returns the first key and the numbers of records and ids."""
    store, path = opened(address)
    store.create_dir(path.rpartition("/")[0])
    keys, starts = [], [0]
    with store.open_output_stream(path) as out:
        for key, ids in records:
            out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
            keys.append(key)
            starts.append(starts[-1] + len(ids) // ID_BYTES)
        distinct, first = np.unique(np.array(keys, np.int64), return_index=True)
        index = PerfectHash.build(distinct)
        slots = np.zeros((len(distinct), 2), "<u4")
        slots[index.find(distinct)] = np.stack([first.astype("<u4"), fingerprint(distinct)], axis=1)
        levels = [np.packbits(x) for x in index.levels]
        for part in (np.array(keys, "<i8"), np.array(starts, "<i8"), slots, np.array([len(x) for x in index.levels], "<i8"), *levels):
            out.write(part.tobytes())
        out.write(FOOTER.pack(MAGIC, width, starts[-1], len(keys), len(distinct), len(levels)))
    return keys[0], len(keys), starts[-1]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Write all documents in ascending order of ``doc_id``; returns one row per file: ``path``, ``first_key``, ``n_docs``, ``n_ids``.

    Each document is its text's ids and the end id 1; a NULL text has the end id
    only, a NULL id comes first. A task that runs twice writes two files, of which
    the result names one.
    """
    folder = folder or new_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for part, _, _ in slices(batch, "text", 1 << 20):
                    keys = part.column("doc_id").fill_null(NO_KEY).to_pylist()
                    for key, ids in zip(keys, encoder(tokenizer_path).encode(part.column("text").to_pylist()), strict=True):
                        yield key, ids + END

        rows = records()
        if (first := next(rows, None)) is not None:
            path = f"{folder}/{uuid.uuid4().hex}.tokens"
            width = 2 if encoder(tokenizer_path).tokenizer.get_vocab_size() <= 1 << 16 else 4
            row = (path, *write_file(path, (r for rs in ([first], rows) for r in rs), width))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["path", "first_key", "n_docs", "n_ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    return saved(
        ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, "path string, first_key long, n_docs long, n_ids long")
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """Every record of the files, looked up by its key: ``doc_id``, ``start`` among all ids, ``n_tokens``, ``ids_crc32``.

    ``files`` is what ``write_token_files`` returned. Only its short rows are put in one order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                file = TokenFile(path)
                repeat = np.arange(file.n_docs) - np.searchsorted(file.keys, file.keys)
                record = file.find(file.keys) + repeat
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.keys, mask=file.keys == NO_KEY),
                        pa.array(before + file.starts[record]),
                        pa.array(file.starts[record + 1] - file.starts[record]),
                        pa.array([zlib.crc32(file.ids(r)) for r in record], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    earlier = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).cast("long").alias("before"))
    spread = placed.repartition(max(1, files.rdd.getNumPartitions()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
