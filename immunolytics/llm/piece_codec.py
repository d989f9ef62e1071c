"""SentencePiece encoding for merge-type vocabularies, by an agenda of adjacent symbol pairs.

A text starts as single characters. The agenda holds every adjacent pair that
the vocabulary knows as one piece, best score first, then leftmost; the best is
merged and its new neighbours enter the agenda until none is left. No piece has
a word mark after another character, so merges never cross into the next word,
nor between letters and punctuation that no piece joins. Each distinct part is
merged once per Python worker, short ones many at a time. Every text is encoded
by the sentencepiece library too, and a difference is an error.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from immunolytics.llm.word_hashes import slices

MARK = "▁"
#: Words up to these lengths are merged many at a time, in rows of that width; longer ones singly.
WIDTHS = (8, 12, 24)
AT_A_TIME = 4096
NO_PAIR = np.iinfo(np.int32).max


def splitter(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text before word marks, and between marks of punctuation and all else if no piece has both.

    No merge crosses such a cut. Characters that aren't letters are set apart as far
    as they stand in pieces with each other and with word marks only.
    """
    beside: dict[str, set[str]] = {chr(c): set() for c in range(128)}
    for piece in pieces:
        for a, b in zip(piece, piece[1:]):
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    apart = {c for c in beside if not c.isalpha() and c != MARK}
    while mixed := {c for c in apart if beside[c] - apart - {MARK}}:
        apart -= mixed
    marks = re.escape("".join(sorted(apart)))
    return re.compile(f"{MARK}*(?:[{marks}]+|[^{marks}{MARK}]+)|{MARK}+")


class PairTable:
    """Merges many short words at a time: each is a row of symbols, beside a row with the ranks of its adjacent pairs.

    That second row is the word's agenda. Every step takes the best pair of each
    word, the leftmost of equals, until no word has one left. Symbol 0 is
    none, symbol 1 a character that stands in no piece.
    """

    def __init__(self, pieces: dict[str, tuple[float, int]], rank: dict[str, int]):
        number = {s: k for k, s in enumerate(sorted(set(pieces).union(*pieces)), 2)}
        self.size = len(number) + 2
        self.id_of = np.full(self.size, -1, np.int64)
        self.symbol_of = np.ones(0x110000, np.int32)
        for s, k in number.items():
            self.id_of[k] = pieces[s][1] if s in pieces else -1
            if len(s) == 1:
                self.symbol_of[ord(s)] = k
        pairs = sorted(
            (number[p[:i]] * self.size + number[p[i:]], rank[p], number[p])
            for p in pieces for i in range(1, len(p)) if p[:i] in number and p[i:] in number
        )
        self.keys, self.ranks, self.joined = np.array([*pairs, (np.iinfo(np.int64).max, NO_PAIR, 0)], np.int64).T.copy()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair, or NO_PAIR, and the symbol that it makes."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR), self.joined[at]

    def merge(self, words: list[str], width: int) -> np.ndarray:
        """One row of symbols per word, merged as far as the vocabulary goes, zeros behind."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(width + 1)
        merged = np.zeros((len(words), width + 1), np.int32)
        merged[columns < lengths[:, None]] = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        agenda = np.full_like(merged, NO_PAIR)
        agenda[:, :-1] = self.look_up(merged[:, :-1], merged[:, 1:])[0]
        symbols, rows = merged.copy(), np.arange(len(words))
        while True:
            best = agenda.argmin(axis=1)
            open_ = np.flatnonzero(agenda[np.arange(len(rows)), best] < NO_PAIR)
            if not len(open_):
                return merged
            rows, best = rows[open_], best[open_]
            made = self.look_up(symbols[open_, best], symbols[open_, best + 1])[1]
            source = np.minimum(columns + (columns > best[:, None]), width)
            symbols, agenda = symbols[open_[:, None], source], agenda[open_[:, None], source]
            every = np.arange(len(rows))
            symbols[every, best] = made
            merged[rows] = symbols
            # Before the first symbol comes the last column, which is always empty.
            for left in (best - 1, best):
                agenda[every, left] = self.look_up(symbols[every, left], symbols[every, left + 1])[0]

    def ids(self, words: list[str], width: int) -> list[bytes | None]:
        """The ids of each word; None where a symbol has no id of its own."""
        merged = self.merge(words, width)
        used, ids = merged > 0, self.id_of[merged]
        ends = np.cumsum(used.sum(axis=1)) * 4
        packed = ids[used].astype("<u4").tobytes()
        known = ~(used & (ids < 0)).any(axis=1)
        return [packed[a:b] if k else None for a, b, k in zip([0, *ends[:-1].tolist()], ends.tolist(), known.tolist())]


class PieceEncoder:
    """Encodes texts as the library does with the same model, without sampling."""

    def __init__(self, model_path: str, table_size: int = 450_000):
        self.model = SentencePieceProcessor(model_file=model_path)
        self.pieces = {}
        for i in range(self.model.get_piece_size()):
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i)):
                self.pieces[self.model.id_to_piece(i)] = (-self.model.get_score(i), i)
        self.packed = {p: pack("<I", i) for p, (_, i) in self.pieces.items()}
        self.bytes = [pack("<I", self.model.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        self.whole = any(MARK in p.lstrip(MARK) for p in self.pieces)
        self.words = splitter(self.pieces)
        scores = {score: k for k, score in enumerate(sorted({score for score, _ in self.pieces.values()}), 1)}
        self.rank = {p: scores[score] for p, (score, _) in self.pieces.items()}
        self.pairs = PairTable(self.pieces, self.rank)
        self.table: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.table_size = table_size

    def merge(self, word: str) -> list[str]:
        """The pieces of a word.

        A symbol is known by its first place, and ``after`` has the place of the next
        one. The agenda holds a pair's rank by score, its place and its length in one
        number; a pair whose symbols have changed no longer has that length.
        """
        rank, n = self.rank.get, len(word)
        after, before = [*range(1, n + 1), 0], list(range(-1, n - 1))
        bits = n.bit_length()
        mask = (1 << bits) - 1
        agenda = [(r << bits | i) << bits | 2 for i in range(n - 1) if (r := rank(word[i : i + 2]))]
        heapify(agenda)
        while agenda:
            best = heappop(agenda)
            left = best >> bits & mask
            end, right = left + (best & mask), after[left]
            if after[right] != end:
                continue
            after[left], after[right] = end, n
            if end < n:
                before[end] = left
                if r := rank(word[left : after[end]]):
                    heappush(agenda, (r << bits | left) << bits | after[end] - left)
            if (start := before[left]) >= 0 and (r := rank(word[start:end])):
                heappush(agenda, (r << bits | start) << bits | end - start)
        pieces, at = [], 0
        while at < n:
            pieces.append(word[at : after[at]])
            at = after[at]
        return pieces

    def ids(self, word: str) -> bytes:
        """The ids of a word; characters outside the vocabulary become their UTF-8 bytes."""
        pieces = self.merge(word) if len(word) > 1 else [word]
        return b"".join([self.packed.get(p) or b"".join([self.bytes[b] for b in p.encode()]) for p in pieces])

    def learn(self, words: Iterable[str]) -> None:
        """Add words to the table, short ones many at a time."""
        rest, by_width = [], {w: [] for w in WIDTHS}
        for word in words:
            if known := self.older.get(word):
                self.table[word] = known
            elif len(word) <= WIDTHS[-1]:
                by_width[WIDTHS[bisect_left(WIDTHS, len(word))]].append(word)
            else:
                rest.append(word)
        for width, short in by_width.items():
            for i in range(0, len(short), AT_A_TIME):
                some = short[i : i + AT_A_TIME]
                found = self.pairs.ids(some, width)
                self.table.update(zip(some, found))
                rest += [word for word, ids in zip(some, found) if ids is None]
        for word in rest:
            self.table[word] = self.ids(word)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, with the begin and the end id; NULL counts as empty."""
        normal = [self.model.normalize(t or "") for t in texts]
        words = [[t] if self.whole else self.words.findall(t) for t in normal]
        if len(self.table) > self.table_size // 2:  # words that don't return leave with the older half
            self.table, self.older = {}, self.table
        self.learn(set().union(*words).difference(self.table))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        return [b"".join([begin, *map(self.table.__getitem__, w), end]) for w in words]


@lru_cache(maxsize=1)
def encoder_of(model_path: str) -> PieceEncoder:
    """This worker's encoder, kept from task to task."""
    return PieceEncoder(model_path)


def encode_and_decode(docs: DataFrame, model_path: str, with_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for every row, and ``ids`` and ``decoded`` if asked for."""
    kinds = {"doc_id": "long", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    kinds |= {"ids": "binary", "decoded": "string"} if with_text else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model_path)
        for batch in batches:
            for part, _, _ in slices(batch, "text", 1 << 20):
                texts = part.column("text").to_pylist()
                encoded = encoder.encode(texts)
                expected = encoder.model.encode([t or "" for t in texts], add_bos=True, add_eos=True, num_threads=1)
                for i, (ids, own) in enumerate(zip(expected, encoded, strict=True)):
                    if array("I", ids).tobytes() != own:
                        raise ValueError(f"encoding differs from the library's for doc_id {part.column('doc_id')[i]}")
                decoded = encoder.model.decode(expected, num_threads=1)
                columns = [
                    part.column("doc_id"),
                    pa.array([len(x) // 4 for x in encoded], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in encoded]),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded]),
                ]
                columns += [pa.array(encoded, pa.binary()), pa.array(decoded)] if with_text else []
                yield pa.RecordBatch.from_arrays(columns, list(kinds))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, ", ".join(f"{k} {v}" for k, v in kinds.items()))
