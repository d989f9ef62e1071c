"""Word-piece token counts in one pass over the characters, without building the pieces.

Greedy longest-match tokenisation takes, again and again, the longest piece of
the vocabulary that the rest of a word starts with. The automaton here is a
trie of the pieces in which each node knows where to go on if no longer match
follows, and how many pieces are then settled. Every character so costs a
constant number of steps on average, also where a greedy match has to back up.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from immunolytics.llm.word_hashes import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_START = "▁"


class PieceCounter:
    """Counts the pieces of words. Pieces that begin a word carry the mark ``start``, all others continue one."""

    def __init__(self, pieces: Iterable[str], start: str = WORD_START, table_size: int = 500_000):
        self.start, self.table, self.table_size = start, {}, table_size
        self.next: list[dict[str, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            ends[node] = True
        self.fail: list[int | None] = [None] * len(self.next)
        self.settled = [0] * len(self.next)
        waiting = deque([0])
        while waiting:
            above = waiting.popleft()
            for c, node in self.next[above].items():
                waiting.append(node)
                if ends.get(node):
                    self.fail[node], self.settled[node] = 0, 1
                    continue
                back, n = self.fail[above], self.settled[above]
                while back is not None and c not in self.next[back]:
                    n += self.settled[back]
                    back = self.fail[back]
                if back is not None:
                    self.fail[node], self.settled[node] = self.next[back][c], n

    def count(self, word: str) -> int:
        """Pieces of one word; 1 if the vocabulary can't spell it, as for an unknown word."""
        node, n = 0, 0
        for c in self.start + word:
            while (to := self.next[node].get(c)) is None:
                n += self.settled[node]
                if (node := self.fail[node]) is None:
                    return 1
            node = to
        while node:
            n += self.settled[node]
            if (node := self.fail[node]) is None:
                return 1
        return n

    def total(self, words: list[str]) -> int:
        """Pieces of many words; each distinct word is counted once while the table has room."""
        table = self.table
        if len(table) > self.table_size:
            table.clear()
        for word in set(words).difference(table):
            table[word] = self.count(word)
        return sum(map(table.__getitem__, words))


def vocabulary(model_path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model, whose first pieces of words carry a mark."""
    model = SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


@lru_cache(maxsize=1)
def counter_of(model_path: str) -> PieceCounter:
    """This worker's counter, kept from task to task."""
    return PieceCounter(vocabulary(model_path))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for every row; NULL, empty and blank texts have none of either."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(model_path)
        for batch in batches:
            for part, _, _ in slices(batch, "text"):
                words = [WORD.findall(t or "") for t in part.column("text").to_pylist()]
                counts = [pa.array([f(w) for w in words], pa.int64()) for f in (len, counter.total)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts], ["doc_id", "n_words", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
