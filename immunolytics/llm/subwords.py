"""Token ids of whole texts by the tokenizers library, each distinct piece of text encoded once per worker.

Words repeat, and a byte-pair tokenizer treats every run "white space, then
other characters" on its own: no token and no merge crosses from a word into
the white space after it. So a text's ids are those of its runs in order. They
are looked up in a table of bounded size that lives as long as its Python worker.
Texts that hold a special token go to the library whole, which gives it its own id.
New runs that are one word of Latin letters go straight to the tokenizer's
model, spelled as its first steps would spell them; the others take all steps.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WHITE_TWICE = re.compile(f"[{WHITE}][ \n]")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"[!-&(-/:-@\[-`{-~]"
ONE_WORD = re.compile(rf"(\n?)( ?[{LETTERS}]+)({MARKS}{{0,3}})")
ID_BYTES = 4
END = (1).to_bytes(ID_BYTES, "little")


def runs_of(text: str) -> list[str]:
    """Parts that a tokenizer treats on their own: plain cuts before single spaces and line feeds where those are enough."""
    if "\0" in text or WHITE_TWICE.search(text):
        return RUNS.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class SubwordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the library does with ``add_special_tokens=False``."""

    def __init__(self, path: str, table_size: int = 600_000):
        self.path, self.library = path, None
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.table: dict[str, bytes] = {}
        self.table_size = table_size
        self.marks: dict[str, bytes] = {}
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(256))))
        self.spelling = {ord(c): self.spelled(c) for c in letters} | {ord(" "): self.spelled(" a").removesuffix("a")}

    def spelled(self, word: str) -> str:
        """What the tokenizer's model gets to see of one word."""
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(word)[0][0]

    def mark(self, mark: str) -> bytes:
        """The ids of a line feed or of up to three punctuation marks."""
        if mark not in self.marks:
            self.marks[mark] = packed(self.tokenizer.encode(mark, add_special_tokens=False).ids)
        return self.marks[mark]

    def add(self, runs: list[str]) -> None:
        """Put the ids of new runs into the table."""
        model, others = self.tokenizer.model, []
        for run in runs:
            if m := ONE_WORD.fullmatch(run):
                before, word, after = m.groups()
                ids = self.table.get(word) or packed([t.id for t in model.tokenize(word.translate(self.spelling))])
                self.table[run] = self.mark(before) + ids + self.mark(after)
            else:
                others.append(run)
        for i in range(0, len(others), 10_000):
            part = others[i : i + 10_000]
            for run, encoding in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.table[run] = packed(encoding.ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL counts as empty."""
        if special := {i for i, t in enumerate(texts) if t and any(s in t for s in self.special)}:
            self.library = self.library or Tokenizer.from_file(self.path)
            others = iter(self.encode([t for i, t in enumerate(texts) if i not in special]))
            return [packed(self.library.encode(t, add_special_tokens=False).ids) if i in special else next(others) for i, t in enumerate(texts)]
        runs = [runs_of(t or "") for t in texts]
        new = list(set().union(*runs).difference(self.table))
        if len(self.table) + len(new) > self.table_size:
            self.table = {}
            new = list(set().union(*runs))
        self.add(new)
        return [b"".join(map(self.table.__getitem__, r)) for r in runs]


@lru_cache(maxsize=1)
def encoder(path: str) -> SubwordEncoder:
    """This worker's encoder, kept from task to task. It has one core, so the library's own threads stay off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return SubwordEncoder(path)
