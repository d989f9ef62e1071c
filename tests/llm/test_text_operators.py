"""Operators on single texts against brute force and the tokenizer libraries. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from immunolytics.llm import piece_codec
from immunolytics.llm.fingerprints import compare_with_edits, within_radius
from immunolytics.llm.packing import pack_documents, pack_histogram
from immunolytics.llm.piece_codec import PieceEncoder, encode_and_decode
from immunolytics.llm.quality_rules import apply_quality_rules
from immunolytics.llm.subwords import SubwordEncoder
from immunolytics.llm.token_counts import PieceCounter, count_tokens
from immunolytics.llm.token_files import PerfectHash, TokenFile, read_token_files, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, words string, n_words int"
ODD = [None, "", "  \n", "one", "a b c d", "the cat sat on the mat " * 30, "x" * 5000, "é字𝄞 <s>\x00 'll　#", "a\n\na\nb\na\n"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, a NULL id, and extra columns named like results."""
    rows = [(i, t, "extra", 7) for i, t in enumerate(ODD)] + [(3, "one", "extra", 7), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def noise(n: int) -> list[str]:
    pick, parts = random.Random(4), ["a", "er", "the", "1", " ", "  ", "\n", "\t", "'s", "é", "字", "▁", "<s>", "\x1c", "\x85", ".", "Σ"]
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(n)]


def test_text_counts_match_brute_force(docs):
    for r in apply_quality_rules(docs).collect():
        words = WORD.findall(r.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_rules_keep_prose_and_refuse_symbols(spark):
    prose = " ".join(f"the word{i} of and to place{i}" for i in range(30))
    texts = [(1, prose), (2, re.sub(r"(\w+)", r"\1###", prose))]
    kept = apply_quality_rules(spark.createDataFrame(texts, "doc_id long, text string")).select("doc_id", "kept").collect()
    assert dict(map(tuple, kept)) == {1: True, 2: False}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_subword_ids_equal_the_library(name):
    library = Tokenizer.from_file(tokenizer(name))
    special = [t.content for t in library.get_added_tokens_decoder().values()]
    texts = noise(3000) + [f"end{a}{t}{b}Start {t}" for t in special for a in ("", " ", "\n") for b in ("", "  ")] + special
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert SubwordEncoder(tokenizer(name), table_size=500).encode(texts) == expected


def test_piece_ids_equal_the_library_and_decode(docs):
    library, texts = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model")), noise(3000)
    expected = [np.array(x, "<u4").tobytes() for x in library.encode(texts, add_bos=True, add_eos=True)]
    assert PieceEncoder(tokenizer("piece_bpe_32k.model")).encode(texts) == expected
    for r in encode_and_decode(docs, tokenizer("piece_bpe_32k.model"), with_text=True).join(docs, "doc_id").collect():
        assert r.decoded == (r.text or "") and r.n_tokens == len(r.ids) // 4


def test_a_wrong_encoding_of_any_text_is_an_error(spark, monkeypatch):
    encoder = PieceEncoder(tokenizer("piece_bpe_32k.model"))
    encoder.encode(["one two"])
    encoder.table["▁two"] = encoder.table["▁one"]
    monkeypatch.setattr(piece_codec, "encoder_of", lambda path: encoder)
    batch = pa.RecordBatch.from_pydict({"doc_id": [7, 8, 9], "text": ["one", "two", "one"]})
    frame = SimpleNamespace(select=lambda *_: frame, mapInArrow=lambda run, schema: list(run(iter([batch]))))
    with pytest.raises(ValueError, match="doc_id 8"):
        encode_and_decode(frame, "")


def test_words_merged_together_equal_words_merged_singly():
    encoder = PieceEncoder(tokenizer("piece_bpe_32k.model"))
    words = {w for text in noise(3000) for w in encoder.words.findall(encoder.model.normalize(text))} | {"a" * n for n in range(1, 30)}
    encoder.learn(words)
    assert encoder.table == {w: encoder.ids(w) for w in words}


def test_piece_counts_equal_greedy_matching(docs, none):
    vocabulary = {"▁a", "▁ab", "▁abcd", "b", "c", "cde", "d", "▁", "a"}

    def greedy(word: str) -> int:
        word, at, n = "▁" + word, 0, 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
            if end is None:
                return 1
            at, n = end, n + 1
        return n

    pick = random.Random(2)
    words = ["".join(pick.choice("abcde") for _ in range(pick.randint(1, 12))) for _ in range(2000)]
    counter = PieceCounter(vocabulary)
    assert [counter.count(w) for w in words] == [greedy(w) for w in words]
    counted = count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect()
    assert len(counted) == docs.count() and all((r.n_tokens == 0) == (r.n_words == 0) for r in counted)
    assert count_tokens(none, tokenizer("piece_bpe_32k.model")).count() == 0


def test_packing_places_every_token_once(docs, none):
    longer = docs.unionByName(docs.withColumns({"doc_id": F.lit(50), "text": F.repeat(F.lit("some words "), 4000)}).limit(1))
    pieces = pack_documents(longer, tokenizer("byte_bpe_50k.json")).collect()
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert sum(p.length for p in pieces if p.doc_id == 50) == next(p.doc_tokens for p in pieces if p.doc_id == 50)
    assert pack_documents(none, tokenizer("byte_bpe_50k.json")).count() == 0


def test_histogram_is_used_up_exactly():
    counts = {i: (i * 37) % 101 for i in range(1, 65)}
    used, total = dict.fromkeys(counts, 0), 0
    for mix, n in pack_histogram(counts, 64):
        assert sum(mix) <= 64
        total += n
        for size in mix:
            used[size] += n
    assert used == counts
    assert total * 64 <= 1.03 * sum(k * n for k, n in counts.items()) + 64


def test_token_files_round_trip(docs, none):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    files = write_token_files(docs, tokenizer("word_bpe_49k.json"))
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    at, expected = 0, []
    for r in rows:
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected.append((r.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, read_token_files(files).collect()), key=lambda r: r[1]) == expected
    path = files.orderBy(F.desc("first_key")).first().path
    assert TokenFile(path).find(np.array([8, 12345])).tolist()[1] == -1
    assert read_token_files(write_token_files(none, tokenizer("word_bpe_49k.json"))).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 20_000)
    keys = np.unique(keys)
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(len(keys)))


def test_fingerprints_compare_with_the_next_document(docs, none):
    rows = compare_with_edits(docs, blocks=3).collect()
    assert len(rows) == docs.count() and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert len({r.fingerprint for r in rows if r.doc_id == 3}) == 1
    assert compare_with_edits(none, blocks=3).count() == 0


def test_radius_search_finds_all_pairs(spark):
    pick = random.Random(3)
    prints = [pick.getrandbits(128) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in pick.sample(range(128), pick.randint(1, 5))) for p in prints * 3]
    df = spark.createDataFrame([(f"{p:032x}",) for p in prints] + [(None,)], "fingerprint string")
    expected = {(f"{a:032x}", f"{b:032x}") for a in prints for b in prints if (a ^ b).bit_count() <= 3}
    assert set(map(tuple, within_radius(df, df, radius=3).collect())) == expected
