"""Near words, nearest vectors and phrases against brute force. All rows are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from immunolytics.llm import collocations as collocation_module
from immunolytics.llm.collocations import PhraseCounter, PhraseTrie, collocations, count_batch
from immunolytics.llm.spelling import count_words, group_variants, near_words
from immunolytics.llm.vector_search import nearest_neighbours

PICK = random.Random(5)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_near_words_are_all_pairs_one_edit_apart(spark):
    # few letters give many near words and repeated bigrams
    words = sorted({"".join(PICK.choice("abé") for _ in range(PICK.randint(4, 8))) for _ in range(400)} | {"a" * n for n in range(4, 14)})
    near = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert len(near) == len({(r.word, r.near) for r in near})
    assert {(r.word, r.near) for r in near} == {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and distance(a, b) == 1}


def test_variants_follow_to_the_last_form(spark):
    counts = {"spelling": 1000, "speling": 100, "spelin": 9, "spellings": 400, "another": 50, "anothér": 10, "anothir": 50}
    rows = {r.word: r for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows.keys() == counts.keys()
    assert (rows["spelin"].form, rows["spelin"].root, rows["spelin"].form_n) == ("speling", "spelling", 100)
    assert (rows["spellings"].form, rows["spellings"].root, rows["spellings"].n_near) == (None, "spellings", 1)
    assert rows["anothér"].form == "another" and rows["anothér"].n_near == 2  # the first of equally frequent ones


def test_word_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(None, 1), ("", 2), ("Straße ÉCOLE école straße\x00STRASSE " * 3, 3), ("12 !?", 4)], "text string, n int")
    assert dict(map(tuple, count_words(docs, 5, 3).collect())) == {"straße": 6, "strasse": 3, "École": 3, "école": 3}
    none = count_words(docs.limit(0))
    assert group_variants(none).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    numbers = np.random.default_rng(3)
    base = numbers.standard_normal((400, 8))
    base[50:150] = base[0]  # copies: ties go to the smaller id
    base[200:250] = base[1] + numbers.standard_normal((50, 8)) * 1e-3
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(base)]
    odd = [(900, None), (910, [0.0] * 8), (920, [1.0] * 7 + [None]), (930, [float("nan")] * 8), (940, [float("inf")] + [1.0] * 7), (950, [1.0, 2.0]), (960, []), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + rows[:20] + [(i, v, None, None) for i, v in odd], "vec_id long, embedding array<double>, score string, rank int")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0")).collect()
    unit = base / np.linalg.norm(base, axis=1)[:, None]
    assert {r.query_id for r in found} == set(range(0, 400, 10))
    hits = 0
    for q in range(0, 400, 10):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        cosines = unit @ unit[q]
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5] and q not in {v for _, v, _ in own}
        assert np.allclose([s for _, _, s in own], [cosines[v] for _, v, _ in own], atol=1e-12)
        hits += len({v for _, v, _ in own} & set(sorted(set(range(400)) - {q}, key=lambda v: (-round(cosines[v], 12), v))[:5]))
    assert hits >= 0.9 * 200
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == [50, 51, 52, 53, 54]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def brute_collocations(docs: list[tuple[str | None, str | None]], least: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        of_lang = counts.setdefault(lang if lang is not None else "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 5):
                of_lang.update(zip(*[words[i:] for i in range(k)], strict=False))
    found = set()
    for lang, c in counts.items():
        frequent = {p for p in c if len(p) > 1 and c[p] >= least}
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * c[p] >= 80 * c[p[i:j]]}
        n = sum(v for p, v in c.items() if len(p) == 1)
        for p in frequent - inner:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            found.add((lang, " ".join(p), c[p], c[p[:k]], c[p[k:]], n, score))
    return found


def test_collocations_match_brute_force(spark):
    def text() -> str:
        words = ["New", "york", "a", "b", "é", "\x01x", "of the", "of the city", "one two three four five", ".", "\t", "\n"]
        return " ".join(PICK.choice(words) for _ in range(200))

    docs = [(PICK.choice(["en", "de", None, ""]), text()) for _ in range(30)] + [("en", None), ("fr", ""), ("en", "x " * 3000)]
    frame = spark.createDataFrame([(*d, 1, "n") for d in docs], "lang string, text string, a int, phrase string")
    rows = collocations(frame, least=10).collect()
    assert {(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in rows} == brute_collocations(docs, 10)
    for lang in {r.lang for r in rows}:
        own = sorted((r for r in rows if r.lang == lang), key=lambda r: (-r.score, -r.a, r.phrase.encode()))
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
    assert collocations(frame.limit(0)).count() == 0


@pytest.mark.parametrize("burst", [2, 1000])
def test_trie_counts_beginnings_too(burst):
    phrases = [tuple(PICK.randint(1, 3) for _ in range(PICK.randint(1, 4))) for _ in range(500)]
    trie = PhraseTrie(burst)
    packed = np.array([[*p, 0, 0, 0][:4] for p in phrases])
    trie.add(packed[:, 0], packed[:, 1] << 42 | packed[:, 2] << 21 | packed[:, 3])
    expected = Counter(phrase[:k] for phrase in phrases for k in range(2, len(phrase) + 1))
    runs = [(p, n) for phrases, counts in trie.spill(2) for p, n in zip(zip(*phrases.tolist(), strict=True), counts.tolist(), strict=True)]
    assert dict(runs) == expected and len(runs) == len(expected) and not trie.root


def test_rare_first_words_share_a_container():
    trie = PhraseTrie()
    firsts, seconds = np.r_[np.full(100, 1), np.arange(2, 5002)], np.r_[np.arange(100) + 2, np.full(5000, 1)]
    for _ in range(2):
        trie.add(firsts, seconds << 42)
    assert list(trie.root) == [1]
    (_, words), (pairs, counts), *_ = trie.spill(1)
    assert len(words) == 5001 and len(counts) == 5100 and set(counts.tolist()) == {2}
    assert set(zip(*pairs.tolist(), strict=True)) == set(zip(firsts.tolist(), seconds.tolist(), strict=True))


def test_words_end_at_spaces_tabs_and_marks_only():
    counter = PhraseCounter("en", None)
    text = "Ab\u00a0c\x1cd  \tÉ e. f?!\x0bg"  # odd white space, made up for the test
    found = {p for b in (*counter.add(text), *counter.count(last=True)) for p in b.column("phrase").to_pylist()}
    assert found == {"ab\u00a0c\x1cd", "É", "e", "f", "g", "ab\u00a0c\x1cd É", "É e"}


def test_phrase_counts_leave_a_task_in_small_batches():
    counter = PhraseCounter("en", None)
    text = " ".join(f"w{i}" for i in range(120_000))  # invented for the test
    batches = [*counter.add(text), *counter.count(last=True)]
    assert max(len(b) for b in batches) <= 50_000
    assert sum(len(b) for b in batches) == 120_000 + 119_999


def test_languages_share_one_limit_within_a_batch(monkeypatch):
    monkeypatch.setattr(collocation_module, "MOST_ENTRIES", 2000)
    monkeypatch.setattr(collocation_module, "CHARACTERS_AT_ONCE", 1000)
    langs = [f"l{i % 6}" for i in range(300)]
    texts = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(300)]  # invented for the test
    counters, most, total = {}, 0, 0
    for out in count_batch(counters, pa.RecordBatch.from_pydict({"lang": langs, "text": texts}), None):
        most = max(most, sum(c.held for c in counters.values()))
        total += sum(out.column("f").to_pylist())
    assert 0 < most <= 2000 + 1000
    assert total + sum(sum(b.column("f").to_pylist()) for c in counters.values() for b in c.count(last=True)) == 300 * (50 + 49)
