"""Near duplicates, classifiers, archives and the pipeline. All texts and pages are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import corpus_pipeline
import pytest

from immunolytics.llm import jobs
from immunolytics.llm.near_dedup import near_duplicates
from immunolytics.llm.storage import new_folder
from immunolytics.llm.subwords import END, SubwordEncoder
from immunolytics.llm.toxicity import score_toxicity, train_toxicity
from immunolytics.llm.warc import read_pages, write_pages
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    """Each id's smallest reachable id, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    lowest = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(6)
    word = lambda: f"w{pick.randint(0, 5000)}"
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two  words", 5: "TWO WORDS"}
    base = [word() for _ in range(120)]
    for i in range(10, 40):  # each copy changes one more word of the one before
        base = [*base]
        base[pick.randrange(len(base))] = word()
        texts[i] = " ".join(base)
    texts |= {i: " ".join(word() for _ in range(pick.randint(1, 60))) for i in range(50, 60)}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    found = near_duplicates(df).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates(df.limit(0)).count() == 0


def test_pipeline_drops_near_copies_from_a_similarity_of_80_percent(spark):
    pick, texts = random.Random(3), []
    for i in range(0, 60, 2):
        words = [f"w{pick.randint(0, 10**6)}" for _ in range(100)]
        near = [*words[:30], "new", *words[31:70], "new", *words[71:]]  # shares 86 of 106 shingles
        texts += [(i, " ".join(words)), (i + 1, " ".join(near))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 60, 2))


def test_pipeline_judges_rows_without_an_id_and_repeated_ids(spark, tmp_path):
    pick = random.Random(5)
    clean = lambda: " ".join(f"{pick.choice('bcdfgklmp')}{pick.choice('aeiou')}{pick.randint(0, 9)}rn" for _ in range(40))
    taught = [(i, clean() + " moron" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(taught, "doc_id long, text string, toxic int").drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    one, two, three = clean(), clean(), clean()
    odd = [(None, one), (None, one), (None, two + " moron"), (900, two), (900, two), (900, three), (901, three), (902, None), (902, None), (None, "")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in taught] + odd, "doc_id long, text string")
    order = lambda rows: sorted(rows, key=repr)
    found = lambda df: order((r.doc_id, r.text) for r in df.where("doc_id IS NULL OR doc_id >= 900").collect())
    clean_docs = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert found(clean_docs) == order(x for x in odd if "moron" not in (x[1] or ""))
    distinct = [(None, one), (900, two), (900, three), (902, None), (None, "")]
    assert found(corpus_pipeline.drop_near_duplicates(spark, clean_docs, "")) == order(distinct)


def test_pipeline_drops_poor_texts_without_an_id(spark, tmp_path):
    texts = [(i, "### $$$ " * 30 if i % 2 else f"the story of day {i} and of what we did in town {i} " * 2, i % 2) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - poor) for i, _, poor in texts], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(None, texts[0][1]), (None, texts[1][1])], "doc_id long, text string")
    kept = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).where("doc_id IS NULL").collect()
    assert [r.text for r in kept] == [texts[0][1]]


def test_quality_scores_separate_held_out_labels(spark):
    folder = sf_dir("sf0.01")
    labels = jobs.read(spark, folder, "labels").select("doc_id", "quality")
    rows = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.quality for r in rows)
    assert right >= 0.95 * len(rows)


def test_quality_without_labels_gives_one_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {(r.score, r.predicted) for r in jobs.score_quality(docs, labels).collect()} == {(0.5, 1)}


def test_toxicity_is_found_and_clean_text_left_alone(spark):
    pick = random.Random(8)
    clean = lambda: [f"{pick.choice('bcdfgklmp')}{pick.choice('aeiou')}{pick.randint(0, 9)}rn" for _ in range(40)]
    rows = [(i, " ".join([*clean(), *(["moron"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = train_toxicity(df.drop("toxic").where("doc_id < 300"), df.drop("text"))
    tested = score_toxicity(df.where("doc_id >= 300"), chain).collect()
    assert all(r.is_toxic == (r.doc_id % 4 == 0) for r in tested)
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert [r.is_toxic for r in score_toxicity(odd, chain).collect()] == [False, False]
    untaught = train_toxicity(df.drop("toxic"), df.drop("text").limit(0))
    assert score_toxicity(df.limit(3), untaught).count() == 3


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/\r\nX: y", long), (3, None, long), (9, "http://b", long), (1, "http://c", "short"), (2, "u", "short")]
    return spark.createDataFrame([*rows, (4, "n", None), (None, "n", long), (7, "big", "x\r\n\r\n" * 40_000)], "page_id long, url string, html string")


def test_archives_round_trip_with_revisits(spark, pages):
    folder = new_folder(spark, "warc-test")
    write_pages(pages, folder)
    found = {r.page_id: r for r in read_pages(spark, folder).collect()}
    assert len(found) == pages.count()
    for r in pages.collect():
        payload = (r.html or "").encode()
        assert (found[r.page_id].payload_bytes, found[r.page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    headers = spark.read.format("warc").option("payload", "false").load(folder).where("record_type = 'revisit'")
    assert headers.count() == 2 and headers.where("payload IS NOT NULL").count() == 0


def test_pipeline_stores_the_ids_of_packed_sequences(spark):
    texts = [(1, "some words " * 3000), (2, "short"), (2, "other"), (None, "no id"), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)
    whole = [b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == 1)]
    whole += [p.ids for p in pieces if p.doc_id != 1]
    encoded = SubwordEncoder(jobs.tokenizer("byte_bpe_50k.json")).encode([t for _, t in texts])
    assert sorted(whole) == sorted(ids + END for ids in encoded)


def test_pipeline_packs_what_the_stages_keep(spark):
    folder = sf_dir("sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < jobs.read(spark, folder, "documents").count()
