"""One job per operator over the tables of a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolytics.llm import packing, token_counts, token_files, warc
from immunolytics.llm.collocations import collocations
from immunolytics.llm.fingerprints import compare_with_edits
from immunolytics.llm.near_dedup import near_duplicates
from immunolytics.llm.piece_codec import encode_and_decode
from immunolytics.llm.quality_rules import apply_quality_rules
from immunolytics.llm.rule_ensemble import RATIOS, fit_rule_ensemble, text_statistics
from immunolytics.llm.storage import new_folder, saved
from immunolytics.llm.toxicity import score_toxicity, train_toxicity
from immunolytics.llm.vector_search import nearest_neighbours

ACCEPTED_QUALITY = 0.3


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: about a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text counts and whether the quality rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(docs).select("doc_id", *counts, "base_failed", "kept", "failed_rules")


def score_quality(docs: DataFrame, labels: DataFrame, *also: str) -> DataFrame:
    """``doc_id``, the columns ``also``, ``held_out``, ``score`` and ``predicted`` per row of ``docs``.

    The model learns from labelled documents outside the held-out fifth. A NULL
    text counts as empty. Statistics are computed once per text and saved, for
    they serve both training and scoring.
    """
    statistics = saved(text_statistics(docs.select("doc_id", *also, "text")).drop("text"))
    marks = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("_quality"))
    model = fit_rule_ensemble(statistics.join(marks, "doc_id").select(*RATIOS, "_quality"), "_quality")
    scored = statistics.select("doc_id", *also, held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int"))


def good_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> DataFrame:
    """The documents that the quality classifier accepts, with all their columns.

    The model learns from at most ``max_rows`` labelled documents outside the
    held-out fifth, chosen by a hash of their id. Documents are then scored and
    filtered as they are read, without a copy or a join.
    """
    marks = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("_quality"))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "_quality").limit(max_rows)
    taught = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = fit_rule_ensemble(saved(text_statistics(taught).select(*RATIOS, "_quality")), "_quality")
    own = {c: f"_own_{c}" for c in docs.columns}
    scored = text_statistics(docs.withColumnsRenamed(own).withColumn("text", F.col(own["text"])))
    # explode() keeps the optimizer from moving the condition below the statistics, which would then be worked out for each rule
    judged = scored.select(*own.values(), F.explode(F.array(model.score())).alias("_score")).where(F.col("_score") >= ACCEPTED_QUALITY)
    return judged.select(*(F.col(new).alias(c) for c, new in own.items()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score from 0 to 1."""
    return score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records on shared storage and read the archives back."""
    folder = new_folder(spark, "warc")
    warc.write_pages(read(spark, data_dir, "pages"), folder)
    return warc.read_pages(spark, folder)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group stays."""
    return near_duplicates(read(spark, data_dir, "documents"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How near each document's fingerprint is to that of an edited form and to that of the next document."""
    return compare_with_edits(read(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's sentencepiece ids and of the text decoded from them."""
    return encode_and_decode(read(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability per toxicity category and whether it counts as toxic."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read(spark, data_dir, "labels")))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to keyed files on shared storage and read them back."""
    files = token_files.write_token_files(read(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(files)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most firmly joined phrases of each language."""
    return collocations(read(spark, data_dir, "documents"))
