"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. Its
result is written as Parquet to shared storage and read again as the next
stage's documents, so a stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolytics.llm import jobs
from immunolytics.llm.near_dedup import near_duplicates
from immunolytics.llm.packing import pack_documents
from immunolytics.llm.storage import new_folder, stored
from immunolytics.llm.toxicity import is_toxic, train_toxicity


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``, for ids can be NULL or repeat; stored, so that numbers stay."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered documents whose number is among ``kept``, without the number."""
    return rows.join(kept.select("_row"), "_row", "left_semi").drop("_row")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return jobs.good_quality(docs, jobs.read(spark, data_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that count as toxic."""
    return docs.where(~is_toxic(F.col("text"), train_toxicity(docs, jobs.read(spark, data_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that a similarity of 0.8 or more links.

    Texts without words are never linked; of those that repeat an id, one stays.
    """
    rows = numbered(docs)
    judged = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), percent=80).withColumnRenamed("doc_id", "_row")
    repeats = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    group = F.when(repeats.isNull(), F.col("component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(judged, "_row").groupBy(group, repeats).agg(first.alias("first"))
    return only(rows, kept.select("first._row"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in training sequences."""
    return pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder, docs = new_folder(spark, "corpus"), jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
