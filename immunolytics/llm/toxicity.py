"""Toxicity by a chain of linear models, one per category.

The chain predicts the categories in turn. Each logistic model sees which
telling word stems a text has and the probabilities that the earlier models gave
it. While training, those come from models that didn't see the text (out of
fold), so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolytics.llm.storage import saved
from immunolytics.llm.word_hashes import slices

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5)
#: Words of the narrower categories. A toxic text with one of them is an example of the category.
CATEGORIES = {
    "insult": ("idiot", "moron", "stupid", "loser", "clown"),
    "contempt": ("scum", "trash", "worthless", "pathetic", "disgusting"),
}
TOXIC = "toxic"


@dataclass(frozen=True)
class Chain:
    """Stems and, per category in order, the weights of stems, earlier categories and a constant."""

    stems: tuple[str, ...]
    models: tuple[tuple[str, np.ndarray], ...]

    def predict(self, present: np.ndarray) -> np.ndarray:
        """One column of probabilities per category for rows that mark the stems present."""
        x = present.astype(float)
        for _, weights in self.models:
            x = np.column_stack([x, probability(x, weights)])
        return x[:, len(self.stems) :]


def stems_of(text: str | None) -> set[str]:
    """The first letters of each word, in lower case; shorter words as they are."""
    words = set(WORD.findall((text or "").lower()))
    return {w[:n] for w in words for n in STEM_LENGTHS}


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5, rounds: int = 12) -> np.ndarray:
    """Weights and constant of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = probability(x[:, :-1], weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_chain(stems: tuple[str, ...], present: np.ndarray, labels: dict[str, np.ndarray], folds: int = 4) -> Chain:
    """Fit the categories of ``labels`` in their order on rows that mark the stems present."""
    x, fold, models = present.astype(float), np.arange(len(present)) % folds, []
    for name, y in labels.items():
        models.append((name, logistic(x, y)))
        unseen = np.zeros(len(x))
        for k in range(folds):
            unseen[fold == k] = probability(x[fold == k], logistic(x[fold != k], y[fold != k]))
        x = np.column_stack([x, unseen])
    return Chain(stems, tuple(models))


def marks(found: list[set[str]], stems: tuple[str, ...]) -> np.ndarray:
    """A row per text and a column per stem, true where the text has it."""
    return np.array([[s in f for s in stems] for f in found], bool).reshape(len(found), len(stems))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_stems: int = 96) -> Chain:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Stems are those that toxic texts have far more often than others do. Labels
    other than 0 and 1 and equal texts after the first are left out. Without toxic
    examples the chain gives every text a low probability.
    """
    chosen = labels.where(F.col(TOXIC).isin(0, 1)).select("doc_id", TOXIC).orderBy(F.xxhash64("doc_id"), TOXIC).limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).select(TOXIC, "text")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in slices(batch, "text"):
                found = [sorted(stems_of(t)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(TOXIC).cast(pa.int32()), pa.array(found, pa.list_(pa.string()))], [TOXIC, "stems"])

    sample = saved(texts.mapInArrow(split, f"{TOXIC} int, stems array<string>"))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum(TOXIC), F.lit(0))).first()
    with_stem = sample.select(TOXIC, F.explode("stems").alias("stem")).groupBy("stem")
    counts = with_stem.agg(F.sum(TOXIC).alias("bad"), F.count("*").alias("all")).where("bad >= 5")
    excess = F.col("bad") - F.col("all") * (toxic / max(n, 1))
    telling = counts.where(F.col("bad") > 0.5 * F.col("all")).orderBy((-excess * F.abs(excess) / F.col("all")), "stem")
    stems = tuple(r["stem"] for r in telling.limit(max_stems).collect())
    seeds = {c: {w[: max(STEM_LENGTHS)] for w in words} for c, words in CATEGORIES.items()}
    wanted = sorted({*stems, *(s for x in seeds.values() for s in x)})
    rows = sample.select(TOXIC, F.array_intersect("stems", F.array(*map(F.lit, wanted))).alias("stems")).collect()
    found, y = [set(r["stems"]) for r in rows], np.array([r[TOXIC] for r in rows], float)
    by_category = {c: y * np.array([bool(f & s) for f in found], float) for c, s in seeds.items()}
    return fit_chain(stems, marks(found, stems), by_category | {TOXIC: y})


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, a probability per category and ``is_toxic`` for every row; a NULL or empty text has no stems."""
    names = [f"p_{name}" for name, _ in chain.models]
    known = frozenset(chain.stems)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in slices(batch, "text"):
                found = [stems_of(t) & known for t in part.column("text").to_pylist()]
                scores = chain.predict(marks(found, chain.stems))
                columns = [pa.array(c) for c in scores.T]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *names])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = texts.mapInArrow(score, ", ".join(["doc_id long", *(f"{n} double" for n in names)]))
    return scored.withColumn("is_toxic", F.col(f"p_{TOXIC}") >= threshold)


def is_toxic(text: Column, chain: Chain, threshold: float = 0.5) -> Column:
    """Whether a text counts as toxic, as a column to filter by."""
    known = frozenset(chain.stems)

    def judge(texts: pa.Array) -> pa.Array:
        judged = [pa.array([], pa.bool_())]
        for part, _, _ in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            found = [stems_of(t) & known for t in part.column("text").to_pylist()]
            judged.append(pa.array(chain.predict(marks(found, chain.stems))[:, -1] >= threshold))
        return pa.concat_arrays(judged)

    return F.arrow_udf(judge, "boolean")(text.cast("string"))
