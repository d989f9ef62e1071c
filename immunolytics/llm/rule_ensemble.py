"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled texts; every path from a root becomes a
conjunctive rule such as "symbols per word above 0.2 and few stop words". A
lasso-penalised logistic regression then weighs the rules and drops most of
them. The remaining rules compile into one Spark column expression, so scoring
needs no user functions. Trees and weights are both fitted by Spark on the
executors, however many labels there are.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolytics.llm.quality_rules import n_stop_words
from immunolytics.llm.text_stats import with_text_counts

Condition = tuple[str, str, float]
SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)")

MORE_COUNTS = {
    "n_stop_words": n_stop_words,
    "n_distinct_words": lambda words: F.size(F.array_distinct(words)),
}
CHARACTERS = {"n_upper": r"\p{Lu}{2,}", "n_marks": r"[!?]{2,}", "n_digits": r"[0-9]+"}
RATIOS = {
    "log_words": "ln(1 + n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
    "stop_words": "try_divide(n_stop_words, n_words)",
    "distinct_words": "try_divide(n_distinct_words, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "upper_runs": "try_divide(n_upper, n_words)",
    "mark_runs": "try_divide(n_marks, n_words)",
    "digit_runs": "try_divide(n_digits, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "words_per_line": "try_divide(n_words, n_lines)",
}


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model over conjunctive rules; ``intercept`` alone if there was nothing to learn from."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics' columns."""
        weights = [F.when(holds(rule), F.lit(w)).otherwise(0.0) for rule, w in self.rules]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(add, weights, F.lit(self.intercept))))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ratios of ``RATIOS``, all 0 for texts without words; the counts behind them are dropped."""
    counted = with_text_counts(docs, text, MORE_COUNTS).withColumns(
        {k: F.coalesce(F.regexp_count(F.col(text), F.lit(p)), F.lit(0)) for k, p in CHARACTERS.items()}
    )
    ratios = counted.withColumns({f"_{k}": F.coalesce(F.expr(v), F.lit(0.0)) for k, v in RATIOS.items()})
    return ratios.select(*docs.columns, *[F.col(f"_{k}").alias(k) for k in RATIOS])


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether every condition of a rule is met."""
    return reduce(and_, [F.col(c) <= v if op == "<=" else F.col(c) > v for c, op, v in rule])


def paths(tree_text: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The conditions from the root to each node, for all trees of a printed forest."""
    found, above = [], []
    for line in tree_text.splitlines():
        if line.lstrip().startswith("Tree "):
            above = []
        elif m := SPLIT.match(line):
            above = [x for x in above if x[0] < len(m[1])] + [(len(m[1]), (names[int(m[2])], m[3], float(m[4])))]
            found.append(tuple(sorted(c for _, c in above)))
    return list(dict.fromkeys(found))


def fit_rule_ensemble(
    training: DataFrame, label: str, n_trees: int = 12, depth: int = 3, penalty: float = 0.0005, seed: int = 7
) -> RuleEnsemble:
    """Fit on rows that hold the statistics and a 0/1 label; rows without a label are left out.

    With one class only, or no rows, the ensemble is its intercept: the
    smoothed share of label 1.
    """
    names = list(RATIOS)
    labelled = training.where(F.col(label).isin(0, 1)).select(*names, F.col(label).cast("double").alias("_label"))
    n, positive = labelled.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if positive in (0, n):
        return RuleEnsemble(math.log((positive + 1) / (n - positive + 1)))
    vectors = VectorAssembler(inputCols=names, outputCol="_x").transform(labelled)
    forest = RandomForestClassifier(
        featuresCol="_x", labelCol="_label", numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.6", seed=seed
    ).fit(vectors)
    rules = paths(forest.toDebugString, names)
    if not rules:
        return RuleEnsemble(math.log((positive + 1) / (n - positive + 1)))
    met = labelled.select("_label", *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    binary = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="_r").transform(met)
    lasso = LogisticRegression(
        featuresCol="_r", labelCol="_label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=40
    ).fit(binary.select("_label", "_r"))
    weighted = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(weighted))
