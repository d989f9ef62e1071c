"""Quality rules: a threshold table compiled into one Spark projection.

Each rule bounds one ratio of a text. The whole table becomes a single array
expression over the counts of ``text_stats``, so the job is one scan with no
user functions, no shuffle and no state; a document's cost follows its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolytics.llm.text_stats import with_text_counts

STOP_WORDS = (
    "the of and to in a is that it for on was be with as are this have from or "
    "la de et le les des un une est que qui en dans pour au du "
    "der die das und ist von den mit zu im auf eine ein nicht sich "
    "el los y una por para con se del al lo no es las su"
).split()

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """A text of at least ``min_words`` words fails if ``ratio`` is outside ``low`` to ``high``."""

    name: str
    ratio: str
    low: float
    high: float
    min_words: int = MIN_WORDS


RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 16.0),
    Rule("symbols", "n_symbols / n_words", 0.0, 0.25),
    Rule("stop_words", "n_stop_words / n_words", 0.02, 1.0, min_words=80),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.0, 0.6),
)


def n_stop_words(words: Column) -> Column:
    """How many words are common function words of English, French, German or Spanish."""
    return F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of counts breaks, in the table's order."""
    broken = [
        F.when((F.col("n_words") >= r.min_words) & ~F.expr(r.ratio).between(r.low, r.high), F.lit(r.name)) for r in rules
    ]
    return F.filter(F.array(*broken), lambda name: name.isNotNull())


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every input row and column, with the counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words or with more than 20 % of
    their words in repeated five-word windows; NULL, empty and blank texts have
    no words and so fail. Repeated rows are judged alike. An input column named
    like a result column is replaced.
    """
    counted = with_text_counts(docs, text, {"n_stop_words": n_stop_words})
    few_or_repeated = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    judged = counted.withColumns({"base_failed": few_or_repeated, "failed_rules": failed_rules(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
