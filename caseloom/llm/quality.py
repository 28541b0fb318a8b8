"""Quality filtering with two fixed base rules and a learned decision list, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.columns import DOC_ID
from caseloom.llm.decision_list import Rule, first_matching_rule, learn_decision_list
from caseloom.llm.text_statistics import RATIOS

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(stats_df: DataFrame, labels_df: DataFrame) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but have a ``quality`` of 0 in ``labels_df``.

    ``stats_df`` is the output of ``with_text_statistics``. Null ids and null labels are ignored, and a document with
    multiple labels is low quality if any of them is 0. Returns no rules if there are no labels.
    """
    doc_labels_df = labels_df.groupBy(DOC_ID).agg(F.min("quality").alias("quality"))
    training_df = (
        stats_df.filter(~_fails_base_rules())
        .select(DOC_ID, "n_words", *RATIOS)
        .join(doc_labels_df, DOC_ID)
    )
    return learn_decision_list(training_df, [*RATIOS, "n_words"], F.col("quality") == 0)


def apply_quality_rules(stats_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first matching learned rule, or null) and ``kept``.

    The base rules reject texts that have too few words (including null and empty texts) or are mostly repetition.
    Rows are evaluated independently, and existing columns with these three names are overwritten.
    """
    rejected_by = first_matching_rule(rules)
    passes_rules = ~_fails_base_rules() & rejected_by.isNull()
    return stats_df.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": passes_rules,
            "rejected_by": rejected_by,
        }
    )
