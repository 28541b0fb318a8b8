"""Staged evaluation of boosted models, computing the exact AUC after each boosting round."""

from collections.abc import Sequence
from itertools import batched

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from caseloom.functions.sql import assign, aggregate_by, union_all
from caseloom.models.scoring import staged_counts
from caseloom.models.trees import Model
from caseloom.operators.folds import FOLD
from caseloom.operators.metrics import compute_sliced_auc
from caseloom.operators.ranking import SLICE
from caseloom.workspace import checkpoint

# Limits each batch's shuffle to this many rows per case, regardless of the number of trees.
ROUNDS_PER_RUN = 64


def staged_aucs(df: DataFrame, models: Sequence[Model], rounds: range) -> DataFrame:
    """Return ``fold``, ``tree_num`` and ``auc`` for the given rounds, shuffling their scores only once.

    Scores are partitioned by fold, round and score bucket. Bucket boundaries come from approximate quantiles and only
    balance the load across tasks; they do not affect the result.
    """
    scores_df = staged_counts(df, models, rounds)
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = scores_df.approxQuantile(
        "log_odds", [i / n_buckets for i in range(n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({float("-inf"), 0.0, *bounds, float("inf")})
    bucketizer = Bucketizer(
        splits=splits, inputCol="log_odds", outputCol=SLICE, handleInvalid="keep"
    )
    bucketed_df = assign(bucketizer.transform(scores_df), {SLICE: f"int({SLICE})"})
    group_cols = [FOLD, "tree_num"]
    count_exprs = {"n_pos": "sum(n_pos)", "n_neg": "sum(n_neg)"}
    return compute_sliced_auc(
        aggregate_by(
            bucketed_df.repartition(*group_cols, SLICE),
            [*group_cols, SLICE, "log_odds"],
            count_exprs,
        ),
        "log_odds",
        group_cols,
    )


def aucs_by_round(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute ``staged_aucs`` for every round of one group's models on a materialized table, in bounded batches."""
    tree_numbers = sorted({tree.number for model in models for tree in model.trees})
    round_batches = (
        range(batch[0], batch[-1] + 1)
        for batch in batched(tree_numbers, ROUNDS_PER_RUN)
    )
    return union_all(
        checkpoint(staged_aucs(df, models, rounds)) for rounds in round_batches
    )
