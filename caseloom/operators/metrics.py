"""ROC AUC: the fraction of (default, non-default) pairs in which the default scores higher, counting ties as half."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from caseloom.functions.naming import TARGET
from caseloom.functions.sql import array_of, quote, create_local_df, aggregate_by
from caseloom.operators.ranking import SLICE, with_range_slices, preceding_sum_expr

# The error in each class's score distribution is at most 1/2000 + 1/10000, so the AUC error is at most twice that.
N_QUANTILES = 1000
QUANTILE_ACCURACY = 10_000

# Count concordant pairs across a group's slices (at most one per task): defaults outrank non-defaults in lower slices.
CROSS_SLICE_CONCORDANCE_EXPR = f"""
    aggregate(
        sort_array(collect_list(struct({SLICE}, n_pos, n_neg))),
        struct(0D AS below, 0D AS won),
        (so_far, part) -> struct(so_far.below + part.n_neg AS below, so_far.won + part.n_pos * so_far.below AS won)
    ).won"""


def roc_auc(
    frame: DataFrame,
    score: str,
    label: str = TARGET,
    by: Sequence[str] = (),
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute exact ``n_pos``, ``n_neg`` and ``auc`` per group, ignoring null scores. ``auc`` requires both classes.

    Rows are aggregated by distinct score, then by range-partitioned slice, then by group, so no single task processes
    an entire group or all rows with a tied score. ``means`` maps names to expressions to average in the same pass.
    """
    means = means or {}
    agg_exprs = {"n_pos": f"count_if({label} = 1)", "n_neg": f"count_if({label} = 0)"}
    agg_exprs |= {name: f"sum({expr})" for name, expr in means.items()}
    per_score_df = aggregate_by(
        frame.filter(f"{quote(score)} IS NOT NULL"), [*by, score], agg_exprs
    )
    return compute_sliced_auc(
        with_range_slices(per_score_df, by, score), score, by, list(means)
    )


def compute_sliced_auc(
    per_score_df: DataFrame, score: str, by: Sequence[str], means: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_auc`` from per-score counts and sums. Slice IDs must be non-decreasing in score order."""
    negatives_below_expr = preceding_sum_expr("n_neg", [*by, SLICE], quote(score))
    ranked_df = per_score_df.selectExpr(
        "*", f"n_pos * ({negatives_below_expr} + n_neg / 2) AS wins"
    )
    sum_exprs = {name: f"sum({name})" for name in ("n_pos", "n_neg", *means)}
    per_slice_df = aggregate_by(
        ranked_df, [*by, SLICE], sum_exprs | {"wins": "sum(wins)"}
    )
    per_group_df = aggregate_by(
        per_slice_df,
        by,
        sum_exprs | {"wins": f"sum(wins) + {CROSS_SLICE_CONCORDANCE_EXPR}"},
    )
    return per_group_df.selectExpr(
        *map(quote, by),
        "coalesce(n_pos, 0) AS n_pos",
        "coalesce(n_neg, 0) AS n_neg",
        "try_divide(wins, double(n_pos) * n_neg) AS auc",
        *(f"try_divide({name}, n_pos + n_neg) AS {name}" for name in means),
    )


def compute_overall_auc(
    frame: DataFrame, score: str, label: str = TARGET
) -> float | None:
    """Compute the exact AUC over all rows and collect it to the driver."""
    return roc_auc(frame, score, label).collect()[0].auc


def sketched_auc(frame: DataFrame, score: str, label: str = TARGET) -> DataFrame:
    """Compute exact ``n_pos`` and ``n_neg``, and ``approx_auc`` to within 0.0012 using one quantile sketch per class.

    Requires a single scan and shuffles only the sketches.
    """
    percentiles = array_of(
        f"{(step + 0.5) / N_QUANTILES}D" for step in range(N_QUANTILES)
    )
    score_exprs = [f"if({label} = {value}, {score}, NULL)" for value in (1, 0)]
    n_pos, n_neg, pos_quantiles, neg_quantiles = frame.selectExpr(
        *(f"count({expr}) AS n{i}" for i, expr in enumerate(score_exprs)),
        *(
            f"approx_percentile({expr}, {percentiles}, {QUANTILE_ACCURACY}) AS q{i}"
            for i, expr in enumerate(score_exprs)
        ),
    ).first()
    auc = None
    if n_pos and n_neg:
        ranks = [
            np.searchsorted(neg_quantiles, pos_quantiles, side)
            for side in ("left", "right")
        ]
        auc = float(np.mean(ranks)) / N_QUANTILES
    return create_local_df(
        frame.sparkSession,
        [(n_pos, n_neg, auc)],
        "n_pos bigint, n_neg bigint, approx_auc double",
    )
