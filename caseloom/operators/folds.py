"""Validation splits: stratified folds grouped by week, half splits of the cases, and class weights."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID, TARGET, WEEK
from caseloom.functions.sql import aggregate_by, lookup_expr
from caseloom.operators.ranking import with_positions

FOLD = "fold"
N_FOLDS = 5

# Only one pair of counts per week is collected. More distinct values than this means the column does not hold weeks.
MAX_WEEKS = 50_000

COST_TOLERANCE = 1e-12


def assign_weeks_to_folds(
    class_counts: Mapping[int, tuple[int, int]], n_folds: int = N_FOLDS
) -> dict[int, int]:
    """Assign each week to a fold, numbered from 1, so that both classes are evenly distributed.

    Weeks are assigned greedily, most imbalanced first, to the fold that minimizes the standard deviation of class
    shares across folds. Ties go to the fold with the fewest cases, then to the lowest fold number.
    """
    class_totals = np.maximum(np.sum(list(class_counts.values()), axis=0), 1)
    fold_counts = np.zeros((n_folds, 2))
    fold_by_week = {}
    for week, counts in sorted(
        class_counts.items(), key=lambda item: (-abs(item[1][0] - item[1][1]), item[0])
    ):
        candidate_counts = fold_counts + np.eye(n_folds)[:, :, None] * counts
        costs = (candidate_counts / class_totals).std(axis=1).mean(axis=1)
        best_fold = int(
            np.where(
                costs <= costs.min() + COST_TOLERANCE, fold_counts.sum(axis=1), np.inf
            ).argmin()
        )
        fold_counts, fold_by_week[week] = candidate_counts[best_fold], best_fold + 1
    return fold_by_week


def build_fold_expr(
    cases_df: DataFrame, label_col: str = TARGET, n_folds: int = N_FOLDS
) -> str:
    """Assign folds using the full set of cases and return an expression mapping week to fold, which avoids a join."""
    weekly_counts_df = aggregate_by(
        cases_df,
        [WEEK],
        {"n_neg": f"count_if({label_col} = 0)", "n_pos": f"count_if({label_col} = 1)"},
    )
    rows = weekly_counts_df.take(MAX_WEEKS + 1)
    if len(rows) > MAX_WEEKS:
        raise ValueError(f"{WEEK} has more than {MAX_WEEKS} values.")
    fold_by_week = assign_weeks_to_folds(
        {week: (n_neg, n_pos) for week, n_neg, n_pos in rows}, n_folds
    )
    when_clauses = " ".join(
        f"WHEN {WEEK} IN ({', '.join(str(week) for week in fold_by_week if fold_by_week[week] == fold)}) THEN {fold}"
        for fold in sorted(set(fold_by_week.values()))
    )
    return f"CASE {when_clauses} END" if fold_by_week else "int(NULL)"


def with_folds(df: DataFrame, cases_df: DataFrame | None = None) -> DataFrame:
    """Add a ``fold`` column. Pass ``cases_df`` to derive the folds from it if ``df`` is costly to scan or lacks cases."""
    return df.selectExpr(
        "*", f"{build_fold_expr(df if cases_df is None else cases_df)} AS {FOLD}"
    )


def second_half_expr(cases_df: DataFrame) -> str:
    """Return an expression that is 0 for the first floor(n/2) of n cases in ``case_id`` order, and 1 for the rest."""
    ranked_df = with_positions(
        cases_df.selectExpr(CASE_ID, "true AS everyone"), ["everyone"], CASE_ID
    )
    cutoff_rows = ranked_df.filter("position = total DIV 2").collect()
    return f"int({CASE_ID} >= {cutoff_rows[0][CASE_ID]})" if cutoff_rows else "1"


def later_weeks_expr(cases_df: DataFrame) -> str:
    """Return a predicate matching cases in the latest floor(w/2) of the table's w distinct weeks."""
    ranked_df = with_positions(
        cases_df.selectExpr(WEEK, "true AS everyone").distinct(), ["everyone"], WEEK
    )
    cutoff_rows = ranked_df.filter("position = total - total DIV 2").collect()
    return f"({WEEK} >= {cutoff_rows[0][WEEK]})" if cutoff_rows else "false"


def compute_balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute weights that give every non-empty class the same total weight, with a mean sample weight of 1."""
    nonzero_counts = {label: count for label, count in class_counts.items() if count}
    return {
        label: sum(nonzero_counts.values()) / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }


def with_balanced_weights(cases_df: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Add a class-balanced ``weight`` column to a DataFrame with a 0/1 label."""
    counts = cases_df.selectExpr(
        f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
    ).first()
    return cases_df.selectExpr(
        "*",
        f"{lookup_expr(label_col, compute_balanced_weights(dict(enumerate(counts))), 'double')} AS weight",
    )
