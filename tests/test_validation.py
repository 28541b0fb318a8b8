"""Tests for cross-validation fold assignment and AUC metrics."""

import numpy as np
import pandas as pd
import pytest

from caseloom.functions.sql import create_local_df
from caseloom.operators.folds import (
    compute_balanced_weights,
    assign_weeks_to_folds,
    second_half_expr,
)
from caseloom.operators.metrics import compute_overall_auc, roc_auc, sketched_auc
from caseloom.plans import validation, validation_sql
from tests.support import pairwise_auc, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def scored() -> pd.DataFrame:
    """Return labeled scores with about a third tied and group sizes skewed toward one group."""
    rng = np.random.default_rng(5)
    target = (rng.random(6000) < 0.1).astype(int)
    score = np.where(rng.random(6000) < 1 / 3, 0.0, rng.normal(target, 1.0))
    return pd.DataFrame(
        {
            "target": target,
            "score": score,
            "part": rng.choice(3, 6000, p=[0.8, 0.1, 0.1]),
        }
    )


def test_fold_assignment_balances_both_classes():
    assert assign_weeks_to_folds(
        {0: (10, 0), 1: (9, 0), 2: (1, 2), 3: (0, 2)}, n_folds=2
    ) == {0: 1, 1: 2, 3: 2, 2: 1}


def test_equal_sized_single_class_weeks_are_assigned_round_robin():
    assert assign_weeks_to_folds(dict.fromkeys(range(7), (4, 0))) == {
        0: 1,
        1: 2,
        2: 3,
        3: 4,
        4: 5,
        5: 1,
        6: 2,
    }


def test_balanced_weights_skip_absent_classes():
    assert compute_balanced_weights({0: 6, 1: 2}) == {0: 8 / 12, 1: 2.0}
    assert compute_balanced_weights({0: 6, 1: 0}) == {0: 1.0}


@pytest.mark.parametrize("n_cases", [1, 100, 101])
def test_second_half_gets_extra_case_when_count_is_odd(spark, many_tasks, n_cases):
    cases_df = spark.range(n_cases).selectExpr("id * id - 50 AS case_id")
    halves = [
        half
        for _, half in collect_sorted_rows(
            cases_df.selectExpr("case_id", second_half_expr(cases_df))
        )
    ]
    assert halves == [0] * (n_cases // 2) + [1] * (n_cases - n_cases // 2)


def test_grouped_auc_matches_pairwise_auc(spark, many_tasks, scored):
    results = roc_auc(
        spark.createDataFrame(scored),
        "score",
        by=["part"],
        means={"mean_score": "score"},
    ).collect()
    assert len(results) == 3
    for row in results:
        group_pdf = scored[scored.part == row.part]
        assert (row.n_pos, row.n_pos + row.n_neg) == (
            group_pdf.target.sum(),
            len(group_pdf),
        )
        assert row.auc == pytest.approx(
            pairwise_auc(group_pdf.score, group_pdf.target), abs=1e-12
        )
        assert row.mean_score == pytest.approx(group_pdf.score.mean())


def test_auc_is_unchanged_after_recomputing_lost_shuffle_output(
    spark, many_tasks, scored
):
    auc_df = roc_auc(spark.createDataFrame(scored), "score", by=["part"])
    expected = collect_sorted_rows(auc_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(auc_df) == expected


def test_auc_depends_only_on_score_ranking(spark, many_tasks, scored):
    df = spark.createDataFrame(scored).selectExpr(
        "*", "1e6 + exp(score) AS risen", "-score AS negated"
    )
    auc = pairwise_auc(scored.score, scored.target)
    assert [
        compute_overall_auc(df, score_col) for score_col in ("risen", "negated")
    ] == pytest.approx([auc, 1 - auc], abs=1e-12)


@pytest.mark.parametrize("measure", [roc_auc, sketched_auc])
def test_auc_is_null_when_a_class_is_missing(spark, measure):
    single_class_df = create_local_df(
        spark, [(0.1, 0), (0.2, 0), (None, 1)], "score double, target int"
    )
    assert collect_sorted_rows(measure(single_class_df, "score")) == [(0, 2, None)]
    assert collect_sorted_rows(
        measure(single_class_df.where("score > 1"), "score")
    ) == [(0, 0, None)]


def test_sketched_auc_is_within_tolerance_with_tied_scores(spark, scored):
    result = sketched_auc(spark.createDataFrame(scored).repartition(5), "score").first()
    assert result.approx_auc == pytest.approx(
        pairwise_auc(scored.score, scored.target), abs=0.0012
    )


def test_approx_score_auc_is_within_tolerance_of_exact_auc(spark, awkward_store):
    (expected,) = run_sql(validation_sql.BUREAU_SCORE_AUC, awkward_store).to_pylist()
    result = validation.approx_score_auc(spark, awkward_store).first()
    assert tuple(result) == (
        expected["n_pos"],
        expected["n_neg"],
        pytest.approx(expected["auc"], abs=0.0012),
    )
