"""Jobs for cross-validation splits, class weights and risk score evaluation."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions import numbers
from caseloom.functions.naming import CASE_ID, TARGET, WEEK
from caseloom.functions.sql import array_of, select_columns, quote, aggregate_by
from caseloom.operators.folds import FOLD, N_FOLDS, with_balanced_weights, with_folds
from caseloom.operators.metrics import roc_auc, sketched_auc
from caseloom.operators.ranking import bottom_n_rows
from caseloom.plans.features import BUREAU_SUMMARY
from caseloom.sources.store import CaseStore

BUREAU_SCORE = "riskassesment_940t"


def assign_week_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cases to five folds, grouped by week and stratified by target."""
    return with_folds(
        select_columns(CaseStore(spark, data_dir).base(), [CASE_ID, WEEK, TARGET])
    )


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the week count, case count and default rate of each fold's ``train`` and ``valid`` splits."""
    cases_df = assign_week_folds(spark, data_dir)
    weekly_counts_df = aggregate_by(
        cases_df, [FOLD, WEEK], {"n": "count(*)", "n_pos": f"count_if({TARGET} = 1)"}
    )
    splits_expr = array_of(
        f"struct({fold} AS {FOLD}, '{split}' AS side, count_if({FOLD} {operator} {fold}) AS n_weeks, "
        f"zeroifnull(sum(n) FILTER (WHERE {FOLD} {operator} {fold})) AS n_cases, "
        f"zeroifnull(sum(n_pos) FILTER (WHERE {FOLD} {operator} {fold})) AS n_pos)"
        for fold in range(1, N_FOLDS + 1)
        for split, operator in (("train", "<>"), ("valid", "="))
    )
    split_counts_df = weekly_counts_df.selectExpr(f"{splits_expr} AS sides").selectExpr(
        "inline(sides)"
    )
    return split_counts_df.selectExpr("*", "try_divide(n_pos, n_cases) AS pos_rate")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each case so that defaults and non-defaults have equal total weight."""
    return with_balanced_weights(
        select_columns(CaseStore(spark, data_dir).base(), [CASE_ID, TARGET])
    )


def first_cases(spark: SparkSession, data_dir: str, n_cases: int = 50_000) -> DataFrame:
    """Select the cases with the lowest IDs for a trial run, adding a zero-based row number."""
    store = CaseStore(spark, data_dir)
    return bottom_n_rows(store.stored(store.base_name), CASE_ID, n_cases)


def _load_scored_cases(store: CaseStore, table: str, column: str) -> DataFrame:
    """Load ``target`` and ``score`` for base table cases that have a finite score in the given depth-0 column."""
    base_df, source_df = store.tables([store.base_name, table])
    scores_df = source_df.selectExpr(
        CASE_ID, f"double({quote(column)}) AS score"
    ).filter("score IS NOT NULL")
    return select_columns(base_df.join(scores_df, CASE_ID), [TARGET, "score"])


def exact_score_auc(
    spark: SparkSession,
    data_dir: str,
    table: str = BUREAU_SUMMARY,
    column: str = BUREAU_SCORE,
) -> DataFrame:
    """Compute the exact AUC of a risk score, with counts of scored and unscored cases."""
    store = CaseStore(spark, data_dir)
    return roc_auc(_load_scored_cases(store, table, column), "score").selectExpr(
        "n_pos", "n_neg", f"{store.base().count()} - n_pos - n_neg AS n_unscored", "auc"
    )


def approx_score_auc(
    spark: SparkSession,
    data_dir: str,
    table: str = BUREAU_SUMMARY,
    column: str = BUREAU_SCORE,
) -> DataFrame:
    """Estimate the AUC of a risk score from quantile sketches, for quick checks on large datasets."""
    return sketched_auc(
        _load_scored_cases(CaseStore(spark, data_dir), table, column), "score"
    )


def smoothed_log_loss(
    spark: SparkSession,
    data_dir: str,
    table: str = BUREAU_SUMMARY,
    column: str = BUREAU_SCORE,
    smoothing: float = 0.005,
) -> DataFrame:
    """Compute the log loss of a log-odds score with label smoothing, the neural model's training objective."""
    loss_expr = numbers.smoothed_log_loss("score", TARGET, smoothing)
    return _load_scored_cases(CaseStore(spark, data_dir), table, column).selectExpr(
        "count(*) AS n_cases",
        f"sum({loss_expr}) AS sum_loss",
        f"avg({loss_expr}) AS mean_loss",
    )
