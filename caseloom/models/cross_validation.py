"""Shared cross-validation steps: train and save models, score held-out folds, then compute and log metrics."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID, TARGET
from caseloom.functions.numbers import sigmoid
from caseloom.models.boosting import FitSpec, FitResult, boost_all, boost_with_trials
from caseloom.models.families import BoostSettings
from caseloom.models.recipes import STANDARD_RECIPE, Recipe
from caseloom.models.scoring import held_out_log_odds
from caseloom.models.trees import Model, save_model
from caseloom.operators.catalog import Catalog
from caseloom.operators.folds import FOLD, N_FOLDS
from caseloom.operators.metrics import roc_auc
from caseloom.sources.parquet import write_table
from caseloom.sources.run_log import Score, append_scores, build_fold_scores

FOLDS = range(1, N_FOLDS + 1)

# Training table columns that must never be used as features.
NON_FEATURE_COLUMNS = (CASE_ID, TARGET, FOLD)


@dataclass(frozen=True)
class Evaluation:
    """Saved out-of-fold predictions, with case counts per fold and the exact AUC per model group and fold."""

    predictions: DataFrame
    n_cases: dict[int, int]
    aucs: dict[str, dict[int, float | None]]

    def scores(self) -> list[Score]:
        """Return run log entries for each group's per-fold AUCs and their mean."""
        return [
            score
            for group, aucs in self.aucs.items()
            for score in build_fold_scores(group, aucs)
        ]

    def per_case(self, *columns: str) -> DataFrame:
        """Select ``case_id``, ``fold``, ``target`` and the given columns or expressions from the predictions."""
        return self.predictions.selectExpr(CASE_ID, FOLD, TARGET, *columns)


def feature_names(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the feature columns of a training table, omitting those in ``exclude``."""
    return [
        name
        for name in df.columns
        if name not in NON_FEATURE_COLUMNS and name not in exclude
    ]


def make_fold_specs(
    group: str, settings: BoostSettings, features: Collection[str]
) -> list[FitSpec]:
    """Build one ``FitSpec`` per fold, all with the same settings and features."""
    return [FitSpec(group, fold, settings, frozenset(features)) for fold in FOLDS]


def _save_fit_result(
    df: DataFrame,
    result: FitResult,
    output_dir: str,
    recipe: Recipe,
    label: str,
    **metadata: Any,
) -> None:
    spec = result.fit
    model_card = asdict(Catalog.of(df, without=set(df.columns) - set(spec.features)))
    model_card |= {
        "recipe": recipe._asdict(),
        "label": label,
        "n_cases": result.n_cases,
    }
    save_model(
        df.sparkSession,
        output_dir,
        result.model,
        model_card | {"settings": asdict(spec.settings)} | metadata,
    )


def fit_and_save(
    df: DataFrame,
    specs: Sequence[FitSpec],
    output_dir: str,
    recipe: Recipe = STANDARD_RECIPE,
    label: str = TARGET,
    **metadata: Any,
) -> list[FitResult]:
    """Train models concurrently and save each on completion, with its catalog, recipe, settings and ``metadata``."""
    return boost_all(
        df,
        specs,
        label,
        lambda result: _save_fit_result(
            df, result, output_dir, recipe, label, **metadata
        ),
    )


def fit_with_validated_rounds(
    df: DataFrame, spec: FitSpec, output_dir: str
) -> FitResult:
    """Train and save a model on all rows, choosing the number of rounds by cross-validation.

    The model's own training loss always decreases, so it cannot be used for early stopping.
    """
    result = boost_with_trials(
        df, spec, make_fold_specs("trial", spec.settings, spec.features)
    )
    _save_fit_result(df, result, output_dir, STANDARD_RECIPE, TARGET)
    return result


def evaluate(
    predictions: DataFrame,
    groups: Sequence[str],
    output_dir: str,
    score_col: str = "probability",
    label: str = TARGET,
) -> Evaluation:
    """Save out-of-fold predictions and compute their AUCs. Requires ``model_group`` and ``fold`` columns."""
    saved_df = write_table(predictions, f"{output_dir}/predictions", "-".join(groups))
    aucs = {group: dict.fromkeys(FOLDS) for group in groups}
    n_cases = dict.fromkeys(FOLDS, 0)
    for row in roc_auc(saved_df, score_col, label, by=["model_group", FOLD]).collect():
        aucs[row.model_group][row[FOLD]], n_cases[row[FOLD]] = (
            row.auc,
            row.n_pos + row.n_neg,
        )
    return Evaluation(saved_df, n_cases, aucs)


def evaluate_trees(
    df: DataFrame,
    models: Sequence[Model],
    output_dir: str,
    passthrough_cols: Sequence[str] = (),
    label: str = TARGET,
) -> Evaluation:
    """Evaluate each model on its held-out fold."""
    scored_df = held_out_log_odds(df, models, [CASE_ID, label, *passthrough_cols])
    predictions = scored_df.selectExpr("*", f"{sigmoid('log_odds')} AS probability")
    return evaluate(
        predictions,
        list(dict.fromkeys(model.group for model in models)),
        output_dir,
        label=label,
    )


def cross_validate(
    df: DataFrame,
    specs: Sequence[FitSpec],
    output_dir: str,
    recipe: Recipe = STANDARD_RECIPE,
) -> tuple[list[FitResult], Evaluation]:
    """Train and save the models, write their out-of-fold predictions, and append the AUCs to the run log."""
    results = fit_and_save(df, specs, output_dir, recipe)
    evaluation = evaluate_trees(df, [result.model for result in results], output_dir)
    append_scores(df.sparkSession, output_dir, evaluation.scores())
    return results, evaluation
