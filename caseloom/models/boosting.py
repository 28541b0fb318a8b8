"""Gradient-boosted trees with log loss, fitted on the full training set and returned in the saved model format."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from math import log
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from caseloom.functions.naming import TARGET, category_columns, numeric_columns
from caseloom.functions.sql import assign, literal, lookup_expr
from caseloom.models.families import MAX_BINS, BoostSettings
from caseloom.models.joint import BoostSpec, boost_jointly
from caseloom.models.mllib_trees import export_trees
from caseloom.models.rounds import boost_by_rounds
from caseloom.models.scoring import with_log_odds
from caseloom.models.trees import Model, Split, Tree
from caseloom.models.vectors import (
    max_concurrent_fits,
    indicator_vector,
    materialize_vectors,
)
from caseloom.operators.folds import FOLD, compute_balanced_weights
from caseloom.workspace import run_concurrently

# Up to this row count, MLlib computes bins without sampling and its jobs are short enough to run each fit separately.
MAX_ROWS_FITTED_APART = MAX_BINS**2


@dataclass(frozen=True)
class FitSpec:
    """Specification of a model to fit with ``fold`` held out, from scratch or warm-started from ``start``."""

    group: str
    fold: int
    settings: BoostSettings
    features: Collection[str]
    start: Model | None = None


class FitResult(NamedTuple):
    """A fitted model with its specification, training set size and class weights."""

    fit: FitSpec
    model: Model
    n_cases: int
    class_weights: dict[int, float]


def build_gbt_classifier(settings: BoostSettings, min_leaf: int) -> GBTClassifier:
    """Build a ``GBTClassifier`` that reads ``features``, ``label``, ``weight`` and, for early stopping, ``held_out``."""
    early_stopping_params = {
        "validationIndicatorCol": "held_out",
        "validationTol": settings.min_gain,
    }
    return GBTClassifier(
        weightCol="weight",
        stepSize=settings.learning_rate,
        maxIter=settings.max_trees,
        maxDepth=settings.max_depth,
        maxBins=MAX_BINS,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
        **({} if settings.min_gain is None else early_stopping_params),
    )


def _boost_from_scratch(
    cases: DataFrame, slots: Sequence[Split], settings: BoostSettings, min_leaf: int
) -> list[Tree]:
    gbt_model = build_gbt_classifier(settings, min_leaf).fit(cases)
    # MLlib's margin is half the log-odds.
    return [
        tree.scaled(2 * weight)
        for tree, weight in zip(export_trees(gbt_model, slots), gbt_model.treeWeights)
    ]


class _PreparedFit(NamedTuple):
    """A fit with the values derived from its class counts. ``prior`` is the training set's constant baseline tree."""

    fit: FitSpec
    settings: BoostSettings
    n_cases: int
    class_weights: dict[int, float]
    prior: Tree

    @property
    def warm(self) -> bool:
        return bool(self.fit.start and self.fit.start.trees)

    @property
    def by_rounds(self) -> bool:
        return bool(self.warm or self.settings.drop_rate or self.settings.balanced)

    def goal(self) -> BoostSpec:
        trees = (
            self.fit.start.trees
            if self.warm
            else [self.prior] if self.by_rounds else []
        )
        init_model = Model(self.fit.group, self.fit.fold, trees)
        weights = (self.class_weights[0], self.class_weights[1])
        return BoostSpec(
            init_model, self.settings, self.fit.features, self.n_cases, weights
        )

    def fitted(self, new_trees: Sequence[Tree]) -> FitResult:
        trees = list(self.fit.start.trees) if self.warm else []
        if len(self.class_weights) < 2 or (self.by_rounds and not self.warm):
            new_trees = [self.prior, *new_trees]
        next_number = trees[-1].number + 1 if trees else 0
        trees += [
            tree._replace(number=number)
            for number, tree in enumerate(new_trees, next_number)
        ]
        return FitResult(
            self.fit,
            Model(self.fit.group, self.fit.fold, trees),
            self.n_cases,
            self.class_weights,
        )


def _prepared(
    rows: DataFrame, fits: Sequence[FitSpec], label: str
) -> list[_PreparedFit]:
    """Prepare all fits from a single count of classes per fold. Cases with a null fold are excluded."""
    counts = (
        rows.filter(f"{FOLD} IS NOT NULL")
        .groupBy(FOLD, F.expr(f"int({label} = 1)"))
        .count()
        .collect()
    )
    return [_prepare_fit(fit, counts) for fit in fits]


def _prepare_fit(fit: FitSpec, counts: Sequence[Row]) -> _PreparedFit:
    settings, n_held_out = fit.settings, sum(
        n for fold, _, n in counts if fold == fit.fold
    )
    n_neg, n_pos = (
        sum(n for fold, label, n in counts if fold != fit.fold and label == x)
        for x in (0, 1)
    )
    weights = {
        x: weight if settings.balanced else 1.0
        for x, weight in compute_balanced_weights({0: n_neg, 1: n_pos}).items()
    }
    if settings.min_gain is not None and not n_held_out:
        settings = replace(settings, max_trees=1, min_gain=None)
    odds = (weights.get(1, 1) * n_pos + 0.5) / (weights.get(0, 1) * n_neg + 0.5)
    prior = Tree(0, [], [0.0 if fit.start and fit.start.trees else log(odds)])
    return _PreparedFit(fit, settings, n_neg + n_pos, weights, prior)


def _fit_new_trees(
    cases: DataFrame, prepared: _PreparedFit, at_once: int
) -> list[Tree]:
    """Fit new trees on cases that have the feature columns, ``_label``, ``_weight`` and ``_held_out``."""
    fit = prepared.fit
    settings = prepared.settings
    min_leaf = prepared.settings.min_leaf(prepared.n_cases)
    features, slots = indicator_vector(
        cases.filter("NOT _held_out"), fit.features, min_leaf
    )
    if prepared.warm:
        cases = with_log_odds(cases, fit.start, "_start")
    else:
        cases = assign(cases, {"_start": literal(prepared.prior.leaf_values[0])})
    columns = (
        F.col(f"_{name}").alias(name)
        for name in ("label", "weight", "held_out", "start")
    )
    vectors_df = materialize_vectors(
        cases.select(features, *columns), prepared.n_cases, at_once
    )
    return (boost_by_rounds if prepared.by_rounds else _boost_from_scratch)(
        vectors_df, slots, settings, min_leaf
    )


def boost(
    rows: DataFrame, fit: FitSpec, label: str = TARGET, at_once: int = 1
) -> FitResult:
    """Fit one model on a materialized table with ``fold``, label and features, as one of ``at_once`` concurrent fits.

    The held-out fold is used only for early stopping; if early stopping is enabled but the fold is empty, one round is
    kept. A training set without both classes produces a constant model.
    """
    (prepared,), is_held_out, label_expr = (
        _prepared(rows, [fit], label),
        f"{FOLD} = {fit.fold}",
        f"int({label} = 1)",
    )
    if len(prepared.class_weights) < 2:
        return prepared.fitted([])
    if fit.settings.min_gain is None:
        rows = rows.filter(f"NOT {is_held_out}")
    weight_expr = lookup_expr(label_expr, prepared.class_weights, "double")
    cases = assign(
        rows,
        {
            "_label": f"double({label_expr})",
            "_weight": weight_expr,
            "_held_out": is_held_out,
        },
    )
    return prepared.fitted(_fit_new_trees(cases, prepared, at_once))


def _can_share_scans(rows: DataFrame, prepared: _PreparedFit) -> bool:
    usable_cols = {*numeric_columns(rows), *category_columns(rows)}
    return len(prepared.class_weights) == 2 and not usable_cols.isdisjoint(
        prepared.fit.features
    )


def boost_all(
    rows: DataFrame,
    fits: Sequence[FitSpec],
    label: str = TARGET,
    on_fitted: Callable[[FitResult], None] | None = None,
) -> list[FitResult]:
    """Fit several models as in ``boost``, calling ``on_fitted`` as each completes. Fits share scans on large tables."""
    spark, results = rows.sparkSession, {}

    def record_result(fit_index: int, result: FitResult) -> None:
        results[fit_index] = result
        if on_fitted:
            on_fitted(result)

    if rows.count() > MAX_ROWS_FITTED_APART:
        prepared_fits = _prepared(rows, fits, label)
        if joint_indices := [
            i
            for i, prepared in enumerate(prepared_fits)
            if _can_share_scans(rows, prepared)
        ]:
            for spec_index, trees in boost_jointly(
                rows, [prepared_fits[i].goal() for i in joint_indices], label
            ):
                record_result(
                    joint_indices[spec_index],
                    prepared_fits[joint_indices[spec_index]].fitted(trees),
                )
    if pending_indices := [i for i in range(len(fits)) if i not in results]:
        concurrency = max_concurrent_fits(rows, len(pending_indices))
        run_concurrently(
            spark,
            lambda i: record_result(i, boost(rows, fits[i], label, concurrency)),
            pending_indices,
            concurrency,
        )
    return [results[i] for i in range(len(fits))]


def boost_with_trials(
    rows: DataFrame, fit: FitSpec, trials: Sequence[FitSpec]
) -> FitResult:
    """Fit a model for the mean number of boosting rounds retained by the ``trials``.

    On a large table, the model is trained in the same scans as the trials and then truncated to that many trees.
    """

    def with_fixed_rounds(n_rounds: int) -> FitSpec:
        return replace(
            fit, settings=replace(fit.settings, max_trees=n_rounds, min_gain=None)
        )

    if rows.count() > MAX_ROWS_FITTED_APART:
        fits = [
            with_fixed_rounds(max(trial.settings.max_trees for trial in trials)),
            *trials,
        ]
        prepared_fits = _prepared(rows, fits, TARGET)
        if all(
            _can_share_scans(rows, prepared) and not prepared.by_rounds
            for prepared in prepared_fits
        ):
            trees_by_fit = dict(
                boost_jointly(
                    rows,
                    [prepared.goal() for prepared in prepared_fits],
                    TARGET,
                    follower=0,
                )
            )
            trees, n_rounds = trees_by_fit.pop(0), round(
                fmean(map(len, trees_by_fit.values()))
            )
            return (
                prepared_fits[0]
                ._replace(fit=with_fixed_rounds(n_rounds))
                .fitted(trees[:n_rounds])
            )
    n_rounds = round(fmean(len(trial.model.trees) for trial in boost_all(rows, trials)))
    return boost_all(rows, [with_fixed_rounds(n_rounds)])[0]
