"""Custom gradient boosting loop for features that MLlib's GBT lacks: warm starts and tree dropout (DART).

Class-weighted training also uses this loop, because MLlib's GBT gives its first tree full weight, which overfits the
few heavily weighted cases.

Each round fits one MLlib regression tree to the Newton step of the log loss. The DataFrame stores every tree's output,
so a single expression computes the log-odds for any set of tree weights.
"""

import random
from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from caseloom.functions.numbers import sigmoid, smoothed_log_loss
from caseloom.functions.sql import array_of, assign, literal
from caseloom.models.families import MAX_BINS, BoostSettings
from caseloom.models.mllib_trees import export_trees
from caseloom.models.trees import Split, Tree
from caseloom.workspace import checkpoint

# Early stopping patience. Dropping important trees can increase the loss, so allow a few rounds without improvement.
PATIENCE = 3

ROUNDS_PER_CHECKPOINT = 4

# Lower bound on the Hessian, which keeps the Newton step finite for confidently wrong predictions.
MIN_CURVATURE = 1e-6


def _log_odds(weights: Sequence[float]) -> str:
    weights_expr = f"CAST({array_of(map(literal, weights))} AS ARRAY<DOUBLE>)"
    return f"aggregate(zip_with(outputs, {weights_expr}, (x, w) -> x * w), start, (total, x) -> total + x)"


def _newton_steps(cases: DataFrame, weights: Sequence[float]) -> DataFrame:
    hessian = f"greatest(p * (1 - p), {literal(MIN_CURVATURE)})"
    scored_df = cases.filter("NOT held_out").selectExpr(
        "*", f"{sigmoid(_log_odds(weights))} AS p"
    )
    return scored_df.selectExpr(
        "features", f"(label - p) / {hessian} AS label", f"weight * {hessian} AS weight"
    )


def _held_out_loss(cases: DataFrame, weights: Sequence[float]) -> float:
    scored_df = cases.filter("held_out").selectExpr(
        "label", "weight", f"{_log_odds(weights)} AS log_odds"
    )
    return scored_df.selectExpr(
        f"avg(weight * ({smoothed_log_loss('log_odds', 'label', 0.0)}))"
    ).collect()[0][0]


def update_dropout_weights(
    weights: Sequence[float], drop_mask: Sequence[bool], learning_rate: float
) -> list[float]:
    """Rescale the weights of the dropped trees and append the weight of the new tree fitted without them."""
    scale = 1 / (1 + learning_rate) if any(drop_mask) else 1.0
    return [
        *(
            scale * weight if drop else weight
            for weight, drop in zip(weights, drop_mask)
        ),
        scale * learning_rate,
    ]


def boost_by_rounds(
    cases: DataFrame, slots: Sequence[Split], settings: BoostSettings, min_leaf: int
) -> list[Tree]:
    """Fit boosted trees on top of the initial log-odds in the ``start`` column.

    ``cases`` must also contain ``features``, ``label``, ``weight`` and ``held_out``.

    Each round drops every existing tree with probability ``drop_rate``. The new tree refits part of what the dropped
    trees explain, so it shares their weight (Rashmi and Gilad-Bachrach, 2015).
    """
    # Use a single-tree random forest to get an MLlib regression tree with per-split feature subsampling.
    regressor = RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        weightCol="weight",
        maxDepth=settings.max_depth,
        maxBins=MAX_BINS,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy=str(float(settings.feature_share)),
    )
    cases = cases.selectExpr("*", "CAST(array() AS ARRAY<DOUBLE>) AS outputs")
    rng = random.Random(settings.seed)
    trees, weights, best_weights, best_loss = [], [], [], float("inf")
    while len(trees) < min(settings.max_trees, len(best_weights) + PATIENCE):
        drop_mask = [rng.random() < settings.drop_rate for _ in trees]
        steps_df = _newton_steps(
            cases, [0.0 if drop else weight for weight, drop in zip(weights, drop_mask)]
        )
        model = regressor.setSeed(settings.seed + len(trees)).fit(steps_df)
        trees += export_trees(model, slots)
        weights = update_dropout_weights(weights, drop_mask, settings.learning_rate)
        cases = assign(
            model.transform(cases), {"outputs": "array_append(outputs, prediction)"}
        ).drop("prediction")
        if len(trees) % ROUNDS_PER_CHECKPOINT == 0:
            cases = checkpoint(cases)
        if settings.min_gain is None:
            best_weights = weights
        elif (loss := _held_out_loss(cases, weights)) < best_loss * (
            1 - settings.min_gain
        ):
            best_weights, best_loss = weights, loss
    return [tree.scaled(weight) for tree, weight in zip(trees, best_weights)]
