"""Exact elastic net regression: aggregate moments in Spark, then solve the reduced problem on the driver.

Minimizes half the mean squared error + l1 * sum|w| + l2 / 2 * sum(w^2), with an unpenalized intercept. Unscaled
features differ by many orders of magnitude, which stalls MLlib's iterative solver far from the optimum.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseloom.functions.naming import TARGET
from caseloom.functions.sql import aggregate_by
from caseloom.operators.folds import FOLD

# Maximum allowed violation of a gradient's optimality condition, in standard deviations of its feature.
TOLERANCE = 1e-12

STEPS_PER_FEATURE = 50


class Moments(NamedTuple):
    """Row count, means and centered cross-products of the features and the label, which comes last."""

    n: float
    means: np.ndarray
    products: np.ndarray


def moments_by_fold(df: DataFrame) -> dict[int, Moments]:
    """Compute per-fold moments of a table with a ``features`` array. Shuffle size does not grow with row count."""
    values_df = df.selectExpr(
        FOLD, f"array_append(features, double({TARGET})) AS values"
    )
    # Center on the global means before taking products to avoid catastrophic cancellation.
    mean_expr = "if(min(col) = max(col), min(col), avg(col))"
    means_df = aggregate_by(
        values_df.selectExpr("posexplode(values)"), ["pos"], {"mean": mean_expr}
    )
    center = np.array([row.mean for row in sorted(means_df.collect())])

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_by_fold = {}
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, len(center))
            folds = batch[FOLD].to_numpy()
            design = np.column_stack([np.ones(len(folds)), values - center])
            for fold in np.unique(folds):
                fold_design = design[folds == fold]
                gram_by_fold[fold] = (
                    gram_by_fold.get(fold, 0) + fold_design.T @ fold_design
                )
        for fold, gram in gram_by_fold.items():
            columns = [
                np.full(gram.size, fold, np.int64),
                np.arange(gram.size),
                gram.ravel(),
            ]
            yield pa.record_batch(columns, [FOLD, "cell", "x"])

    gram_df = aggregate_by(
        values_df.mapInArrow(
            compute_gram_matrices, f"{FOLD} long, cell long, x double"
        ),
        [FOLD, "cell"],
        {"x": "sum(x)"},
    )
    table = gram_df.toArrow().sort_by([(FOLD, "ascending"), ("cell", "ascending")])
    width = len(center) + 1
    moments = {}
    for fold, gram in zip(
        table[FOLD].unique().to_pylist(),
        table["x"].to_numpy().reshape(-1, width, width),
    ):
        n, sums = gram[0, 0], gram[0, 1:]
        moments[fold] = Moments(
            n, center + sums / n, gram[1:, 1:] - np.outer(sums, sums) / n
        )
    return moments


def _solve_active_set(
    hessian: np.ndarray, linear: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize w'Hw / 2 - linear'w + penalties'|w| using an active-set method with fixed signs.

    Add the weight that most violates its optimality condition to the active set, then step towards the minimum over
    that set. A weight that would change sign during the step is set to zero and removed from the set.
    """
    weights = np.zeros(len(linear))
    signs = np.zeros(len(linear))
    subproblem_solved = True
    for _ in range(STEPS_PER_FEATURE * len(linear)):
        if subproblem_solved:
            neg_gradient = linear - hessian @ weights
            violations = (np.abs(neg_gradient) - penalties) * (signs == 0)
            if violations.max() <= TOLERANCE:
                return weights
            signs[violations.argmax()] = np.sign(neg_gradient[violations.argmax()])
        active = np.flatnonzero(signs)
        candidate = np.zeros(len(linear))
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear - penalties * signs)[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if subproblem_solved := not len(sign_flips):
            weights = candidate
        else:
            step_sizes = weights[sign_flips] / (weights - candidate)[sign_flips]
            weights = weights + step_sizes.min() * (candidate - weights)
            weights[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
    raise ArithmeticError(
        "The elastic net did not reach its minimum; its features are too nearly collinear."
    )


def _fit_from_moments(
    moments: Sequence[Moments], l2: float, solver: Callable[..., np.ndarray]
) -> tuple[np.ndarray, float]:
    """Pool the moments and fit weights by calling ``solver`` with the scaled Hessian, linear term and scales."""
    if not moments:
        return np.zeros(0), 0.0
    n = sum(m.n for m in moments)
    means = (
        moments[0].means + sum(m.n * (m.means - moments[0].means) for m in moments) / n
    )
    covariances = (
        sum(
            m.products + m.n * np.outer(m.means - means, m.means - means)
            for m in moments
        )
        / n
    )
    hessian = covariances[:-1, :-1] + l2 * np.eye(len(means) - 1)
    scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    weights = (
        solver(
            hessian / np.outer(scales, scales), covariances[:-1, -1] / scales, scales
        )
        / scales
    )
    return weights, float(means[-1] - weights @ means[:-1])


def fit_elastic_net(
    moments: Sequence[Moments], l1: float, l2: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept fitted to the pooled moments. Empty input gives a model that predicts 0."""
    return _fit_from_moments(
        moments,
        l2,
        lambda hessian, linear, scales: _solve_active_set(hessian, linear, l1 / scales),
    )


def fit_ridge(moments: Sequence[Moments], penalty: float) -> tuple[np.ndarray, float]:
    """Like ``fit_elastic_net``, but minimize the sum of squared errors + penalty * sum(w^2)."""
    l2 = penalty / max(sum(m.n for m in moments), 1)
    # Use lstsq: with duplicate features of very high variance, the penalty rounds away and the Hessian is singular.
    return _fit_from_moments(
        moments,
        l2,
        lambda hessian, linear, _: np.linalg.lstsq(
            hessian, linear, rcond=np.finfo(float).eps
        )[0],
    )
