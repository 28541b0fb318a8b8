"""Stacking: a linear blend of several models' probabilities."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.naming import TARGET
from caseloom.functions.sql import literal, quote, aggregate_by
from caseloom.operators.reshaping import melt
from caseloom.sources import files

BLEND_PENALTY = 0.0005


@dataclass(frozen=True)
class Blend:
    """A linear blend with an intercept and one weight per input column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, input_cols: Sequence[str], penalty: float = BLEND_PENALTY
    ) -> "Blend":
        """Fit a ridge regression that minimizes MSE plus ``penalty`` times the sum of squared coefficients.

        The intercept is penalized too, which MLlib does not support, so the normal equations are built in a single
        aggregation and solved directly. Null inputs are treated as 0.
        """
        terms = ["_one", *input_cols]
        design_df = df.selectExpr(
            "1D AS _one",
            *(f"zeroifnull({quote(x)}) AS {quote(x)}" for x in input_cols),
            TARGET,
        )
        agg_exprs = {name: f"avg(value * {quote(name)})" for name in design_df.columns}
        moments = np.zeros((len(terms), len(terms) + 1))
        for i, *means in aggregate_by(
            melt(design_df, terms, "double", design_df.columns), ["slot"], agg_exprs
        ).collect():
            moments[i] = means
        intercept, *weights = np.linalg.solve(
            moments[:, :-1] + penalty * np.eye(len(terms)), moments[:, -1]
        ).tolist()
        return cls(intercept, dict(zip(input_cols, weights)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Blend":
        """Load a saved blend from JSON."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the coefficients as JSON."""
        files.write_json(spark, path, asdict(self))

    @property
    def expression(self) -> str:
        """The SQL expression for the blended score, which is not clipped to [0, 1]."""
        terms = (
            f"{literal(weight)} * zeroifnull({quote(name)})"
            for name, weight in self.weights.items()
        )
        return " + ".join([literal(self.intercept), *terms])
