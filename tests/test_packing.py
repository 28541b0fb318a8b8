"""Tests that wide tables are passed to Python as arrays with all values and nulls intact, using synthetic data."""

import numpy as np
import pytest

from caseloom.models.scoring import FeatureBatch, feature_inputs


def test_features_are_packed_into_one_numeric_and_one_string_array(spark):
    rows = [(1, np.inf, "", True), (None, np.nan, None, None), (-3, 0.5, "é", False)]
    df = spark.createDataFrame(
        rows, 'n int, `x, "y"` double, kind string, flag boolean'
    )
    (batch,) = (
        df.selectExpr(*feature_inputs(df, df.columns))
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    assert batch.num_columns == 2
    for offset in range(4):
        actual = FeatureBatch(batch[offset:])
        np.testing.assert_equal(
            actual.numbers,
            {"n": [1, np.nan, -3][offset:], 'x, "y"': [np.inf, np.nan, 0.5][offset:]},
        )
        strings = {name: column.to_pylist() for name, column in actual.texts.items()}
        assert strings == {
            "kind": ["", None, "é"][offset:],
            "flag": ["True", None, "False"][offset:],
        }
    assert feature_inputs(df, ["absent"]) == []
