"""Property-based tests for small computations that run outside Spark's built-in operators."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from caseloom.operators.folds import assign_weeks_to_folds

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

week_counts = st.dictionaries(
    st.integers(0, 200), st.tuples(st.integers(1, 500), st.integers(0, 50)), min_size=1
)
numbers_with_nans = st.one_of(
    st.just(math.nan), st.integers(-20, 20).map(lambda n: n / 10)
)


@deterministic_settings
@given(week_counts)
def test_fold_assignment_covers_all_weeks_and_is_order_independent(counts):
    folds = assign_weeks_to_folds(counts)
    assert folds == assign_weeks_to_folds(dict(reversed(counts.items())))
    assert folds.keys() == counts.keys()
    assert set(folds.values()) == set(range(1, min(len(counts), 5) + 1))
