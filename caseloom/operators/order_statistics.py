"""Exact per-case medians and modes, computed without loading a large case into a single task."""

from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID
from caseloom.functions.sql import quote, aggregate_by
from caseloom.operators.ranking import with_positions
from caseloom.operators.reshaping import melt

# Cases with at most this many rows are sorted in memory.
MAX_ROWS_IN_MEMORY = 200_000

# Maximum number of large cases to select with an IN list. Above this, all cases use distributed ranking.
MAX_LISTED_CASES = 10_000


def exact_medians(
    values: DataFrame,
    max_rows_in_memory: int = MAX_ROWS_IN_MEMORY,
    max_listed_cases: int = MAX_LISTED_CASES,
) -> DataFrame:
    """Compute the per-case median of each value column, ignoring nulls and preserving column names."""
    large_cases = (
        values.groupBy(CASE_ID)
        .count()
        .filter(f"count > {max_rows_in_memory}")
        .take(max_listed_cases + 1)
    )
    if not large_cases:
        return _sorted_medians(values)
    if len(large_cases) > max_listed_cases:
        return _ranked_medians(values)
    is_large = f"{CASE_ID} IN ({', '.join(str(row[CASE_ID]) for row in large_cases)})"
    return _sorted_medians(values.filter(f"NOT {is_large}")).unionByName(
        _ranked_medians(values.filter(is_large))
    )


def _value_columns(values: DataFrame) -> list[str]:
    return [name for name in values.columns if name != CASE_ID]


def _sorted_medians(values: DataFrame) -> DataFrame:
    value_cols = _value_columns(values)
    sorted_arrays_df = aggregate_by(
        values,
        [CASE_ID],
        {
            name: f"sort_array(collect_list(double({quote(name)})))"
            for name in value_cols
        },
    )
    median_template = "get({x}, int((size({x}) - 1) / 2)) / 2 + get({x}, int(size({x}) / 2)) / 2 AS {x}"
    return sorted_arrays_df.selectExpr(
        CASE_ID, *(median_template.format(x=quote(name)) for name in value_cols)
    )


def _ranked_medians(values: DataFrame) -> DataFrame:
    """Compute medians from distributed cumulative value counts by averaging the values that span the midpoint."""
    value_cols = _value_columns(values)
    counts_df = aggregate_by(
        melt(values, value_cols, "double", [CASE_ID]),
        [CASE_ID, "slot", "value"],
        {"n": "count(value)"},
    )
    ranked_df = with_positions(counts_df, [CASE_ID, "slot"], "value", weight="n")
    # One or two values match. Null has a weight of 0, so it only matches when the case has no other values.
    midpoint_df = ranked_df.filter(
        "2 * position <= total AND total <= 2 * (position + n)"
    )
    return aggregate_by(
        midpoint_df,
        [CASE_ID],
        {
            name: f"avg(value) FILTER (WHERE slot = {i})"
            for i, name in enumerate(value_cols)
        },
    )


def modes(values: DataFrame) -> DataFrame:
    """Compute the per-case mode of each value column as a string, ignoring nulls. Ties go to the first in sort order."""
    value_cols = _value_columns(values)
    counts_df = aggregate_by(
        melt(values, value_cols, "string", [CASE_ID]),
        [CASE_ID, "slot", "value"],
        {"n": "count(value)"},
    )
    mode_exprs = {
        name: f"(min(struct(-n, value)) FILTER (WHERE slot = {i})).value"
        for i, name in enumerate(value_cols)
    }
    return aggregate_by(counts_df, [CASE_ID], mode_exprs)
