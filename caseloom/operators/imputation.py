"""Missing-value imputation for numeric columns. NaN and infinities are treated as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseloom.functions.numbers import finite_or_null
from caseloom.functions.sql import array_of, assign, literal, quote
from caseloom.operators.stacking import FLOATING_TYPES


def _valid_value_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    dtypes = dict(df.dtypes)
    return {
        name: (
            finite_or_null(quote(name))
            if dtypes[name] in FLOATING_TYPES
            else quote(name)
        )
        for name in columns
    }


def fill_with_zero(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Fill missing values with 0, preserving types. ``count_as`` names an optional per-row missing count column."""
    valid_exprs = _valid_value_exprs(df, columns)
    dtypes = dict(df.dtypes)
    fill_exprs = {
        name: f"coalesce({expr}, CAST(0 AS {dtypes[name]}))"
        for name, expr in valid_exprs.items()
    }
    if count_as:
        fill_exprs[count_as] = (
            f"size(array_remove({array_of(f'{expr} IS NULL' for expr in valid_exprs.values())}, false))"
        )
    return assign(df, fill_exprs)


def fill_with_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with the mean of the column's finite values, or 0 if there are none. Scans ``df`` twice."""
    valid_exprs = _valid_value_exprs(df, columns)
    means = df.selectExpr(
        *(f"coalesce(avg({expr}), 0D)" for expr in valid_exprs.values())
    ).first()
    return assign(
        df,
        {
            name: f"coalesce({valid_exprs[name]}, {literal(mean)})"
            for name, mean in zip(valid_exprs, means)
        },
    )
