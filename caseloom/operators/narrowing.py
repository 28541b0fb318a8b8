"""Downcasting columns to the smallest type that fits their range, to reduce downstream storage, I/O and shuffle."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID, TARGET
from caseloom.functions.sql import assign, quote
from caseloom.operators.column_stats import ColumnStats

TypeRule = Callable[[ColumnStats], str]

# Spark has no unsigned integers or 16-bit floats, so they are stored in the next type that fits them.
STORAGE_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "bigint",
    "float16": "float",
    "float32": "float",
    "float64": "double",
}


def _first_fitting_type(
    column: ColumnStats, candidates: tuple[str, ...], strictly: bool
) -> str:
    """Return the first candidate type that fits the column's range, falling back to the last."""
    if column.lowest is not None:
        for candidate in candidates:
            limits = np.iinfo(candidate) if column.is_integer else np.finfo(candidate)
            margin = min(
                column.lowest - float(limits.min), float(limits.max) - column.highest
            )
            if margin > 0 or (margin == 0 and not strictly):
                return candidate
    return candidates[-1]


def signed_type(column: ColumnStats) -> str:
    """Return the smallest signed type whose limits strictly contain the column's range."""
    candidates = (
        ("int8", "int16", "int32", "int64")
        if column.is_integer
        else ("float16", "float32", "float64")
    )
    return _first_fitting_type(column, candidates, strictly=True)


def unsigned_type(column: ColumnStats) -> str:
    """Return the smallest type that fits: unsigned for non-negative integers, and at least 32 bits for floats."""
    if column.lowest is None:
        return "unchanged"
    if not column.is_integer:
        return _first_fitting_type(column, ("float32", "float64"), strictly=True)
    if column.lowest >= 0:
        return _first_fitting_type(
            column, ("uint8", "uint16", "uint32", "uint64"), strictly=False
        )
    return _first_fitting_type(
        column, ("int8", "int16", "int32", "int64"), strictly=False
    )


def downcast_columns(
    df: DataFrame, column_stats: Iterable[ColumnStats], type_rule: TypeRule
) -> DataFrame:
    """Downcast numeric columns using ``type_rule``. Integer values are preserved; doubles may be rounded to 32 bits."""
    target_types = {
        stats.column_name: type_rule(stats)
        for stats in column_stats
        if stats.is_numeric
    }
    return assign(
        df,
        {
            name: f"CAST({quote(name)} AS {STORAGE_TYPES[dtype]})"
            for name, dtype in target_types.items()
            if dtype in STORAGE_TYPES
        },
    )


def upcast_keys(df: DataFrame) -> DataFrame:
    """Cast ``case_id`` and ``target`` back to bigint, so that the output schema does not depend on the data."""
    return assign(
        df,
        {name: f"bigint({name})" for name in (CASE_ID, TARGET) if name in df.columns},
    )
