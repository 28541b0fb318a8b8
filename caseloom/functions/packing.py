"""Helpers to unpack same-typed columns that were sent to Python as a single array column.

Columns are packed because Spark's Arrow writer has more overhead per row field than per array element.
"""

import numpy as np
import pyarrow as pa


def unpack_numeric_columns(packed: pa.ListArray, n_columns: int) -> np.ndarray:
    """Unpack arrays of doubles into a matrix of shape ``(n_columns, n_rows)``, with nulls as NaN."""
    return (
        packed.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_columns).T.copy()
    )


def unpack_string_columns(packed: pa.ListArray, n_columns: int) -> list[pa.Array]:
    """Unpack arrays of strings into one Arrow array per column, preserving nulls."""
    values = packed.flatten()
    return [
        values.take(np.arange(column_idx, len(values), n_columns))
        for column_idx in range(n_columns)
    ]
