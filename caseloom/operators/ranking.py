"""Distributed ranks and running totals for groups of any size.

A window over an entire group runs in a single task. To avoid that, rows are range-partitioned into ordered, evenly
sized slices, so each window covers only one slice or a group's per-slice totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseloom.functions.sql import literal, quote, aggregate_by
from caseloom.workspace import checkpoint

SLICE = "_slice"

CUTOFF_ERROR = 1e-4


def with_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``SLICE``, non-decreasing in ``order_col`` within a group.

    Partition boundaries are resampled on each evaluation, so read the result only once or checkpoint it.
    """
    partitioned_df = df.repartitionByRange(*map(quote, [*group_cols, order_col]))
    return partitioned_df.selectExpr("*", f"spark_partition_id() AS {SLICE}")


def _partition_clause(group_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quote, group_cols))}"


def preceding_sum_expr(weight: str, group_cols: Sequence[str], order_expr: str) -> str:
    """Return a window expression summing ``weight`` over a group's preceding rows. Group size must be bounded."""
    return f"(sum({weight}) OVER ({_partition_clause(group_cols)} ORDER BY {order_expr} ROWS UNBOUNDED PRECEDING) - {weight})"


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight: str = "1"
) -> DataFrame:
    """Add ``position``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    With the default weight, ``position`` is the zero-based row number within the group. Group keys must not be null.
    """
    sliced_df = checkpoint(with_range_slices(df, group_cols, order_col))
    slice_keys = [*group_cols, SLICE]
    offsets_df = aggregate_by(
        sliced_df, slice_keys, {"_weight": f"sum({weight})"}
    ).selectExpr(
        *map(quote, slice_keys),
        f"{preceding_sum_expr('_weight', group_cols, SLICE)} AS _offset",
        f"sum(_weight) OVER ({_partition_clause(group_cols)}) AS total",
    )
    return sliced_df.join(offsets_df, slice_keys).selectExpr(
        *map(quote, df.columns),
        f"_offset + {preceding_sum_expr(weight, slice_keys, quote(order_col))} AS position",
        "total",
    )


def bottom_n_rows(df: DataFrame, order_col: str, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest values in a non-null numeric column, with a zero-based ``row_num``.

    A plain top-N sends N rows from every task to the final one, so much larger tables are first filtered at an
    approximate quantile safely above the Nth value.
    """
    total_rows = df.count()
    if total_rows > 100 * n_rows:
        (cutoff,) = df.approxQuantile(
            order_col, [n_rows / total_rows + 2 * CUTOFF_ERROR], CUTOFF_ERROR
        )
        df = df.filter(f"{quote(order_col)} <= {literal(cutoff)}")
    bottom_df = df.orderBy(quote(order_col)).limit(n_rows)
    return bottom_df.selectExpr(
        "*", f"bigint(row_number() OVER (ORDER BY {quote(order_col)})) - 1 AS row_num"
    )
