"""Per-column statistics: null counts, value ranges and distinct counts.

Null counts and ranges are computed as simple column aggregates. Tables are only melted and grouped by value for exact
distinct counts, where partial aggregation ensures that each task shuffles each value once.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from enum import Enum, auto
from itertools import accumulate, batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StructField

from caseloom.functions.naming import numeric_columns
from caseloom.functions.numbers import finite_or_null
from caseloom.functions.sql import (
    array_of,
    assign,
    literal,
    select_columns,
    quote,
    create_local_df,
    aggregate_by,
    union_all,
)
from caseloom.operators.reshaping import melt_tables, slot_name_expr
from caseloom.operators.stacking import FLOATING_TYPES, INTEGER_TYPES

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Per-task sketches are first merged into this many shards, so that no single task has to read them all.
SKETCH_SHARDS = 256

# Whole-stage codegen is limited to 100 fields, and each column's statistics use three.
COLUMNS_PER_SCAN = 24

# Numeric values are sharded with a multiplicative hash, so that each task sorts at most roughly this many.
VALUES_PER_SHARD = 1_000_000
HASH_FACTOR = 0x9E3779B97F4A7C15


class DistinctCountMode(Enum):
    """Which columns get an exact distinct count, the only statistic whose shuffle size grows with the data."""

    NONE = auto()
    NON_NUMERIC = auto()
    ALL = auto()


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics for a single column; see ``describe_tables``."""

    column_name: str
    data_type: str
    n_rows: int
    n_null: int
    n_distinct: int | None
    lowest: float | None
    highest: float | None

    @property
    def is_integer(self) -> bool:
        """Whether the column has an integer type."""
        return self.data_type in INTEGER_TYPES

    @property
    def is_numeric(self) -> bool:
        """Whether the column has an integer or floating-point type."""
        return self.is_integer or self.data_type in FLOATING_TYPES

    @property
    def n_filled(self) -> int:
        """The number of non-null values."""
        return self.n_rows - self.n_null

    @property
    def n_values(self) -> int:
        """The number of distinct values, including null if present."""
        return self.n_distinct + (self.n_null > 0)


def _melted_type(field: StructField, distinct_mode: DistinctCountMode) -> str:
    if not isinstance(field.dataType, NumericType):
        return "string"
    # Distinct large integers can become equal when cast to double.
    return (
        "bigint"
        if distinct_mode is DistinctCountMode.ALL
        and isinstance(field.dataType, IntegralType)
        else "double"
    )


def _build_stats_exprs(value: str, number: str, weight: str = "1") -> dict[str, str]:
    return {
        "n_null": f"sum(if({value} IS NULL, {weight}, 0))",
        "n_non_finite": f"sum(if(abs({number}) >= double('inf'), {weight}, 0))",
        "min_value": f"min({finite_or_null(number)})",
        "max_value": f"max({finite_or_null(number)})",
        "lowest": f"min(nanvl({number}, NULL))",
        "highest": f"max(nanvl({number}, NULL))",
    }


def _compute_stats_with_distinct(cells: DataFrame, sql_type: str) -> DataFrame:
    """Compute statistics, including the exact distinct count, for each slot of a melted DataFrame."""
    numeric_expr = "double(NULL)" if sql_type == "string" else "double(value)"
    count_exprs = {
        "n_rows": "sum(n)",
        "n_distinct": f"count({finite_or_null('value') if sql_type == 'double' else 'value'})",
    }
    value_counts_df = aggregate_by(cells, ["slot", "value"], {"n": "count(*)"})
    return aggregate_by(
        value_counts_df,
        ["slot"],
        count_exprs | _build_stats_exprs("value", numeric_expr, "n"),
    )


def _plain_statistics(
    frame: DataFrame, columns: Sequence[StructField], first_slot: int
) -> DataFrame:
    """Compute per-slot statistics without distinct counts. Each statistic is one array, so unused ones are pruned."""
    numeric_exprs = (
        f"double({quote(x.name) if isinstance(x.dataType, NumericType) else 'NULL'})"
        for x in columns
    )
    column_exprs = [
        _build_stats_exprs(quote(field.name), expr)
        for field, expr in zip(columns, numeric_exprs)
    ]
    array_exprs = {
        name: array_of(exprs[name] for exprs in column_exprs)
        for name in column_exprs[0]
    }
    totals_df = frame.selectExpr(
        "count(*) AS n_rows",
        *(f"{expr} AS {name}" for name, expr in array_exprs.items()),
    )
    return totals_df.selectExpr(
        "*", f"explode(sequence(0, {len(columns) - 1})) AS place"
    ).selectExpr(
        f"place + {first_slot} AS slot",
        "nullif(n_rows, 0) AS n_rows",
        "bigint(NULL) AS n_distinct",
        *(f"{name}[place] AS {name}" for name in array_exprs),
    )


def describe_tables(
    tables: Mapping[str, DataFrame],
    distinct_mode: DistinctCountMode = DistinctCountMode.NONE,
) -> DataFrame:
    """Return one row of statistics per ``table_name`` and ``column_name``.

    Each row has ``data_type``, ``n_rows``, ``n_null`` and ``n_non_finite``; ``n_distinct``, ``min_value`` and
    ``max_value`` over finite values; and ``lowest`` and ``highest``, which include infinities. Minimums and maximums
    are null for non-numeric columns.
    """
    slots, stats_dfs = [], []
    for sql_type in ("bigint", "double", "string"):
        table_fields = {
            table: [
                field
                for field in df.schema
                if _melted_type(field, distinct_mode) == sql_type
            ]
            for table, df in tables.items()
        }
        if not any(table_fields.values()):
            continue
        if distinct_mode is DistinctCountMode.ALL or (
            distinct_mode is DistinctCountMode.NON_NUMERIC and sql_type == "string"
        ):
            sources = [
                (tables[table], [field.name for field in columns])
                for table, columns in table_fields.items()
            ]
            stats_dfs.append(
                _compute_stats_with_distinct(
                    melt_tables(sources, sql_type, len(slots)), sql_type
                )
            )
        else:
            offsets = accumulate(map(len, table_fields.values()), initial=len(slots))
            stats_dfs += [
                _plain_statistics(tables[x], table_fields[x], offset)
                for x, offset in zip(table_fields, offsets)
                if table_fields[x]
            ]
        slots += [
            (table, field)
            for table, columns in table_fields.items()
            for field in columns
        ]
    return _attach_column_names(union_all(stats_dfs), slots).selectExpr(
        "table_name",
        "column_name",
        "data_type",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_rows", "n_null", "n_non_finite")
        ),
        "if(n_rows IS NULL, 0, n_distinct) AS n_distinct",
        "min_value",
        "max_value",
        "lowest",
        "highest",
    )


def _attach_column_names(
    stats_df: DataFrame, slots: list[tuple[str, StructField]]
) -> DataFrame:
    """Join column metadata to the statistics on ``slot``. Columns of empty tables are kept with null statistics."""
    rows = [
        (slot, table, field.name, field.dataType.simpleString())
        for slot, (table, field) in enumerate(slots)
    ]
    schema = "slot int, table_name string, column_name string, data_type string"
    return create_local_df(stats_df.sparkSession, rows, schema).join(
        stats_df, "slot", "left"
    )


def collect_table_stats(
    tables: Mapping[str, DataFrame],
    distinct_mode: DistinctCountMode = DistinctCountMode.NONE,
    ranges: bool = True,
) -> dict[str, list[ColumnStats]]:
    """Collect statistics for multiple tables: one record per column, in each table's column order."""
    stats_df = select_columns(
        describe_tables(tables, distinct_mode),
        ["table_name", *(field.name for field in fields(ColumnStats))],
    )
    if not ranges:
        stats_df = assign(
            stats_df, dict.fromkeys(["lowest", "highest"], "double(NULL)")
        )
    stats_by_column = {
        (row.table_name, row.column_name): ColumnStats(*row[1:])
        for row in stats_df.collect()
    }
    return {
        table: [stats_by_column[table, name] for name in df.columns]
        for table, df in tables.items()
    }


def collect_column_stats(
    frame: DataFrame, distinct_mode: DistinctCountMode = DistinctCountMode.NON_NUMERIC
) -> list[ColumnStats]:
    """Collect column statistics for a single table."""
    return collect_table_stats({"": frame}, distinct_mode)[""]


def collect_stored_column_stats(
    stored_df: DataFrame, ranges: bool = True
) -> list[ColumnStats]:
    """Collect column statistics for a table in columnar storage, scanning its numeric columns in batches."""
    numeric_cols = numeric_columns(stored_df)
    column_groups = [
        *batched(numeric_cols, COLUMNS_PER_SCAN),
        [name for name in stored_df.columns if name not in numeric_cols],
    ]
    stats_by_group = collect_table_stats(
        {
            names[0]: select_columns(stored_df, names)
            for names in column_groups
            if names
        },
        DistinctCountMode.NON_NUMERIC,
        ranges,
    )
    stats_by_column = {
        stats.column_name: stats
        for group_stats in stats_by_group.values()
        for stats in group_stats
    }
    return [stats_by_column[name] for name in stored_df.columns]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )


def count_distinct_numbers(stored_df: DataFrame) -> dict[str, int]:
    """Return the exact count of distinct finite values in each numeric column of a table in columnar storage.

    Values are deduplicated within each batch and shuffled as arrays of bit patterns rather than as individual rows.
    """
    counts = dict.fromkeys(numeric_columns(stored_df), 0)
    n_shards = ceil(stored_df.count() / VALUES_PER_SHARD)
    if not counts or not n_shards:
        return counts

    def shard_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, column in zip(batch.schema.names, batch.columns):
                values = column.drop_null().to_numpy()
                # Adding zero normalizes -0.0 to 0.0.
                widened = (
                    values[np.isfinite(values)] + np.float64(0)
                    if values.dtype.kind == "f"
                    else np.int64(values)
                )
                bits = _sorted_unique(widened.view(np.uint64))
                shard_ids = (bits * np.uint64(HASH_FACTOR) >> 32) * n_shards >> 32
                order = shard_ids.astype(np.min_scalar_type(n_shards)).argsort(
                    kind="stable"
                )
                chunks = np.split(
                    bits.view(np.int64)[order],
                    shard_ids[order].searchsorted(np.arange(1, n_shards)),
                )
                rows += [
                    (name, shard_id, chunk)
                    for shard_id, chunk in enumerate(chunks)
                    if len(chunk)
                ]
            if rows:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), names=["name", "shard", "bits"]
                )

    def count_distinct_in_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "name": shard["name"][:1],
                "n": [len(_sorted_unique(pc.list_flatten(shard["bits"]).to_numpy()))],
            }
        )

    column_group_dfs = (
        select_columns(stored_df, names) for names in batched(counts, COLUMNS_PER_SCAN)
    )
    sharded_df = union_all(
        df.mapInArrow(shard_values, "name string, shard long, bits array<long>")
        for df in column_group_dfs
    )
    shard_counts_df = sharded_df.groupBy("name", "shard").applyInArrow(
        count_distinct_in_shard, "name string, n long"
    )
    return counts | dict(shard_counts_df.groupBy("name").sum("n").collect())


def count_nulls(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``is_numeric``, ``n_rows``, ``n_null`` and ``null_rate`` per group and ``column_name``.

    The input is scanned once, so it does not need to be materialized.
    """
    value_fields = [field for field in frame.schema if field.name not in by]
    names = [field.name for field in value_fields]
    null_counts_expr = array_of(f"count(*) - count({quote(name)})" for name in names)
    totals_df = aggregate_by(
        frame, by, {"n_rows": "count(*)", "gaps": null_counts_expr}
    ).filter("n_rows > 0")
    is_numeric_expr = array_of(
        str(isinstance(field.dataType, NumericType)) for field in value_fields
    )
    return totals_df.selectExpr("*", "posexplode(gaps) AS (slot, n_null)").selectExpr(
        *map(quote, by),
        f"{slot_name_expr(names)} AS column_name",
        f"{is_numeric_expr}[slot] AS is_numeric",
        "n_rows",
        "n_null",
        "n_null / n_rows AS null_rate",
    )


def estimate_distinct(frame: DataFrame) -> DataFrame:
    """Return ``n_filled`` (non-null finite count) and ``approx_distinct`` (HyperLogLog estimate) per ``column_name``."""

    def hash_expr(name: str, sql_type: str) -> str:
        # Hash first: HLL sketches do not accept floats or booleans, and they skip empty strings.
        value_expr = (
            finite_or_null(quote(name)) if sql_type in FLOATING_TYPES else quote(name)
        )
        return f"CASE WHEN {value_expr} IS NOT NULL THEN xxhash64({quote(name)}) END AS {quote(name)}"

    shard_expr = f"spark_partition_id() % {SKETCH_SHARDS} AS _shard"
    hashed_df = frame.selectExpr(
        shard_expr, *(hash_expr(name, sql_type) for name, sql_type in frame.dtypes)
    )
    sketch_template = "struct(count({x}) AS n, hll_sketch_agg({x}, {bits}) AS sketch)"
    sketches_df = aggregate_by(
        hashed_df,
        ["_shard"],
        {
            x: sketch_template.format(x=quote(x), bits=SKETCH_BITS)
            for x in frame.columns
        },
    )
    estimates_expr = array_of(
        f"struct({literal(name)} AS column_name, zeroifnull(sum({quote(name)}.n)) AS n_filled, "
        f"hll_sketch_estimate(hll_union_agg({quote(name)}.sketch)) AS approx_distinct)"
        for name in frame.columns
    )
    return sketches_df.selectExpr(f"{estimates_expr} AS estimates").selectExpr(
        "inline_outer(estimates)"
    )
