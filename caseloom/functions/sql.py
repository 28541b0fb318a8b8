"""Helpers for building wide projections and aggregations from SQL strings."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | None) -> str:
    """Format a value as a SQL literal. Floats keep full precision, and ``${...}`` is escaped to avoid substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(int(value))


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def lookup_expr(key_expr: str, mapping: Mapping, sql_type: str) -> str:
    """Build a ``CASE`` expression that looks up ``key_expr`` in a small mapping, such as one value per fold."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CAST({f'CASE {key_expr} {branches} END' if mapping else 'NULL'} AS {sql_type})"


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by name, in the given order."""
    return df.selectExpr(*map(quote, names))


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, in a single projection."""
    columns = {name: quote(name) for name in df.columns}
    columns.update(
        {
            name: f"{expression} AS {quote(name)}"
            for name, expression in expressions.items()
        }
    )
    return df.selectExpr(*columns.values())


def aggregate_by(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys``, which may be empty, and compute named aggregate expressions."""
    fields = ", ".join(
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    )
    keys = [quote(key) for key in keys]
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"struct({fields}) AS _summary"))
        .selectExpr(*keys, "_summary.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep plan analysis fast for long lists."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation for results whose size scales with the schema or model, not the data volume."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
