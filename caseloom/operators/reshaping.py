"""Reshaping tables from wide to long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType

from caseloom.functions.naming import CASE_ID, columns_of_type
from caseloom.functions.sql import array_of, literal, quote, union_all

# Maps each long-format value column to the Spark type it accepts and its output SQL type.
VALUE_COLUMNS = {
    "number_value": (NumericType, "double"),
    "text_value": (StringType, "string"),
    "boolean_value": (BooleanType, "boolean"),
    "date_value": (DateType, "date"),
}
FEATURE_VALUES = ("number_value", "text_value", "boolean_value")


def melt(
    df: DataFrame, columns: Sequence[str], sql_type: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``slot`` (the index in ``columns``) and ``value``.

    Unlike with ``unpivot``, the generated code stays small regardless of the number of columns.
    """
    values_expr = array_of(f"CAST({quote(name)} AS {sql_type})" for name in columns)
    return df.selectExpr(*map(quote, id_cols), f"{values_expr} AS _values").selectExpr(
        *map(quote, id_cols), "posexplode_outer(_values) AS (slot, value)"
    )


def melt_tables(
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    sql_type: str,
    first_slot: int = 0,
) -> DataFrame:
    """Melt the given columns of each table into ``slot`` and ``value``, numbering slots consecutively across tables."""
    melted_dfs = []
    for df, columns in tables:
        if columns:
            melted_dfs.append(
                melt(df, columns, sql_type).selectExpr(
                    f"slot + {first_slot} AS slot", "value"
                )
            )
            first_slot += len(columns)
    return union_all(melted_dfs)


def slot_name_expr(names: Sequence[str]) -> str:
    """Return an expression that maps a melted row's ``slot`` to its entry in ``names``."""
    return f"{array_of(map(literal, names))}[slot]"


def to_long_format(
    df: DataFrame, value_cols: Sequence[str] = FEATURE_VALUES
) -> DataFrame:
    """Unpivot a per-case table to a fixed schema with one row per case and ``column_name``.

    Each value goes in the column of ``value_cols`` that matches its type.
    """
    names, array_exprs = [], {}
    # Left-pad each array with nulls for the preceding columns; arrays_zip pads the end. Numbers, the majority, go last.
    for value_col in reversed(value_cols):
        spark_type, sql_type = VALUE_COLUMNS[value_col]
        matching_cols = [
            name for name in columns_of_type(df, spark_type) if name != CASE_ID
        ]
        elements = ["NULL"] * len(names) + [
            f"CAST({quote(name)} AS {sql_type})" for name in matching_cols
        ]
        array_exprs[value_col] = (
            f"CAST({array_of(elements)} AS ARRAY<{sql_type}>) AS {value_col}"
        )
        names += matching_cols
    if unsupported_cols := set(df.columns) - {CASE_ID, *names}:
        raise ValueError(f"None of {value_cols} can hold {sorted(unsupported_cols)}.")
    arrays_df = df.selectExpr(CASE_ID, *array_exprs.values())
    value_cols_sql = ", ".join(value_cols)
    return arrays_df.selectExpr(
        CASE_ID,
        f"inline_outer(arrays_zip({array_of(map(literal, names))}, {value_cols_sql})) AS (column_name, {value_cols_sql})",
    )
