"""Unions of tables with different schemas, and deduplication by key."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID, index_columns
from caseloom.functions.sql import select_columns, quote, aggregate_by, union_all

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


def find_common_type(sql_types: set[str]) -> str:
    """Return the narrowest common supertype of the given types, falling back to string."""
    sql_types = sql_types - {"void"}
    if len(sql_types) == 1:
        return next(iter(sql_types))
    non_boolean_types = sql_types - {"boolean"}
    if non_boolean_types and non_boolean_types <= set(INTEGER_TYPES):
        return max(non_boolean_types, key=INTEGER_TYPES.index)
    if non_boolean_types and non_boolean_types <= {*INTEGER_TYPES, *FLOATING_TYPES}:
        return "double"
    return "string"


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening to common types and filling missing columns with null."""
    types_by_column = defaultdict(set)
    for df in dfs:
        for name, sql_type in df.dtypes:
            types_by_column[name].add(sql_type)
    common_types = {
        name: find_common_type(sql_types) for name, sql_types in types_by_column.items()
    }

    def align_schema(df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        if dtypes == common_types:
            return df
        return df.selectExpr(
            *(
                f"CAST({quote(name) if name in dtypes else 'NULL'} AS {common_types[name]}) AS {quote(name)}"
                for name in common_types
            )
        )

    return union_all(map(align_schema, dfs))


def latest_per_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames that each have unique keys, keeping each key's row from the last DataFrame that contains it.

    Each key's window has at most one row per input, and the result stays partitioned by key for a subsequent join.
    """
    if len(dfs) == 1:
        return dfs[0]
    combined_df = union_by_name(
        [df.selectExpr("*", f"{i} AS _part") for i, df in enumerate(dfs)]
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quote, keys))} ORDER BY _part DESC) AS _age"
    return (
        combined_df.selectExpr("*", row_number_expr)
        .filter("_age = 1")
        .drop("_part", "_age")
    )


def first_row_per_case(df: DataFrame) -> DataFrame:
    """Return the first row of each case, ordered by the index columns. Each task shuffles only one row per case."""
    index_cols = index_columns(df)
    sort_cols = index_cols + [
        name for name in df.columns if name not in (CASE_ID, *index_cols)
    ]
    first_rows_df = aggregate_by(
        df, [CASE_ID], {"_row": f"min(struct({', '.join(map(quote, sort_cols))}))"}
    )
    return select_columns(first_rows_df.selectExpr(CASE_ID, "_row.*"), df.columns)
