"""Type casting based on the column naming convention, and detection of values that fail to cast."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NullType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from caseloom.functions.dates import parse_date_strict
from caseloom.functions.naming import (
    INDEXES,
    WEEK,
    ColumnKind,
    kind_of,
    normalize_column_name,
    text_columns,
)
from caseloom.functions.numbers import finite_or_null
from caseloom.functions.sql import array_of, assign, literal, quote

SQL_TYPES = {
    ColumnKind.KEY: "bigint",
    ColumnKind.INDEX: "bigint",
    ColumnKind.NUMBER: "double",
    ColumnKind.MASKED: "string",
    ColumnKind.DATE: "date",
}


def cast_by_name(field: StructField) -> str:
    """Build a cast to the type implied by the column name. Invalid date or numeric strings become null."""
    column = quote(field.name)
    kind = kind_of(field.name)
    if kind not in SQL_TYPES:
        return (
            f"CAST({column} AS STRING)"
            if isinstance(field.dataType, NullType)
            else column
        )
    if field.dataType.simpleString() == SQL_TYPES[kind]:
        return column
    if kind is ColumnKind.DATE and not isinstance(
        field.dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        return parse_date_strict(f"CAST({column} AS STRING)")
    return f"{'try_cast' if kind is ColumnKind.NUMBER else 'CAST'}({column} AS {SQL_TYPES[kind]})"


def _clean_column_expr(field: StructField) -> str:
    kind = kind_of(field.name)
    is_uncast_float = kind not in SQL_TYPES and isinstance(
        field.dataType, (DoubleType, FloatType)
    )
    return (
        finite_or_null(cast_by_name(field))
        if kind is ColumnKind.NUMBER or is_uncast_float
        else cast_by_name(field)
    )


def cast_columns_by_name(df: DataFrame) -> DataFrame:
    """Cast each column to the type implied by its name. This operation is idempotent."""
    return df.selectExpr(
        *(
            f"{cast_by_name(field)} AS {quote(normalize_column_name(field.name))}"
            for field in df.schema
        )
    )


def cast_and_clean_columns(df: DataFrame) -> DataFrame:
    """Cast each column by name, and replace NaN and infinite values with null so that aggregates ignore them."""
    return df.selectExpr(
        *(
            f"{_clean_column_expr(field)} AS {quote(normalize_column_name(field.name))}"
            for field in df.schema
        )
    )


def downcast_keys(df: DataFrame) -> DataFrame:
    """Downcast a typed table's week and index columns to 32-bit integers. Overflow fails the job instead of wrapping."""

    def build_downcast_expr(name: str) -> str:
        error_expr = (
            f"raise_error(concat({literal(name)}, ' does not fit 32 bits: ', {name}))"
        )
        return f"CASE WHEN {name} IS NOT NULL THEN coalesce(try_cast({name} AS INT), {error_expr}) END"

    return assign(
        df,
        {
            name: build_downcast_expr(name)
            for name in (WEEK, *INDEXES)
            if name in df.columns
        },
    )


def invalid_dates_expr(df: DataFrame) -> str:
    """Build an array expression with a (``column_name``, ``raw_value``) struct for each unparseable date in a row."""
    error_exprs = (
        f"CASE WHEN {quote(name)} IS NOT NULL AND {parse_date_strict(quote(name))} IS NULL "
        f"THEN named_struct('column_name', {literal(name)}, 'raw_value', {quote(name)}) END"
        for name in text_columns(df)
        if kind_of(name) is ColumnKind.DATE
    )
    return f"array_compact(CAST({array_of(error_exprs)} AS ARRAY<STRUCT<column_name: STRING, raw_value: STRING>>))"
