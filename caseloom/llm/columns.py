"""Column names and expressions for document tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"

# Word delimiters: ASCII space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(TEXT), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on whitespace into non-empty words, unchanged and in order."""
    return F.array_remove(F.split(text, f"{WHITESPACE_PATTERN}+"), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(text, r"[\x09-\x0D]", " "), "  +", " ")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it.

    An alias is not enough: the optimizer may inline it into a lambda, where it is recomputed for every element.
    """
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once per row. Columns with the same names are replaced."""
    fields = F.inline(F.array(struct))
    temp_col = unique_column_name(df, "_record")
    names = df.select(fields).columns
    return (
        df.withColumn(temp_col, F.explode(F.array(struct)))
        .drop(*names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
