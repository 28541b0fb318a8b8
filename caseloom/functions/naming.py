"""Column naming convention: a few columns are classified by reserved name, the rest by their one-letter suffix."""

from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

CASE_ID = "case_id"
DECISION_DATE = "date_decision"
WEEK = "week_num"
TARGET = "target"
INDEXES = ("num_group1", "num_group2")


class ColumnKind(Enum):
    """Semantic type of a column, which determines its data type and aggregations."""

    NUMBER = auto()
    DATE = auto()
    MASKED = auto()
    OTHER = auto()
    INDEX = auto()
    KEY = auto()


KIND_BY_NAME = {
    CASE_ID: ColumnKind.KEY,
    "month": ColumnKind.KEY,
    WEEK: ColumnKind.KEY,
    TARGET: ColumnKind.KEY,
    DECISION_DATE: ColumnKind.DATE,
    **dict.fromkeys(INDEXES, ColumnKind.INDEX),
}

# Suffixes: p = days past due, a = amount, d = date, m = masked category, t and l = other.
KIND_BY_SUFFIX = {
    "p": ColumnKind.NUMBER,
    "a": ColumnKind.NUMBER,
    "d": ColumnKind.DATE,
    "m": ColumnKind.MASKED,
    "t": ColumnKind.OTHER,
    "l": ColumnKind.OTHER,
}


def kind_of(name: str) -> ColumnKind | None:
    """Infer a column's kind from its name, ignoring case.

    Reserved names take precedence over suffixes, so ``case_id`` is not a date and ``week_num`` is not a category.
    """
    name = name.lower()
    return KIND_BY_NAME.get(name) or KIND_BY_SUFFIX.get(name[-1:])


def normalize_column_name(name: str) -> str:
    """Lowercase reserved names to match how the jobs reference them. Other names are unchanged."""
    return name.lower() if name.lower() in KIND_BY_NAME else name


def index_columns(frame: DataFrame) -> list[str]:
    """Return the columns that order rows within a case. Their count is the table's depth."""
    return [name for name in INDEXES if name in frame.columns]


def columns_of_type(frame: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns that have one of the given Spark types."""
    return [field.name for field in frame.schema if isinstance(field.dataType, types)]


def numeric_columns(frame: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(frame, NumericType)


def text_columns(frame: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(frame, StringType)


def category_columns(frame: DataFrame) -> list[str]:
    """Return the names of the string and boolean columns, which models treat as categorical."""
    return columns_of_type(frame, StringType, BooleanType)
