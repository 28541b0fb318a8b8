"""String expressions for parsing percent ranges and formatting categorical values."""

from pyspark.sql.types import BooleanType, StructField

from caseloom.functions.sql import literal, quote

MISSING_TEXT = "None"

# Maximum valid upper bound of a percent range.
MAX_PERCENT = 255


def percent_range(name: str) -> dict[str, str]:
    """Return expressions for the width (``NAME_rng``) and midpoint (``NAME_mean``) of ranges such as ``5% - 8%``.

    Both are null unless the value is two integers separated by ``" - "``, with ``low <= high <= MAX_PERCENT``.
    """
    cleaned = f"replace(CAST({quote(name)} AS STRING), '%', '')"
    low, high = (
        rf"try_cast(regexp_extract({cleaned}, r'^([0-9]+) - ([0-9]+)\z', {group}) AS INT)"
        for group in (1, 2)
    )
    is_valid = f"{low} <= {high} AND {high} <= {MAX_PERCENT}"
    return {
        f"{name}_rng": f"CASE WHEN {is_valid} THEN {high} - {low} END",
        f"{name}_mean": f"CASE WHEN {is_valid} THEN (double({low}) + {high}) / 2 END",
    }


def category_to_string(field: StructField) -> str:
    """Cast a categorical column to string, formatting booleans as ``True`` and ``False`` and preserving nulls."""
    column = quote(field.name)
    if isinstance(field.dataType, BooleanType):
        return f"CASE WHEN {column} THEN 'True' WHEN NOT {column} THEN 'False' END"
    return f"CAST({column} AS STRING)"


def category_or_missing(field: StructField) -> str:
    """Cast a categorical column to string, filling nulls with ``MISSING_TEXT``."""
    return f"coalesce({category_to_string(field)}, {literal(MISSING_TEXT)})"
