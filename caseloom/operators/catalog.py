"""Feature catalogs, which list a model's input columns and identify the categorical ones."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caseloom.functions.naming import category_columns


@dataclass(frozen=True)
class Catalog:
    """An ordered list of features, split into categorical and numeric, with their SQL types."""

    features: list[str]
    categories: list[str]
    numbers: list[str]
    types: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame, without: Collection[str] = ()) -> "Catalog":
        """Build a catalog from a DataFrame's schema, excluding the key and label columns listed in ``without``."""
        dtypes = {name: dtype for name, dtype in df.dtypes if name not in without}
        categorical_cols = [name for name in category_columns(df) if name in dtypes]
        return cls(
            list(dtypes),
            categorical_cols,
            [name for name in dtypes if name not in categorical_cols],
            dtypes,
        )


def require_features(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``KeyError`` if any of the named features is missing from the DataFrame."""
    if missing := [name for name in names if name not in df.columns]:
        raise KeyError(f"No source gives the features {missing}.")
