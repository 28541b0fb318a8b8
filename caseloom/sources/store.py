"""The case store: a folder with one base table of cases and side tables keyed by ``case_id``."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.naming import CASE_ID, index_columns
from caseloom.operators.casting import cast_and_clean_columns
from caseloom.operators.stacking import latest_per_key
from caseloom.sources import files
from caseloom.sources.parts import Part, open_parts, union_parts

LAYOUT_FILE = "layout.json"

# Side tables are listed in join order. A table's position is used to disambiguate its conflicting feature names.
DEFAULT_LAYOUT = {
    "base": "case_base",
    "sides": [
        "static_cb_0",
        "static_0",
        "applprev_1",
        "tax_registry_a_1",
        "credit_bureau_a_1",
        "person_1",
        "deposit_1",
        "credit_bureau_a_2",
        "applprev_2",
    ],
}


class CaseStore:
    """Reader for the base and side tables in a folder.

    Table ``NAME`` is stored as ``NAME.parquet`` or as the parts ``NAME_0.parquet``, ``NAME_1.parquet`` and so on, each
    a file or a folder. An optional ``layout.json`` in the folder can override the default ``base`` and ``sides``
    tables, and can set ``features`` to the path of a precomputed standard feature table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        layout_path = f"{self.folder}/{LAYOUT_FILE}"
        layout = DEFAULT_LAYOUT | (
            files.read_json(spark, layout_path)
            if files.exists(spark, layout_path)
            else {}
        )
        self.base_name: str = layout["base"]
        self.side_names: list[str] = list(layout["sides"])
        self.features_path: str | None = layout.get("features")
        self._opened: dict[str, list[Part]] = {}
        self._typed: dict[str, DataFrame] = {}

    @property
    def static_names(self) -> list[str]:
        """Names of the depth-0 side tables, which have one row per case. The first digit in a name is its depth."""
        return [name for name in self.side_names if re.match("[^0-9]*0", name)]

    def sides_without(self, suffixes: Collection[str]) -> list[str]:
        """Return the side table names, excluding those that end with any of the given suffixes."""
        return [name for name in self.side_names if not name.endswith(tuple(suffixes))]

    def version(self) -> str:
        """Return a digest that changes whenever a feature source file changes."""
        return files.version(
            self.spark,
            self.features_path or self.pattern(self.base_name, *self.side_names),
        )

    def pattern(self, *tables: str) -> str:
        """Return a glob pattern matching the parts of the given tables."""
        return f"{self.folder}/{{{','.join(tables)}}}{{.,_[0-9]*.}}parquet"

    def parts(self, *tables: str) -> list[Part]:
        """Return the raw parts of the given tables. Their schemas are read concurrently and cached."""
        uncached = [table for table in tables if table not in self._opened]
        new_parts = (
            open_parts(
                self.spark, files.glob_paths(self.spark, self.pattern(*uncached))
            )
            if uncached
            else []
        )
        for table in uncached:
            table_parts = [
                part
                for part in new_parts
                if re.fullmatch(re.escape(table) + "(_[0-9]+)?", part.name)
            ]
            if not table_parts:
                raise FileNotFoundError(f"{self.folder} has no table {table}.")
            self._opened[table] = table_parts
        return [part for table in tables for part in self._opened[table]]

    def every_part(self) -> dict[str, DataFrame]:
        """Return the raw DataFrame for each part of the base and side tables, keyed by part name."""
        return {
            part.name: part.rows
            for part in self.parts(self.base_name, *self.side_names)
        }

    def stored(self, table: str) -> DataFrame:
        """Return the union of a table's parts with their raw values."""
        return union_parts(self.parts(table))

    def table(self, table: str) -> DataFrame:
        """Return a table with columns cast by naming convention, and invalid dates and non-finite numbers set to null.

        Depth-0 tables are deduplicated across parts: each case keeps its entire row from the last part it appears in.
        """
        if table not in self._typed:
            parts = self.parts(table)
            if index_columns(parts[0].rows):
                self._typed[table] = cast_and_clean_columns(union_parts(parts))
            else:
                self._typed[table] = latest_per_key(
                    [cast_and_clean_columns(part.rows) for part in parts], [CASE_ID]
                )
        return self._typed[table]

    def tables(self, names: Sequence[str]) -> list[DataFrame]:
        """Return several typed tables, opening their parts concurrently."""
        self.parts(*names)
        return [self.table(name) for name in names]

    def base(self) -> DataFrame:
        """Return the typed base table of cases."""
        return self.table(self.base_name)
