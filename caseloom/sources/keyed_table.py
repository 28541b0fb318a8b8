"""Merge-on-read upserts into a folder of Parquet tables. Write cost scales with the changed rows, not table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.naming import CASE_ID
from caseloom.operators.stacking import latest_per_key
from caseloom.sources import files
from caseloom.sources.parquet import write_table
from caseloom.sources.parts import open_parts, part_name

SNAPSHOT = "snapshot"


class KeyedTable:
    """A single-writer table with one row per key, updated in named batches called deliveries.

    Each delivery is written as the next numbered part and is committed once Spark writes its ``_SUCCESS`` marker.
    Reads deduplicate by key, keeping the row from the latest part. Beyond ``max_parts`` parts, the table is compacted
    into a full snapshot; earlier parts are no longer read, and their data files may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (CASE_ID,),
        max_parts: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.max_parts = max_parts

    def _complete_parts(self) -> list[str]:
        markers = files.glob_paths(self.spark, f"{self.folder}/*.parquet/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def _current_parts(self) -> list[str]:
        paths = self._complete_parts()
        snapshot_indexes = [
            i for i, path in enumerate(paths) if _parse_delivery_name(path) == SNAPSHOT
        ]
        return paths[max(snapshot_indexes, default=0) :]

    def _append(self, df: DataFrame, delivery_name: str) -> None:
        part_numbers = [
            int(part_name(path).partition("-")[0]) for path in self._complete_parts()
        ]
        write_table(
            df, self.folder, f"{max(part_numbers, default=0) + 1:09d}-{delivery_name}"
        )

    def is_empty(self) -> bool:
        """Return whether the table has no committed deliveries."""
        return not self._complete_parts()

    def holds(self, delivery_name: str) -> bool:
        """Return whether the named delivery has already been applied.

        Names may end in ``@VERSION``. Raises ``ValueError`` if another version was applied, as it can't be rolled back.
        """
        applied = [
            x
            for x in map(_parse_delivery_name, self._complete_parts())
            if x.split("@")[0] == delivery_name.split("@")[0]
        ]
        if applied and delivery_name not in applied:
            raise ValueError(
                f"{delivery_name} has changed since it went into {self.folder}; deliver it under a new name."
            )
        return bool(applied)

    def upsert(self, df: DataFrame, delivery_name: str) -> None:
        """Upsert ``df`` by key. This is a no-op if the named delivery has already been applied."""
        if delivery_name == SNAPSHOT:
            raise ValueError(f"The delivery name {SNAPSHOT!r} is reserved.")
        if self.holds(delivery_name):
            return
        self._append(df, delivery_name)
        if len(self._current_parts()) > self.max_parts:
            self.compact()

    def compact(self) -> None:
        """Compact the current parts into a single snapshot so that reads need no merge."""
        if len(self._current_parts()) > 1:
            self._append(self.read(), SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the latest row for each key, with columns cast to their common types across deliveries."""
        parts = open_parts(self.spark, self._current_parts())
        if not parts:
            raise FileNotFoundError(f"Nothing has been delivered to {self.folder}.")
        return latest_per_key([part.rows for part in parts], self.keys)


def _parse_delivery_name(path: str) -> str:
    return part_name(path).partition("-")[2]
