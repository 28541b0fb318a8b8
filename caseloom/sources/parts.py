"""Readers for tables split across Parquet files or folders ("parts") whose column types may differ."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseloom.operators.stacking import union_by_name
from caseloom.sources import files
from caseloom.workspace import run_concurrently


@dataclass(frozen=True)
class Part:
    """A single file or folder of a table, read with its stored schema."""

    path: str
    rows: DataFrame

    @property
    def name(self) -> str:
        """The base file name without its extension."""
        return part_name(self.path)


def part_name(path: str) -> str:
    """Return the base name of ``path`` without the ``.parquet`` extension."""
    return path.rsplit("/", 1)[-1].removesuffix(".parquet")


def _natural_sort_key(path: str) -> list[str | int]:
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split("([0-9]+)", path))
    ]


def open_parts(spark: SparkSession, paths: Sequence[str]) -> list[Part]:
    """Read each path with its own schema and return the parts in natural sort order (part 9 before part 10)."""
    return run_concurrently(
        spark,
        lambda path: Part(path, spark.read.parquet(path)),
        sorted(paths, key=_natural_sort_key),
    )


def find_parts(spark: SparkSession, pattern: str) -> list[Part]:
    """Read all parts that match a glob pattern."""
    paths = files.glob_paths(spark, pattern)
    if not paths:
        raise FileNotFoundError(f"No table matches {pattern}.")
    return open_parts(spark, paths)


def group_parts_by_schema(parts: Sequence[Part]) -> dict[StructType, list[Part]]:
    """Group parts by their stored schema."""
    parts_by_schema = defaultdict(list)
    for part in parts:
        parts_by_schema[part.rows.schema].append(part)
    return parts_by_schema


def union_parts(parts: Sequence[Part]) -> DataFrame:
    """Union the parts, casting columns to common types. Parts with the same schema are read in a single scan."""
    if len(parts) == 1:
        return parts[0].rows
    spark = parts[0].rows.sparkSession
    paths_by_schema = {
        schema: [part.path for part in group]
        for schema, group in group_parts_by_schema(parts).items()
    }
    return union_by_name(
        [
            spark.read.schema(schema).parquet(*paths_by_schema[schema])
            for schema in paths_by_schema
        ]
    )
