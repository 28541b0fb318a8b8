"""Exact deduplication: find candidate duplicates by 128-bit hash, then verify them by comparing bytes."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.functions.sql import quote
from caseloom.llm.columns import DOC_ID, TEXT, text_or_empty
from caseloom.llm.joins import (
    prefiltered_left_join,
    salt_column,
    stored,
    with_group_totals,
)

type Keep = Literal["smallest", "largest"]


def content_hash(content: Column) -> Column:
    """Return a 128-bit hash. It need not be cryptographically secure, since matches are always verified by content."""
    return F.unhex(F.md5(content))


def _with_duplicate_flags(
    docs: DataFrame, keep: Keep, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Input columns other than ``doc_id`` and ``text`` are aliased by position.
    """
    aliased_columns = [
        F.col(quote(name)).alias(alias) for name, alias in _column_aliases(docs).items()
    ]
    content = text_or_empty().cast("binary")
    hashed_df = docs.select(*aliased_columns).withColumns(
        {"hash": fingerprint(content), "salt": salt_column(docs, DOC_ID)}
    )

    partial_counts_df = hashed_df.groupBy("hash", "salt").count()
    counts_df = partial_counts_df.select(
        "hash", "salt", F.sum("count").over(Window.partitionBy("hash")).alias("n_alike")
    )
    hashed_df = prefiltered_left_join(
        hashed_df, stored(counts_df.filter("n_alike > 1")), ["hash", "salt"]
    )

    unique_df = hashed_df.filter("n_alike IS NULL")
    unique_df = unique_df.withColumns(
        {
            "keep_id": F.col(DOC_ID),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )

    aggregations = {
        "keep_id": ({"smallest": F.min, "largest": F.max}[keep], DOC_ID),
        "group_size": (F.sum, F.lit(1)),
    }
    candidates_df = stored(hashed_df.filter("n_alike IS NOT NULL")).withColumn(
        "content", content
    )
    candidates_df = with_group_totals(
        candidates_df, ["hash", "content"], DOC_ID, aggregations
    )
    has_keep_id = F.col(DOC_ID).eqNullSafe(F.col("keep_id"))
    tiebreak_window = Window.partitionBy(
        "hash", DOC_ID, F.when(has_keep_id, F.col("content"))
    ).orderBy(F.isnull(TEXT))
    candidates_df = candidates_df.withColumn(
        "kept", has_keep_id & (F.row_number().over(tiebreak_window) == 1)
    )
    return unique_df.unionByName(candidates_df.drop("content"))


def _column_aliases(docs: DataFrame) -> dict[str, str]:
    return {
        name: name if name in (DOC_ID, TEXT) else f"_{idx}"
        for idx, name in enumerate(docs.columns)
    }


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    fingerprint: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with ``keep_id``, ``group_size`` and ``kept``.

    Only hashes are shuffled to find candidate duplicates. Only the candidates are then grouped by their bytes, so
    hash collisions never merge distinct texts. Groups of any size are salted across all tasks to avoid skew.

    Null text is treated as the empty string. Fully duplicated rows all count toward ``group_size``, and exactly one
    row per group is kept. A row with a null id is kept only if all ids in its group are null. Other columns are
    ignored, and empty input yields empty output.
    """
    return _with_duplicate_flags(docs.select(DOC_ID, TEXT), keep, fingerprint).select(
        DOC_ID, TEXT, "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, preserving all input columns regardless of their names."""
    deduplicated_df = _with_duplicate_flags(docs, keep, content_hash).filter("kept")
    return deduplicated_df.select(
        *(F.col(alias).alias(name) for name, alias in _column_aliases(docs).items())
    )
