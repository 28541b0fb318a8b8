"""Tests for exact deduplication and its join helpers."""

import pytest
from pyspark.sql import functions as F

from caseloom.llm import joins
from caseloom.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpus import make_documents_df, make_random_text
from tests.support import collect_sorted_rows

LONG_TEXT = make_random_text(1, 50_000)
ROWS = [
    (5, "a"),
    (3, "a"),
    (9, "a"),
    (4, "A"),
    (6, "a "),
    (7, None),
    (8, ""),
    (1, LONG_TEXT),
    (2, LONG_TEXT),
    (10, LONG_TEXT + "."),
]


@pytest.mark.parametrize(
    "fingerprint",
    [content_hash, lambda text: F.length(text) % 2],
    ids=["real", "colliding"],
)
def test_marks_only_identical_texts_as_duplicates_despite_hash_collisions(
    spark, fingerprint
):
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, ROWS), fingerprint=fingerprint
    )
    groups = [[1, 2], [3, 5, 9], [4], [6], [7, 8], [10]]
    expected = [
        (doc_id, group[0], len(group), doc_id == group[0])
        for group in groups
        for doc_id in group
    ]
    assert collect_sorted_rows(marked_df.drop("text")) == sorted(expected)


def test_deduplicates_repeated_rows_and_null_ids_preserving_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (2, "d"),
        (3, "d"),
    ]
    docs = make_documents_df(
        spark,
        [(*row, "x", None, 7) for row in rows],
        "hash string, kept int, `a.b` int",
    )
    deduplicated_df = drop_exact_duplicates(docs, keep="largest")
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, "x", None, 7) for row in [(None, "c"), (1, "a"), (1, "b"), (3, "d")]
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_skewed_key_is_distributed_across_partitions(spark, many_tasks):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")
    totals_df = joins.with_group_totals(
        skewed_df, ["key"], "id", {"n": (F.sum, F.lit(1))}
    ).filter("n = 2900")
    partition_sizes = [
        n for _, n in totals_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2900 and len(partition_sizes) > 1


@pytest.mark.parametrize("n_words", [1, joins.SIEVE_WORDS], ids=["saturated", "roomy"])
def test_prefiltered_join_matches_plain_left_join(spark, monkeypatch, n_words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", n_words)
    left_df = spark.range(500).selectExpr("nullif(id, 7) AS id")
    right_df = spark.range(0, 900, 3).selectExpr("id", "-id AS x")
    assert collect_sorted_rows(
        joins.prefiltered_left_join(left_df, right_df, ["id"])
    ) == collect_sorted_rows(left_df.join(right_df, "id", "left"))
