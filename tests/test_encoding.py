"""Tests for ranking across partitions, dictionaries, lookup joins and imputation."""

import math
import re

import pytest

from caseloom.functions.sql import assign, create_local_df
from caseloom.operators.imputation import fill_with_mean, fill_with_zero
from caseloom.operators.lookup import lookup_join, prefilter_by_cases
from caseloom.operators.ranking import bottom_n_rows, with_positions
from caseloom.workspace import checkpoint
from tests.support import physical_plan, collect_sorted_rows


def test_positions_are_cumulative_across_partitions(spark, many_tasks):
    df = spark.range(1000).selectExpr(
        "int(id % 10 = 0) AS part", "-id AS x", "id % 3 AS weight"
    )
    expected = []
    for part in (0, 1):
        group_rows = sorted((-i, i % 3) for i in range(1000) if (i % 10 == 0) == part)
        weights = [weight for _, weight in group_rows]
        expected += [
            (part, x, weight, sum(weights[:i]), sum(weights))
            for i, (x, weight) in enumerate(group_rows)
        ]
    assert collect_sorted_rows(with_positions(df, ["part"], "x", "weight")) == expected


@pytest.mark.parametrize("n_rows", [1, 7, 5000])
def test_bottom_n_rows_is_exact_with_or_without_cutoff(spark, n_rows):
    df = spark.range(0, 3001, 1, 5).selectExpr(f"{2**60} + id * 1237 % 3001 AS case_id")
    assert collect_sorted_rows(bottom_n_rows(df, "case_id", n_rows)) == [
        (2**60 + i, i) for i in range(min(n_rows, 3001))
    ]


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["salted", "broadcast"])
def test_lookup_join_matches_left_join_and_distributes_skewed_key(
    spark, many_tasks, limit
):
    skewed_df = spark.range(3000).selectExpr(
        "id AS case_id", "nullif(if(id % 2 = 0, 0, id % 100), 7) AS key"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 10 AS code")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], max_broadcast_bytes=limit)
    assert ("Broadcast" in physical_plan(joined_df)) == bool(limit)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        len(
            {
                row[0]
                for row in joined_df.selectExpr(
                    "spark_partition_id()", "code"
                ).collect()
                if row.code == 0
            }
        )
        > 1
    )


def test_prefilter_keeps_all_matching_rows_with_or_without_broadcast(spark):
    history_df = spark.range(100).selectExpr("id % 10 AS case_id")
    cases_df = create_local_df(spark, [(3,), (5,)], "case_id bigint")
    (exact_df,), (range_filtered_df,) = (
        prefilter_by_cases([history_df], cases_df, limit) for limit in (1 << 20, 0)
    )
    assert collect_sorted_rows(exact_df.groupBy("case_id").count()) == [
        (3, 10),
        (5, 10),
    ]
    assert collect_sorted_rows(range_filtered_df.groupBy("case_id").count()) == [
        (3, 10),
        (4, 10),
        (5, 10),
    ]
    assert prefilter_by_cases([history_df], cases_df.limit(0))[0].isEmpty()


def test_imputation_treats_non_finite_values_as_missing(spark):
    rows = [
        (0, 1.0, None),
        (1, 2.0, math.nan),
        (2, math.inf, None),
        (3, None, -math.inf),
    ]
    df = create_local_df(spark, rows, "id int, some double, none double")
    zero_filled_df = fill_with_zero(df, ["some", "none"], count_as="n")
    assert collect_sorted_rows(zero_filled_df) == [
        (0, 1, 0, 1),
        (1, 2, 0, 1),
        (2, 0, 0, 2),
        (3, 0, 0, 2),
    ]
    assert collect_sorted_rows(fill_with_mean(df, ["some", "none"])) == [
        (0, 1, 0),
        (1, 2, 0),
        (2, 1.5, 0),
        (3, 1.5, 0),
    ]
