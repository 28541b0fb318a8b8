"""Tests for per-case aggregation on small history tables with edge-case values."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from caseloom.functions.sql import create_local_df
from caseloom.operators.aggregation import aggregate_cases
from caseloom.operators.casting import cast_and_clean_columns
from caseloom.operators.order_statistics import exact_medians
from caseloom.operators.profiles import PROFILES, Aggregate, AggregationProfile
from caseloom.operators.stacking import first_row_per_case
from caseloom.plans import aggregates
from caseloom.plans.inputs_sql import cleaned_table_sql
from tests.support import assert_same_table, physical_plan, collect_sorted_rows, run_sql

HISTORY_SCHEMA = "case_id bigint, num_group1 bigint, num_group2 bigint, x_1a double, day_2d string, kind_3m string"


def generate_history_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            0 if i % 3 == 0 else rng.randrange(n_rows // 4),
            rng.randrange(4),
            i,
            rng.choice([None, 0.0, 1e6 + rng.random(), rng.randrange(5) / 4]),
            rng.choice([None, "n/a", f"2020-01-{rng.randint(10, 28)}"]),
            rng.choice([None, "", "a", "Z"]),
        )
        for i in range(n_rows)
    ]


def test_first_and_last_follow_index_order_and_keep_nulls(spark):
    rows = [
        (1, 2, 0, None),
        (1, 1, 9, 5.0),
        (1, 1, 0, 3.0),
        (2, 0, 0, 7.0),
        (3, 0, 0, None),
    ]
    history_df = create_local_df(
        spark, rows, "case_id bigint, num_group1 bigint, num_group2 bigint, x_1a double"
    )
    assert collect_sorted_rows(
        aggregate_cases(
            history_df, AggregationProfile(numbers="first last var count sum median")
        )
    ) == [
        (1, 3.0, None, 2.0, 2, 8.0, 4.0),
        (2, 7.0, 7.0, None, 1, 7.0, 7.0),
        (3, None, None, None, 0, 0.0, None),
    ]


def test_constant_values_have_zero_variance_across_partitions(spark):
    history_df = spark.range(0, 5000, 1, 7).selectExpr(
        "id % 50 AS case_id", "(id % 50 + 1) * 1234.567D AS x_1a"
    )
    stats_df = (
        aggregate_cases(history_df, AggregationProfile(numbers="var std"))
        .drop("case_id")
        .distinct()
    )
    assert collect_sorted_rows(stats_df) == [(0.0, 0.0)]


def test_mode_ignores_nulls_and_breaks_ties_lexicographically(spark):
    rows = [
        (1, None),
        (1, None),
        (1, "b"),
        (1, "B"),
        (2, None),
        (3, "z"),
        (3, "z"),
        (3, ""),
    ]
    history_df = create_local_df(spark, rows, "case_id bigint, kind_3m string")
    assert collect_sorted_rows(
        aggregate_cases(history_df, AggregationProfile(masked="mode"))
    ) == [(1, "B"), (2, None), (3, "z")]


@pytest.mark.parametrize(
    "limits",
    [(1000, 10), (50, 10), (2, 1)],
    ids=["in memory", "heavy case ranked", "all ranked"],
)
def test_medians_are_exact_for_every_strategy(spark, many_tasks, limits):
    rows = [
        (case_id, x, float(i % 11))
        for case_id, _, i, x, _, _ in generate_history_rows(600)
    ] + [(-1, None, None)]
    values_by_case = defaultdict(list)
    for case_id, *values in rows:
        values_by_case[case_id].append(values)

    def reference_median(values):
        non_null_values = [value for value in values if value is not None]
        return statistics.median(non_null_values) if non_null_values else None

    expected = [
        (case_id, *map(reference_median, zip(*values_by_case[case_id])))
        for case_id in sorted(values_by_case)
    ]
    assert (
        collect_sorted_rows(
            exact_medians(
                create_local_df(spark, rows, "case_id bigint, a double, b double"),
                *limits,
            )
        )
        == expected
    )


def test_approximate_medians_are_within_rank_tolerance(spark, medium_store):
    actual = (
        aggregates.approx_median_payments(spark, medium_store)
        .toArrow()
        .to_pandas()
        .set_index("case_id")
    )
    payments = run_sql(
        f"FROM {cleaned_table_sql('credit_bureau_a_2')}", medium_store
    ).to_pandas()
    for name in aggregates.ARREARS:
        median = payments.case_id.map(actual[f"median_{name}"])
        case_ids = payments.case_id
        counts = payments[name].groupby(case_ids).count()
        assert counts.equals(actual[f"count_{name}"].sort_index())
        assert np.array_equal(actual[f"median_{name}"].sort_index().isna(), counts == 0)
        for mask in (payments[name] < median, payments[name] > median):
            assert (mask.groupby(case_ids).sum() <= 0.51 * counts).all()


def test_profile_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, small_store
):
    plan = physical_plan(aggregates.agg_payment_history(spark, small_store))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_max" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("profile", ["max_last_mean_var", "wide"])
def test_incremental_refresh_matches_full_aggregation(spark, tmp_path, profile):
    rows = generate_history_rows(300)
    for batch_id in (0, 1, 1, 2, 0):
        batch_df = create_local_df(
            spark, [row for row in rows if row[2] % 7 % 3 == batch_id], HISTORY_SCHEMA
        )
        refreshed_df = aggregates.refresh_aggregates(
            batch_df, str(tmp_path), f"day{batch_id}", profile
        )
    expected_df = aggregate_cases(
        cast_and_clean_columns(create_local_df(spark, rows, HISTORY_SCHEMA)),
        PROFILES[profile],
    )
    assert_same_table(
        refreshed_df.drop("merge_action").toArrow(), expected_df.toArrow()
    )


def test_first_row_per_case_is_idempotent(spark):
    first_rows_df = first_row_per_case(
        create_local_df(spark, generate_history_rows(100) * 2, HISTORY_SCHEMA)
    )
    assert collect_sorted_rows(
        first_row_per_case(first_rows_df)
    ) == collect_sorted_rows(first_rows_df)
    assert set(collect_sorted_rows(first_rows_df)) <= set(generate_history_rows(100))


def test_invalid_aggregates_raise_value_error(spark):
    with pytest.raises(ValueError, match="Unknown statistic"):
        Aggregate("skew", "x_1a")
    with pytest.raises(ValueError, match="needs index columns"):
        aggregate_cases(
            spark.range(1).selectExpr("id AS case_id", "1D AS x_1a"),
            AggregationProfile(numbers="last"),
        )
