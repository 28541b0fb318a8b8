"""Tests for column statistics, filters, downcasting, correlation and pruning."""

import math
import statistics
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from caseloom.functions.sql import create_local_df
from caseloom.operators import column_stats as stats_module
from caseloom.operators.column_filters import HIGH_CARDINALITY_FILTER, FILTER_PRESETS
from caseloom.operators.column_stats import (
    ColumnStats,
    DistinctCountMode,
    collect_column_stats,
)
from caseloom.operators.narrowing import downcast_columns, signed_type, unsigned_type
from caseloom.plans import profiling, profiling_sql
from caseloom.plans.features import build_wide_feature_table
from caseloom.plans.features_sql import STATIC_FEATURES
from caseloom.plans.inputs import filter_and_downcast_columns, apply_column_filter
from tests.support import collect_sorted_rows, run_sql


def make_column_stats(
    data_type="string", n_null=0, n_distinct=5, lowest=None, highest=None, name="x"
):
    return ColumnStats(name, data_type, 1000, n_null, n_distinct, lowest, highest)


@pytest.mark.parametrize(
    ("preset", "column", "verdict"),
    [
        ("export", make_column_stats(n_null=700), "keep"),
        ("export", make_column_stats(n_null=701), "sparse"),
        ("export", make_column_stats(n_distinct=1), "keep"),
        ("strict", make_column_stats(n_distinct=1), "constant"),
        ("strict", make_column_stats(n_distinct=1, n_null=1), "keep"),
        ("strict", make_column_stats("boolean", n_distinct=1), "keep"),
        ("scoring", make_column_stats(n_null=950), "keep"),
        ("scoring", make_column_stats(n_null=1000, name="year"), "keep"),
        ("training", make_column_stats(n_null=999), "keep"),
        ("training", make_column_stats(n_null=1000, n_distinct=0), "sparse"),
        ("training", make_column_stats(n_distinct=200), "keep"),
        ("training", make_column_stats(n_distinct=200, n_null=1), "too_many"),
    ],
)
def test_filter_preset_thresholds(preset, column, verdict):
    assert FILTER_PRESETS[preset].verdict(column) == verdict


@pytest.mark.parametrize(
    ("data_type", "lowest", "highest", "signed", "unsigned"),
    [
        ("int", 0, 126, "int8", "uint8"),
        ("int", -128, 127, "int16", "int8"),
        ("int", 0, 255, "int16", "uint8"),
        ("int", 0, 256, "int16", "uint16"),
        ("bigint", 0, 65536, "int32", "uint32"),
        ("bigint", -1, 2**31, "int64", "int64"),
        ("bigint", None, None, "int64", "unchanged"),
        ("double", -1.0, 65503.0, "float16", "float32"),
        ("double", -65504.0, 0.0, "float32", "float32"),
        ("double", 0.0, 1e39, "float64", "float64"),
        ("double", -math.inf, 0.0, "float64", "float64"),
    ],
)
def test_downcast_type_boundaries(data_type, lowest, highest, signed, unsigned):
    stats = make_column_stats(data_type, lowest=lowest, highest=highest)
    assert (signed_type(stats), unsigned_type(stats)) == (signed, unsigned)


@pytest.mark.parametrize("rule", [signed_type, unsigned_type])
def test_downcasting_preserves_integer_values(spark, rule):
    boundaries = [
        127,
        128,
        -128,
        -129,
        255,
        256,
        65535,
        65536,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
    ]
    df = create_local_df(
        spark,
        [boundaries, [0] * len(boundaries)],
        ", ".join(f"c{i} bigint" for i in range(len(boundaries))),
    )
    downcast_df = downcast_columns(df, collect_column_stats(df), rule)
    assert collect_sorted_rows(downcast_df) == collect_sorted_rows(df)
    assert downcast_df.dtypes[0] == ("c0", "smallint")


def test_empty_table_has_zero_counts(spark):
    empty_df = create_local_df(spark, [], "n int, text string")
    assert [
        (x.n_rows, x.n_values, x.lowest)
        for x in collect_column_stats(empty_df, DistinctCountMode.ALL)
    ] == [(0, 0, None)] * 2


def test_approx_distinct_counts_are_within_tolerance(spark, medium_store):
    estimates = (
        profiling.approx_distinct_counts(spark, medium_store).toArrow().to_pandas()
    )
    exact = run_sql(profiling_sql.SOURCE_DISTINCT_COUNTS, medium_store).to_pandas()
    merged = exact.merge(estimates, on=["table_name", "column_name", "n_filled"])
    assert len(merged) == len(exact) == len(estimates)
    assert (
        (merged.approx_distinct - merged.n_distinct).abs()
        <= np.maximum(0.05 * merged.n_distinct, 2)
    ).all()
    assert (merged.approx_distinct == 0).equals(merged.n_filled == 0)


def group_columns_with_pandas(pdf: pd.DataFrame) -> pd.DataFrame:
    """Return each column's correlation group leader and whether the column is kept."""
    null_counts = pdf.isna().sum()
    leaders = pd.Series(None, index=pdf.columns, dtype=object)
    correlated = pdf.corr() >= 0.8
    for name in pdf:
        if pd.isna(leaders[name]):
            leaders[
                leaders.isna()
                & (null_counts == null_counts[name])
                & (correlated[name] | (leaders.index == name))
            ] = name
    selected_columns = pdf.nunique().groupby(leaders).idxmax()
    return pd.DataFrame(
        {"leader": leaders, "kept": leaders.index.isin(selected_columns)}
    )


def test_wide_table_is_filtered_in_column_batches_with_identical_stats(
    spark, monkeypatch
):
    numeric_exprs = (
        f"if(id < {i % 7}, NULL, id * {i - 9}D) AS x{i}" for i in range(40)
    )
    df = spark.range(20).selectExpr(
        "string(id % 3) AS kind", *numeric_exprs, "id > 4 AS flag"
    )
    expected = collect_column_stats(df)
    monkeypatch.setattr(
        stats_module, "_plain_statistics", Mock(wraps=stats_module._plain_statistics)
    )
    assert (
        filter_and_downcast_columns(df, FILTER_PRESETS["scoring"], signed_type)[1]
        == expected
    )
    assert [
        len(call.args[1]) for call in stats_module._plain_statistics.call_args_list
    ] == [24, 16]


@pytest.mark.parametrize("values_per_shard", [2, 100])
def test_numeric_distinct_counts_are_exact_across_partitions_and_shards(
    spark, monkeypatch, values_per_shard
):
    monkeypatch.setattr(stats_module, "VALUES_PER_SHARD", values_per_shard)
    edge_values = [
        0.0,
        -0.0,
        1.5,
        1.5 + 1e-12,
        -1.5,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    rows = [
        (x, x, 2**62 + i % 4, i % 3 - 1, None, "a")
        for i, x in enumerate(edge_values * 2)
    ]
    df = create_local_df(
        spark, rows, "x double, y float, big long, tiny byte, empty double, text string"
    ).repartition(3)
    assert stats_module.count_distinct_numbers(df) == {
        "x": 4,
        "y": 3,
        "big": 4,
        "tiny": 3,
        "empty": 0,
    }
    assert set(stats_module.count_distinct_numbers(df.where("false")).values()) == {0}


def test_filter_computes_only_required_stats(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "id AS x", "double(NULL) AS empty", "string(id) AS many", "'a' AS constant"
    )
    monkeypatch.setattr(
        stats_module, "_plain_statistics", Mock(wraps=stats_module._plain_statistics)
    )
    assert apply_column_filter(df, HIGH_CARDINALITY_FILTER).columns == [
        "x",
        "empty",
        "constant",
    ]
    assert apply_column_filter(df.select("x"), HIGH_CARDINALITY_FILTER).columns == ["x"]
    assert not stats_module._plain_statistics.called
    assert apply_column_filter(df, FILTER_PRESETS["training"]).columns == ["x"]
