"""Tests for the feature table's column names, date handling and physical plan."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from caseloom.functions.sql import create_local_df
from caseloom.operators.assembly import assemble_features, resolve_name_collisions
from caseloom.operators.profiles import AggregationProfile
from caseloom.plans import features
from caseloom.plans.ensembles import required_features, include_risk_band
from caseloom.plans.inputs import feature_table, with_risk_band
from caseloom.sources.store import CaseStore
from tests.support import physical_plan


def test_suffixed_date_columns_are_still_converted_to_day_offsets(spark):
    base_df = create_local_df(
        spark, [(1, date(2020, 1, 10))], "case_id bigint, date_decision date"
    )
    schema = "case_id bigint, num_group1 bigint, seen_1d date"
    before_df = create_local_df(
        spark, [(1, 0, date(2020, 1, 8)), (1, 1, date(2020, 1, 9))], schema
    )
    after_df = create_local_df(
        spark,
        [(1, 0, date(2020, 1, 11)), (1, 1, date(2020, 1, 12)), (2, 0, None)],
        schema,
    )
    (row,) = assemble_features(
        base_df, [before_df, after_df], AggregationProfile(dates="max mean var")
    ).collect()
    assert (row.max_seen_1d, row.mean_seen_1d, row.var_seen_1d) == (-1, -1, 0.5)
    assert (row.max_seen_1d_1, row.mean_seen_1d_1, row.var_seen_1d_1) == (2, 1, 0.5)


def test_name_collision_after_suffixing_raises_value_error():
    with pytest.raises(ValueError, match="clash"):
        resolve_name_collisions(["x"], {"x", "x_3"}, 3)


def test_risk_band_column_lookup_is_case_insensitive(spark):
    df = create_local_df(spark, [("5% - 8%",)], "riskassesment_302T string")
    assert with_risk_band(df).first().riskassesment_302T_mean == 6.5
    assert include_risk_band(required_features([]))("riskassesment_302T")


def test_each_source_is_shuffled_once_and_none_is_broadcast(spark, small_store):
    plan = physical_plan(feature_table(CaseStore(spark, small_store)))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning"),
        plan.count("SortMergeJoin"),
    ) == (11, 10, 9)
    assert "Broadcast" not in plan


def test_catalog_selection_prunes_unused_tables_and_columns(spark, small_store):
    plan = physical_plan(
        features.select_catalog_features(spark, small_store, ["mean_pmts_dpd_303p"])
    )
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<case_id:bigint,pmts_dpd_303p:double>" in plan


def test_unknown_catalog_feature_raises_key_error(spark, small_store):
    with pytest.raises(KeyError, match="max_num_group1_2"):
        features.select_catalog_features(
            spark, small_store, ["eir_270l", "max_num_group1_2"]
        )


def test_wide_columns_are_ordered_by_table_kind_statistic_and_position(
    spark, small_store
):
    columns = features.build_wide_feature_table(CaseStore(spark, small_store)).columns
    assert columns[:6] == [
        "case_id",
        "week_num",
        "target",
        "month_decision",
        "weekday_decision",
        "assignmentdate_238d",
    ]
    common_stats = ["max", "min", "last", "first"]
    deposit_columns = [
        f"{statistic}_amount_416a" for statistic in [*common_stats, "mean"]
    ]
    deposit_columns += [
        f"{statistic}_{name}"
        for statistic in [*common_stats, "mean"]
        for name in ("contractenddate_991d", "openingdate_313d")
    ]
    deposit_columns += [f"{statistic}_num_group1_6" for statistic in common_stats]
    assert columns[columns.index(deposit_columns[0]) :][: len(deposit_columns) + 1] == [
        *deposit_columns,
        "max_pmts_dpd_1073p",
    ]


def test_saved_feature_table_has_one_row_per_case(spark, small_store, tmp_path):
    features.assemble_features(spark, small_store, str(tmp_path), profile="max_only")
    saved_features = pq.read_table(tmp_path / "features.parquet")
    cases = pq.read_table(f"{small_store}/case_base.parquet")
    assert sorted(saved_features["case_id"].to_pylist()) == sorted(
        cases["case_id"].to_pylist()
    )
    assert "max_num_group2_8" in saved_features.column_names
