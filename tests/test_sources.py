"""Tests for store reads, CSV handling, upserts, the run log and the shared workspace."""

import csv
import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseloom import workspace
from caseloom.functions.sql import create_local_df
from caseloom.operators.stacking import find_common_type
from caseloom.plans import ingest
from caseloom.plans.inputs import assemble_feature_table
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.parquet import write_table
from caseloom.sources.run_log import (
    Score,
    append_scores,
    build_fold_scores,
    read_logged_scores,
)
from caseloom.sources.store import CaseStore
from tests.support import assert_same_table, collect_sorted_rows


def write_parquet(folder: Path, name: str, **columns: list) -> None:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


@pytest.mark.parametrize(
    ("types", "common"),
    [
        ({"int", "bigint"}, "bigint"),
        ({"bigint", "float"}, "double"),
        ({"void", "date"}, "date"),
        ({"boolean", "int"}, "int"),
        ({"double", "string"}, "string"),
    ],
)
def test_find_common_type(types, common):
    assert find_common_type(types) == common


def test_layout_file_supports_custom_tables_with_mixed_case_columns(spark, tmp_path):
    (tmp_path / "layout.json").write_text(
        json.dumps({"base": "cases", "sides": ["form_0", "old_loans_1"]})
    )
    write_parquet(
        tmp_path,
        "cases",
        case_id=[1, 2],
        date_decision=["2020-01-10"] * 2,
        WEEK_NUM=[0, 1],
    )
    write_parquet(tmp_path, "form_0_9", case_id=[1, 2], income_1A=[10, 20])
    write_parquet(tmp_path, "form_0_10", case_id=[2], income_1A=[20.5], extra_2L=[True])
    write_parquet(
        tmp_path, "old_loans_1_0", case_id=[1], num_group1=[1], start_3D=["2020-01-01"]
    )
    write_parquet(
        tmp_path, "old_loans_1_1", case_id=[1], num_group1=[0], start_3D=["2020-01-04"]
    )
    selected_columns = {
        "week_num",
        "income_1A",
        "extra_2L",
        "last_start_3D",
        "mean_start_3D",
    }
    store = CaseStore(spark, str(tmp_path))
    features_df = assemble_feature_table(store, selected_columns.__contains__)
    assert collect_sorted_rows(features_df) == [
        (1, 0, 10.0, None, -9, -7),
        (2, 1, 20.5, True, None, None),
    ]
    assert (
        "last_start_3D"
        not in assemble_feature_table(store, without=["loans_1"]).columns
    )


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="case_base"):
        CaseStore(spark, str(tmp_path)).base()


def test_keyed_table_upserts_widens_types_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), max_parts=2)
    table.upsert(
        create_local_df(spark, [(1, 10), (2, 20)], "case_id bigint, x int"), "first"
    )
    table.upsert(
        create_local_df(spark, [(2, None), (3, 0.5)], "case_id bigint, x double"),
        "second",
    )
    table.upsert(create_local_df(spark, [(2, 99)], "case_id bigint, x int"), "first")
    assert collect_sorted_rows(table.read()) == [(1, 10.0), (2, None), (3, 0.5)]

    table.upsert(create_local_df(spark, [(1, 11)], "case_id bigint, x int"), "third")
    assert collect_sorted_rows(table.read()) == [(1, 11.0), (2, None), (3, 0.5)]
    assert all("snapshot" in file for file in table.read().inputFiles())


def test_keyed_table_ignores_interrupted_upsert_and_allows_retry(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    table.upsert(spark.range(1).selectExpr("id AS case_id", "1 AS x"), "first")
    with pytest.raises(Exception, match="interrupted"):
        table.upsert(
            spark.range(1).selectExpr(
                "id AS case_id", "int(raise_error('interrupted')) AS x"
            ),
            "second",
        )
    assert collect_sorted_rows(table.read()) == [(0, 1)]
    table.upsert(spark.range(1).selectExpr("id AS case_id", "2 AS x"), "second")
    assert collect_sorted_rows(table.read()) == [(0, 2)]


def test_upsert_static_files_is_idempotent(spark, small_store, tmp_path):
    expected = ingest.upsert_static_files(spark, small_store, str(tmp_path)).toArrow()
    assert_same_table(
        ingest.upsert_static_files(spark, small_store, str(tmp_path)).toArrow(),
        expected,
    )


def test_upsert_static_files_raises_when_ingested_file_changes(spark, tmp_path):
    pq.write_table(
        pa.table({"case_id": [1], "amount_a": [1.0]}), tmp_path / "static_0_0.parquet"
    )
    ingest.upsert_static_files(spark, str(tmp_path), f"{tmp_path}/out")
    pq.write_table(
        pa.table({"case_id": [1, 2], "amount_a": [5.0, 6.0]}),
        tmp_path / "static_0_0.parquet",
    )
    with pytest.raises(ValueError, match="has changed"):
        ingest.upsert_static_files(spark, str(tmp_path), f"{tmp_path}/out")


def test_passed_and_quarantined_row_counts_sum_to_source_count(
    spark, awkward_store, tmp_path
):
    ingest.quarantine_invalid_dates(spark, awkward_store, str(tmp_path))
    quarantine_paths = list((tmp_path / "quarantine").iterdir())
    assert len(quarantine_paths) == 9
    for path in quarantine_paths:
        source = pq.read_table(f"{awkward_store}/{path.name}")
        quarantined = pq.read_table(path)
        passed = pq.read_table(tmp_path / "passed" / path.name)
        assert quarantined.num_rows + passed.num_rows == source.num_rows
        assert quarantined.schema.types == source.schema.types
        assert pa.date32() in passed.schema.types


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(ValueError, match="plain table name"):
        write_table(spark.range(1), str(tmp_path), "../numbers")


def test_run_log_keeps_earlier_entries(spark, tmp_path):
    append_scores(
        spark, str(tmp_path), build_fold_scores("m", {1: 0.5, 2: None, 3: 1.0})
    )
    append_scores(spark, str(tmp_path), build_fold_scores("m", {}))
    logged_scores = read_logged_scores(spark, str(tmp_path), "m")
    assert len(logged_scores) == 5
    assert {Score("m", "mean_auc", 0.75), Score("m", "mean_auc", None)} <= set(
        logged_scores
    )


def make_mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        workspace.get_shared_folder(
            make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_cluster_session({}))
