"""Test that streaming jobs match their batch results regardless of arrival order or interruptions."""

import shutil
from pathlib import Path

import pytest

from caseloom.sources.store import CaseStore
from caseloom.streaming import jobs, jobs_sql
from caseloom.streaming.runner import (
    STATE_STORE_SETTING,
    append_rows,
    read_table_stream,
)
from tests.support import assert_matches_sql, assert_same_table

STREAMS = {
    jobs.stream_payment_aggregates: (
        "credit_bureau_a_2",
        jobs_sql.CURRENT_PAYMENT_HISTORY,
    ),
    jobs.stream_typed_ingest: ("applprev_1", jobs_sql.UNIQUE_TYPED_APPLICATIONS),
    jobs.stream_score_cases: ("case_base", jobs_sql.CASE_SCORES),
    jobs.stream_weekly_null_rates: ("static_cb_0", jobs_sql.WEEKLY_NULL_RATES),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, awkward_store, tmp_path, job
):
    table, sql = STREAMS[job]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    shutil.copytree(
        awkward_store, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    first_file, *remaining_files = sorted(
        Path(awkward_store, f"{table}.parquet").iterdir()
    )

    shutil.copy(first_file, input_dir / f"{table}_0.parquet")
    assert job(spark, str(input_dir), str(output_dir)).count() > 0

    # Simulate a crash between writing the micro-batch and recording it in the checkpoint commit log.
    (commits_dir,) = output_dir.glob("*.progress/commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()
    for index, file in enumerate(remaining_files, 1):
        shutil.copy(file, input_dir / f"{table}_{index}.parquet")

    assert_matches_sql(job(spark, str(input_dir), str(output_dir)), sql, awkward_store)
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_stream_widens_mismatched_column_types_across_files(
    spark, small_store, tmp_path
):
    store = CaseStore(spark, small_store)
    streamed_df = append_rows(read_table_stream(store, "static_0"), f"{tmp_path}/rows")
    assert_same_table(streamed_df.toArrow(), store.stored("static_0").toArrow())
    assert (
        jobs.stream_weekly_null_rates(
            spark, small_store, str(tmp_path), table="static_0"
        ).count()
        > 0
    )
