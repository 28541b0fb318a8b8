"""Tests for the command-line interface."""

import pyarrow.parquet as pq

from caseloom import cli


def test_runs_job_and_writes_result(spark, small_store, tmp_path):
    cli.main(
        ["first_cases", small_store, "--n-cases", "3", "--result-dir", str(tmp_path)]
    )
    assert pq.read_table(tmp_path / "first_cases.parquet")["row_num"].to_pylist() == [
        0,
        1,
        2,
    ]
