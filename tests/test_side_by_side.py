"""Tests for concurrent jobs that share an output directory."""

import pytest
from caseloom.sources.run_log import Score, append_scores, read_logged_scores
from caseloom.workspace import run_concurrently


def test_concurrent_appends_log_all_scores(spark, tmp_path):
    scores = [Score("m", "auc", fold / 10, fold) for fold in range(8)]
    run_concurrently(
        spark, lambda score: append_scores(spark, str(tmp_path), [score]), scores
    )
    assert sorted(read_logged_scores(spark, str(tmp_path), "m")) == scores
