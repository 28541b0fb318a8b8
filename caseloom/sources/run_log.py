"""The run log: an append-only table of model scores from every run, stored in the output folder."""

import logging
import statistics
import threading
import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from caseloom.functions.sql import literal, create_local_df
from caseloom.sources import files

log = logging.getLogger(__name__)

RUN_LOG = "run_log.parquet"
SCORE_SCHEMA = "model string, metric string, value double, fold int, epoch int"

# Concurrent Spark appends to the same path share a staging directory, which the first job to finish deletes.
_append_lock = threading.Lock()


class Score(NamedTuple):
    """A run log entry. ``fold`` is ``None`` for scores that cover all folds."""

    model: str
    metric: str
    value: float | None
    fold: int | None = None
    epoch: int | None = None


def mean_ignoring_nulls(values: Iterable[float | None]) -> float | None:
    """Return the mean of the non-null values, or ``None`` if there are none."""
    non_null_values = [value for value in values if value is not None]
    return statistics.fmean(non_null_values) if non_null_values else None


def build_fold_scores(
    model: str, auc_by_fold: Mapping[int, float | None]
) -> list[Score]:
    """Build log entries for a model's per-fold AUCs and their mean."""
    fold_scores = [
        Score(model, "auc", auc, fold) for fold, auc in sorted(auc_by_fold.items())
    ]
    return [
        *fold_scores,
        Score(model, "mean_auc", mean_ignoring_nulls(auc_by_fold.values())),
    ]


def append_scores(
    spark: SparkSession, output_dir: str, scores: Iterable[Score]
) -> None:
    """Log the scores and append them to the run log under a new run ID, preserving existing entries."""
    scores = list(scores)
    for score in scores:
        log.info("%s", score)
    scores_df = create_local_df(spark, scores, SCORE_SCHEMA)
    entries_df = scores_df.selectExpr(
        f"{literal(uuid.uuid4().hex)} AS run_id",
        "current_timestamp() AS logged_at",
        "*",
    )
    with _append_lock:
        entries_df.coalesce(1).write.mode("append").parquet(f"{output_dir}/{RUN_LOG}")


def read_logged_scores(spark: SparkSession, output_dir: str, model: str) -> list[Score]:
    """Collect a model's scores from the run log in ``output_dir``. The log has only a few rows per run."""
    path = f"{output_dir}/{RUN_LOG}"
    if not files.exists(spark, path):
        return []
    scores_df = (
        spark.read.schema(SCORE_SCHEMA)
        .parquet(path)
        .filter(f"model = {literal(model)}")
    )
    return [Score(*row) for row in scores_df.collect()]
