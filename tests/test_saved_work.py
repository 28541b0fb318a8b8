"""Tests for reusing artifacts saved by earlier jobs: models, model cards and catalogs."""

import shutil

import pyarrow.parquet as pq
import pytest

from caseloom.models import replay
from caseloom.models.recipes import Recipe
from caseloom.models.trees import Model, Split, Tree, save_model
from caseloom.operators.catalog import Catalog
from caseloom.plans import features
from caseloom.sources.catalogs import save_catalog
from tests.support import physical_plan, collect_sorted_rows


def save_stump(spark, folder, group: str, split: Split, recipe: Recipe) -> None:
    """Save a decision stump that predicts a probability above 0.5 exactly when its split condition is true."""
    card = {
        "categories": [split.feature],
        "types": {split.feature: "string"},
        "recipe": recipe._asdict(),
    }
    save_model(
        spark, str(folder), Model(group, 1, [Tree(0, [split], [-1.0, 1.0])]), card
    )


def test_rounds_are_replayed_in_batches_with_one_score_shuffle(spark, monkeypatch):
    df = spark.range(200).selectExpr(
        "1 AS fold", "id % 3 DIV 2 AS target", "id % 12 AS x"
    )
    models = [
        Model(
            "m",
            1,
            [
                Tree(2 * n, [Split("x", n + 0.5)], [0.0, (-1.0) ** n / (n + 1)])
                for n in range(5)
            ],
        )
    ]
    single_batch_df = replay.staged_aucs(df, models, range(9))
    # The second exchange only aggregates the per-round totals.
    assert physical_plan(single_batch_df).count("Exchange") == 2
    monkeypatch.setattr(replay, "ROUNDS_PER_RUN", 2)
    assert collect_sorted_rows(replay.aucs_by_round(df, models)) == collect_sorted_rows(
        single_batch_df
    )


def test_unknown_catalog_or_feature_raises(spark, small_store, tmp_path):
    with pytest.raises(LookupError, match="no catalog"):
        features.select_by_catalog(spark, small_store, str(tmp_path), "stale")
    save_catalog(
        spark,
        str(tmp_path),
        "stale",
        Catalog(["gone_1a"], [], ["gone_1a"], {"gone_1a": "double"}),
        Recipe(),
    )
    with pytest.raises(KeyError, match="gone_1a"):
        features.select_by_catalog(spark, small_store, str(tmp_path), "stale")
