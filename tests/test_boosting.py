"""Tests for gradient boosting on synthetic cases generated from a known risk function."""

from dataclasses import replace
from itertools import product
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from caseloom.functions.sql import assign, create_local_df
from caseloom.models import rounds
from caseloom.models.boosting import FitSpec, boost, build_gbt_classifier
from caseloom.models.families import BoostSettings
from caseloom.models.mllib_trees import export_trees
from caseloom.models.scoring import FeatureBatch, feature_inputs, predict_probabilities
from caseloom.models.trees import (
    Model,
    Split,
    Tree,
    get_used_features,
    load_models,
    model_path,
    read_card,
    save_model,
)
from caseloom.models.vectors import (
    MISSING_SENTINEL,
    indicator_vector,
    materialize_vectors,
)
from caseloom.workspace import run_concurrently, materialize
from tests.support import pairwise_auc, physical_plan

FEATURES = ["main", "partner", "gappy", "kind", "flag", "noise", "empty"]
FIXED_TREES_SETTINGS = BoostSettings(
    max_trees=6, min_gain=None, learning_rate=0.3, max_depth=4
)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


@pytest.fixture(scope="module")
def cases() -> pd.DataFrame:
    """Generate cases where ``partner`` affects risk only via interaction with ``main``, and ``gappy`` only via nulls."""
    rng, n_rows = np.random.default_rng(11), 12_000
    main, interacting, nullable, noise = rng.normal(size=(4, n_rows))
    category = rng.choice(["", "a", "b", None], n_rows)
    flag = rng.random(n_rows) < 0.5
    is_missing = rng.random(n_rows) < 0.3
    log_odds = (
        -3
        + 1.5 * (main > 0)
        + np.sign(main * interacting)
        + is_missing
        + (category == "")
        + 0.7 * flag
    )
    signal_columns = {
        "main": main,
        "partner": interacting,
        "gappy": np.where(is_missing, np.nan, nullable),
        "kind": category,
        "flag": flag,
    }
    other_columns = {
        "noise": noise,
        "empty": np.nan,
        "risk": log_odds,
        "target": (rng.random(n_rows) < sigmoid(log_odds)).astype(int),
    }
    return pd.DataFrame(
        {"case_id": range(n_rows), "fold": np.arange(n_rows) % 5 + 1}
        | signal_columns
        | other_columns
    )


@pytest.fixture(scope="module")
def rows(spark, cases):
    return materialize(spark.createDataFrame(cases).repartition(3))


def fit_single_model(
    rows, settings=FIXED_TREES_SETTINGS, features=FEATURES, start=None
) -> Model:
    return boost(rows, FitSpec("m", 1, settings, features, start)).model


def predict(rows, model) -> np.ndarray:
    return (
        predict_probabilities(rows, [model], ["case_id"])
        .toArrow()
        .sort_by("case_id")
        .column(1)
        .to_numpy()
    )


@pytest.fixture(scope="module")
def fixed_model(rows) -> Model:
    return fit_single_model(rows)


def get_tree_depth(tree: Tree, node: int = 0) -> int:
    return (
        0
        if node < 0 or not tree.splits
        else 1
        + max(get_tree_depth(tree, child) for child in tree.branches[2 * node :][:2])
    )


def test_splits_are_consistent_between_training_and_scoring(spark):
    values = product(
        [None, np.nan, -np.inf, -1.0, 0.0, 0.3, np.inf], [None, "", "a", "A", "rare"]
    )
    df = create_local_df(spark, values, "x double, kind string")
    features, slots = indicator_vector(
        df.where("kind <> 'rare'"), df.columns, min_leaf=1
    )
    inputs = map(F.expr, feature_inputs(df, df.columns))
    (batch,) = (
        df.select(vector_to_array(features), *inputs)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    (numeric_values, *indicators), scoring_batch = np.array(
        batch[0].to_pylist()
    ).T, FeatureBatch(batch)
    for threshold in (MISSING_SENTINEL / 2, -1.0, 0.0, 0.3):
        np.testing.assert_array_equal(
            numeric_values > threshold, scoring_batch.holds(Split("x", threshold))
        )
    assert slots[1:] == [
        Split("kind", category=category) for category in ("", "A", "a")
    ]
    np.testing.assert_array_equal(
        indicators, [scoring_batch.holds(split) for split in slots[1:]]
    )


def test_materialize_vectors_truncates_lineage(rows, cases):
    vectors_df = rows.select(indicator_vector(rows, FEATURES, min_leaf=20)[0])
    materialized_df = materialize_vectors(vectors_df, len(cases))
    assert "FileScan" in physical_plan(vectors_df) and "FileScan" not in physical_plan(
        materialized_df
    )
    assert materialized_df.count() == len(cases)


def test_exported_trees_match_mllib_predictions(rows, tmp_path):
    non_finite_expr = (
        "array(main, double('inf'), double('-inf'), double('nan'))[int(case_id % 4)]"
    )
    non_finite_df = assign(rows, {"main": non_finite_expr})
    features, slots = indicator_vector(non_finite_df, FEATURES, min_leaf=20)
    vectors_df = non_finite_df.select(
        "case_id", features, F.col("target").alias("label"), F.lit(1.0).alias("weight")
    )
    build_gbt_classifier(FIXED_TREES_SETTINGS, min_leaf=20).fit(vectors_df).save(
        f"{tmp_path}/model"
    )
    mllib_model = GBTClassificationModel.load(f"{tmp_path}/model")
    trees = [
        tree.scaled(2 * weight)
        for tree, weight in zip(
            export_trees(mllib_model, slots), mllib_model.treeWeights
        )
    ]
    scored_df = mllib_model.transform(vectors_df).select(
        "case_id", vector_to_array("probability")[1]
    )
    expected = scored_df.toArrow().sort_by("case_id")
    assert predict(non_finite_df, Model("m", 1, trees)) == pytest.approx(
        expected.column(1).to_numpy(), abs=1e-12
    )
    assert {"main", "gappy", "kind", "flag"} <= get_used_features(
        [Model("m", 1, trees)]
    )


def test_held_out_auc_is_near_optimal_and_training_stops_early(rows, cases):
    model = fit_single_model(rows, BoostSettings())
    held_out = cases.assign(p=predict(rows, model))[cases.fold == 1]
    assert (
        pairwise_auc(held_out.p, held_out.target)
        > pairwise_auc(held_out.risk, held_out.target) - 0.01
    )
    assert held_out.p.mean() == pytest.approx(held_out.target.mean(), abs=0.02)
    assert 1 < len(model.trees) < 2000
    assert max(len(tree.leaf_values) for tree in model.trees) <= 64


def test_max_depth_above_ten_takes_effect(rows):
    small_leaf_settings = replace(
        FIXED_TREES_SETTINGS, max_trees=1, max_leaves=1000, leaf_factor=0.0
    )
    depths = [
        get_tree_depth(
            fit_single_model(rows, replace(small_leaf_settings, max_depth=limit)).trees[
                0
            ]
        )
        for limit in (10, 16)
    ]
    assert depths == [10, 16]


def test_held_out_labels_and_features_do_not_leak_into_training(rows, fixed_model):
    overrides = {
        "target": "1 - target",
        "main": "1000 * noise",
        "kind": "'only held out'",
    }
    perturbed_df = assign(
        rows,
        {name: f"if(fold = 1, {expr}, {name})" for name, expr in overrides.items()},
    )
    assert fit_single_model(perturbed_df) == fixed_model
    assert len(fixed_model.trees) == FIXED_TREES_SETTINGS.max_trees


def test_concurrent_fits_are_independent(spark, rows, fixed_model):
    specs = [
        FitSpec(
            "other", 2, replace(FIXED_TREES_SETTINGS, balanced=True), ["noise", "kind"]
        ),
        FitSpec("m", 1, FIXED_TREES_SETTINGS, FEATURES),
    ]
    balanced_result, baseline_result = run_concurrently(
        spark, lambda spec: boost(rows, spec), specs
    )
    assert baseline_result.model == fixed_model
    assert get_used_features([balanced_result.model]) == {"noise", "kind"}
    assert predict(rows, balanced_result.model).mean() == pytest.approx(0.5, abs=0.05)


def test_clearing_cache_between_rounds_does_not_change_model(spark, rows, monkeypatch):
    settings = replace(FIXED_TREES_SETTINGS, max_trees=2, drop_rate=0.5)
    newton_steps = rounds._newton_steps
    expected = fit_single_model(rows, settings)
    monkeypatch.setattr(
        rounds,
        "_newton_steps",
        lambda *args: spark.catalog.clearCache() or newton_steps(*args),
    )
    assert fit_single_model(rows, settings) == expected


def test_warm_start_preserves_initial_trees_and_reduces_log_loss(rows, cases):
    initial_model = Model("m", 1, [Tree(0, [Split("noise", 0.0)], [-3.0, 1.0])])
    model = fit_single_model(rows, start=initial_model)
    assert model.trees[0] == initial_model.trees[0]
    assert [tree.number for tree in model.trees] == list(
        range(1 + FIXED_TREES_SETTINGS.max_trees)
    )
    predictions = [predict(rows, initial_model), predict(rows, model)]
    initial_loss, final_loss = (
        -np.log(np.where(cases.target, p, 1 - p)).mean() for p in predictions
    )
    assert final_loss < 0.6 * initial_loss


def test_dropout_drops_individual_trees_per_round_and_preserves_auc(
    rows, cases, monkeypatch
):
    monkeypatch.setattr(rounds, "_newton_steps", Mock(wraps=rounds._newton_steps))
    model = fit_single_model(
        rows, replace(FIXED_TREES_SETTINGS, max_trees=12, max_depth=6, drop_rate=0.4)
    )
    weights_by_round = [call.args[1] for call in rounds._newton_steps.call_args_list]
    assert [len(weights) for weights in weights_by_round] == list(range(12))
    assert (
        len(
            {
                tuple(np.flatnonzero(np.equal(weights[:6], 0)))
                for weights in weights_by_round[6:]
            }
        )
        > 3
    )
    assert (
        min(filter(None, weights_by_round[-1]))
        < 0.5 * FIXED_TREES_SETTINGS.learning_rate
    )
    assert (
        pairwise_auc(predict(rows, model), cases.target)
        > pairwise_auc(cases.risk, cases.target) - 0.02
    )


def test_fit_handles_single_class_and_uninformative_features(rows):
    all_negative_df = rows.selectExpr("* EXCEPT (target)", "0 AS target")
    model = fit_single_model(all_negative_df, BoostSettings(), ["empty"])
    assert model.trees
    assert predict(all_negative_df, model).max() < 0.001
    assert np.ptp(predict(rows, fit_single_model(rows, features=["empty"]))) == 0
    assert len(fit_single_model(rows.where("fold <> 1"), BoostSettings()).trees) == 1


def test_model_save_and_load_round_trip(spark, fixed_model, tmp_path):
    assert read_card(spark, str(tmp_path), "m", 1) is None
    save_model(spark, str(tmp_path), fixed_model, {"run": 1})
    assert load_models(spark, model_path(str(tmp_path))) == [fixed_model]
    assert read_card(spark, str(tmp_path), "m", 1) == {
        "group": "m",
        "fold": 1,
        "run": 1,
    }
