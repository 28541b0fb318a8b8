"""Tests comparing shared-scan joint boosting with separate MLlib fits, using synthetic data."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from caseloom.functions.sql import assign
from caseloom.models import bins, boosting, histograms, joint
from caseloom.models.boosting import FitSpec, boost, boost_all
from caseloom.models.cross_validation import (
    fit_and_save,
    fit_with_validated_rounds,
    make_fold_specs,
)
from caseloom.models.families import MAX_BINS, BoostSettings
from caseloom.models.scoring import predict_probabilities
from caseloom.models.trees import (
    Model,
    Split,
    Tree,
    get_used_features,
    load_models,
    model_path,
    read_card,
)
from caseloom.sources import files
from caseloom.workspace import run_concurrently, materialize, get_shared_folder

FEATURES = ["main", "partner", "gappy", "kind", "flag", "empty"]
FIXED_TREES_SETTINGS = BoostSettings(
    max_trees=3, min_gain=None, learning_rate=0.3, max_depth=3, feature_share=1.0
)
WARM_START_MODEL = Model("warm", 4, [Tree(0, [Split("smooth", 0.0)], [-2.0, -1.0])])
FITS = [
    FitSpec("plain", 1, FIXED_TREES_SETTINGS, FEATURES),
    FitSpec(
        "stopping",
        2,
        replace(FIXED_TREES_SETTINGS, max_trees=20, min_gain=0.03),
        FEATURES,
    ),
    FitSpec(
        "weighted",
        3,
        replace(FIXED_TREES_SETTINGS, balanced=True, max_trees=20, min_gain=0.1),
        FEATURES,
    ),
    FitSpec("warm", 4, FIXED_TREES_SETTINGS, FEATURES, WARM_START_MODEL),
    FitSpec(
        "dropout",
        5,
        replace(FIXED_TREES_SETTINGS, max_trees=4, drop_rate=0.5),
        FEATURES,
    ),
    FitSpec(
        "narrow",
        1,
        replace(FIXED_TREES_SETTINGS, learning_rate=0.1, max_depth=2),
        ["main", "kind"],
    ),
    FitSpec("full", 6, FIXED_TREES_SETTINGS, FEATURES),
]


@pytest.fixture(scope="module", autouse=True)
def large_table_rules():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "MAX_ROWS_FITTED_APART", 0)
        patch.setattr(joint, "MIN_ROWS_PER_TASK", 3000)
        patch.setattr(joint, "MAX_PENDING_TREES", 2)
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Build training data. Numeric features except ``smooth`` have fewer distinct values than bins, so all binning methods agree."""
    rng, n = np.random.default_rng(5), 6000
    (main, interacting, with_missing), continuous = rng.integers(
        -10, 10, (3, n)
    ), rng.normal(size=n)
    kind = rng.choice(["", "a", "b", None], n)
    flag = rng.random(n) < 0.5
    missing = rng.random(n) < 0.3
    logits = (
        -2
        + 1.5 * (main > 0)
        + np.sign(main * interacting)
        + missing
        + 1.5 * (kind == "")
        + 0.7 * flag
        + continuous
    )
    with_missing = np.where(
        missing,
        rng.choice([np.nan, -np.inf], n),
        np.where(with_missing == 9, np.inf, with_missing),
    )
    columns = {
        "main": main,
        "partner": interacting,
        "gappy": with_missing,
        "kind": kind,
        "flag": flag,
        "empty": np.nan,
    }
    extra_columns = {
        "smooth": continuous,
        "target": (rng.logistic(size=n) < logits).astype(int),
    }
    pdf = pd.DataFrame(
        {"case_id": range(n), "fold": np.arange(n) % 5 + 1} | columns | extra_columns
    )
    return materialize(spark.createDataFrame(pdf).repartition(3))


@pytest.fixture(scope="module")
def models(spark, rows) -> dict[str, tuple[Model, Model]]:
    joint_results = boost_all(rows, FITS)
    separate_results = run_concurrently(spark, lambda spec: boost(rows, spec), FITS)
    return {
        x.fit.group: (x.model, y.model._replace(group="apart"))
        for x, y in zip(joint_results, separate_results, strict=True)
    }


@pytest.mark.parametrize("group", [spec.group for spec in FITS])
def test_joint_fit_matches_separate_fit(rows, models, group):
    joint_model, separate_model = models[group]
    assert [(x.number, len(x.splits)) for x in joint_model.trees] == [
        (x.number, len(x.splits)) for x in separate_model.trees
    ]
    assert 1 < len(joint_model.trees) < 20
    _, actual, expected = (
        predict_probabilities(rows, [joint_model, separate_model], ["case_id"])
        .toArrow()
        .columns
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-6)


def test_fold_models_share_one_scan_per_level_and_are_all_saved(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(joint, "node_histograms", Mock(wraps=joint.node_histograms))
    results = fit_and_save(
        rows,
        make_fold_specs("m", replace(FIXED_TREES_SETTINGS, max_trees=1), FEATURES),
        str(tmp_path),
    )
    nodes_per_scan = [
        [len(x.nodes) for x in call.args[1].values()]
        for call in joint.node_histograms.call_args_list
    ]
    assert nodes_per_scan == [[1] * 5, [1] * 5, [2] * 5]
    assert load_models(spark, model_path(str(tmp_path))) == [
        result.model for result in results
    ]


def test_model_is_independent_of_held_out_rows_other_fits_and_partitioning(
    rows, monkeypatch
):
    specs = make_fold_specs(
        "m",
        replace(FIXED_TREES_SETTINGS, max_trees=2, feature_share=0.8),
        [*FEATURES, "smooth"],
    )
    joint_model = boost_all(rows, specs)[0].model
    overrides = {
        "target": "1 - target",
        "smooth": "1000 * smooth",
        "kind": "'only held out'",
    }
    modified_df = assign(
        rows,
        {name: f"if(fold = 1, {expr}, {name})" for name, expr in overrides.items()},
    )
    monkeypatch.setattr(joint, "MIN_ROWS_PER_TASK", 6000)
    assert boost_all(modified_df, specs[:1])[0].model == joint_model
    assert "smooth" in get_used_features([joint_model])


def test_sketched_bin_edges_match_training_quantiles(spark, monkeypatch):
    monkeypatch.setattr(bins, "SKETCH_SIZE", 10_000)
    df = spark.range(0, 100_000, 1, 3).selectExpr(
        "id AS x", "int(id div 20000 + 1) AS fold"
    )
    (feature,) = bins.find_bins(df, ["x"], [1, 5], 100_000, min_leaf=1)
    quantiles = np.arange(1, MAX_BINS) * 80_000 / MAX_BINS
    np.testing.assert_allclose(
        [feature.cuts[1], feature.cuts[5]], [quantiles + 20_000, quantiles], atol=30
    )


def test_single_class_or_uninformative_features_give_constant_models(rows):
    settings = replace(FIXED_TREES_SETTINGS, max_trees=1)
    specs = [
        FitSpec("one", 1, settings, FEATURES),
        FitSpec("flat", 2, settings, ["empty"]),
        FitSpec("none", 2, settings, []),
    ]
    results = boost_all(assign(rows, {"target": "if(fold = 1, target, 0)"}), specs)
    assert [
        [len(tree.leaf_values) for tree in result.model.trees] for result in results
    ] == [[1]] * 3


def test_features_with_few_bins_are_packed_into_one_column():
    features = [
        bins.Feature(f"f{i}", list("abcdefg"[:n]))
        for i, n in enumerate([1, 3, 7, 3, 1])
    ]
    layout = bins.Layout.of(features)
    assert layout.sizes == [256, 2]
    combinations = zip(
        *(layout.bins(i, np.arange(256, dtype=np.uint8)).tolist() for i in range(4))
    )
    assert sorted(combinations) == list(np.ndindex(2, 4, 8, 4))


def test_splits_below_min_leaf_size_are_skipped_at_deeper_levels(rows, monkeypatch):
    monkeypatch.setattr(joint, "node_histograms", Mock(wraps=joint.node_histograms))
    boost_all(
        rows, [FitSpec("m", 1, replace(FIXED_TREES_SETTINGS, max_trees=1), ["smooth"])]
    )
    candidate_counts = [
        max(map(len, call.args[1][0].wanted_tests()))
        for call in joint.node_histograms.call_args_list
    ]
    assert (
        MAX_BINS - 1 == candidate_counts[0] > candidate_counts[1] > candidate_counts[2]
    )


def test_categorical_feature_keeps_all_categories_beyond_uint8_range(spark):
    columns = (
        "int(id div 600 % 5 + 1) AS fold",
        "string(100 + id % 600) AS kind",
        "int(id % 600 IN (0, 255, 599)) AS y",
    )
    settings = replace(
        FIXED_TREES_SETTINGS, max_trees=1, max_leaves=6000, leaf_factor=0.0
    )
    (result,) = boost_all(
        spark.range(6000).selectExpr(*columns),
        [FitSpec("m", 1, settings, ["kind"])],
        "y",
    )
    assert [split.category for split in result.model.trees[0].splits] == [
        "100",
        "355",
        "699",
    ]


def test_histogram_sums_are_exact_regardless_of_partitioning_and_merging(
    rows, monkeypatch
):
    specs = [
        FitSpec(
            "m",
            1,
            replace(FIXED_TREES_SETTINGS, max_trees=2, balanced=x),
            [*FEATURES, "smooth"],
        )
        for x in (False, True)
    ]
    expected = boost_all(rows, specs)
    monkeypatch.setattr(joint, "MIN_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(joint, "MAX_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(bins, "BYTES_PER_PIECE", 3000)
    monkeypatch.setattr(bins, "PIECES_PER_BLOCK", 2)
    monkeypatch.setattr(histograms, "EXACT_BELOW", 2.0**34)
    monkeypatch.setattr(histograms, "MAX_MERGED_BYTES", 0)
    assert boost_all(rows, specs) == expected


def test_columns_are_memory_mapped_on_mounted_storage_and_cached_otherwise(
    spark, rows, monkeypatch
):
    specs = [FitSpec("m", 1, replace(FIXED_TREES_SETTINGS, max_depth=2), FEATURES)]
    folder = get_shared_folder(spark)
    mmap_paths = []
    expected = boost_all(
        rows,
        specs,
        on_fitted=lambda _: mmap_paths.extend(
            files.glob_paths(spark, f"{folder}/*/*.npy")
        ),
    )
    assert mmap_paths and not files.glob_paths(spark, f"{folder}/*/*.npy")
    monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    assert boost_all(rows, specs) == expected


def test_chained_and_rebuilt_caches_give_same_model_and_are_unpersisted(
    rows, monkeypatch
):
    specs = [
        FitSpec(
            "m",
            1,
            replace(FIXED_TREES_SETTINGS, max_trees=8, max_depth=1, drop_rate=0.5),
            FEATURES,
        )
    ]
    caches = []

    def spy_with_pending_trees(*args):
        caches.append(histograms.with_pending_trees(*args))
        return caches[-1]

    monkeypatch.setattr(joint, "with_pending_trees", spy_with_pending_trees)
    monkeypatch.setattr(joint, "MAX_CHAINED_CACHES", 3)
    chained_results = boost_all(rows, specs)
    monkeypatch.setattr(joint, "MAX_CHAINED_CACHES", 1)
    assert boost_all(rows, specs) == chained_results
    assert len(caches) > 6 and not any(cache.is_cached for cache in caches)


def test_full_model_shares_scans_with_round_count_cross_validation(
    spark, rows, tmp_path, monkeypatch
):
    settings = replace(FIXED_TREES_SETTINGS, max_trees=20, max_depth=2, min_gain=0.03)
    features = [*FEATURES, "smooth"]
    tree_counts = [
        len(result.model.trees)
        for result in boost_all(rows, make_fold_specs("trial", settings, features))
    ]
    tuned_settings = replace(
        settings, max_trees=round(np.mean(tree_counts)), min_gain=None
    )
    (expected,) = boost_all(rows, [FitSpec("full", 6, tuned_settings, features)])
    monkeypatch.setattr(joint, "node_histograms", Mock(wraps=joint.node_histograms))
    assert (
        fit_with_validated_rounds(
            rows, FitSpec("full", 6, settings, features), str(tmp_path)
        )
        == expected
    )
    assert joint.node_histograms.call_count == settings.max_depth * (
        max(tree_counts) + 1
    )
    assert load_models(spark, model_path(str(tmp_path))) == [expected.model]
    assert (
        read_card(spark, str(tmp_path), "full", 6)["settings"]["max_trees"]
        == tuned_settings.max_trees
        > 1
    )


def test_divide_work_splits_fits_over_spare_cores_and_large_tables_by_rows_only(
    monkeypatch,
):
    monkeypatch.setattr(joint, "MIN_ROWS_PER_TASK", 50_000)
    assert joint.divide_work(200_000, 15, 12) == (
        4,
        [range(start, 15, 3) for start in range(3)],
    )
    assert joint.divide_work(200_000, 1, 12) == (4, [range(1)])
    assert joint.divide_work(12_000_000, 15, 12) == (36, [range(15)])


def test_models_are_independent_of_fit_grouping(rows, monkeypatch):
    specs = [
        replace(spec, settings=replace(spec.settings, max_trees=3)) for spec in FITS
    ]
    monkeypatch.setattr(joint, "divide_work", lambda *_: (3, [range(7)]))
    expected = boost_all(rows, specs)
    monkeypatch.setattr(
        joint, "divide_work", lambda *_: (2, [range(start, 7, 3) for start in range(3)])
    )
    assert boost_all(rows, specs) == expected


def test_model_families_are_prepared_together_and_evicted_from_cache_when_finished(
    rows, monkeypatch
):
    cached_fits = []

    def spy_node_histograms(blocks, *args):
        cached_fits.append(set(blocks.flatMap(lambda block: list(block[-1])).collect()))
        return histograms.node_histograms(blocks, *args)

    monkeypatch.setattr(joint, "node_histograms", spy_node_histograms)
    monkeypatch.setattr(boosting, "_prepared", Mock(wraps=boosting._prepared))
    specs = [
        FitSpec(
            f"m{n}",
            n,
            replace(FIXED_TREES_SETTINGS, max_trees=n, max_depth=1),
            FEATURES,
        )
        for n in (1, 3)
    ]
    assert [result.n_cases for result in boost_all(rows, specs)] == [4800, 4800]
    assert boosting._prepared.call_count == 1
    assert (cached_fits[0], cached_fits[-1]) == ({0, 1}, {1})


def test_long_fit_applies_each_tree_once_and_deletes_checkpoints(
    spark, rows, monkeypatch
):
    n_applied, caches = [], []

    def spy_with_pending_trees(blocks, fit_states, shared):
        n_applied.append(len(fit_states[0].pending))
        caches.append(histograms.with_pending_trees(blocks, fit_states, shared))
        return caches[-1]

    monkeypatch.setattr(joint, "with_pending_trees", spy_with_pending_trees)
    monkeypatch.setattr(joint, "MAX_PENDING_TREES", 1)
    monkeypatch.setattr(joint, "MAX_CHAINED_CACHES", 3)
    boost_all(
        rows,
        [
            FitSpec(
                "m",
                1,
                replace(FIXED_TREES_SETTINGS, max_trees=8, max_depth=1),
                FEATURES,
            )
        ],
    )
    assert n_applied == [1] * 7
    checkpoint_paths = [
        cache.getCheckpointFile() for cache in caches if cache.isCheckpointed()
    ]
    assert [files.exists(spark, path) for path in checkpoint_paths] == [False, False]
