"""Tests for the cost of scanning a block of binned rows, using synthetic data."""

from functools import reduce
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from caseloom.models import histograms, joint
from caseloom.models.bins import Block, Feature, Layout
from caseloom.models.families import BoostSettings
from caseloom.models.histograms import BinTree, FitState, Ranges, HistogramRequest
from caseloom.models.scoring import FEATURE_PREFIX, FeatureBatch
from caseloom.models.trees import Model, Split, Tree

LAYOUT = Layout.of([Feature(name, cuts={2: np.arange(99.0)}) for name in "xyz"])
CANDIDATE_SPLITS = [
    (feature, code, False) for feature in range(3) for code in range(99)
]
SPLIT_MASK = np.packbits(np.ones(len(CANDIDATE_SPLITS), bool))
SHARED_BROADCAST = histograms.share(
    Mock(broadcast=lambda value: Mock(value=value)),
    LAYOUT,
    [Ranges.of(CANDIDATE_SPLITS, LAYOUT)],
)


@pytest.fixture
def block() -> Block:
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 500, np.uint8)
    columns = rng.integers(0, 100, (3, 500), np.uint8)
    return Block(np.arange(1, 6).repeat(100), labels, columns, {0: np.zeros(500)})


def make_mock_rdd(block: Block) -> Mock:
    """Mock a single-block RDD that aggregates in-process, so tests can inspect what its task does."""
    return Mock(
        getNumPartitions=lambda: 1,
        treeAggregate=lambda zero, seq_op, *_: reduce(seq_op, [block], zero),
    )


def test_newton_step_sums_gradients_hessians_and_counts_in_one_pass_per_column(
    block, monkeypatch
):
    numpy_spy = Mock(
        wraps=np, int64=np.int64, int32=np.int32, uint8=np.uint8, intp=np.intp
    )
    monkeypatch.setattr(histograms, "np", numpy_spy)
    request = HistogramRequest(
        FitState(2, (0.5, 8.0), []), "newton", BinTree([], []), {0: SPLIT_MASK}
    )
    sums = histograms.node_histograms(
        make_mock_rdd(block), {0: request}, SHARED_BROADCAST
    )[0, 0]
    row_masks = np.array(
        [np.ones(500), *(block.columns[x] > code for x, code, _ in CANDIDATE_SPLITS)]
    ) * (block.folds != 2)
    weights = np.where(block.labels, 8.0, 0.5)
    np.testing.assert_array_equal(
        sums,
        [
            row_masks @ (weights * (block.labels - 0.5)),
            row_masks @ weights / 4,
            row_masks.sum(1),
        ],
    )
    assert numpy_spy.add.at.call_count == len(block.columns)


def test_reweighted_trees_are_evaluated_on_held_out_rows_only(block):
    tree = Mock(wraps=BinTree([(0, 1, 49, False)], []), values=[0.0, -1.0, 2.0])
    losses = histograms.held_out_losses(
        make_mock_rdd(block),
        {0: FitState(2, (1.0, 1.0), [(0.5, tree)])},
        SHARED_BROADCAST,
    )
    scores = np.where(block.columns[1] > 49, 1.0, -0.5)
    assert losses[0] == pytest.approx(
        (np.logaddexp(0, scores) - scores * block.labels)[block.folds == 2].mean()
    )
    assert [call.args[1] for call in tree.nodes.call_args_list] == [100]


def test_deep_node_membership_skips_splits_on_other_branches(block):
    tree = BinTree(
        [(0, 0, 49, False), (1, 1, 49, False), (2, 2, 7, True), (5, 0, 80, False)], []
    )
    get_bins = Mock(side_effect=block.columns.__getitem__)
    train_mask = block.folds != 2
    members = tree.members([8, 6], get_bins, train_mask)
    assert sorted(call.args[0] for call in get_bins.call_args_list) == [0, 0, 2, 2]
    for node, rows in zip([8, 6], members, strict=True):
        np.testing.assert_array_equal(
            rows, np.flatnonzero((tree.nodes(get_bins, 500) == node) & train_mask)
        )


def test_tree_with_many_leaves_is_scored_without_per_node_row_indexing(monkeypatch):
    class NonIndexableArray(np.ndarray):
        def __getitem__(self, _):
            pytest.fail("The cases of a node were gathered.")

    batch = FeatureBatch(
        pa.record_batch({f"{FEATURE_PREFIX}x": [*np.arange(300.0), None]})
    )
    monkeypatch.setattr(
        batch,
        "holds",
        lambda split: FeatureBatch.holds(batch, split).view(NonIndexableArray),
    )
    branches = [branch for i in range(299) for branch in (-1 - i, i + 1)]
    tree = Tree(
        0,
        [Split("x", i + 0.5) for i in range(299)],
        list(range(300)),
        [*branches[:-1], -300],
    )
    assert batch.leaf_values(tree).tolist() == [*range(300), 0]


def test_multi_node_gradients_are_summed_with_weighted_bincount(block, monkeypatch):
    numpy_spy = Mock(
        wraps=np, int64=np.int64, int32=np.int32, uint8=np.uint8, intp=np.intp
    )
    monkeypatch.setattr(histograms, "np", numpy_spy)
    request = HistogramRequest(
        FitState(2, (1.0, 1.0), []),
        "gradient",
        BinTree([(0, 0, 49, False)], []),
        {1: SPLIT_MASK, 2: SPLIT_MASK},
    )
    sums = histograms.node_histograms(
        make_mock_rdd(block), {0: request}, SHARED_BROADCAST
    )
    row_masks = np.array(
        [np.ones(500), *(block.columns[x] > code for x, code, _ in CANDIDATE_SPLITS)]
    ) * (block.folds != 2)
    for node, node_masks in {
        1: row_masks * (block.columns[0] <= 49),
        2: row_masks * (block.columns[0] > 49),
    }.items():
        np.testing.assert_array_equal(
            sums[0, node],
            [
                node_masks @ (4 * (block.labels - 0.5)),
                node_masks.sum(1),
                node_masks.sum(1),
            ],
        )
    assert not numpy_spy.add.at.called


@pytest.mark.parametrize("start", [[], [Tree(0, [], [0.0])]])
def test_root_row_counts_are_computed_in_first_round_only(block, start):
    spec = joint.BoostSpec(
        Model("m", 2, start), BoostSettings(), ["x", "y", "z"], 400, (0.5, 8.0)
    )
    booster = joint._Booster(
        spec, [Feature(name, cuts={2: np.arange(99.0)}) for name in "xyz"]
    )

    def compute_root_histogram(request: HistogramRequest) -> np.ndarray:
        return histograms.node_histograms(
            make_mock_rdd(block), {0: request}, SHARED_BROADCAST
        )[0, 0]

    booster.begin_tree()
    booster.grow({0: compute_root_histogram(booster.request())}, 0)
    assert booster.request().counts is None
    booster.end_tree()
    booster.begin_tree()
    request = booster.request()
    assert request.counts[0] == 400 and 1 < len(request.counts) < len(CANDIDATE_SPLITS)
    np.testing.assert_array_equal(
        compute_root_histogram(request),
        compute_root_histogram(request._replace(counts=None)),
    )


def test_worker_calls_gc_freeze_only_once(block, monkeypatch):
    mock_gc = Mock(get_freeze_count=lambda: mock_gc.freeze.call_count)
    monkeypatch.setattr(histograms, "gc", mock_gc)
    for _ in range(3):
        histograms.held_out_losses(
            make_mock_rdd(block), {0: FitState(2, (1.0, 1.0), [])}, SHARED_BROADCAST
        )
    assert mock_gc.freeze.call_count == 1
