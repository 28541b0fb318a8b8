"""Joint training of multiple boosted models on one large table.

MLlib copies the data for each fit and scans every row and feature at each level of each tree. This module bins the
table once, shares one aggregation per level across all fits, and aggregates only the smaller child of each split,
deriving its sibling by histogram subtraction. A candidate split that violates the minimum leaf size at a node also
does so at its descendants, so it is skipped there. Boosting steps, leaf sizes and stopping criteria are unchanged.
"""

import random
from collections.abc import Collection, Iterator, Sequence
from itertools import zip_longest
from math import ceil, inf
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from caseloom.models.bins import Feature, Layout, bin_cases, find_bins, build_blocks
from caseloom.models.families import BoostSettings
from caseloom.models.histograms import (
    BinTree,
    FitState,
    Ranges,
    HistogramRequest,
    held_out_losses,
    node_histograms,
    share,
    with_pending_trees,
)
from caseloom.models.rounds import PATIENCE, update_dropout_weights
from caseloom.models.trees import Model, Tree
from caseloom.sources import files
from caseloom.workspace import short_lived_folder

# Each task returns full-size histograms regardless of its row count.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 400_000

# Each scan applies the trees missing from the cached log-odds. At this many per fit, refreshing the cache is cheaper.
MAX_PENDING_TREES = 1

# Each cached RDD derives from the previous one. Checkpoint at this interval to truncate the lineage.
MAX_CHAINED_CACHES = 8

PIECES_PER_READ = 16

# Lower bound on the loss used to compute relative improvement, as in MLlib.
MIN_LOSS = 0.005


class BoostSpec(NamedTuple):
    """Specification of one fit. Uses Newton boosting from the trees in ``start``, or MLlib's method if it has none."""

    start: Model
    settings: BoostSettings
    features: Collection[str]
    n_cases: int
    class_weights: tuple[float, float]


class _Booster:
    """Tracks the trees of one fit and selects their splits from histograms."""

    def __init__(self, spec: BoostSpec, features: Sequence[Feature]):
        self.goal = spec
        self.settings = spec.settings
        self.min_leaf = spec.settings.min_leaf(spec.n_cases)
        self.drops = random.Random(spec.settings.seed)
        self.draws = np.random.default_rng(spec.settings.seed)
        fit_features = {
            idx: feature
            for idx, feature in enumerate(features)
            if feature.name in spec.features
        }
        self.splits = {
            (idx, bin_idx, feature.cuts is None): split
            for idx, feature in fit_features.items()
            for bin_idx, split in feature.tests(spec.start.fold)
        }
        feature_indices = {
            name: idx
            for idx, name in enumerate(
                dict.fromkeys(feature.name for feature in fit_features.values())
            )
        }
        self.tests = list(self.splits)
        self.n_features = len(feature_indices)
        self.tested_features = np.array(
            [feature_indices[split.feature] for split in self.splits.values()], np.intp
        )
        self.trees = []
        self.weights = []
        self.cached_weights = []
        self.best_weights = []
        self.best_loss = inf
        self.dropped = []
        self.step_weights = []
        self.open_nodes = {}
        self.root_tests = np.arange(len(self.tests))
        self.root_counts = None

    def progress(self, weights: Sequence[float]) -> FitState:
        """Return the ``FitState`` that updates the cached log-odds to match the given tree ``weights``."""
        deltas = (
            new - old
            for new, old in zip_longest(weights, self.cached_weights, fillvalue=0.0)
        )
        pending = [(delta, tree) for delta, tree in zip(deltas, self.trees) if delta]
        return FitState(self.goal.start.fold, self.goal.class_weights, pending)

    def begin_tree(self) -> None:
        """Sample the trees to drop for this round, and start a new tree with an open root node."""
        self.dropped = [
            self.drops.random() < self.settings.drop_rate for _ in self.trees
        ]
        self.step_weights = [
            0.0 if is_dropped else weight
            for weight, is_dropped in zip(self.weights, self.dropped)
        ]
        self.trees.append(BinTree([], []))
        self.open_nodes = {0: (self.root_tests, None)}

    def request(self) -> HistogramRequest:
        """Build the histogram request for the next tree level."""
        target_type = (
            "newton"
            if self.goal.start.trees
            else "gradient" if self.weights else "labels"
        )
        nodes = {
            node: np.packbits(np.bincount(candidates) > 0)
            for node, (candidates, _) in self.open_nodes.items()
        }
        counts = self.root_counts if 0 in nodes else None
        return HistogramRequest(
            self.progress(self.step_weights), target_type, self.trees[-1], nodes, counts
        )

    def grow(self, histograms: dict[int, np.ndarray], depth: int) -> None:
        """Split the open nodes and their siblings."""
        frontier, self.open_nodes = self.open_nodes, {}
        for node, (candidates, parent_sums) in frontier.items():
            self._split(node, candidates, histograms[node], depth)
            if node:
                self._split(
                    node + 1 if node % 2 else node - 1,
                    candidates,
                    parent_sums - histograms[node],
                    depth,
                )

    def _split(
        self, node: int, candidates: np.ndarray, sums: np.ndarray, depth: int
    ) -> None:
        tree = self.trees[-1]
        total = sums[:, :1]
        split_sums = sums[:, 1:]
        if not node:
            tree.values.append(float(total[0, 0] / total[1, 0]))
        if depth >= self.settings.max_depth or total[2, 0] < 2 * self.min_leaf:
            return
        valid_indices = np.flatnonzero(
            np.minimum(split_sums[2], total[2] - split_sums[2]) >= self.min_leaf
        )
        candidates = candidates[valid_indices]
        split_sums = split_sums.take(valid_indices, axis=1)
        if not node:
            self.root_tests, self.root_counts = candidates, np.append(
                total[2], split_sums[2]
            )
        feature_mask = (
            self.draws.permutation(self.n_features)
            < self.settings.feature_share * self.n_features
        )
        right, left = split_sums, total - split_sums
        gains = feature_mask[self.tested_features[candidates]] * (
            right[1] * left[1] * (right[0] / right[1] - left[0] / left[1]) ** 2
        )
        if not gains.any():
            return
        best = gains.argmax()
        child_sums = np.column_stack([left[:, best], right[:, best]])
        if (
            depth + 1 < self.settings.max_depth
            and child_sums[2].max() >= 2 * self.min_leaf
        ):
            self.open_nodes[len(tree.values) + int(child_sums[2].argmin())] = (
                candidates,
                np.hstack([total, split_sums]),
            )
        tree.tests.append((node, *self.tests[candidates[best]]))
        tree.values.extend((child_sums[0] / child_sums[1]).tolist())

    def end_tree(self) -> None:
        """Set the new tree's weight. MLlib's margin is half the log-odds, and its first tree has no shrinkage."""
        if self.goal.start.trees:
            self.weights = update_dropout_weights(
                self.weights, self.dropped, self.settings.learning_rate
            )
        else:
            self.weights = [
                *self.weights,
                2 * self.settings.learning_rate if self.weights else 2.0,
            ]

    def goes_on(self, loss: float | None) -> bool:
        """Update the best round from the validation loss and return whether training should continue."""
        min_gain = self.settings.min_gain
        is_newton = bool(self.goal.start.trees)
        if min_gain is None or not self.best_weights:
            improved = True
        else:
            improved = self.best_loss - loss > min_gain * (
                self.best_loss if is_newton else max(loss, MIN_LOSS)
            )
        if improved:
            self.best_weights, self.best_loss = self.weights, loss
        return len(self.trees) < min(
            self.settings.max_trees,
            len(self.best_weights) + (PATIENCE if is_newton else 1),
        )

    def best_trees(self) -> list[Tree]:
        """Export the trees up to the best round in the saved model format."""
        exported = []
        for tree, weight in zip(self.trees, self.best_weights):
            node_refs = {node: idx for idx, (node, *_) in enumerate(tree.tests)}
            leaves = [node for node in range(len(tree.values)) if node not in node_refs]
            node_refs |= {node: -1 - idx for idx, node in enumerate(leaves)}
            splits = [self.splits[split[1:]] for split in tree.tests]
            branches = [node_refs[node] for node in range(1, len(tree.values))]
            exported.append(
                Tree(
                    len(exported),
                    splits,
                    [weight * tree.values[node] for node in leaves],
                    branches,
                )
            )
        return exported


def divide_work(n_rows: int, n_fits: int, n_cores: int) -> tuple[int, list[range]]:
    """Return the number of data partitions and the groups of fits. Each task handles one group on one partition.

    Idle cores are used for additional groups, which, unlike smaller partitions, add no histograms to merge.
    """
    n_partitions = min(
        ceil(n_rows / MIN_ROWS_PER_TASK),
        n_cores * ceil(n_rows / MAX_ROWS_PER_TASK / n_cores),
    )
    n_groups = min(n_fits, ceil(n_cores / n_partitions))
    fit_groups = [range(first, n_fits, n_groups) for first in range(n_groups)]
    return (
        min(n_partitions, n_cores // n_groups) if n_groups > 1 else n_partitions
    ), fit_groups


def _stored(cases: DataFrame, n_partitions: int, temp_dir: str) -> DataFrame:
    """Write the cases to evenly sized Parquet files and read them back with one file per task."""
    spark = cases.sparkSession
    path = f"{temp_dir}/cases.parquet"
    cases.repartition(n_partitions).write.parquet(path)
    session = spark.newSession()
    for key, value in {
        "spark.sql.parquet.columnarReaderBatchSize": PIECES_PER_READ,
        "spark.sql.files.maxPartitionBytes": 1 << 40,
        "spark.sql.files.openCostInBytes": 1 << 40,
    }.items():
        session.conf.set(key, value)
    return session.read.schema(cases.schema).parquet(path)


def boost_jointly(
    df: DataFrame, specs: Sequence[BoostSpec], label: str, follower: int | None = None
) -> Iterator[tuple[int, list[Tree]]]:
    """Yield (spec index, new trees) as each fit completes. Every tree is trained on all cases outside its fold.

    The fit at index ``follower`` stops once all other fits have finished.
    """
    n_rows = df.count()
    feature_names = {name for spec in specs for name in spec.features}
    min_leaf = min(spec.settings.min_leaf(spec.n_cases) for spec in specs)
    features = find_bins(
        df, feature_names, sorted({spec.start.fold for spec in specs}), n_rows, min_leaf
    )
    features = [part for feature in features for part in feature.in_bytes()]
    layout = Layout.of(features)
    binned_df = bin_cases(df, label, features, layout, [spec.start for spec in specs])
    spark = df.sparkSession
    sc = df.sparkSession.sparkContext
    n_partitions, fit_groups = divide_work(n_rows, len(specs), sc.defaultParallelism)
    with short_lived_folder(spark) as temp_dir:
        partitioned_df = _stored(binned_df, n_partitions, temp_dir)
        mounted_dir = files.mounted_path(spark, temp_dir)
        blocks = sc.union(
            [
                build_blocks(partitioned_df, fit_group, mounted_dir)
                for fit_group in fit_groups
            ]
        )
        boosters = {
            fit_id: _Booster(spec, features) for fit_id, spec in enumerate(specs)
        }
        yield from _boost(spark, blocks, layout, boosters, follower)


def _delete_checkpoint(spark: SparkSession, cases: RDD) -> None:
    """Delete this RDD's checkpoint files, which Spark would otherwise leave on disk."""
    if checkpoint_path := cases.getCheckpointFile():
        file_system, path = files.resolve_hadoop_path(spark, checkpoint_path)
        file_system.delete(path, True)


def _boost(
    spark: SparkSession,
    stored: RDD,
    layout: Layout,
    running: dict[int, _Booster],
    follower: int | None,
) -> Iterator[tuple[int, list[Tree]]]:
    shared = share(
        stored.context,
        layout,
        [Ranges.of(booster.tests, layout) for booster in running.values()],
    )
    blocks = previous_blocks = stored.persist(StorageLevel.MEMORY_AND_DISK)
    n_caches, checkpoints = 1, []
    try:
        while running:
            for booster in running.values():
                booster.begin_tree()
            if sum(
                len(x.request().progress.pending) for x in running.values()
            ) >= MAX_PENDING_TREES * len(running):
                states = {
                    fit_id: booster.progress(booster.step_weights)
                    for fit_id, booster in running.items()
                }
                blocks = with_pending_trees(blocks, states, shared).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
                if n_caches % MAX_CHAINED_CACHES == 0:
                    blocks.checkpoint()
                    checkpoints.append(blocks)
                n_caches += 1
                for booster in running.values():
                    booster.cached_weights = booster.step_weights

            depth = 0
            while requests := {
                fit_id: booster.request()
                for fit_id, booster in running.items()
                if booster.open_nodes
            }:
                histograms = node_histograms(blocks, requests, shared)
                for fit_id, request in requests.items():
                    running[fit_id].grow(
                        {node: histograms[fit_id, node] for node in request.nodes},
                        depth,
                    )
                depth += 1
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
                previous_blocks = blocks
            if len(checkpoints) > 1:
                _delete_checkpoint(spark, checkpoints.pop(0))

            validation_states = {}
            for fit_id, booster in running.items():
                booster.end_tree()
                if booster.settings.min_gain is not None:
                    validation_states[fit_id] = booster.progress(booster.weights)
            losses = (
                held_out_losses(blocks, validation_states, shared)
                if validation_states
                else {}
            )
            for fit_id in [
                fit_id
                for fit_id, booster in running.items()
                if not booster.goes_on(losses.get(fit_id))
            ]:
                yield fit_id, running.pop(fit_id).best_trees()
            if list(running) == [follower]:
                yield follower, running.pop(follower).best_trees()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
        shared.destroy()
        for checkpointed in checkpoints:
            _delete_checkpoint(spark, checkpointed)
