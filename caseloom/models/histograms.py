"""Boosting aggregations over binned cases: statistics per tree node and candidate split, and validation losses.

All fits share one scan, whose output size depends on the models and the task count, not the row count. Training takes
hundreds of scans, so they run on an RDD of NumPy blocks to avoid repeated query planning and data conversion.
"""

import gc
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache
from itertools import groupby, pairwise
from math import ceil, log
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, SparkContext

from caseloom.models.bins import BYTE_VALUES, Block, BinPosition, Layout
from caseloom.models.rounds import MIN_CURVATURE

# Terms are summed as integer multiples of this value, so trees do not depend on row order or partitioning.
FIXED_POINT_RESOLUTION = 2.0**-24

# Integer addition in double precision is exact below this limit.
EXACT_BELOW = 2.0**53

# If the combined task results exceed this size, they are merged on the executors first.
MAX_MERGED_BYTES = 192 << 20

# NumPy's fastest ``take`` mode for indices that are known to be in bounds.
UNCHECKED_INDEX_MODE = "clip"

BinLookup = Callable[[int], np.ndarray]
ArraysByFit = dict[int, np.ndarray]


class BinTree(NamedTuple):
    """A decision tree over binned features.

    Split i in ``tests`` is (node, feature, bin, is_category). It routes matching rows to node 2i + 2, others to 2i + 1.
    """

    tests: list[tuple[int, int, int, bool]]
    values: list[float]

    def _holds(self, split_idx: int, get_bins: BinLookup) -> np.ndarray:
        _, feature, bin_idx, is_category = self.tests[split_idx]
        return (
            get_bins(feature) == bin_idx if is_category else get_bins(feature) > bin_idx
        )

    def nodes(self, get_bins: BinLookup, n_cases: int) -> np.ndarray:
        """Return the leaf node ID for each case."""
        nodes = np.zeros(n_cases, np.min_scalar_type(2 * len(self.tests)))
        for split_idx, (node, *_) in enumerate(self.tests):
            matches = self._holds(split_idx, get_bins)
            nodes += (nodes == node).view(np.uint8) * (
                matches.view(np.uint8) + nodes.dtype.type(2 * split_idx + 1 - node)
            )
        return nodes

    def members(
        self, nodes: Collection[int], get_bins: BinLookup, root_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return the row indices in each of ``nodes``, evaluating only the splits on the paths to them."""
        node_masks = {0: root_mask}
        for node in nodes:
            path = [node]
            while path[-1] not in node_masks:
                path.append(self.tests[(path[-1] - 1) // 2][0])
            for parent, child in pairwise(reversed(path)):
                matches = self._holds((child - 1) // 2, get_bins)
                node_masks[child] = node_masks[parent] & (
                    ~matches if child % 2 else matches
                )
        return [np.flatnonzero(node_masks[node]) for node in nodes]


class FitState(NamedTuple):
    """A fit's held-out fold, class weights, and the weighted trees not yet applied to its cached log-odds."""

    fold: int
    class_weights: tuple[float, float]
    pending: list[tuple[float, BinTree]]

    def log_odds(
        self,
        cached: np.ndarray,
        get_bins: BinLookup,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a block's log-odds with the pending trees applied, optionally restricted to ``rows``."""
        updates = (
            np.multiply(weight, tree.values).take(
                tree.nodes(get_bins, len(cached))[rows]
            )
            for weight, tree in self.pending
        )
        return sum(updates, cached[rows])


class HistogramRequest(NamedTuple):
    """The statistics to aggregate for a tree fitted to the ``labels``, the ``gradient`` or the ``newton`` step.

    ``nodes`` maps each node to a bitmask of the candidate splits to aggregate. The root contains the same cases in
    every round, so once its ``counts`` are known, they are passed with the request instead of being recomputed.
    """

    progress: FitState
    aim: str
    tree: BinTree
    nodes: dict[int, np.ndarray]
    counts: np.ndarray | None = None

    def wanted_tests(self) -> list[np.ndarray]:
        """Return the indices of the requested splits for each node."""
        return [
            np.flatnonzero(np.unpackbits(bitmask).view(bool))
            for bitmask in self.nodes.values()
        ]


class Ranges(NamedTuple):
    """Maps a fit's candidate splits to cells of a histogram with one cell per value of each of its ``columns``.

    Split i reads ``columns[slots[i]]``, and its condition is true in ``cells[starts[i]:ends[i]]``.
    """

    columns: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, splits: Sequence[tuple[int, int, bool]], layout: Layout) -> "Ranges":
        """Build the ranges for (feature, bin, is_category) splits. Each feature's cells are sorted by bin."""
        slots, ranges, cells = {}, [], []
        for feature, feature_splits in groupby(splits, key=lambda split: split[0]):
            column, _, base = layout.digits[feature]
            slot = slots.setdefault(column, len(slots))
            size = layout.sizes[column]
            for _, bin_idx, is_category in feature_splits:
                low, high = (
                    (bin_idx, bin_idx + 1) if is_category else (bin_idx + 1, base)
                )
                ranges.append(
                    (
                        slot,
                        len(cells) + low * size // base,
                        len(cells) + high * size // base,
                    )
                )
            cells += (
                slot * BYTE_VALUES + layout.bins(feature, np.arange(size)).argsort()
            ).tolist()
        return cls(
            np.array(list(slots)),
            *np.array(ranges, np.intp).reshape(-1, 3).T.copy(),
            np.array(cells, np.intp),
        )

    def sums(self, histogram: np.ndarray, split_indices: np.ndarray) -> np.ndarray:
        """Sum the histogram cells of each split. The differences are exact even if the prefix sums overflow."""
        prefix_sums = np.zeros(len(self.cells) + 1, np.int64)
        histogram.take(self.cells, mode=UNCHECKED_INDEX_MODE).cumsum(
            out=prefix_sums[1:]
        )
        return (
            prefix_sums[self.ends[split_indices]]
            - prefix_sums[self.starts[split_indices]]
        )


def share(sc: SparkContext, layout: Layout, ranges: Sequence[Ranges]) -> Broadcast:
    """Broadcast the layout and each fit's ranges as plain tuples, which executors can read without this package."""
    return sc.broadcast(
        (list(map(tuple, layout.digits)), layout.sizes, list(map(tuple, ranges)))
    )


def _opened(shared: Broadcast) -> tuple[Layout, list[Ranges]]:
    bin_positions, sizes, ranges = shared.value
    return Layout(list(map(BinPosition._make, bin_positions)), sizes), list(
        map(Ranges._make, ranges)
    )


def _to_fixed_point(numbers: np.ndarray) -> np.ndarray:
    return np.rint(numbers / FIXED_POINT_RESOLUTION)


def _make_bin_lookup(
    block: Block, layout: Layout, rows: slice = slice(None)
) -> BinLookup:
    """Return a memoized function that decodes a feature's bins for a block, optionally restricted to ``rows``."""
    return cache(
        lambda feature: layout.bins(
            feature, block.columns[layout.digits[feature].column, rows]
        )
    )


def _compute_row_terms(
    request: HistogramRequest, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Compute each row's histogram contribution: its regression target and, for a Newton step, its Hessian weight."""
    if request.aim == "labels":
        return np.array([2.0 * labels - 1])
    p = (1 + np.tanh(log_odds / 2)) / 2
    if request.aim == "gradient":
        return np.array([4 * (labels - p)])
    weights = np.take(request.progress.class_weights, labels)
    return np.array(
        [weights * (labels - p), weights * np.maximum(p * (1 - p), MIN_CURVATURE)]
    )


def _make_row_selector(rows: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that selects ``rows`` from a column.

    A root node's rows form one or two contiguous ranges, which are copied as slices.
    """
    starts = np.flatnonzero(np.diff(rows) != 1) + 1
    if len(starts) > 1 or not len(rows):
        return lambda column: column.take(rows, mode=UNCHECKED_INDEX_MODE)
    row_slices = [slice(run[0], run[-1] + 1) for run in np.split(rows, starts)]
    return lambda column: np.concatenate(
        [column[row_slice] for row_slice in row_slices]
    )


def _compute_histograms(
    block: Block,
    ranges: Ranges,
    splits_by_node: Sequence[np.ndarray],
    rows: np.ndarray,
    node_indices: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Build a histogram of ``values`` per node, filling only the columns of ``ranges`` that a requested split reads."""
    n_nodes = len(splits_by_node)
    n_columns = len(ranges.columns)
    sums = np.zeros((n_columns, n_nodes * BYTE_VALUES), values.dtype)
    cells = (node_indices * np.int64(BYTE_VALUES)).astype("<i8")
    # Only the lowest byte of a row's cell index changes between columns.
    lowest_bytes = cells.view(np.uint8)[:: cells.itemsize]
    select_rows = _make_row_selector(rows)
    for slot in np.flatnonzero(
        np.bincount(ranges.slots[np.concatenate(splits_by_node)])
    ).tolist():
        lowest_bytes[:] = select_rows(block.columns[ranges.columns[slot]])
        # Weighted np.bincount is faster, but does not support complex values.
        if values.dtype.kind == "c":
            np.add.at(sums[slot], cells, values)
        else:
            sums[slot] = np.bincount(cells, values, sums.shape[1])
    return (
        sums.reshape(n_columns, n_nodes, BYTE_VALUES)
        .swapaxes(0, 1)
        .reshape(n_nodes, n_columns * BYTE_VALUES)
    )


def _compute_split_sums(
    block: Block,
    ranges: Ranges,
    splits_by_node: Sequence[np.ndarray],
    rows: np.ndarray,
    node_indices: np.ndarray,
    terms: np.ndarray,
    include_counts: bool,
) -> np.ndarray:
    """Sum the integer-valued ``terms`` of ``rows`` by node, adding row counts if ``include_counts`` is set.

    ``node_indices`` assigns each row to a node. Each node gets one output column for its totals, then one per split.
    """
    # Aggregate everything in one pass: pack the count into the low bits of the first term, and any second term into
    # the imaginary part. If the packed sums could lose precision, split the rows in half and recurse.
    count_bits = len(rows).bit_length() if include_counts else 0
    n_nodes = len(splits_by_node)
    packed_terms = np.vstack([terms[0] * 2**count_bits + include_counts, terms[1:]])
    if len(rows) > 1 and np.abs(packed_terms).sum(axis=1).max() >= EXACT_BELOW:
        halves = zip(
            *(
                np.array_split(array, 2, axis=-1)
                for array in (rows, node_indices, terms)
            )
        )
        return sum(
            _compute_split_sums(block, ranges, splits_by_node, *half, include_counts)
            for half in halves
        )

    values = (
        packed_terms[0] + 1j * packed_terms[1]
        if len(packed_terms) > 1
        else packed_terms[0]
    )
    histograms = _compute_histograms(
        block, ranges, splits_by_node, rows, node_indices, values
    )
    sums = []
    for get_component, packed_term in zip((np.real, np.imag), packed_terms):
        totals = np.bincount(node_indices, packed_term, n_nodes).astype(np.int64)
        histogram = get_component(histograms).astype(np.int64, copy=False)
        node_sums = (
            np.append(totals[i], ranges.sums(histogram[i], splits))
            for i, splits in enumerate(splits_by_node)
        )
        sums.append(np.concatenate(list(node_sums)))
    return np.array(
        [sums[0] >> count_bits, *sums[1:], sums[0] & (2**count_bits - 1)]
        if include_counts
        else sums
    )


def _freeze_worker_gc() -> None:
    """Freeze a worker's loaded modules once to exclude them from post-task GC, which takes longer than a small scan."""
    if not gc.get_freeze_count():
        gc.freeze()


def _aggregate_blocks(
    blocks: RDD, aggregate_block: Callable[[Block], ArraysByFit], n_values: int
) -> ArraysByFit:
    def merge(left: ArraysByFit, right: ArraysByFit) -> ArraysByFit:
        return left | {
            fit_id: left[fit_id] + sums if fit_id in left else sums
            for fit_id, sums in right.items()
        }

    def add_block(acc: ArraysByFit, block: tuple) -> ArraysByFit:
        _freeze_worker_gc()
        return merge(acc, aggregate_block(Block.of(block)))

    fan_in = max(MAX_MERGED_BYTES // (8 * n_values), 2)
    depth = max(ceil(log(blocks.getNumPartitions(), fan_in)), 1)
    return blocks.treeAggregate({}, add_block, merge, depth)


def _fits_in_block(
    block: Block, items_by_fit: Mapping[int, Any]
) -> list[tuple[int, Any]]:
    return [
        (fit_id, item)
        for fit_id, item in items_by_fit.items()
        if fit_id in block.log_odds
    ]


def node_histograms(
    blocks: RDD, requests: Mapping[int, HistogramRequest], shared: Broadcast
) -> dict[tuple[int, int], np.ndarray]:
    """Aggregate split statistics over the training cases, keyed by (fit ID, node).

    Each array's rows are the weighted target, the weight and the case count. The first column holds the node totals,
    and the rest hold the sums over cases matching each requested split. ``shared`` is the broadcast from ``share``.
    """
    fits_to_count = {
        fit_id for fit_id, request in requests.items() if request.counts is None
    }
    task_requests = {
        fit_id: request._replace(counts=None) for fit_id, request in requests.items()
    }

    def aggregate_block(block: Block) -> ArraysByFit:
        (layout, ranges), sums = _opened(shared), {}
        get_bins = _make_bin_lookup(block, layout)
        for fit_id, request in _fits_in_block(block, task_requests):
            node_rows = request.tree.members(
                request.nodes, get_bins, block.folds != request.progress.fold
            )
            rows = np.concatenate(node_rows)
            node_indices = np.arange(len(node_rows)).repeat(list(map(len, node_rows)))
            log_odds = request.progress.log_odds(block.log_odds[fit_id], get_bins, rows)
            terms = _to_fixed_point(
                _compute_row_terms(request, block.labels[rows], log_odds)
            )
            sums[fit_id] = _compute_split_sums(
                block,
                ranges[fit_id],
                request.wanted_tests(),
                rows,
                node_indices,
                terms,
                fit_id in fits_to_count,
            )
        return sums

    end_offsets = {
        fit_id: np.cumsum([1 + len(splits) for splits in request.wanted_tests()])
        for fit_id, request in requests.items()
    }
    sizes = [
        (3 if request.aim == "newton" else 2) * end_offsets[fit_id][-1]
        for fit_id, request in requests.items()
    ]
    sums_by_fit = _aggregate_blocks(blocks, aggregate_block, sum(sizes))
    histograms = {}
    for fit_id, request in requests.items():
        targets, *weights, counts = (
            sums_by_fit[fit_id]
            if fit_id in fits_to_count
            else (*sums_by_fit[fit_id], request.counts)
        )
        sums = np.array(
            [
                targets * FIXED_POINT_RESOLUTION,
                weights[0] * FIXED_POINT_RESOLUTION if weights else counts,
                counts,
            ]
        )
        histograms |= {
            (fit_id, node): node_sums
            for node, node_sums in zip(
                request.nodes, np.hsplit(sums, end_offsets[fit_id][:-1])
            )
        }
    return histograms


def held_out_losses(
    blocks: RDD, states: Mapping[int, FitState], shared: Broadcast
) -> dict[int, float]:
    """Compute each fit's mean weighted log loss on its held-out fold."""

    def aggregate_block(block: Block) -> ArraysByFit:
        layout, sums = _opened(shared)[0], {}
        for fit_id, state in _fits_in_block(block, states):
            rows = slice(*block.folds.searchsorted([state.fold, state.fold + 1]))
            scores = state.log_odds(
                block.log_odds[fit_id][rows], _make_bin_lookup(block, layout, rows)
            )
            labels = block.labels[rows]
            losses = np.take(state.class_weights, labels) * (
                np.logaddexp(0, scores) - scores * labels
            )
            sums[fit_id] = np.array(
                [_to_fixed_point(losses).sum() * FIXED_POINT_RESOLUTION, len(labels)]
            )
        return sums

    return {
        fit_id: float(loss / n)
        for fit_id, (loss, n) in _aggregate_blocks(
            blocks, aggregate_block, 2 * len(states)
        ).items()
    }


def with_pending_trees(
    blocks: RDD, states: Mapping[int, FitState], shared: Broadcast
) -> RDD:
    """Apply pending trees to the log-odds of the fits in ``states``, and drop the log-odds of all other fits."""

    def update_block(cached_block: tuple) -> tuple:
        block = Block.of(cached_block)
        get_bins = _make_bin_lookup(block, _opened(shared)[0])
        return *cached_block[:-1], {
            fit_id: state.log_odds(block.log_odds[fit_id], get_bins)
            for fit_id, state in _fits_in_block(block, states)
        }

    return blocks.map(update_block)
