"""Voronoi partitioning for the Jaccard similarity join, applied to the sets within a single task.

Jaccard distance is a metric. If a and b are within r of each other and a is nearest to pivot p, then by the triangle
inequality b is at most 2r farther from p than from its own nearest pivot. Each set is therefore assigned to the cell
of its nearest pivot (its *primary* cell) and *replicated* to every lower-indexed cell within that bound. Each similar
pair then occurs in exactly one cell that is primary for at least one of the two sets.
"""

import numpy as np
import pyarrow as pa

from caseloom.llm.arrays import enumerate_runs, flatten_lists

# Partition a region only if at most this fraction of its pairwise comparisons would remain.
MAX_WORK_SHARE = 0.7

LEAF_SETS = 4
COLUMNS_PER_BLOCK = 4096
ROUNDING_MARGIN = 1e-9


def intersection_sizes(sets: pa.Array, chosen: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every set with each ``chosen`` set by multiplying incidence matrices."""
    values, offsets = flatten_lists(sets)
    element_ids = pa.array(values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(element_ids) > 1
    rows = enumerate_runs(np.diff(offsets))[0][is_shared[element_ids]]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    overlaps = np.zeros((len(sets), len(chosen)), np.int64)
    n_columns = np.count_nonzero(is_shared)
    for block_start in range(0, n_columns, COLUMNS_PER_BLOCK):
        in_block = (columns >= block_start) & (
            columns < block_start + COLUMNS_PER_BLOCK
        )
        incidence = np.zeros(
            (len(sets), min(COLUMNS_PER_BLOCK, n_columns - block_start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        overlaps += (incidence @ incidence[chosen].T).astype(np.int64)
    overlaps[chosen, np.arange(len(chosen))] = np.diff(offsets)[chosen]
    return overlaps


def compare(
    sets: pa.Array, chosen: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard distance from every set to each ``chosen`` set, and a mask of similar pairs.

    A pair is similar if its Jaccard similarity is at least ``percent`` percent, checked with integer arithmetic.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = intersection_sizes(sets, chosen)
    union_sizes = np.maximum(sizes[:, None] + sizes[chosen] - overlaps, 1)
    return 1 - overlaps / union_sizes, 100 * overlaps >= percent * union_sizes


def assign_cells(distances: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Given pivot distances, return each set's primary cell and a cell membership matrix that includes replicas."""
    primary_cells = distances.argmin(axis=1)
    max_distances = (
        distances.min(axis=1, keepdims=True)
        + 2 * (100 - percent) / 100
        + ROUNDING_MARGIN
    )
    return primary_cells, (distances <= max_distances) & (
        np.arange(distances.shape[1]) <= primary_cells[:, None]
    )


def find_similar_pairs(
    sets: pa.Array, candidates: np.ndarray, percent: int
) -> np.ndarray:
    """Filter the symmetric ``candidates`` mask to similar pairs, partitioning recursively while that saves work."""
    if len(sets) > LEAF_SETS and candidates.any():
        pivots = np.linspace(0, len(sets) - 1, int(len(sets) ** 0.5), dtype=int)
        primary_cells, membership = assign_cells(
            compare(sets, pivots, percent)[0], percent
        )
        if np.square(membership.sum(axis=0)).sum() <= MAX_WORK_SHARE * len(sets) ** 2:
            matches = np.zeros_like(candidates)
            for cell, members in enumerate(map(np.flatnonzero, membership.T)):
                is_primary = primary_cells[members] == cell
                pairs = np.ix_(members, members)
                matches[pairs] |= find_similar_pairs(
                    sets.take(members),
                    candidates[pairs] & (is_primary[:, None] | is_primary),
                    percent,
                )
            return matches
    return (
        candidates & compare(sets, np.arange(len(sets)), percent)[1]
        if candidates.any()
        else candidates
    )
