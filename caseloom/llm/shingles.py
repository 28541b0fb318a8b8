"""Word shingle sets, and signatures that any two similar sets are guaranteed to share."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    enumerate_runs,
    flatten_lists,
    splitmix64,
)
from caseloom.llm.words import find_words, window_hashes

PARTS_PER_SPARE = 6
LEVEL_MASK = 31


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct 64-bit hashes of each text's ASCII-lowercased ``width``-word shingles, in unsigned order.

    A text shorter than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = find_words(pc.ascii_lower(texts))
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
    row_indices, positions = enumerate_runs(n_windows)
    shingles = window_hashes(
        padded_hashes,
        words.bounds[row_indices] + row_indices * (width - 1) + positions,
        width,
    )
    for start, end in pairwise(sizes_to_offsets(n_windows).tolist()):
        shingles[start:end].sort()
    distinct_mask = (positions == 0) | (shingles != np.roll(shingles, 1))
    return to_list_array(
        shingles[distinct_mask].view(np.int64),
        sizes_to_offsets(np.bincount(row_indices[distinct_mask], minlength=len(texts))),
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def set_fingerprints(sets: pa.ListArray) -> pa.Array:
    """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    shingles, offsets = flatten_lists(sets)
    hash_halves = np.column_stack(
        [
            _segment_sums(shingles, offsets),
            _segment_sums(splitmix64(shingles), offsets).view(np.int64),
        ]
    )
    return pa.array([row.tobytes() for row in hash_halves], pa.binary())


def part_signatures(sets: pa.ListArray, percent: int) -> pa.ListArray:
    """Compute signatures such that two sets with a Jaccard similarity of at least ``percent`` share several.

    Such sets differ in at most d = size * (100 - percent) / percent shingles. Both are partitioned by hash prefix
    into m > 1.25 d parts, so more than s = m // ``PARTS_PER_SPARE`` parts are equal. The s + 1 largest of those are
    among the d + s + 1 largest parts of each set. Only these get signatures, as small parts would match by chance.
    m depends on the smaller set, so each set gets signatures for every m that a similar set could require. The
    ``LEVEL_MASK`` bits of a signature hold log2 m.
    """

    def max_differences(sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - percent) // percent

    def compute_prefix_bits(sizes: np.ndarray) -> np.ndarray:
        return np.frexp(max_differences(sizes) * 5 // 4 + 1)[1].astype(np.int64)

    values, offsets = flatten_lists(sets)
    sizes = np.diff(offsets)
    prefix_bits = compute_prefix_bits(sizes)
    min_prefix_bits = compute_prefix_bits(-(-sizes * percent // 100))
    signature_rows = [np.zeros(0, np.int64)]
    signatures = [np.zeros(0, np.int64)]
    while (is_active := (prefix_bits >= min_prefix_bits) & (sizes > 0)).any():
        n_parts = is_active << np.maximum(prefix_bits, 0)
        shingles = values.view(np.uint64)[np.repeat(is_active, sizes)]
        prefixes = shingles >> np.repeat(64 - prefix_bits, sizes * is_active).astype(
            np.uint64
        )
        part_ids = np.repeat(
            sizes_to_offsets(n_parts)[:-1], sizes * is_active
        ) + prefixes.view(np.int64)
        part_sizes = np.bincount(part_ids, minlength=n_parts.sum())
        row_indices, positions = enumerate_runs(n_parts)
        n_signatures = max_differences(sizes) + n_parts // PARTS_PER_SPARE + 1
        largest_parts = np.argsort((row_indices << 32) - part_sizes, kind="stable")[
            positions < n_signatures[row_indices]
        ]
        signature_rows.append(row_indices[largest_parts])
        part_hashes = _segment_sums(shingles, sizes_to_offsets(part_sizes))[
            largest_parts
        ] + splitmix64(positions[largest_parts])
        signatures.append(
            part_hashes.view(np.int64) & ~LEVEL_MASK
            | prefix_bits[row_indices[largest_parts]]
        )
        prefix_bits = prefix_bits - 1
    signature_rows = np.concatenate(signature_rows)
    ordered_signatures = np.concatenate(signatures)[
        np.argsort(signature_rows, kind="stable")
    ]
    return to_list_array(
        ordered_signatures,
        sizes_to_offsets(np.bincount(signature_rows, minlength=len(sets))),
    )
