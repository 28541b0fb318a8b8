"""Canonical, length-limited Huffman codes for token ids."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from caseloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    enumerate_runs,
    flatten_bytes,
    flatten_lists,
)

# A code must fit in a 32-bit read starting at the byte that contains its first bit.
MAX_CODE_BITS = 25


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"The limit must leave a code for each of {len(used_ids)} ids, in {MAX_CODE_BITS} bits at most."
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate(
            [counts[ids_by_frequency], weights[:-1:2] + weights[1::2]]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))
    n_items = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_items])
        lengths[ids_by_frequency[:n_leaves]] += 1
        n_items = 2 * (n_items - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given code lengths. Codes are assigned in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._width = int(lengths.max(initial=1))
        self._ordered = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._table_rows = 1 << (self._width - lengths[self._ordered].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = sizes_to_offsets(self._table_rows)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        return codes

    @cached_property
    def table(self) -> np.ndarray:
        """Decoding table that maps each bit pattern of the maximum code length to the id whose code is its prefix."""
        return np.repeat(self._ordered.astype(np.int32), self._table_rows)

    def pack(self, id_lists: pa.Array) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Encode each id list as an MSB-first, byte-padded bitstream. Also return the bit offset of each block."""
        ids, list_offsets = flatten_lists(id_lists)
        code_lengths = self.lengths[ids]
        n_tokens = np.diff(list_offsets)
        if not code_lengths.all():
            raise ValueError(
                "An id has no code: the texts changed after they were counted."
            )
        bit_offsets = sizes_to_offsets(code_lengths)
        list_bit_offsets = bit_offsets[list_offsets]
        byte_offsets = sizes_to_offsets((np.diff(list_bit_offsets) + 7) >> 3)
        bit_pos = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - list_bit_offsets[:-1], n_tokens
        )

        # Sum the codes that start in the same 32-bit word as 64-bit values. The low 32 bits belong to the next word.
        word_starts = np.flatnonzero(np.diff(bit_pos >> 5, prepend=-1))
        sums = np.add.reduceat(
            self.codes[ids] >> (bit_pos & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[bit_pos[word_starts] >> 5] = sums >> 32
        words[(bit_pos[word_starts] >> 5) + 1] |= sums.astype(np.uint32)

        n_blocks = -(-n_tokens // self.block_tokens)
        row_idx, block_idx = enumerate_runs(n_blocks)
        checkpoints = (
            bit_offsets[list_offsets[row_idx] + block_idx * self.block_tokens]
            - list_bit_offsets[row_idx]
        )
        return to_binary_array(
            words.astype(">u4").view(np.uint8), byte_offsets
        ), to_list_array(checkpoints, sizes_to_offsets(n_blocks))

    def unpack(
        self, bits: pa.Array, checkpoints: pa.Array, n_tokens: np.ndarray
    ) -> pa.ListArray:
        """Decode the output of ``pack``. Blocks start at their checkpoints and advance in lockstep, one lookup per step."""
        (data, byte_offsets), (bit_offsets, block_offsets) = flatten_bytes(
            bits
        ), flatten_lists(checkpoints)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        sliding_words = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        row_idx, block_idx = enumerate_runs(np.diff(block_offsets))
        bit_pos = 8 * byte_offsets[row_idx] + bit_offsets
        block_sizes = np.minimum(
            n_tokens[row_idx] - block_idx * self.block_tokens, self.block_tokens
        )
        ids = np.empty((block_sizes.max(initial=0), len(bit_pos)), np.int32)
        for step_ids in ids:
            patterns = (
                sliding_words.take(bit_pos >> 3, mode="clip")
                << (bit_pos & 7).astype(np.uint32)
                >> (32 - self._width)
            )
            self.table.take(patterns, mode="clip", out=step_ids)
            bit_pos += self.lengths.take(step_ids)
        return to_list_array(
            ids.T[np.arange(len(ids)) < block_sizes[:, None]],
            sizes_to_offsets(n_tokens),
        )
