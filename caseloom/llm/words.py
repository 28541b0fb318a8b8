"""Hash the words and word n-grams in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caseloom.llm.arrays import (
    sizes_to_offsets,
    enumerate_runs,
    flatten_bytes,
    splitmix64,
)


@dataclass(frozen=True)
class WordOffsets:
    """Word i is ``data[starts[i]:ends[i]]``, and text t has the words from ``bounds[t]`` up to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_blocks = (self.ends - self.starts + 7) >> 3
        word_indices, block_indices = enumerate_runs(n_blocks)
        byte_offsets = self.starts[word_indices] + 8 * block_indices
        remaining_bytes = (self.ends[word_indices] - byte_offsets).astype(np.uint64)
        blocks = uint64_view[byte_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            splitmix64(splitmix64(remaining_bytes) ^ blocks),
            sizes_to_offsets(n_blocks)[:-1],
        )


def find_words(texts: pa.Array) -> WordOffsets:
    """Return the offsets of words delimited by ASCII whitespace. A null text has no words."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordOffsets(data, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-word n-gram at each start. Different seeds give unrelated hashes."""
    sums = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(width) + (seed << 32)) | 1
    ):
        sums += word_hashes[offset : offset + len(sums)] * multiplier
    return splitmix64(sums[starts])
