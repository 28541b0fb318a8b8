"""Cached tokenization that encodes each distinct piece of text once.

Byte-level BPE tokenizers pre-tokenize a text with ``SPLIT_PATTERN`` and encode each match independently. Most matches
recur throughout a corpus, so texts are split at guaranteed match boundaries and only uncached pieces are encoded.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from caseloom.llm.arrays import to_binary_array, to_list_array, flatten_bytes

# Pre-tokenization pattern for the byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# These limits cap each worker's cache at about 150 MB.
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_BYTES = 48


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where a split changes no match: text boundaries, word ends and the last whitespace before a word."""
    non_space_lookup = np.arange(256) > 0x20
    non_space_lookup[list(MULTIBYTE_SPACE_LEAD_BYTES)] = False
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_offsets = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    space_offsets = space_offsets[non_space_lookup[data[1:][space_offsets]]]
    split_mask[space_offsets] = True
    # A space is part of the following match, but a newline is not.
    split_mask[1:][space_offsets[data[space_offsets] == ord("\n")]] = True
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)


def encode_by_pieces(
    texts: pa.Array, encode: Callable[[list[bytes]], list[bytes]], cache: dict
) -> pa.ListArray:
    """Return each text's token ids. ``encode`` maps the pieces missing from ``cache`` to packed 32-bit ids.

    A full cache evicts its newest entries, because frequent pieces tend to be inserted first.
    """
    data, text_offsets = flatten_bytes(texts)
    split_offsets = find_safe_split_offsets(data, text_offsets)
    dict_encoded = to_binary_array(data, split_offsets).dictionary_encode()
    pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    packed_ids = list(map(cache.get, pieces))
    cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
    if len(cache) > MAX_CACHED_PIECES:
        for _ in range(len(cache) - MAX_CACHED_PIECES * 3 // 4):
            cache.popitem()
    for index, ids in zip(
        cache_misses, encode([pieces[index] for index in cache_misses]), strict=True
    ):
        packed_ids[index] = ids
        if len(pieces[index]) <= MAX_CACHED_PIECE_BYTES:
            cache[pieces[index]] = ids
    id_bytes, piece_offsets = flatten_bytes(
        pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
    )
    return to_list_array(
        id_bytes.view(np.int32),
        piece_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
    )
