"""Divide-and-conquer byte-level BPE: encode each half of a string, then join the encodings as a monoid.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes,
because the first merge across a token boundary would also occur for that pair in isolation. A join therefore
re-encodes a window around the boundary and doubles it until the pairs at both edges pass this check. Tokens outside
the window are then final. Long runs without spaces take about O(n log n), whereas naive merging is quadratic.

Decoding needs no windows: token bytes are concatenated by tree reduction.
"""

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    enumerate_runs,
    flatten_bytes,
    map_column_chunks,
    cache_per_worker,
)
from caseloom.llm.columns import TEXT, with_struct_fields
from caseloom.llm.pieces import SPLIT_PATTERN, encode_by_pieces

LEAF_BYTES = 4
WINDOW_CACHE_SIZE = 1 << 17
HALF_CACHE_SIZE = 1 << 16
MAX_CACHED_HALF_BYTES = 8

Tokens = tuple[bytes, ...]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class TreeEncoder:
    """Divide-and-conquer BPE encoder. The ranked vocabulary must contain a token for every byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._merged = lru_cache(WINDOW_CACHE_SIZE)(self.merge)
        self._reduced = lru_cache(HALF_CACHE_SIZE)(self.reduce)
        self._known = {}

    def merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window with naive BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        tokens = [data[pos : pos + 1] for pos in range(len(data))]
        pair_ranks = [
            self.ranks.get(left + right, inf) for left, right in pairwise(tokens)
        ]
        while (min_rank := min(pair_ranks, default=inf)) < inf:
            pos = pair_ranks.index(min_rank)
            tokens[pos] += tokens.pop(pos + 1)
            del pair_ranks[pos]
            for pair_idx in range(max(pos - 1, 0), min(pos + 1, len(pair_ranks))):
                pair_ranks[pair_idx] = self.ranks.get(
                    tokens[pair_idx] + tokens[pair_idx + 1], inf
                )
        return tuple(tokens)

    def _stay_apart(self, left: Tokens, right: Tokens) -> bool:
        return (
            not left
            or not right
            or self._merged(left[-1] + right[0]) == (left[-1], right[0])
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two strings into the encoding of their concatenation."""
        if self._stay_apart(left, right):
            return left + right
        radius = 1
        while True:
            prefix, suffix = left[:-radius], right[radius:]
            window = self._merged(b"".join(left[-radius:] + right[:radius]))
            if self._stay_apart(prefix, window) and self._stay_apart(window, suffix):
                return prefix + window + suffix
            radius *= 2

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode both halves of a string and join them. Short halves recur often, so they are cached."""
        if len(data) <= LEAF_BYTES:
            return self._merged(data)
        middle = len(data) // 2
        encode_half = self._reduced if middle < MAX_CACHED_HALF_BYTES else self.reduce
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def _encode_piece(self, piece: bytes) -> bytes:
        tokens = []
        for match in self._split(piece.decode("utf-8", "surrogateescape")):
            data = match.encode("utf-8", "surrogateescape")
            tokens += (data,) if data in self.ranks else self.reduce(data)
        return array("i", [self.ranks[token] for token in tokens]).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text and return its token ids. A pre-token already in the vocabulary is not split."""
        return encode_by_pieces(
            texts, lambda pieces: list(map(self._encode_piece, pieces)), self._known
        )


def tree_concatenate(leaves: pa.Array, counts: np.ndarray) -> pa.BinaryArray:
    """Concatenate each run of ``counts`` leaves into one byte string by pairwise tree reduction.

    Adjacent leaves are contiguous in one buffer, so joining them drops the offset between them and copies no bytes.
    """
    data, offsets = flatten_bytes(leaves)
    while counts.max(initial=0) > 1:
        n_parents = (counts + 1) // 2
        tree_idx, parent_idx = enumerate_runs(n_parents)
        left_children = sizes_to_offsets(counts)[tree_idx] + 2 * parent_idx
        offsets = np.append(offsets[left_children], len(data))
        counts = n_parents
    return to_binary_array(data, offsets[sizes_to_offsets(counts)])


def _make_encode_fn(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte.")
    get_encoder = cache_per_worker(spark, TreeEncoder, dict(ranks))
    return lambda texts: get_encoder().encode(texts)


def _make_decode_fn(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
        pa.large_binary(),
    )
    broadcast_tokens = spark.sparkContext.broadcast(tokens)

    def decode(id_lists: pa.Array) -> pa.Array:
        leaves = broadcast_tokens.value.take(id_lists.flatten())
        if leaves.null_count:
            raise ValueError("An id is not in the vocabulary.")
        return tree_concatenate(
            leaves, id_lists.value_lengths().fill_null(0).to_numpy()
        )

    return decode


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without a shuffle. No special tokens are added.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicates are preserved and empty
    input yields empty output. Other columns are preserved, but an existing ``ids`` column is replaced.
    """
    return docs.withColumn(
        "ids",
        map_column_chunks(
            F.col(TEXT), _make_encode_fn(docs.sparkSession, ranks), "array<int>"
        ),
    )


def decode_ids(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    Null or empty arrays decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    return docs.withColumn(
        "decoded",
        map_column_chunks(
            F.col("ids"), _make_decode_fn(docs.sparkSession, ranks), "binary"
        ),
    )


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` so that each task uses one Python worker instead of two."""
    encode = _make_encode_fn(docs.sparkSession, ranks)
    decode = _make_decode_fn(docs.sparkSession, ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    return with_struct_fields(
        docs,
        map_column_chunks(
            F.col(TEXT), round_trip, "struct<ids: array<int>, decoded: binary>"
        ),
    )
