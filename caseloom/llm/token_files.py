"""Read and write token ids as Huffman-coded files.

A token folder holds ``manifest.json``, which is written last, and ``shards/``, whose files are sorted by ``doc_id``:

=============  ===========================================================================================
manifest       ``code_lengths`` by token id, ``block_tokens``, and ``shard_starts`` (global token offsets)
``shard``      the index of the document's shard
``offset``     the token offset of the document within its shard
``n_tokens``   the document's token count, including the end token
``bits``       the tokens' canonical Huffman codes, most significant bit first
checkpoints    the bit offset of every ``block_tokens``-th token, so each block decodes independently
=============  ===========================================================================================

Parquet is only a container for these records, used for Spark's commit protocol and file system support.
"""

import json
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    chunks,
    flatten_bytes,
    flatten_lists,
    map_table_chunks,
    map_column_chunks,
    cache_per_worker,
)
from caseloom.llm.columns import DOC_ID, TEXT
from caseloom.llm.huffman import HuffmanCode, limited_code_lengths
from caseloom.llm.pieces import encode_by_pieces
from caseloom.sources import files
from caseloom.workspace import create_scratch_folder

RECORD_SCHEMA = (
    f"{DOC_ID} long, shard int, n_tokens long, bits binary, checkpoints array<long>"
)

TOKENS_PER_SHARD = 1 << 27


def _splits_by_pattern(config: dict) -> bool:
    """Return whether the tokenizer's only preprocessing step is splitting on the byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


class _Tokenizer:
    """Wrapper around ``tokenizers.Tokenizer`` that encodes batches of texts without truncation."""

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self._known = {} if _splits_by_pattern(json.loads(tokenizer_json)) else None
        vocabulary = self._library.get_vocab()
        # Byte-level tokens use one character per byte.
        self._n_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        (encoding,) = self._library.encode_batch_fast(
            [list(map(bytes.decode, pieces))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        offsets = np.searchsorted(
            sizes_to_offsets(self._n_bytes[ids]),
            sizes_to_offsets(np.fromiter(map(len, pieces), np.int64)),
        )
        return (
            to_binary_array(ids.view(np.uint8), 4 * offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text has no tokens."""
        if self._known is not None:
            return encode_by_pieces(texts, self._encode_pieces, self._known)
        encodings = (
            self._library.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _tokenize_and_materialize(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return ``doc_id`` and binary ``ids`` with ``end_id`` appended, materialized because tokenizing is expensive."""
    spark = docs.sparkSession
    get_tokenizer = cache_per_worker(spark, _Tokenizer, tokenizer_json)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(get_tokenizer().encode(texts))
        ids_with_end = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return to_binary_array(
            ids_with_end.view(np.uint8),
            (offsets + np.arange(len(offsets))) * id_dtype.itemsize,
        )

    path = f"{create_scratch_folder(spark)}/ids"
    tokens_df = docs.select(
        F.col(DOC_ID).cast("long"),
        map_column_chunks(F.make_valid_utf8(TEXT), tokenize, "binary").alias("ids"),
    )
    tokens_df.write.parquet(path, compression="zstd")
    return spark.read.schema(tokens_df.schema).parquet(path)


def _count_ids(tokens_df: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id across all documents. Each task emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for ids in (chunk for batch in batches for chunk in chunks(batch["ids"])):
            counts += np.bincount(
                flatten_bytes(ids)[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = np.zeros(vocab_size, np.int64)
    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    for token_id, total in partial_counts_df.groupBy("id").sum("count").collect():
        totals[token_id] = total
    return totals


def _compute_shard_boundaries(docs: DataFrame, n_shards: int) -> np.ndarray:
    """Return the inclusive upper ``doc_id`` bound of every shard except the last.

    Unlike the sampling pass of a range shuffle, this does not trigger Huffman encoding.
    """
    quantiles = [i / n_shards for i in range(1, n_shards + 1)]
    (boundaries,) = docs.select(
        F.percentile_approx(DOC_ID, quantiles, max(10_000, 10 * n_shards))
    ).first()
    return np.unique(np.array(boundaries or [], np.int64))[:-1]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 128,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new token folder.

    The Huffman code is built from corpus-wide token counts, and tokens are encoded before the shuffle and sort.
    Special token strings in the input are treated as ordinary text.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first, and rows with duplicate ids
    are all written, ordered by ``bits``. Other columns are ignored. Empty input gives a valid folder with no documents.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)
    docs = _tokenize_and_materialize(docs, tokenizer_json, end_id, id_dtype)
    counts = _count_ids(docs, vocab_size, id_dtype)
    code_lengths = limited_code_lengths(counts, max_bits)
    get_codec = cache_per_worker(spark, HuffmanCode, code_lengths, block_tokens)
    n_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(counts.sum()) // TOKENS_PER_SHARD,
    )
    boundaries = _compute_shard_boundaries(docs, n_shards)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(batch["ids"])
        token_ids = to_list_array(data.view(id_dtype), offsets // id_dtype.itemsize)
        shards = np.searchsorted(
            boundaries, batch[DOC_ID].fill_null(-(1 << 63)).to_numpy()
        ).astype(np.int32)
        columns = [
            batch[DOC_ID],
            shards,
            token_ids.value_lengths().cast(pa.int64()),
            *get_codec().pack(token_ids),
        ]
        return pa.record_batch(
            columns, [DOC_ID, "shard", "n_tokens", "bits", "checkpoints"]
        )

    running_window = (
        Window.partitionBy("shard")
        .orderBy(DOC_ID, "bits")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    records_df = map_table_chunks(docs, encode, RECORD_SCHEMA).repartitionById(
        len(boundaries) + 1, "shard"
    )
    records_df = records_df.withColumn(
        "offset", F.sum("n_tokens").over(running_window) - F.col("n_tokens")
    )
    records_df.write.parquet(f"{folder}/shards", compression="none")

    shard_sizes = dict(
        _read_records(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    shard_starts = list(
        accumulate(
            (shard_sizes.get(shard, 0) for shard in range(len(boundaries))), initial=0
        )
    )
    manifest = {
        "block_tokens": block_tokens,
        "shard_starts": shard_starts,
        "code_lengths": code_lengths.tolist(),
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{RECORD_SCHEMA}, offset long").parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder into ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    get_codec = cache_per_worker(
        spark,
        HuffmanCode,
        np.array(manifest["code_lengths"], np.uint8),
        manifest["block_tokens"],
    )

    def decode(records: pa.Array) -> pa.Array:
        bits, checkpoints, n_tokens = records.flatten()
        return get_codec().unpack(bits, checkpoints, n_tokens.to_numpy())

    shard_starts = F.from_json(
        F.lit(json.dumps(manifest["shard_starts"])), "array<long>"
    )
    return _read_records(spark, folder).select(
        DOC_ID,
        (shard_starts[F.col("shard")] + F.col("offset")).alias("start"),
        "n_tokens",
        map_column_chunks(
            F.struct("bits", "checkpoints", "n_tokens"), decode, "array<int>"
        ).alias("ids"),
    )
