"""Substring deduplication on a compacted De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. An edge is *repeated* if it occurs in
multiple documents, and its *source* is its first occurrence. The steps are:

1. Separate out exact duplicates: each is a single path along its original.
2. Use minimizers, about one per four words, to find candidate ranges. These cover every repeated window.
3. Group the windows in those ranges into edges, and keep the repeated edges.
4. Join the edges on their nodes to compact them into non-branching paths. A path occurs in full wherever its first
   edge does, so a join on that edge finds each document's paths. Paths that are consecutive in both the document and
   their source are merged into a span.
5. Look up each span's source text, and remove the span only if the document's words match it exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.arrays import (
    enumerate_runs,
    flatten_lists,
    map_table_chunks,
    map_column_chunks,
    splitmix64,
)
from caseloom.llm.columns import DOC_ID, TEXT, let, with_struct_fields, split_words
from caseloom.llm.exact_dedup import mark_exact_duplicates
from caseloom.llm.joins import prefiltered_left_join, prefiltered_inner_join, stored
from caseloom.llm.words import find_words, window_hashes

# Two halves of a 128-bit hash.
EDGE_KEYS = ["edge_high", "edge_low"]

# A range (``stretch``) is packed into one integer: its start position, then this many low bits for its window count.
LENGTH_BITS = 8

# Maximum number of source spans extracted per row, regardless of how many documents repeat that source.
SPANS_PER_ROW = 64

OCCURRENCE_SCHEMA = (
    f"edge_high long, edge_low long, {DOC_ID} long, start int, next_word int"
)
SOURCE_KEYS = ["source_id", "source_start", "n_words"]
SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "n_words", "source_id", "source_start")]
)
DEDUP_RESULT_SCHEMA = (
    f"struct<{TEXT}: string, n_words: long, n_removed: long, "
    "spans: array<struct<start: long, n_words: long, source_id: long, source_start: long>>>"
)


def _compute_minimizers(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of consecutive windows that share a minimizer, the half-window with the lowest hash.

    Equal windows have equal minimizers. A minimizer that recurs within the chunk is known to be shared, so only its
    first range keeps it as the key and the other keys are salted. This limits skew to one row per key per chunk.
    """
    words = find_words(docs[TEXT])
    minimizer_width = (window + 1) // 2
    row_indices, positions = enumerate_runs(np.maximum(words.counts - window + 1, 0))
    hashes = window_hashes(
        words.hashes(),
        np.arange(len(words.starts) - minimizer_width + 1),
        minimizer_width,
    )
    min_hashes = hashes[: max(len(words.starts) - window + 1, 0)].copy()
    minimizer_offsets = np.zeros(len(min_hashes), np.uint8)
    for offset in range(1, window - minimizer_width + 1):
        shifted_hashes = hashes[offset : offset + len(min_hashes)]
        np.maximum(
            minimizer_offsets,
            (shifted_hashes < min_hashes) * np.uint8(offset),
            out=minimizer_offsets,
        )
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)
    window_starts = words.bounds[row_indices] + positions
    range_starts = np.flatnonzero(
        np.diff(window_starts + minimizer_offsets[window_starts], prepend=-1)
    )
    keys = min_hashes[window_starts[range_starts]]

    key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    duplicate_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(key_codes), prepend=-1) == 0
    )
    keys[duplicate_indices] ^= splitmix64(duplicate_indices)
    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            DOC_ID: docs[DOC_ID].take(row_indices[range_starts]),
            "stretch": positions[range_starts] << LENGTH_BITS
            | np.diff(range_starts, append=len(window_starts)),
            "shared": np.bincount(key_codes)[key_codes] > 1,
        }
    )


def find_candidate_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Return the ranges (``stretches``) whose minimizer occurs more than once in the corpus, grouped by ``doc_id``."""
    # Sort so that a retried task produces the same chunks.
    sorted_df = docs.sortWithinPartitions(DOC_ID, TEXT)
    schema = f"key long, {DOC_ID} long, stretch long, shared boolean"
    minimizers_df = map_table_chunks(
        sorted_df, partial(_compute_minimizers, window=window), schema
    )
    minimizers_df = minimizers_df.withColumn(
        "shared", F.col("shared") | (F.count("*").over(Window.partitionBy("key")) > 1)
    )
    return (
        minimizers_df.filter("shared")
        .groupBy(DOC_ID)
        .agg(F.collect_list("stretch").alias("stretches"))
    )


def _edge_occurrences(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words, (packed_ranges, offsets) = find_words(docs[TEXT]), flatten_lists(
        docs["stretches"]
    )
    range_indices, positions_in_range = enumerate_runs(
        packed_ranges & (1 << LENGTH_BITS) - 1
    )
    row_indices, positions = (
        enumerate_runs(np.diff(offsets))[0][range_indices],
        (packed_ranges >> LENGTH_BITS)[range_indices] + positions_in_range,
    )
    n_words_after = words.counts[row_indices] - positions - window
    # Rows with the same id receive each other's ranges, which may be out of bounds for their own text.
    row_indices, positions, n_words_after = (
        values[n_words_after >= 0] for values in (row_indices, positions, n_words_after)
    )
    hashes = words.hashes()
    window_starts = words.bounds[row_indices] + positions
    next_word_hashes = np.where(
        n_words_after > 0, hashes.take(window_starts + window, mode="clip"), 0
    )
    edge_columns = {
        name: window_hashes(hashes, window_starts, window, seed).view(np.int64)
        for seed, name in enumerate(EDGE_KEYS)
    }
    location_columns = {
        DOC_ID: docs[DOC_ID].take(row_indices),
        "start": positions.astype(np.int32),
    }
    return pa.record_batch(
        edge_columns
        | location_columns
        | {"next_word": next_word_hashes.astype(np.int32)}
    )


def find_repeated_edges(occurrences_df: DataFrame) -> DataFrame:
    """Return edges found in multiple documents, with their source, occurrence count and whether the next word varies."""
    edges_df = occurrences_df.groupBy(*EDGE_KEYS).agg(
        F.min(
            F.struct(
                F.col(DOC_ID).alias("source_id"), F.col("start").alias("source_start")
            )
        ).alias("source"),
        F.max(DOC_ID).alias("last_id"),
        F.count("*").alias("coverage"),
        (F.min("next_word") != F.max("next_word")).alias("forks"),
    )
    return edges_df.filter("source.source_id < last_id").select(
        *EDGE_KEYS, "source.*", "coverage", "forks"
    )


def compact_paths(edges_df: DataFrame) -> DataFrame:
    """Return the first edge, source and ``n_edges`` of each maximal non-branching path.

    A path continues through a node if the incoming edge doesn't fork and the outgoing edge has the same coverage, so
    no other edge leads into it. The two edges then always occur together, and the node can be keyed by its source.
    """
    incoming_df = edges_df.selectExpr(
        "source_id",
        "source_start + 1 AS source_start",
        "if(forks, 0, coverage) AS arriving",
    )
    nodes_df = edges_df.join(incoming_df, ["source_id", "source_start"], "full")
    junctions_df = nodes_df.filter("NOT coverage <=> arriving")
    next_junction = F.lead("source_start").over(
        Window.partitionBy("source_id").orderBy("source_start")
    )
    paths_df = junctions_df.withColumn(
        "n_edges", next_junction - F.col("source_start")
    ).filter("coverage > 0 AND n_edges > 0")
    return paths_df.select(*EDGE_KEYS, "source_id", "source_start", "n_edges")


def _find_candidate_spans(
    occurrences_df: DataFrame, paths_df: DataFrame, window: int
) -> DataFrame:
    """Merge consecutive paths from an earlier document into spans, with ``SOURCE_KEYS`` and ``starts`` per document."""
    # Both sides come directly from a shuffle, so adaptive query execution can split a skewed edge key across tasks.
    matches_df = prefiltered_inner_join(occurrences_df, paths_df, EDGE_KEYS).filter(
        F.col("source_id") < F.col(DOC_ID)
    )
    matches_df = matches_df.withColumn(
        "shift", F.col("start") - F.col("source_start")
    ).repartition(DOC_ID)
    cumulative_edges = F.sum("n_edges").over(
        Window.partitionBy(DOC_ID, "source_id", "shift").orderBy("start")
    )
    matches_df = matches_df.select(
        DOC_ID, "source_id", "shift", "start", "n_edges"
    ).distinct()
    # Gaps and islands: the number of edges skipped so far is constant within a span.
    matches_df = matches_df.withColumn(
        "skipped", F.col("start") + F.col("n_edges") - cumulative_edges
    )
    spans = matches_df.groupBy(DOC_ID, "source_id", "shift", "skipped")
    spans = spans.agg(
        F.min("start").alias("start"), (F.sum("n_edges") + window - 1).alias("n_words")
    )
    spans = spans.withColumn("source_start", F.col("start") - F.col("shift"))
    return spans.groupBy(DOC_ID, *SOURCE_KEYS).agg(
        F.collect_list("start").alias("starts")
    )


def _with_source_words(spans_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each distinct source span (``SOURCE_KEYS``) with its space-separated ``words``."""
    span_number = F.row_number().over(
        Window.partitionBy("source_id").orderBy(*SOURCE_KEYS)
    )
    source_spans_df = (
        spans_df.select(*SOURCE_KEYS)
        .distinct()
        .withColumn("row", F.ceil(span_number / SPANS_PER_ROW))
    )
    source_spans_df = source_spans_df.groupBy("source_id", "row").agg(
        F.collect_list(F.struct(*SOURCE_KEYS)).alias("sources")
    )

    def add_span_words(words: Column, span: Column) -> Column:
        span_words = F.slice(words, span["source_start"] + 1, span["n_words"])
        return span.withField("words", F.concat_ws(" ", span_words))

    spans_with_words = let(
        split_words(F.col(TEXT)),
        lambda words: F.transform("sources", partial(add_span_words, words)),
    )
    return prefiltered_inner_join(
        docs, stored(source_spans_df.withColumnRenamed("source_id", DOC_ID)), [DOC_ID]
    ).select(F.inline(spans_with_words))


def _verify_spans(
    doc_words: list[bytes], candidates: list[dict]
) -> list[tuple[int, int, int, int]]:
    """Return the candidate spans where the document's words exactly match the source."""
    spans = set()
    for candidate in candidates:
        source_words = candidate["words"].encode().split()
        n_words = candidate["n_words"]
        for start in candidate["starts"]:
            if (
                len(source_words) == n_words
                and doc_words[start : start + n_words] == source_words
            ):
                spans.add(
                    (start, n_words, candidate["source_id"], candidate["source_start"])
                )
    return sorted(spans)


def _remove_verified_spans(docs: pa.StructArray, window: int) -> pa.StructArray:
    """Remove the words of verified spans and exact duplicates, along with their trailing whitespace."""
    texts, candidates, original_ids = docs.flatten()
    words = find_words(texts)
    cleaned_texts = texts.cast(pa.large_binary()).to_pylist()
    n_words = words.counts
    n_removed = np.zeros(len(docs), np.int64)
    spans = [[] for _ in cleaned_texts]
    has_candidates, is_duplicate = (
        column.is_valid().to_numpy(zero_copy_only=False)
        for column in (candidates, original_ids)
    )
    for row in np.flatnonzero((has_candidates | is_duplicate) & (n_words >= window)):
        if is_duplicate[row]:
            spans[row] = [(0, n_words[row], original_ids[row].as_py(), 0)]
        else:
            spans[row] = _verify_spans(
                cleaned_texts[row].split(), candidates[row].as_py()
            )
        is_removed = np.zeros(n_words[row], bool)
        for start, length, _, _ in spans[row]:
            is_removed[start : start + length] = True
        word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        text_bytes = np.frombuffer(cleaned_texts[row].lstrip(), np.uint8)
        remaining_bytes = text_bytes[
            np.repeat(
                ~is_removed,
                np.diff(word_starts, append=word_starts[0] + len(text_bytes)),
            )
        ]
        cleaned_texts[row], n_removed[row] = (
            cleaned_texts[row][: -len(text_bytes)] + remaining_bytes.tobytes(),
            is_removed.sum(),
        )
    fields = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words,
        n_removed,
        pa.array(spans, pa.list_(SPAN_TYPE)),
    ]
    return pa.StructArray.from_arrays(fields, [TEXT, "n_words", "n_removed", "spans"])


def _collect_candidate_spans(
    docs: DataFrame, originals_df: DataFrame, window: int
) -> DataFrame:
    """Collect, per ``doc_id`` in ``originals_df``, the candidate spans from earlier documents and their source words."""
    candidate_docs_df = stored(
        prefiltered_inner_join(
            docs, stored(find_candidate_ranges(originals_df, window)), [DOC_ID]
        )
    )
    occurrences_df = map_table_chunks(
        candidate_docs_df, partial(_edge_occurrences, window=window), OCCURRENCE_SCHEMA
    )
    paths_df = stored(compact_paths(stored(find_repeated_edges(occurrences_df))))
    spans_df = stored(_find_candidate_spans(occurrences_df, paths_df, window))
    spans_with_words_df = spans_df.join(
        _with_source_words(spans_df, candidate_docs_df.select(DOC_ID, TEXT)).hint(
            "merge"
        ),
        SOURCE_KEYS,
    )
    return spans_with_words_df.groupBy(DOC_ID).agg(
        F.collect_list(F.struct(*SOURCE_KEYS, "starts", "words")).alias("claims")
    )


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and the removed ``spans`` with
    their sources, as zero-based word offsets. Matching uses the input text, and repeats within one document are kept.

    Null, empty and short texts, and rows with a null id, are returned unchanged. Duplicate rows get the same result
    and never count as each other's source. If different texts share an id, only verified repeats are removed, but some
    may be missed. Other columns are ignored, and an empty input produces an empty result.
    """
    if not 1 <= window < 1 << LENGTH_BITS:
        raise ValueError(f"A window has from 1 to {(1 << LENGTH_BITS) - 1} words.")
    docs = docs.select(F.col(DOC_ID).cast("long"), TEXT)
    hashed_df = docs.withColumn("content", F.xxhash64(TEXT))
    join_keys = [DOC_ID, "content"]
    duplicates_df = mark_exact_duplicates(docs.dropna()).filter(
        F.col("keep_id") < F.col(DOC_ID)
    )
    duplicates_df = stored(
        duplicates_df.select(
            DOC_ID, F.xxhash64(TEXT).alias("content"), "keep_id"
        ).distinct()
    )
    originals_df = (
        prefiltered_left_join(hashed_df.dropna(), duplicates_df, join_keys)
        .filter("keep_id IS NULL")
        .select(DOC_ID, TEXT)
    )

    original_id_by_hash = F.map_from_entries(
        F.collect_list(F.struct("content", "keep_id"))
    )
    duplicate_lookup_df = duplicates_df.groupBy(DOC_ID).agg(
        original_id_by_hash.alias("copy_of")
    )
    edits_df = stored(
        _collect_candidate_spans(docs, originals_df, window).join(
            duplicate_lookup_df, DOC_ID, "full"
        )
    )
    input_struct = F.struct(
        TEXT, "claims", F.try_element_at("copy_of", F.xxhash64(TEXT)).alias("original")
    )
    result_struct = map_column_chunks(
        input_struct,
        partial(_remove_verified_spans, window=window),
        DEDUP_RESULT_SCHEMA,
    )
    return with_struct_fields(
        prefiltered_left_join(docs, edits_df, [DOC_ID]), result_struct
    ).drop("claims", "copy_of")
