"""Per-document reports that each apply one operator to the ``documents`` table in a data directory."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.arrays import flatten_lists, map_column_chunks
from caseloom.llm.bpe import encode_and_decode, read_ranks
from caseloom.llm.columns import DOC_ID, TEXT, normalize_whitespace, text_or_empty
from caseloom.llm.exact_dedup import mark_exact_duplicates
from caseloom.llm.jaccard_join import cluster_near_duplicates
from caseloom.llm.joins import stored
from caseloom.llm.language_id import identify_languages, fit_language_profiles
from caseloom.llm.license_rules import BASE_RULES
from caseloom.llm.licenses import scan_licenses
from caseloom.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mixture,
)
from caseloom.llm.pieces import resolve_tokenizer_path
from caseloom.llm.quality import apply_quality_rules, learn_quality_rules
from caseloom.llm.substring_dedup import remove_repeated_spans
from caseloom.llm.text_statistics import with_text_statistics
from caseloom.llm.token_files import read_token_files, write_token_files
from caseloom.workspace import resolve_output_folder

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 0

# Standard mixture: weights are assigned to sources round-robin, with a budget of 1.5x the corpus and at most two epochs.
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_SHARE = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def standard_mixture(docs: DataFrame) -> DataFrame:
    """Compute the number of copies of each document in the standard mixture."""
    sizes_df = compute_document_sizes(docs)
    return plan_mixture(
        sizes_df,
        assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        MIXTURE_SHARE,
        MAX_EPOCHS,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    marked_df = mark_exact_duplicates(read_documents(spark, data_dir), keep="largest")
    return marked_df.select(
        DOC_ID,
        "keep_id",
        "group_size",
        "kept",
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on a 75% training split and predict the language of every document."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col(DOC_ID).cast("string")) % 4 == 2
    )
    return identify_languages(
        docs, fit_language_profiles(docs.filter("NOT held_out"))
    ).select(DOC_ID, "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the ``labels`` table, apply them to every document and report any rejecting rule."""
    stats_df = stored(
        with_text_statistics(read_documents(spark, data_dir).select(DOC_ID, TEXT)).drop(
            TEXT
        )
    )
    rules = learn_quality_rules(
        stats_df, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(stats_df, rules).select(
        DOC_ID, *count_columns, "base_failed", "kept", "rejected_by"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and report a hash of the remaining words."""
    deduped_df = remove_repeated_spans(read_documents(spark, data_dir), window=13)
    return deduped_df.select(
        DOC_ID,
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count at 90% Jaccard similarity of three-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir), width=3, percent=90)


def _format_labels(matches: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.array_distinct(matches["label"])))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of base rule matches in each document, and the licenses detected by the full rule set."""
    scanned_df = scan_licenses(read_documents(spark, data_dir).select(DOC_ID, TEXT))
    base_matches = F.filter("matches", lambda match: match["rule"] < len(BASE_RULES))
    return scanned_df.select(
        DOC_ID,
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(F.concat(base_matches, "detections")).alias("labels"),
        "score",
    )


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(lists)
    little_endian = ids.astype("<u4")
    return pa.array(
        [zlib.crc32(little_endian[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )


def huffman_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids as Huffman-coded files, read them back, and report each document's offset and checksum."""
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_files(
        read_documents(spark, data_dir),
        tokens_dir,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    checksum = map_column_chunks(F.col("ids"), _crc32_of_ids, "long")
    return read_token_files(spark, tokens_dir).select(
        DOC_ID, "start", "n_tokens", checksum.alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text with the multilingual vocabulary, and report hashes of the ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return encode_and_decode(read_documents(spark, data_dir), ranks).select(
        DOC_ID,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mixture samples from each document. Duplicate rows are each reported."""
    n_sampled_words = F.col("size") * F.col("copies")
    plan_df = standard_mixture(read_documents(spark, data_dir))
    plan_df = plan_df.withColumn("repeat", F.explode(F.sequence(F.lit(1), "n_rows")))
    return plan_df.select(
        DOC_ID,
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "copies",
        "source",
    )
