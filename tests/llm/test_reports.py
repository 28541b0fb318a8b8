"""Tests for the corpus reports and pipeline on the sample documents."""

import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from caseloom.llm import queries, queries_sql
from caseloom.llm.pieces import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id
from tests.llm.test_bpe import REFERENCE_ENCODING
from tests.llm.test_jaccard_join import reference_clusters
from tests.support import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def corpus(small_store, tmp_path_factory) -> str:
    """Write the sample corpus with edge-case documents appended and return its directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    table = pq.read_table(f"{small_store}/documents.parquet")
    edge_case_rows = [
        {"doc_id": len(table) + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(edge_case_rows, table.schema)]),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{small_store}/labels.parquet"), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read(data_dir, table_name="documents") -> list[dict]:
    return (
        pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.quality_verdicts, queries_sql.TEXT_COUNTS),
        (queries.repeated_spans, queries_sql.REPEATED_SPANS),
        (queries.license_notices, queries_sql.BASE_LICENSE_PHRASES),
    ],
    ids=["copies", "quality", "spans", "licences"],
)
def test_reports_match_reference_sql(spark, corpus, report, sql):
    expected = run_sql(sql, corpus)
    assert_same_table(
        report(spark, corpus).select(expected.column_names).toArrow(), expected
    )


def test_similar_documents_match_brute_force(spark, corpus):
    texts = [row["text"] for row in read(corpus)]
    assert collect_sorted_rows(
        queries.similar_documents(spark, corpus)
    ) == reference_clusters(texts, 3, 90)


def test_predicts_language_of_held_out_documents(spark, medium_store):
    predictions = collect_by_id(queries.predicted_languages(spark, medium_store))
    held_out = [
        row
        for row in read(medium_store)
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.99
    )


def test_token_digests_match_reference_tokenizers(spark, corpus):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER)))
    tokenizer.encode_special_tokens = True
    huffman_by_id = collect_by_id(queries.huffman_token_files(spark, corpus))
    bpe_by_id = collect_by_id(queries.bpe_round_trip(spark, corpus))
    offset = 0
    for doc_id, text in ((row["doc_id"], row["text"] or "") for row in read(corpus)):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert huffman_by_id[doc_id] == (
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        )
        offset, token_ids = offset + len(token_ids), REFERENCE_ENCODING.encode_ordinary(
            text
        )
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, token_ids)), text)
        )
        assert bpe_by_id[doc_id] == (doc_id, len(token_ids), *digests)


def test_mixture_is_one_and_a_half_times_corpus_size(spark, corpus):
    mixture_pdf = queries.source_mixture(spark, corpus).toArrow().to_pandas()
    source_stats = mixture_pdf.groupby("source", dropna=False).agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert (
        len(mixture_pdf) == len(read(corpus))
        and (mixture_pdf.taken <= 2 * mixture_pdf["size"]).all()
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mixture_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_each_pipeline_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    tokens_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    raw = read(corpus)
    lang_filtered, exact_deduped, near_deduped, mixed = (
        read(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        row in lang_filtered for row in raw if row["lang"] and len(row["text"]) > 50
    )
    assert all(
        row in raw and any(map(str.isalpha, row["text"])) for row in lang_filtered
    )
    assert exact_deduped == sorted(
        {row["text"]: row for row in reversed(lang_filtered)}.values(),
        key=lambda row: row["doc_id"],
    )
    clusters = reference_clusters([row["text"] for row in exact_deduped], 5, 80)
    assert (
        near_deduped
        == [
            row
            for row, (index, _, root, _) in zip(exact_deduped, clusters)
            if root == index
        ]
        != exact_deduped
    )
    assert {mixed.count(row) for row in near_deduped} == {0, 1, 2} and all(
        row in near_deduped for row in mixed
    )
    expected = [
        (row["doc_id"], REFERENCE_ENCODING.encode_ordinary(row["text"]), True)
        for row in mixed
    ]
    assert (
        collect_sorted_rows(tokens_df.select("doc_id", "ids", "round_trip")) == expected
    )


def test_pipeline_handles_empty_input(spark, corpus, tmp_path):
    pq.write_table(
        pq.read_table(f"{corpus}/documents.parquet").slice(0, 0),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
