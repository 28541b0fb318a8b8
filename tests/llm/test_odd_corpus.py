"""Tests for all reports and pipeline stages with nulls, duplicate rows and internal column name collisions."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseloom.functions.sql import create_local_df
from caseloom.llm import queries
from tests.llm.corpus import make_documents_df, replace_random_words, make_random_text
from tests.support import collect_sorted_rows, running_ahead

TEXT = make_random_text(1, 200)
OTHER = make_random_text(2, 80)
ROWS = [
    *[(1, TEXT, "xx", "web")] * 3,
    (2, TEXT, None, None),
    (3, replace_random_words(TEXT, 1, 1), "xx", "web"),
    (None, OTHER, "xx", None),
    (4, make_random_text(3, 30_000), None, "books"),
    (5, None, "xx", "web"),
    (6, "", None, None),
    (7, "12 ?!", "xx", "books"),
]
IDS = [None, 1, 1, 1, 2, 3, 4, 5, 6, 7]

CONFLICTING_COLUMN_NAMES = """
    _2 _bits _copies _dropped _identity _record _salt _slot content copies decoded hash held_out identity ids keep_id
    kept key lang_pred language n_rows n_tokens n_words round_trip salt score size start target weight
""".split()

REPORTS = [
    queries.repeated_spans,
    queries.similar_documents,
    queries.source_mixture,
    queries.exact_copies,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.huffman_token_files,
    queries.license_notices,
    queries.bpe_round_trip,
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd_corpus"))
    docs_df = make_documents_df(spark, ROWS, "lang string, source string")
    docs_df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_local_df(
        spark, [(1, 1), (1, 1), (None, 0), (3, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


@pytest.fixture(scope="module")
def result_of(spark, corpus):
    """Yield a function that returns the collected rows for a report function or stage name."""

    def run_job(job) -> list:
        docs_df = queries.read_documents(spark, corpus)
        return (
            STAGES[job](spark, docs_df, corpus) if job in STAGES else job(spark, corpus)
        ).collect()

    with running_ahead(run_job, [*REPORTS, *STAGES]) as get_result:
        yield get_result


def sorted_doc_ids(rows: list) -> list:
    return sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0)


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_row_per_input_row(result_of, report):
    assert sorted_doc_ids(result_of(report)) == IDS


def test_source_size_includes_duplicate_rows(result_of):
    rows = result_of(queries.source_mixture)
    assert all(
        row.source_size
        == sum(other.size for other in rows if other.source == row.source)
        for row in rows
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [None, 1, 1, 1, 2, 3, 4]),
        ("exact_dedup", [None, 1, 3, 4, 5, 7]),
        ("jaccard_join", [None, 1, 1, 1, 4, 5, 6, 7]),
    ],
)
def test_filter_stage_keeps_expected_rows(result_of, stage, kept):
    assert sorted_doc_ids(result_of(stage)) == kept


def test_mixing_doubles_small_sources_and_drops_empty_texts(result_of):
    small_source_rows = [
        row for row in result_of("source_mixing") if row.source != "books"
    ]
    assert sorted_doc_ids(small_source_rows) == [None, None, *[1] * 6, 2, 2, 3, 3]


@pytest.mark.parametrize("stage", list(STAGES)[:-1])
def test_stage_preserves_columns_and_values(spark, corpus, result_of, stage):
    docs_df = queries.read_documents(spark, corpus)
    assert {tuple(row.asDict()) for row in result_of(stage)} == {tuple(docs_df.columns)}
    assert set(result_of(stage)) <= set(collect_sorted_rows(docs_df))


def test_bpe_stage_encodes_every_row(result_of):
    rows = result_of("bpe_encoding")
    assert sorted_doc_ids(rows) == IDS and all(
        row.round_trip and row.n_tokens == len(row.ids) for row in rows
    )
    assert sorted_doc_ids([row for row in rows if not row.ids]) == [5, 6]
