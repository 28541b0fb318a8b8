"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from caseloom.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    make_random_text,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows


def reference_substring_dedup(
    texts_by_id: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen_ngrams, deduped_by_id = set(), {}
    for doc_id in sorted(texts_by_id):
        words = split_on_whitespace(texts_by_id[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        deduped_by_id[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen_ngrams.update(ngrams)
    return deduped_by_id


@pytest.mark.parametrize("window", [2, 13])
def test_dedup_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, many_tasks, window
):
    rng = random.Random(window)
    passage = make_random_text(0, 40)
    long_text = make_random_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 30),
        "la " * 200,
        "la " * 13,
        "la di " * 50,
        "di\tla\n" * 9,
    ]
    texts += [
        f"{make_random_text(n, n)}\n{passage[: rng.randint(40, 300)]} {make_random_text(n + 99, 3)}"
        for n in range(2, 30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 120))) for _ in range(40)]
    texts = dict(zip(rng.sample(range(-50, 1 << 40), len(texts)), texts))
    actual = collect_by_id(
        remove_repeated_spans(make_documents_df(spark, texts.items()), window)
    )
    assert {
        doc_id: split_on_whitespace(row.text) for doc_id, row in actual.items()
    } == reference_substring_dedup(texts, window)
    for doc_id, row in actual.items():
        words = split_on_whitespace(texts[doc_id])
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(split_on_whitespace(row.text)),
        )
        assert row.n_removed or row.text == texts[doc_id]
        for start, n_words, source_id, source_start in row.spans:
            assert source_id < doc_id
            assert (
                words[start:][:n_words]
                == split_on_whitespace(texts[source_id])[source_start:][:n_words]
            )


def test_shared_passage_is_one_span_and_null_and_duplicate_ids_are_handled(spark):
    passage = make_random_text(3, 60)
    rows = [
        (1, f"one {passage}"),
        (1, f"one {passage}"),
        (2, f"a\nb {passage}\nend"),
        (2, f"a\nb {passage}\nend"),
    ]
    rows += [(None, passage), (2, "another text under the same id")]
    deduped_df = remove_repeated_spans(
        make_documents_df(spark, [(*row, 0, 0) for row in rows], "spans int, start int")
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "text", "spans")) == [
        (None, passage, []),
        *[(1, f"one {passage}", [])] * 2,
        *[(2, "a\nb end", [(2, 60, 1, 1)])] * 2,
        (2, "another text under the same id", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0
