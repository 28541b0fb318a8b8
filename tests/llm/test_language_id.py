"""Tests for language identification."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caseloom.llm import language_id
from caseloom.llm.language_id import (
    compute_text_profiles,
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
    trigram_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"first": "abcdef", "second": "defghi", "greek": "αβγδεζ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_random_text(seed, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    rows += [(6, None, "none"), (7, "123", "digits"), (8, "xyz", None)]
    return fit_language_profiles(make_documents_df(spark, rows, "lang string"))


def test_profile_is_weighted_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language_id, "TRIGRAMS_PER_BLOCK", 16)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for text, profile in zip(texts, compute_text_profiles(pa.array(texts), 128)):
        code_points = [
            ord(char.lower()[0] if char.isalpha() else " ") for char in f" {text} "
        ]
        counts = Counter(
            trigram
            for trigram in zip(code_points, code_points[1:], code_points[2:])
            if trigram[1] != ord(" ")
        )
        expected = sum(
            round(n**0.5) * trigram_vectors(np.array([trigram]), 128)[0]
            for trigram, n in counts.items()
        )
        np.testing.assert_array_equal(profile, expected)


def test_trigram_vectors_are_order_sensitive():
    forward, backward = trigram_vectors(np.array([[97, 98, 99], [99, 98, 97]]), 2048)
    assert abs(forward @ backward) / 2048 < 0.1


def test_classifies_unseen_texts_and_marks_texts_without_letters_undetermined(
    spark, model
):
    assert model.languages == ("first", "greek", "second")
    texts = [
        make_random_text(99, 20, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    texts += [
        make_random_text(1, 40, "abcdef") + " " + make_random_text(2, 30_000, "αβγδεζ"),
        None,
        "",
        "12 ?!",
    ]
    docs = make_documents_df(
        spark, [(*row, "old") for row in enumerate(texts)], "score string"
    )
    predictions = collect_by_id(identify_languages(docs, model))
    assert [predictions[doc_id].lang_pred for doc_id in range(7)] == [
        *ALPHABETS,
        "greek",
        "und",
        "und",
        "und",
    ]
    assert all(
        (0.3 < row.score <= 1) if row.lang_pred != "und" else row.score == 0
        for row in predictions.values()
    )


def test_filter_drops_unknown_scripts_and_keeps_duplicate_rows(spark, model):
    known_text = make_random_text(5, 50, "abcdef")
    docs = make_documents_df(
        spark,
        [
            (1, known_text),
            (1, known_text),
            (None, known_text),
            (2, make_random_text(5, 50, "жзиклм")),
            (3, None),
        ],
    )
    assert collect_sorted_rows(filter_known_languages(docs, model)) == [
        (None, known_text),
        (1, known_text),
        (1, known_text),
    ]


def test_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    rows = [
        (1, "some text", None),
        (2, "12 漢字", None),
        (3, "12 ?!", None),
        (4, "", None),
        (5, None, None),
    ]
    docs = make_documents_df(spark, rows, "lang string")
    assert (
        collect_sorted_rows(filter_known_languages(docs, fit_language_profiles(docs)))
        == rows[:2]
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    model = fit_language_profiles(empty_df)
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), model)
    ) == [(1, "text", "und", 0.0)]
    assert identify_languages(empty_df, model).count() == 0
