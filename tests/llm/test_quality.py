"""Tests for text statistics and learned quality rules."""

import random
from collections import Counter

from pyspark.sql import functions as F

from caseloom.functions.sql import create_local_df
from caseloom.llm.decision_list import first_matching_rule, learn_decision_list
from caseloom.llm.quality import apply_quality_rules, learn_quality_rules
from caseloom.llm.text_statistics import with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    split_on_whitespace,
)
from tests.support import physical_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_without_shuffle_or_python_udf(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n \n \na b c\na b c\r\n<#>",
        make_random_text(1, 300, "a"),
        make_random_text(2, 20_000, "ab"),
    ]
    docs_df = create_local_df(
        spark,
        [(*row, "clash") for row in enumerate(texts)],
        "doc_id long, text string, n_words string",
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts_df = with_text_statistics(docs_df).select("doc_id", *count_columns)
    assert collect_sorted_rows(counts_df) == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert "Exchange" not in physical_plan(counts_df) and "Python" not in physical_plan(
        counts_df
    )


def test_recovers_conjunction_and_second_rule_from_noisy_labels(spark):
    rng = random.Random(0)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(4000)]
    true_labels = [(x > 0.6 and y < 0.4) or z < 0.1 for x, y, z in points]
    noisy_labels = [label ^ (rng.random() < 0.03) for label in true_labels]
    rows = [
        (*points[i], true_labels[i], noisy_labels[i], i % 2) for i in range(len(points))
    ]
    examples_df = create_local_df(
        spark,
        rows,
        "x double, y double, z double, truth boolean, label boolean, half int",
    )
    rules = learn_decision_list(
        examples_df.filter("half = 0"), ["x", "y", "z"], F.col("label")
    )
    rule_features = {
        frozenset(condition.statistic for condition in rule.conditions)
        for rule in rules[:2]
    }
    assert rule_features == {frozenset("xy"), frozenset("z")}
    assert (
        examples_df.filter("half = 1")
        .filter(first_matching_rule(rules).isNotNull() != F.col("truth"))
        .count()
        < 40
    )


def test_learned_rules_reject_unlabelled_corrupted_text_and_keep_clean_text(spark):
    # Deliberately corrupted synthetic texts.
    transforms = [str, str.upper, lambda text: text.replace(" ", " | "), str]
    rows = [
        (doc_id, transforms[doc_id % 4](make_random_text(doc_id, 60 + doc_id)))
        for doc_id in range(80)
    ]
    rows += [
        (100, None),
        (101, "too short"),
        (102, "again " * 90),
        (None, rows[0][1]),
        rows[0],
    ]
    labels = [(doc_id, int(doc_id % 4 in (0, 3))) for doc_id in range(48)] + [
        (None, 0),
        (60, None),
        (1, 0),
    ]
    stats_df = with_text_statistics(make_documents_df(spark, rows))
    result_df = apply_quality_rules(
        stats_df,
        learn_quality_rules(stats_df, create_local_df(spark, labels, LABELS_SCHEMA)),
    )
    clean_ids = [(doc_id,) for doc_id in range(80) if doc_id % 4 in (0, 3)]
    assert collect_sorted_rows(result_df.filter("kept").select("doc_id")) == [
        (None,),
        (0,),
        *clean_ids,
    ]
    assert collect_sorted_rows(result_df.filter("base_failed").select("doc_id")) == [
        (100,),
        (101,),
        (102,),
    ]


def test_learns_no_rules_without_labels_or_rows(spark):
    for rows in ([], [(1, make_random_text(1, 60))]):
        stats_df = with_text_statistics(make_documents_df(spark, rows))
        assert (
            learn_quality_rules(stats_df, create_local_df(spark, [], LABELS_SCHEMA))
            == []
        )
        assert apply_quality_rules(stats_df, []).filter("kept").count() == len(rows)
