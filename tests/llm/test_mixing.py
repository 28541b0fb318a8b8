"""Tests for mixing sources according to target weights."""

import random

import pytest

from caseloom.functions.sql import create_local_df
from caseloom.llm import mixing
from caseloom.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mixture,
    apply_mixture_plan,
)
from tests.llm.corpus import make_documents_df
from tests.support import collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, rows):
    doc_rows = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(rows)
    ]
    return make_documents_df(spark, doc_rows, "source string")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes_df = compute_document_sizes(
        make_sized_documents(
            spark, [(source, 1) for source in ["b", None, "", "😀", "B", "Ａ"]]
        )
    )
    assert dict(assign_cyclic_weights(sizes_df, [3, 1, 2]).collect()) == {
        "": 3,
        "B": 1,
        "b": 2,
        "Ａ": 3,
        "😀": 1,
        None: 2,
    }


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes_df = compute_document_sizes(
        make_sized_documents(
            spark,
            [("tiny", 10), ("small", 190), ("big", 400), (None, 400), ("void", 0)],
        )
    )
    weights_df = create_local_df(
        spark,
        [("tiny", 3), ("small", 1.2), ("big", 1), (None, 2), ("void", 5)],
        WEIGHTS_SCHEMA,
    )
    targets = dict(
        plan_mixture(sizes_df, weights_df, 1.5, 2).select("source", "target").collect()
    )
    assert targets == pytest.approx(
        {"tiny": 20, "small": 380, "big": 1100 / 3, None: 2200 / 3, "void": 0}
    )


def test_plan_is_deterministic_and_within_half_a_document_of_targets(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    rng = random.Random(0)
    docs_df = make_sized_documents(
        spark,
        [
            (rng.choice(["hot", "hot", "a", None]), rng.randint(1, 60))
            for _ in range(3000)
        ],
    )
    weights_df = create_local_df(
        spark, [("hot", 1), ("a", 1.3), (None, 0.9)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mixture(compute_document_sizes(docs_df), weights_df, 1.1, 2)
    plan_pdf = (
        plan_df.toArrow()
        .to_pandas()
        .eval("taken = size * copies")
        .eval("epochs = target / source_size")
    )
    for _, source_group in plan_pdf.groupby("source", dropna=False):
        assert abs(source_group.taken.sum() - source_group.target.max()) <= 30
        assert (source_group.copies - source_group.epochs).abs().max() < 1
        for _, size_group in source_group.groupby(source_group["size"] > 30):
            assert size_group.copies.mean() == pytest.approx(
                source_group.epochs.max(), abs=0.08
            )
    assert collect_sorted_rows(
        plan_mixture(compute_document_sizes(docs_df.repartition(7)), weights_df, 1.1, 2)
    ) == collect_sorted_rows(plan_df)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c", "s"),
        (None, "w " * 50_000, None),
        (2, None, "s"),
        (3, "", "t"),
    ]
    docs_df = make_documents_df(
        spark,
        [(*row, 7, None) for row in rows],
        "source string, _copies int, size string",
    )
    sizes_df = compute_document_sizes(docs_df)
    mixed_df = apply_mixture_plan(
        docs_df,
        plan_mixture(
            sizes_df, assign_cyclic_weights(sizes_df, [1]), share=2, max_epochs=2
        ),
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        docs_df.union(docs_df).where("text <> ''")
    )


def test_empty_input_returns_no_rows(spark):
    sizes_df = compute_document_sizes(make_sized_documents(spark, []))
    assert (
        plan_mixture(
            sizes_df, assign_cyclic_weights(sizes_df, [3, 1, 2]), 1.5, 2
        ).count()
        == 0
    )
