"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
import string
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.functions.sql import create_local_df
from caseloom.llm import regions, voronoi
from caseloom.llm.components import connected_components
from caseloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from caseloom.llm.shingles import (
    LEVEL_MASK,
    PARTS_PER_SPARE,
    part_signatures,
    shingle_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, width):
    words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_adjacency_matrix(texts, width, percent):
    sets = [reference_shingles(text, width) for text in texts]
    adjacency = np.array(
        [
            [bool(a) and 100 * len(a & b) >= percent * len(a | b) for b in sets]
            for a in sets
        ]
    )
    return adjacency & ~np.eye(len(sets), dtype=bool)


def reference_clusters(texts, width, percent):
    adjacency, cluster_ids = reference_adjacency_matrix(
        texts, width, percent
    ), np.arange(len(texts))
    for _ in texts:
        cluster_ids = np.minimum(
            cluster_ids, np.where(adjacency, cluster_ids, len(texts)).min(axis=1)
        )
    return [
        (i, len(reference_shingles(text, width)), cluster_ids[i], adjacency[i].sum())
        for i, text in enumerate(texts)
    ]


def make_near_duplicate_texts():
    """Generate a dense cluster, templated clusters separable by pivots, a long chain, and pairs at the threshold."""
    dense_text = make_random_text(1, 150)
    template = make_random_text(2, 110)
    chain_words = make_random_text(3, 400).split()
    threshold_words = make_random_text(4, 102).split()
    texts = [replace_random_words(dense_text, seed, seed % 3) for seed in range(45)]
    texts += [
        replace_random_words(
            f"{template} {make_random_text(10 + seed % 20, 45)}", seed, seed % 3
        )
        for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)]
    texts += [" ".join(threshold_words[:length]) for length in (102, 92, 82)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É",
        "é",
        "two words more",
        "la " * 40,
        "LA " * 3,
    ]
    texts += [
        make_random_text(5, 20_000),
        replace_random_words(make_random_text(5, 20_000), 1, 100),
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.integers(0, 40),
    st.integers(1, 100),
    st.integers(0, 999),
)
def test_similar_sets_exceed_signature_overlap_threshold(
    n_common, n_left, n_right, percent, seed
):
    words = [f"{seed}w{i}" for i in range(n_left + n_common + n_right)]
    word_lists = [words[: n_left + n_common], words[n_left:]]
    percent = min(percent, 100 * n_common // (n_common + n_left + n_right))
    left, right = part_signatures(
        shingle_sets(pa.array(map(" ".join, word_lists)), 1), percent
    ).to_pylist()
    overlap_by_level = Counter(
        signature & LEVEL_MASK for signature in set(left) & set(right)
    )
    assert any(
        count > 2**level // PARTS_PER_SPARE for level, count in overlap_by_level.items()
    )


def test_voronoi_partitioning_finds_all_pairs_with_fewer_comparisons(monkeypatch):
    texts = [
        replace_random_words(
            f"{make_random_text(2, 110)} {make_random_text(10 + seed % 12, 60)}",
            seed,
            seed % 3,
        )
        for seed in range(240)
    ]
    comparison_counts = []
    original_compare = voronoi.compare

    def counting_compare(left_sets, right_sets, percent):
        comparison_counts.append(len(left_sets) * len(right_sets))
        return original_compare(left_sets, right_sets, percent)

    monkeypatch.setattr(voronoi, "compare", counting_compare)
    adjacency = voronoi.find_similar_pairs(
        shingle_sets(pa.array(texts), 3), ~np.eye(len(texts), dtype=bool), 90
    )
    np.testing.assert_array_equal(adjacency, reference_adjacency_matrix(texts, 3, 90))
    assert sum(comparison_counts) < len(texts) ** 2 / 2


def test_oversized_region_is_split_and_tiled_without_missing_or_duplicate_pairs(
    spark, monkeypatch
):
    spies = {
        name: Mock(wraps=getattr(regions, name))
        for name in ("_into_cells", "_into_tiles")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(regions, name, spy)
    texts = [text for text in make_near_duplicate_texts() if split_on_whitespace(text)]
    sets = shingle_sets(pa.array(texts), 3)
    members_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "shingles": sets})
    )
    load = len(texts) * regions.MEMBER_BASE_LOAD
    members_df = members_df.selectExpr(
        "*", "0L AS region", "1L AS weight", "array(doc_id) AS tags", f"{load}L AS load"
    )
    results = regions.join_regions(
        members_df, 90, count_links=True, task_load=load // 8
    ).collect()
    adjacency = reference_adjacency_matrix(texts, 3, 90)
    degrees = np.bincount(
        [row.doc_id for row in results], [row.n_links for row in results], len(texts)
    )
    np.testing.assert_array_equal(degrees, adjacency.sum(axis=1))
    assert all(
        any(call.args[0].count() for call in spy.call_args_list)
        for spy in spies.values()
    )


@pytest.mark.parametrize(
    "count_links", [True, False], ids=["with counts", "classes only"]
)
def test_clusters_match_reference_when_groups_exceed_task_load(spark, count_links):
    texts = make_near_duplicate_texts()
    task_load = 20 * regions.MEMBER_BASE_LOAD
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), 3, 90, count_links, task_load
    )
    assert collect_sorted_rows(clusters_df) == [
        row[: 3 + count_links] for row in reference_clusters(texts, 3, 90)
    ]


def test_handles_duplicate_rows_null_ids_and_null_texts(spark):
    text = make_random_text(1, 100)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (None, text),
        (3, None),
        (4, None),
        (5, make_random_text(2, 100)),
    ]
    docs = make_documents_df(
        spark, [(*row, 7, None) for row in rows], "_dropped int, component_id string"
    )
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == [
        (None, 96, None, 0),
        *[(1, 96, 1, 2)] * 2,
        (2, 96, 1, 2),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 96, 5, 0),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 2")
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_connected_components_handles_path_spanning_partitions(spark, many_tasks):
    path = random.Random(0).sample(range(10, 70), 60)
    edges_df = create_local_df(
        spark, [*zip(path, path[1:]), (2, 1), (1, 2), (5, 5)], "a long, b long"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (2, 1),
        *((node, 10) for node in range(11, 70)),
    ]
