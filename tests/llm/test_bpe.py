"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.llm.bpe import (
    TreeEncoder,
    tree_concatenate,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from caseloom.llm.pieces import SPLIT_PATTERN, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_text
from tests.support import collect_sorted_rows

RANKS = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)

TRICKY_CHARACTERS = " \n\t\x1c\x85\xa0\u2003\u3000'sltrea1².é漢😀"


@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True),
    st.text("ab", max_size=80),
)
def test_tree_reduce_matches_sequential_merge_for_any_vocabulary(tokens, text):
    encoder = TreeEncoder(
        {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    )
    assert encoder.reduce(text.encode()) == encoder.merge(text.encode())


def test_join_propagates_merges_through_entire_right_half():
    encoder = TreeEncoder({b"a": 0, b"aa": 1})
    assert encoder.join((b"a",), (b"aa",) * 50) == (*[b"aa"] * 50, b"a")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(TRICKY_CHARACTERS) | st.text(st.characters(max_codepoint=0x600)),
        min_size=1,
    )
)
def test_encode_matches_tiktoken(texts):
    assert TreeEncoder(RANKS).encode(pa.array(texts)).to_pylist() == list(
        map(REFERENCE_ENCODING.encode_ordinary, texts)
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=4), max_size=20)))
def test_tree_concatenate_joins_leaves_per_tree(trees):
    leaves = pa.array([leaf for tree in trees for leaf in tree], pa.binary())
    roots = tree_concatenate(leaves, np.array(list(map(len, trees)), np.int32))
    assert roots.to_pylist() == list(map(b"".join, trees))


def test_edge_case_rows_match_tiktoken_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 20_000),
        make_random_text(2, 3000).replace(" ", ""),
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "x"), (99, "x")]
    docs = make_documents_df(
        spark, [(*row, "old", 1) for row in rows], "ids string, decoded int"
    )
    expected = [
        (
            *row,
            REFERENCE_ENCODING.encode_ordinary(row[1] or ""),
            (row[1] or "").encode(),
        )
        for row in rows
    ]
    assert collect_sorted_rows(decode_ids(encode_texts(docs, RANKS), RANKS)) == expected
    assert collect_sorted_rows(encode_and_decode(docs, RANKS)) == expected
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), RANKS), RANKS).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        encode_texts(make_documents_df(spark, []), {b"a": 0})
