"""Tests for Huffman codes and token files."""

from fractions import Fraction
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseloom.llm.huffman import HuffmanCode, limited_code_lengths
from caseloom.llm.pieces import resolve_tokenizer_path
from caseloom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_text
from tests.support import collect_sorted_rows


def kraft_sum(lengths):
    return sum(Fraction(1, 2 ** int(length)) for length in lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=8), st.integers(3, 5))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits)
    candidates = (
        x
        for x in combinations_with_replacement(range(1, max_bits + 1), len(counts))
        if kraft_sum(x) <= 1
    )
    assert lengths.max() <= max_bits and kraft_sum(lengths) == 1
    assert np.dot(counts, lengths) == min(
        np.dot(sorted(counts, reverse=True), candidate) for candidate in candidates
    )


def test_codes_are_canonical_and_block_decodes_independently_from_checkpoint():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_tokens=2)
    bits, checkpoints = code.pack(pa.array([[1, 4, 0, 3, 1]]))
    assert bits.to_pylist() == [
        bytes([0b0_10_110_11, 0b1_0_000000])
    ] and checkpoints.to_pylist() == [[0, 3, 9]]
    assert code.unpack(bits, pa.array([[3]]), np.array([2])).to_pylist() == [[0, 3]]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1), min_size=1),
    st.integers(1, 9),
    st.integers(5, 20),
)
def test_packing_round_trips(sequences, block_tokens, max_bits):
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(30), max_bits), block_tokens)
    assert (
        code.unpack(
            *code.pack(pa.array(sequences)), np.array(list(map(len, sequences)))
        ).to_pylist()
        == sequences
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 20_000),
        *(make_random_text(seed, 30) for seed in range(1, 30)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((i << 36, text) for i, text in enumerate(texts)),
    ]
    docs_df = make_documents_df(
        spark, [(*row, "x") for row in reversed(rows)], "shard string"
    )
    write_token_files(docs_df, str(tmp_path), resolve_tokenizer_path(name), end_id=0)

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(rows, offsets, sequences)
    ]
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected
    shards = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted((tmp_path / "shards").glob("part-*"))
    ]
    assert len(shards) > 1 and sum(shards, []) == [doc_id for doc_id, _ in rows]


@pytest.mark.parametrize("n_rows", [0, 2], ids=["no rows", "a single id"])
def test_degenerate_corpora_round_trip(spark, tmp_path, n_rows):
    docs_df = make_documents_df(spark, [(doc_id, None) for doc_id in range(n_rows)])
    write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path("byte_bpe_50k.json"), end_id=7
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (i, i, 1, [7]) for i in range(n_rows)
    ]
