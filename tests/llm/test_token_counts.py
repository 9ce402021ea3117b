"""Tests that token counts match the tokenizers library."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.pieces import PieceCache, resolve_tokenizer_path
from starloom.llm.token_counts import (
    MergeTable,
    TokenCounter,
    count_tokens,
    document_token_counts,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import to_multiset

FRAGMENTS = [
    *" \n\t\r.,!?:'sStaé7_-  　\u0085́\x1c漢한😀à",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "  ",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
)


@cache
def counter_and_library():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    return TokenCounter(json.loads(Path(path).read_bytes())), Tokenizer.from_file(path)


def library_count(text):
    return len(counter_and_library()[1].encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None, database=None)
@given(TRICKY_TEXTS)
def test_batch_counts_match_reference_tokenizer(texts):
    assert counter_and_library()[0].count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_counts_tokens_for_each_edge_case_row(spark):
    rows = make_edge_case_rows()
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert to_multiset(
        count_tokens(
            documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json")
        )
    ) == to_multiset(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert count_tokens(
        invalid_utf8_df, resolve_tokenizer_path("byte_bpe_50k.json")
    ).first().n_tokens == library_count("a�b")


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )


def test_report_flags_documents_over_token_limit(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), library_count(doc["text"]))
        for doc in docs
    ]
    assert to_multiset(document_token_counts(spark, small_dir)) == to_multiset(
        (*row, row[2] > 512) for row in counts
    )


def test_bpe_merges_each_sequence_by_lowest_rank_then_left_to_right():
    a, b, c, aa, bc, ab, aab = range(7)
    table = MergeTable([(a, a, aa), (b, c, bc), (a, b, ab), (aa, b, aab)], n_symbols=7)
    sequences = [[a, a, a], [a, b, c], [], [a], [a, a, b], [a, a, a, b]]
    offsets = np.cumsum([0, *map(len, sequences)])
    assert table.surviving_symbols(np.array(sum(sequences, [])), offsets).tolist() == [
        2,
        2,
        0,
        1,
        1,
        2,
    ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="rank by rank"):
        MergeTable([(2, 0, 3), (0, 1, 2)], n_symbols=4)
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(
            json.loads(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes())
        )


def test_cache_computes_repeated_piece_once_and_stays_correct_when_full():
    computed = []

    def compute_lengths(pieces):
        computed.extend(pieces.to_pylist())
        return pa.array(map(len, pieces.to_pylist()), pa.int32())

    cache = PieceCache(compute_lengths, limit=200)
    for size in range(2, 60):
        assert cache(
            pa.array(["a", "b" * size, "a"], pa.large_string())
        ).to_pylist() == [1, size, 1]
    assert computed.count("a") == 1
