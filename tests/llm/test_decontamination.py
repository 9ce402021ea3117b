"""Tests for FM-index decontamination against a brute-force search for benchmark n-grams."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.decontamination import (
    document_contamination,
    drop_contaminated,
    with_overlap,
    remove_spans,
)
from starloom.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import (
    benchmark_hits,
    benchmark_words,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

QUESTION = random_text("question", 40)
ITEMS = [(2, QUESTION), (10, QUESTION), (10, "Café, DONE"), (3, "ha " * 15)]
ITEMS += [(4, None), (5, "?!"), (None, "no id"), (6, "a")]


def benchmark(session, items=ITEMS):
    return with_conflicting_columns(
        make_df(session, items, "item_id long, text string")
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=40),
    st.sampled_from([1, 9]),
    st.lists(st.lists(st.integers(0, 9), min_size=1, max_size=4), min_size=1),
)
def test_fm_index_counts_and_locates_all_occurrences(base_sequence, repeats, patterns):
    text = base_sequence * repeats
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda i: text[i:]
    )
    index = FmIndex(np.array(text))
    lengths = np.array(list(map(len, patterns)))
    for pattern, first, count in zip(
        patterns,
        *index.search(
            np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
        ),
    ):
        expected = [
            i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_overlap_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng, words = random.Random(0), QUESTION.split()

    def sample_passage():
        start = rng.randrange(30)
        return (
            rng.choice([" ", ", ", "\n"])
            .join(words[start : start + rng.randrange(10, 20)])
            .upper()
        )

    rows = [
        (
            100 + n,
            f"é😀 {random_text(n, n % 9)} {sample_passage()} {random_text(-n, n % 3)} {sample_passage()}",
        )
        for n in range(80)
    ]
    rows += [
        (200, "ha " * 12),
        (201, "ha " * 3000),
        (202, "café"),
        (203, "done"),
        (204, "CAFé done"),
        *make_edge_case_rows(),
    ]
    actual = with_overlap(
        documents(spark, rows), benchmark(spark), block_bytes=block_bytes
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(rows)
    for row, (n_words, hits, item_ids) in zip(
        actual, benchmark_hits([row.text for row in actual], ITEMS)
    ):
        assert row.overlap[:3] == (n_words, len(hits), item_ids)
        assert [
            i
            for span in row.overlap.spans
            for i in range(span.first_word, span.end_word)
        ] == sorted(hits)
        for first_word, end_word, start, end in row.overlap.spans:
            assert (
                benchmark_words(row.text[start:end])
                == benchmark_words(row.text)[first_word:end_word]
            )


def test_removes_contaminated_spans(spark):
    rows = [(1, f"😀 [{QUESTION}] and (café: done)."), (2, "clean"), (3, None)]
    overlap_df = with_overlap(documents(spark, rows), benchmark(spark))
    cleaned_df = overlap_df.select(
        "doc_id", remove_spans(F.col("text"), F.col("overlap.spans"))
    )
    assert dict(cleaned_df.collect()) == {1: "😀 [] and ().", 2: "clean", 3: None}


def test_drops_documents_with_at_least_five_percent_word_overlap(spark):
    docs_df = documents(
        spark,
        [
            (1, f"{QUESTION} {random_text(1, 760)}"),
            (2, f"{QUESTION} {random_text(1, 761)}"),
            (3, None),
        ],
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark(spark))) == to_multiset(
        docs_df.filter("doc_id > 1")
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert with_overlap(documents(spark, []), benchmark(spark)).collect() == []
    assert with_overlap(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    ).first().overlap == (2, 0, [], [])


def test_report_counts_and_item_digest_match_brute_force(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    items = zip(*pq.read_table(f"{medium_dir}/benchmark.parquet").to_pydict().values())
    expected = []
    for doc_id, (n_words, hits, item_ids) in zip(
        docs["doc_id"], benchmark_hits(docs["text"], items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hits),
                len(item_ids),
                digest,
                bool(hits) and 20 * len(hits) >= n_words,
            )
        )
    assert to_multiset(
        document_contamination(spark, medium_dir).drop("spans")
    ) == to_multiset(expected)
    assert any(row[-1] for row in expected)
