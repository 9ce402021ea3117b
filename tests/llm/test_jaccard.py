"""Tests for the Jaccard similarity join and its connected components against a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from starloom.llm.shingles import CORE, SKETCH_BITS, JaccardThreshold, intersection_size
from starloom.llm.tiles import map_tiles, pair_mask, replicate_to_tiles
from starloom.workers import ship_library
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    jaccard_pairs,
    min_component_ids,
    make_edge_case_rows,
    random_text,
    shingle_set,
)
from tests.support import to_multiset

FREQUENCIES = np.random.default_rng(0).integers(0, 5, 2**SKETCH_BITS)


def make_near_duplicate_groups():
    """Build near-threshold duplicates of varied lengths, a long chain, a large cluster and texts sharing a passage."""
    texts = []
    for n_words in (1, 3, 4, 5, 12, 33, 36, 66, 70, 130, 260, 1030):
        original = random_text(n_words, n_words)
        texts += [
            original,
            original.upper(),
            *(
                make_near_duplicate(original, n, n * n_words // 200 + 1)
                for n in range(6)
            ),
        ]
    words = random_text("chain", 400).split()
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [
        make_near_duplicate(random_text("crowd", 130), seed, seed % 7)
        for seed in range(120)
    ]
    texts += [
        f"{random_text('passage', 90)} {random_text(-seed, 6 + seed % 12)}"
        for seed in range(1, 50)
    ]
    texts += [
        f"{random_text('form', 90)} {random_text(-seed, 11 if seed > 51 else 1)}"
        for seed in range(50, 90)
    ]
    return list(zip(random.Random(0).sample(range(10**6), len(texts)), texts))


def expected_components(rows, width, threshold_pct):
    ids, texts = zip(*rows)
    sizes = (len(shingle_set(text, width)) for text in texts)
    links = jaccard_pairs(texts, width, threshold_pct)
    exact_duplicates = [(a, b) for a, b in links if texts[a] == texts[b]]
    return to_multiset(
        zip(
            ids,
            sizes,
            min_component_ids(ids, links),
            min_component_ids(ids, exact_duplicates),
        )
    )


@pytest.mark.parametrize(
    ("width", "percent", "strip_texts"), [(4, 85, 512), (5, 80, 6)]
)
def test_components_match_brute_force_with_and_without_oversized_groups(
    large, width, percent, strip_texts
):
    result_df = jaccard_components(
        documents(large, make_near_duplicate_groups()),
        width,
        percent / 100,
        strip_texts,
    )
    assert to_multiset(result_df) == expected_components(
        make_near_duplicate_groups(), width, percent
    )


def test_returns_each_link_between_distinct_texts_once(spark):
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(make_near_duplicate_groups(), reverse=True)
    }
    ids = list(min_id_by_text.values())
    expected = [
        (*sorted((ids[a], ids[b])), similarity)
        for (a, b), similarity in jaccard_pairs(list(min_id_by_text), 4, 85).items()
    ]
    assert to_multiset(
        jaccard_links(
            documents(spark, make_near_duplicate_groups()), 4, 0.85, strip_texts=16
        )
    ) == to_multiset(expected)


def test_threshold_is_inclusive_and_edge_case_rows_are_grouped_by_text(spark):
    words = random_text(7, 23).split()
    rows = [
        (101, " ".join(words)),
        (102, " ".join(words[:20])),
        (103, " ".join(words[4:])),
    ]
    rows += [(104, "NO  id"), *make_edge_case_rows()]
    actual = to_multiset(jaccard_components(documents(spark, rows), 4, 0.85))
    assert actual == expected_components(rows, 4, 85)
    assert {(102, 17, 101), (103, 16, 103), (None, 1, 104), (None, 0, None)} <= {
        row[:3] for row in actual
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 200)
    other = random_text(2, 200)
    rows = [
        (5, text),
        (3, make_near_duplicate(text, 1, 1)),
        (3, make_near_duplicate(text, 1, 1)),
        (None, text),
        (3, other),
        (9, other),
    ]
    docs_df = documents(
        spark, [*rows, (None, "alone"), (None, "ALONE"), (6, None), (6, None), (7, "")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[1], (3, other), (None, "alone"), (6, None), (7, "")]
    assert to_multiset(
        deduplicated_df.select("doc_id", F.lower("text"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "operator", [jaccard_components, jaccard_links, drop_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from([30, 80, 85, 100]),
    st.randoms(),
)
def test_join_keys_and_bitmap_filter_have_no_false_negatives(
    n_shared, n_left_only, n_right_only, percent, seed_rng
):
    threshold = JaccardThreshold(Fraction(percent, 100))
    rng = np.random.default_rng(seed_rng.getrandbits(32))
    hashes = rng.integers(0, 2**64, n_left_only + n_shared + n_right_only, np.uint64)
    left = np.sort(hashes[: n_left_only + n_shared])
    right = np.sort(hashes[n_left_only:])
    sizes = np.array([len(left), len(right)])
    bound = threshold.overlap_bounds(
        [threshold.bitmap(left), threshold.bitmap(right)],
        sizes,
        np.array([0]),
        np.array([1]),
    )
    assert bound.item() >= intersection_size(left, right) == n_shared
    if threshold.reached(n_shared, sizes.sum()):
        smaller, larger = sorted((left, right), key=len)
        assert set(threshold.keys(smaller, FREQUENCIES)) & set(
            threshold.keys(larger, FREQUENCIES) | CORE
        )


def test_tiles_have_bounded_size_and_cover_each_pair_with_an_active_member_once(large):
    def extract_pairs(tile):
        rows, columns, is_pair = pair_mask(tile)
        ids = tile["id"].to_numpy()
        pair_indices = np.nonzero(is_pair)
        pair_ids = np.sort(
            [ids[rows[pair_indices[0]]], ids[columns[pair_indices[1]]]], axis=0
        )
        return pa.table(
            {
                "a": pair_ids[0],
                "b": pair_ids[1],
                "members": np.full(pair_ids.shape[1], tile.num_rows),
            }
        )

    ship_library(large)
    members_df = large.range(130).withColumn(
        "group", F.greatest(F.col("id") - 120, F.lit(0))
    )
    tiles_df = replicate_to_tiles(members_df, "id", F.lit(10), F.col("id") < 25)
    actual = map_tiles(
        tiles_df, extract_pairs, "a long, b long, members long"
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        pair for pair in combinations(range(121), 2) if pair[0] < 25
    )
    assert max(row.members for row in actual) < 40
