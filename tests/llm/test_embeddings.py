"""Tests for projection forest similarity search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from starloom.llm import embeddings
from starloom.llm.embeddings import BallIndex, ProjectionForest, embedding_components
from starloom.llm.tiles import map_tiles
from tests.llm.corpus import min_component_ids, with_conflicting_columns
from tests.support import to_multiset, make_df


def components(session, rows, element_type="float", **options):
    vectors_df = make_df(
        session, rows, f"vec_id long, embedding array<{element_type}>, label int"
    )
    return embedding_components(
        with_conflicting_columns(vectors_df.repartition(3)), **options
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    "tightness", [0.99, 0.995], ids=["outside its ball", "on the edge of its ball"]
)
def test_links_and_components_match_brute_force_with_dominant_cluster(large, tightness):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((500, 32)))
    chain = [base[0]]
    for _ in range(40):
        chain.append(random_vectors_at_cosine(chain[-1], 0.985, rng))
    cluster = random_vectors_at_cosine(np.tile(base[1], (400, 1)), tightness, rng)
    matches = random_vectors_at_cosine(base[2:100], 0.981, rng)
    near_misses = random_vectors_at_cosine(base[100:200], 0.979, rng)
    vectors = np.concatenate(
        [base, chain, cluster, cluster[:50], 3 * matches, near_misses]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = l2_normalize(vectors.astype(np.float64))
    links = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = min_component_ids(ids, zip(*np.nonzero(links)))
    expected = zip(
        ids,
        links.sum(axis=1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    assert to_multiset(
        components(large, zip(ids, vectors.tolist(), labels.tolist()), leaf_size=48)
    ) == to_multiset(expected)


def test_links_dense_cluster_without_pairwise_comparisons(spark, monkeypatch):
    tile_row_counts = []

    def spy_map_tiles(tiles_df, func, schema):
        tile_row_counts.append(tiles_df.count())
        return map_tiles(tiles_df, func, schema)

    monkeypatch.setattr(embeddings, "map_tiles", spy_map_tiles)
    cluster = random_vectors_at_cosine(
        np.tile(np.eye(16)[0], (6000, 1)), 0.999, np.random.default_rng(3)
    )
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(cluster.tolist())
    ]
    expected = [(vec_id, 2999, vec_id % 2, vec_id < 2) for vec_id in range(len(rows))]
    assert to_multiset(components(spark, rows, trees=2, leaf_size=64)) == to_multiset(
        expected
    )
    assert sum(tile_row_counts) < len(rows)


def test_vectors_on_opposite_sides_of_ball_meet_threshold():
    angles = math.acos(0.98) / 2 * np.array([0.999, -0.999, 1.0, -1.001])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    index = BallIndex(np.array([[1.0, 0.0]] * 2), 0.98)
    assert list(zip(*index.holding(vectors))) == [(0, 0), (1, 0)]
    assert vectors[0] @ vectors[1] >= 0.98
    assert not list(zip(*index.holding(np.eye(3))))


def test_high_recall_at_threshold_with_billion_scale_tree_depth():
    rng = np.random.default_rng(1)
    forest = ProjectionForest.fit(
        l2_normalize(rng.standard_normal((4096, 64))),
        trees=10,
        depth=24,
        spill=0.06,
        seed=0,
    )
    vectors = l2_normalize(rng.standard_normal((3000, 64)))
    query_leaves, neighbour_leaves = (
        set(zip(*forest.leaves(batch)))
        for batch in (vectors, random_vectors_at_cosine(vectors, 0.98, rng))
    )
    assert len({row for row, _ in query_leaves & neighbour_leaves}) >= 0.99 * len(
        vectors
    )
    assert len(query_leaves) < 40 * len(vectors)


@pytest.mark.parametrize("depth", [10, 17], ids=["a million", "130 million"])
def test_high_recall_in_deep_trees_with_anisotropic_vectors(depth):
    rng = np.random.default_rng(4)
    sample, vectors = (
        l2_normalize(rng.standard_normal((count, 64)) + 3) for count in (4096, 2000)
    )
    forest = ProjectionForest.grow(
        sample, sample, recall=0.999, depth=depth, spill=0.06, seed=0
    )
    query_leaves, neighbour_leaves = (
        set(zip(*forest.leaves(batch)))
        for batch in (vectors, random_vectors_at_cosine(vectors, 0.98, rng))
    )
    assert len({row for row, _ in query_leaves & neighbour_leaves}) >= 0.997 * len(
        vectors
    )


def test_high_link_recall_with_anisotropic_vectors(spark):
    rng = np.random.default_rng(5)
    originals = l2_normalize(rng.standard_normal((2000, 64)) + 3)
    vectors = np.concatenate(
        [originals, random_vectors_at_cosine(originals, 0.9801, rng)]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual = [
        row.n_links
        for row in components(spark, rows, "double", leaf_size=32)
        .orderBy("vec_id")
        .collect()
    ]
    expected = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    assert (actual <= expected).all()
    assert sum(actual) >= 0.997 * expected.sum()


def test_leaves_are_balanced_with_anisotropic_vectors():
    vectors = l2_normalize(np.random.default_rng(2).standard_normal((20_000, 64)) + 3)
    _, leaves = ProjectionForest.fit(
        vectors[:4096], trees=2, depth=6, spill=0.06, seed=0
    ).leaves(vectors)
    assert np.bincount(leaves).max() < 2.5 * len(vectors) / 2**6


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None)]
    rows += [(32, [1.0, 0.0, 0.0], 1), (33, [1.0, 0.0], 2), (34, [-1.0, 0.0], 1)]
    linked_rows = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [1e300, 0.0], 1),
        (None, [1e-300, 0.0], 1),
    ]
    expected = [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (None, 3, 2, False),
        (None, 0, None, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert to_multiset(
        components(
            spark, [*rows, *linked_rows, (None, None, None)], "double", leaf_size=2
        )
    ) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [49.0, 7.0, 7.0, 1.0], 0)]
    assert to_multiset(components(spark, rows)) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert components(spark, []).collect() == []
