"""Test connected components, similar pairs, frequent itemsets, cubes and k-means against reference results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.operators.components import connected_components
from starloom.operators.cubes import cube_with_distinct_count
from starloom.operators.itemsets import frequent_itemsets
from starloom.operators.kmeans import kmeans
from starloom.operators.similarity import MAX_EDITS, find_similar_pairs
from tests.brute_force import edit_distance, connected_component_roots
from tests.support import to_multiset, make_df


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(5).sample(range(1000), 120)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1950, 2050)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    expected = {
        node: root
        for node, root in connected_component_roots(edges).items()
        if node != root
    }
    assert to_multiset(
        connected_components(make_df(spark, edges, "a long, b long"))
    ) == to_multiset(expected.items())


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(make_df(spark, [(1, 1)], "a long, b long")).isEmpty()


@pytest.mark.parametrize("crowd", [0, 0.1, 1000])
def test_similar_pairs_match_brute_force_for_every_strategy(spark, crowd):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("ab\U0001d49c", k=rng.randrange(9))) for _ in range(160)
    ]
    texts += ["x" * 300 + suffix for suffix in ("", "y", "yz", "yzw")]
    rows = [(key, key % 2 if key < 160 else 0, text) for key, text in enumerate(texts)]
    pairs = [
        (a[0], b[0], a[1], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    actual_df = find_similar_pairs(
        make_df(spark, rows, "k long, g int, text string"), "k", "g", "text", crowd
    )
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in pairs if pair[-1] <= MAX_EDITS
    )


@pytest.mark.parametrize("min_baskets", [3, 70])
def test_itemset_counts_are_exact_with_large_baskets(spark, min_baskets):
    rng = random.Random(7)
    baskets = {
        i: set(rng.choices(range(8), k=rng.randrange(1, 12))) for i in range(200)
    }
    large_baskets = {
        -i: {*range(8), *range(1000 * i, 1000 * (i + 1))} for i in range(1, 5)
    }
    expected = Counter(
        itemset
        for items in [*baskets.values(), *(range(8) for _ in large_baskets)]
        for size in (1, 2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )
    baskets |= large_baskets
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    dirty_df = make_df(
        spark, [*rows, *rows[:50], (None, 1), (1, None)], "basket int, item int"
    )
    result = frequent_itemsets(dirty_df, "basket", "item", min_baskets, max_size=4)
    counts = {
        tuple(row[:-1]): row[-1]
        for itemsets_df in result.by_size.values()
        for row in itemsets_df.collect()
    }
    assert counts == {
        itemset: count for itemset, count in expected.items() if count >= min_baskets
    }
    assert result.basket_count == len(baskets)


def test_hot_key_sampling_does_not_recompute_item_pairs(large, monkeypatch):
    sampled_dfs = []
    original_hot_keys = joins.hot_keys
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda df, keys: sampled_dfs.append(df) or original_hot_keys(df, keys),
    )
    result = frequent_itemsets(
        large.range(3000).selectExpr("id div 3 basket", "id % 3 item"),
        "basket",
        "item",
        2,
        3,
    )
    assert to_multiset(result.by_size[3]) == to_multiset([(0, 1, 2, 1000)])
    assert sampled_dfs and not any(
        {"basket", "item_2"} <= set(df.columns) for df in sampled_dfs
    )


def test_two_baskets_with_every_item_do_not_cause_pair_explosion(spark):
    baskets_df = spark.range(100_000).select(
        F.explode(F.array(F.lit(-1), F.lit(-2), "id")).alias("basket"), "id"
    )
    result = frequent_itemsets(
        baskets_df.union(make_df(spark, [(0, 1)], "basket long, id long")),
        "basket",
        "id",
        3,
        2,
    )
    assert to_multiset(result.by_size[2]) == to_multiset([(0, 1, 3)])


@pytest.mark.parametrize("axes", ["a", "abc", "abcd"])
def test_cube_with_distinct_count_matches_builtin_cube(spark, axes):
    rng = random.Random(8)
    rows = [
        (*rng.choices([None, 1, 2], k=5), rng.choice([None, 0, 0, 0, *range(9)]))
        for _ in range(300)
    ]
    df = make_df(spark, rows, "a int, b int, c int, d int, amount int, item int")
    expected_df = df.cube(*axes).agg(
        F.grouping_id(), F.countDistinct("item"), F.zeroifnull(F.sum("amount"))
    )
    assert to_multiset(
        cube_with_distinct_count(
            df, list(axes), {"sum": F.col("amount")}, "item", "items"
        )
    ) == to_multiset(expected_df)


def test_kmeans_recovers_well_separated_imbalanced_clusters(spark):
    rng = random.Random(9)
    sizes = {0: 600, 1: 100, 2: 30, 3: 10}
    points = [
        (g, 10 * g + rng.random(), rng.random())
        for g, size in sizes.items()
        for _ in range(size)
    ]
    df = make_df(spark, points, "g int, x double, y double")
    assignments = set(df.select("g", kmeans(df, [F.col("x"), F.col("y")], 4)).collect())
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 4


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([], 0), ([1.0, 1.0], 1), ([0.0, 1e-3, 2e-3, 3e-3, 900.0], 5)],
)
def test_kmeans_uses_as_many_clusters_as_distinct_points_allow(spark, values, clusters):
    df = make_df(spark, zip(values), "x double")
    assert df.select(kmeans(df, [F.col("x")], 5)).distinct().count() == clusters
