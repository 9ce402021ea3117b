"""Test that skew-tolerant and temporal joins match a nested loop join and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.changes import END_AT, START_AT
from starloom.operators.joins import (
    many_to_many_join,
    lookup_join,
    distinct_anti_join,
    with_group_minimum,
)
from starloom.operators.temporal import (
    as_of_join,
    overlay_periods,
    build_validity_periods,
)
from tests.support import to_multiset, make_df

FACTS = [(key, i % 5) for i, key in enumerate([1, 1, 1, None, 2, 3, 404] * 300)]


def nested_loop_join(left, right, how):
    rows = []
    for key, value in left:
        matches = [
            label for right_key, label in right if key is not None and right_key == key
        ]
        if how in ("left_semi", "left_anti"):
            rows += [(key, value)] * (bool(matches) == (how == "left_semi"))
        else:
            rows += [
                (key, value, label) for label in matches or [None] * (how == "left")
            ]
    return rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(session, how):
    dimension = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")]
    joined_df = lookup_join(
        make_df(session, FACTS, "k int, v int"),
        make_df(session, dimension, "k int, label string"),
        "k",
        how,
    )
    assert to_multiset(joined_df) == to_multiset(
        nested_loop_join(FACTS, dimension, how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_many_to_many_join_matches_nested_loop_join_with_skew_on_either_side(
    session, how
):
    left = [*FACTS[:700], (5, 0)]
    right = [(1, "a")] * 400 + [(5, "b")] * 900 + [(2, "c"), (None, "d")]
    joined_df = many_to_many_join(
        make_df(session, left, "k int, v int"),
        make_df(session, right, "k int, label string"),
        "k",
        how,
    )
    row_counts = {
        tuple(row[:-1]): row[-1]
        for row in joined_df.groupBy(*joined_df.columns).count().collect()
    }
    assert row_counts == to_multiset(nested_loop_join(left, right, how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_spreads_hot_key_across_partitions(large, hot_key):
    session = large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    joined_df = lookup_join(
        session.range(0, 90_000, 1, 32).select(key.alias("k")),
        session.range(90_000).toDF("k"),
        "k",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 4


def test_distinct_anti_join_is_null_safe(spark):
    df = make_df(
        spark, [(1, None), (1, None), (None, None), (2, 2), (2, 2)], "a int, b int"
    )
    assert to_multiset(
        distinct_anti_join(df, make_df(spark, [(1, None), (3, 3)], "a int, b int"))
    ) == to_multiset([(None, None), (2, 2)])


def test_as_of_join_finds_effective_period_in_long_and_short_histories(session):
    starts = {1: sorted(random.Random(0).sample(range(10, 400), 150)), 2: [100]}
    states_df = make_df(
        session,
        [(key, start, -start) for key in starts for start in starts[key]],
        "k int, t int, v int",
    )
    facts = [(key, ts) for key in (1, 2, 3, None) for ts in (None, *range(410))]

    def expected_value(key, ts):
        return min(
            (-start for start in starts.get(key, []) if ts is not None and start <= ts),
            default=None,
        )

    joined_df = as_of_join(
        make_df(session, facts, "k int, at int"),
        build_validity_periods(states_df, "k", "t"),
        "k",
        F.col("at"),
    )
    assert to_multiset(joined_df.select("k", "at", "v")) == to_multiset(
        (key, ts, expected_value(key, ts)) for key, ts in facts
    )


def test_overlay_splits_periods_at_every_change_across_pages(session):
    starts = {1: list(range(10, 210, 2)), 2: [50]}
    details_df = make_df(
        session,
        [(key, start, -start) for key in starts for start in starts[key]],
        "k int, t int, v int",
    )
    bounds = [0, 10, 11, 73, 74, 75, 138, 208, 300]
    periods = [
        (key, a, b)
        for key in (1, 2, 3, None)
        for a in bounds
        for b in (*bounds, None)
        if b is None or a < b
    ]

    def split_period(key, start, end):
        split_points = [
            start,
            *(
                ts
                for ts in starts.get(key, [])
                if start < ts and (end is None or ts < end)
            ),
            end,
        ]
        for left, right in zip(split_points, split_points[1:]):
            yield key, left, right, min(
                (-ts for ts in starts.get(key, []) if ts <= left), default=None
            )

    actual_df = overlay_periods(
        make_df(session, periods, f"k int, {START_AT} int, {END_AT} int"),
        build_validity_periods(details_df, "k", "t"),
        "k",
    )
    assert to_multiset(actual_df) == to_multiset(
        interval for period in periods for interval in split_period(*period)
    )


def test_group_minimum_propagates_to_every_salt_of_a_hot_key(large):
    df = large.range(0, 30_000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 6 END AS k", "id"
    )
    expected_df = df.withColumn("least", F.expr("min(id) OVER (PARTITION BY k)"))
    assert to_multiset(with_group_minimum(df, "k", "id", "least")) == to_multiset(
        expected_df
    )
