"""Test that distributed ordering operators match a single-partition sort."""

import math
import random
from datetime import date
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.ordering import (
    exact_quantile,
    with_cumulative_counts,
    with_next_date,
    with_sums_before,
)
from tests.odd_data import INT_MAX, INT_MIN
from tests.support import to_multiset, make_df


def test_next_date_matches_window_lead(session):
    rng = random.Random(2)
    column_values = [
        [None, "a", "a", "a", "b"],
        [None, *(date(2024, 1, day) for day in range(1, 6))],
        [None, *range(9)],
    ]
    df = make_df(
        session,
        [tuple(map(rng.choice, column_values)) for _ in range(600)],
        "k string, day date, n int",
    )
    expected_df = df.withColumn(
        "next", F.lead("day").over(Window.partitionBy("k").orderBy("day", "n"))
    )
    assert to_multiset(with_next_date(df, "k", "day", ["n"], "next")) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_sums_before_are_exclusive_prefix_sums_across_partitions(large, count):
    session = large.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(3).sample(range(-1000, 1000), count)
    prefix_sums_df, totals = with_sums_before(
        make_df(session, zip(values), "n int"), ["n"], {"before": F.col("n")}
    )
    assert to_multiset(prefix_sums_df) == to_multiset(
        zip(sorted(values), accumulate(sorted(values), initial=0))
    )
    assert totals == {"before": sum(values)}


def test_quantiles_are_exact_over_full_int_range(session):
    rng = random.Random(4)
    values = {
        "wide": [rng.randint(INT_MIN, INT_MAX) for _ in range(200)],
        "tied": [5] * 9 + [6],
        "pair": [1, 2],
    }
    histogram = make_df(
        session, [(key, n) for key in values for n in values[key]], "k string, n int"
    ).groupBy("k", "n")
    quantiles = [Fraction(1, 2), Fraction(9, 10), Fraction(95, 100)]
    cumulative_df = with_cumulative_counts(histogram.count(), ["k"], "n", "count")
    expected = [
        (key, *(sorted(ns)[math.ceil(q * len(ns)) - 1] for q in quantiles))
        for key, ns in values.items()
    ]
    assert to_multiset(
        cumulative_df.groupBy("k").agg(*(exact_quantile("n", q) for q in quantiles))
    ) == to_multiset(expected)
