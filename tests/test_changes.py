"""Tests that SCD Type 1 and Type 2 tables match the result of applying changes sequentially."""

import random
from datetime import date, datetime, timedelta

import pytest

from starloom.operators.changes import (
    END_AT,
    START_AT,
    ChangeSpec,
    current_rows,
    history,
)
from starloom.operators.joins import hot_keys
from tests.support import to_multiset, make_df

SPEC = ChangeSpec(
    keys=("k",), sequence="seq", tie_break=("tracked", "other"), tracked=("tracked",)
)
SEQUENCES = {
    "long": lambda step: 2**62 + step * 100,
    "date": lambda step: date(2024, 1, 1) + timedelta(days=step),
    "timestamp_ntz": lambda step: datetime(2024, 1, 1) + timedelta(microseconds=step),
}


def random_changes(sequence_fn):
    rng = random.Random(1)
    column_choices = [
        [None, 1, 1, 1, 2, 3],
        [None, *map(sequence_fn, range(80))],
        [None, "a", "a", "a", "a", "b"],
        [None, 1, 2],
    ]
    untracked_changes = [(4, sequence_fn(step), "a", step) for step in range(80)]
    return [
        tuple(map(rng.choice, column_choices)) for _ in range(400)
    ] + untracked_changes


def expected_scd2_versions(changes):
    sorted_changes = sorted(
        changes, key=lambda change: [(value is not None, value) for value in change]
    )
    states = {
        (key, seq): attributes
        for key, seq, *attributes in sorted_changes
        if key is not None and seq is not None
    }
    versions = []
    for (key, seq), (tracked, untracked) in states.items():
        current = versions[-1] if versions and versions[-1]["k"] == key else None
        if current and current["tracked"] == tracked:
            current["other"] = untracked
            continue
        if current:
            current[END_AT] = seq
        versions.append(
            {
                "k": key,
                "tracked": tracked,
                "other": untracked,
                START_AT: seq,
                END_AT: None,
            }
        )
    return [tuple(version.values()) for version in versions]


@pytest.mark.parametrize("has_hot_key", [True, False])
@pytest.mark.parametrize("sequence_type", SEQUENCES)
def test_scd2_history_matches_sequentially_applied_changes(
    spark, sequence_type, has_hot_key
):
    sequence_fn = SEQUENCES[sequence_type]
    changes = random_changes(sequence_fn)
    changes += [
        (5 if has_hot_key else n, sequence_fn(n), "ab"[n % 997 < 3], n)
        for n in range(30_000)
    ]
    changes_df = make_df(
        spark, changes, f"k int, seq {sequence_type}, tracked string, other int"
    )
    assert (hot_keys(changes_df, ["k"]) is not None) == has_hot_key
    assert to_multiset(history(changes_df, SPEC)) == to_multiset(
        expected_scd2_versions(changes)
    )


def test_every_column_is_tracked_by_default(spark):
    changes_df = make_df(
        spark,
        [(1, 1, "a", 1), (1, 2, "a", 1), (1, 3, "a", 2)],
        "k int, seq int, tracked string, other int",
    )
    assert to_multiset(history(changes_df, ChangeSpec(("k",), "seq"))) == to_multiset(
        [(1, "a", 1, 1, 3), (1, "a", 2, 3, None)]
    )


def test_empty_change_feed_returns_empty_history(spark):
    assert history(
        make_df(spark, [], "k int, seq long, tracked string, other int"), SPEC
    ).isEmpty()


def test_scd1_keeps_entire_latest_row_and_breaks_ties_by_greatest_value(spark):
    changes = [(1, 1, "z", 9), (1, 2, None, None), (2, 1, None, 9), (2, 1, "a", 1)]
    invalid_changes = [(None, 5, "a", 1), (3, None, "a", 1)]
    changes_df = make_df(
        spark, changes + invalid_changes, "k int, seq int, tracked string, other int"
    )
    assert to_multiset(current_rows(changes_df, SPEC)) == to_multiset(
        [(1, 2, None, None), (2, 1, "a", 1)]
    )
