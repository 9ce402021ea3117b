"""Build SCD Type 1 (current rows) and SCD Type 2 (version history) tables from a change feed.

Results depend only on the set of changes, never on arrival order or duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starloom.functions.nulls import all_not_null
from starloom.operators.joins import hot_keys
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import materialize

# A version is valid from START_AT (inclusive) to END_AT (exclusive); the current version has a null END_AT.
START_AT = "__START_AT"
END_AT = "__END_AT"


@dataclass(frozen=True)
class ChangeSpec:
    """The keys, ordering and tracked columns of a change feed.

    ``sequence`` orders the changes of a key. Ties are resolved by taking the greatest row by ``tie_break`` and then by
    the remaining columns, with nulls lowest. In an SCD Type 2 table, a change to a ``tracked`` column starts a new
    version (by default all are tracked), while other columns are overwritten in place.
    """

    keys: tuple[str, ...]
    sequence: str
    tie_break: tuple[str, ...] = ()
    tracked: tuple[str, ...] | None = None

    @property
    def applicable(self) -> Column:
        """True for changes with a non-null key and sequence; the others cannot be applied and must be rejected."""
        return all_not_null(*self.keys, self.sequence)


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key, compared by ``order_by`` and then by the remaining columns, with nulls lowest.

    Uses an aggregate rather than a window, so every task reduces a hot key to one row before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    max_rows = df.groupBy(*keys).agg(
        F.expr(f"max(struct({_quote_columns(sort_cols)})) AS _winner")
    )
    return max_rows.selectExpr(
        *(f"`{name}`" if name in keys else f"_winner.`{name}`" for name in df.columns)
    )


def current_rows(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build an SCD Type 1 table from the latest applicable change per key."""
    return keep_max_per_key(
        changes.filter(spec.applicable), spec.keys, (spec.sequence, *spec.tie_break)
    )


def deduplicate_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the applicable changes, deduplicated by key and sequence."""
    return keep_max_per_key(
        changes.filter(spec.applicable), (*spec.keys, spec.sequence), spec.tie_break
    )


def history(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build an SCD Type 2 table from a change feed with any number of changes per key.

    If a key is too large for one task, the feed is range-partitioned and versions are built per key and partition. Only
    a partition's first and last versions can span a boundary, so only those two are merged again per key.
    """
    states = deduplicate_changes(changes, spec)
    excluded_cols = (*spec.keys, spec.sequence)
    tracked_cols = (
        [name for name in changes.columns if name not in excluded_cols]
        if spec.tracked is None
        else spec.tracked
    )
    if (
        isinstance(changes.schema[spec.sequence].dataType, DateType)
        or hot_keys(changes, spec.keys) is None
    ):
        return versions(states, spec.keys, spec.sequence, tracked_cols)

    partitioned = states.repartitionByRange(
        get_shuffle_partitions(changes.sparkSession), *spec.keys, spec.sequence
    )
    partitioned = partitioned.withColumn("_range", F.spark_partition_id())
    first_start = F.first(START_AT).over(
        Window.partitionBy(*spec.keys, "_range").orderBy(START_AT)
    )
    periods = _to_open_periods(partitioned, spec.sequence).withColumn(
        "_range_start", first_start
    )
    partial_versions = materialize(
        _merge_consecutive_periods(periods, [*spec.keys, "_range"], tracked_cols).drop(
            "_range"
        )
    )
    is_boundary = (F.col(START_AT) == F.col("_range_start")) | F.col(END_AT).isNull()
    merged = _merge_consecutive_periods(
        partial_versions.filter(is_boundary), spec.keys, tracked_cols
    )
    return (
        partial_versions.filter(~is_boundary).unionByName(merged).drop("_range_start")
    )


def versions(
    states: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse each run of consecutive states with equal ``tracked_cols`` into one version.

    Other columns come from the run's last state. ``states`` must have one row per key and sequence. Each key is sorted
    in one task, so the sequence must have low cardinality, such as dates or loads. Otherwise use ``history``.
    """
    return _merge_consecutive_periods(
        _to_open_periods(states, sequence_col), keys, tracked_cols
    )


def is_valid_at(as_of: Column) -> Column:
    """Return whether a version is valid at the given point in time."""
    return (F.col(START_AT) <= as_of) & (
        F.col(END_AT).isNull() | (F.col(END_AT) > as_of)
    )


def get_current_versions(scd2_df: DataFrame) -> DataFrame:
    """Return the current row for each key of an SCD Type 2 table."""
    return scd2_df.filter(F.col(END_AT).isNull()).drop(START_AT, END_AT)


def _to_open_periods(states: DataFrame, sequence_col: str) -> DataFrame:
    other_cols = (
        f"`{name}`"
        for name in states.columns
        if name not in (sequence_col, START_AT, END_AT)
    )
    null_end = f"CAST(NULL AS {states.schema[sequence_col].dataType.simpleString()})"
    return states.selectExpr(
        *other_cols, f"`{sequence_col}` AS {START_AT}", f"{null_end} AS {END_AT}"
    )


def _merge_consecutive_periods(
    periods: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """End each open period at the start of the next, and merge the two if their ``tracked_cols`` are equal."""
    window_spec = f"PARTITION BY {_quote_columns(keys)} ORDER BY {START_AT}"
    tracked_struct = f"struct({_quote_columns(tracked_cols)})"
    flagged = periods.selectExpr(
        "*",
        f"lag(if({END_AT} IS NULL, {tracked_struct}, NULL)) OVER ({window_spec}) IS DISTINCT FROM {tracked_struct} AS _opens_run",
        f"{END_AT} IS NOT NULL OR lead({tracked_struct}) OVER ({window_spec}) IS DISTINCT FROM {tracked_struct} AS _closes_run",
        f"coalesce({END_AT}, lead({START_AT}) OVER ({window_spec})) AS _run_end",
    )
    run_start = f"max(if(_opens_run, {START_AT}, NULL)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _run_start"
    bounds = {START_AT: f"_run_start AS {START_AT}", END_AT: f"_run_end AS {END_AT}"}
    runs = flagged.selectExpr("*", run_start).filter("_closes_run")
    return runs.selectExpr(*(bounds.get(name, f"`{name}`") for name in periods.columns))


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
