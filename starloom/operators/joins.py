"""Skew-tolerant joins that stay balanced when one key accounts for a large share of the rows.

The right side is broadcast if its size is within the session's ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, hot
keys are salted: their rows are distributed across salt buckets, and matching rows are replicated to every bucket.
Sampling only determines the number of buckets per key; the result always equals that of a plain join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.nulls import all_not_null
from starloom.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    run_in_parallel,
    get_shuffle_partitions,
)
from starloom.storage.scratch import materialize

_LANES = "_lanes"
_LANE = "_lane"
_SAMPLED = "_sampled"
_SAMPLE_FRACTION = 0.01
# Salt buckets are smaller than partitions, so that two buckets hashed to the same partition do not overload it.
_SALT_BUCKETS_PER_PARTITION = 4


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``rows`` is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def measured(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to get a reliable size estimate, unless it is already small enough to broadcast."""
    return rows if fits_broadcast(rows) else materialize(rows)


def measure_all(*dfs: DataFrame) -> list[DataFrame]:
    """Apply ``measured`` to several DataFrames in parallel."""
    return run_in_parallel(dfs[0].sparkSession, [partial(measured, df) for df in dfs])


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``dimension`` that has few rows per key.

    ``on`` names the join keys on both sides. Other column names must not overlap, so that the extra join condition
    ``where`` can use them. ``skew_of`` is a DataFrame with some or all of the keys of ``facts`` that is cheaper to sample.
    If the dimension is itself a join, pass it through ``measured`` first, since Spark greatly overestimates join sizes.
    """
    keys = [on] if isinstance(on, str) else list(on)
    size_bytes = estimate_size_bytes(dimension)
    threshold = get_broadcast_threshold(dimension.sparkSession)
    if size_bytes <= threshold:
        return _join(facts, F.broadcast(dimension), keys, how, where)
    sample_source = facts if skew_of is None else skew_of
    sampled_keys = [key for key in keys if key in sample_source.columns]
    if (hot_keys_df := hot_keys(sample_source, sampled_keys)) is not None:
        facts = _with_salt(
            _with_salt_bucket_counts(facts, hot_keys_df, sampled_keys),
            _LANES,
            _LANE,
            _input_partition_salt(),
        ).drop(_LANES)
        dimension = _replicate_across_salts(
            _with_salt_bucket_counts(dimension, hot_keys_df, sampled_keys),
            _LANES,
            _LANE,
        ).drop(_LANES)
        keys = [*keys, _LANE]
    # If the dimension's size per partition is within the broadcast threshold, hash join to avoid sorting the facts.
    if size_bytes <= threshold * get_shuffle_partitions(dimension.sparkSession):
        dimension = dimension.hint("shuffle_hash")
    return _join(facts, dimension, keys, how, where).drop(_LANE)


def star_join(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join several dimensions to ``facts``; ``dimensions`` maps each join key to its dimension."""
    dimensions = dict(zip(dimensions, measure_all(*dimensions.values())))
    joined = facts
    sample = build_shared_skew_sample(facts, dimensions)
    for key, dimension in dimensions.items():
        joined = lookup_join(joined, dimension, key, skew_of=sample)
    return joined


def build_shared_skew_sample(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one ``skew_of`` input for all the dimension joins, so skew detection scans ``facts`` at most once."""
    keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    return materialize(_sample_keys(facts, keys)) if len(keys) > 1 else facts


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many ``left`` or ``inner`` join that tolerates hot keys on either or both sides."""
    keys = [on] if isinstance(on, str) else list(on)
    right = right.filter(all_not_null(*keys))
    right_hot_keys = None if fits_broadcast(right) else hot_keys(right, keys)
    if right_hot_keys is None:
        return lookup_join(left, right, keys, how, skew_of=skew_of)

    def replicate_across_right_salts(rows: DataFrame) -> DataFrame:
        return _replicate_across_salts(
            _with_salt_bucket_counts(rows, right_hot_keys, keys), _LANES, "_share"
        ).withColumnRenamed(_LANES, "_shares")

    salted_right = _with_salt(
        _with_salt_bucket_counts(right, right_hot_keys, keys),
        _LANES,
        "_share",
        _input_partition_salt(),
    )
    salted_right = salted_right.withColumn("_matched", F.lit(True)).drop(_LANES)
    sample_source = None if skew_of is None else replicate_across_right_salts(skew_of)
    joined = lookup_join(
        replicate_across_right_salts(left),
        salted_right,
        [*keys, "_share"],
        how,
        skew_of=sample_source,
    )
    # A key that is hot on the right always has matches, so a replica in an empty salt bucket is not an unmatched row.
    return joined.filter(F.col("_matched") | (F.col("_shares") == 1)).drop(
        "_share", "_shares", "_matched"
    )


def distinct_anti_join(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that are not in ``existing``, using null-safe equality.

    One aggregation replaces a ``distinct`` and an anti join, and collapses duplicates before the shuffle.
    """
    flagged = rows.withColumn("_is_new", F.lit(True)).unionByName(
        existing.withColumn("_is_new", F.lit(False))
    )
    return (
        flagged.groupBy(*rows.columns)
        .agg(F.bool_and("_is_new").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def with_group_minimum(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the minimum ``value`` per ``key`` as ``name``, in one shuffle rather than the two of an aggregate and join.

    Minimums of hot keys are pre-aggregated so that their rows can be salted.
    """
    if (hot_keys_df := hot_keys(rows, [key])) is None:
        return rows.withColumn(name, F.min(value).over(Window.partitionBy(key)))
    hot_rows = _join(rows, F.broadcast(hot_keys_df), [key], "inner", null_safe=True)
    hot_keys_df = hot_rows.groupBy(key, _LANES).agg(F.min(value).alias(name))
    salted = _with_salt(
        _with_salt_bucket_counts(rows, hot_keys_df, [key]),
        _LANES,
        _LANE,
        _input_partition_salt(),
    )
    bucket_min = F.min(value).over(Window.partitionBy(key, _LANE))
    return salted.select(*rows.columns, F.coalesce(name, bucket_min).alias(name))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    lanes: str,
    salt_expr: Column,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join two DataFrames whose column ``lanes`` holds each key's salt bucket count, which must match on both sides.

    Each left row goes to the bucket selected by the integer ``salt_expr``; each right row is replicated to all buckets.
    """
    left = _with_salt(left, lanes, _LANE, salt_expr)
    right = _replicate_across_salts(right, lanes, _LANE).drop(lanes)
    return _join(left, right, [*keys, _LANE], how, where).drop(_LANE)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys frequent enough in a sample to need multiple salt buckets, or None if there are none.

    There cannot be more hot keys than total salt buckets, which bounds the data collected and broadcast.
    """
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    key_counts = (
        _sample_keys(rows, keys).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    bucket_size = key_counts.agg(
        F.greatest(F.sum("_rows") / total_buckets, F.lit(1))
    ).scalar()
    hot_keys_df = key_counts.select(
        *keys, F.ceil(F.col("_rows") / bucket_size).cast("int").alias(_LANES)
    ).filter(F.col(_LANES) > 1)
    collected = hot_keys_df.toArrow()
    return (
        rows.sparkSession.createDataFrame(collected, hot_keys_df.schema)
        if collected.num_rows
        else None
    )


def _sample_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    if _SAMPLED in rows.columns:
        return rows
    return rows.select(*keys, F.lit(True).alias(_SAMPLED)).sample(
        _SAMPLE_FRACTION, seed=0
    )


def _with_salt_bucket_counts(
    rows: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Use a null-safe join, because null is often the most frequent key.
    return _join(rows, F.broadcast(hot_keys_df), keys, "left", null_safe=True).fillna(
        {_LANES: 1}
    )


def _input_partition_salt() -> Column:
    """Return a salt that spreads even identical rows and, unlike a random salt, is stable across task retries."""
    return F.spark_partition_id()


def _with_salt(
    rows: DataFrame, lanes: str, salt_col: str, salt_expr: Column
) -> DataFrame:
    return rows.withColumn(salt_col, F.pmod(salt_expr, F.col(lanes)).cast("int"))


def _replicate_across_salts(rows: DataFrame, lanes: str, salt_col: str) -> DataFrame:
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(lanes).cast("int") - 1))
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    keys_match = F.expr(
        " AND ".join(
            f"`{left_key}` {equality_op} `{right_key}`"
            for left_key, right_key in right_aliases.items()
        )
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
