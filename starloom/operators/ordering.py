"""Order-dependent computations that avoid sorting an entire group or table in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import materialize

_BLOCK = "_block"
# 32-bit integers split into at most 2**16 ranges of at most 2**16 values each.
_RANGE_BITS = 16


def with_next_date(
    df: DataFrame, key: str, date_col: str, tie_break: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``lead(date_col)`` per key, ordered by ``date_col`` and ``tie_break`` with nulls first.

    For every row except the last of a day, the next date is that same day. Rows are therefore first ranked within salt
    buckets of each day, and only the last row of each bucket enters the key's window across all dates.
    """
    salted = df.withColumn(
        "_salt", F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    )
    bucket_window = Window.partitionBy(key, date_col, "_salt").orderBy(
        *(F.desc_nulls_last(column) for column in tie_break)
    )
    resolved_bucket = F.when(
        F.row_number().over(bucket_window) > 1, F.xxhash64(date_col, "_salt")
    )
    key_window = Window.partitionBy(key, "_settled_slice").orderBy(date_col, *tie_break)
    next_date = F.when(
        F.col("_settled_slice").isNull(), F.lead(date_col).over(key_window)
    ).otherwise(F.col(date_col))
    return salted.withColumn("_settled_slice", resolved_bucket).select(
        *df.columns, next_date.alias(output_col)
    )


def with_sums_before(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each named integer expression in ``weights``, in global ``order_by`` order.

    Also returns the grand totals. Rows are range-partitioned and summed within each partition; only one row of totals
    per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(_BLOCK, F.spark_partition_id())
    )
    totals_df = partitioned.groupBy(_BLOCK).agg(
        *(total(weight).alias(name) for name, weight in weights.items())
    )
    partition_totals = {row[_BLOCK]: row for row in totals_df.collect()}
    partition_ids = range(max(partition_totals, default=0) + 1)

    preceding_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums, grand_totals = {}, {}
    for name, weight in weights.items():
        offsets = list(
            accumulate(
                (
                    partition_totals[i][name] if i in partition_totals else 0
                    for i in partition_ids
                ),
                initial=0,
            )
        )
        local_sum = F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))
        prefix_sums[name] = (
            F.lit(offsets).cast("array<bigint>")[F.col(_BLOCK)] + local_sum
        )
        grand_totals[name] = offsets[-1]
    return partitioned.withColumns(prefix_sums).drop(_BLOCK), grand_totals


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative (``rows_up_to``) and total (``rows_in_all``) counts per non-null key to a histogram of int values.

    Counts are accumulated over coarse value ranges and then within each range, so no window holds more than
    65,536 rows, regardless of how many distinct values a key has.
    """
    bucketed = histogram.withColumn(_BLOCK, F.shiftright(value_col, _RANGE_BITS))
    key_window = Window.partitionBy(*keys)
    range_counts = bucketed.groupBy(*keys, _BLOCK).agg(
        F.sum(count_col).alias(count_col)
    )
    range_counts = range_counts.select(
        *keys,
        _BLOCK,
        (F.sum(count_col).over(key_window.orderBy(_BLOCK)) - F.col(count_col)).alias(
            "_rows_before"
        ),
        F.sum(count_col).over(key_window).alias("rows_in_all"),
    )
    local_count = F.sum(count_col).over(
        Window.partitionBy(*keys, _BLOCK).orderBy(value_col)
    )
    cumulative = bucketed.join(range_counts, [*keys, _BLOCK]).withColumn(
        "rows_up_to", F.col("_rows_before") + local_count
    )
    return cumulative.drop(_BLOCK, "_rows_before")


def exact_quantile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the smallest value whose cumulative share reaches ``quantile``."""
    reaches_quantile = (
        F.col("rows_up_to") * quantile.denominator
        >= F.col("rows_in_all") * quantile.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))
