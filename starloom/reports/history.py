"""Change logs and point-in-time reports built on the SCD type 2 dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.functions.dates import (
    day,
    timestamp_literal,
    month_from_number,
    month_number,
    month_start,
)
from starloom.operators.changes import END_AT, START_AT, is_valid_at
from starloom.plans import customers, products
from starloom.plans.datasets import open_datasets


def dim_products_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2023, 1, 1),
    new: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """List the product keys that were added or changed between two point-in-time snapshots."""
    return compare_products(open_datasets(spark, data_dir).product_history(), old, new)


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer attribute change log for downstream systems, with old value, new value and change time."""
    history = open_datasets(spark, data_dir).customer_history_by_any_change()
    return find_attribute_changes(history, "customer_key", customers.TRACKED_COLUMNS)


def customer_base_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2022, 2, 1),
    last_month: date = date(2025, 1, 1),
) -> DataFrame:
    """Count customers by country and marital status as of the start of each month."""
    history = open_datasets(spark, data_dir).customer_history_by_any_change()
    return compute_monthly_customer_base(history, first_month, last_month)


def compare_products(history: DataFrame, old: datetime, new: datetime) -> DataFrame:
    """Return one row per product key that was added or whose tracked columns differ between ``old`` and ``new``.

    Changes that were reverted between the two timestamps are not reported.
    """
    tracked = F.struct(*products.TRACKED)
    old_state, new_state = F.col("then"), F.col("now")
    snapshots = history.groupBy("product_key").agg(
        F.max(F.when(is_valid_at(timestamp_literal(old)), tracked)).alias("then"),
        F.max(F.when(is_valid_at(timestamp_literal(new)), tracked)).alias("now"),
    )
    changed_columns = F.array_compact(
        F.array(
            *(
                F.when(old_state[name] != new_state[name], name)
                for name in products.TRACKED
            )
        )
    )
    return snapshots.filter(
        new_state.isNotNull() & ~new_state.eqNullSafe(old_state)
    ).select(
        "product_key",
        F.when(old_state.isNull(), "added").otherwise("changed").alias("change_type"),
        changed_columns.alias("changed_columns"),
        old_state["cost"].alias("old_cost"),
        new_state["cost"].alias("new_cost"),
        old_state["category"].alias("old_category"),
        new_state["category"].alias("new_category"),
    )


def find_attribute_changes(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute change between consecutive versions, including when the old value took effect."""
    version_window = Window.partitionBy(key).orderBy(START_AT)
    previous = F.col("previous")

    def build_change(name: str) -> Column:
        value_start = F.when(
            previous.isNull() | ~previous[name].eqNullSafe(F.col(name)), F.col(START_AT)
        )
        old_value_start = F.max(value_start).over(
            version_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        values = previous[name].cast("string").alias("old_value"), F.col(name).cast(
            "string"
        ).alias("new_value")
        return F.struct(
            F.lit(name).alias("attribute"), *values, old_value_start.alias("old_since")
        )

    return (
        history.withColumn(
            "previous", F.lag(F.struct(*attributes)).over(version_window)
        )
        .withColumn("changes", F.array(*map(build_change, attributes)))
        .filter(previous.isNotNull())
        .select(key, F.col(START_AT).alias("changed_at"), F.inline("changes"))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def compute_monthly_customer_base(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count total and new customers per month start, country and marital status.

    Versions are pre-aggregated by the range of month starts they cover, so only the counts are exploded into months.
    """

    def ceil_to_month_number(timestamp: Column) -> Column:
        return month_number(timestamp) + (
            timestamp > month_start(timestamp).cast("timestamp_ntz")
        ).cast("int")

    month_ranges = history.withColumn(
        "joined_at", F.min(START_AT).over(Window.partitionBy("customer_key"))
    ).select(
        "country",
        "marital_status",
        F.greatest(
            ceil_to_month_number(F.col(START_AT)), month_number(day(first_month))
        ).alias("first"),
        F.least(
            ceil_to_month_number(F.col(END_AT)) - 1, month_number(day(last_month))
        ).alias("last"),
        ceil_to_month_number(F.col("joined_at")).alias("joined"),
    )
    monthly_counts = (
        month_ranges.filter(F.col("first") <= F.col("last"))
        .groupBy(
            "country",
            "marital_status",
            "first",
            "last",
            (F.col("joined") == F.col("first")).alias("starts_new"),
        )
        .count()
        .withColumn("month", F.explode(F.sequence("first", "last")))
    )
    return monthly_counts.groupBy(
        month_from_number(F.col("month")).alias("snapshot_date"),
        "country",
        "marital_status",
    ).agg(
        F.sum("count").alias("customers"),
        total(
            F.when(
                F.col("starts_new") & (F.col("month") == F.col("first")), F.col("count")
            )
        ).alias("new_customers"),
    )
