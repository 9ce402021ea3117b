"""Source feed audits: delivery gaps, volume anomalies and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.functions.dates import month_start
from starloom.plans.cleaning import sales_cleaning_rules
from starloom.plans.datasets import open_datasets
from starloom.session import small_tasks
from starloom.sources.feeds import FEEDS, LOADED_AT, SALES
from starloom.storage.scratch import materialize


def feed_delivery_report(
    spark: SparkSession, data_dir: str, lookback: int = 28, factor: int = 3
) -> DataFrame:
    """Report daily deliveries per feed, flagging gaps and volumes ``factor`` times above or below the rolling mean."""
    datasets = open_datasets(spark, data_dir)
    return compute_daily_delivery_stats(
        {feed.name: datasets.raw(feed) for feed in FEEDS}, lookback, factor
    )


def sales_redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered order lines overstate monthly revenue."""
    # The grouping key is nearly unique, so each task holds aggregation state for every row it reads.
    with small_tasks(spark):
        return materialize(
            compute_redelivery_impact(open_datasets(spark, data_dir).raw(SALES))
        )


def compute_daily_delivery_stats(
    feeds: Mapping[str, DataFrame], lookback: int, factor: int
) -> DataFrame:
    """Return one row per feed and load date, compared with the previous ``lookback`` load dates."""
    loads = reduce(
        DataFrame.union,
        (df.select(F.lit(name), F.to_date(LOADED_AT)) for name, df in feeds.items()),
    )
    daily_counts = (
        loads.toDF("feed", "load_date")
        .groupBy("feed", "load_date")
        .agg(F.count("*").alias("row_count"))
    )
    window = Window.partitionBy("feed").orderBy("load_date")
    window_metrics = {
        "days_missed": F.datediff("load_date", F.lag("load_date").over(window)) - 1,
        "usual_rows": F.avg("row_count").over(window.rowsBetween(-lookback, -1)),
    }
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    volume = (
        F.when(row_count > baseline * factor, "surge")
        .when(row_count * factor < baseline, "drop")
        .otherwise("normal")
    )
    return daily_counts.withColumns(window_metrics).withColumn("volume", volume)


def compute_redelivery_impact(raw_sales: DataFrame) -> DataFrame:
    """Return duplicate counts and revenue per order month. Duplicates match on every column except load time."""
    line_counts = raw_sales.groupBy(*SALES.schema.names).count()
    cleaned_cols = sales_cleaning_rules()
    occurrences = F.col("count")
    amount = cleaned_cols["sls_sales"]
    return line_counts.groupBy(
        month_start(cleaned_cols["sls_order_dt"]).alias("order_month")
    ).agg(
        total(occurrences).alias("row_count"),
        total(occurrences - 1).alias("repeated_rows"),
        total(amount * occurrences).alias("revenue"),
        total(amount * (occurrences - 1)).alias("repeated_revenue"),
    )
