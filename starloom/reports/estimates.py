"""Approximate dashboard metrics computed from sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.functions.dates import month_start
from starloom.functions.nulls import all_not_null
from starloom.plans.datasets import open_datasets
from starloom.plans.facts import with_current_category
from starloom.sources.feeds import SALES

# Relative standard error of approximate distinct counts. A sketch at this precision takes 13 KB.
_STANDARD_ERROR = 0.01
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct buyers by month, by year and overall."""
    datasets = open_datasets(spark, data_dir)
    return estimate_distinct_buyers(datasets.sales(), datasets.products(category=True))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return estimate_order_value_quantiles(open_datasets(spark, data_dir).sales())


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Find customer and product keys that appear in at least ``1 / one_in`` of sales rows, e.g. catch-all accounts."""
    return find_heavy_hitters(
        open_datasets(spark, data_dir).raw(SALES),
        ["sls_cust_id", "sls_prd_key"],
        one_in,
    )


def estimate_distinct_buyers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and period. Row order and duplicates do not affect the estimate."""
    lines = with_current_category(
        sales.filter(all_not_null("customer_id", "order_date")), products
    )
    date_string = F.col("order_date").cast("string")
    periods = F.array(
        date_string.substr(1, len("yyyy-MM")),
        date_string.substr(1, len("yyyy")),
        F.lit("all"),
    )
    by_period = lines.withColumn("period", F.explode(periods)).groupBy(
        "category", "period"
    )
    return by_period.agg(
        F.count("*").alias("row_count"),
        F.approx_count_distinct("customer_id", _STANDARD_ERROR).alias("buyers"),
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate order value quantiles per month, assigning each order to the month of its earliest order date."""
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sales.filter(all_not_null("order_number"))
        .groupBy("order_number")
        .agg(
            month_start(F.min("order_date")).alias("order_month"),
            total("sales_amount").alias("value"),
        )
        .filter(all_not_null("order_month"))
        .groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Return each column's non-null values that appear in at least ``1 / one_in`` of the rows.

    A frequent-items sketch yields at most ``2 * one_in`` candidates per column, with no false negatives. A second
    pass counts only those candidates, so the long tail of keys is never shuffled.
    """
    frequent_items = df.freqItems(list(columns), 1 / (2 * one_in)).first()
    candidates = (
        F.when(F.col(name).isin(values), F.col(name).cast("string")).alias(name)
        for name, values in zip(columns, frequent_items)
    )
    return (
        df.select(*candidates)
        .unpivot([], None, "key_column", "key_value")
        .dropna()
        .groupBy("key_column", "key_value")
        .agg(
            F.count("*").alias("estimated_rows"),
            F.lit(df.count()).cast("long").alias("total_rows"),
        )
        .filter(F.col("estimated_rows") * one_in >= F.col("total_rows"))
    )
