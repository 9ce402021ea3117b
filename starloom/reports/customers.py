"""Customer reports. Sales are pre-aggregated by customer and day or month before window functions are applied."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.functions.dates import age_in_years, day, month_from_number, month_number
from starloom.functions.nulls import all_not_null
from starloom.functions.text import UNKNOWN
from starloom.operators.joins import lookup_join, measured
from starloom.operators.ordering import with_sums_before
from starloom.plans.datasets import open_datasets
from starloom.plans.facts import key_by_customer_id
from starloom.storage.scratch import materialize

REPORT_DATE = date(2025, 1, 1)

_NUM_SCORE_BINS = 5
# Inclusive lower bound of each age band, in descending order.
_AGE_BANDS = {60: "60+", 50: "50-59", 40: "40-49", 30: "30-39", 0: "0-29"}


def customer_lifetime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's orders, products, revenue, first and last order date and longest gap between orders."""
    datasets = open_datasets(spark, data_dir)
    return compute_lifetime_metrics(datasets.sales(), datasets.customers(country=True))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, using orders before ``report_date``."""
    rfm_metrics = materialize(
        compute_rfm_metrics(open_datasets(spark, data_dir).sales(), report_date)
    )
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("revenue"),
    }
    return with_quintile_scores(rfm_metrics, score_inputs)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and revenue for customer cohorts defined by month of first purchase."""
    return compute_cohort_retention(open_datasets(spark, data_dir).sales())


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to known customers by age at purchase, gender and marital status."""
    datasets = open_datasets(spark, data_dir)
    return aggregate_by_demographics(datasets.sales(), datasets.customers(person=True))


def compute_lifetime_metrics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime metrics per customer. Counts and revenue are zero for customers with no purchases."""
    order_totals = sales.groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("order_count"),
        total("sales_amount").alias("revenue"),
    )
    product_counts = sales.groupBy("customer_id").agg(
        F.countDistinct("product_number").alias("product_count")
    )
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_dates = (
        sales.select("customer_id", "order_date")
        .distinct()
        .withColumn("previous_day", previous_order_date)
    )
    date_metrics = order_dates.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max(F.datediff("order_date", "previous_day")).alias("longest_gap_days"),
    )
    report = key_by_customer_id(customers, "customer_key", "customer_number", "country")
    for metrics in (order_totals, product_counts, date_metrics):
        report = report.join(metrics, "customer_id", "left")
    zero_filled_columns = (
        F.zeroifnull(name).alias(name)
        for name in ("order_count", "product_count", "revenue")
    )
    return report.select(
        "customer_key",
        "customer_number",
        "country",
        *zero_filled_columns,
        *date_metrics.columns[1:],
    )


def compute_rfm_metrics(sales: DataFrame, report_date: date) -> DataFrame:
    """Compute each customer's days since last order, order count and revenue from sales before ``report_date``."""
    prior_sales = sales.filter(
        F.col("customer_id").isNotNull() & (F.col("order_date") < day(report_date))
    )
    return prior_sales.groupBy("customer_id").agg(
        F.datediff(day(report_date), F.max("order_date")).alias("recency_days"),
        F.countDistinct("order_number").alias("order_count"),
        total("sales_amount").alias("revenue"),
    )


def with_quintile_scores(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Add a quintile score per integer metric: 1 + floor(5 * fraction of rows with a strictly lower value).

    The exact lower bound of each score is computed from a histogram. Rows are then scored against these few
    thresholds, which avoids a global sort or a join.
    """
    metric_values = F.array(*(metric.cast("long") for metric in metrics.values()))
    histogram = (
        df.select(F.posexplode(metric_values).alias("merit", "value"))
        .groupBy("merit", "value")
        .count()
    )
    ranked, totals = with_sums_before(
        histogram, ["merit", "value"], {"earlier": F.col("count")}
    )
    row_count = max(totals["earlier"] // len(metrics), 1)
    quintile = F.expr(
        f"{_NUM_SCORE_BINS} * (earlier - merit * {row_count}L) div {row_count}"
    ).alias("fifths")
    thresholds = sorted(
        ranked.groupBy("merit", quintile).agg(F.min("value").alias("lowest")).collect(),
        reverse=True,
    )

    def compute_score(index: int, metric: Column) -> Column:
        cases = (
            F.when(metric >= threshold.lowest, threshold.fifths + 1)
            for threshold in thresholds
            if threshold.merit == index
        )
        return F.coalesce(*cases, F.lit(1))

    return df.withColumns(
        {
            name: compute_score(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute retention and revenue per cohort and month offset, omitting months with no active customers."""
    cohort_activity = (
        sales.filter(all_not_null("customer_id", "order_date"))
        .groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(total("sales_amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.first("active_customers").over(
                Window.partitionBy("cohort").orderBy("month")
            ),
        )
    )
    return cohort_activity.select(
        month_from_number(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def aggregate_by_demographics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by age band, gender and marital status.

    A customer is counted in every age band in which they made a purchase.
    """
    demographics = measured(
        key_by_customer_id(customers, "birthdate", "gender", "marital_status")
    )
    lines = lookup_join(sales, demographics, "customer_id", "inner").withColumn(
        "age", age_in_years("birthdate", "order_date")
    )
    age_band = F.coalesce(
        *(
            F.when(F.col("age") >= min_age, label)
            for min_age, label in _AGE_BANDS.items()
        ),
        F.lit(UNKNOWN),
    )
    return lines.groupBy(age_band.alias("age_band"), "gender", "marital_status").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_number").alias("order_count"),
        total("sales_amount").alias("revenue"),
    )
