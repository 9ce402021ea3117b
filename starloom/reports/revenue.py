"""Revenue and shipping reports by period, country and category."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import safe_divide, total
from starloom.functions.dates import month_number, month_start
from starloom.functions.nulls import all_not_null
from starloom.functions.text import UNKNOWN
from starloom.operators.cubes import cube_with_distinct_count
from starloom.operators.joins import star_join
from starloom.operators.ordering import exact_quantile
from starloom.plans.datasets import open_datasets
from starloom.plans.facts import key_by_customer_id, with_current_country
from starloom.plans.products import get_current_categories
from starloom.storage.tables import TableSpec
from starloom.storage.warehouse import publish

SALES_CUBE = TableSpec(
    "gold.sales_cube", "Sales by year, country and category, with all subtotals."
)


def sales_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish sales by year, country and category, with all subtotals."""
    datasets = open_datasets(spark, data_dir)
    cube_df = cube(
        datasets.sales(),
        datasets.customers(country=True),
        datasets.products(category=True),
    )
    return publish(cube_df, SALES_CUBE, warehouse_dir)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and year-to-date revenue per category, with month-over-month and year-over-year growth."""
    datasets = open_datasets(spark, data_dir)
    return compute_monthly_trend(datasets.sales(), datasets.products(category=True))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days to ship and late shipments per country and month."""
    datasets = open_datasets(spark, data_dir)
    return compute_shipping_times(datasets.sales(), datasets.customers(country=True))


def cube(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales over all eight grouping sets of year, country and category.

    ``rollup_level`` is a bitmask of the rolled-up columns: 4 for year, 2 for country and 1 for category.
    """
    group_columns = ("order_year", "country", "category")
    dimensions = {
        "customer_id": key_by_customer_id(customers, "country"),
        "product_number": get_current_categories(products),
    }
    lines = star_join(sales.withColumn("order_year", F.year("order_date")), dimensions)
    lines = lines.fillna(UNKNOWN, subset=["country", "category"])
    measures = {
        "row_count": F.lit(1),
        "units": F.col("quantity"),
        "revenue": F.col("sales_amount"),
    }
    cube_df = cube_with_distinct_count(
        lines, group_columns, measures, distinct="order_number", name="order_count"
    )
    return cube_df.select(
        "rollup_level", *group_columns, "row_count", "order_count", "units", "revenue"
    )


def compute_monthly_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per category and month with sales. Growth is null unless the base month had positive revenue."""
    product_revenue = (
        sales.filter(all_not_null("order_date"))
        .groupBy("product_number", month_start("order_date").alias("order_month"))
        .agg(F.sum("sales_amount").alias("revenue"))
    )
    revenue_with_category = product_revenue.join(
        get_current_categories(products), "product_number", "left"
    )
    by_month = revenue_with_category.fillna(UNKNOWN, subset="category").groupBy(
        "category", "order_month"
    )
    category_window = Window.partitionBy("category").orderBy(
        month_number("order_month")
    )

    def compute_growth(lag_months: int) -> Column:
        return (
            safe_divide(
                F.col("revenue"),
                F.sum("revenue").over(
                    category_window.rangeBetween(-lag_months, -lag_months)
                ),
            )
            - 1
        )

    year_to_date = F.sum("revenue").over(
        Window.partitionBy("category", F.year("order_month")).orderBy("order_month")
    )
    metrics = {
        "revenue_ytd": year_to_date,
        "growth_month": compute_growth(1),
        "growth_year": compute_growth(12),
    }
    return by_month.agg(total("revenue").alias("revenue")).withColumns(metrics)


def compute_shipping_times(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute shipping metrics per country and order month, with exact percentiles from a histogram of days to ship."""
    group_columns = ["country", "order_month"]
    days_to_ship = F.col("days")
    lines = sales.select(
        "customer_id",
        month_start("order_date").alias("order_month"),
        F.datediff("shipping_date", "order_date").alias("days"),
        (F.col("shipping_date") > F.col("due_date")).alias("is_late"),
    )
    # Exclude unshipped lines with conditional counts, since a filter would make Spark evaluate both dates three times.
    histogram = (
        with_current_country(lines, customers)
        .groupBy(*group_columns, "days")
        .agg(
            F.count_if(days_to_ship >= 0).alias("rows"),
            F.count_if("is_late").alias("late_rows"),
        )
        .filter(F.col("rows") > 0)
    )
    month_window = Window.partitionBy(*group_columns)
    counts = {
        "rows_up_to": F.sum("rows").over(month_window.orderBy(days_to_ship)),
        "rows_in_all": F.sum("rows").over(month_window),
    }
    by_month = histogram.withColumns(counts).groupBy(*group_columns)
    return by_month.agg(
        F.sum("rows").alias("row_count"),
        F.sum("late_rows").alias("late_rows"),
        (F.sum(days_to_ship * F.col("rows")) / F.sum("rows")).alias("mean_days"),
        exact_quantile("days", Fraction(50, 100)).alias("median_days"),
        exact_quantile("days", Fraction(95, 100)).alias("p95_days"),
    )
