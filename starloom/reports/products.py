"""Product reports: best sellers, margins and ABC classification."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import safe_divide, total
from starloom.functions.nulls import all_not_null
from starloom.operators.ordering import with_sums_before
from starloom.operators.temporal import as_of_join
from starloom.plans.datasets import open_datasets
from starloom.plans.facts import with_current_country
from starloom.plans.products import get_latest_versions, build_version_periods

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
_ABC_THRESHOLDS = {"A": Fraction(80, 100), "B": Fraction(95, 100), "C": Fraction(1)}


def top_products_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank the best-selling products per country and year."""
    datasets = open_datasets(spark, data_dir)
    return rank_best_sellers(
        datasets.sales(), datasets.customers(country=True), datasets.products(), top_n
    )


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin per product and year, using the cost as of each order date."""
    datasets = open_datasets(spark, data_dir)
    return margins(datasets.sales(), datasets.products())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products by cumulative revenue share. Products without positive revenue get class D."""
    datasets = open_datasets(spark, data_dir)
    return assign_abc_classes(datasets.sales(), datasets.products())


def rank_best_sellers(
    sales: DataFrame, customers: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` known products by revenue per country and year.

    Spark applies the window group limit within each task before the shuffle.
    """
    totals = (
        with_current_country(
            sales.filter(all_not_null("product_number", "order_date")), customers
        )
        .groupBy("country", F.year("order_date").alias("order_year"), "product_number")
        .agg(total("sales_amount").alias("revenue"), total("quantity").alias("units"))
    )
    totals_with_names = totals.join(
        get_latest_versions(products, "product_name"), "product_number"
    )
    rank = F.row_number().over(
        Window.partitionBy("country", "order_year").orderBy(
            F.desc("revenue"), "product_number"
        )
    )
    return totals_with_names.select(
        "country",
        "order_year",
        rank.alias("sales_rank"),
        "product_number",
        "product_name",
        "revenue",
        "units",
    ).filter(F.col("sales_rank") <= top_n)


def margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross margin per product number and year.

    Only lines with an amount, a quantity and a product version valid on the order date are included.
    """
    lines = sales.filter(all_not_null("product_number", "sales_amount", "quantity"))
    lines_with_cost = as_of_join(
        lines,
        build_version_periods(products, "cost"),
        "product_number",
        F.col("order_date"),
    )
    by_year = lines_with_cost.filter(all_not_null("product_key")).groupBy(
        "product_number", F.year("order_date").alias("order_year")
    )
    revenue = F.sum("sales_amount")
    cost = F.sum(F.col("quantity").cast("long") * F.col("cost"))
    return by_year.agg(
        F.sum("quantity").alias("units"),
        revenue.alias("revenue"),
        cost.alias("cost_of_sales"),
        (revenue - cost).alias("margin"),
        safe_divide(revenue - cost, revenue).alias("margin_rate"),
        F.countDistinct("product_key").alias("version_count"),
    )


def assign_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Assign an ABC class to each known product number, ranking by revenue and breaking ties by product number."""
    sales_totals = sales.groupBy("product_number").agg(
        F.sum("sales_amount").alias("revenue")
    )
    product_numbers = products.select("product_number").dropna().distinct()
    product_revenue = product_numbers.join(
        sales_totals, "product_number", "left"
    ).fillna({"revenue": 0})

    has_revenue = F.col("revenue") > 0
    weights = {
        "products_ahead": F.lit(1),
        "revenue_ahead": F.when(has_revenue, F.col("revenue")),
    }
    ranked, totals = with_sums_before(
        product_revenue, [F.desc("revenue"), "product_number"], weights
    )
    preceding_revenue = F.col("revenue_ahead")
    total_revenue = totals["revenue_ahead"]
    class_cases = (
        F.when(preceding_revenue < math.ceil(share * total_revenue), name)
        for name, share in _ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_number",
        "revenue",
        F.when(has_revenue, F.col("products_ahead") + 1).alias("sales_rank"),
        F.when(
            has_revenue,
            F.try_divide(preceding_revenue + F.col("revenue"), F.lit(total_revenue)),
        ).alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("D")).alias("abc_class"),
    )
