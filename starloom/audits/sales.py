"""Audits of how cleaning, dimension version joins and late-arriving data affect sales figures."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.functions.dates import month_start
from starloom.functions.nulls import all_not_null
from starloom.operators.joins import lookup_join, measured, star_join
from starloom.operators.ordering import exact_quantile, with_cumulative_counts
from starloom.plans.cleaning import SALES_DATES, sales_cleaning_rules
from starloom.plans.datasets import open_datasets
from starloom.sources.feeds import LOADED_AT, SALES
from starloom.storage.scratch import materialize


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load month, how many sales values were repaired or set to null and the net change in amount."""
    return count_repairs(open_datasets(spark, data_dir).raw(SALES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts from bronze to gold, showing the fan-out from joining dimension versions."""
    datasets = open_datasets(spark, data_dir)
    return reconcile_layers(
        datasets.raw(SALES), datasets.customer_history(), datasets.product_history()
    )


def sales_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5, min_rows: int = 10
) -> DataFrame:
    """Flag prices far from their product's median, since cleaning accepts any positive price."""
    return find_price_outliers(
        open_datasets(spark, data_dir).raw(SALES), factor, min_rows
    )


def month_close_restatement(
    spark: SparkSession, data_dir: str, closing_day: int = 10
) -> DataFrame:
    """Measure sales that arrived after month-end close, which falls on ``closing_day`` of the following month."""
    return compute_restatements(open_datasets(spark, data_dir).sales(), closing_day)


def count_repairs(raw_sales: DataFrame) -> DataFrame:
    """Count repairs per load month by comparing raw and cleaned values."""
    cleaned_cols = sales_cleaning_rules()
    raw_amount = F.col("sls_sales")
    cleaned_amount = cleaned_cols["sls_sales"]
    return raw_sales.groupBy(month_start(LOADED_AT).alias("load_month")).agg(
        F.count("*").alias("row_count"),
        sum(F.count(name) - F.count(cleaned_cols[name]) for name in SALES_DATES).alias(
            "dates_voided"
        ),
        F.count_if(raw_amount.isNull() & cleaned_amount.isNotNull()).alias(
            "amounts_filled"
        ),
        F.count_if(raw_amount.isNotNull() & cleaned_amount.isNull()).alias(
            "amounts_voided"
        ),
        F.count_if(raw_amount != cleaned_amount).alias("amounts_changed"),
        F.count_if(
            (F.zeroifnull("sls_price") <= 0) & cleaned_cols["sls_price"].isNotNull()
        ).alias("prices_derived"),
        (total(cleaned_amount) - total(raw_amount)).alias("amount_shift"),
    )


def reconcile_layers(
    raw_sales: DataFrame, customer_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Return layer totals per order month, weighting each line by its join fan-out instead of building the fact table."""

    def find_multi_version_keys(
        keys_df: DataFrame, key: str, count_col: str
    ) -> DataFrame:
        return (
            keys_df.toDF(key)
            .groupBy(key)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )

    version_counts = {
        "sls_cust_id": find_multi_version_keys(
            customer_history.select("customer_key"), "sls_cust_id", "customer_versions"
        ),
        "sls_prd_key": find_multi_version_keys(
            product_history.select("product_number"), "sls_prd_key", "product_versions"
        ),
    }
    order_lines = star_join(raw_sales, version_counts).fillna(
        {"customer_versions": 1, "product_versions": 1}
    )
    cleaned_cols = sales_cleaning_rules()
    fan_out = F.col("customer_versions") * F.col("product_versions")
    return order_lines.groupBy(
        month_start(cleaned_cols["sls_order_dt"]).alias("order_month")
    ).agg(
        F.count("*").alias("bronze_rows"),
        total("sls_sales").alias("bronze_amount"),
        total(cleaned_cols["sls_sales"]).alias("silver_amount"),
        total(fan_out).alias("gold_rows"),
        total(cleaned_cols["sls_sales"] * fan_out).alias("gold_amount"),
        F.count_if(fan_out > 1).alias("multiplied_rows"),
    )


def find_price_outliers(raw_sales: DataFrame, factor: int, min_rows: int) -> DataFrame:
    """Return lines priced over ``factor`` times above or below the exact median of a product with ``min_rows`` or more."""
    priced_sales = raw_sales.filter(
        F.col("sls_prd_key").isNotNull() & (F.col("sls_price") > 0)
    )
    histogram = materialize(priced_sales.groupBy("sls_prd_key", "sls_price").count())
    medians = (
        with_cumulative_counts(histogram, ["sls_prd_key"], "sls_price", "count")
        .filter(F.col("rows_in_all") >= min_rows)
        .groupBy("sls_prd_key")
        .agg(exact_quantile("sls_price", Fraction(1, 2)).alias("median_price"))
    )
    price = F.col("sls_price").cast("long")
    median = F.col("median_price").cast("long")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    order_lines = priced_sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_price", LOADED_AT
    )
    flagged_lines = lookup_join(
        order_lines, measured(medians), "sls_prd_key", "inner"
    ).withColumn("direction", direction)
    return flagged_lines.filter(all_not_null("direction"))


def compute_restatements(sales: DataFrame, closing_day: int) -> DataFrame:
    """Return one row per order month, separating sales loaded by the closing day from late-arriving sales."""
    days_late = (
        F.datediff(F.to_date("loaded_at"), F.last_day("order_date")) - closing_day
    )
    is_late = F.col("days_late") > 0
    amount = F.col("sales_amount")
    dated_sales = sales.filter(all_not_null("order_date")).withColumn(
        "days_late", days_late
    )
    return dated_sales.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count_if(~is_late).alias("closed_rows"),
        total(F.when(~is_late, amount)).alias("closed_revenue"),
        F.count_if(is_late).alias("late_rows"),
        total(F.when(is_late, amount)).alias("late_revenue"),
        F.max(F.when(is_late, F.col("days_late"))).alias("max_days_late"),
    )
