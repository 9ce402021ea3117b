"""Audits of CRM/ERP key coverage, referential integrity between sales and dimensions, and product validity periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.clock import DEFAULT_RUN_TIME
from starloom.functions.amounts import total
from starloom.functions.dates import day
from starloom.functions.nulls import all_not_null
from starloom.plans.datasets import open_datasets
from starloom.sources.feeds import LOCATIONS, PERSONS


def source_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer numbers between CRM and ERP, reporting missing keys, duplicates and gender conflicts."""
    datasets = open_datasets(spark, data_dir)
    return compute_customer_number_coverage(
        datasets.latest_crm(), datasets.cleaned(PERSONS), datasets.cleaned(LOCATIONS)
    )


def sales_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product keys in sales that are missing from their dimension, with the affected revenue."""
    datasets = open_datasets(spark, data_dir)
    sales = datasets.sales()
    customer_orphans = find_orphan_keys(
        sales, "customer_id", datasets.customers().select("customer_key"), "customer"
    )
    return customer_orphans.union(
        find_orphan_keys(
            sales,
            "product_number",
            datasets.products().select("product_number"),
            "product",
        )
    )


def product_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose validity periods have no start date, end before they start or overlap."""
    return find_invalid_periods(
        open_datasets(spark, data_dir).product_versions(DEFAULT_RUN_TIME)
    )


def compute_customer_number_coverage(
    latest_crm: DataFrame, persons: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per customer number in any input. Inputs are unioned to avoid join fan-out on duplicate keys."""
    source_rows = (
        latest_crm.select("cst_key", F.lit("crm"), "cst_gndr")
        .union(persons.select("cid", F.lit("person"), "gen"))
        .union(locations.select("cid", F.lit("location"), F.lit(None)))
        .toDF("customer_number", "source", "gender")
        .filter(all_not_null("customer_number"))
    )

    def has_gender(source: str, gender: str) -> Column:
        return F.count_if((F.col("source") == source) & (F.col("gender") == gender)) > 0

    has_conflict = (has_gender("crm", "Female") & has_gender("person", "Male")) | (
        has_gender("crm", "Male") & has_gender("person", "Female")
    )
    source_counts = source_rows.groupBy("customer_number").agg(
        *(
            F.count_if(F.col("source") == source).alias(f"{source}_rows")
            for source in ("crm", "person", "location")
        ),
        has_conflict.alias("gender_conflict"),
    )
    status = (
        F.when(F.col("crm_rows") == 0, "erp_only")
        .when(F.greatest("person_rows", "location_rows") == 0, "crm_only")
        .when(F.least("person_rows", "location_rows") > 0, "complete")
        .otherwise("partial")
    )
    return source_counts.select(
        "customer_number",
        "crm_rows",
        "person_rows",
        "location_rows",
        status.alias("status"),
        "gender_conflict",
    )


def find_orphan_keys(
    sales: DataFrame, key: str, dimension_keys: DataFrame, dimension: str
) -> DataFrame:
    """Return ``key`` values, including null, missing from ``dimension_keys``. Sales are aggregated before the join."""
    sales_by_key = sales.groupBy(key).agg(
        F.count("*").alias("row_count"),
        total("sales_amount").alias("revenue"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return sales_by_key.join(
        dimension_keys.toDF(key).distinct(), key, "left_anti"
    ).select(
        F.lit(dimension).alias("dimension"),
        F.col(key).cast("string").alias("source_key"),
        *sales_by_key.columns[1:],
    )


def find_invalid_periods(product_versions: DataFrame) -> DataFrame:
    """Return one row per product number with an invalid period.

    Overlaps are detected without pairwise comparison. Periods with the same start date always overlap, so they are
    aggregated by start date. Any other period overlaps if an earlier one ends on or after its start, or if it ends on
    or after the next start.
    """
    periods = product_versions.filter(F.col("prd_key") != "").select(
        F.col("prd_key").alias("product_number"),
        "cat_id",
        F.col("prd_start_dt").alias("first_day"),
        F.coalesce("prd_end_dt", day(date.max)).alias("last_day"),
    )
    counts = periods.groupBy("product_number").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("first_day").isNull()).alias("undated_rows"),
        F.count_if(F.col("last_day") < F.col("first_day")).alias("inverted_rows"),
        F.countDistinct("cat_id").alias("category_count"),
    )

    window = Window.partitionBy("product_number").orderBy("first_day")
    overlaps_earlier = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= F.col("first_day")
    overlaps_next = F.lead("first_day").over(window) <= F.col("last_day")
    overlaps = (
        periods.filter(F.col("first_day") <= F.col("last_day"))
        .groupBy("product_number", "first_day")
        .agg(F.count("*").alias("periods"), F.max("last_day").alias("last_day"))
        .withColumn(
            "is_overlapping", (F.col("periods") > 1) | overlaps_earlier | overlaps_next
        )
        .filter("is_overlapping")
        .groupBy("product_number")
        .agg(F.sum("periods").alias("overlapping_rows"))
    )

    violation_cols = ("undated_rows", "inverted_rows", "overlapping_rows")
    audit = counts.join(overlaps, "product_number", "left").fillna(
        {"overlapping_rows": 0}
    )
    return audit.filter(F.greatest(*violation_cols) > 0).select(
        "product_number", "row_count", *violation_cols, "category_count"
    )
