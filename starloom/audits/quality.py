"""Data quality audits: expectation counts, quarantine, code mappings and column profiles."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField

from starloom.clock import DEFAULT_RUN_TIME
from starloom.functions.amounts import total
from starloom.functions.dates import timestamp_literal
from starloom.functions.expectations import (
    fails_any_rule,
    failed_rule_names,
    failure_counts,
)
from starloom.plans import catalog
from starloom.plans.cleaning import CLEANING_SPECS, CODED_COLUMNS
from starloom.plans.datasets import open_datasets
from starloom.session import run_in_parallel, create_literal_df
from starloom.sources.feeds import FEEDS, LOADED_AT, SALES
from starloom.storage.tables import TableSpec
from starloom.storage.warehouse import Warehouse

EXPECTATION_COUNTS = TableSpec(
    "audit.expectation_counts", "Passing and failing rows per expectation and run."
)
VALID_SALES = TableSpec(
    "silver.crm_sales_details_valid",
    "The cleaned order lines that meet every expectation.",
)
QUARANTINED_SALES = TableSpec(
    "audit.sales_quarantine", "The cleaned order lines that break an expectation."
)


def expectation_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Count passing and failing rows for each expectation and store the counts with the run time."""
    datasets = open_datasets(spark, data_dir)
    counts = reduce(
        DataFrame.union,
        (
            count_expectation_results(
                datasets.cleaned(feed), CLEANING_SPECS[feed].silver
            )
            for feed in FEEDS
        ),
    )
    is_current_run = F.col("run_time") == timestamp_literal(run_time)
    table = Warehouse(spark, warehouse_dir).table(EXPECTATION_COUNTS)
    counts = counts.withColumn("run_time", timestamp_literal(run_time))
    table.replace(
        table.read().filter(~is_current_run).union(counts) if table.head() else counts
    )
    return table.read().filter(is_current_run).drop("run_time")


def sales_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enforce the sales expectations: write valid and invalid lines to separate tables and return the invalid ones."""
    sales = open_datasets(spark, data_dir).cleaned(SALES)
    rules = catalog.SALES_LINES.expectations
    warehouse = Warehouse(spark, warehouse_dir)
    valid_table = warehouse.table(VALID_SALES)
    quarantine_table = warehouse.table(QUARANTINED_SALES)
    invalid_sales = sales.filter(fails_any_rule(rules)).withColumn(
        "failed_rules", failed_rule_names(rules)
    )
    run_in_parallel(
        spark,
        [
            partial(valid_table.replace, sales.filter(~fails_any_rule(rules))),
            partial(quarantine_table.replace, invalid_sales),
        ],
    )
    return quarantine_table.read()


def code_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw value of the coded columns with its mapped label, to identify unmapped codes."""
    datasets = open_datasets(spark, data_dir)
    coded_cols = {
        feed: [name for name in feed.schema.names if name in CODED_COLUMNS]
        for feed in FEEDS
    }
    unpivoted_dfs = (
        datasets.raw(feed).unpivot([], names, "column_name", "raw_value")
        for feed, names in coded_cols.items()
        if names
    )
    counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    labels = (
        F.when(F.col("column_name") == name, rule("raw_value"))
        for name, rule in CODED_COLUMNS.items()
    )
    return counts.select(
        "column_name",
        "raw_value",
        F.coalesce(*labels).alias("clean_value"),
        "row_count",
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed column: exact null, distinct and padded value counts, and maximum string length."""
    datasets = open_datasets(spark, data_dir)
    return profile_columns(
        spark, {feed.name: datasets.raw(feed).drop(LOADED_AT) for feed in FEEDS}
    )


def count_expectation_results(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return pass and fail counts for each of the dataset's expectations, computed in a single scan."""
    counts = df.agg(F.count("*").alias("row_count"), *failure_counts(spec.expectations))
    passed = F.col("row_count") - F.col("failed")
    return counts.unpivot("row_count", None, "expectation", "failed").select(
        F.lit(spec.name).alias("dataset"),
        "expectation",
        passed.alias("passed"),
        "failed",
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string, integer or date column. Values are counted first, so each distinct one is evaluated once."""
    columns = [(name, field) for name, df in tables.items() for field in df.schema]

    def select_values(column_id: int, table_name: str, field: StructField) -> DataFrame:
        value = (
            F.unix_date(field.name)
            if field.dataType == DateType()
            else F.col(field.name)
        )
        text, number = (
            (value, F.lit(None))
            if field.dataType == StringType()
            else (F.lit(None), value)
        )
        return tables[table_name].select(
            F.lit(column_id), text.cast("string"), number.cast("long")
        )

    all_values = reduce(
        DataFrame.union,
        (select_values(column_id, *column) for column_id, column in enumerate(columns)),
    )
    value_counts = (
        all_values.toDF("column_id", "text", "number")
        .groupBy("column_id", "text", "number")
        .count()
    )

    occurrences = F.col("count")
    trimmed = F.trim("text")
    is_null = F.col("text").isNull() & F.col("number").isNull()
    metrics = {
        "row_count": total(occurrences),
        "null_count": total(F.when(is_null, occurrences)),
        "distinct_count": F.count_if(~is_null),
    }
    text_metrics = {
        "blank_count": total(F.when(trimmed == "", occurrences)),
        "padded_count": total(
            F.when((trimmed != "") & (trimmed != F.col("text")), occurrences)
        ),
    }
    column_stats = value_counts.groupBy("column_id").agg(
        *(metric.alias(name) for name, metric in (metrics | text_metrics).items()),
        F.max(F.length("text")).alias("max_length"),
    )
    column_metadata = create_literal_df(
        spark,
        [
            (column_id, name, field.name, field.dataType == StringType())
            for column_id, (name, field) in enumerate(columns)
        ],
        "column_id int, table_name string, column_name string, is_text boolean",
    )
    return column_metadata.join(column_stats, "column_id", "left").select(
        "table_name",
        "column_name",
        *(F.zeroifnull(name).alias(name) for name in metrics),
        *(
            F.when(F.col("is_text"), F.zeroifnull(name)).alias(name)
            for name in text_metrics
        ),
        "max_length",
    )
