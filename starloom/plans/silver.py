"""Silver layer jobs. Each job builds one table and returns its contents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.clock import DEFAULT_RUN_TIME
from starloom.operators.changes import ChangeSpec, history
from starloom.plans import catalog, customers, products
from starloom.plans.cleaning import CLEANING_SPECS
from starloom.plans.datasets import open_datasets
from starloom.session import run_in_parallel
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    SALES,
    Feed,
)
from starloom.storage.tables import Table, TableSpec
from starloom.storage.warehouse import Warehouse, publish
from starloom.streaming.change_feeds import REJECTED, apply_type1
from starloom.streaming.runner import append_all

ANY_SOURCE_HISTORY = TableSpec(
    "silver.dim_customers_scd2_any_source",
    "Every version of each customer, opened by a change in either system.",
)


def clean_crm_cust(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally standardise CRM customer records for the SCD type 1 merge."""
    return _clean_as_stream(spark, CUSTOMERS, data_dir, warehouse_dir)


def clean_crm_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally validate the dates and correct the amounts of order lines."""
    return _clean_as_stream(spark, SALES, data_dir, warehouse_dir)


def clean_erp_cust(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally standardise ERP person records."""
    return _clean_as_stream(spark, PERSONS, data_dir, warehouse_dir)


def clean_erp_loc(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally standardise ERP location records."""
    return _clean_as_stream(spark, LOCATIONS, data_dir, warehouse_dir)


def clean_erp_cat(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally trim whitespace in ERP category records."""
    return _clean_as_stream(spark, CATEGORIES, data_dir, warehouse_dir)


def clean_crm_prd(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recompute the cleaned product versions with their end dates."""
    return publish(
        open_datasets(spark, data_dir).product_versions(run_time),
        catalog.PRODUCT_VERSIONS,
        warehouse_dir,
    )


def scd1_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest CRM record for each customer from a change stream that may arrive out of order."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = open_datasets(spark, data_dir).cleaned_stream(CUSTOMERS, warehouse)
    return apply_type1(
        changes, warehouse.table(catalog.LATEST_CUSTOMERS), customers.CRM_CHANGES
    ).read()


def unify_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each customer to all ERP records with the same customer number."""
    datasets = open_datasets(spark, data_dir)
    unified = customers.join_erp_records(
        datasets.latest_crm(), datasets.cleaned(PERSONS), datasets.cleaned(LOCATIONS)
    )
    return publish(unified, catalog.UNIFIED_CUSTOMERS, warehouse_dir)


def unify_product(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Join each product version to all ERP records with the same category ID."""
    datasets = open_datasets(spark, data_dir)
    unified = products.join_category_records(
        datasets.product_versions(run_time), datasets.cleaned(CATEGORIES)
    )
    return publish(unified, catalog.UNIFIED_PRODUCTS, warehouse_dir)


def scd2_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply newly loaded CRM and ERP rows to the stored SCD type 2 customer dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = open_datasets(spark, data_dir).cleaned_streams(
        customers.CUSTOMER_FEEDS, warehouse, batches=1
    )
    return customers.maintain_history(
        changes, warehouse.table(catalog.CUSTOMER_HISTORY)
    ).read()


def scd2_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply newly loaded products and categories to the stored SCD type 2 product dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = open_datasets(spark, data_dir).cleaned_streams(
        products.PRODUCT_FEEDS, warehouse, batches=1
    )
    return products.maintain_history(
        changes, warehouse.table(catalog.PRODUCT_HISTORY)
    ).read()


def scd2_customer_any_source(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build customer history in which an ERP-only change, such as a new country, also creates a version."""
    return publish(
        open_datasets(spark, data_dir).customer_history_by_any_change(),
        ANY_SOURCE_HISTORY,
        warehouse_dir,
    )


def scd2_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    source: str = "events",
    keys: Sequence[str] = ("user_id",),
    sequence: str = "ts",
    tracked: Sequence[str] = ("event_type",),
    untracked: Sequence[str] = ("value",),
) -> DataFrame:
    """Backfill an SCD type 2 table from the change feed ``<source>.parquet``; by default, track event type per user."""
    spec = ChangeSpec(
        tuple(keys), sequence, tie_break=(*tracked, *untracked), tracked=tuple(tracked)
    )
    changes = spark.read.parquet(f"{data_dir}/{source}.parquet").select(
        *keys, sequence, *tracked, *untracked
    )
    target = TableSpec(
        f"silver.{source}_scd2",
        f"Every version of each {', '.join(keys)} in {source} (type 2).",
    )
    return backfill(changes, spec, Warehouse(spark, warehouse_dir).table(target)).read()


def backfill(changes: DataFrame, spec: ChangeSpec, target: Table) -> Table:
    """Overwrite ``target`` with a change feed's full history, and its side table with the rejected changes."""
    write_rejected = partial(
        target.side(REJECTED).replace, changes.filter(~spec.applicable)
    )
    run_in_parallel(
        target.spark, [write_rejected, lambda: target.replace(history(changes, spec))]
    )
    return target


def _clean_as_stream(
    spark: SparkSession, feed: Feed, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    cleaning_spec = CLEANING_SPECS[feed]
    bronze = open_datasets(spark, data_dir).raw_stream(feed, warehouse, batches=1)
    return append_all(
        bronze.transform(cleaning_spec.clean), warehouse.table(cleaning_spec.silver)
    ).read()
