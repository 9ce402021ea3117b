"""Jobs that each publish one gold table and return its contents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import catalog, customers, facts
from starloom.plans.datasets import open_datasets
from starloom.session import run_in_parallel, small_tasks
from starloom.storage.tables import TableSpec
from starloom.storage.warehouse import publish

# Files are sorted by date to enable data skipping for date range queries.
_fact_spec = partial(TableSpec, sort_by=catalog.FACT_SALES.sort_by)
FACT_SALES_CURRENT = _fact_spec(
    "gold.fact_sales_current",
    "Order lines, once each, with the newest product version.",
)
FACT_SALES_AS_OF = _fact_spec(
    "gold.fact_sales_as_of",
    "Order lines, once each, with the product version of the day.",
)
FACT_SALES_POINT_IN_TIME = _fact_spec(
    "gold.fact_sales_point_in_time",
    "Order lines, once each, with the customer as known when they were loaded.",
)


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the current state of every customer."""
    current_customers = open_datasets(spark, data_dir).customers(
        person=True, country=True
    )
    return publish(
        current_customers.select(*customers.COLUMNS),
        catalog.DIM_CUSTOMERS,
        warehouse_dir,
    )


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the current state of every product key."""
    return publish(
        open_datasets(spark, data_dir).products(category=True),
        catalog.DIM_PRODUCTS,
        warehouse_dir,
    )


def fact_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the sales fact that joins each order line to every version of its customer and product."""
    datasets = open_datasets(spark, data_dir)
    with small_tasks(spark):
        inputs = run_in_parallel(
            spark, [datasets.sales, datasets.customer_history, datasets.product_history]
        )
        return publish(
            facts.join_all_versions(*inputs), catalog.FACT_SALES, warehouse_dir
        )


def fact_sales_current(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a sales fact that is safe to sum, joined to each product's latest version."""
    datasets = open_datasets(spark, data_dir)
    fact = facts.join_latest_version(
        datasets.sales(), datasets.customers(), datasets.products()
    )
    return publish(fact, FACT_SALES_CURRENT, warehouse_dir)


def fact_sales_as_of(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a sales fact that is safe to sum, joined to the product version valid on the order date."""
    datasets = open_datasets(spark, data_dir)
    fact = facts.join_version_as_of_order(
        datasets.sales(), datasets.customers(), datasets.products()
    )
    return publish(fact, FACT_SALES_AS_OF, warehouse_dir)


def sales_customer_point_in_time(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every sale with the customer version valid at its load time, unaffected by later customer changes."""
    datasets = open_datasets(spark, data_dir)
    fact = facts.join_customer_as_of_load(
        datasets.sales(), datasets.customer_history_by_any_change()
    )
    return publish(fact, FACT_SALES_POINT_IN_TIME, warehouse_dir)
