"""Sales fact tables: four strategies for joining order lines to the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN
from starloom.operators.changes import END_AT, START_AT
from starloom.operators.joins import (
    many_to_many_join,
    lookup_join,
    measured,
    measure_all,
    build_shared_skew_sample,
    star_join,
)
from starloom.operators.temporal import as_of_join
from starloom.plans.cleaning import LOAD_TIMESTAMP
from starloom.plans.products import (
    get_current_categories,
    get_latest_versions,
    build_version_periods,
)

COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)

# Mapping from cleaned sales feed columns to the names used in facts and reports.
_SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
    LOAD_TIMESTAMP: "loaded_at",
}


def rename_sales_columns(cleaned: DataFrame) -> DataFrame:
    """Rename cleaned order line columns to their business names. Every ``sales`` parameter expects this schema."""
    return cleaned.withColumnsRenamed(_SALES_COLUMN_MAP)


def key_by_customer_id(customers: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a customer dimension, with its key aliased to the sales join key ``customer_id``."""
    return customers.select(F.col("customer_key").alias("customer_id"), *columns)


def with_current_country(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the current ``country`` of each row's ``customer_id``, ``n/a`` if the customer or the country is unknown."""
    return lookup_join(
        df, measured(key_by_customer_id(customers, "country")), "customer_id"
    ).fillna(UNKNOWN, subset="country")


def with_current_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``category`` of the latest version of each row's ``product_number``, ``n/a`` for an unknown product."""
    return lookup_join(
        df, measured(get_current_categories(products)), "product_number"
    ).fillna(UNKNOWN, subset="category")


def join_all_versions(
    sales: DataFrame, customer_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Join each line to all its customer and product versions, including closed ones. The fan-out inflates sums."""
    with_counts = join_versions_with_counts(sales, customer_history, product_history)
    return with_counts.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(True), "copies"))
    ).select(*COLUMNS)


def join_versions_with_counts(
    sales: DataFrame, customer_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Return one row per line and product version. Customer versions share a key, so they are counted in ``copies``."""
    customers = customer_history.groupBy("customer_key").agg(
        F.count("*").cast("int").alias("copies")
    )
    customers, products = measure_all(
        key_by_customer_id(customers, "customer_key", "copies"),
        product_history.select("product_number", "product_key"),
    )
    skew_sample = build_shared_skew_sample(
        sales, {"customer_id": customers, "product_number": products}
    )
    joined = many_to_many_join(
        lookup_join(sales, customers, "customer_id", skew_of=skew_sample),
        products,
        "product_number",
        skew_of=skew_sample,
    )
    return joined.select(*COLUMNS, F.coalesce("copies", F.lit(1)).alias("copies"))


def join_latest_version(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return exactly one row per order line, joined to the latest version of its product."""
    dimensions = {
        "customer_id": key_by_customer_id(customers, "customer_key"),
        "product_number": get_latest_versions(products),
    }
    return star_join(sales, dimensions).select(*COLUMNS)


def join_version_as_of_order(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return exactly one row per order line, joined to the product version valid on the order date."""
    with_customer_key = lookup_join(
        sales, measured(key_by_customer_id(customers, "customer_key")), "customer_id"
    )
    joined = as_of_join(
        with_customer_key,
        build_version_periods(products),
        "product_number",
        F.col("order_date"),
        skew_of=sales,
    )
    return joined.select(*COLUMNS)


def join_customer_as_of_load(
    sales: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Return exactly one row per order line, joined to the customer version valid at the line's load time."""
    attributes = ("gender", "marital_status", "country")
    periods = key_by_customer_id(
        customer_history, "customer_key", *attributes, START_AT, END_AT
    )
    return as_of_join(sales, periods, "customer_id", F.col("loaded_at")).select(
        "order_number",
        "product_number",
        "order_date",
        "sales_amount",
        "loaded_at",
        "customer_key",
        F.col(START_AT).alias("version_start"),
        *attributes,
    )
