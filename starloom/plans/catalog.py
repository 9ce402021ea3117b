"""The warehouse's twenty datasets and nine data quality expectations. Failing rows are counted but not dropped."""

from __future__ import annotations

from starloom.functions.expectations import Expectation
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    FEEDS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
)
from starloom.storage.tables import TableSpec

CUSTOMER_CHANGES = TableSpec(
    "silver.crm_cust_info_clean_stage",
    "Standardised CRM customer states, one per delivered row.",
    (Expectation("valid_cst_id", "cst_id IS NOT NULL"),),
)
PRODUCT_VERSIONS = TableSpec(
    "silver.crm_prd_info_clean",
    "Standardised product versions, each ending the day before the next begins.",
    (
        Expectation("valid_prd_id", "prd_id IS NOT NULL"),
        Expectation("non_negative_cost", "prd_cost >= 0"),
    ),
)
SALES_LINES = TableSpec(
    "silver.crm_sales_details_clean",
    "Order lines with real dates and consistent amounts.",
    (
        Expectation("valid_sls_ord_num", "sls_ord_num IS NOT NULL"),
        Expectation("positive_quantity", "sls_quantity > 0"),
    ),
)
LOCATION_RECORDS = TableSpec(
    "silver.erp_loc_a101_clean",
    "ERP locations under the CRM's customer number, with countries spelt out.",
    (Expectation("valid_cid", "cid IS NOT NULL"),),
)
PERSON_RECORDS = TableSpec(
    "silver.erp_cust_az12_clean",
    "ERP person records under the CRM's customer number, without birth dates in the future.",
    (
        Expectation("valid_cid", "cid IS NOT NULL"),
        Expectation(
            "valid_bdate_range", "bdate IS NULL OR bdate < to_date(dwh_create_date)"
        ),
    ),
)
CATEGORY_RECORDS = TableSpec(
    "silver.erp_px_cat_g1v2_clean",
    "ERP product categories without padding.",
    (Expectation("valid_id", "id IS NOT NULL"),),
)

LATEST_CUSTOMERS = TableSpec(
    "silver.crm_cust_info_clean", "The latest CRM state of each customer (type 1)."
)
UNIFIED_CUSTOMERS = TableSpec(
    "silver.customer_unified_stage",
    "Each customer beside all ERP records of their number.",
)
UNIFIED_PRODUCTS = TableSpec(
    "silver.product_unified_stage",
    "Each product version beside all records of its category.",
)
CUSTOMER_HISTORY = TableSpec(
    "silver.dim_customers_scd2", "Every version of each customer (type 2)."
)
PRODUCT_HISTORY = TableSpec(
    "silver.dim_products_scd2", "Every version of each product key (type 2)."
)

# Lines with unresolved keys are stored separately, so a late-arriving customer or product rewrites no other lines.
FACT_SALES = TableSpec(
    "gold.fact_sales",
    "Order lines, once per matching customer version and product version.",
    bucket_by=("customer_key",),
    apart="customer_key IS NULL OR product_key IS NULL",
    sort_by=("order_date",),
)
DIM_CUSTOMERS = TableSpec(
    "gold.dim_customers",
    "The open version of each customer.",
    bucket_by=("customer_key",),
)
DIM_PRODUCTS = TableSpec(
    "gold.dim_products",
    "The open version of each product key.",
    bucket_by=("product_key",),
)

# Upstream inputs of each dataset, in dependency order. Product history needs load timestamps that only bronze retains.
INPUTS = {
    **{feed.bronze: () for feed in FEEDS},
    CUSTOMER_CHANGES: (CUSTOMERS.bronze,),
    PRODUCT_VERSIONS: (PRODUCTS.bronze,),
    SALES_LINES: (SALES.bronze,),
    LOCATION_RECORDS: (LOCATIONS.bronze,),
    PERSON_RECORDS: (PERSONS.bronze,),
    CATEGORY_RECORDS: (CATEGORIES.bronze,),
    LATEST_CUSTOMERS: (CUSTOMER_CHANGES,),
    UNIFIED_CUSTOMERS: (LATEST_CUSTOMERS, PERSON_RECORDS, LOCATION_RECORDS),
    UNIFIED_PRODUCTS: (PRODUCT_VERSIONS, CATEGORY_RECORDS),
    CUSTOMER_HISTORY: (CUSTOMER_CHANGES, PERSON_RECORDS, LOCATION_RECORDS),
    PRODUCT_HISTORY: (PRODUCTS.bronze, CATEGORY_RECORDS),
    FACT_SALES: (SALES_LINES, CUSTOMER_HISTORY, PRODUCT_HISTORY),
    DIM_CUSTOMERS: (CUSTOMER_HISTORY,),
    DIM_PRODUCTS: (PRODUCT_HISTORY,),
}
DATASETS = tuple(INPUTS)


def dataset(name: str) -> TableSpec:
    """Look up a dataset's table spec by name."""
    specs_by_name = {spec.name: spec for spec in DATASETS}
    if name not in specs_by_name:
        raise ValueError(f"{name} is none of {', '.join(specs_by_name)}")
    return specs_by_name[name]
