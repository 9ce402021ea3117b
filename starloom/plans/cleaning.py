"""Row-level cleaning of the six feeds, shared by batch and streaming jobs. No rows are dropped or shuffled."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.amounts import repair_amount, repair_price
from starloom.functions.dates import parse_yyyymmdd, timestamp_literal
from starloom.functions.text import decode, spell_out, remove_hyphens, remove_prefix
from starloom.operators.ordering import with_next_date
from starloom.plans import catalog
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    LOADED_AT,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
    Feed,
)
from starloom.storage.tables import TableSpec

# When a cleaned row was loaded into the warehouse.
LOAD_TIMESTAMP = "dwh_create_date"
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}
# Prefix that the ERP adds to some customer numbers.
ERP_NUMBER_PREFIX = "NAS"

CODED_COLUMNS: dict[str, Callable[[str], Column]] = {
    "cst_marital_status": partial(decode, labels=MARITAL_STATUSES),
    "cst_gndr": partial(decode, labels=CRM_GENDERS),
    "gen": partial(decode, labels=ERP_GENDERS),
    "prd_line": partial(decode, labels=PRODUCT_LINES),
    "cntry": partial(spell_out, names=COUNTRIES),
}


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalise the customer number to the shared CRM/ERP format, trim names and decode marital status and gender."""
    trimmed_names = {name: F.trim(name) for name in ("cst_firstname", "cst_lastname")}
    return _apply_cleaning_rules(
        raw, CUSTOMERS, cst_key=remove_hyphens("cst_key"), **trimmed_names
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse integer dates, and repair amount and price, each from the raw value of the other."""
    return _apply_cleaning_rules(raw, SALES, **sales_cleaning_rules())


def sales_cleaning_rules() -> dict[str, Column]:
    """Return an expression over the raw row for each sales column that needs cleaning."""
    raw_measures = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    dates = {name: parse_yyyymmdd(name) for name in SALES_DATES}
    return {
        **dates,
        "sls_sales": repair_amount(*raw_measures),
        "sls_price": repair_price(*raw_measures),
    }


def clean_locations(raw: DataFrame) -> DataFrame:
    """Normalise the customer number to the shared CRM/ERP format and map country codes to names."""
    return _apply_cleaning_rules(raw, LOCATIONS, cid=remove_hyphens("cid"))


def clean_persons(raw: DataFrame) -> DataFrame:
    """Strip the ERP customer number prefix, set birth dates after the load date to null and decode gender."""
    valid_birthdate = F.when(F.col("bdate") <= F.to_date(LOADED_AT), F.col("bdate"))
    return _apply_cleaning_rules(
        raw,
        PERSONS,
        cid=remove_prefix(F.col("cid"), ERP_NUMBER_PREFIX),
        bdate=valid_birthdate,
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Trim the category labels, leaving the id unchanged."""
    return _apply_cleaning_rules(
        raw,
        CATEGORIES,
        **{name: F.trim(name) for name in ("cat", "subcat", "maintenance")},
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Split a key like ``HW-LE-UV-1250`` into category ``HW_LE`` and number ``UV-1250``, and clean the other columns.

    The original key is kept as ``source_key``, since it identifies a product across versions.
    """
    cleaned = _apply_cleaning_rules(
        raw, PRODUCTS, prd_nm=F.trim("prd_nm"), prd_cost=F.zeroifnull("prd_cost")
    )
    cleaned = cleaned.withColumnRenamed("prd_key", "source_key")
    category_id = F.translate(F.left("source_key", F.lit(5)), "-", "_")
    return cleaned.withColumns(
        {"cat_id": category_id, "prd_key": F.substr("source_key", F.lit(7))}
    )


def with_end_dates(products: DataFrame, run_time: datetime) -> DataFrame:
    """Set each cleaned product row's end date to the day before the next version of its source key starts.

    A new row changes the end date of an existing one, so all rows are recomputed and timestamped with ``run_time``.
    """
    tie_break = ("prd_id", LOAD_TIMESTAMP, "prd_nm", "prd_cost", "prd_line")
    with_next_start = with_next_date(
        products, "source_key", "prd_start_dt", tie_break, "next_start"
    )
    output_columns = (
        "prd_id",
        "cat_id",
        "prd_key",
        "prd_nm",
        "prd_cost",
        "prd_line",
        "prd_start_dt",
    )
    return with_next_start.select(
        *output_columns,
        F.date_sub("next_start", 1).alias("prd_end_dt"),
        timestamp_literal(run_time).alias(LOAD_TIMESTAMP),
    )


def _apply_cleaning_rules(raw: DataFrame, feed: Feed, **rules: Column) -> DataFrame:
    """Apply ``rules`` and the code mappings, then select the feed's columns and the load timestamp."""
    rules |= {
        name: CODED_COLUMNS[name](name)
        for name in feed.schema.names
        if name in CODED_COLUMNS
    }
    return raw.withColumns(rules).selectExpr(
        *feed.schema.names, f"{LOADED_AT} AS {LOAD_TIMESTAMP}"
    )


@dataclass(frozen=True)
class CleaningSpec:
    """A feed's cleaning function and target silver table."""

    clean: Callable[[DataFrame], DataFrame]
    silver: TableSpec


CLEANING_SPECS = {
    CUSTOMERS: CleaningSpec(clean_customers, catalog.CUSTOMER_CHANGES),
    PRODUCTS: CleaningSpec(clean_products, catalog.PRODUCT_VERSIONS),
    SALES: CleaningSpec(clean_sales, catalog.SALES_LINES),
    LOCATIONS: CleaningSpec(clean_locations, catalog.LOCATION_RECORDS),
    PERSONS: CleaningSpec(clean_persons, catalog.PERSON_RECORDS),
    CATEGORIES: CleaningSpec(clean_categories, catalog.CATEGORY_RECORDS),
}
