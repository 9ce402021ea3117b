"""Build the product dimension by enriching CRM product versions with ERP categories.

All inputs are cleaned feeds. A ``product_key`` identifies one dated version, so a ``product_number`` usually has
several keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.nulls import all_not_null
from starloom.functions.text import UNKNOWN
from starloom.operators.changes import END_AT, START_AT, keep_max_per_key, versions
from starloom.operators.joins import many_to_many_join, lookup_join
from starloom.operators.temporal import overlay_periods, build_validity_periods
from starloom.plans.cleaning import LOAD_TIMESTAMP
from starloom.sources.feeds import CATEGORIES, PRODUCTS
from starloom.storage.tables import Table
from starloom.streaming.change_feeds import Scd2Derivation, FeedLink, maintain_versions
from starloom.streaming.runner import Stream, has_tag, filter_by_tag

PRODUCT_FEEDS = (PRODUCTS, CATEGORIES)

TRACKED = ("cost", "category", "subcategory", "maintenance", "product_line")
COLUMNS = (
    "product_key",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)

# Map each feed's source columns to dimension column names.
_CRM_COLUMN_MAP = {
    "prd_id": "product_key",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "prd_start_dt": "start_date",
    "prd_cost": "cost",
    "prd_line": "product_line",
}
_CATEGORY_COLUMN_MAP = {
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
}
_CATEGORY_COLUMNS = tuple(_CATEGORY_COLUMN_MAP.values())
# Tie-break columns for deduplicating a product key within a single load.
_TIE_BREAK = (
    "cost",
    "product_line",
    "product_number",
    "product_name",
    "category_id",
    "start_date",
)


def get_latest_products(products: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each product key, using the dimension's column names."""
    return keep_max_per_key(
        _select_products_with_key(products),
        ["product_key"],
        (LOAD_TIMESTAMP, *_TIE_BREAK),
    ).drop(LOAD_TIMESTAMP)


def with_category(latest_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Enrich the output of ``get_latest_products`` with the most recently loaded category attributes."""
    latest_categories = keep_max_per_key(
        _select_category_records(categories),
        ["category_id"],
        (LOAD_TIMESTAMP, *_CATEGORY_COLUMNS),
    ).drop(LOAD_TIMESTAMP)
    return _fill_unknown_categories(
        lookup_join(latest_products, latest_categories, "category_id")
    ).select(*COLUMNS)


def join_category_records(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join each product row to all matching category records. Duplicate category IDs cause the join to fan out."""
    joined = _fill_unknown_categories(
        many_to_many_join(
            _rename_product_columns(products),
            _select_category_records(categories).drop(LOAD_TIMESTAMP),
            "category_id",
        )
    )
    return joined.select(
        *_CRM_COLUMN_MAP.values(),
        *_CATEGORY_COLUMNS,
        F.col(LOAD_TIMESTAMP).alias("change_timestamp"),
    )


def history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the SCD type 2 history of each product key from its state after every load of either feed."""
    products_per_load = keep_max_per_key(
        _select_products_with_key(products), ["product_key", LOAD_TIMESTAMP], _TIE_BREAK
    )
    categories_per_load = keep_max_per_key(
        _select_category_records(categories),
        ["category_id", LOAD_TIMESTAMP],
        _CATEGORY_COLUMNS,
    )
    category_periods = versions(
        categories_per_load, ["category_id"], LOAD_TIMESTAMP, _CATEGORY_COLUMNS
    )
    states = overlay_periods(
        build_validity_periods(products_per_load, "product_key", LOAD_TIMESTAMP),
        category_periods,
        "category_id",
        skew_of=_rename_product_columns(products),
    )
    return versions(
        _fill_unknown_categories(states), ["product_key"], START_AT, TRACKED
    ).select(*COLUMNS, START_AT, END_AT)


def maintain_history(changes: Stream, target: Table) -> Table:
    """Apply the interleaved ``PRODUCT_FEEDS`` to the stored ``history``, rejecting product rows with a null ID."""
    derivation = Scd2Derivation(
        _build_history_from_log,
        ("product_key",),
        ("prd_id",),
        FeedLink(PRODUCTS.name, "cat_id", "id"),
    )
    has_null_id = has_tag(PRODUCTS.name) & F.col("prd_id").isNull()
    return maintain_versions(changes, target, derivation, reject=has_null_id)


def get_latest_versions(products: DataFrame, *columns: str) -> DataFrame:
    """Return the product key and ``columns`` of each product number's latest version by start date."""
    valid_products = products.filter(all_not_null("product_number"))
    candidates = valid_products.select(
        "product_number", "start_date", "product_key", *columns
    )
    return keep_max_per_key(
        candidates, ["product_number"], ["start_date", "product_key"]
    ).drop("start_date")


def get_current_categories(products: DataFrame) -> DataFrame:
    """Return each ``product_number`` with the ``category`` of its latest version."""
    return get_latest_versions(products, "category").drop("product_key")


def build_version_periods(products: DataFrame, *columns: str) -> DataFrame:
    """Build validity periods for each product number's dated versions, keeping the highest key per start date."""
    dated_products = products.filter(all_not_null("product_number", "start_date"))
    candidates = dated_products.select(
        "product_number", "start_date", "product_key", *columns
    )
    deduplicated = keep_max_per_key(
        candidates, ["product_number", "start_date"], ["product_key"]
    )
    return build_validity_periods(deduplicated, "product_number", "start_date")


def _build_history_from_log(log: DataFrame) -> DataFrame:
    return history(
        filter_by_tag(log, PRODUCTS.name), filter_by_tag(log, CATEGORIES.name)
    )


def _rename_product_columns(products: DataFrame) -> DataFrame:
    return products.select(*_CRM_COLUMN_MAP, LOAD_TIMESTAMP).withColumnsRenamed(
        _CRM_COLUMN_MAP
    )


def _select_products_with_key(products: DataFrame) -> DataFrame:
    return _rename_product_columns(products).filter(all_not_null("product_key"))


def _select_category_records(categories: DataFrame) -> DataFrame:
    return categories.select("id", LOAD_TIMESTAMP, *_CATEGORY_COLUMN_MAP).toDF(
        "category_id", LOAD_TIMESTAMP, *_CATEGORY_COLUMNS
    )


def _fill_unknown_categories(products: DataFrame) -> DataFrame:
    return products.fillna(UNKNOWN, subset=list(_CATEGORY_COLUMNS))
