"""Tests for dataset business rules against hand-computed results. All personal data is fictional."""

from datetime import date, datetime

import pytest

from starloom.audits import quality
from starloom.operators.changes import END_AT, START_AT
from starloom.plans import catalog, gold, silver
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
)
from starloom.storage.tables import TableSpec
from starloom.storage.warehouse import Warehouse
from tests.support import to_multiset, append_feed_rows, make_df

JAN, FEB, MAR, APR, MAY = (datetime(2024, month, 1) for month in range(1, 6))
BORN = date(1990, 5, 17)
MOVED = datetime(2024, 1, 15)
FEEDS = {
    CUSTOMERS: [
        (1, "K-1", " Ann", "Lee", "S", None, date(2023, 1, 1), JAN),
        (1, "K-1", "Anne", "Lee", "s ", None, date(2023, 2, 1), FEB),
        (1, "K-1", "Anne", "Ek", "M", None, date(2023, 3, 1), APR),
        (1, "K-1", "Stale", "Row", "S", "M", date(2022, 1, 1), MAY),
        (2, "K-2", "Bo", "Ek", None, "M", date(2023, 1, 1), JAN),
        (None, "K-3", "No", "Id", None, None, date(2023, 1, 1), JAN),
        (4, "K-4", "No", "Date", None, None, None, JAN),
    ],
    PERSONS: [
        ("NASK1", BORN, "female", JAN),
        ("K2", FEB.date(), "F", FEB),
        ("K9", date(2024, 2, 2), "M", FEB),
    ],
    LOCATIONS: [("K-1", "DE", JAN), ("K-1", "US", MOVED)],
    PRODUCTS: [
        (10, "AA-BB-P-1", "Bike", 5, "R", date(2020, 1, 1), JAN),
        (10, "AA-BB-P-1", "Racer", 5, "R", date(2020, 1, 1), MAR),
        (10, "AA-BB-P-1", "Racer", 6, "R", date(2020, 1, 1), APR),
        (11, "AA-BB-P-1", "Racer II", None, "t", date(2021, 1, 1), MAY),
        (None, "ZZ-Y", "No id", 1, None, None, JAN),
    ],
    CATEGORIES: [
        ("AA_BB", "Bikes ", "Road", "Yes", FEB),
        ("AA_BB", "Bikes", "Road", "Yes", MAR),
    ],
    SALES: [
        ("SO1", "P-1", 1, 20240105, None, None, 10, 1, 10, FEB),
        ("SO2", "P-2", 2, 20240106, None, None, 0, 0, 10, FEB),
        (None, "P-1", 3, 20240107, None, None, 10, 1, 10, FEB),
    ],
}


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    feeds_dir = tmp_path_factory.mktemp("worked")
    for feed, rows in FEEDS.items():
        append_feed_rows(
            feeds_dir, feed, *(dict(zip(feed.raw_schema.names, row)) for row in rows)
        )
    return str(feeds_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def rejected(warehouse, spec, *columns):
    return to_multiset(warehouse.table(spec).side("rejected").read().select(*columns))


def test_scd1_customer_keeps_latest_business_date_and_rejects_null_key_or_date(
    spark, feeds, warehouse
):
    latest_df = silver.scd1_customer(spark, feeds, warehouse.root.path)
    assert to_multiset(
        latest_df.select("cst_id", "cst_firstname", "cst_lastname")
    ) == to_multiset([(1, "Anne", "Ek"), (2, "Bo", "Ek")])
    assert rejected(warehouse, catalog.LATEST_CUSTOMERS, "cst_lastname") == to_multiset(
        [("Id",), ("Date",)]
    )


def test_scd2_customer_tracks_marital_status_and_overwrites_name_and_country(
    spark, feeds
):
    columns = (
        "customer_key",
        "first_name",
        "marital_status",
        "gender",
        "country",
        START_AT,
        END_AT,
    )
    assert to_multiset(
        silver.scd2_customer(spark, feeds).select(*columns)
    ) == to_multiset(
        [
            (1, "Anne", "Single", "Female", "United States", JAN, APR),
            (1, "Anne", "Married", "Female", "United States", APR, None),
            (2, "Bo", "n/a", "Male", None, JAN, None),
        ]
    )


def test_scd2_customer_any_source_tracks_country_and_late_arriving_birthdate(
    spark, feeds
):
    history_df = silver.scd2_customer_any_source(spark, feeds).select(
        "customer_key", "country", "birthdate", START_AT, END_AT
    )
    assert to_multiset(history_df) == to_multiset(
        [
            (1, "Germany", BORN, JAN, MOVED),
            (1, "United States", BORN, MOVED, APR),
            (1, "United States", BORN, APR, None),
            (2, None, None, JAN, FEB),
            (2, None, FEB.date(), FEB, None),
        ]
    )


def test_scd2_product_tracks_late_category_and_cost_but_not_duplicates_or_name(
    spark, feeds, warehouse
):
    history_df = silver.scd2_product(spark, feeds, warehouse.root.path)
    assert to_multiset(
        history_df.select(
            "product_key", "product_name", "category", "cost", START_AT, END_AT
        )
    ) == to_multiset(
        [
            (10, "Bike", "n/a", 5, JAN, FEB),
            (10, "Racer", "Bikes", 5, FEB, APR),
            (10, "Racer", "Bikes", 6, APR, None),
            (11, "Racer II", "Bikes", 0, MAY, None),
        ]
    )
    assert rejected(warehouse, catalog.PRODUCT_HISTORY, "prd_nm") == to_multiset(
        [("No id",)]
    )


def test_unify_fans_out_on_erp_matches_and_prefers_crm_gender(spark, feeds):
    customers_df = silver.unify_customer(spark, feeds).select(
        "customer_key", "gender", "country", "change_timestamp"
    )
    expected = [
        (1, "Female", "Germany", APR),
        (1, "Female", "United States", APR),
        (2, "Male", None, JAN),
    ]
    assert to_multiset(customers_df) == to_multiset(expected)
    products_df = silver.unify_product(spark, feeds).select("product_key", "category")
    assert to_multiset(products_df) == {
        (10, "Bikes"): 6,
        (11, "Bikes"): 2,
        (None, "n/a"): 1,
    }


def test_fact_sales_repeats_each_line_per_customer_and_product_version(spark, feeds):
    assert to_multiset(
        gold.fact_sales(spark, feeds).select(
            "order_number", "customer_key", "product_key"
        )
    ) == {
        ("SO1", 1, 10): 6,
        ("SO1", 1, 11): 2,
        ("SO2", 2, None): 1,
        (None, None, 10): 3,
        (None, None, 11): 1,
    }


def test_clean_crm_prd_splits_key_and_sets_end_date_to_day_before_next_version(
    spark, feeds
):
    assert to_multiset(
        silver.clean_crm_prd(spark, feeds).select("cat_id", "prd_key", "prd_end_dt")
    ) == {
        ("AA_BB", "P-1", date(2019, 12, 31)): 2,
        ("AA_BB", "P-1", date(2020, 12, 31)): 1,
        ("AA_BB", "P-1", None): 1,
        ("ZZ_Y", "", None): 1,
    }


def test_clean_erp_cust_flags_birthdate_on_load_date_and_nulls_future_birthdate(
    spark, feeds, warehouse
):
    persons_df = silver.clean_erp_cust(spark, feeds, warehouse.root.path)
    assert dict(persons_df.select("cid", "bdate").collect()) == {
        "K1": BORN,
        "K2": FEB.date(),
        "K9": None,
    }
    assert warehouse.table(catalog.PERSON_RECORDS).head().failed == {
        "valid_cid": 0,
        "valid_bdate_range": 1,
    }


def test_sales_quarantine_splits_valid_and_invalid_rows(spark, feeds, warehouse):
    quarantined_df = quality.sales_quarantine(spark, feeds, warehouse.root.path).select(
        "sls_cust_id", "failed_rules"
    )
    assert dict(quarantined_df.collect()) == {
        2: ["positive_quantity"],
        3: ["valid_sls_ord_num"],
    }
    assert to_multiset(
        warehouse.table(quality.VALID_SALES).read().select("sls_ord_num")
    ) == to_multiset([("SO1",)])


def test_scd2_backfill_rejects_events_with_null_user_id_or_timestamp(
    spark, tmp_path, warehouse
):
    events = [
        (1, JAN, "view", 1.0),
        (1, FEB, "view", 2.0),
        (None, JAN, "buy", 3.0),
        (1, None, "buy", 4.0),
    ]
    events_df = make_df(
        spark, events, "user_id long, ts timestamp_ntz, event_type string, value double"
    )
    events_df.write.parquet(str(tmp_path / "events.parquet"))
    assert to_multiset(
        silver.scd2_backfill(spark, str(tmp_path), warehouse.root.path)
    ) == to_multiset([(1, "view", 2.0, JAN, None)])
    assert rejected(
        warehouse, TableSpec("silver.events_scd2", ""), "value"
    ) == to_multiset([(3.0,), (4.0,)])
