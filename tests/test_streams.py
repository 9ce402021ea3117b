"""Test that incremental jobs produce the expected result regardless of batching, arrival order and interruptions."""

import random
from datetime import date, datetime

import pytest

from starloom.jobs import discover_jobs
from starloom.operators.changes import END_AT, START_AT
from starloom.sources.feeds import CUSTOMERS, LOCATIONS, SALES
from starloom.storage.tables import Table
from starloom.storage.warehouse import Warehouse
from starloom.streaming.customers import (
    BUSINESS_HISTORY,
    REPAIRED_SALES,
    SOURCE_MATCHES,
    stream_customer_source_match,
    stream_late_customer_repair,
    stream_scd2_late_changes,
)
from tests.support import to_multiset, append_feed_rows, live_files

JOBS = discover_jobs()
INCREMENTAL_JOBS = ["clean_crm_sales", "scd1_customer", "scd2_customer", "scd2_product"]
INCREMENTAL_JOBS += [name for name in JOBS if name.startswith("stream_")]


def test_late_change_splits_scd2_version_and_correction_merges_it(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")

    def make_change(effective_date, status, load_day):
        return {
            "cst_id": 1,
            "cst_marital_status": status,
            "cst_create_date": effective_date,
            "loaded_at": datetime(2024, 2, load_day),
        }

    def ingest_and_get_versions(*changes):
        history_df = stream_scd2_late_changes(
            spark, append_feed_rows(tmp_path, CUSTOMERS, *changes), warehouse_dir
        )
        return sorted(
            map(
                tuple,
                history_df.select(START_AT, END_AT, "cst_marital_status").collect(),
            )
        )

    first, second, third = (date(2024, 1, day) for day in (1, 10, 20))
    single_version = [(first, None, "Single")]
    assert (
        ingest_and_get_versions(
            make_change(first, "S", 1),
            make_change(third, "S", 1),
            make_change(None, "M", 1),
        )
        == single_version
    )
    split_versions = [
        (first, second, "Single"),
        (second, third, "Married"),
        (third, None, "Single"),
    ]
    assert ingest_and_get_versions(make_change(second, "M", 2)) == split_versions
    assert ingest_and_get_versions(make_change(second, "S", 3)) == single_version
    assert (
        Warehouse(spark, warehouse_dir)
        .table(BUSINESS_HISTORY)
        .side("rejected")
        .read()
        .count()
        == 1
    )


def test_location_is_unmatched_until_customer_change_arrives_within_seven_days(
    spark, tmp_path
):
    def ingest_and_get_matches(customer_id, loaded_at):
        append_feed_rows(
            tmp_path,
            CUSTOMERS,
            {"cst_id": customer_id, "cst_key": "KU-1", "loaded_at": loaded_at},
        )
        return to_multiset(
            stream_customer_source_match(
                spark, str(tmp_path), str(tmp_path / "warehouse")
            ).select("cst_id")
        )

    append_feed_rows(
        tmp_path, LOCATIONS, *[{"cid": "KU-1", "loaded_at": datetime(2024, 1, 1)}] * 2
    )
    assert ingest_and_get_matches(1, datetime(2024, 1, 8, microsecond=1)) == {
        (None,): 2
    }
    assert ingest_and_get_matches(2, datetime(2024, 1, 8)) == {(2,): 2}


def test_changed_key_reads_and_rewrites_one_bucket_and_redelivery_rewrites_none(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    bucket_reads = []
    original_read = Table.read

    def ingest_and_list_files(customer_ids, status, load_day):
        loaded_at = datetime(2024, 2, load_day)
        row = {
            "cst_marital_status": status,
            "cst_create_date": loaded_at.date(),
            "loaded_at": loaded_at,
        }
        append_feed_rows(
            tmp_path,
            CUSTOMERS,
            *({"cst_id": customer_id, **row} for customer_id in customer_ids)
        )
        stream_scd2_late_changes(spark, str(tmp_path), warehouse.root.path)
        return live_files(warehouse.table(BUSINESS_HISTORY))

    def spy_read(table, buckets=None, position=None):
        if table.spec.name.endswith("__log"):
            bucket_reads.append(buckets)
        return original_read(table, buckets, position)

    initial_files = ingest_and_list_files(range(100), "S", load_day=1)
    assert ingest_and_list_files(range(60), "S", load_day=1) == initial_files
    monkeypatch.setattr(Table, "read", spy_read)
    assert (
        len(initial_files),
        len(initial_files - ingest_and_list_files([7], "M", load_day=2)),
    ) == (8, 1)
    assert [len(buckets) for buckets in bucket_reads] == [1]


def test_unmatched_locations_are_appended_and_only_affected_weeks_are_finalized(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_source_match(complete_until=None):
        matches_df = stream_customer_source_match(
            spark, str(tmp_path), warehouse.root.path, complete_until
        )
        return dict(matches_df.select("cid", "cst_id").collect())

    append_feed_rows(tmp_path, CUSTOMERS)
    append_feed_rows(
        tmp_path, LOCATIONS, {"cid": "A", "loaded_at": datetime(2024, 1, 1)}
    )
    assert (
        run_source_match(datetime(2024, 1, 7, 23)),
        run_source_match(datetime(2024, 1, 8)),
    ) == ({}, {"A": None})
    initial_files = live_files(warehouse.table(SOURCE_MATCHES))
    append_feed_rows(
        tmp_path,
        LOCATIONS,
        *({"cid": cid, "loaded_at": datetime(2024, 6, 1)} for cid in "BC")
    )
    append_feed_rows(
        tmp_path,
        CUSTOMERS,
        {"cst_id": 2, "cst_key": "B", "loaded_at": datetime(2024, 6, 2)},
    )
    assert run_source_match(datetime(2024, 6, 2)) == {"A": None, "B": 2}
    assert run_source_match() == {"A": None, "B": 2, "C": None}
    assert initial_files < live_files(warehouse.table(SOURCE_MATCHES))


def test_late_arriving_customer_does_not_rewrite_matched_sales(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def ingest_and_repair(customer_id, month):
        customer = {
            "cst_id": customer_id,
            "cst_create_date": date(2024, 1, 1),
            "loaded_at": datetime(2024, month, 1),
        }
        sales_df = stream_late_customer_repair(
            spark, append_feed_rows(tmp_path, CUSTOMERS, customer), warehouse.root.path
        )
        return sorted(row.status for row in sales_df.collect()), live_files(
            warehouse.table(REPAIRED_SALES)
        )

    append_feed_rows(
        tmp_path,
        SALES,
        *(
            {"sls_cust_id": customer_id, "loaded_at": datetime(2024, 2, 1)}
            for customer_id in (1, 2)
        )
    )
    (old_statuses, old_files), (new_statuses, new_files) = ingest_and_repair(
        1, month=1
    ), ingest_and_repair(2, month=3)
    assert (old_statuses, new_statuses) == (
        ["matched", "unresolved"],
        ["matched", "repaired"],
    )
    assert len(old_files & new_files) == 1
