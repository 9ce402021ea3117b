"""Streaming tables built from the customer feeds, alone or joined with another stream."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.functions.nulls import all_not_null
from starloom.operators.changes import ChangeSpec
from starloom.operators.joins import many_to_many_join, lookup_join, measured
from starloom.plans.cleaning import LOAD_TIMESTAMP
from starloom.plans.customers import CRM_CHANGES
from starloom.plans.datasets import open_datasets
from starloom.plans.facts import rename_sales_columns
from starloom.sources.feeds import CUSTOMERS, LOCATIONS, SALES
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table, TableSpec
from starloom.storage.warehouse import Warehouse
from starloom.streaming.change_feeds import LOG, apply_type2
from starloom.streaming.runner import Stream, process_available_batches, filter_by_tag

BUSINESS_HISTORY = TableSpec(
    "silver.crm_cust_info_history",
    "Every CRM version of each customer, by business date.",
)
# Matched sales never change, so they are stored separately from those that a late-arriving customer may update.
REPAIRED_SALES = TableSpec(
    "gold.fact_sales_repaired",
    "Order lines whose customer key is filled in once it is known.",
    bucket_by=("customer_id",),
    apart="status = 'matched'",
)

BUSINESS_CHANGES = ChangeSpec(
    CRM_CHANGES.keys,
    CRM_CHANGES.sequence,
    CRM_CHANGES.tie_break,
    tracked=("cst_marital_status", "cst_gndr"),
)
MATCH_WINDOW = timedelta(days=7)
SOURCE_MATCHES = TableSpec(
    "audit.customer_source_matches",
    "ERP locations with the CRM changes loaded around them.",
    bucket_by=("week",),
    apart="crm_loaded_at IS NOT NULL",
)

# Location records have no natural key and may be exact duplicates, so they get a row ID when first stored.
_ROW_ID_COLUMNS = ["arrival_batch", "arrival_row"]
_SALES_COLUMNS = [
    "order_number",
    "product_number",
    "sales_amount",
    "loaded_at",
    "customer_id",
]


def stream_scd2_late_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 customer history by business date. Late changes can split, shift or merge versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = open_datasets(spark, data_dir).cleaned_stream(CUSTOMERS, warehouse)
    return (
        apply_type2(changes, warehouse.table(BUSINESS_HISTORY), BUSINESS_CHANGES)
        .read()
        .drop(LOAD_TIMESTAMP)
    )


def stream_late_customer_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every sale immediately and backfill the customer key for late-arriving customers."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream = open_datasets(spark, data_dir).cleaned_streams(
        [SALES, CUSTOMERS], warehouse, [_select_sales, _select_customer_arrivals]
    )
    return (
        repair_late_customers(stream, warehouse.table(REPAIRED_SALES))
        .read()
        .drop("customer_id")
    )


def stream_customer_source_match(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    complete_until: datetime | None = None,
) -> DataFrame:
    """Check that every ERP location has a CRM change for the same customer number within a week, before or after.

    A location is stored as unmatched until a match arrives, but is only reported as unmatched once its match window has
    closed as of ``complete_until``, the watermark up to which the CRM feed is complete. If ``complete_until`` is None,
    the feeds are assumed to have ended.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    transforms = [
        lambda locations: locations,
        lambda crm: crm.select("cst_key", "cst_id", LOAD_TIMESTAMP),
    ]
    stream = open_datasets(spark, data_dir).cleaned_streams(
        [LOCATIONS, CUSTOMERS], warehouse, transforms
    )
    matches_df = (
        match_sources(stream, warehouse.table(SOURCE_MATCHES))
        .read()
        .drop("week", *_ROW_ID_COLUMNS)
    )
    if complete_until is None:
        return matches_df
    return matches_df.filter(
        all_not_null("crm_loaded_at")
        | (F.col("erp_loaded_at") <= timestamp_literal(complete_until - MATCH_WINDOW))
    )


def repair_late_customers(stream: Stream, target: Table) -> Table:
    """Append new sales and update existing ones whose customer has just arrived or has an earlier first-seen time.

    The ``customers`` side table stores each customer's first-seen time.
    """

    def get_first_seen(arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.groupBy("customer_id").agg(
            F.min("known_since").alias("known_since")
        )

    def process_batch(batch_df: DataFrame, table: Table) -> None:
        batch_customers_df = materialize(
            get_first_seen(filter_by_tag(batch_df, CUSTOMERS.name))
        )
        all_customers_df = (
            table.side("customers")
            .bucketed_by("customer_id")
            .merge(batch_customers_df, get_first_seen)
            .read()
        )
        new_sales_df = filter_by_tag(batch_df, SALES.name).select(
            *_SALES_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("resolved_at")
        )
        if table.head() is None:
            table.append(_update_resolved_at(new_sales_df, all_customers_df))
            return
        _, candidate_buckets = table.locate(
            batch_customers_df.withColumn("status", F.lit("unresolved"))
        )
        needs_update = F.col("resolved_at").isNull() | (
            F.col("known_since") < F.col("resolved_at")
        )
        repairable_df = lookup_join(
            table.read(candidate_buckets),
            batch_customers_df,
            "customer_id",
            "left_semi",
            needs_update,
        )
        _, buckets = table.locate(
            repairable_df.select("customer_id", "status").distinct()
        )
        table.revise(
            buckets,
            _update_resolved_at(table.read(buckets), batch_customers_df).union(
                _update_resolved_at(new_sales_df, all_customers_df)
            ),
        )

    return process_available_batches(stream, target, process_batch)


def match_sources(stream: Stream, target: Table) -> Table:
    """Join locations to CRM rows loaded within ``MATCH_WINDOW``, appending each match once both sides have arrived.

    A location with no match is appended as unmatched, and that row is retracted if one arrives later. Unmatched rows
    and the ``log`` side table, which stores both feeds, are bucketed by week, so a batch reads only its own and
    adjacent weeks.
    """

    def process_batch(batch_df: DataFrame, table: Table) -> None:
        log_table = (
            table.side(LOG)
            .bucketed_by("week")
            .append(_with_row_id_and_week(batch_df, table))
        )
        incoming_df = log_table.read_last_commit()
        window_df = log_table.having(
            _explode_adjacent_weeks(incoming_df.select("week"), "near").select(
                F.col("near").alias("week")
            )
        )
        prior_df = window_df.filter(F.col("arrival_batch") < table.batch.number)
        pairs_df = materialize(
            _pairs(locations=incoming_df, crm=window_df).union(
                _pairs(locations=prior_df, crm=incoming_df)
            )
        )
        matched_df = measured(_mark_unmatched(pairs_df).distinct())

        unmatched_df = _mark_unmatched(_select_locations(incoming_df))
        buckets = []
        if table.head():
            _, buckets = table.locate(
                matched_df.filter(F.col("arrival_batch") < table.batch.number)
            )
            unmatched_df = unmatched_df.unionByName(table.read(buckets))
        table.revise(
            buckets,
            pairs_df.unionByName(
                unmatched_df.join(matched_df, _ROW_ID_COLUMNS, "left_anti")
            ),
        )

    return process_available_batches(stream, target, process_batch)


def _select_sales(cleaned: DataFrame) -> DataFrame:
    return rename_sales_columns(cleaned).select(*_SALES_COLUMNS)


def _select_customer_arrivals(crm: DataFrame) -> DataFrame:
    return (
        crm.filter(CRM_CHANGES.applicable)
        .select("cst_id", LOAD_TIMESTAMP)
        .toDF("customer_id", "known_since")
    )


def _with_row_id_and_week(df: DataFrame, table: Table) -> DataFrame:
    row_id_cols = dict(
        zip(
            _ROW_ID_COLUMNS,
            (F.lit(table.batch.number), F.monotonically_increasing_id()),
        )
    )
    return df.withColumns(
        {
            **row_id_cols,
            "week": F.floor(F.unix_date(F.to_date(LOAD_TIMESTAMP)) / MATCH_WINDOW.days),
        }
    )


def _update_resolved_at(sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Set ``resolved_at`` to the customer's earliest first-seen time, but no earlier than the sale's load time."""
    known_since = F.least("resolved_at", "known_since")
    is_known = known_since.isNotNull()
    status = (
        F.when(~is_known, "unresolved")
        .when(known_since > F.col("loaded_at"), "repaired")
        .otherwise("matched")
    )
    return lookup_join(sales_df, customers_df, "customer_id").select(
        *_SALES_COLUMNS,
        F.when(is_known, F.col("customer_id")).alias("customer_key"),
        status.alias("status"),
        F.when(is_known, F.greatest(known_since, "loaded_at")).alias("resolved_at"),
    )


def _select_locations(log_df: DataFrame) -> DataFrame:
    return filter_by_tag(log_df, LOCATIONS.name).select(
        "cid",
        "cntry",
        F.col(LOAD_TIMESTAMP).alias("erp_loaded_at"),
        "week",
        *_ROW_ID_COLUMNS,
    )


def _mark_unmatched(locations: DataFrame) -> DataFrame:
    null_col = F.lit(None)
    return locations.withColumns(
        {
            "cst_id": null_col.cast("long"),
            "crm_loaded_at": null_col.cast("timestamp_ntz"),
        }
    )


def _explode_adjacent_weeks(df: DataFrame, output_col: str) -> DataFrame:
    return df.withColumn(
        output_col, F.explode(F.sequence(F.col("week") - 1, F.col("week") + 1))
    )


def _pairs(locations: DataFrame, crm: DataFrame) -> DataFrame:
    """Join on customer number within ``MATCH_WINDOW``. The join key includes the week to limit fan-out on hot keys."""
    changes_df = filter_by_tag(crm, CUSTOMERS.name).select(
        "cst_key", "cst_id", LOAD_TIMESTAMP, "week"
    )
    changes_df = changes_df.toDF("cid", "cst_id", "crm_loaded_at", "crm_week")
    candidates_df = many_to_many_join(
        _explode_adjacent_weeks(_select_locations(locations), "crm_week"),
        changes_df,
        ["cid", "crm_week"],
        "inner",
    )
    time_diff = F.abs(F.col("crm_loaded_at") - F.col("erp_loaded_at"))
    return candidates_df.filter(time_diff <= MATCH_WINDOW).drop("crm_week")
