"""Merge audits: SCD type 1 metrics, rejected or conflicting changes, and SCD type 2 integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.nulls import all_not_null
from starloom.operators.changes import END_AT, START_AT
from starloom.operators.joins import lookup_join, measured
from starloom.plans import customers, products
from starloom.plans.cleaning import LOAD_TIMESTAMP
from starloom.plans.customers import CRM_CHANGES
from starloom.plans.datasets import open_datasets
from starloom.sources.feeds import CUSTOMERS
from starloom.storage.tables import TableSpec
from starloom.storage.warehouse import publish

CUSTOMER_EXCEPTIONS = TableSpec(
    "audit.customer_exceptions", "Customer changes that are unusable or contradictory."
)

_CONTENT_COLUMNS = tuple(
    name for name in CRM_CHANGES.tie_break if name != LOAD_TIMESTAMP
)


def scd1_customer_exceptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish customer changes that have a null key or date, or that conflict with another for the same key and date."""
    changes = open_datasets(spark, data_dir).cleaned(CUSTOMERS)
    return publish(find_exceptions(changes), CUSTOMER_EXCEPTIONS, warehouse_dir)


def scd1_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of inserted, updated, unchanged and stale customer records per load."""
    return compute_merge_metrics(open_datasets(spark, data_dir).cleaned(CUSTOMERS))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both SCD type 2 dimensions for violations that would drop or duplicate facts in a point-in-time join."""
    datasets = open_datasets(spark, data_dir)
    customer_violations = count_scd2_violations(
        datasets.customer_history(), "customer_key", customers.TRACKED_COLUMNS
    )
    return customer_violations.union(
        count_scd2_violations(
            datasets.product_history(), "product_key", products.TRACKED
        )
    )


def count_scd2_violations(
    history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row with an SCD type 2 table's key and version counts, and a count for each type of violation."""
    window = Window.partitionBy(key).orderBy(START_AT, F.asc_nulls_last(END_AT))
    start = F.col(START_AT)
    end = F.col(END_AT)
    values = F.struct(*tracked_cols)
    next_start = F.col("next_start")
    history_with_next = history.withColumns(
        {
            "next_start": F.lead(start).over(window),
            "next_values": F.lead(values).over(window),
        }
    )
    return history_with_next.agg(
        F.lit(key).alias("key_column"),
        F.count_if(next_start.isNull()).alias("key_count"),
        F.count("*").alias("version_count"),
        F.count_if(end <= start).alias("empty_periods"),
        F.count_if(end < next_start).alias("gaps"),
        F.count_if(next_start.isNotNull() & (end.isNull() | (end > next_start))).alias(
            "overlapping"
        ),
        F.count_if(next_start.isNull() & end.isNotNull()).alias("closed_keys"),
        F.count_if((end == next_start) & (values == F.col("next_values"))).alias(
            "needless_splits"
        ),
    )


def find_exceptions(changes: DataFrame) -> DataFrame:
    """Return invalid or conflicting changes with a ``reason``. Conflicts list every row, including the one applied."""
    version_key = ["cst_id", "cst_create_date"]
    content = F.struct(*_CONTENT_COLUMNS)
    by_version = changes.filter(CRM_CHANGES.applicable).groupBy(*version_key)
    conflicts = by_version.agg(
        (F.min(content) != F.max(content)).alias("is_conflict")
    ).filter("is_conflict")
    reason = (
        F.when(F.col("cst_id").isNull(), "null_key")
        .when(F.col("cst_create_date").isNull(), "null_sequence")
        .when(F.col("is_conflict"), "conflict")
    )
    flagged_changes = lookup_join(changes, measured(conflicts), version_key).select(
        *changes.columns, reason.alias("reason")
    )
    return flagged_changes.filter(all_not_null("reason"))


def compute_merge_metrics(changes: DataFrame) -> DataFrame:
    """Return metrics per load, comparing each customer's top-ranked change with the top-ranked one of earlier loads."""
    sort_key = F.when(
        CRM_CHANGES.applicable, F.struct(CRM_CHANGES.sequence, *CRM_CHANGES.tie_break)
    )
    candidates = changes.groupBy(
        "cst_id", F.col(LOAD_TIMESTAMP).alias("loaded_at")
    ).agg(
        F.count("*").alias("received"),
        F.count_if(~CRM_CHANGES.applicable).alias("rejected"),
        F.max(sort_key).alias("offer"),
    )
    prior_loads_window = (
        Window.partitionBy("cst_id")
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    incoming = F.col("offer")
    existing = F.col("stored")
    outcome = (
        F.when(incoming.isNull(), None)
        .when(existing.isNull(), "inserted")
        .when(incoming[CRM_CHANGES.sequence] < existing[CRM_CHANGES.sequence], "stale")
        .when(
            incoming.dropFields(LOAD_TIMESTAMP) != existing.dropFields(LOAD_TIMESTAMP),
            "updated",
        )
        .otherwise("unchanged")
    )
    outcomes = candidates.withColumn(
        "stored", F.max(incoming).over(prior_loads_window)
    ).withColumn("outcome", outcome)
    return outcomes.groupBy("loaded_at").agg(
        F.sum("received").alias("received"),
        F.sum("rejected").alias("rejected"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in ("inserted", "updated", "unchanged", "stale")
        ),
    )
