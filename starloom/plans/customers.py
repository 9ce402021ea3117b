"""The customer dimension: CRM customers enriched with the ERP's person and location records.

All inputs are cleaned feeds, joined on the customer number. The CRM gender takes precedence when it is known.
Each feed is deduplicated to one row per key and load before any window function runs, to limit skew from hot keys.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.functions.nulls import all_not_null
from starloom.functions.text import UNKNOWN
from starloom.operators.changes import (
    END_AT,
    START_AT,
    ChangeSpec,
    current_rows,
    keep_max_per_key,
    versions,
)
from starloom.operators.joins import many_to_many_join, lookup_join, measured
from starloom.operators.temporal import (
    as_of_join,
    overlay_periods,
    build_validity_periods,
)
from starloom.plans.cleaning import LOAD_TIMESTAMP
from starloom.session import get_shuffle_partitions
from starloom.sources.feeds import CUSTOMERS, LOCATIONS, PERSONS
from starloom.storage.tables import Table
from starloom.streaming.change_feeds import Scd2Derivation, FeedLink, maintain_versions
from starloom.streaming.runner import Stream, filter_by_tag

CUSTOMER_FEEDS = (CUSTOMERS, PERSONS, LOCATIONS)

# A customer's CRM states are ordered by business date, not by load time.
CRM_CHANGES = ChangeSpec(
    keys=("cst_id",),
    sequence="cst_create_date",
    tie_break=(
        LOAD_TIMESTAMP,
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
    ),
)
TRACKED_COLUMNS = ("gender", "marital_status", "country", "birthdate")
COLUMNS = (
    "customer_key",
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
    "birthdate",
    "country",
    "create_date",
)

# Mappings from feed column names to dimension column names.
_CRM_COLUMN_MAP = {
    "cst_id": "customer_key",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_marital_status": "marital_status",
    "cst_create_date": "create_date",
    "cst_gndr": "gender",
}
_PERSON_COLUMN_MAP = {"bdate": "birthdate", "gen": "erp_gender"}
_LOCATION_COLUMN_MAP = {"cntry": "country"}
_CUSTOMER_NUMBER = "customer_number"


def select_crm_attributes(crm: DataFrame) -> DataFrame:
    """Select the CRM columns under their dimension names, with the load time as ``change_timestamp``."""
    return crm.select(*_CRM_COLUMN_MAP, LOAD_TIMESTAMP).withColumnsRenamed(
        {**_CRM_COLUMN_MAP, LOAD_TIMESTAMP: "change_timestamp"}
    )


def build_current_customers(
    crm: DataFrame, persons: DataFrame | None, locations: DataFrame | None
) -> DataFrame:
    """Return each customer's latest CRM row, enriched with the latest record from each ERP feed provided."""

    def join_latest_record(customers: DataFrame, records: DataFrame) -> DataFrame:
        return lookup_join(
            customers,
            keep_max_per_key(records, [_CUSTOMER_NUMBER], [LOAD_TIMESTAMP]).drop(
                LOAD_TIMESTAMP
            ),
            _CUSTOMER_NUMBER,
            skew_of=_select_customer_numbers(crm),
        )

    customers = select_crm_attributes(current_rows(crm, CRM_CHANGES))
    if persons is not None:
        customers = _resolve_gender(
            join_latest_record(
                customers, _select_erp_records(persons, _PERSON_COLUMN_MAP)
            )
        )
    return (
        customers
        if locations is None
        else join_latest_record(
            customers, _select_erp_records(locations, _LOCATION_COLUMN_MAP)
        )
    )


def join_erp_records(
    latest_crm: DataFrame, persons: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join each customer to all matching person and location records. Duplicate join keys fan out."""
    customers = measured(select_crm_attributes(latest_crm))
    person_records = _select_erp_records(persons, _PERSON_COLUMN_MAP).drop(
        LOAD_TIMESTAMP
    )
    # A hot key on either side of the first join is also a hot key in its output.
    customer_numbers = customers.select(_CUSTOMER_NUMBER).union(
        person_records.select(_CUSTOMER_NUMBER)
    )
    joined = many_to_many_join(customers, person_records, _CUSTOMER_NUMBER)
    joined = many_to_many_join(
        joined,
        _select_erp_records(locations, _LOCATION_COLUMN_MAP).drop(LOAD_TIMESTAMP),
        _CUSTOMER_NUMBER,
        skew_of=customer_numbers,
    )
    return _resolve_gender(joined).select(
        *_CRM_COLUMN_MAP.values(), "birthdate", "country", "change_timestamp"
    )


def build_crm_driven_history(
    crm: DataFrame, persons: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build SCD type 2 history in which only a load that updates a customer's latest CRM row can open a version.

    ERP records that arrive between CRM changes overwrite the current state, so each state gets the last ERP records
    loaded before the customer's next CRM change.
    """
    inclusive_end = F.coalesce(
        F.col("state_end") - timedelta.resolution, timestamp_literal(datetime.max)
    )
    states = _build_crm_timeline(crm).withColumnsRenamed(
        {START_AT: "state_start", END_AT: "state_end"}
    )
    states = as_of_join(
        states,
        _build_erp_timeline(persons, locations),
        _CUSTOMER_NUMBER,
        inclusive_end,
        skew_of=_select_customer_numbers(crm),
    )
    return _to_scd2_versions(
        states.drop(START_AT, END_AT, "state_end").withColumnRenamed(
            "state_start", START_AT
        )
    )


def build_any_source_history(
    crm: DataFrame, persons: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build SCD type 2 history from the state after each load, so both CRM and ERP changes open versions."""
    # The states are small, but a key that is hot in both systems fans out, so repartition before the join.
    # With the default partition count, Spark would remove this shuffle as redundant and coalesce the previous one.
    states = _build_crm_timeline(crm).repartition(
        2 * get_shuffle_partitions(crm.sparkSession), "customer_key"
    )
    return _to_scd2_versions(
        overlay_periods(
            states,
            _build_erp_timeline(persons, locations),
            _CUSTOMER_NUMBER,
            skew_of=_select_customer_numbers(crm),
        )
    )


def maintain_history(stream: Stream, target: Table) -> Table:
    """Incrementally update the stored ``build_crm_driven_history`` output from a stream of all ``CUSTOMER_FEEDS``."""
    derivation = Scd2Derivation(
        _build_history_from_log,
        ("customer_key",),
        ("cst_id",),
        FeedLink(CUSTOMERS.name, "cst_key", "cid"),
    )
    return maintain_versions(stream, target, derivation)


def _build_history_from_log(log: DataFrame) -> DataFrame:
    return build_crm_driven_history(
        *(filter_by_tag(log, feed.name) for feed in CUSTOMER_FEEDS)
    )


def _build_crm_timeline(crm: DataFrame) -> DataFrame:
    """Build a timeline of each customer's latest row per load, skipping rows dated before a previously loaded one."""
    order_columns = (
        CRM_CHANGES.sequence,
        *(name for name in CRM_CHANGES.tie_break if name != LOAD_TIMESTAMP),
    )
    per_load = keep_max_per_key(
        crm.select(*_CRM_COLUMN_MAP, LOAD_TIMESTAMP).filter(CRM_CHANGES.applicable),
        ["cst_id", LOAD_TIMESTAMP],
        order_columns,
    )
    running_max_date = F.max("create_date").over(
        Window.partitionBy("customer_key").orderBy("change_timestamp")
    )
    flagged = select_crm_attributes(per_load).withColumn(
        "is_latest", F.col("create_date") == running_max_date
    )
    return build_validity_periods(
        flagged.filter("is_latest").drop("is_latest"),
        "customer_key",
        "change_timestamp",
    )


def _select_erp_records(records: DataFrame, names: dict[str, str]) -> DataFrame:
    return (
        records.filter(all_not_null("cid"))
        .select("cid", LOAD_TIMESTAMP, *names)
        .toDF(_CUSTOMER_NUMBER, LOAD_TIMESTAMP, *names.values())
    )


def _build_erp_timeline(persons: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a timeline of the latest ERP attributes per customer number, with a period per load that changes them."""
    records = persons.select(
        "cid", LOAD_TIMESTAMP, F.struct(*_PERSON_COLUMN_MAP).alias("person")
    ).unionByName(
        locations.select(
            "cid", LOAD_TIMESTAMP, F.struct(*_LOCATION_COLUMN_MAP).alias("location")
        ),
        allowMissingColumns=True,
    )
    struct_columns = ("person", "location")
    per_load = (
        records.filter(all_not_null("cid"))
        .groupBy("cid", LOAD_TIMESTAMP)
        .agg(*(F.max(name).alias(name) for name in struct_columns))
    )

    def forward_fill(lag: int) -> Column:
        window = (
            Window.partitionBy("cid")
            .orderBy(LOAD_TIMESTAMP)
            .rowsBetween(Window.unboundedPreceding, -lag)
        )
        return F.struct(
            *(
                F.last(name, ignorenulls=True).over(window).alias(name)
                for name in struct_columns
            )
        )

    changes = per_load.withColumns(
        {"now": forward_fill(0), "before": forward_fill(1)}
    ).filter("now != before")
    states = changes.select("cid", LOAD_TIMESTAMP, "now.person.*", "now.location.*")
    return build_validity_periods(
        states.withColumnsRenamed(
            {"cid": _CUSTOMER_NUMBER, **_PERSON_COLUMN_MAP, **_LOCATION_COLUMN_MAP}
        ),
        _CUSTOMER_NUMBER,
        LOAD_TIMESTAMP,
    )


def _select_customer_numbers(crm: DataFrame) -> DataFrame:
    return crm.select(F.col("cst_key").alias(_CUSTOMER_NUMBER))


def _resolve_gender(customers: DataFrame) -> DataFrame:
    gender = F.coalesce(
        F.nullif("gender", F.lit(UNKNOWN)), "erp_gender", F.lit(UNKNOWN)
    )
    return customers.withColumn("gender", gender).drop("erp_gender")


def _to_scd2_versions(states: DataFrame) -> DataFrame:
    return versions(
        _resolve_gender(states), ["customer_key"], START_AT, TRACKED_COLUMNS
    ).select(*COLUMNS, START_AT, END_AT)
