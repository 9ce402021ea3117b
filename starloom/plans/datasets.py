"""A common interface for reading job inputs from a directory of raw feeds or from a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.changes import current_rows, get_current_versions
from starloom.plans import catalog, customers, products
from starloom.plans.cleaning import CLEANING_SPECS, with_end_dates
from starloom.plans.facts import rename_sales_columns
from starloom.session import run_in_parallel
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
    Feed,
)
from starloom.sources.records import add_missing_lineage_columns
from starloom.storage.locations import Location
from starloom.storage.tables import Table, TableSpec, Transform
from starloom.storage.warehouse import Warehouse
from starloom.streaming.replay import replay, stream_table
from starloom.streaming.runner import Stream, union_streams

# Number of micro-batches for a backlog of raw history, so that an interrupted job has less to reprocess.
BACKLOG_BATCHES = 3


def open_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    """Open ``data_dir``, either a warehouse or a directory with one Parquet table ``<feed>.parquet`` per feed."""
    is_warehouse = any(
        (Location(spark, data_dir) / layer).exists() for layer in ("bronze", "silver")
    )
    return (StoredDatasets if is_warehouse else Datasets)(spark, data_dir)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Datasets:
    """Datasets derived on demand from the raw history of the feeds. Each reads only the feeds that it needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, feed: Feed) -> DataFrame:
        """Read all raw rows of the feed, with their load timestamps."""
        return self.spark.read.schema(feed.raw_schema).parquet(self._path(feed))

    def bronze(self, feed: Feed) -> DataFrame:
        """Return ``raw`` in the bronze schema, with source file and line lineage where available."""
        return add_missing_lineage_columns(self.raw(feed))

    def raw_stream(
        self,
        feed: Feed,
        warehouse: Warehouse,
        transform: Transform = _identity,
        batches: int = BACKLOG_BATCHES,
    ) -> Stream:
        """Stream ``raw`` through a row-level ``transform``, as the source for a table in ``warehouse``."""
        return replay(
            Location(self.spark, self._path(feed)),
            feed.raw_schema,
            transform,
            warehouse,
            batches,
        )

    def cleaned(self, feed: Feed) -> DataFrame:
        """Return one cleaned row per raw row."""
        return CLEANING_SPECS[feed].clean(self.raw(feed))

    def cleaned_stream(
        self,
        feed: Feed,
        warehouse: Warehouse,
        transform: Transform = _identity,
        batches: int = BACKLOG_BATCHES,
    ) -> Stream:
        """Stream ``cleaned`` through a row-level ``transform``."""
        return self.raw_stream(
            feed,
            warehouse,
            lambda raw: transform(CLEANING_SPECS[feed].clean(raw)),
            batches,
        )

    def cleaned_streams(
        self,
        feeds: Sequence[Feed],
        warehouse: Warehouse,
        transforms: Sequence[Transform] = (),
        batches: int = BACKLOG_BATCHES,
    ) -> Stream:
        """Union cleaned feeds, each optionally transformed, into one stream with rows tagged by feed name."""
        feed_transforms = zip_longest(feeds, transforms, fillvalue=_identity)
        stream_factories = [
            partial(self.cleaned_stream, feed, warehouse, transform, batches)
            for feed, transform in feed_transforms
        ]
        return union_streams(
            {
                feed.name: stream
                for feed, stream in zip(
                    feeds, run_in_parallel(self.spark, stream_factories)
                )
            }
        )

    def sales(self) -> DataFrame:
        """Return the cleaned order lines with business column names."""
        return rename_sales_columns(self.cleaned(SALES))

    def latest_crm(self) -> DataFrame:
        """Return the latest cleaned CRM row for each customer."""
        return current_rows(self.cleaned(CUSTOMERS), customers.CRM_CHANGES)

    def customers(self, person: bool = False, country: bool = False) -> DataFrame:
        """Return current customers. Set ``person`` for birth date and resolved gender, and ``country`` for country."""
        persons = self.cleaned(PERSONS) if person else None
        locations = self.cleaned(LOCATIONS) if country else None
        return customers.build_current_customers(
            self.cleaned(CUSTOMERS), persons, locations
        )

    def customer_history(self) -> DataFrame:
        """Return the SCD type 2 customer dimension."""
        return customers.build_crm_driven_history(
            *map(self.cleaned, customers.CUSTOMER_FEEDS)
        )

    def customer_history_by_any_change(self) -> DataFrame:
        """Return customer history in which both CRM and ERP changes open versions."""
        return customers.build_any_source_history(
            *map(self.cleaned, customers.CUSTOMER_FEEDS)
        )

    def product_versions(self, run_time: datetime) -> DataFrame:
        """Return the cleaned product rows with their end dates."""
        return with_end_dates(self.cleaned(PRODUCTS), run_time)

    def products(self, category: bool = False) -> DataFrame:
        """Return the current row for each product key. Set ``category`` to include the category labels."""
        latest_products = products.get_latest_products(self.cleaned(PRODUCTS))
        return (
            products.with_category(latest_products, self.cleaned(CATEGORIES))
            if category
            else latest_products
        )

    def product_history(self) -> DataFrame:
        """Return the SCD type 2 product dimension."""
        return products.history(self.cleaned(PRODUCTS), self.cleaned(CATEGORIES))

    def _path(self, feed: Feed) -> str:
        return f"{self.data_dir}/{feed.name}.parquet"


class StoredDatasets(Datasets):
    """Warehouse-backed datasets. Each is read from its table if stored, and otherwise derived from upstream data."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.warehouse = Warehouse(spark, data_dir)

    def bronze(self, feed: Feed) -> DataFrame:
        return self.warehouse.table(feed.bronze).read()

    def raw(self, feed: Feed) -> DataFrame:
        return feed.typed(self.bronze(feed))

    def raw_stream(
        self,
        feed: Feed,
        warehouse: Warehouse,
        transform: Transform = _identity,
        batches: int = BACKLOG_BATCHES,
    ) -> Stream:
        return (
            stream_table(self.warehouse.table(feed.bronze))
            .transform(feed.typed)
            .transform(transform)
        )

    def cleaned(self, feed: Feed) -> DataFrame:
        silver = self._silver(feed)
        return silver.read() if silver else super().cleaned(feed)

    def cleaned_stream(
        self,
        feed: Feed,
        warehouse: Warehouse,
        transform: Transform = _identity,
        batches: int = BACKLOG_BATCHES,
    ) -> Stream:
        silver = self._silver(feed)
        if silver is None:
            return super().cleaned_stream(feed, warehouse, transform, batches)
        return stream_table(silver).transform(transform)

    def latest_crm(self) -> DataFrame:
        latest = self._stored(catalog.LATEST_CUSTOMERS)
        return latest.read() if latest else super().latest_crm()

    def customers(self, person: bool = False, country: bool = False) -> DataFrame:
        history = self._stored(catalog.CUSTOMER_HISTORY)
        return (
            get_current_versions(history.read())
            if history
            else super().customers(person, country)
        )

    def customer_history(self) -> DataFrame:
        history = self._stored(catalog.CUSTOMER_HISTORY)
        return history.read() if history else super().customer_history()

    def products(self, category: bool = False) -> DataFrame:
        history = self._stored(catalog.PRODUCT_HISTORY)
        return (
            get_current_versions(history.read())
            if history
            else super().products(category)
        )

    def product_history(self) -> DataFrame:
        history = self._stored(catalog.PRODUCT_HISTORY)
        return history.read() if history else super().product_history()

    def _silver(self, feed: Feed) -> Table | None:
        # Every run overwrites the silver product table's load timestamps, so they have to come from bronze.
        return None if feed is PRODUCTS else self._stored(CLEANING_SPECS[feed].silver)

    def _stored(self, spec: TableSpec) -> Table | None:
        table = self.warehouse.table(spec)
        return table if table.head() else None
