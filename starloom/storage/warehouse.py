"""The warehouse: the root folder for all tables and persisted schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom.session import small_tasks
from starloom.storage.locations import Location
from starloom.storage.schemas import SchemaStore
from starloom.storage.scratch import create_scratch_folder
from starloom.storage.tables import REGISTERED, Table, TableSpec


class Warehouse:
    """A warehouse rooted at ``path``, or a temporary one for the application's lifetime if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, path) if path else create_scratch_folder(spark, "warehouse")
        )

    @property
    def schemas(self) -> SchemaStore:
        """The store that persists ingestion schemas between runs."""
        return SchemaStore(self.root / "schemas")

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.root, spec)

    def register(self, specs: Iterable[TableSpec]) -> None:
        """Enter stored tables in the session's catalog as views, such as ``gold.fact_sales``, with comment and layer.

        From then on, every write by a session with this catalog renews its table's view.
        """
        if not (marker := self.root / REGISTERED).exists():
            marker.write_bytes(b"")
        for spec in specs:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {spec.layer}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {spec.view} COMMENT {spec.comment!r} "
                f"TBLPROPERTIES (layer = {spec.layer!r}) AS {self.table(spec).query()}"
            )


def publish(df: DataFrame, spec: TableSpec, warehouse_dir: str | None) -> DataFrame:
    """Overwrite a table with ``df`` and return the stored data.

    No source lineage is recorded, so the next write is also a full overwrite and bucketing is unnecessary.
    """
    with small_tasks(df.sparkSession):
        return (
            Warehouse(df.sparkSession, warehouse_dir)
            .table(spec)
            .bucketed_by()
            .replace(df)
            .read()
        )
