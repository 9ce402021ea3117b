"""Temporary storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.session import PARQUET_OPTIONS
from starloom.storage.locations import Location, OwnedFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def create_app_temp_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create a new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    return OwnedFolder(
        Location(spark, _get_scratch_root(spark)),
        f"starloom-{purpose}-{uuid.uuid4().hex}",
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an application temp folder that is removed when the enclosing ``scratch_scope``, if any, exits."""
    folder = create_app_temp_folder(spark, purpose)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit, so they do not accumulate during long runs."""
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage and give the optimizer its actual size."""
    spark = df.sparkSession
    path = create_scratch_folder(spark, "rows").path
    df.write.mode("append").options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so a multi-step job needs disk space for only one step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a folder in the SQL warehouse if none is configured."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.path.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (warehouse / "scratch").path
