"""Utilities for building a Spark session and sharing it across concurrent steps."""

from __future__ import annotations

import contextvars
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Performance tuning only: these settings do not affect job results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, these let successive streams and batches reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_OVERRIDABLE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
}

# High-cardinality key columns overflow any dictionary. Falling back to plain encoding early speeds up writes.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(64 * 1024)}
# Tables retain every version, so use strong compression, with row groups sized to split across small tasks.
TABLE_OPTIONS = {
    **PARQUET_OPTIONS,
    "compression": "zstd",
    "parquet.block.size": str(2**24),
}

# Narrow rows take 10-20x their on-disk size in a sort or a hash table, so default-sized tasks spill.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2**24,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2**25,
}
# By default, Spark launches one task per path when listing files.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_sizing_lock = threading.Lock()
_sizing_ref_counts: Counter[SparkSession] = Counter()
_saved_size_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _OVERRIDABLE_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides that apply to every DataFrame created from the new session."""
    session = spark.newSession()
    inherited = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited, **overrides}.items():
        session.conf.set(name, value)
    return session


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so tasks can sort and aggregate in memory. Reentrant and thread-safe.

    Also caps file listing at one task per core, regardless of the number of files.
    """
    with _sizing_lock:
        if not _sizing_ref_counts[spark]:
            limits = {
                **_TASK_SIZE_SETTINGS,
                _LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism,
            }
            settings_to_cap = [
                name
                for name, limit in limits.items()
                if _get_setting_bytes(spark, name) > limit
            ]
            _saved_size_settings[spark] = {
                name: spark.conf.get(name, None) for name in settings_to_cap
            }
            for name in settings_to_cap:
                spark.conf.set(name, limits[name])
        _sizing_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _sizing_lock:
            _sizing_ref_counts[spark] -= 1
            if not _sizing_ref_counts[spark]:
                del _sizing_ref_counts[spark]
                for name, value in _saved_size_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which operators also use as the number of splits for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes and ignoring filters and aggregations."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``, which joins do not inflate. Unknown sizes count as zero."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )
    default_size = _get_setting_bytes(df.sparkSession, "spark.sql.defaultSizeInBytes")
    return sum(size for size in sizes if size < default_size)


def exceeds_single_task(df: DataFrame) -> bool:
    """Return whether the source data of ``df`` is too large for a single task."""
    return estimate_source_bytes(df) > get_max_split_bytes(df.sparkSession)


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a file."""
    return _get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its rows are embedded in the plan and need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently and return their results in input order.

    All steps finish before the first exception is raised, so no writer is left running in the background.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(contextvars.copy_context().run, step) for step in steps]
    return [future.result() for future in futures]


def _get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Read a size setting such as ``64MB`` or ``1024`` and return it in bytes."""
    size = spark.conf.get(name).strip().lower().removesuffix("b")
    return (
        int(size)
        if size[-1].isdigit()
        else int(size[:-1]) * 1024 ** (1 + "kmgtp".index(size[-1]))
    )
