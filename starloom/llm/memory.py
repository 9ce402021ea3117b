"""Limit Python worker memory. Workers outlive their tasks and count against executor memory for their whole lifetime."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 1024**2

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and libc each retain their own, so their peaks would otherwise add up."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at about ``BATCH_BYTES`` of whole rows, as each has several off-heap copies."""
    previous_value = spark.conf.get(_BATCH_BYTES_CONF_KEY, None)
    effective_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(_BATCH_BYTES_CONF_KEY, min(effective_limit, BATCH_BYTES))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_BATCH_BYTES_CONF_KEY)
        else:
            spark.conf.set(_BATCH_BYTES_CONF_KEY, previous_value)
