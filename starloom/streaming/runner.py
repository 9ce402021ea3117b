"""Write streams to tables with exactly-once semantics."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import create_literal_df, small_tasks
from starloom.storage.scratch import scratch_scope
from starloom.storage.tables import Table

# By default, file streams skip files over a week older than the newest one seen. Raise maxFileAge so none are skipped.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Column that identifies each row's source in a unioned stream.
TAG_COLUMN = "feed"

# PySpark starts its callback server on the first foreachBatch call, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and its source identifier, ``origin``, which must change whenever the source is rebuilt."""

    rows: DataFrame
    origin: str

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Stream:
        """Apply a DataFrame transformation, preserving the stream's origin."""
        return Stream(func(self.rows), self.origin)


def union_streams(streams: Mapping[str, Stream]) -> Stream:
    """Union streams, tagging each row with its source name. Use ``filter_by_tag`` to separate them again."""
    tagged_dfs = [
        stream.rows.withColumn(TAG_COLUMN, F.lit(name))
        for name, stream in streams.items()
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return Stream(unioned_df, " + ".join(stream.origin for stream in streams.values()))


def has_tag(*names: str) -> Column:
    """Return a predicate matching rows of a unioned stream that came from any of the named sources."""
    return F.col(TAG_COLUMN).isin(*names)


def filter_by_tag(df: DataFrame, *names: str) -> DataFrame:
    """Filter a unioned stream to the rows from the named sources."""
    return df.filter(has_tag(*names))


def process_available_batches(
    stream: Stream, target: Table, process_batch: Callable[[DataFrame, Table], object]
) -> Table:
    """Call ``process_batch(batch_df, table)`` for each available micro-batch not yet in ``target``, then return.

    ``table`` is bound to the batch, so writes to it and its side tables happen exactly once across restarts. A stream
    with a new origin rebuilds the target. The target is created even if the stream is empty.
    """
    stream_name = _resolve_stream_name(stream, target)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, target.for_batch(stream_name, batch_id))

    with _CALLBACK_SETUP_LOCK:
        writer = stream.rows.writeStream.foreachBatch(run_batch).trigger(
            availableNow=True
        )
    # A streaming query captures the session config when it starts.
    with small_tasks(stream.rows.sparkSession):
        query = writer.option(
            "checkpointLocation", (target.location / f"_checkpoints/{stream_name}").path
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if target.for_batch(stream_name, 0).head() is None:
        run_batch(create_literal_df(target.spark, [], stream.rows.schema), -1)
    return target


def append_all(stream: Stream, target: Table) -> Table:
    """Append all available rows from ``stream`` to ``target``."""
    return process_available_batches(
        stream, target, lambda batch_df, table: table.append(batch_df)
    )


def digest(text: str) -> str:
    """Return a short, path-safe hash of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _resolve_stream_name(stream: Stream, target: Table) -> str:
    """Return the target's current stream name if the origin matches, otherwise a name it has never used."""
    head = target.head()
    origin_hash = digest(stream.origin)
    if head and head.stream and head.stream.endswith(origin_hash):
        return head.stream
    return f"{head.version if head else 0}-{origin_hash}"
