"""Helpers for building inputs and comparing results."""

import threading
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.definitions import load_query
from starloom.session import create_literal_df


class Interrupted(Exception):
    """Raised to simulate a killed job."""


def make_df(session, rows, schema):
    """Create a DataFrame from rows and a schema."""
    return create_literal_df(session, rows, schema)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a multiset."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def evaluate(session, expression, rows, schema):
    """Evaluate a column expression for each row and return the values in input order."""
    return [
        value
        for (value,) in make_df(session, rows, schema).select(expression).collect()
    ]


def live_files(table):
    """Return the paths of the data files that hold a table's current rows."""
    return {
        path
        for (path,) in table.read().select("_metadata.file_path").distinct().collect()
    }


def append_feed_rows(data_dir, feed, *rows):
    """Append rows, given as dictionaries, to a feed's raw history."""
    return write_tables(
        data_dir,
        {feed.name: pa.Table.from_pylist(rows, to_arrow_schema(feed.raw_schema))},
    )


def write_tables(data_dir, tables):
    """Append each Arrow table to ``<data_dir>/<name>.parquet`` as a new file."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def write_landing_file(landing_dir, path, *lines):
    """Atomically write a file to a landing directory."""
    target = landing_dir / path
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_file = target.with_name(".unfinished")
    temp_file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    temp_file.rename(target)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(result, query_name, connection):
    """Assert that an Arrow table has exactly the columns and rows of a SQL definition."""
    connection.register("actual", result)
    connection.execute(
        f"CREATE OR REPLACE TEMP TABLE expected AS {load_query(query_name)}"
    )
    assert (
        result.column_names == connection.table("expected").columns
    ), result.column_names
    columns = ", ".join(
        f"round({field.name}, 9)" if field.type == "double" else field.name
        for field in result.schema
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        extra_rows = connection.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        ).fetchall()
        assert (
            not extra_rows
        ), f"{len(extra_rows)} rows are only {left}, such as {extra_rows[:3]}"


@contextmanager
def run_ahead(request, work):
    """Submit ``work(**params)`` for each selected test that uses the requesting fixture; yield futures keyed by test.

    A job on tiny input uses only one core, so running several concurrently makes the suite much faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            test: pool.submit(work, **test.callspec.params)
            for test in tests
            if test.module is request.module
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def losing_shuffle_output(session, times=3):
    """Force stage retries by repeatedly simulating the loss of the worker that holds all shuffle output.

    Yields a function that reports whether a stage retry was triggered, and fails on exit if none was.
    """
    context = session.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = context.env().blockManager().blockManagerId().host()

    def count_failed_tasks():
        return context.statusStore().executorSummary("driver").failedTasks()

    def simulate_worker_loss():
        seen_failure_counts = {initial_failures}
        while len(seen_failure_counts) <= times and not stop_event.wait(0.4):
            context.dagScheduler().workerRemoved("worker", host, "lost for the test")
            seen_failure_counts.add(count_failed_tasks())

    initial_failures = count_failed_tasks()
    thread = threading.Thread(target=simulate_worker_loss)
    thread.start()
    try:
        yield lambda: count_failed_tasks() > initial_failures
    finally:
        stop_event.set()
        thread.join()
    context.listenerBus().waitUntilEmpty()
    assert (
        count_failed_tasks() > initial_failures
    ), "no task missed its input, so nothing was computed again"


@contextmanager
def costs(session):
    """Yield a counter populated on exit with shuffled, written and per-task row counts for the block's stages."""
    context = session.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = session.sparkContext._gateway.new_array(session._jvm.double, 0)
        stages_newest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    baseline_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, iter_stages()
    ):
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            written_rows=stage.outputRecords(),
        )
        metrics["most_rows_per_task"] = max(
            metrics["most_rows_per_task"],
            stage.inputRecords() / max(stage.numTasks(), 1),
        )
