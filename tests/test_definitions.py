"""Tests that every job with a SQL definition matches it on typical, edge-case and empty inputs."""

from pathlib import Path

import pytest

import starloom
from starloom.jobs import discover_jobs
from tests.odd_data import make_edge_case_tables
from tests.support import assert_matches_sql, connect_duckdb, run_ahead, write_tables

JOBS = discover_jobs()
SQL_DEFINITION_NAMES = {
    path.stem for path in Path(starloom.__file__).parent.glob("*/sql/*.sql")
}
DEFINITIONS = {name: name for name in JOBS if name in SQL_DEFINITION_NAMES} | {
    "scd2_backfill": "event_history"
}


@pytest.fixture(scope="module")
def inputs(spark, large, small_dir, odd_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: table[:0] for name, table in make_edge_case_tables().items()},
    )
    return {
        "ordinary": (spark, small_dir),
        "odd": (large, odd_dir),
        "none": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    with run_ahead(
        request, lambda job, rows: JOBS[job](*inputs[rows]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("rows", ["ordinary", "odd", "none"])
@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_sql_definition(request, results, inputs, job, rows):
    _, data_dir = inputs[rows]
    assert_matches_sql(
        results[request.node].result(), DEFINITIONS[job], connect_duckdb(data_dir)
    )
