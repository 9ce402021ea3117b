"""Tests for the command-line interface."""

import pytest

from starloom.cli import main
from starloom.jobs import discover_jobs
from starloom.plans import catalog
from starloom.sources.feeds import SALES
from tests.support import write_landing_file


def test_run_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_run_accepts_job_parameters_as_options(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "approx_dominant_keys",
            small_dir,
            "--one-in",
            "20",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    rows = spark.read.parquet(str(tmp_path / "result")).collect()
    assert rows and all(row.estimated_rows * 20 >= row.total_rows for row in rows)


def test_loaded_warehouse_reports_status_and_supports_sql_queries(
    spark, tmp_path, capsys
):
    landing = tmp_path / "landing"
    warehouse = str(tmp_path / "warehouse")
    write_landing_file(
        landing,
        "crm/sales_details.csv",
        ",".join(SALES.schema.names),
        "SO1,P-1,7,20240101,,,0,2,10",
    )
    main(["load", str(landing), warehouse, "--run-time", "2024-01-02T03:00"])
    main(["status", warehouse])
    stdout = capsys.readouterr().out
    assert all(spec.name in stdout for spec in catalog.DATASETS)
    main(["register", warehouse])

    def query_revenue():
        return spark.sql("SELECT sum(sales_amount) FROM gold.fact_sales").first()[0]

    assert query_revenue() == 20
    write_landing_file(
        landing,
        "crm/more_sales_details.csv",
        ",".join(SALES.schema.names),
        "SO2,P-1,7,20240102,,,5,1,5",
    )
    main(["load", str(landing), warehouse, "--run-time", "2024-01-03T03:00"])
    assert query_revenue() == 25
    main(["withdraw", warehouse, "2024-01-02"])
    main(["build", warehouse, "gold.fact_sales"])
    assert query_revenue() == 5
