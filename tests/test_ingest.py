"""Test that landing files are read exactly once, in full, and into the correct columns."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from starloom.session import clone_session, small_tasks
from starloom.sources.archive import restore
from starloom.sources.feeds import LOCATIONS
from starloom.sources.inspection import (
    landing_file_routing,
    landing_malformed_records,
    landing_schema_inference,
)
from starloom.sources.listing import read_unlisted_lines
from starloom.storage.locations import Location
from starloom.storage.warehouse import Warehouse
from tests.support import to_multiset, make_df, write_landing_file

HEADER = "cid,cntry"


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


def test_parallel_file_listing_uses_one_task_per_core(spark, landing):
    sc = spark.sparkContext
    file_names = [f"{i}.csv" for i in range(sc.defaultParallelism + 40)]
    for name in file_names:
        write_landing_file(landing, name, HEADER)
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        with small_tasks(spark):
            spark.read.text([str(landing / name) for name in file_names])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in stages] == [
        sc.defaultParallelism
    ]


def test_routes_landing_files_and_saves_inferred_schemas(spark, landing, warehouse_dir):
    write_landing_file(
        landing, "erp/a_LOC_A101.csv", HEADER, "1,DE", "", "3000000000,US"
    )
    write_landing_file(
        landing, "erp/b_LOC_A101.csv", f"{HEADER},since", "2,DE,2024-01-31"
    )
    write_landing_file(landing, "crm/c_LOC_A101.csv", HEADER)
    assert to_multiset(
        landing_file_routing(spark, str(landing)).select("status", "record_count")
    ) == to_multiset([("accepted", 2), ("bad_header", 1), ("ignored", 0)])
    landing_schema_inference(spark, str(landing), warehouse_dir)
    inferred_schema = Warehouse(spark, warehouse_dir).schemas.load(
        "erp_loc_a101.inferred"
    )
    assert inferred_schema == StructType.fromDDL("cid bigint, cntry string, since date")


def test_restore_preserves_lines_and_is_idempotent(spark, landing):
    lines = [f"line {number} é" if number % 7 else "" for number in range(5000)]
    rows = [("crm/file.csv", 3 * i - 4000, line) for i, line in enumerate(lines)]
    archive_df = make_df(
        spark, rows[::-1], "file_path string, line_no long, line_text string"
    )
    assert [restore(archive_df, Location(spark, str(landing))) for _ in range(2)] == [
        1,
        0,
    ]
    assert (landing / "crm/file.csv").read_text(encoding="utf-8").splitlines() == lines


def test_restore_rejects_path_traversal(spark, landing):
    archive_df = make_df(
        spark,
        [("../outside.csv", 1, "x")],
        "file_path string, line_no long, line_text string",
    )
    with pytest.raises(Exception, match="leads out of the landing folder"):
        restore(archive_df, Location(spark, str(landing)))


def test_routing_accounts_for_hidden_and_empty_files(spark, landing):
    write_landing_file(landing, "erp/a_LOC_A101.csv", HEADER, "1,DE")
    write_landing_file(landing, "erp/empty_LOC_A101.csv")
    write_landing_file(
        landing, "erp/_checkpoints/b_LOC_A101.csv", HEADER, "1,DE", "", "2,US"
    )
    write_landing_file(landing, "erp/.c_LOC_A101.csv", HEADER, "1,DE")
    assert to_multiset(landing_file_routing(spark, str(landing))) == to_multiset(
        [
            ("erp/a_LOC_A101.csv", LOCATIONS.name, "accepted", 1),
            ("erp/empty_LOC_A101.csv", LOCATIONS.name, "bad_header", 0),
            ("erp/_checkpoints/b_LOC_A101.csv", None, "ignored", 2),
            ("erp/.c_LOC_A101.csv", None, "ignored", 1),
        ]
    )


@pytest.mark.parametrize("range_bytes", [1, 5])
def test_hidden_file_is_read_in_parallel_without_splitting_lines(
    spark, tmp_path, range_bytes
):
    file = tmp_path / "erp/_old/2024/a.csv"
    file.parent.mkdir(parents=True)
    # The mixed line endings and invalid UTF-8 byte are synthetic test data.
    file.write_bytes("id,name\r\n1,Zoë\r2,漢字\n\n\r\n".encode() + b"3,\xff")
    lines_df = read_unlisted_lines(Location(spark, str(tmp_path)), range_bytes)
    expected = [
        ("erp/_old/2024/a.csv", text)
        for text in ["id,name", "1,Zoë", "2,漢字", "", "", "3,\ufffd"]
    ]
    assert [
        (row.file_path, row.line_text) for row in lines_df.orderBy("line_no").collect()
    ] == expected
    assert lines_df.select(F.input_file_name()).distinct().count() > 1
