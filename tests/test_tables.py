"""Tests for atomic table writes, idempotent batch replay and incremental bucket rewrites."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.expectations import Expectation
from starloom.storage.scratch import materialize, scratch_scope
from starloom.storage.tables import BUCKETS_SETTING, TableSpec
from starloom.storage.warehouse import Warehouse
from tests.support import to_multiset, make_df, live_files

SPEC = TableSpec(
    "silver.amounts", "A customer's amounts.", (Expectation("positive", "n > 0"),)
)


def amounts(session, *rows):
    return make_df(session, rows, "k long, n long")


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "my warehouse")).table(SPEC)


def test_replace_preserves_existing_reader_snapshot(spark, table):
    before_df = (
        table.append(amounts(spark, (1, 1))).append(amounts(spark, (2, 2))).read()
    )
    after_df = table.replace(amounts(spark, (3, 3))).read()
    assert (to_multiset(before_df), to_multiset(after_df)) == (
        to_multiset([(1, 1), (2, 2)]),
        to_multiset([(3, 3)]),
    )
    assert [folder.name for folder in table.unused_folders()] == ["v000000001"]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(amounts(spark, (1, 1)))
    failing_df = spark.range(100).select(
        F.col("id").alias("k"), F.expr("if(id < 99, id, raise_error('lost')) AS n")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert to_multiset(table.read()) == to_multiset([(1, 1)])


def test_write_records_expectation_counts_and_table_metadata(spark, table):
    head = table.replace(amounts(spark, (1, 1), (2, 0), (3, None))).head()
    assert (head.passed, head.failed) == ({"positive": 1}, {"positive": 2})
    assert (head.layer, head.comment) == ("silver", SPEC.comment)


def test_empty_table_preserves_columns(spark, table):
    stored_df = table.replace(amounts(spark)).read()
    assert (stored_df.columns, stored_df.count()) == (["k", "n"], 0)


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="holds"):
        table.append(amounts(spark, (1, 1))).append(
            make_df(spark, [(1, "a")], "k long, n string")
        )


def test_skips_replayed_batch_and_detects_lost_checkpoint(spark, table):
    for batch_id in (0, 1, 1):
        table.bucketed_by("k").for_batch("stream", batch_id).merge(
            amounts(spark, (1, 5)), add_up
        )
    assert to_multiset(table.read()) == to_multiset([(1, 10)])
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        table.for_batch("stream", 0).append(amounts(spark, (1, 5)))


def test_merge_rewrites_only_affected_buckets(spark, table):
    table = table.bucketed_by("k").replace(
        spark.range(80).selectExpr("id AS k", "1L AS n")
    )
    files_before = live_files(table)
    assert len(files_before) == 8
    table.merge(amounts(spark, (0, 2), (0, 3)), add_up)
    (replaced_file,) = files_before - live_files(table)
    assert [folder.spark_uri for folder in table.unused_folders()] == [
        replaced_file.rpartition("/")[0]
    ]

    table.merge(amounts(spark, (100, 7)), add_up).merge(
        amounts(spark), add_up
    ).overwrite_keys(amounts(spark, (79, 3)))
    assert dict(table.read().collect()) == dict.fromkeys(range(80), 1) | {
        0: 6,
        79: 3,
        100: 7,
    }
    assert to_multiset(spark.sql(table.query())) == to_multiset(table.read())
    assert to_multiset(
        table.having(amounts(spark, (0, 0), (555, 0)).select("k"))
    ) == to_multiset([(0, 6)])
    assert (
        table.merge(spark.range(80).selectExpr("id AS k", "1L AS n"), add_up)
        .head()
        .version
        == 2
    )


def test_bucket_count_persists_across_sessions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "3")
    Warehouse(session, str(tmp_path)).table(SPEC).bucketed_by("k").replace(
        session.range(80).selectExpr("id k", "1L n")
    )
    table = (
        Warehouse(spark, str(tmp_path))
        .table(SPEC)
        .bucketed_by("k")
        .merge(amounts(spark, (5, 1), (6, 1)), add_up)
    )
    assert (len(live_files(table)), table.read().count()) == (3, 80)


def test_catalog_entry_reflects_only_writes_to_its_own_warehouse(spark, tmp_path):
    warehouse, other_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("own", "other")
    )
    for target_warehouse in (other_warehouse, warehouse):
        target_warehouse.table(SPEC).append(amounts(spark))
        target_warehouse.register([SPEC])

    def query_total():
        return spark.newSession().sql("SELECT sum(n) FROM silver.amounts").first()[0]

    assert query_total() is None
    warehouse.table(SPEC).append(amounts(spark, (1, 1))).append(amounts(spark, (2, 2)))
    assert query_total() == 3
    warehouse.table(SPEC).replace(amounts(spark, (1, 7)))
    other_warehouse.table(SPEC).replace(amounts(spark, (1, 100)))
    assert query_total() == 7
    assert spark.catalog.getTable("silver.amounts").description == SPEC.comment
    assert (
        spark.sql("SHOW TBLPROPERTIES silver.amounts (layer)").first().value == "silver"
    )


def test_schema_revision_is_created_only_on_change(spark, tmp_path):
    schemas = Warehouse(spark, str(tmp_path)).schemas
    assert schemas.load("feed") is None
    for schema in map(StructType.fromDDL, ["a int", "a int", "b date"]):
        assert schemas.save("feed", schema) == schemas.load("feed") == schema
    assert len(list(tmp_path.glob("schemas/feed/revision-*"))) == 2


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(amounts(spark, (1, 1)))
    with scratch_scope():
        scratch_file = Path(
            urlparse(materialize(amounts(spark, (2, 2))).inputFiles()[0]).path
        )
        assert scratch_file.is_relative_to(checkpoint_dir)
    assert not scratch_file.exists()
    assert to_multiset(outer_scope_df) == to_multiset([(1, 1)])
