"""Tests that task size, shuffle volume and storage stay bounded on large inputs. All sales data is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom import session as sessions
from starloom.audits.deliveries import sales_redelivery_impact
from starloom.plans import catalog, gold
from starloom.plans.facts import join_all_versions
from starloom.sources.feeds import FEEDS, SALES
from starloom.storage.tables import Table, TableSpec
from starloom.storage.warehouse import Warehouse
from tests.support import to_multiset, costs, append_feed_rows

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
LOAD_TIME = datetime(2024, 3, 1)


@pytest.fixture
def history_dir(tmp_path):
    for feed in FEEDS:
        append_feed_rows(tmp_path / "history", feed, {"loaded_at": LOAD_TIME})
    return str(tmp_path / "history")


@pytest.fixture
def split_sizes(monkeypatch):
    """Record the input split size in effect when each table is written."""
    sizes, original_write = {}, Table._write_files

    def record_and_write(table, df, *args):
        sizes[table.spec.name] = df.sparkSession.conf.get(SPLIT_SIZE_SETTING)
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write_files", record_and_write)
    return sizes


@pytest.mark.parametrize(("own", "within"), [("1GB", str(2**24)), ("2m", "2m")])
def test_small_tasks_restores_split_size_after_last_overlapping_context_exits(
    spark, own, within
):
    session = sessions.clone_session(spark, {SPLIT_SIZE_SETTING: own})
    first_context = sessions.small_tasks(session)
    first_context.__enter__()
    with sessions.small_tasks(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(SPLIT_SIZE_SETTING) == within
    assert session.conf.get(SPLIT_SIZE_SETTING) == own


def test_order_numbers_compress_to_under_three_bytes_each(spark, tmp_path):
    order_numbers_df = spark.range(700_000, 900_000, numPartitions=1).selectExpr(
        "concat('SO', id) AS sls_ord_num"
    )
    Warehouse(spark, str(tmp_path)).table(SALES.bronze).replace(order_numbers_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 200_000
    )


@pytest.fixture
def bulky(spark):
    """A session with a split size small enough that a few thousand rows span multiple tasks."""
    return sessions.clone_session(spark, {SPLIT_SIZE_SETTING: "16k"})


def amounts(session, *bounds):
    return session.range(*bounds).selectExpr("id AS k", "1L AS n")


def test_bulk_write_to_bucketed_table_does_not_shuffle(bulky):
    table = Warehouse(bulky).table(
        TableSpec("silver.amounts", "Amounts.", bucket_by=("k",))
    )
    with costs(bulky) as metrics:
        table.replace(amounts(bulky, 10_000))
    assert metrics["shuffled_rows"] == 0
    assert table.read().count() == 10_000
    assert to_multiset(table.having(amounts(bulky, 77, 78).select("k"))) == to_multiset(
        [(77, 1)]
    )


def test_bulk_merge_uses_one_shuffle_and_one_write(bulky):
    table = Warehouse(bulky).table(
        TableSpec("silver.amounts", "Amounts.", bucket_by=("k",))
    )
    table.replace(amounts(bulky, 10_000))
    with costs(bulky) as metrics:
        table.merge(
            amounts(bulky, 5_000, 15_000),
            lambda df: df.groupBy("k").agg(F.sum("n").alias("n")),
        )
    assert metrics["shuffled_rows"] <= 20_000
    assert metrics["written_rows"] == 15_000
    assert dict(table.read().collect()) == {
        key: 1 + (5_000 <= key < 10_000) for key in range(15_000)
    }


def write_order_files(data_dir, num_files, rows_per_file):
    for file_index in range(num_files):
        row_ids = range(file_index * rows_per_file, (file_index + 1) * rows_per_file)
        rows = (
            {
                "sls_ord_num": f"SO{i % 7919}",
                "sls_prd_key": f"P{i**3}",
                "loaded_at": LOAD_TIME,
            }
            for i in row_ids
        )
        append_feed_rows(data_dir, SALES, *rows)
    return str(data_dir)


def test_redeliveries_are_counted_in_tasks_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(sessions._TASK_SIZE_SETTINGS, SPLIT_SIZE_SETTING, 2**16)
    single_core_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with costs(spark) as metrics:
        monthly_impact = to_multiset(
            sales_redelivery_impact(
                sessions.clone_session(spark, single_core_conf),
                write_order_files(tmp_path, 8, 2000),
            )
        )
    assert monthly_impact == to_multiset([(None, 16_000, 0, 0, 0)])
    assert metrics["most_rows_per_task"] <= 4000


@pytest.mark.parametrize("job", [gold.fact_sales, gold.fact_sales_current])
def test_fact_table_is_sorted_and_written_with_small_splits(
    spark, history_dir, split_sizes, job
):
    assert job(spark, history_dir).count() == 1
    assert set(split_sizes.values()) == {str(2**24)}
