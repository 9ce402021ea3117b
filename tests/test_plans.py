"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from starloom.jobs import discover_jobs
from starloom.operators.joins import lookup_join

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "cohort_retention",
        "customer_attribute_changes",
        "customer_base_by_month",
        "customer_lifetime_report",
        "monthly_sales_trend",
        "product_abc_classes",
        "product_margin",
        "product_period_audit",
        "shipping_performance",
        "top_products_by_country",
    ],
)
def test_large_inputs_avoid_broadcasts_cross_joins_and_single_partitions(
    large, odd_dir, plan_of, job
):
    plan = plan_of(JOBS[job](large, odd_dir))
    assert not re.findall("NestedLoop|Cartesian|SinglePartition|EvalPython", plan)
    # The hot key list is safe to broadcast because it is a constant of bounded size.
    assert set(re.findall(r"- BroadcastExchange .*\n\W*(\w+)", plan)) <= {
        "LocalTableScan"
    }


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(JOBS["cohort_retention"](spark, small_dir))
    (columns,), (filters,) = re.findall("ReadSchema: (.*)", plan), re.findall(
        "PushedFilters: (.*)", plan
    )
    assert re.findall(r"sls_(\w+)", columns) == [
        "cust_id",
        "order_dt",
        "sales",
        "quantity",
        "price",
    ]
    assert "IsNotNull(sls_cust_id)" in filters


@pytest.mark.parametrize(
    ("dimension_rows", "method"),
    [
        (10**4, "BroadcastHashJoin"),
        (10**7, "ShuffledHashJoin"),
        (10**11, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_dimension_size(
    spark, plan_of, dimension_rows, method
):
    assert method in plan_of(
        lookup_join(spark.range(1000), spark.range(dimension_rows), "id")
    )
