"""Tests that approximate aggregates stay within their documented error bounds."""

import pytest

from starloom.definitions import load_query
from starloom.plans.datasets import open_datasets
from starloom.reports.estimates import (
    approx_distinct_buyers,
    approx_dominant_keys,
    approx_order_value_quantiles,
    estimate_distinct_buyers,
)
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT category, period, count(*), count(DISTINCT customer_id) FROM ({load_query("current_sales")}),
        unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS periods(period)
        WHERE customer_id NOTNULL AND order_date NOTNULL GROUP BY ALL"""
    )
    estimated = sorted(approx_distinct_buyers(spark, data_dir).collect())
    for (*group, buyers), (*exact_group, exact_buyers) in zip(
        estimated, sorted(exact.fetchall()), strict=True
    ):
        assert group == exact_group
        assert buyers == pytest.approx(exact_buyers, rel=0.05, abs=2)


def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(spark, small_dir):
    products = open_datasets(spark, small_dir).products(category=True)
    order_date = "DATE '2024-01-01' + int(id % 70) AS order_date"
    sales = spark.range(60_000).selectExpr(
        "id AS customer_id", "'P' AS product_number", order_date
    )
    duplicated_sales = sales.filter("customer_id % 3 = 1").union(sales).repartition(5)
    baseline, actual = (
        to_multiset(estimate_distinct_buyers(df, products).drop("row_count"))
        for df in (sales.coalesce(1), duplicated_sales)
    )
    assert baseline == actual


def test_quantiles_are_order_values_within_rank_error_bound(spark, data_dir):
    orders_sql = f"""SELECT date_trunc('month', min(order_date))::DATE AS order_month,
        sum(coalesce(sales_amount, 0)) AS amount
        FROM ({load_query("sales_lines")}) WHERE order_number NOTNULL GROUP BY order_number"""
    monthly_sql = f"SELECT order_month, list(amount) FROM ({orders_sql}) WHERE order_month NOTNULL GROUP BY ALL"
    values = dict(connect_duckdb(data_dir).sql(monthly_sql).fetchall())
    estimated = approx_order_value_quantiles(spark, data_dir).collect()
    assert {row.order_month: row.order_count for row in estimated} == {
        month: len(values[month]) for month in values
    }
    for month, count, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values[month]
            assert (
                sum(value < quantile for value in values[month])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(value <= quantile for value in values[month])
                >= (probability - 0.005) * count - 1
            )


def test_dominant_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT name, value, count(*) AS found, (SELECT count(*) FROM crm_sales_details) AS total
        FROM (UNPIVOT (SELECT sls_cust_id::TEXT AS sls_cust_id, sls_prd_key FROM crm_sales_details) ON COLUMNS(*))
        GROUP BY name, value HAVING found * 100 >= any_value((SELECT count(*) FROM crm_sales_details))"""
    )
    assert sorted(
        map(tuple, approx_dominant_keys(spark, data_dir).collect())
    ) == sorted(exact.fetchall())
