"""Daily backlog of order lines that have not yet shipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.functions.nulls import all_not_null
from starloom.plans.datasets import open_datasets
from starloom.plans.facts import with_current_category
from starloom.storage.scratch import materialize
from starloom.storage.tables import TableSpec
from starloom.storage.warehouse import publish

ORDER_BACKLOG = TableSpec(
    "gold.order_backlog_daily",
    "Open and overdue order lines per day and product category.",
)


def order_backlog_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the daily backlog of open and overdue order lines per product category."""
    datasets = open_datasets(spark, data_dir)
    return publish(
        compute_daily_backlog(datasets.sales(), datasets.products(category=True)),
        ORDER_BACKLOG,
        warehouse_dir,
    )


def compute_daily_backlog(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per category and day with open lines, from the first load date to the last.

    To avoid exploding each line into one row per open day, the backlog is computed as running totals of deltas. A line
    increments the totals when it opens or becomes overdue and decrements them when it ships. An order is open while
    its running count of open lines is positive.
    """
    first_load_date, last_load_date = sales.agg(
        F.min(F.to_date("loaded_at")), F.max(F.to_date("loaded_at"))
    ).first()
    open_date = F.greatest("order_date", F.lit(first_load_date))
    close_date = F.least("shipping_date", F.date_add(F.lit(last_load_date), 1))
    overdue_date = F.least(
        F.greatest(F.coalesce(F.date_add("due_date", 1), close_date), open_date),
        close_date,
    )
    lines = with_current_category(
        sales.filter(all_not_null("order_date") & (open_date < close_date)), products
    )

    def build_event(event_date: Column, open_delta: int, overdue_delta: int) -> Column:
        amount_delta = open_delta * F.col("sales_amount").cast("long")
        deltas = (
            F.lit(open_delta).alias("open_rows"),
            amount_delta.alias("open_amount"),
            F.lit(overdue_delta).alias("overdue_rows"),
        )
        return F.struct(event_date.alias("day"), *deltas)

    events = F.inline(
        F.array(
            build_event(open_date, 1, 0),
            build_event(overdue_date, 0, 1),
            build_event(close_date, -1, -1),
        )
    )
    order_keys = ("category", "order_number")
    deltas_by_order = materialize(
        _sum_by_keys(lines.select(*order_keys, events), *order_keys, "day")
    )
    open_line_count = F.sum("open_rows").over(
        Window.partitionBy("category", "order_number").orderBy("day")
    )
    open_order_delta = (
        F.sign(open_line_count) - F.sign(open_line_count - F.col("open_rows"))
    ).cast("long")
    order_count_deltas = deltas_by_order.filter(all_not_null("order_number")).select(
        "category", "day", open_order_delta.alias("open_orders")
    )
    daily_deltas = _sum_by_keys(
        deltas_by_order.drop("order_number").unionByName(
            order_count_deltas, allowMissingColumns=True
        ),
        "category",
        "day",
    )

    category_window = Window.partitionBy("category").orderBy("day")
    metric_columns = ("open_rows", "open_orders", "open_amount", "overdue_rows")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(category_window) for name in metric_columns}
    )
    running_totals = running_totals.withColumn(
        "until", F.lead("day").over(category_window)
    )
    snapshot_dates = F.explode(F.sequence("day", F.date_sub("until", 1))).alias(
        "snapshot_date"
    )
    return running_totals.filter("open_rows > 0").select(
        snapshot_dates, "category", *metric_columns
    )


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(total(name).alias(name) for name in df.columns if name not in keys)
    )
