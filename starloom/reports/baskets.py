"""Market basket analysis. A basket is the set of product numbers that share an order number."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.itemsets import frequent_itemsets
from starloom.operators.joins import star_join
from starloom.plans.datasets import open_datasets


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    return compute_association_rules(open_datasets(spark, data_dir).sales(), min_orders)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 25,
    min_size: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find candidate bundles: sets of products that co-occur in at least ``min_orders`` orders."""
    return find_bundles(
        open_datasets(spark, data_dir).sales(), min_orders, min_size, max_size
    )


def compute_association_rules(sales: DataFrame, min_orders: int) -> DataFrame:
    """Compute confidence and lift for each frequent product pair.

    Confidence is the fraction of orders containing ``product_a`` that also contain ``product_b``.
    """
    itemsets = frequent_itemsets(
        sales, "order_number", "product_number", min_orders, max_size=2
    )
    item_counts = itemsets.by_size[1]
    pair_counts = itemsets.by_size[2].toDF("product_a", "product_b", "pair_orders")
    joined = star_join(
        pair_counts,
        {
            f"product_{side}": item_counts.toDF(f"product_{side}", f"orders_{side}")
            for side in "ab"
        },
    )
    pair_orders = F.col("pair_orders").cast("double")
    orders_a = F.col("orders_a").cast("double")
    lift = pair_orders * itemsets.basket_count / (orders_a * F.col("orders_b"))
    return joined.withColumns({"confidence": pair_orders / orders_a, "lift": lift})


def find_bundles(
    sales: DataFrame, min_orders: int, min_size: int, max_size: int
) -> DataFrame:
    """Return one row per frequent itemset, including non-maximal itemsets."""
    itemsets = frequent_itemsets(
        sales, "order_number", "product_number", min_orders, max_size
    )
    bundle_dfs = (
        df.select(F.array(*df.columns[:size]), F.lit(size), "baskets")
        for size, df in itemsets.by_size.items()
        if size >= min_size
    )
    return reduce(DataFrame.union, bundle_dfs).toDF(
        "products", "set_size", "order_count"
    )
