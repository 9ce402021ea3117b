"""Exact level-wise (Apriori-style) frequent itemset mining using joins and counts.

An itemset is counted in a basket only if the two subsets it is generated from are frequent, so candidates are pruned
quickly. Baskets are never collected into arrays.

The largest baskets would still cause a combinatorial explosion. However, an itemset in ``min_baskets`` baskets must
occur in at least one outside the ``min_baskets - 1`` largest, so those are excluded from candidate generation. Each
item carries a bitmask of the largest baskets that contain it, and a candidate's support is completed from these masks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import salted_join, lookup_join, measured
from starloom.session import create_literal_df, small_tasks
from starloom.storage.scratch import materialize

_MASK_BITS = 63
# Baskets with more items than this are salted to spread their self-join across several tasks.
_ITEMS_PER_SALT_BUCKET = 256
# Itemsets with support above this cap are treated as equally hot when salting.
_MAX_REPEATS = 2**22


@dataclass(frozen=True)
class FrequentItemsets:
    """``by_size[n]`` has the columns ``item_1`` to ``item_n``, ascending, and the support count ``baskets``."""

    by_size: dict[int, DataFrame]
    basket_count: int


def frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int, max_size: int
) -> FrequentItemsets:
    """Find all sets of up to ``max_size`` items in at least ``min_baskets`` baskets, ignoring nulls and duplicates."""
    with small_tasks(df.sparkSession):
        basket_items = materialize(
            df.select(basket_col, item_col).toDF("basket", "item_1").dropna().distinct()
        )
        return _count_by_level(basket_items, min_baskets, max_size)


def _count_by_level(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> FrequentItemsets:
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    )
    num_masked = min(min_baskets - 1, _MASK_BITS)
    largest_baskets = basket_sizes.orderBy(F.desc("size"), "basket").take(
        num_masked + 1
    )
    bit_assignments = [
        (row.basket, 1 << i) for i, row in enumerate(largest_baskets[:num_masked])
    ]
    basket_bits = create_literal_df(
        basket_items.sparkSession, bit_assignments, basket_sizes.schema
    )
    items_with_bits = basket_items.join(
        F.broadcast(basket_bits.toDF("basket", "bit")), "basket", "left"
    )

    frequent_items = items_with_bits.groupBy("item_1").agg(
        F.count("*").alias("baskets"), F.zeroifnull(F.bit_or("bit")).alias("mask")
    )
    frequent_items = materialize(frequent_items.filter(F.col("baskets") >= min_baskets))
    unmasked_items = items_with_bits.filter(F.col("bit").isNull()).drop("bit")
    if any(row.size > _ITEMS_PER_SALT_BUCKET for row in largest_baskets[num_masked:]):
        bucket_counts = basket_sizes.select(
            "basket", F.ceil(F.col("size") / _ITEMS_PER_SALT_BUCKET).alias("lanes")
        ).filter("lanes > 1")
        unmasked_items = lookup_join(
            unmasked_items, measured(bucket_counts), "basket"
        ).fillna({"lanes": 1})
    occurrences = lookup_join(
        unmasked_items,
        frequent_items.drop("baskets"),
        "item_1",
        "inner",
        skew_of=basket_items,
    )

    by_size = {1: frequent_items.drop("mask")}
    for size in range(2, max_size + 1):
        item_cols = [f"item_{i}" for i in range(1, size + 1)]
        candidates = _extend_itemsets(occurrences, item_cols)
        support_counts = candidates.groupBy(*item_cols).agg(
            (F.count("*") + F.bit_count(F.max("mask"))).alias("baskets")
        )
        by_size[size] = materialize(
            support_counts.filter(F.col("baskets") >= min_baskets)
        )
        if size < max_size:
            # Estimate skew from the support counts; sampling the candidates would recompute the self-join.
            repeats = F.array_repeat(
                F.lit(True), F.least("baskets", F.lit(_MAX_REPEATS)).cast("int")
            )
            weighted = by_size[size].select(*item_cols, F.explode(repeats))
            frequent = by_size[size].drop("baskets")
            occurrences = materialize(
                lookup_join(
                    candidates, frequent, item_cols, "left_semi", skew_of=weighted
                )
            )
    return FrequentItemsets(by_size, basket_sizes.count())


def _extend_itemsets(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate candidates by joining itemsets in the same basket that differ only in their last item."""
    *prefix_cols, last_col, new_col = item_cols
    left, right = (
        occurrences.withColumnsRenamed({last_col: side, "mask": f"{side}_mask"})
        for side in ("low", "high")
    )
    join_keys = ["basket", *prefix_cols]
    is_ascending = F.col("low") < F.col("high")
    if "lanes" in occurrences.columns:
        candidates = salted_join(
            left, right, join_keys, "lanes", F.xxhash64("low"), where=is_ascending
        )
    else:
        # Without salting the two sides are identical, so they share one shuffle.
        candidates = left.join(right, join_keys).filter(is_ascending)
    candidates = candidates.withColumn(
        "mask", F.col("low_mask").bitwiseAND(F.col("high_mask"))
    ).drop("low_mask", "high_mask")
    return candidates.withColumnsRenamed({"low": last_col, "high": new_col})
