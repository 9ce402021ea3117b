"""Recommend products that a customer has not purchased yet.

Two products are linked whenever a customer's first purchases of them are consecutive, so there are no more links than
purchases. The confidence of an association rule A -> B is the fraction of A's links that lead to B. A customer's
candidates are ranked by the summed confidence of the matching rules, and then by buyer count, which also ranks the
products that no rule recommends.

A best seller has many buyers and many rules, so joining them all is quadratic. Rules are therefore scanned in
descending confidence, and only deep enough to prove that no unseen product can enter a customer's top N. The remaining
rules are then looked up only for the candidates that still can, which gives the same result as scoring with every rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.nulls import all_not_null
from starloom.operators.joins import many_to_many_join, lookup_join, measured
from starloom.operators.ordering import with_sums_before
from starloom.plans.datasets import open_datasets
from starloom.storage.scratch import materialize
from starloom.workers import ship_library

# Confidences are stored as integer millionths, so their sums do not depend on summation order.
_CONFIDENCE_SCALE = 1_000_000
_SLICE_SIZE = 1024
# Initial number of rules scanned per product, and its growth factor for customers whose top N is still unresolved.
_FIRST_DEPTH, _DEEPER = 64, 8


@dataclass(frozen=True)
class RuleModelConfig:
    """Thresholds for including an association rule in the model.

    A rule needs at least ``min_links`` links, since a single customer's link may be noise, and at least
    ``min_confidence``. There is no cap on rules per product, because weak rules can add up to the highest score.
    """

    min_links: int = 2
    min_confidence: float = 0.0


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    list_length: int = 10,
    min_links: int = RuleModelConfig.min_links,
    min_confidence: float = RuleModelConfig.min_confidence,
) -> DataFrame:
    """Recommend new products to every customer who bought before the cutoff, and flag those purchased later."""
    config = RuleModelConfig(min_links, min_confidence)
    return recommend(
        open_datasets(spark, data_dir).sales(), cutoff, list_length, config
    )


def recommend(
    sales: DataFrame,
    cutoff: date,
    list_length: int,
    config: RuleModelConfig = RuleModelConfig(),
    slice_size: int = _SLICE_SIZE,
) -> DataFrame:
    """Return the top ``list_length`` recommendations per customer; fewer only if they own nearly every product.

    Very large accounts are processed in slices of about ``slice_size`` purchases, which does not affect the result.
    """
    purchases = materialize(
        sales.filter(all_not_null("customer_id", "product_number", "order_date"))
        .groupBy("customer_id", "product_number")
        .agg(F.min("order_date").alias("first_bought"))
    )
    is_before_cutoff = F.col("first_bought") < F.lit(cutoff)
    item_index = _index_by_popularity(purchases.filter(is_before_cutoff))
    owned = materialize(
        lookup_join(
            purchases.filter(is_before_cutoff), item_index, "product_number"
        ).drop("product_number")
    )
    product_counts = owned.groupBy("customer_id").agg(F.count("*").alias("products"))

    rules = _mine_rules(build_purchase_transitions(owned, slice_size), config)
    # These customers own so many products that applying every rule costs no more than the initial scan of top rules.
    hot_customers = measured(
        product_counts.filter(
            F.col("products") > max(slice_size, rules.count() // _FIRST_DEPTH)
        )
    )
    hot_owned, regular_owned = (
        lookup_join(owned, hot_customers, "customer_id", how)
        for how in ("left_semi", "left_anti")
    )
    hot_contributions = many_to_many_join(hot_owned, rules, "item", "inner").select(
        "customer_id", "wanted", "confidence"
    )
    candidates = (
        _get_popular_candidates(hot_customers, list_length, slice_size)
        .withColumn("score", F.lit(0))
        .union(
            reduce(
                DataFrame.union,
                _iter_score_contributions(regular_owned, rules, list_length),
                hot_contributions,
            )
        )
        .unionByName(
            hot_owned.select("customer_id", "item", F.lit(True).alias("is_owned")),
            allowMissingColumns=True,
        )
        .groupBy("customer_id", "item")
        .agg(F.sum("score").alias("score"), F.count("is_owned").alias("times_owned"))
        .filter(F.col("times_owned") == 0)
    )
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    )
    recommendations = materialize(
        candidates.withColumn("list_rank", rank).filter(
            F.col("list_rank") <= list_length
        )
    )
    return (
        lookup_join(recommendations, item_index, "item", "inner")
        .join(
            purchases.filter(~is_before_cutoff),
            ["customer_id", "product_number"],
            "left",
        )
        .select(
            "customer_id",
            "list_rank",
            "product_number",
            F.col("first_bought").isNotNull().alias("bought_later"),
        )
    )


def build_purchase_transitions(
    owned: DataFrame, slice_size: int = _SLICE_SIZE
) -> DataFrame:
    """Pair each ``item`` after a customer's first with the ``previous`` one, breaking same-day ties by hash.

    A day with many purchases is sliced by hash range. Consecutive items are paired within each slice, and then the
    last item of each slice is paired with the first of the next.
    """
    day_keys = ["customer_id", "first_bought"]
    hot_days = measured(
        owned.groupBy(*day_keys).count().filter(F.col("count") > slice_size)
    )
    sort_hash = F.xxhash64("customer_id", "item")
    slice_id = F.floor(sort_hash / 2.0**64 * F.ceil(F.col("count") / slice_size))
    sliced = lookup_join(owned, hot_days, day_keys).select(
        *day_keys, slice_id.alias("part"), F.struct(sort_hash, "item").alias("place")
    )

    within_slice = sliced.select(
        "place.item",
        F.lag("place.item").over(
            Window.partitionBy(*day_keys, "part").orderBy("place")
        ),
    )
    slice_bounds = sliced.groupBy(*day_keys, "part").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_bought", "part")
    return (
        within_slice.union(
            slice_bounds.select("first.item", F.lag("last.item").over(customer_window))
        )
        .toDF("item", "previous")
        .dropna()
    )


def _index_by_popularity(purchases: DataFrame) -> DataFrame:
    """Assign each product a zero-based ``item`` index in descending order of buyer count."""
    buyer_counts = purchases.groupBy("product_number").count()
    indexed, _ = with_sums_before(
        buyer_counts, [F.desc("count"), "product_number"], {"item": F.lit(1)}
    )
    return materialize(indexed.drop("count"))


def _mine_rules(transitions: DataFrame, config: RuleModelConfig) -> DataFrame:
    bidirectional = transitions.select(
        F.stack(F.lit(2), "item", "previous", "previous", "item").alias(
            "item", "wanted"
        )
    )
    link_counts = materialize(bidirectional.groupBy("item", "wanted").count())
    link_totals = measured(
        link_counts.groupBy("item").agg(F.sum("count").alias("all_links"))
    )
    frequent_links = lookup_join(
        link_counts.filter(F.col("count") >= config.min_links), link_totals, "item"
    )
    rules = frequent_links.select(
        "item",
        "wanted",
        F.expr(f"count * {_CONFIDENCE_SCALE} div all_links").alias("confidence"),
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("confidence"), "wanted")
    )
    return materialize(
        rules.filter(
            F.col("confidence") >= config.min_confidence * _CONFIDENCE_SCALE
        ).withColumn("place", rank)
    )


def _iter_score_contributions(
    owned: DataFrame, rules: DataFrame, list_length: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of (customer, item, confidence) that sum to the full score of every possible top-N item."""
    ship_library(owned.sparkSession)
    owned = owned.select("customer_id", "item")
    depth = _FIRST_DEPTH
    schema = f"customer_id {dict(owned.dtypes)['customer_id']}, wanted long, confidence long, unread array<long>"
    while True:
        is_scanned = F.col("place") <= depth
        top_rules = rules.filter(F.col("place") <= depth + 1).groupBy("item")
        top_rules = top_rules.agg(
            F.collect_list(F.when(is_scanned, F.struct("wanted", "confidence"))).alias(
                "read"
            ),
            *(
                F.max(F.when(~is_scanned, F.col(name))).alias(f"next_{name}")
                for name in ("wanted", "confidence")
            ),
        ).select(
            "item", "read.wanted", "read.confidence", "next_wanted", "next_confidence"
        )
        owned_with_rules = lookup_join(owned, materialize(top_rules), "item").fillna(
            0, ["next_wanted", "next_confidence"]
        )
        by_customer = owned_with_rules.repartition("customer_id").sortWithinPartitions(
            "customer_id"
        )
        candidates = materialize(
            by_customer.mapInArrow(
                partial(_iter_candidate_batches, list_length), schema
            )
        )

        yield candidates.filter(all_not_null("wanted")).drop("unread")
        lookup_keys = candidates.select(
            "customer_id", "wanted", F.explode("unread").alias("item")
        )
        remaining_rules = lookup_join(
            lookup_keys, rules.filter(~is_scanned), ["item", "wanted"], "inner"
        )
        yield remaining_rules.select("customer_id", "wanted", "confidence")

        unresolved = candidates.filter(F.col("wanted").isNull()).select("customer_id")
        if unresolved.isEmpty():
            return
        owned = materialize(
            lookup_join(owned, measured(unresolved), "customer_id", "left_semi")
        )
        depth = depth * _DEEPER


def _iter_candidate_batches(
    list_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``_select_candidates`` to batches sorted by customer, carrying each batch's last customer into the next."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        split_idx = pc.index(table["customer_id"], table["customer_id"][-1]).as_py()
        if split_idx:
            yield from _select_candidates(table[:split_idx], list_length).to_batches()
        buffered = table[split_idx:].to_batches()
    if buffered:
        yield from _select_candidates(
            pa.Table.from_batches(buffered), list_length
        ).to_batches()


def _select_candidates(owned: pa.Table, list_length: int) -> pa.Table:
    """Return each customer's top-N candidates with partial scores; ``unread`` lists owned items with unscanned rules.

    If an unseen item could still enter a customer's top N, that customer gets a single row with a null item instead.
    """
    customer_ids, owned_items, next_confidence = (
        owned[name].to_numpy() for name in ("customer_id", "item", "next_confidence")
    )
    _, offsets, owner_idx, product_counts = np.unique(
        customer_ids, return_index=True, return_inverse=True, return_counts=True
    )
    rule_row_idx = np.repeat(
        np.arange(len(customer_ids)),
        pc.list_value_length(owned["wanted"]).fill_null(0).to_numpy(),
    )
    top_n = max(list_length, 1)

    # Concatenate entries for the scanned rules, the owned items, and enough popular items to fill the top N.
    customer_idx = np.concatenate(
        [
            owner_idx[rule_row_idx],
            owner_idx,
            np.repeat(np.arange(len(offsets)), product_counts + top_n),
        ]
    )
    item = np.concatenate(
        [
            pc.list_flatten(owned["wanted"]).to_numpy(),
            owned_items,
            _concat_aranges(product_counts + top_n),
        ]
    )
    stride = item.max() + 1
    pair_keys, pair_idx = np.unique(customer_idx * stride + item, return_inverse=True)
    rule_pair_idx = pair_idx[: len(rule_row_idx)]
    is_new = np.ones(len(pair_keys), bool)
    is_new[pair_idx[len(rule_row_idx) : len(rule_row_idx) + len(customer_ids)]] = False
    customer_idx, item = np.divmod(pair_keys[is_new], stride)
    score, bound_reduction = (
        np.bincount(rule_pair_idx, weights, len(pair_keys)).astype(np.int64)[is_new]
        for weights in (
            pc.list_flatten(owned["confidence"]).to_numpy(),
            next_confidence[rule_row_idx],
        )
    )

    nth_best_idx = np.lexsort((-score, customer_idx))[
        np.searchsorted(customer_idx, np.arange(len(offsets))) + top_n - 1
    ]

    def ranks_at_or_above(
        max_score: np.ndarray, item_id: np.ndarray, other_idx: np.ndarray
    ) -> np.ndarray:
        return (max_score > score[other_idx]) | (
            (max_score == score[other_idx]) & (item_id <= item[other_idx])
        )

    # To reach the score upper bound, an unseen item must sort at or after every owned item's next unscanned rule.
    max_unseen_score = np.add.reduceat(next_confidence, offsets)
    min_unseen_item = np.maximum.reduceat(
        owned["next_wanted"].to_numpy() * (next_confidence > 0), offsets
    )
    is_unresolved = (max_unseen_score > 0) & ranks_at_or_above(
        max_unseen_score, min_unseen_item, nth_best_idx
    )
    max_gain = max_unseen_score[customer_idx] - bound_reduction
    is_candidate = (
        ranks_at_or_above(score + max_gain, item, nth_best_idx[customer_idx])
        & ~is_unresolved[customer_idx]
    )
    is_candidate[nth_best_idx[is_unresolved]] = True

    customer_idx = customer_idx[is_candidate]
    truncated_counts = np.bincount(
        owner_idx[next_confidence > 0], minlength=len(offsets)
    )
    lookup_counts = truncated_counts[customer_idx] * (
        (max_gain[is_candidate] > 0) & ~is_unresolved[customer_idx]
    )
    lookup_idx = np.repeat(
        (truncated_counts.cumsum() - truncated_counts)[customer_idx], lookup_counts
    ) + _concat_aranges(lookup_counts)
    return pa.table(
        {
            "customer_id": owned["customer_id"].take(offsets[customer_idx]),
            "wanted": pa.array(item[is_candidate], mask=is_unresolved[customer_idx]),
            "confidence": score[is_candidate],
            "unread": pa.ListArray.from_arrays(
                np.r_[0, lookup_counts.cumsum()].astype(np.int32),
                owned_items[next_confidence > 0][lookup_idx],
            ),
        }
    )


def _concat_aranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)


def _get_popular_candidates(
    product_counts: DataFrame, list_length: int, slice_size: int
) -> DataFrame:
    """Return enough of the most popular items per customer to fill the top N after excluding owned items."""
    last_item = F.col("products") + list_length - 1
    slices = product_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_item, F.lit(slice_size)))
    )
    items = F.sequence(
        "start",
        F.col("start") + F.least(last_item - F.col("start"), F.lit(slice_size - 1)),
    )
    return slices.repartition("customer_id", "start").select(
        "customer_id", F.explode(items).alias("item")
    )
