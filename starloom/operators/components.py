"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step reconnects neighbours to the smallest node in their neighbourhood. The number of edges never grows, and a
chain of ``n`` nodes converges in about ``log n`` iterations, whereas label propagation would take ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of that node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, "root").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    reconnected_node = F.when(
        F.col("root") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("root"))
    return (
        lookup_join(edges, _find_min_neighbours(edges), "node")
        .select(reconnected_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger_end", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger_end").alias("has_smaller"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("has_smaller") == 1) & (F.col("links") > 1)).isEmpty()
