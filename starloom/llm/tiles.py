"""Pairwise comparison within groups of any size using bounded-size tiles, and connected component labelling.

Each group is hash-partitioned into *strips*, and a tile compares one strip with itself or another. Pairs exist only as
matrix cells inside the task that processes a tile, which outputs at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join, measured
from starloom.storage.scratch import materialize

TILE_COLUMNS = ("group", "row_strip", "column_strip")


def replicate_to_tiles(
    members: DataFrame, id_col: str, strip_size: Column, active: Column | None = None
) -> DataFrame:
    """Replicate each member of a ``group`` to its tiles, adding ``TILE_COLUMNS`` and the member's ``strip``.

    Two members of a group are compared in exactly one tile if at least one is ``active`` (all are by default).
    Members with nothing to be compared against are dropped.
    """
    members = members.withColumn("active", F.lit(True) if active is None else active)
    counts = members.groupBy("group").agg(
        F.count_if("active").alias("actives"), F.count("*").alias("everyone")
    )
    with_counts = lookup_join(
        members,
        measured(counts.filter("actives > 0 AND everyone > 1")),
        "group",
        "inner",
    )
    active_strips = F.ceil(F.col("actives") / strip_size)
    passive_strips = F.ceil((F.col("everyone") - F.col("actives")) / strip_size)
    key = F.xxhash64(id_col, "group")
    strip = F.when(F.col("active"), F.pmod(key, active_strips)).otherwise(
        active_strips + F.pmod(key, passive_strips)
    )
    partner_strips = F.sequence(
        F.lit(0),
        active_strips + F.when(F.col("active"), passive_strips).otherwise(0) - 1,
    )
    return with_counts.select(
        *members.columns,
        strip.alias("strip"),
        F.explode(partner_strips).alias("partner"),
    ).select(
        *members.drop("active").columns,
        "strip",
        F.least("strip", "partner").alias("row_strip"),
        F.greatest("strip", "partner").alias("column_strip"),
    )


def map_tiles(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the members of each tile."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return func(tile)

    return tiles.groupBy(*TILE_COLUMNS).applyInArrow(process_tile, schema)


def pair_mask(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member indices of a tile's rows and columns, and a mask that selects each pair once."""
    strips = tile["strip"].to_numpy()
    rows, columns = (
        np.flatnonzero(strips == tile[strip_col][0].as_py())
        for strip_col in TILE_COLUMNS[1:]
    )
    return (
        rows,
        columns,
        (rows[:, None] < columns) | (strips[rows, None] != strips[columns]),
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label ``nodes`` (node, first_id) with their component's ``root`` node and its minimum id as ``component_id``."""
    roots = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("nodes")
    )
    labelled = lookup_join(
        roots, measured(components.filter("nodes > 1").drop("nodes")), "root"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "first_id"))
