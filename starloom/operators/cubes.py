"""Compute a cube with an exact distinct count without shuffling a copy of every row per grouping set.

Distinct counts are not additive, so ``cube`` with ``countDistinct`` expands each row into all grouping sets before the
shuffle. Instead, for each grouping set, this module flags a value in just one of its finest-grain cells within each
coarser cell. These first-occurrence flags are additive, so the cube is built from the finest-grain cells alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import total


def cube_with_distinct_count(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
    distinct: str,
    name: str,
) -> DataFrame:
    """Cube ``dimensions``, returning ``rollup_level``, summed ``measures`` and the ``distinct`` count as ``name``.

    Rows are pre-aggregated per value and finest-grain cell, so even a hot value has at most one row per cube cell.
    """
    per_value = df.groupBy(distinct, *dimensions).agg(
        *(F.sum(measure).alias(alias) for alias, measure in measures.items())
    )
    flags = {
        f"_credit_{_rollup_level(grouping_set, dimensions)}": flag
        for grouping_set, flag in _first_occurrence_flags(dimensions, distinct).items()
    }
    finest_grain = (
        per_value.withColumns(flags)
        .groupBy(*dimensions)
        .agg(
            *(F.sum(alias).alias(alias) for alias in measures),
            *(
                F.count_if(F.col(flag_col) & F.col(distinct).isNotNull()).alias(
                    flag_col
                )
                for flag_col in flags
            ),
        )
    )
    level = F.grouping_id().cast("int")
    distinct_counts = F.array(*(F.sum(f"_credit_{i}") for i in range(len(flags))))
    return finest_grain.cube(*dimensions).agg(
        level.alias("rollup_level"),
        distinct_counts[level].alias(name),
        *(total(alias).alias(alias) for alias in measures),
    )


def _first_occurrence_flags(
    dimensions: Sequence[str], distinct: str
) -> dict[frozenset[str], Column]:
    """For each grouping set, build a flag marking the first occurrence of each value in each cell.

    One sort serves all grouping sets that are prefixes of its order, so three dimensions need three sorts.
    """
    grouping_sets = [
        grouping_set
        for size in range(len(dimensions) - 1, -1, -1)
        for grouping_set in combinations(dimensions, size)
    ]
    flags = {frozenset(dimensions): F.lit(True)}
    for grouping_set in grouping_sets:
        if frozenset(grouping_set) in flags:
            continue
        # Start with a dimension that is not yet the leading column of any sort.
        leading_dims = sorted(grouping_set, key=lambda dim: frozenset([dim]) in flags)
        window = Window.partitionBy(distinct).orderBy(
            *leading_dims, *(dim for dim in dimensions if dim not in grouping_set)
        )
        is_first_in_cell = F.row_number().over(window) == 1
        flags.setdefault(frozenset(), is_first_in_cell)
        for size, dim in enumerate(leading_dims, start=1):
            is_first_in_cell = is_first_in_cell | ~F.lag(dim).over(window).eqNullSafe(
                F.col(dim)
            )
            flags.setdefault(frozenset(leading_dims[:size]), is_first_in_cell)
    return flags


def _rollup_level(grouping_set: frozenset[str], dimensions: Sequence[str]) -> int:
    """Compute Spark's ``grouping_id``: one bit per rolled-up dimension, with the first dimension most significant."""
    return sum(
        2**bit
        for bit, dim in enumerate(reversed(dimensions))
        if dim not in grouping_set
    )
