"""Temporal joins on rows with validity periods.

A *timeline* holds consecutive periods from ``START_AT`` to ``END_AT`` for each key. It has at most one row per key and
day or load, so the row count per key grows with time rather than with data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.changes import END_AT, START_AT, is_valid_at
from starloom.operators.joins import lookup_join, measured

_PERIODS_PER_PAGE = 32


def build_validity_periods(states: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Make each state valid until the key's next state. Expects one row per ``key`` and ``sequence_col``."""
    periods = states.withColumnRenamed(sequence_col, START_AT)
    return periods.withColumn(
        END_AT, F.lead(START_AT).over(Window.partitionBy(key).orderBy(START_AT))
    )


def as_of_join(
    facts: DataFrame,
    periods: DataFrame,
    on: str,
    as_of: Column,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact to the period of its key that is valid at ``as_of``. Unmatched facts get nulls.

    Hot keys also tend to have the longest timelines, so timelines are split into pages. Each fact looks up its page in
    a small index and is then compared with that page only, instead of with every period of its key.
    """
    page_index, pages = _paginate_periods(periods, on)
    paged_facts = (
        lookup_join(facts, page_index, on, skew_of=skew_of)
        .withColumn("_page", _page_number_at(as_of))
        .drop("_page_starts")
    )
    return lookup_join(
        paged_facts, pages, [on, "_page"], where=is_valid_at(as_of), skew_of=skew_of
    ).drop("_page")


def overlay_periods(
    periods: DataFrame, timeline: DataFrame, on: str, skew_of: DataFrame | None = None
) -> DataFrame:
    """Split ``periods`` at each change in ``timeline`` and add the attributes valid in each resulting interval.

    The attributes are null before the key's first timeline row. Each period is compared only with the timeline pages
    that it spans. See ``lookup_join`` for ``skew_of``.
    """
    value_columns = [
        name for name in timeline.columns if name not in (on, START_AT, END_AT)
    ]
    period_expr = f"struct({START_AT} AS _from, {END_AT} AS _until, _values)"
    padding_expr = f"struct(NULL AS _from, {START_AT} AS _until, NULL AS _values)"
    is_first = F.row_number().over(Window.partitionBy(on).orderBy(START_AT)) == 1
    timeline = timeline.select(
        on,
        START_AT,
        END_AT,
        F.struct(*value_columns).alias("_values"),
        is_first.alias("_first"),
    )
    page_index, pages = _paginate_periods(timeline, on)
    padded = pages.select(
        on,
        "_page",
        F.expr(
            f"inline(if(_first, array({padding_expr}, {period_expr}), array({period_expr})))"
        ),
    )

    page_range = F.sequence(
        _page_number_at(F.col(START_AT)),
        _page_number_at(F.coalesce(END_AT, F.array_max("_page_starts"))),
    )
    paged_periods = (
        lookup_join(periods, page_index, on, skew_of=skew_of)
        .withColumn("_page", F.explode(page_range))
        .drop("_page_starts")
    )
    # A null bound is treated as unbounded.
    overlaps = F.expr(
        f"(_from < {END_AT}) IS NOT FALSE AND ({START_AT} < _until) IS NOT FALSE"
    )
    intervals = lookup_join(
        paged_periods, padded, [on, "_page"], where=overlaps, skew_of=skew_of
    )
    # Drop the unmatched row produced when a period ends exactly at the start of a page.
    intervals = intervals.filter("_page = 0 OR _from IS NOT NULL")
    intervals = intervals.withColumns(
        {START_AT: F.greatest(START_AT, "_from"), END_AT: F.least(END_AT, "_until")}
    )
    return intervals.select(*periods.columns, "_values.*")


def _paginate_periods(periods: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Return an index of ``_page_starts`` for keys with multiple pages, and the periods with their ``_page`` number."""
    position = F.row_number().over(Window.partitionBy(on).orderBy(START_AT)) - 1
    numbered = measured(periods.withColumn("_position", position))
    is_page_boundary = (F.col("_position") > 0) & (
        F.col("_position") % _PERIODS_PER_PAGE == 0
    )
    page_index = measured(
        numbered.filter(is_page_boundary)
        .groupBy(on)
        .agg(F.collect_list(START_AT).alias("_page_starts"))
    )
    page = F.floor(F.col("_position") / _PERIODS_PER_PAGE).cast("int")
    return page_index, numbered.withColumn("_page", page).drop("_position")


def _page_number_at(as_of: Column) -> Column:
    return F.coalesce(
        F.array_size(F.filter("_page_starts", lambda start: start <= as_of)), F.lit(0)
    )
