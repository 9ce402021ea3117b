"""Parse landed lines into typed rows and classify malformed records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.functions.csv_cells import is_well_quoted, split_cells, try_cast_cell
from starloom.sources.landing import Landed, is_record

MALFORMED_LINE = "malformed_line"
RESCUED = "rescued"
# Columns that describe the source file and line of each bronze row.
_LINEAGE_COLUMNS = {
    "file_path": "string",
    MALFORMED_LINE: "string",
    RESCUED: "array<string>",
}


def add_missing_lineage_columns(df: DataFrame) -> DataFrame:
    """Add any bronze lineage columns missing from ``df`` as typed nulls."""
    missing_columns = (name for name in _LINEAGE_COLUMNS if name not in df.columns)
    return df.withColumns(
        {name: F.lit(None).cast(_LINEAGE_COLUMNS[name]) for name in missing_columns}
    )


def has_header(schema: StructType) -> Column:
    """Check whether a file's header lists exactly the schema's columns, in order, ignoring case."""
    return F.col("header") == F.lit([name.lower() for name in schema.names])


def with_cells(lines_df: DataFrame) -> DataFrame:
    """Split ``line_text`` into a ``cells`` array column."""
    return lines_df.withColumn("cells", split_cells(F.col("line_text")))


def read_by_position(landed: Landed, schema: StructType) -> DataFrame:
    """Parse records by position from files whose header matches the schema. Missing and invalid cells become null.

    The raw text of a malformed record is preserved in ``MALFORMED_LINE``.
    """
    records_df = with_cells(
        landed.where_file(has_header(schema)).lines().filter(is_record())
    )
    typed_df = records_df.withColumns(dict(zip(schema.names, cast_cells(schema))))
    return typed_df.select(*schema.names, "file_path", _line_if_malformed(schema))


def read_by_name(landed: Landed, schema: StructType) -> DataFrame:
    """Parse records from all files, mapping each schema column to the first header column with the same name.

    Other named, non-empty cells are stored in ``RESCUED`` as ``name=text``, and malformed records in ``MALFORMED_LINE``.
    """
    column_names = [name.lower() for name in schema.names]
    header_cells = F.transform(
        "header", lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    landed_with_positions = landed.describe_files(
        positions=F.transform(
            F.lit(column_names),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
    ).describe_files(
        extras=F.filter(
            header_cells,
            lambda cell: (cell["name"] != "")
            & ~F.array_contains("positions", cell["at"]),
        )
    )

    def format_rescued_cell(extra: Column) -> Column:
        return F.concat(
            extra["name"],
            F.lit("="),
            try_cast_cell(F.get("cells", extra["at"]), StringType()),
        )

    records_df = with_cells(landed_with_positions.lines().filter(is_record()))
    positions = F.col("positions")
    typed_df = records_df.withColumns(
        dict(zip(schema.names, cast_cells(schema, positions)))
    )
    rescued_data = F.array_compact(F.transform("extras", format_rescued_cell)).alias(
        RESCUED
    )
    return typed_df.select(
        *schema.names, rescued_data, "file_path", _line_if_malformed(schema, positions)
    )


def cast_cells(schema: StructType, positions: Column | None = None) -> list[Column]:
    """Return one cast expression per schema field, indexing ``cells`` by ``positions`` or, by default, schema order."""
    return [
        try_cast_cell(_get_cell(index, positions), field.dataType)
        for index, field in enumerate(schema)
    ]


def has_cast_failure(
    schema: StructType, cast_values: Sequence[Column], positions: Column | None = None
) -> Column:
    """Check whether any non-empty entry in ``cells`` failed to cast, leaving a null in ``cast_values``."""
    cast_failures = (
        cast_values[index].isNull() & (_get_cell(index, positions) != "")
        for index, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    )
    return reduce(or_, cast_failures, F.lit(False))


def malformed_reason(cast_failed: Column) -> Column:
    """Return the first reason a record is malformed, or null. ``cast_failed`` is the result of ``has_cast_failure``."""
    return (
        F.when(~is_well_quoted(F.col("line_text")), "bad_quoting")
        .when(F.array_size("cells") < F.array_size("header"), "too_few_cells")
        .when(F.array_size("cells") > F.array_size("header"), "too_many_cells")
        .when(cast_failed, "bad_value")
    )


def filter_lines_with_reason(lines_df: DataFrame, reason: Column) -> DataFrame:
    """Return the lines for which ``reason``, an expression over their ``cells``, is not null."""
    # Use explode instead of a filter: predicate pushdown would inline the split and re-evaluate it for every cell.
    reason_or_empty = F.slice(
        F.array("reason"), 1, F.col("reason").isNotNull().cast("int")
    )
    return (
        with_cells(lines_df)
        .withColumn("reason", reason)
        .withColumn("reason", F.explode(reason_or_empty))
        .drop("cells")
    )


def _get_cell(field_index: int, positions: Column | None) -> Column:
    return F.get(
        "cells", field_index if positions is None else F.get(positions, field_index)
    )


def _line_if_malformed(schema: StructType, positions: Column | None = None) -> Column:
    cast_failed = has_cast_failure(
        schema, [F.col(name) for name in schema.names], positions
    )
    return F.when(malformed_reason(cast_failed).isNotNull(), F.col("line_text")).alias(
        MALFORMED_LINE
    )
