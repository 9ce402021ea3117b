"""Landing folder audits: file routing, duplicate files, malformed records and schema inference."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starloom.functions.csv_cells import plainly_fits, try_cast_cell
from starloom.functions.nulls import all_not_null
from starloom.sources.archive import ARCHIVE, open_landed_files
from starloom.sources.feeds import FEEDS, Feed
from starloom.sources.landing import (
    Landed,
    belongs_to_feed,
    feed_name,
    is_record,
    landed_from_lines,
)
from starloom.sources.listing import read_unlisted_lines
from starloom.sources.records import (
    malformed_reason,
    has_header,
    has_cast_failure,
    filter_lines_with_reason,
    cast_cells,
    with_cells,
)
from starloom.storage.locations import Location
from starloom.storage.schemas import SchemaStore
from starloom.storage.tables import TableSpec
from starloom.storage.warehouse import Warehouse, publish

MALFORMED_RECORDS = TableSpec(
    "audit.landing_malformed_records", "Landed records that could not be read in full."
)
INFERRED_COLUMNS = TableSpec(
    "audit.landing_columns", "The columns seen in each feed's files, with their types."
)

# Cap the width of a saved schema, since headerless files can introduce any number of spurious column names.
MAX_SAVED_COLUMNS = 1000

_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (IntegerType(), LongType(), DateType(), StringType())
}


def route_files(landed: Landed) -> DataFrame:
    """Return one row per file with its matching feed, header validation status and record count."""
    status = (
        F.when(F.col("feed").isNull(), "ignored")
        .when(_is_accepted(), "accepted")
        .otherwise("bad_header")
    )
    lines_df = (
        landed.describe_files(feed=feed_name()).describe_files(status=status).lines()
    )
    return lines_df.groupBy("file_path", "feed", "status").agg(
        F.count_if(is_record()).alias("record_count")
    )


def find_duplicate_files(landed: Landed) -> DataFrame:
    """Find accepted files that duplicate records from a file whose path sorts earlier.

    ``is_copy`` flags files that contain only duplicates. To avoid pairwise file comparisons, each record is attributed
    to the first file that contains it, and occurrences in later files count as duplicates.
    """
    file_keys = ["file_path", "feed"]
    records_df = _read_accepted_records(landed)
    occurrences_df = records_df.groupBy("line_text", *file_keys).agg(
        F.count("*").alias("copies")
    )
    first_seen_df = occurrences_df.groupBy("line_text", "feed").agg(
        F.min(F.struct("file_path", "copies")).alias("first")
    )
    new_counts_df = (
        first_seen_df.select("feed", "first.*")
        .groupBy(*file_keys)
        .agg(F.sum("copies").alias("new_records"))
    )
    files_df = (
        records_df.groupBy(*file_keys)
        .agg(F.count("*").alias("record_count"))
        .join(new_counts_df, file_keys, "left")
    )
    duplicate_count = (F.col("record_count") - F.zeroifnull("new_records")).alias(
        "repeated_records"
    )
    is_copy = F.col("new_records").isNull().alias("is_copy")
    return files_df.select(*file_keys, "record_count", duplicate_count, is_copy).filter(
        F.col("repeated_records") > 0
    )


def find_malformed_records(landed: Landed) -> DataFrame:
    """Return the records in accepted files that do not match their feed's schema, with the first failure reason."""
    candidates_df = _read_accepted_records(landed).filter(
        ~_apply_rule_per_feed(partial(plainly_fits, F.col("line_text")))
    )
    reason = malformed_reason(
        _apply_rule_per_feed(
            lambda schema: has_cast_failure(schema, cast_cells(schema))
        )
    )
    return filter_lines_with_reason(candidates_df, reason).select(
        "file_path", "line_no", "feed", "reason", "line_text"
    )


def infer_columns(landed: Landed) -> DataFrame:
    """Return one row per feed and header column, with the narrowest type that fits all of its non-empty cells."""
    routed = landed.describe_files(feed=feed_name()).where_file(all_not_null("feed"))
    header_columns = F.posexplode("header").alias("position", "column_name")
    cells_df = with_cells(routed.lines().filter(is_record())).select(
        "feed", "cells", header_columns
    )
    cells_df = cells_df.select(
        "feed", "column_name", F.get("cells", "position").alias("cell")
    )
    cells_df = cells_df.withColumn("integer", try_cast_cell(F.col("cell"), LongType()))
    count_exprs = {
        "filled_cells": F.count_if(F.col("cell") != ""),
        "integer_cells": F.count("integer"),
        "date_cells": F.count(
            F.when(F.col("integer").isNull(), try_cast_cell(F.col("cell"), DateType()))
        ),
    }
    keys = ["feed", "column_name"]
    fits_int32 = F.bool_and(F.col("integer").between(-(2**31), 2**31 - 1))
    cell_stats_df = cells_df.groupBy(*keys).agg(
        fits_int32.alias("is_small"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    headers_df = routed.files.select("feed", "file_path", header_columns).filter(
        F.col("column_name") != ""
    )
    header_stats_df = headers_df.groupBy(*keys).agg(
        F.countDistinct("file_path").alias("file_count"),
        F.avg("position").alias("position"),
    )

    non_empty_count = F.col("filled_cells")
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(
            non_empty_count == F.col("integer_cells"),
            F.when(F.col("is_small"), "int").otherwise("bigint"),
        )
        .when(non_empty_count == F.col("date_cells"), "date")
        .otherwise("string")
    )
    columns_df = header_stats_df.join(cell_stats_df, keys, "left").fillna(
        0, subset=list(count_exprs)
    )
    return columns_df.select(
        *keys,
        inferred_type.alias("inferred_type"),
        "file_count",
        *count_exprs,
        "position",
    )


def infer_feed_schema(landed: Landed, feed: Feed, store: SchemaStore) -> StructType:
    """Return the feed's schema with types widened to fit its files and any previously inferred schema.

    Types are never narrowed, and string columns remain strings.
    """
    is_populated_feed_column = (
        (F.col("feed") == feed.name)
        & F.col("column_name").isin(feed.schema.names)
        & (F.col("filled_cells") > 0)
    )
    inferred_types = {
        row.column_name: _TYPES[row.inferred_type]
        for row in infer_columns(landed).filter(is_populated_feed_column).collect()
    }
    saved_types = {
        field.name: field.dataType
        for field in store.load(f"{feed.name}.inferred") or ()
    }

    def widen_field(field: StructField) -> StructField:
        observed_types = (
            types[field.name]
            for types in (inferred_types, saved_types)
            if field.name in types
        )
        return StructField(
            field.name, reduce(_widen_type, observed_types, field.dataType)
        )

    return StructType(list(map(widen_field, feed.schema)))


def save_inferred_schemas(columns_df: DataFrame, store: SchemaStore) -> None:
    """Save each feed's ``MAX_SAVED_COLUMNS`` most common columns from ``infer_columns`` as ``<feed>.inferred``."""
    rank = F.row_number().over(
        Window.partitionBy("feed").orderBy(F.desc("file_count"), "column_name")
    )
    top_columns_df = columns_df.withColumn("rank", rank).filter(
        F.col("rank") <= MAX_SAVED_COLUMNS
    )
    fields_df = top_columns_df.select(
        "feed", "position", "column_name", "inferred_type"
    )
    for feed, rows in groupby(sorted(fields_df.collect()), attrgetter("feed")):
        schema = StructType(
            [StructField(row.column_name, _TYPES[row.inferred_type]) for row in rows]
        )
        store.save(f"{feed}.inferred", schema)


def landing_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the routing of every landed file, including hidden and empty ones, to surface files that match no feed."""
    folder = Location(spark, data_dir)
    routing_df = route_files(open_landed_files(spark, data_dir))
    return (
        routing_df
        if (folder / ARCHIVE).exists()
        else routing_df.union(
            route_files(landed_from_lines(read_unlisted_lines(folder)))
        )
    )


def landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate all or part of an earlier export, since those rows would be ingested twice."""
    return find_duplicate_files(open_landed_files(spark, data_dir))


def landing_malformed_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the landed records that cannot be fully parsed, preserving their raw text."""
    return publish(
        find_malformed_records(open_landed_files(spark, data_dir)),
        MALFORMED_RECORDS,
        warehouse_dir,
    )


def landing_schema_inference(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Infer each feed's schema from all of its files and save it for later runs."""
    warehouse = Warehouse(spark, warehouse_dir)
    columns_df = (
        warehouse.table(INFERRED_COLUMNS)
        .replace(infer_columns(open_landed_files(spark, data_dir)))
        .read()
    )
    save_inferred_schemas(columns_df, warehouse.schemas)
    return columns_df.drop("position")


def _widen_type(one: DataType, other: DataType) -> DataType:
    if one == other:
        return one
    return LongType() if {one, other} == {IntegerType(), LongType()} else StringType()


def _read_accepted_records(landed: Landed) -> DataFrame:
    return (
        landed.describe_files(feed=feed_name())
        .where_file(_is_accepted())
        .lines()
        .filter(is_record())
    )


def _is_accepted() -> Column:
    return reduce(
        or_, (belongs_to_feed(feed) & has_header(feed.schema) for feed in FEEDS)
    )


def _apply_rule_per_feed(rule: Callable[[StructType], Column]) -> Column:
    """Build an expression that evaluates ``rule`` with the schema of each row's ``feed``."""
    return F.coalesce(
        *(F.when(F.col("feed") == feed.name, rule(feed.schema)) for feed in FEEDS)
    )
