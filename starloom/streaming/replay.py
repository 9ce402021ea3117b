"""Read stored tables and Parquet files as streams."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.session import TABLE_OPTIONS
from starloom.storage.locations import Location
from starloom.storage.tables import Table, Transform
from starloom.storage.warehouse import Warehouse
from starloom.streaming.runner import FILE_STREAM_OPTIONS, Stream, digest

_MIN_ROWS_PER_TASK = 50_000


def stream_table(table: Table) -> Stream:
    """Stream an append-only table, emitting each row once as it is committed."""
    head = table.required_head()
    if any(head.revised_at):
        raise ValueError(
            f"{table.spec.name} is not an append-only table of {table.root.path}"
        )
    folder = table.version_folder(head.version).path
    reader = table.spark.readStream.schema(StructType.fromJson(head.schema)).options(
        **FILE_STREAM_OPTIONS
    )
    return Stream(reader.parquet(folder), folder)


def replay(
    source: Location,
    schema: StructType,
    transform: Transform,
    warehouse: Warehouse,
    num_batches: int,
) -> Stream:
    """Stream a Parquet file or folder through a row-wise ``transform`` in about ``num_batches`` unordered batches.

    A folder is streamed in place, and later runs pick up new files. A single file cannot span micro-batches, so it is
    first transformed and split into multiple files in the warehouse, which later runs reuse.
    """
    spark = source.spark
    if not source.is_file():
        return _stream_files(
            spark, source.path, schema, source.path, num_batches
        ).transform(transform)
    origin = f"{source.path}@{source.modified_at()}"
    if num_batches == 1:
        # The file source requires a directory or glob, so use a glob that matches only this file.
        pattern = f"{source.path.removesuffix(source.name)}{{{source.name}}}"
        return _stream_files(spark, pattern, schema, origin, num_batches).transform(
            transform
        )
    df = transform(spark.read.schema(schema).parquet(source.path))
    split_folder = _split(
        df, warehouse.root / f"_replay/{digest(origin + df.schema.json())}", num_batches
    )
    return _stream_files(
        spark, split_folder.path, df.schema, split_folder.path, num_batches
    )


def _stream_files(
    spark: SparkSession, path: str, schema: StructType, origin: str, num_batches: int
) -> Stream:
    reader = spark.readStream.schema(schema).option(
        "maxFileAge", FILE_STREAM_OPTIONS["maxFileAge"]
    )
    if num_batches > 1:
        file_count = len(spark.read.schema(schema).parquet(path).inputFiles())
        reader = reader.option(
            "maxFilesPerTrigger", max(math.ceil(file_count / num_batches), 1)
        )
    return Stream(reader.parquet(path), origin)


def _split(df: DataFrame, folder: Location, num_batches: int) -> Location:
    split_folder = folder / "pieces"
    if not split_folder.exists():
        row_count = df.count()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        file_count = num_batches * max(
            min(row_count // (num_batches * _MIN_ROWS_PER_TASK), parallelism), 1
        )
        staging_folder = folder / f"_staged-{uuid.uuid4().hex}"
        df.write.options(
            **TABLE_OPTIONS, maxRecordsPerFile=math.ceil(row_count / file_count)
        ).parquet(staging_folder.path)
        staging_folder.publish_as(split_folder)
    return split_folder
