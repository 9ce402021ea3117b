"""Landing folder archives: a Parquet table with one row (``file_path``, ``line_no``, ``line_text``) per line."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.landing import Landed, scan_landing_folder, landed_from_lines
from starloom.storage.locations import Location
from starloom.storage.warehouse import Warehouse

ARCHIVE = "landing_lines.parquet"

_SCHEMA = "file_path string, line_no long, line_text string"
_LINES_PER_CHUNK = 1024


def open_landed_files(spark: SparkSession, data_dir: str) -> Landed:
    """Read the landed files in ``data_dir``, which is either a landing folder or contains an archive of one."""
    folder = Location(spark, data_dir)
    archive = folder / ARCHIVE
    return (
        landed_from_lines(_read_archive(archive))
        if archive.exists()
        else scan_landing_folder(folder)
    )


def resolve_landing_folder(
    data_dir: str, warehouse: Warehouse, suffix: str = ""
) -> Location:
    """Return ``data_dir`` or, if it contains an archive, restore that into the warehouse and return its location.

    Only files whose names end in ``suffix`` are restored, so a job can skip files it does not read.
    """
    folder = Location(warehouse.spark, data_dir)
    archive = folder / ARCHIVE
    if not archive.exists():
        return folder
    restored_folder = warehouse.root / "landing"
    restore(
        _read_archive(archive).filter(F.col("file_path").endswith(suffix)),
        restored_folder,
    )
    return restored_folder


def restore(archive_df: DataFrame, landing: Location) -> int:
    """Restore the archived files missing from ``landing`` and return the number of files written.

    Lines are sorted and concatenated into chunks across the cluster. The task that writes a file only copies its
    chunks, in order, to a hidden temporary file that it renames on completion.
    """
    root_uri = landing.arrow_uri

    # Keep this nested and free of starloom references so that it is pickled by value for the workers.
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(root_uri)
        files_written = 0
        for path, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("file_path"),
        ):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(
                    f"archived path {path!r} leads out of the landing folder"
                )
            target_path = posixpath.join(root, path)
            if filesystem.get_file_info(target_path).type != FileType.NotFound:
                continue
            filesystem.create_dir(posixpath.dirname(target_path))
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
            )
            with filesystem.open_output_stream(temp_path) as output:
                for chunk in chunks:
                    output.write(f"{chunk['text']}\n".encode())
            filesystem.move(temp_path, target_path)
            files_written += 1
        yield pa.record_batch({"written": pa.array([files_written], pa.int64())})

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    chunks_df = archive_df.groupBy(
        "file_path", F.expr(f"line_no div {_LINES_PER_CHUNK}").alias("chunk")
    ).agg(F.array_join(sorted_lines["line_text"], "\n").alias("text"))
    partitioned_df = chunks_df.repartition("file_path").sortWithinPartitions(
        "file_path", "chunk"
    )
    return sum(
        row.written
        for row in partitioned_df.mapInArrow(write_files, "written long").collect()
    )


def _read_archive(archive: Location) -> DataFrame:
    return archive.spark.read.schema(_SCHEMA).parquet(archive.path)
