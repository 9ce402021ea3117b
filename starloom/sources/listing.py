"""List and read the hidden and empty landed files that Spark's readers skip."""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import create_literal_df, get_shuffle_partitions
from starloom.storage.locations import Location
from starloom.storage.scratch import materialize
from starloom.workers import ship_library

_ROWS_PER_BATCH = 10_000
_RANGE_BYTES = 16 * 1024**2


def read_unlisted_lines(
    landing: Location, range_bytes: int = _RANGE_BYTES
) -> DataFrame:
    """Read hidden and empty files as (``file_path``, ``line_no``, ``line_text``). An empty file yields one blank line.

    Files are read in byte ranges of size ``range_bytes``, distributed across tasks. As a result, ``line_no`` preserves
    line order but is not consecutive: it is the 1-based offset of the line's first byte.
    """
    ship_library(landing.spark)
    uri = landing.arrow_uri

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            path, start = byte_range["file_path"], byte_range["start"]
            lines = _read_lines_in_range(
                filesystem.open_input_file(f"{root}/{path}"), start, start + range_bytes
            )
            yield from _to_record_batches(
                {"file_path": path, "line_no": offset + 1, "line_text": line}
                for offset, line in lines
            )

    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes)
    )
    ranges_df = _find_unlisted_files(landing).select(
        "file_path", F.explode(start_offsets).alias("start")
    )
    ranges_df = ranges_df.repartition(
        get_shuffle_partitions(landing.spark), "file_path", "start"
    )
    return materialize(
        ranges_df.mapInArrow(
            read_ranges, "file_path string, line_no long, line_text string"
        )
    )


def _find_unlisted_files(landing: Location) -> DataFrame:
    """Return the ``file_path`` and ``size`` of hidden and empty files, using a distributed breadth-first listing."""
    spark, uri = landing.spark, landing.arrow_uri

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        filesystem, root = FileSystem.from_uri(uri)
        for folder in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            for entry in filesystem.get_file_info(
                FileSelector(f"{root}/{folder}" if folder else root)
            ):
                path = entry.path.removeprefix(root).lstrip("/")
                is_folder = entry.type == FileType.Directory
                if is_folder or (
                    entry.is_file and (not entry.size or _is_hidden_from_spark(path))
                ):
                    yield {
                        "file_path": path,
                        "size": entry.size or 0,
                        "is_folder": is_folder,
                    }

    def list_children(folders_df: DataFrame) -> DataFrame:
        schema = "file_path string, size long, is_folder boolean"
        return materialize(
            folders_df.mapInArrow(
                lambda batches: _to_record_batches(iter_entries(batches)), schema
            )
        )

    level_dfs = [list_children(create_literal_df(spark, [("",)], "file_path string"))]
    while not (folders_df := level_dfs[-1].filter("is_folder")).isEmpty():
        level_dfs.append(
            list_children(
                folders_df.repartition(get_shuffle_partitions(spark), "file_path")
            )
        )
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder")


def _read_lines_in_range(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, str]]:
    """Yield the byte offset and text of each line starting in ``[start, end)``, even if it extends past ``end``."""
    file.seek(max(start - 1, 0))
    # Latin-1 decodes each byte to one character, so line lengths can be summed into byte offsets.
    with io.TextIOWrapper(file, "latin-1", newline="") as reader:
        offset = start - 1 + len(reader.readline()) if start else 0
        for line in reader if start else chain([reader.readline()], reader):
            if offset >= end:
                return
            yield offset, line.rstrip("\r\n").encode("latin-1").decode(errors="replace")
            offset += len(line)


def _is_hidden_from_spark(path: str) -> bool:
    return any(
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
        for name in path.split("/")
    )


def _to_record_batches(rows: Iterator[dict[str, object]]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)
