"""Read the landing folder as numbered lines, each with its source file and header.

Files are read as text splits, so a large file is spread across many tasks and small files share one. File-level
metadata, such as the feed or the header's column mapping, is computed once per file and then joined to
the lines.
"""

from __future__ import annotations

import dataclasses
import math
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.csv_cells import is_blank, split_cells
from starloom.operators.joins import lookup_join, measured
from starloom.session import (
    create_literal_df,
    clone_session,
    estimate_source_bytes,
    get_max_split_bytes,
)
from starloom.sources.feeds import FEEDS, Feed
from starloom.storage.locations import Location
from starloom.storage.scratch import materialize
from starloom.streaming.runner import FILE_STREAM_OPTIONS, Stream

FILES_PER_BATCH = 2000

_SPLIT_COLUMNS = ("_file", "_split")
_MAX_HEADER_BYTES = 64 * 1024
_HEADER_READ_THREADS = 16
_SMALL_FILE_BYTES = 2 * 1024**2
_SMALL_FILES_PER_TASK = 64
_ROW_IN_PARTITION_MASK = 2**33 - 1
_ONE_SPLIT_PER_TASK = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
# Disable partition discovery and bypass the local checksum layer, which fails on file names containing a colon.
_LITERAL_PATH_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class Landed:
    """Landed file contents (``text``, one row per line) and file metadata (``files``), with the join key ``on``.

    ``files`` contains ``file_path``, relative to the landing folder, and ``header``, the lowercased cells
    of the first line.
    """

    text: DataFrame
    files: DataFrame
    on: str

    def describe_files(self, **columns: Column) -> Landed:
        """Add file-level columns, which are later joined to every line of the file."""
        return dataclasses.replace(self, files=self.files.withColumns(columns))

    def where_file(self, condition: Column) -> Landed:
        """Keep only the files that match ``condition``."""
        return dataclasses.replace(self, files=self.files.filter(condition))

    def lines(self) -> DataFrame:
        """Return each line's ``line_no``, ``line_text`` and ``is_header``, joined with its file-level columns."""
        joined_df = lookup_join(self.text, self.files, self.on, "inner")
        return joined_df.withColumn(
            "is_header", F.col("line_no") == F.col("_header_no")
        )


def belongs_to_feed(feed: Feed) -> Column:
    """Check whether ``file_path`` matches the feed, excluding hidden paths (any segment starting with ``_`` or ``.``)."""
    path = F.col("file_path")
    return (
        path.startswith(f"{feed.folder}/")
        & path.endswith(feed.suffix)
        & ~path.contains("/_")
        & ~path.contains("/.")
    )


def feed_name() -> Column:
    """Return the name of the feed that ``file_path`` belongs to, or null if none matches."""
    return F.coalesce(*(F.when(belongs_to_feed(feed), feed.name) for feed in FEEDS))


def is_record() -> Column:
    """Check whether a line is a data record, meaning it is neither a header nor blank."""
    return ~F.col("is_header") & ~is_blank(F.col("line_text"))


def stream_file_paths(landing: Location, folder_glob: str, names: str) -> DataFrame:
    """Stream the ``file_path`` of files matching the top-level folder and file name globs, without opening them."""
    options = {
        **FILE_STREAM_OPTIONS,
        "pathGlobFilter": names,
        "maxFilesPerTrigger": FILES_PER_BATCH,
    }
    reader = landing.spark.readStream.format("binaryFile").options(**options)
    file_source = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    # Use a glob so that the folder does not have to exist before its first file arrives.
    file_source = file_source.load(f"{landing.path}/{{{folder_glob}}}")
    return file_source.select(
        _relative_path(F.col("_metadata.file_path"), landing).alias("file_path")
    )


def stream_files(landing: Location, feed: Feed) -> Stream:
    """Stream the ``file_path`` of each of the feed's files once, in batches of at most ``FILES_PER_BATCH``."""
    return Stream(
        stream_file_paths(landing, feed.folder, f"*{feed.suffix}").filter(
            belongs_to_feed(feed)
        ),
        f"landing/{feed.name}",
    )


def with_headers(batch_df: DataFrame, landing: Location) -> DataFrame:
    """Add a ``header`` column to a batch of file paths by reading the first few kilobytes of each file."""

    def read_header(file_path: str) -> tuple[str, str, str]:
        file = landing / file_path
        return file_path, file.spark_uri, file.first_line(_MAX_HEADER_BYTES)

    with ThreadPoolExecutor(_HEADER_READ_THREADS) as pool:
        header_rows = list(
            pool.map(
                read_header,
                (row.file_path for row in batch_df.select("file_path").collect()),
            )
        )
    files_df = create_literal_df(
        landing.spark, header_rows, "file_path string, _file string, header string"
    )
    return files_df.withColumn("header", _parse_header(F.col("header")))


def scan_landed_files(files_df: DataFrame, landing: Location) -> Landed:
    """Read the files returned by ``with_headers`` in one pass. ``line_no`` is only valid for identifying headers.

    The scan uses a separate session that assigns each split its own partition. The header is then the first row of
    the partition holding a file's first split, so no second pass is needed to find it. After numbering, small-file
    partitions are coalesced; otherwise each would need a task and write a tiny file for every downstream step to open.
    """
    paths = (
        (landing / row.file_path).path for row in files_df.select("file_path").collect()
    )
    escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
    session = clone_session(landing.spark, _ONE_SPLIT_PER_TASK)
    raw_df = session.read.options(**_LITERAL_PATH_OPTIONS).text(escaped_paths)
    is_small_file = F.col("_metadata.file_size") <= min(
        _SMALL_FILE_BYTES, get_max_split_bytes(session)
    )
    min_partitions = min(
        estimate_source_bytes(raw_df) // _SMALL_FILE_BYTES + 1,
        session.sparkContext.defaultParallelism,
    )
    num_partitions = max(
        math.ceil(len(escaped_paths) / _SMALL_FILES_PER_TASK), min_partitions
    )
    text_df = _number_lines_by_split(raw_df.filter(~is_small_file)).union(
        _number_lines_by_split(raw_df.filter(is_small_file)).coalesce(num_partitions)
    )
    return Landed(text_df, files_df.withColumn("_header_no", F.lit(0)), "_file")


def scan_landing_folder(landing: Location, suffix: str = "") -> Landed:
    """Read the landing folder's non-hidden files ending in ``suffix``, numbering each file's lines from 1."""
    reader = landing.spark.read.options(
        **_LITERAL_PATH_OPTIONS, pathGlobFilter=f"*{suffix}"
    )
    text_df = _with_split(reader.text(landing.path))
    text_df = materialize(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    splits_df = text_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.max("position").alias("last_position"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("_file").orderBy("_split"))
    offsets_df = splits_df.select(
        *_SPLIT_COLUMNS,
        _relative_path(F.col("_file"), landing).alias("file_path"),
        (last_line_no - F.col("last_position")).alias("offset"),
    )
    lines_df = lookup_join(
        text_df, measured(offsets_df), _SPLIT_COLUMNS, "inner"
    ).withColumn("line_no", F.col("position") + F.col("offset"))
    return landed_from_lines(lines_df.select("file_path", "line_no", "line_text"))


def landed_from_lines(lines_df: DataFrame) -> Landed:
    """Wrap (``file_path``, ``line_no``, ``line_text``) rows, using each file's lowest-numbered line as its header."""
    return Landed(lines_df, _extract_headers(lines_df, "file_path"), "file_path")


def _with_split(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*_SPLIT_COLUMNS, "line_text")


def _number_lines_by_split(text_df: DataFrame) -> DataFrame:
    row_in_split = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return _with_split(text_df).withColumn("line_no", F.col("_split") + row_in_split)


def _extract_headers(lines_df: DataFrame, file_column: str) -> DataFrame:
    header = _parse_header(F.min_by("line_text", "line_no"))
    return materialize(
        lines_df.groupBy(file_column).agg(
            F.min("line_no").alias("_header_no"), header.alias("header")
        )
    )


def _parse_header(line: Column) -> Column:
    """Split a header line into lowercase column names, stripping any leading byte order mark."""
    return split_cells(F.lower(F.regexp_replace(line, r"\A\uFEFF", "")))


def _relative_path(uri: Column, landing: Location) -> Column:
    scheme_and_root = rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{landing.depth}}}/"
    # Escape plus signs: they are literal in a path, but url_decode would convert them to spaces.
    return F.url_decode(
        F.replace(F.regexp_replace(uri, scheme_and_root, ""), F.lit("+"), F.lit("%2B"))
    )
