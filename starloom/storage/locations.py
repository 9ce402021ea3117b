"""Path utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import json
import re
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_LINE_END = re.compile(rb"[\r\n]")
_PEEK_BYTES = 4096


class Location:
    """A file or folder, accessed through the Hadoop FileSystem API so that the cluster's schemes and credentials apply.

    Used only for metadata and small documents; table data is always read and written by Spark.
    """

    def __init__(
        self, spark: SparkSession, path: str, filesystem: JavaObject | None = None
    ):
        """Pass ``filesystem`` only if ``path`` is already fully qualified, as child paths are."""
        self.spark = spark
        if filesystem is None:
            hadoop_path = _hadoop_path(spark, str(path))
            filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            path = filesystem.makeQualified(hadoop_path).toString()
        self.path = path
        self._fs = filesystem

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}", self._fs)

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _path(self) -> JavaObject:
        return _hadoop_path(self.spark, self.path)

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @property
    def depth(self) -> int:
        """The number of segments below the file system's root."""
        return self._path.depth()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def spark_uri(self) -> str:
        """The path as Spark spells it in ``_metadata.file_path``."""
        return self._path.toUri().toString()

    @property
    def arrow_uri(self) -> str:
        """The URI for accessing this location with ``pyarrow.fs`` from within a task."""
        return self.uri.replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._fs.isFile(self._path)

    def modified_at(self) -> int:
        """Return the last modification time in milliseconds since the epoch."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def numbers(self, prefix: str) -> list[int]:
        """Return every ``n`` for which a child is named ``format_numbered_name(prefix, n)``, in ascending order."""
        return sorted(
            _parse_name_number(child, prefix)
            for child in self._numbered_children(prefix) or ()
        )

    def last_number(self, prefix: str) -> int | None:
        """Return the highest value in ``numbers(prefix)``, or None if there are no matching children."""
        children = self._numbered_children(prefix)
        return (
            _parse_name_number(children[len(children) - 1], prefix)
            if children
            else None
        )

    def first_line(self, byte_limit: int) -> str:
        """Read the first line in small chunks, stopping at a line break or once ``byte_limit`` is reached."""
        # The local file system's checksum layer cannot open files whose names contain a colon.
        filesystem = (
            self._fs.getRawFileSystem() if self.path.startswith("file:") else self._fs
        )
        stream, buffer = filesystem.open(self._path), b""
        try:
            while (
                len(buffer) < byte_limit
                and not _LINE_END.search(buffer)
                and (chunk := stream.readNBytes(_PEEK_BYTES))
            ):
                buffer += chunk
        finally:
            stream.close()
        return _LINE_END.split(buffer)[0].decode(errors="replace")

    def read_json(self) -> Any:
        """Parse this file as JSON."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write ``document`` as JSON to this file, which must not already exist."""
        self.write_bytes(json.dumps(document, indent=1).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: Location) -> None:
        """Move this path to ``target`` in a single rename. Raise ``FileExistsError`` if another writer published first."""
        if target.exists():
            raise FileExistsError(f"{target.path} was published by another writer")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # Race condition: if the target folder was created after the check above, Hadoop moves the source *into* it.
        if (target / self.name).exists():
            raise FileExistsError(f"{target.path} was published by another writer")

    def _numbered_children(self, prefix: str) -> JavaObject | None:
        return self._fs.globStatus(self._path.suffix(f"/{prefix}[-0-9]*"))


class OwnedFolder(Location):
    """A uniquely named temporary folder created by this process. The library never deletes any other folder."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}", parent._fs)
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def format_numbered_name(prefix: str, number: int) -> str:
    """Append a zero-padded ``number`` to ``prefix`` so that lexicographic order matches numeric order."""
    return f"{prefix}{number:09d}"


def _parse_name_number(status: JavaObject, prefix: str) -> int:
    return int(status.getPath().getName().removeprefix(prefix))


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
