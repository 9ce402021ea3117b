"""Partitioned Parquet tables with atomic commits.

Plain Parquet has no transactions, so overwriting a folder in place exposes partial results to readers. Instead, a table
is stored as ``v<version>/_commit=<number>/``, and updatable tables are further partitioned by ``_bucket=<id>``. Each
commit is written to a hidden staging folder and published with a single rename, so a failed job needs no recovery.

- ``append`` adds a commit to the latest version.
- ``replace`` starts a new version.
- ``revise`` adds a commit that supersedes earlier commits in the given buckets.

A read is a single scan of the version folder with a partition filter. Published files are never modified or deleted.
A table supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.expectations import Expectation, failure_counts
from starloom.operators.joins import lookup_join
from starloom.session import (
    TABLE_OPTIONS,
    exceeds_single_task,
    create_literal_df,
    get_shuffle_partitions,
    estimate_source_bytes,
)
from starloom.storage.locations import Location, format_numbered_name
from starloom.storage.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Config key for the number of buckets, applied when a table is created or replaced.
BUCKETS_SETTING = "spark.starloom.buckets"
# Reserved bucket ID for rows that are excluded from hash bucketing.
UNBUCKETED = -1
# Marker file indicating that the warehouse's tables have been registered in a catalog.
REGISTERED = "_registered"

_VERSION = "v"
_COMMIT = "_commit"
_BUCKET = "_bucket"
_COMMIT_FILE = "_record/commit.json"
_BACKLOG_SHARE = 1 / 8


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description, data quality expectations and storage layout.

    Rows are bucketed by a hash of the ``bucket_by`` SQL expressions, except that rows matching the ``apart`` predicate
    go to the ``UNBUCKETED`` bucket. Files are sorted by the ``sort_by`` columns.
    """

    name: str
    comment: str
    expectations: tuple[Expectation, ...] = ()
    bucket_by: tuple[str, ...] = ()
    apart: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def layer(self) -> str:
        """The medallion layer, taken from the name prefix. Unprefixed tables are bronze."""
        return self.name.rpartition(".")[0] or "bronze"

    @property
    def folder(self) -> str:
        """The table path relative to the warehouse root."""
        return f"{self.layer}/{self.name.rpartition('.')[2]}"

    @property
    def view(self) -> str:
        """The qualified view name used to register the table in the catalog."""
        return self.folder.replace("/", ".")


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of the stream that writes to a table."""

    stream: str
    number: int


@dataclass(frozen=True)
class Commit:
    """Metadata stored with every write and published atomically with its data.

    ``passed`` and ``failed`` are per-expectation counts of the rows written by this commit. ``changed_at`` is the
    version's last commit that added or removed rows, if any. ``revised_at`` holds the earliest live commit for each
    bucket, with the entry for ``UNBUCKETED`` last.
    """

    version: int
    number: int
    layer: str
    comment: str
    schema: dict[str, Any]
    passed: dict[str, int]
    failed: dict[str, int]
    changed_at: int | None
    revised_at: list[int]
    stream: str | None
    batch: int | None
    notes: dict[str, Any]

    @property
    def position(self) -> list[int]:
        """The version and commit number that identify this snapshot. Stable as long as the data is unchanged."""
        return [self.version, self.changed_at or 0]

    def revised_since(self, position: list[int]) -> list[int] | None:
        """Return the buckets overwritten after ``position``, or None if the table has since been replaced."""
        version, commit_number = position
        revised_buckets = [
            bucket
            for bucket, revised_at in enumerate(self.revised_at[:-1])
            if revised_at > commit_number
        ]
        return revised_buckets if version == self.version else None

    @property
    def live_rows(self) -> str:
        """The SQL partition filter that selects the table as of this commit."""
        if not any(self.revised_at):
            return f"{_COMMIT} <= {self.number}"
        min_commits = ", ".join(
            map(str, [self.revised_at[UNBUCKETED], *self.revised_at[:-1]])
        )
        return f"{_COMMIT} <= {self.number} AND {_COMMIT} >= array({min_commits})[{_BUCKET} + 1]"


@dataclass(frozen=True)
class Table:
    """A handle to a stored table.

    Writes through a handle bound to a ``batch`` are idempotent: if the batch is already committed, the write is
    skipped, so replaying it after a failure is safe. Data written by a different stream is ignored, so the first batch
    of a new stream replaces the table. ``notes`` is custom metadata stored with each commit.
    """

    root: Location
    spec: TableSpec
    batch: Batch | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read this table."""
        return self.root.spark

    @property
    def location(self) -> Location:
        """The table's folder."""
        return self.root / self.spec.folder

    def for_batch(self, stream_name: str, batch_id: int) -> Table:
        """Return a handle bound to the given micro-batch."""
        return dataclasses.replace(self, batch=Batch(stream_name, batch_id))

    def noting(self, **notes: Any) -> Table:
        """Return a handle that adds ``notes`` to the metadata of its commits."""
        return dataclasses.replace(self, notes={**self.notes, **notes})

    def bucketed_by(self, *keys: str) -> Table:
        """Return a handle that buckets rows by ``keys``. All writers of a table must use the same keys."""
        return dataclasses.replace(
            self, spec=dataclasses.replace(self.spec, bucket_by=keys)
        )

    def side(self, suffix: str) -> Table:
        """Return the side table ``<name>__<suffix>``, bound to the same batch."""
        spec = TableSpec(
            f"{self.spec.name}__{suffix}", f"Side table of {self.spec.name}."
        )
        return dataclasses.replace(self, spec=spec)

    def head(self) -> Commit | None:
        """Return the latest commit, or None if the table has not been written yet."""
        version = self.location.last_number(_VERSION)
        if version is None:
            return None
        head = self._record(
            version, self.version_folder(version).last_number(f"{_COMMIT}=")
        )
        return (
            None
            if self.batch and head.stream not in (None, self.batch.stream)
            else head
        )

    def required_head(self) -> Commit:
        """Return the latest commit, raising ``FileNotFoundError`` if there is none."""
        head = self.head()
        if head is None:
            raise FileNotFoundError(
                f"{self.spec.name} has not been written to {self.root.path}"
            )
        return head

    def version_folder(self, version: int) -> Location:
        """Return the folder containing a version's commits."""
        return self.location / format_numbered_name(_VERSION, version)

    def read(
        self, buckets: Collection[int] | None = None, position: list[int] | None = None
    ) -> DataFrame:
        """Read an immutable snapshot, either the latest or as of ``position``, optionally limited to ``buckets``."""
        commit = self._record(*position) if position else self.required_head()
        if buckets is None:
            return self._scan(commit, commit.live_rows)
        if not buckets:
            return create_literal_df(self.spark, [], StructType.fromJson(commit.schema))
        return self._scan(
            commit,
            f"{commit.live_rows} AND {_BUCKET} IN ({', '.join(map(str, buckets))})",
        )

    def read_last_commit(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        head = self.required_head()
        return self._scan(head, "true", self._commit_folder(head.version, head.number))

    def read_after(self, commit_number: int) -> DataFrame:
        """Read only the rows appended to the current version after ``commit_number``."""
        head = self.required_head()
        return self._scan(head, f"{head.live_rows} AND {_COMMIT} > {commit_number}")

    def having(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose ``bucket_by`` columns match ``keys_df``, scanning only the relevant buckets."""
        keys_df, buckets = self.locate(keys_df.distinct())
        return lookup_join(self.read(buckets), keys_df, keys_df.columns, "left_semi")

    def locate(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Materialize ``df`` and collect the bucket IDs of its rows in the same pass."""
        observation = Observation()
        bucket_col = self._bucket(len(self.required_head().revised_at) - 1)
        return materialize(
            df.observe(observation, F.collect_set(bucket_col).alias("ids"))
        ), sorted(observation.get["ids"])

    def is_backlog(self, df: DataFrame) -> bool:
        """Return whether ``df`` is too large relative to the table for incremental processing to be worthwhile."""
        return exceeds_single_task(df) and estimate_source_bytes(
            df
        ) >= _BACKLOG_SHARE * estimate_source_bytes(self.read())

    def commits(self) -> DataFrame:
        """Return the ``passed`` and ``failed`` counts and the ``run_time`` of each commit in the current version."""
        commit_files = (
            self.version_folder(self.required_head().version)
            / f"{_COMMIT}=*/{_COMMIT_FILE}"
        )
        schema = "passed map<string, long>, failed map<string, long>, notes struct<run_time: string>"
        return self.spark.read.json(commit_files.path, schema, multiLine=True).select(
            "passed", "failed", "notes.run_time"
        )

    def query(self) -> str:
        """Build a SQL query that reads the current snapshot directly from its Parquet files."""
        head = self.required_head()
        schema = StructType.fromJson(head.schema)
        if head.changed_at is None:
            null_columns = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in schema
            )
            return f"SELECT /* {self.location.path}/ */ {', '.join(null_columns)} WHERE false"
        columns = ", ".join(f"`{name}`" for name in schema.names)
        return f"SELECT {columns} FROM parquet.`{self.version_folder(head.version).path}` WHERE {head.live_rows}"

    def renew_view(self) -> None:
        """Point the table's view at the latest commit, if it is registered in the session catalog."""
        if (self.root / REGISTERED).exists() and self.spark.catalog.tableExists(
            self.spec.view
        ):
            view_metadata = self.spark.sql(
                f"DESCRIBE EXTENDED {self.spec.view}"
            ).collect()
            view_text = next(
                (row.data_type for row in view_metadata if row.col_name == "View Text"),
                "",
            )
            if f"{self.location.path}/" in view_text and view_text != (
                query := self.query()
            ):
                self.spark.sql(f"ALTER VIEW {self.spec.view} AS {query}")

    def unused_folders(self) -> list[Location]:
        """List the folders of old versions and superseded buckets, which can be deleted manually."""
        head = self.required_head()
        unused = [
            self.version_folder(version)
            for version in self.location.numbers(_VERSION)
            if version < head.version
        ]
        for commit_number in range(max(head.revised_at, default=0)):
            folder = self._commit_folder(head.version, commit_number)
            superseded = (
                bucket
                for bucket in folder.numbers(f"{_BUCKET}=")
                if head.revised_at[bucket] > commit_number
            )
            unused += [folder / f"{_BUCKET}={bucket}" for bucket in superseded]
        return unused

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the entire table with ``df``."""
        head = self.head()
        return self if self._holds_batch(head) else self._write(df, head)

    def append(self, df: DataFrame) -> Table:
        """Append ``df`` to the table."""
        return self.revise((), df)

    def revise(self, buckets: Collection[int], df: DataFrame) -> Table:
        """Atomically overwrite ``buckets`` with ``df``. Rows that belong to other buckets are appended."""
        head = self.head()
        if self._holds_batch(head):
            return self
        if head is None or (
            buckets and len(buckets) == len(head.revised_at) - (self.spec.apart is None)
        ):
            return self._write(df, head)
        table_schema = StructType.fromJson(head.schema)
        if {column.simpleString() for column in df.schema} != {
            column.simpleString() for column in table_schema
        }:
            raise ValueError(
                f"{self.spec.name} holds {table_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return self._write(df.select(*table_schema.names), head, buckets)

    def merge(self, df: DataFrame, combine: Transform) -> Table:
        """Upsert on the ``bucket_by`` columns, merging old and new rows with the associative aggregation ``combine``.

        New rows are pre-aggregated once, and only the affected buckets are read and rewritten. Large inputs (see
        ``is_backlog``) are instead merged with the full table in a single pass.
        """
        if self.head() is None:
            return self.replace(combine(df))
        if self.is_backlog(df) and set(df.columns) == set(
            (existing_df := self.read()).columns
        ):
            return self.revise(
                self._all_buckets(), combine(existing_df.unionByName(df))
            )
        aggregated_df, buckets = self.locate(combine(df))
        return self.revise(
            buckets, combine(self.read(buckets).unionByName(aggregated_df))
        )

    def overwrite_keys(self, df: DataFrame) -> Table:
        """Upsert ``df``, replacing all existing rows that match it on the ``bucket_by`` columns."""
        if self.head() is None:
            return self.replace(df)
        df, buckets = self.locate(df)
        keys_df = df.select(*self.spec.bucket_by).distinct()
        return self.revise(
            buckets,
            lookup_join(
                self.read(buckets), keys_df, keys_df.columns, "left_anti"
            ).unionByName(df),
        )

    def _write(
        self,
        df: DataFrame,
        head: Commit | None,
        revised_buckets: Collection[int] | None = None,
    ) -> Table:
        """Publish a new version, or a new commit in the current version if ``revised_buckets`` is not None."""
        staging_folder = self.location / f"_staged-{uuid.uuid4().hex}"
        if revised_buckets is None:
            version = (
                head.version if head else self.location.last_number(_VERSION) or 0
            ) + 1
            commit_number = 0
            folder = staging_folder / format_numbered_name(f"{_COMMIT}=", commit_number)
            target = self.version_folder(version)
            changed_at = None
            revised_at = (
                [0] * (_get_bucket_count(self.spark) + 1) if self.spec.bucket_by else []
            )
        else:
            version = head.version
            commit_number = head.number + 1
            folder = staging_folder
            target = self._commit_folder(version, commit_number)
            changed_at = head.changed_at
            revised_at = head.revised_at.copy()
            for bucket in revised_buckets:
                revised_at[bucket] = commit_number

        row_count, failed_counts = self._write_files(df, folder, len(revised_at) - 1)
        batch = self.batch or (
            Batch(head.stream, head.batch) if head and head.stream else None
        )
        commit = Commit(
            version=version,
            number=commit_number,
            layer=self.spec.layer,
            comment=self.spec.comment,
            schema=df.schema.jsonValue(),
            passed={name: row_count - count for name, count in failed_counts.items()},
            failed=failed_counts,
            changed_at=commit_number if row_count or revised_buckets else changed_at,
            revised_at=revised_at,
            stream=batch.stream if batch else None,
            batch=batch.number if batch else None,
            notes=self.notes,
        )
        (folder / _COMMIT_FILE).write_json(dataclasses.asdict(commit))
        staging_folder.publish_as(target)
        self.renew_view()
        return self

    def _write_files(
        self, df: DataFrame, folder: Location, num_buckets: int
    ) -> tuple[int, dict[str, int]]:
        """Write ``df`` and return the row count and per-expectation failure counts, computed in the same pass."""
        partition_cols = [_BUCKET] if num_buckets > 0 else []
        expectations = self.spec.expectations
        observation = Observation()
        if partition_cols:
            df = df.withColumn(_BUCKET, self._bucket(num_buckets))
            # Rebalance small inputs to one file per bucket. Large inputs skip the shuffle and write files per task.
            df = df if exceeds_single_task(df) else df.hint("rebalance", _BUCKET)
        df = df.observe(
            observation, F.count("*").alias("_rows"), *failure_counts(expectations)
        )
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.spec.sort_by)
        df.write.options(**TABLE_OPTIONS).partitionBy(*partition_cols).parquet(
            folder.path
        )
        metrics = observation.get
        return metrics.pop("_rows"), metrics

    def _bucket(self, num_buckets: int) -> Column:
        hash_expr = (
            f"int(pmod(xxhash64({', '.join(self.spec.bucket_by)}), {num_buckets}))"
        )
        return F.expr(
            f"if({self.spec.apart}, {UNBUCKETED}, {hash_expr})"
            if self.spec.apart
            else hash_expr
        )

    def _all_buckets(self) -> range:
        return range(
            UNBUCKETED if self.spec.apart else 0,
            len(self.required_head().revised_at) - 1,
        )

    def _holds_batch(self, head: Commit | None) -> bool:
        if self.batch is None or head is None or head.batch is None:
            return False
        if self.batch.number < head.batch:
            raise RuntimeError(
                f"{self.spec.name} holds batch {head.batch} but was sent batch {self.batch.number}: "
                "its stream has lost its checkpoint"
            )
        return self.batch.number == head.batch

    def _commit_folder(self, version: int, commit_number: int) -> Location:
        return self.version_folder(version) / format_numbered_name(
            f"{_COMMIT}=", commit_number
        )

    def _record(self, version: int, commit_number: int) -> Commit:
        return Commit(
            **(self._commit_folder(version, commit_number) / _COMMIT_FILE).read_json()
        )

    def _scan(
        self, commit: Commit, condition: str, folder: Location | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add(_COMMIT, "integer")
            .add(_BUCKET, "integer")
        )
        df = self.spark.read.schema(schema).parquet(
            (folder or self.version_folder(commit.version)).path
        )
        return df.filter(condition).drop(_COMMIT, _BUCKET)


def _get_bucket_count(spark: SparkSession) -> int:
    """Return the ``BUCKETS_SETTING`` value, defaulting to the shuffle partition count capped at two per core."""
    default = min(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))
