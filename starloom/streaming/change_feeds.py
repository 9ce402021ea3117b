"""Apply change data capture (CDC) streams to SCD Type 1 and Type 2 tables.

Changes may arrive arbitrarily late, and the result is independent of batching, ordering and replays. Tables are
bucketed by key, so each micro-batch reads and writes only the affected buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.changes import ChangeSpec, current_rows, history
from starloom.operators.joins import lookup_join, measured, distinct_anti_join
from starloom.session import run_in_parallel
from starloom.storage.scratch import materialize
from starloom.storage.tables import Table, Transform
from starloom.streaming.runner import (
    TAG_COLUMN,
    Stream,
    process_available_batches,
    has_tag,
    filter_by_tag,
)

# Suffixes of a target's side tables for rejected and applied changes.
REJECTED = "rejected"
LOG = "log"

# The log's lookup key hash column, and the tag of reverse index entries mapping detail keys to referencing keys.
_FILED_UNDER, _USERS = "filed_under", "users"


@dataclass(frozen=True)
class FeedLink:
    """A foreign key within a unioned stream: ``column`` in ``feed`` references ``detail_key`` in all other feeds."""

    feed: str
    column: str
    detail_key: str


@dataclass(frozen=True)
class Scd2Derivation:
    """Defines how an SCD Type 2 table is derived from change records.

    ``versions(changes)`` builds the table, whose ``keys`` correspond to ``change_keys`` in the change records. A key's
    versions depend on its own changes and, if ``link`` is set, on the detail records they reference.
    """

    versions: Transform
    keys: tuple[str, ...]
    change_keys: tuple[str, ...]
    link: FeedLink | None = None

    def log_entries(self, changes_df: DataFrame) -> DataFrame:
        """Index changes by key hash, adding a key-only reverse index entry for each that references detail records."""
        key_hash = F.xxhash64(*self.change_keys)
        if (link := self.link) is None:
            return changes_df.withColumn(_FILED_UNDER, key_hash)
        tags = F.when(has_tag(link.feed), F.array(TAG_COLUMN, F.lit(_USERS))).otherwise(
            F.array(TAG_COLUMN)
        )
        lookup_hash = F.when(has_tag(link.feed), key_hash).when(
            has_tag(_USERS), F.xxhash64(link.column)
        )
        payload_cols = changes_df.drop(TAG_COLUMN, *self.change_keys).columns
        payload = {name: F.when(~has_tag(_USERS), F.col(name)) for name in payload_cols}
        entries_df = changes_df.withColumn(TAG_COLUMN, F.explode(tags))
        return entries_df.withColumns(
            {
                **payload,
                _FILED_UNDER: lookup_hash.otherwise(F.xxhash64(link.detail_key)),
            }
        )

    def changes_concerned(self, log_table: Table) -> DataFrame:
        """Return all logged changes and detail records for the keys that the latest log commit may affect."""

        def lookup_entries(df: DataFrame, *key_cols: str) -> DataFrame:
            return log_table.having(
                df.dropna(subset=key_cols).select(
                    F.xxhash64(*key_cols).alias(_FILED_UNDER)
                )
            )

        incoming_df = log_table.read_last_commit()
        if (link := self.link) is None:
            return lookup_entries(incoming_df, *self.change_keys)
        is_detail = ~has_tag(link.feed, _USERS)
        referencing_df = filter_by_tag(
            lookup_entries(incoming_df.filter(is_detail), link.detail_key), _USERS
        )
        changes_df = filter_by_tag(
            lookup_entries(
                referencing_df.unionByName(filter_by_tag(incoming_df, link.feed)),
                *self.change_keys,
            ),
            link.feed,
        )
        return changes_df.unionByName(
            lookup_entries(changes_df, link.column).filter(is_detail)
        )


def apply_type1(changes: Stream, target: Table, spec: ChangeSpec) -> Table:
    """Upsert the latest change per key. Changes missing a key or sequence go to the ``rejected`` side table."""

    def process_batch(batch_df: DataFrame, table: Table) -> None:
        reject = partial(table.side(REJECTED).append, batch_df.filter(~spec.applicable))
        run_in_parallel(
            table.spark,
            [reject, partial(table.merge, batch_df, partial(current_rows, spec=spec))],
        )

    return process_available_batches(
        changes, target.bucketed_by(*spec.keys), process_batch
    )


def apply_type2(changes: Stream, target: Table, spec: ChangeSpec) -> Table:
    """Maintain the full history per key. Changes missing a key or sequence go to the ``rejected`` side table."""
    derivation = Scd2Derivation(partial(history, spec=spec), spec.keys, spec.keys)
    return maintain_versions(changes, target, derivation, reject=~spec.applicable)


def maintain_versions(
    changes: Stream,
    target: Table,
    derivation: Scd2Derivation,
    reject: Column | None = None,
) -> Table:
    """Incrementally maintain an SCD Type 2 table, recomputing only the keys affected by each micro-batch.

    Stored versions are not sufficient: a late change can split a version, and the values after the split come from a
    change previously collapsed into it. Changes are therefore also kept in the ``log`` side table. Each batch
    recomputes the history of the affected keys from that log and overwrites only the keys whose history differs.
    This closes, opens, splits, merges and overwrites versions as needed, and duplicate deliveries cause no rewrites.
    """

    def process_batch(batch_df: DataFrame, table: Table) -> None:
        log_table = table.side(LOG).bucketed_by(_FILED_UNDER)
        is_initial_load = table.head() is None
        valid_df = batch_df if reject is None else batch_df.filter(~reject)
        writes = [lambda: log_table.append(derivation.log_entries(valid_df))]
        if reject is not None:
            writes.append(lambda: table.side(REJECTED).append(batch_df.filter(reject)))
        if is_initial_load:
            writes.append(lambda: table.replace(derivation.versions(valid_df)))
        run_in_parallel(table.spark, writes)
        if is_initial_load:
            return
        recomputed_df = materialize(
            derivation.versions(
                derivation.changes_concerned(log_table).drop(_FILED_UNDER)
            )
        )
        changed_keys_df = distinct_anti_join(
            recomputed_df, table.having(recomputed_df.select(*derivation.keys))
        ).select(*derivation.keys)
        table.overwrite_keys(
            lookup_join(
                recomputed_df,
                measured(changed_keys_df.distinct()),
                derivation.keys,
                "left_semi",
            )
        )

    return process_available_batches(
        changes, target.bucketed_by(*derivation.keys), process_batch
    )
