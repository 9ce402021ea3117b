"""An exact Jaccard self-join on word shingles, using size-banded tiles, bitmap filtering and sorted-array intersection.

1. Each distinct text is one *node*, with a bitmap signature and blocking keys from its rarest shingles and a size band.
2. The minimum node for a key is its leader, and all nodes with the same leader and band form a group. Linked nodes
   share a key and therefore a group, while near-duplicates, which share dozens of keys, are compared only a few times.
3. Groups are partitioned into tiles, where signature popcounts give an upper bound on each pair's overlap.
4. Only the remaining candidates are joined with their shingle sets and verified by exact intersection.

No step introduces false negatives. Shingles are compared by 64-bit hashes.

All functions here match on ``doc_id`` and ``text`` only, and never truncate texts. Words are split on ASCII whitespace,
with A to Z lowercased. A text with fewer than ``width`` words is one shingle; a null or empty text has no shingles and
no links. Rows are linked by text, so repeated rows are duplicates but rows that only share an id are not. A null id
never identifies a component. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import iter_chunk_slices, map_chunks
from starloom.llm.corpus import read_table, text_digest, sanitise_text
from starloom.llm.memory import release_memory, small_batches
from starloom.llm.shingles import (
    BAND_MASK,
    CORE,
    SKETCH_BITS,
    JaccardThreshold,
    intersection_size,
    shingle_sets,
    sketch_indices,
)
from starloom.llm.tiles import (
    TILE_COLUMNS,
    label_components,
    map_tiles,
    pair_mask,
    replicate_to_tiles,
)
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join, measured, with_group_minimum
from starloom.storage.scratch import materialize, short_lived_shuffles
from starloom.workers import ship_library

STRIP_TEXTS = 512
_STRIP_SHINGLES = 2**20
_SKETCH_SLICES = 256


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    strip_texts: int = STRIP_TEXTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    ``text_id`` is the minimum id among the row's exact duplicates, which is the id that ``jaccard_links`` reports.
    """
    with short_lived_shuffles(docs.sparkSession):
        tables = _SelfJoinTables(docs, width, threshold, strip_texts)
        labels = measured(
            tables.components().select("node", "component_id", "first_id")
        )
        return lookup_join(tables.profiles, labels, "node").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("first_id", "doc_id").alias("text_id"),
        )


def jaccard_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    strip_texts: int = STRIP_TEXTS,
) -> DataFrame:
    """Return all links between distinct texts: each text's minimum id (``left_id <= right_id``) and ``similarity``.

    The link count is quadratic in the size of a near-duplicate cluster; ``jaccard_components`` avoids enumerating them.
    """
    with short_lived_shuffles(docs.sparkSession):
        tables = _SelfJoinTables(docs, width, threshold, strip_texts)
        links = tables.links()
    for endpoint in ("node", "partner"):
        links = links.join(
            tables.nodes.select("node", "first_id").toDF(endpoint, f"{endpoint}_id"),
            endpoint,
        )
    id_cols = ("node_id", "partner_id")
    return links.select(
        F.least(*id_cols).alias("left_id"),
        F.when(
            F.isnotnull(id_cols[0]) & F.isnotnull(id_cols[1]), F.greatest(*id_cols)
        ).alias("right_id"),
        "similarity",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    strip_texts: int = STRIP_TEXTS,
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per connected component, choosing one with the minimum id.

    Rows without words are only deduplicated on exact id and text.
    """
    with short_lived_shuffles(docs.sparkSession):
        tables = _SelfJoinTables(docs, width, threshold, strip_texts)
        representatives = tables.components().filter(
            F.col("first_id").eqNullSafe(F.col("component_id"))
        )
        representatives = (
            representatives.groupBy("root", "first_id").agg(F.min("node")).drop("root")
        )
        keep_keys = (
            tables.profiles.filter("size = 0")
            .select("doc_id", "node")
            .distinct()
            .union(representatives)
        )
        keep_keys = materialize(keep_keys.select(_row_key(F.col("node"))))
    tiebreaker = F.to_json(
        F.struct(*(docs[f"`{name}`"] for name in docs.drop("text").columns))
    )
    rows = docs.select(
        F.struct("*").alias("row"), tiebreaker.alias("others"), _row_key(text_digest())
    )
    return (
        rows.groupBy("key")
        .agg(F.min_by("row", "others").alias("row"))
        .join(keep_keys, "key")
        .select("row.*")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


class _SelfJoinTables:
    """Materialized intermediate tables for the self-join.

    ``profiles`` has one row per document and ``nodes`` one per distinct text with words. ``members`` maps groups to
    nodes, identified by a 64-bit ``handle``; a hash collision only adds the nodes to each other's groups. Every link
    has a group in which at least one of its endpoints has ``is_core`` set.
    """

    def __init__(self, docs: DataFrame, width: int, threshold: float, strip_texts: int):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        ship_library(docs.sparkSession)
        self._width = width
        self._rule = JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
        self._texts = docs.select(
            "doc_id", text_digest().alias("node"), sanitise_text().alias("text")
        )
        max_set_size = F.pow(2, F.col("group").bitwiseAND(BAND_MASK))
        self._strip_size = F.least(
            F.lit(strip_texts), F.ceil(_STRIP_SHINGLES / max_set_size)
        )

        with small_batches(docs.sparkSession):
            self.profiles = materialize(self._profiles())
        nodes = (
            self.profiles.filter("size > 0")
            .groupBy("node", "size", "bitmap")
            .agg(F.min("doc_id").alias("first_id"))
        )
        self.nodes = materialize(nodes)
        self.members = materialize(self._members())

    def components(self) -> DataFrame:
        """Label all nodes with their connected component, as returned by ``label_components``.

        The first pass compares an oversized group against just one of its strips, the pivots. This merges
        near-duplicates into one component, within which further links are redundant. The second pass resolves all
        remaining pairs, starting only from the nodes outside the group's largest component or from its core nodes,
        whichever are fewer.
        """
        strip_counts = self.members.groupBy("group").agg(
            F.ceil(F.count("*") / self._strip_size).alias("strips")
        )
        oversized_groups = materialize(strip_counts.filter("strips > 1"))
        members = lookup_join(self.members, oversized_groups, "group")
        is_pivot = F.isnull("strips") | (
            F.pmod(F.xxhash64("group", "handle"), "strips") == 0
        )
        candidates = self._candidates(members, is_pivot)
        # Fetching shingle sets shuffles all texts, so also prefetch those that the second pass may need.
        oversized_members = members.filter(F.isnotnull("strips")).join(
            self._signatures, "handle"
        )
        sets = materialize(
            self._sets(
                candidates.select("node").union(oversized_members.select("node"))
            )
        )
        links = self._verified(candidates, sets, spanning=True).drop("similarity")
        if not oversized_groups.isEmpty():
            components = connected_components(links)
            candidates = self._candidates(
                self._with_unsettled(members.filter(~is_pivot), components),
                F.col("is_unsettled"),
            )
            links = components.union(
                self._verified(candidates, sets, spanning=True).drop("similarity")
            )
        return label_components(self.nodes.select("node", "first_id"), links)

    def links(self) -> DataFrame:
        """Return all links as ``node``, ``partner`` and ``similarity``."""
        candidates = self._candidates(self.members, F.col("is_core"))
        return self._verified(
            candidates, self._sets(candidates.select("node")), spanning=False
        )

    @property
    def _signatures(self) -> DataFrame:
        return self.nodes.select(
            F.xxhash64("node").alias("handle"), "node", "size", "bitmap"
        )

    def _candidates(self, members: DataFrame, is_active: Column) -> DataFrame:
        """Build tiles for the active members, keeping only the nodes that pass the bitmap filter."""
        tiles = replicate_to_tiles(members, "handle", self._strip_size, is_active).join(
            self._signatures, "handle"
        )
        tiles = tiles.select(*TILE_COLUMNS, "strip", "node", "size", "bitmap")
        return materialize(
            map_tiles(tiles, partial(_filter_candidates, self._rule), tiles.schema)
        )

    def _verified(
        self, candidates: DataFrame, sets: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return the verified links among each tile's candidates; if ``spanning``, only a spanning forest per tile."""
        verify = partial(_verify_candidates, self._rule, spanning)
        schema = "node binary, partner binary, similarity double"
        return materialize(
            map_tiles(candidates.join(sets, "node"), verify, schema).distinct()
        )

    def _profiles(self) -> DataFrame:
        width, rule = self._width, self._rule
        frequency_ranks = self._texts.sparkSession.sparkContext.broadcast(
            _rank_shingle_frequencies(self._texts, width)
        )

        def profile_chunk(texts: pa.Array) -> pa.Array:
            sets = list(shingle_sets(texts, width))
            keys = pa.array(
                [rule.keys(shingles, frequency_ranks.value) for shingles in sets],
                pa.list_(pa.int64()),
            )
            columns = [list(map(len, sets)), list(map(rule.bitmap, sets)), keys]
            return pa.StructArray.from_arrays(columns, ["size", "bitmap", "keys"])

        @F.arrow_udf("size long, bitmap binary, keys array<long>")
        def profile_texts(texts: pa.Array) -> pa.Array:
            return map_chunks(profile_chunk, texts)

        return self._texts.withColumn("profile", profile_texts("text")).select(
            "doc_id", "node", "profile.*"
        )

    def _members(self) -> DataFrame:
        key = F.col("key")
        postings = self.profiles.select(
            F.xxhash64("node").alias("handle"), F.explode("keys").alias("key")
        )
        postings = postings.withColumns(
            {"key": key.bitwiseAND(~CORE), "is_core": key.bitwiseAND(CORE) != 0}
        )
        non_leaders = with_group_minimum(postings, "key", "handle", "leader").filter(
            "handle != leader"
        )
        group = (
            F.col("leader")
            .bitwiseAND(~BAND_MASK)
            .bitwiseOR(key.bitwiseAND(BAND_MASK))
            .alias("group")
        )
        with_leader = F.stack(
            F.lit(2), "handle", "is_core", "leader", F.lit(True)
        ).alias("handle", "is_core")
        members = non_leaders.select(group, with_leader).groupBy("group", "handle")
        return members.agg(F.bool_or("is_core").alias("is_core"))

    def _sets(self, required_nodes: DataFrame) -> DataFrame:
        width = self._width

        @F.arrow_udf("binary")
        def encode_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                (hashes.tobytes() for hashes in shingle_sets(texts, width)),
                pa.binary(),
                size=len(texts),
            )

        # Duplicates are dropped map-side before the shuffle, which the join then reuses.
        texts = (
            self._texts.select("node", "text")
            .dropDuplicates(["node"])
            .join(required_nodes.distinct(), "node")
        )
        return texts.select("node", encode_shingles("text").alias("shingles"))

    def _with_unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        roots = self.nodes.join(components, "node", "left").select(
            F.xxhash64("node"), F.coalesce("root", "node")
        )
        members = materialize(members.join(roots.toDF("handle", "root"), "handle"))
        sizes = members.groupBy("group", "root").agg(
            F.count("*").alias("size"), F.count_if("is_core").alias("core")
        )
        group_stats = sizes.groupBy("group").agg(
            F.max(F.struct("size", "root"))["root"].alias("largest"),
            (F.sum("core") < F.sum("size") - F.max("size")).alias("has_small_core"),
        )
        needs_comparison = F.expr("if(has_small_core, is_core, root != largest)")
        grouped = lookup_join(members, measured(group_stats), "group").groupBy(
            "group", "handle"
        )
        return materialize(
            grouped.agg(F.bool_or(needs_comparison).alias("is_unsettled"))
        )


def _rank_shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Count all documents' shingles in a fixed-size sketch and return each counter's dense rank by frequency."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2**SKETCH_BITS, np.int64)
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                np.add.at(
                    counters,
                    sketch_indices(
                        np.concatenate(list(shingle_sets(batch["text"][rows], width)))
                    ),
                    1,
                )
        release_memory()
        if counters.any():
            yield pa.record_batch(
                {
                    "slice": range(_SKETCH_SLICES),
                    "counts": np.split(counters, _SKETCH_SLICES),
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["counts"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, -1)
                .sum(axis=0)
            )
        yield pa.record_batch({"slice": batch["slice"][:1], "counts": [total]})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "slice long, counts array<long>"
    )
    slices = (
        partial_counts.groupBy("slice")
        .applyInArrow(merge_counts, partial_counts.schema)
        .toArrow()
        .sort_by("slice")
    )
    counters = slices["counts"].combine_chunks().flatten().to_numpy()
    return np.unique(counters, return_inverse=True)[1].astype(np.int64)


def _find_candidate_pairs(
    rule: JaccardThreshold, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in a tile that pass the bitmap filter, with the most likely matches first."""
    rows, columns, is_pair = pair_mask(tile)
    sizes = tile["size"].to_numpy()
    bounds = rule.overlap_bounds(tile["bitmap"].to_pylist(), sizes, rows, columns)
    total_sizes = sizes[rows, None] + sizes[columns]
    pair_idx = np.nonzero(is_pair & rule.reached(bounds, total_sizes))
    order = np.argsort(total_sizes[pair_idx] - 2 * bounds[pair_idx])
    return rows[pair_idx[0][order]], columns[pair_idx[1][order]]


def _filter_candidates(rule: JaccardThreshold, tile: pa.Table) -> pa.Table:
    return tile.take(np.union1d(*_find_candidate_pairs(rule, tile)))


def _verify_candidates(
    rule: JaccardThreshold, spanning: bool, tile: pa.Table
) -> pa.Table:
    # Sort for determinism, so that a retried task chooses the same links.
    tile = tile.sort_by("node")
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    nodes = tile["node"].to_pylist()
    component = np.arange(tile.num_rows)
    links = []
    for a, b in zip(*(side.tolist() for side in _find_candidate_pairs(rule, tile))):
        if component[a] == component[b]:
            continue
        overlap = intersection_size(sets[a], sets[b])
        total_size = len(sets[a]) + len(sets[b])
        if rule.reached(overlap, total_size):
            similarity = overlap / (total_size - overlap)
            links.append(
                {
                    "node": nodes[max(a, b)],
                    "partner": nodes[min(a, b)],
                    "similarity": similarity,
                }
            )
            if spanning:
                component[component == component[a]] = component[b]
    schema = pa.schema(
        {"node": pa.binary(), "partner": pa.binary(), "similarity": pa.float64()}
    )
    return pa.Table.from_pylist(links, schema)


def _row_key(node: Column) -> Column:
    return F.concat(
        node, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    ).alias("key")
