"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree recursively bisects the vectors along random directions. A vector close to a split is assigned to both
children, so a single split rarely separates similar vectors. Deeper trees and denser data separate more pairs, so trees
are added until the target recall is met. Vectors that share a leaf are compared exactly, and the resulting links are
merged into connected components.

Splits cannot break up a large cluster of near-duplicates. Such a cluster is covered by a *ball* small enough that the
triangle inequality guarantees all its members link. In the leaves, they are only compared with vectors outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import list_array, lengths_to_offsets, run_start_mask, mix64
from starloom.llm.corpus import read_table
from starloom.llm.tiles import (
    label_components,
    map_tiles,
    pair_mask,
    replicate_to_tiles,
)
from starloom.operators.joins import lookup_join, measured
from starloom.storage.scratch import materialize, short_lived_shuffles
from starloom.workers import ship_library

_COSINE_THRESHOLD = 0.98
_MIN_SAMPLE_PER_SPLIT = 16
_MIN_SAMPLE_PER_BALL = 8
# Safety margin, well above the floating-point error of a cosine similarity.
_BALL_MARGIN = 1e-9
# Minimum spill margin, as a fraction of the maximum link distance. A wider margin means fewer trees but larger leaves.
_MIN_MARGIN = 0.15
_MIN_TREES = 10
_TREES_PER_PASS = 2
_BLOCK_ROWS = 512


def embedding_components(
    vectors: DataFrame,
    threshold: float = _COSINE_THRESHOLD,
    trees: int | None = None,
    leaf_size: int = 1024,
    spill: float = 0.06,
    sample_size: int = 4096,
    seed: int = 0,
    recall: float = 0.999,
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows, linking those with equal labels and cosine similarity >= ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (number of links to other rows), ``component_id`` (minimum id in its
    connected component) and ``kept`` (whether the row has that id). There are no false positives. Unless ``trees`` is
    set, the forest is sized to achieve ``recall`` for pairs exactly at the threshold; closer pairs have higher recall.
    ``spill`` is the margin around a split, in standard deviations, within which a vector goes to both children. Even
    with low variance, the margin is at least a fixed fraction of the maximum link distance. Splits and balls are
    fitted, and recall is estimated, on a sample of at most ``sample_size`` vectors of the most common dimension, but
    every vector is indexed. A leaf that exceeds ``leaf_size`` is still compared in full, in tiles.

    A vector has no links if its label is null, or if it is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions never link. Duplicate rows link with each other. A null id never identifies a
    component and is never kept. Other columns are ignored; empty input returns no rows.
    """
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie strictly between 0 and 1, not {recall}")
    spark = vectors.sparkSession
    ship_library(spark)
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    # Deduplicate identical (label, embedding) rows into one node, keyed by a 128-bit hash.
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", "embedding")), 16, "0")
        for salt in range(2)
    )
    rows = vectors.select(
        "vec_id",
        "label",
        "embedding",
        F.when(is_valid, F.unhex(F.concat(*hash_parts))).alias("node"),
    )

    with short_lived_shuffles(spark):
        nodes = rows.filter(F.isnotnull("node")).groupBy("node", "label", "embedding")
        nodes = materialize(
            nodes.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        )
        forest, balls = _fit_index(
            nodes, threshold, trees, leaf_size, spill, sample_size, seed, recall
        )
        members = _assign_groups(nodes, forest, balls)
        num_passes = math.ceil(len(forest.splits) / _TREES_PER_PASS)
        links = _links_within_leaves(
            members.filter("group >= 0"), threshold, leaf_size, num_passes
        )
        links = links.union(_links_within_balls(members.filter("group < 0")))

        counts = links.select("node", "links").union(
            nodes.select("node", F.col("copies") - 1)
        )
        counts = (
            counts.groupBy("node")
            .agg(F.sum("links").alias("n_links"))
            .filter("n_links > 0")
        )
        components = label_components(
            nodes.select("node", "first_id").join(counts, "node"),
            links.select("node", "root"),
        )
        labelled = lookup_join(
            rows.select("vec_id", "node"), measured(components), "node"
        )
    component_id = F.coalesce("component_id", "vec_id")
    return labelled.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings transitively at cosine similarity >= 0.98, marking one per cluster as kept."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


@dataclass(frozen=True)
class ProjectionForest:
    """Random-projection trees with one direction per level, so a single matrix product computes all projections.

    ``splits[tree, level, node]`` is the sample median in that node. At levels with too few samples per node, a node
    reuses the medians of its deepest fitted ancestor, which keeps the forest small at any depth.
    """

    seed: int
    splits: np.ndarray
    margins: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        trees: int,
        depth: int,
        spill: float,
        seed: int,
        threshold: float = _COSINE_THRESHOLD,
    ) -> ProjectionForest:
        """Fit the splits to a sample of unit vectors. If it is too small, all splits pass through the origin."""
        fitted_levels = min((len(sample) // _MIN_SAMPLE_PER_SPLIT).bit_length(), depth)
        splits = np.zeros((trees, depth, 1 << max(fitted_levels - 1, 0)))
        min_margin = _MIN_MARGIN * _cosine_to_distance(threshold)
        forest = cls(
            seed, splits, np.full((trees, depth), max(float(spill), min_margin))
        )
        if not fitted_levels:
            return forest
        projections = forest._project(sample)
        forest.margins[:] = np.maximum(spill * projections.std(axis=0), min_margin)
        for tree in range(trees):
            nodes = [projections[:, tree]]
            for level in range(fitted_levels):
                medians = [np.median(node[:, level:], axis=0) for node in nodes]
                splits[tree, level:, : len(nodes)] = np.transpose(medians)
                nodes = [
                    child
                    for node in nodes
                    for child in np.array_split(node[np.argsort(node[:, level])], 2)
                ]
        return forest

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        probes: np.ndarray,
        recall: float,
        depth: int,
        spill: float,
        seed: int,
        threshold: float = _COSINE_THRESHOLD,
    ) -> ProjectionForest:
        """Refit with more trees until the forest achieves ``recall`` for pairs at the threshold around ``probes``."""
        trees = _MIN_TREES
        while True:
            forest = cls.fit(sample, trees, depth, spill, seed, threshold)
            miss_rate = forest.missed(probes, threshold)
            if miss_rate <= 1 - recall:
                return forest
            # The miss rate decays roughly exponentially with the tree count, but extrapolating is unreliable near 1.
            trees = (
                math.floor(
                    trees
                    * math.log(1 - recall)
                    / math.log(min(miss_rate, 1 - recall / 2))
                )
                + 1
            )

    def missed(self, probes: np.ndarray, threshold: float) -> float:
        """Estimate the fraction of pairs at this cosine similarity, centred on the probes, that every tree separates.

        A pair stays on its midpoint's side of a split unless one endpoint lies beyond the margin on the other side.
        Along a random direction, the gap between the endpoints is Gaussian with their distance as standard deviation.
        """
        trees, depth, _ = self.splits.shape
        if not (len(probes) and _cosine_to_distance(threshold)):
            return 0.0
        erfc = np.vectorize(math.erfc, otypes=[float])
        expected_misses = 0.0
        for start in range(0, len(probes), _BLOCK_ROWS):
            projections = self._project(probes[start : start + _BLOCK_ROWS])
            node = np.zeros((len(projections), trees), int)
            collision_prob = np.ones((len(projections), trees))
            for level in range(depth):
                offset = projections[:, :, level] - self._split(
                    np.arange(trees), level, node
                )
                collision_prob *= 1 - erfc(
                    math.sqrt(2)
                    * (abs(offset) + self.margins[:, level])
                    / _cosine_to_distance(threshold)
                )
                node = 2 * node + (offset > 0)
            expected_misses += (1 - collision_prob).prod(axis=1).sum()
        return expected_misses / len(probes)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, leaf) assignments for the unit vectors. Leaf ids are unique across the forest."""
        trees, depth, _ = self.splits.shape
        projections = self._project(vectors)
        row, tree = np.divmod(np.arange(len(vectors) * trees), trees)
        node = np.zeros_like(row)
        for level in range(depth):
            offset = projections[row, tree, level] - self._split(tree, level, node)
            margin = self.margins[tree, level]
            side, path_idx = np.nonzero([offset <= margin, offset > -margin])
            row = row[path_idx]
            tree = tree[path_idx]
            node = 2 * node[path_idx] + side
        return row, tree << depth | node

    def _split(self, tree: np.ndarray, level: int, node: np.ndarray) -> np.ndarray:
        ancestor = node >> max(level + 1 - self.splits.shape[2].bit_length(), 0)
        return self.splits[tree, level, ancestor]

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        directions = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.margins.size)
        )
        return (vectors @ directions).reshape(len(vectors), *self.margins.shape)


@dataclass(frozen=True)
class BallIndex:
    """Balls of unit vectors around ``centres``, with an angular radius of half the angle that ``threshold`` allows."""

    centres: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, representatives: np.ndarray, threshold: float
    ) -> BallIndex:
        """Place a ball at the centroid of each large group of sample vectors that share a representative."""
        large_clusters = np.flatnonzero(
            np.bincount(representatives) >= _MIN_SAMPLE_PER_BALL
        )
        sums = (large_clusters[:, None] == representatives) @ sample
        return cls(sums / np.linalg.norm(sums, axis=1, keepdims=True), threshold)

    def holding(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unit vectors that lie in a ball, and the first matching ball for each."""
        centres = (
            self.centres if self.centres.shape[1] == vectors.shape[1] else vectors[:0]
        )
        rows, balls = np.nonzero(
            vectors @ centres.T >= math.sqrt((1 + self.threshold) / 2) + _BALL_MARGIN
        )
        is_first = run_start_mask(rows)
        return rows[is_first], balls[is_first]


def _cosine_to_distance(threshold: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return math.sqrt(2 * max(1 - threshold, 0))


def _fit_index(
    nodes: DataFrame,
    threshold: float,
    trees: int | None,
    leaf_size: int,
    spill: float,
    sample_size: int,
    seed: int,
    recall: float,
) -> tuple[ProjectionForest, BallIndex]:
    count = nodes.count()
    depth = (max(count - 1, 0) // leaf_size).bit_length()
    sample_df = nodes.filter(
        F.pmod(F.xxhash64("node"), F.lit(max(count, 1))) < 2 * sample_size
    ).select("node", "embedding")
    sample = (
        sample_df.orderBy("node")
        .limit(sample_size if depth else 0)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = max(
        (vectors for _, vectors in _iter_unit_vectors(sample)),
        key=len,
        default=np.zeros((0, 1)),
    )
    representatives = np.arange(len(sample))
    for start in range(0, len(sample), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        prior_match = np.tril(sample[block] @ sample.T >= threshold, start - 1)
        representatives[block] = np.where(
            prior_match.any(axis=1), prior_match.argmax(axis=1), representatives[block]
        )
    # Drop near-duplicates. Otherwise a large cluster would dominate every median and spill at every level.
    deduplicated = sample[representatives == np.arange(len(sample))]
    if trees is None:
        forest = ProjectionForest.grow(
            deduplicated, sample, recall, depth, spill, seed, threshold
        )
    else:
        forest = ProjectionForest.fit(
            deduplicated, trees, depth, spill, seed, threshold
        )
    return forest, BallIndex.fit(sample, representatives, threshold)


def _assign_groups(
    nodes: DataFrame, forest: ProjectionForest, balls: BallIndex
) -> DataFrame:
    """Return one row per node and ``group``: a leaf or, if negative, a ball. Both are keyed by label and dimension."""

    @F.arrow_udf("array<long>")
    def compute_groups(embeddings: pa.Array, blocking_keys: pa.Array) -> pa.Array:
        assignments = []
        for rows, vectors in _iter_unit_vectors(embeddings):
            for start in range(0, len(rows), _BLOCK_ROWS):
                block = vectors[start : start + _BLOCK_ROWS]
                (leaf_rows, leaf_ids), (ball_rows, ball_ids) = forest.leaves(
                    block
                ), balls.holding(block)
                assignments += [
                    [rows[start + leaf_rows], leaf_ids],
                    [rows[start + ball_rows], ~ball_ids],
                ]
        rows, group_ids = np.concatenate(assignments, axis=1)
        keys = (
            mix64((blocking_keys.to_numpy()[rows] + group_ids).view(np.uint64)) >> 1
        ).view(np.int64)
        keys = np.where(group_ids < 0, ~keys, keys)
        return list_array(
            lengths_to_offsets(np.bincount(rows)), keys[np.argsort(rows, kind="stable")]
        )

    blocking_key = F.xxhash64("label", F.size("embedding"))
    assigned = materialize(
        nodes.select(
            "node",
            "copies",
            "embedding",
            compute_groups("embedding", blocking_key).alias("groups"),
        )
    )
    return assigned.withColumn("group", F.explode("groups"))


def _links_within_balls(members: DataFrame) -> DataFrame:
    """Derive link counts from ball sizes. Ball keys sort before leaf keys, so no leaf counts these pairs again."""
    ball_stats = members.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("everyone")
    )
    joined = lookup_join(
        members.select("group", "node", "copies"),
        measured(ball_stats),
        "group",
        "inner",
    )
    return joined.select(
        "node", "root", (F.col("everyone") - F.col("copies")).alias("links")
    )


def _links_within_leaves(
    members: DataFrame, threshold: float, leaf_size: int, num_passes: int
) -> DataFrame:
    """Find the links within each leaf, in several passes so that no shuffle holds every tree's copy of every vector.

    A cluster larger than ``leaf_size`` produces an oversized leaf in every tree. Its internal pairs are compared only
    in the leaf with the lowest key, and not at all if they share a ball.
    """
    min_leaf = F.array_min(F.filter("groups", lambda group: group >= 0))
    lowest_groups = F.explode(
        F.array_distinct(F.array(F.array_min("groups"), min_leaf))
    )
    overlaps = (
        members.withColumn("met_in", lowest_groups).groupBy("group", "met_in").count()
    )
    overlaps = overlaps.filter(
        (F.col("count") > leaf_size) & (F.col("met_in") < F.col("group"))
    )
    overlaps = materialize(
        overlaps.groupBy("group").agg(F.max_by("met_in", "count").alias("met_in"))
    )
    is_active = ~F.array_contains("groups", F.col("met_in")).eqNullSafe(True)

    def run_pass(pass_idx: int) -> DataFrame:
        batch = lookup_join(
            members.filter(F.pmod("group", F.lit(num_passes)) == pass_idx),
            overlaps,
            "group",
        )
        tiles = replicate_to_tiles(batch, "node", F.lit(2 * leaf_size), is_active)
        return materialize(
            map_tiles(
                tiles,
                partial(_compare_tile, threshold),
                "node binary, root binary, links long",
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each linked member's count of linked rows and minimum connected node, over the pairs this tile owns."""
    tile = tile.sort_by("node")
    rows, columns, links = pair_mask(tile)
    vectors = _rescale_vectors(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    for start in range(0, len(rows), _BLOCK_ROWS):
        block = rows[start : start + _BLOCK_ROWS]
        cosines = (
            vectors[block] @ vectors[columns].T / np.outer(norms[block], norms[columns])
        )
        links[start : start + _BLOCK_ROWS] &= cosines >= threshold
    row_mask = links.any(axis=1)
    column_mask = links.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    links = links[row_mask][:, column_mask]
    if links.size:
        links &= ~_shares_lower_group(tile, rows, columns)

    copies = tile["copies"].to_numpy()
    counts = np.zeros(tile.num_rows, np.int64)
    counts[rows] += links @ copies[columns]
    counts[columns] += copies[rows] @ links
    linked = np.flatnonzero(counts)
    roots = _min_connected_members(links, rows, columns, tile.num_rows)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "links": counts[linked],
        }
    )


def _shares_lower_group(
    tile: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that also share a group with a lower key.

    Counting each pair only in its lowest shared group deduplicates links without materializing them.
    """
    groups = tile["groups"].combine_chunks()
    member_idx = pc.list_parent_indices(groups).to_numpy()
    keys = groups.flatten().to_numpy()
    is_lower = keys < tile["group"][0].as_py()
    _, group_idx, group_sizes = np.unique(
        keys[is_lower], return_inverse=True, return_counts=True
    )
    is_shared = group_sizes[group_idx] > 1
    member_idx = member_idx[is_lower][is_shared]
    group_idx = np.cumsum(group_sizes > 1)[group_idx[is_shared]] - 1
    shares_group = np.zeros((len(rows), len(columns)), bool)
    for block in np.unique(group_idx // _BLOCK_ROWS):
        in_block = group_idx // _BLOCK_ROWS == block
        membership = np.zeros(
            (tile.num_rows, group_idx[in_block].max() % _BLOCK_ROWS + 1), np.float32
        )
        membership[member_idx[in_block], group_idx[in_block] % _BLOCK_ROWS] = 1
        shares_group |= membership[rows] @ membership[columns].T > 0
    return shares_group


def _min_connected_members(
    links: np.ndarray, rows: np.ndarray, columns: np.ndarray, count: int
) -> np.ndarray:
    """Label each of ``count`` members with the minimum index in its connected component, given an adjacency matrix."""
    roots = np.arange(count, dtype=np.int32)
    prev = None
    while not np.array_equal(roots, prev):
        prev = roots.copy()
        np.minimum.at(
            roots,
            prev[rows],
            np.where(links, prev[columns], count).min(axis=1, initial=count),
        )
        np.minimum.at(
            roots,
            prev[columns],
            np.where(links, prev[rows, None], count).min(axis=0, initial=count),
        )
        roots = roots[roots]
    return roots


def _iter_unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of L2-normalised vectors for each distinct embedding dimension."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for rows in (np.flatnonzero(lengths == length) for length in np.unique(lengths)):
        vectors = _rescale_vectors(embeddings.take(rows))
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Return float64 vectors scaled so that squaring cannot overflow, using powers of two to avoid rounding error."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
