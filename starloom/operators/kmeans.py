"""K-means for low-dimensional data that needs few passes and does not depend on partitioning.

K-means finds only a local optimum, and each restart on the full data costs dozens of passes. Instead, Spark first bins
the points into a fixed-size grid and the restarts run on the weighted cells. The best run seeds Lloyd's algorithm on
all points, which then converges in one or two iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_GRID_CELLS = 40**3
_RESTARTS = 12
_MAX_PASSES = 100
# Clustering has converged when at most this fraction of the points would be reassigned in another iteration.
_CONVERGENCE_TOLERANCE = 0.02


def standardise(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over ``df``; constant features become 0."""
    stats = (
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    )
    # Round the statistics, because the last digits of a floating-point sum depend on row order.
    return [
        (
            (feature - round(mean, 9)) / float(f"{stddev:.8g}")
            if has_variance
            else F.lit(0.0)
        )
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
    ]


def kmeans(df: DataFrame, features: Sequence[Column], k: int) -> Column:
    """Return an expression for each row's cluster ID, 0 to ``k - 1``. All IDs are used given ``k`` distinct points."""
    feature_cols = [f"x{i}" for i in range(len(features))]
    points = df.select(*features).toDF(*feature_cols)
    point = [F.col(name) for name in feature_cols]
    cells = _count_on_grid(points)
    if not cells:
        return F.lit(0)

    centroids = _fit_initial_centroids(
        np.array([cell.mean for cell in cells]),
        np.array([cell.size for cell in cells]),
        k,
    )
    for _ in range(_MAX_PASSES):
        assigned = points.withColumn("cluster", _nearest_centroid(point, centroids))
        extremes = F.min(F.array(*feature_cols)).alias("low"), F.max(
            F.array(*feature_cols)
        ).alias("high")
        clusters = sorted(
            assigned.groupBy("cluster")
            .agg(*_size_and_mean(feature_cols), *extremes)
            .collect()
        )
        new_centroids = [cluster.mean for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.low != cluster.high]
        if len(clusters) < k and splittable:
            largest = max(splittable, key=lambda cluster: cluster.size)
            new_centroids = [
                cluster.mean for cluster in clusters if cluster is not largest
            ] + [largest.low, largest.high]
        else:
            is_reassigned = (
                F.col("cluster")
                != F.lit([cluster.cluster for cluster in clusters])[
                    _nearest_centroid(point, new_centroids)
                ]
            )
            if (
                assigned.agg(F.sum(is_reassigned.cast("int")) / F.count("*")).first()[0]
                <= _CONVERGENCE_TOLERANCE
            ):
                return _nearest_centroid(features, centroids)
        centroids = new_centroids
    raise RuntimeError(f"k-means did not settle in {_MAX_PASSES} passes")


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    squared_distances = (
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    )
    return F.array_min(
        F.arrays_zip(
            F.array(*squared_distances),
            F.lit(list(range(len(centroids)))).alias("centre"),
        )
    )["centre"]


def _size_and_mean(feature_cols: Sequence[str]) -> tuple[Column, Column]:
    # Cast to decimal so that the sum does not depend on row order.
    means = (
        F.avg(F.col(name).cast("decimal(18,10)")).cast("double")
        for name in feature_cols
    )
    return F.count("*").alias("size"), F.array(*means).alias("mean")


def _count_on_grid(points: DataFrame) -> list[Row]:
    """Collect the size and mean of each non-empty grid cell: at most ``_GRID_CELLS`` rows for any input size."""
    feature_cols = points.columns
    max_bin = int(_GRID_CELLS ** (1 / len(feature_cols))) - 1
    bounds = points.agg(
        *(
            F.array(F.zeroifnull(F.min(name)), F.zeroifnull(F.max(name)))
            for name in feature_cols
        )
    ).first()
    bin_indices = (
        F.floor((F.col(name) - low) / (high - low or 1) * max_bin)
        for name, (low, high) in zip(feature_cols, bounds)
    )
    return sorted(
        points.groupBy(*bin_indices).agg(*_size_and_mean(feature_cols)).collect()
    )


def _fit_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from several weighted k-means++ runs over the grid cells."""
    rng = np.random.default_rng(0)

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum((x[:, None] - c) ** 2 for x, c in zip(cells.T, centroids.T))

    def fit_once() -> tuple[float, list[list[float]]]:
        centroids = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while (
            len(centroids) < k
            and (
                costs := compute_squared_distances(centroids).min(axis=1) * weights
            ).any()
        ):
            centroids = np.vstack(
                [centroids, cells[rng.choice(len(cells), p=costs / costs.sum())]]
            )
        for _ in range(_MAX_PASSES):
            labels = compute_squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            previous = centroids
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(previous, centroids):
                break
        return float(
            compute_squared_distances(centroids).min(axis=1) @ weights
        ), sorted(centroids.tolist())

    return min(fit_once() for _ in range(_RESTARTS))[1]
