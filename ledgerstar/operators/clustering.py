"""Deterministic k-means that produces the same clusters regardless of partitioning.

Spark's built-in k-means initialises from a random sample of each partition. This version bins the points into a
grid and takes the best of several fits to that bounded histogram as the initial centroids. Lloyd iterations
over the full dataset then only need to confirm or refine them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
)

# Grid cells are a quarter of a standard deviation wide, and outliers are clipped to the outermost cells. With
# 49 cells per feature, the grid is only suitable for a small number of features.
GRID_STEP, GRID_REACH = 0.25, 24
N_INITIALIZATIONS = 8
CONVERGENCE_TOLERANCE = 0.005
MAX_PASSES = 100

# Round results, because the last digits of a floating-point sum depend on summation order.
_DECIMALS = 9


def fit_k_means(df: DataFrame, features: Sequence[str], k: int) -> Column:
    """Fit ``k`` clusters on the standardised ``features`` and return an expression for each row's cluster.

    No cluster is empty if there are at least ``k`` distinct points. ``df`` is scanned several times.
    """
    scaled_features = _standardize_features(df, features)
    bins = [
        greatest(least(F.round(x / GRID_STEP), lit(GRID_REACH)), lit(-GRID_REACH))
        for x in scaled_features
    ]
    histogram = np.array(sorted(map(tuple, df.groupBy(*bins).count().collect())))
    if not len(histogram):
        return lit(0)

    centroids = np.round(
        _init_centroids(histogram[:, :-1] * GRID_STEP, histogram[:, -1], k), _DECIMALS
    )
    prev_centroids = None
    for _ in range(MAX_PASSES):
        nearest = _nearest_centroid(scaled_features, centroids)
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else _nearest_centroid(scaled_features, prev_centroids)["cluster"]
            != nearest["cluster"]
        )
        cluster_stats = df.groupBy(nearest["cluster"].alias("cluster")).agg(
            count("*").alias("size"),
            count_if(is_reassigned).alias("moved"),
            array(*map(avg, scaled_features)).alias("mean"),
            F.max(
                struct(
                    nearest["distance"].alias("distance"),
                    array(*scaled_features).alias("point"),
                )
            ).alias("farthest"),
        )
        cluster_stats = {row.cluster: row for row in cluster_stats.collect()}
        farthest = max(row.farthest for row in cluster_stats.values())
        needs_reseed = len(cluster_stats) < k and farthest.distance > 10**-_DECIMALS
        converged = (
            sum(row.moved for row in cluster_stats.values())
            <= CONVERGENCE_TOLERANCE * histogram[:, -1].sum()
        )
        if converged and not needs_reseed:
            return _nearest_centroid(scaled_features, prev_centroids)["cluster"]
        means = [
            cluster_stats[cluster].mean if cluster in cluster_stats else farthest.point
            for cluster in range(k)
        ]
        prev_centroids = (
            centroids if len(cluster_stats) == k or not needs_reseed else None
        )
        centroids = np.round(means, _DECIMALS)
    raise ArithmeticError(f"the clusters have not settled after {MAX_PASSES} passes")


def _standardize_features(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(*(array(avg(name), stddev_pop(name)) for name in features)).first()
    moments = np.round(np.array(moments, dtype=float), _DECIMALS).tolist()
    return [
        (col(name) - mean) * (1 / stddev if stddev > 0 else 0.0)
        for name, (mean, stddev) in zip(features, moments)
    ]


def _nearest_centroid(
    scaled_features: Sequence[Column], centroids: np.ndarray
) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``cluster`` index."""

    def build_candidate(cluster: int, centroid: list[float]) -> Column:
        distance = reduce(
            add, (F.pow(x - coord, 2) for x, coord in zip(scaled_features, centroid))
        )
        return struct(distance.alias("distance"), lit(cluster).alias("cluster"))

    return array_min(
        array(
            *(
                build_candidate(*indexed_centroid)
                for indexed_centroid in enumerate(centroids.tolist())
            )
        )
    )


def _init_centroids(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ on the grid cells several times and return the centroids with the lowest inertia."""
    rng, fits = np.random.default_rng(0), []

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    for _ in range(N_INITIALIZATIONS):
        centroids, sampling_weights = np.empty((0, cells.shape[1])), weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = (
                weights * squared_distances(centroids).min(axis=1) + 1e-12
            )
        for _ in range(MAX_PASSES):
            member_weights = (
                squared_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            centroids, prev_centroids = (
                np.where(
                    sizes > 0, member_weights @ cells / np.maximum(sizes, 1), centroids
                ),
                centroids,
            )
            if np.array_equal(centroids, prev_centroids):
                break
        fits.append((weights @ squared_distances(centroids).min(axis=1), centroids))
    return min(fits, key=lambda fit: fit[0])[1]
