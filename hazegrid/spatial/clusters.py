"""Spatial clustering of stations with k-means.

MLlib's k-means samples its initial centres per partition, so its result depends on the partitioning,
and it may return fewer clusters than requested. This module runs Lloyd's algorithm as Spark aggregations with
a deterministic initialization that depends only on the data, and never returns an empty cluster.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.vocabulary import constant
from hazegrid.operators.stations import station_points
from hazegrid.primitives.execution import materialize
from hazegrid.spatial.regions import pooled_statistics

Point = tuple[float, float]

CLUSTERS = 8

# Convergence tolerance: the maximum distance, in degrees, between a centre and the mean of its members.
CONVERGED_WITHIN = 0.002
MAX_PASSES = 1000

# Initialization settings: tiles per side of the density grid, and the number of k-means++ restarts.
_MAP_SIDE = 64
_START_ATTEMPTS = 10

# Aggregate as decimals so the result does not depend on task completion order.
_MEAN_POINT = "struct(double(avg(decimal_lat)) AS lat, double(avg(decimal_lon)) AS lon)"


def cluster_stations(stations: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Assign a ``cluster_id`` and cluster centre to each station that has coordinates."""
    points = materialize(station_points(stations))
    centres = find_centres(points, k)
    assignments = points.withColumn("cluster_id", _nearest_centre(centres))
    return assignments.withColumn(
        "centre", F.get(constant(centres, "array<array<double>>"), "cluster_id")
    ).selectExpr(
        "location_id",
        "lat AS latitude",
        "lon AS longitude",
        "cluster_id",
        "centre[0] AS centre_lat",
        "centre[1] AS centre_lon",
    )


def cluster_statistics(
    feed: DataFrame,
    stations: DataFrame,
    parameters: tuple[str, ...] = ("pm25", "no2"),
    k: int = CLUSTERS,
) -> DataFrame:
    """Return the centre, station count and summary statistics of the readings for each cluster and parameter."""
    assignments = cluster_stations(stations, k)
    clusters = assignments.groupBy("cluster_id", "centre_lat", "centre_lon").agg(
        F.count("*").alias("station_count")
    )
    statistics = pooled_statistics(feed, assignments, "cluster_id", parameters).drop(
        "station_count"
    )
    cluster_parameters = clusters.withColumn(
        "parameter", F.explode(F.lit(list(parameters)))
    )
    return cluster_parameters.join(
        statistics, ["cluster_id", "parameter"], "left"
    ).selectExpr(
        "cluster_id",
        "parameter",
        "centre_lat",
        "centre_lon",
        "station_count",
        "coalesce(reading_count, 0) AS reading_count",
        "mean_value",
        "median_value",
        "stddev_value",
    )


def find_centres(points: DataFrame, k: int) -> list[Point]:
    """Return k cluster centres for the (lat, lon) points, or one per distinct point if there are fewer than k."""
    points = points.selectExpr(
        "lat",
        "lon",
        *(f"CAST({a} AS decimal(18, 12)) AS decimal_{a}" for a in ("lat", "lon")),
    )
    if not (centres := _initial_centres(points, k)):
        return []
    for _ in range(MAX_PASSES):
        clusters = points.groupBy(_nearest_centre(centres).alias("cluster_id")).agg(
            F.expr(f"{_MEAN_POINT} AS mean"),
            F.min(F.struct("lat", "lon")).alias("first"),
            F.max(F.struct("lat", "lon")).alias("last"),
        )
        clusters = sorted(clusters.collect())
        means = [
            tuple(cluster.first if cluster.first == cluster.last else cluster.mean)
            for cluster in clusters
        ]
        splittable = [
            index
            for index, cluster in enumerate(clusters)
            if cluster.first != cluster.last
        ]
        if len(clusters) < k and splittable:
            split_idx = max(
                splittable,
                key=lambda index: math.dist(
                    clusters[index].first, clusters[index].last
                ),
            )
            means[split_idx : split_idx + 1] = [
                tuple(clusters[split_idx].first),
                tuple(clusters[split_idx].last),
            ]
        elif (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) <= CONVERGED_WITHIN
        ):
            return centres
        centres = means
    raise RuntimeError(
        f"The cluster centres were still moving after {MAX_PASSES} passes."
    )


def _nearest_centre(centres: Sequence[Point]) -> Column:
    """Return the index of the centre nearest to each row's point, breaking ties by lowest index."""
    distances = (
        ", ".join(
            f"pow(lat - ({lat!r}d), 2) + pow(lon - ({lon!r}d), 2)"
            for lat, lon in centres
        )
        or "0"
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )


def _initial_centres(points: DataFrame, k: int) -> list[Point]:
    """Fit initial centres on a coarse density grid to reduce the number of iterations over the full dataset."""
    extent = points.selectExpr(
        "greatest(max(lat) - min(lat), max(lon) - min(lon))"
    ).first()[0]
    if extent is None:
        return []
    tile_size = max(extent, CONVERGED_WITHIN) / _MAP_SIDE
    density = points.groupBy(
        F.floor(F.col("lat") / tile_size), F.floor(F.col("lon") / tile_size)
    )
    tiles = sorted(
        density.agg(
            F.expr(f"{_MEAN_POINT} AS mean"), F.count("*").alias("weight")
        ).collect()
    )
    tile_means = np.array([tile.mean for tile in tiles])
    weights = np.array([tile.weight for tile in tiles], float)
    rng = np.random.default_rng(0)
    return min(
        _run_weighted_kmeans(tile_means, weights, min(k, len(tiles)), rng)
        for _ in range(_START_ATTEMPTS)
    )[1]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[Point]]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres[None]) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, 2)), weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    cost = np.inf
    while (new_cost := weights @ squared_distances(centres).min(axis=1)) < cost:
        cost, labels = new_cost, squared_distances(centres).argmin(axis=1)
        centres = np.array(
            [
                np.average(points[labels == c], 0, weights[labels == c])
                for c in np.unique(labels)
            ]
        )
    return cost, sorted(map(tuple, centres.tolist()))
