"""Exponential variogram fitting from pairs of station-hours.

The semivariance of two points at distance d is ``nugget + partial_sill * (1 - exp(-d / reach))``, where ``reach`` is
the range parameter. A single hour has too few pairs and too many spikes for a reliable fit. All hours therefore
share one shape, fitted to their pooled pairs after normalizing each hour to the same mean, and each hour gets its
own sill. Each station is paired with its nearest neighbours and with one randomly sampled station, so the number
of pairs grows linearly with the number of station-hours.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.geo import squared_distance
from hazegrid.primitives.execution import join_group_stats, materialize
from hazegrid.session import max_group_rows

# Smallest lag in degrees. With two lag bins per doubling of distance, fewer than 40 bins cover the globe.
_MIN_LAG = 1e-3

# Grid search values. A nugget share of at least 0.01 allows co-located stations to report different values.
_NUGGET_SHARES = np.linspace(0.01, 0.99, 99)
_REACHES = np.geomspace(_MIN_LAG, 100, 101)


class VariogramShape(NamedTuple):
    """Parameters of a variogram normalized to a sill of one."""

    nugget_share: float
    reach: float


def fit_variograms(station_hours: DataFrame) -> DataFrame:
    """Fit a variogram per ``hour`` and return its ``nugget``, ``partial_sill`` and ``reach``, all positive.

    ``station_hours`` must include coordinates and ``neighbours``. Each hour's sill is fitted to the neighbour pairs,
    since predictions depend on those. Hours with identical values at all stations, or with only one station, fall
    back to the geometric mean of the fitted sills.
    """
    lag = F.floor(F.log2(F.greatest("squared_distance", F.lit(_MIN_LAG**2)))).alias(
        "lag"
    )
    lag_bins = (
        _pairs(station_hours)
        .groupBy("hour", "near", lag)
        .agg(
            F.count("*").alias("pairs"),
            F.expr("avg(sqrt(squared_distance)) AS distance"),
            F.expr("sum(difference * difference) / 2 AS total"),
        )
    )
    lag_bins = materialize(lag_bins)
    scaled = lag_bins.selectExpr(
        "*", "try_divide(total, (sum(total) OVER (PARTITION BY hour))) AS share"
    )
    pooled = (
        scaled.selectExpr(
            "*", "share * sum(pairs) OVER (PARTITION BY hour) AS relative"
        )
        .dropna()
        .groupBy("lag")
    )
    pair_count = F.sum("pairs")
    empirical = pooled.agg(
        F.expr("sum(distance * pairs)") / pair_count,
        F.sum("relative") / pair_count,
        pair_count,
    )
    nugget, reach = fit_shape(
        *np.array(sorted(empirical.collect()), float).reshape(-1, 4).T[1:]
    )

    expected = F.col("pairs") * (1 - (1 - nugget) * F.exp(-F.col("distance") / reach))
    sills = (
        lag_bins.filter("near")
        .groupBy("hour")
        .agg((F.sum("total") / F.sum(expected)).alias("sill"))
        .filter("sill > 0")
    )
    hours = station_hours.select("hour").distinct().join(sills, "hour", "left")
    sill = F.coalesce("sill", "typical", F.lit(1.0))
    parameters = {
        "nugget": nugget * sill,
        "partial_sill": (1 - nugget) * sill,
        "reach": F.lit(reach),
    }
    fallback_sill = sills.selectExpr("exp(avg(ln(sill))) AS typical")
    return (
        join_group_stats(hours, fallback_sill)
        .withColumns(parameters)
        .select("hour", *parameters)
    )


def fit_shape(
    distances: np.ndarray, semivariances: np.ndarray, pair_counts: np.ndarray
) -> VariogramShape:
    """Fit the variogram shape by grid search, using weighted least squares (Cressie, 1985).

    The chosen shape, once optimally scaled, minimizes the squared relative error weighted by ``pair_counts``.
    Empty input gives no evidence of spatial correlation, so the result is an almost pure nugget model.
    """
    if not len(pair_counts):
        return VariogramShape(float(_NUGGET_SHARES[-1]), 1.0)
    curves = 1 - (1 - _NUGGET_SHARES[:, None, None]) * np.exp(
        -distances / _REACHES[:, None]
    )
    ratios = semivariances / curves
    scores = (ratios @ pair_counts) ** 2 / (ratios**2 @ pair_counts)
    nugget_idx, reach_idx = np.unravel_index(scores.round(6).argmax(), scores.shape)
    return VariogramShape(float(_NUGGET_SHARES[nugget_idx]), float(_REACHES[reach_idx]))


def _pairs(station_hours: DataFrame) -> DataFrame:
    """Return (hour, near, squared_distance, difference) for neighbour pairs and pseudo-random station pairs."""
    neighbour_pairs = station_hours.selectExpr(
        "hour", "value", "explode(neighbours) AS other"
    ).selectExpr(
        "hour",
        "true AS near",
        "other.squared_distance",
        "other.value - value AS difference",
    )
    station_count = station_hours.select("location_id").distinct().count()
    bucket_count = math.ceil(
        (station_count + 1) / max_group_rows(station_hours.sparkSession)
    )
    row_hash = F.xxhash64("hour", "location_id")
    window = Window.partitionBy("hour", F.pmod(row_hash, F.lit(bucket_count))).orderBy(
        row_hash
    )
    paired = station_hours.withColumn(
        "other", F.lag(F.struct("lat", "lon", "value")).over(window)
    )
    distance_sq = squared_distance(F.col("other.lat"), F.col("other.lon"))
    random_pairs = paired.filter("other IS NOT NULL").select(
        "hour", F.lit(False), distance_sq, F.expr("other.value - value")
    )
    return neighbour_pairs.union(random_pairs)
