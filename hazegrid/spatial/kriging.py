"""Local ordinary kriging: point estimates with their error variance.

Unlike inverse distance weighting, kriging downweights clustered stations and accounts for measurement noise. Each
point is estimated from a few nearest stations found by the neighbour joins, so the linear systems are small and a
task solves thousands of them in one batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.primitives.execution import prepare_lookup_table
from hazegrid.spatial.grid import CELL, CITY_GRID, NEIGHBOURS, Grid, cell_neighbours
from hazegrid.spatial.neighbours import inverse_distance_mean

KRIGING_NEIGHBOURS = 8
VARIOGRAM = ["nugget", "partial_sill", "reach"]

_STATION_FIELDS = ["value", "station_lat", "station_lon"]


def kriging_estimate() -> Column:
    """Compute a struct of ``value`` and ``variance`` from a row's ``VARIOGRAM`` columns and non-empty ``neighbours``.

    The nugget applies between any two points, even co-located ones, so the variance is that of a new measurement.
    Estimates are not clipped and can fall outside the range of the neighbours' values.
    """
    return F.arrow_udf(_solve_kriging, "value double, variance double")(
        "neighbours", *VARIOGRAM
    )


def krige_grid(
    station_hours: DataFrame,
    grid_stations: DataFrame,
    variograms: DataFrame,
    grid: Grid = CITY_GRID,
    k: int = KRIGING_NEIGHBOURS,
) -> DataFrame:
    """Estimate each cell per ``hour`` from its k nearest stations, including the station count and variogram used."""
    values = station_hours.withColumnsRenamed(
        {"lat": "station_lat", "lon": "station_lon"}
    )
    cells = cell_neighbours(values, grid_stations, ["hour"], grid, k, _STATION_FIELDS)
    estimates = cells.join(prepare_lookup_table(variograms), "hour").withColumn(
        "estimate", kriging_estimate()
    )
    return estimates.selectExpr(
        "hour", *CELL, "estimate.*", "size(neighbours) AS station_count", *VARIOGRAM
    )


def leave_one_out_predictions(
    station_neighbours: DataFrame, variograms: DataFrame
) -> DataFrame:
    """Predict ``value`` and ``variance`` for each station-hour with ``neighbours``, alongside its ``actual`` value."""
    joined_df = station_neighbours.filter("size(neighbours) > 0").join(
        prepare_lookup_table(variograms), "hour"
    )
    estimates = joined_df.withColumn("estimate", kriging_estimate())
    return estimates.selectExpr(
        "location_id", "hour", "neighbours", "value AS actual", "estimate.*"
    )


def leave_one_out_errors(
    station_neighbours: DataFrame, variograms: DataFrame
) -> DataFrame:
    """Return one row of leave-one-out error metrics for kriging and inverse distance weighting.

    The variances are well calibrated when ``kriging_mse`` is close to ``mean_variance``.
    """
    predictions = leave_one_out_predictions(station_neighbours, variograms)
    return predictions.withColumn(
        "weighted", inverse_distance_mean(NEIGHBOURS)
    ).selectExpr(
        "count(*) AS predictions",
        "avg(pow(value - actual, 2)) AS kriging_mse",
        "avg(variance) AS mean_variance",
        "avg(pow(weighted - actual, 2)) AS inverse_distance_mse",
        "avg(abs(value - actual)) AS kriging_mae",
        "avg(abs(weighted - actual)) AS inverse_distance_mae",
    )


def _solve_kriging(
    neighbours: pa.Array, nugget: pa.Array, partial_sill: pa.Array, reach: pa.Array
) -> pa.Array:
    sizes = pc.list_value_length(neighbours).to_numpy()
    flat_neighbours = pc.list_flatten(neighbours)
    fields = [
        flat_neighbours.field(name).to_numpy()
        for name in ("squared_distance", *_STATION_FIELDS)
    ]
    sills = nugget.to_numpy() + partial_sill.to_numpy()
    shape_params = partial_sill.to_numpy() / sills, reach.to_numpy()
    results = np.zeros((2, len(sizes)))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        indices = (sizes.cumsum()[rows] - size)[:, None] + np.arange(size)
        results[:, rows] = _solve_unit_sill_batch(
            *(field[indices] for field in fields),
            *(param[rows] for param in shape_params)
        )
    return pa.StructArray.from_arrays(
        [results[0], results[1] * sills], ["value", "variance"]
    )


def _solve_unit_sill_batch(
    sq_distances: np.ndarray,
    values: np.ndarray,
    lats: np.ndarray,
    lons: np.ndarray,
    partial_sill: np.ndarray,
    reach: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return estimates and variances for a batch of shape (points, neighbours), with the sill normalized to one."""

    def semivariance(distances: np.ndarray) -> np.ndarray:
        return 1 - partial_sill[:, None, None] * np.exp(
            -distances / reach[:, None, None]
        )

    num_points, size = values.shape
    # The last row and column of ones constrain the weights to sum to one.
    matrices = np.ones((num_points, size + 1, size + 1))
    rhs = np.ones((num_points, size + 1, 1))
    matrices[:, :-1, :-1] = semivariance(
        np.hypot(*(axis[:, None] - axis[:, :, None] for axis in (lats, lons)))
    )
    matrices[:, range(size + 1), range(size + 1)] = 0
    rhs[:, :-1] = semivariance(np.sqrt(sq_distances)[:, :, None])
    weights = np.linalg.solve(matrices, rhs)
    return (weights[:, :-1, 0] * values).sum(axis=1), (weights * rhs).sum(axis=(1, 2))
