"""Pollution grids interpolated from station readings, and station coverage diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import is_finite
from hazegrid.functions.clock import LOCAL_HOUR_MINUTE, hour_number, hour_start
from hazegrid.functions.geo import WORLD
from hazegrid.functions.vocabulary import GRID_POLLUTANTS
from hazegrid.operators.feed import SERIES_KEYS, hourly_means, pm25_hours
from hazegrid.primitives.execution import materialize, explode_range
from hazegrid.spatial.grid import (
    CELL,
    CITY_GRID,
    NEIGHBOURS,
    Grid,
    cell_neighbours,
    grid_points,
    interpolate,
)


def hourly_grids(
    readings: DataFrame,
    timestamps: DataFrame,
    grid_stations: DataFrame,
    grid: Grid = CITY_GRID,
    start_minute: int = LOCAL_HOUR_MINUTE,
) -> DataFrame:
    """Build a gap-free hourly grid per parameter: (parameter, time, lat_idx, lon_idx, value).

    ``readings`` has columns (parameter, datetime_utc, location_id, value); negatives and outliers are not removed.
    Each parameter covers the time range of its rows in ``timestamps``. Values are null for hours in which no
    station with valid coordinates reported.
    """
    hour_keys = ["parameter", "hour"]
    means = hourly_means(readings.filter(is_finite("value")), SERIES_KEYS, start_minute)
    means = materialize(
        means.join(grid_points(grid_stations), "location_id", "left_semi")
    )
    hour = hour_number("datetime_utc", start_minute)
    hour_ranges = timestamps.groupBy("parameter").agg(
        F.min(hour).alias("since"), F.max(hour).alias("until")
    )
    time_spine = explode_range(hour_ranges, "hour", "since", "until").select(*hour_keys)
    empty_cells = grid.expand(
        time_spine.join(means.select(*hour_keys).distinct(), hour_keys, "left_anti")
    ).drop("lat", "lon")
    cells = interpolate(means, grid_stations, hour_keys, grid).unionByName(
        empty_cells, allowMissingColumns=True
    )
    return cells.select(
        "parameter", hour_start("hour", start_minute).alias("time"), *CELL, "value"
    )


def combine_grids(
    grids: DataFrame, parameters: Sequence[str], grid: Grid = CITY_GRID
) -> DataFrame:
    """Pivot to one row per time and cell with a column per parameter, null outside that parameter's time range."""
    value_columns = (
        F.max(F.when(F.col("parameter") == name, F.col("value"))).alias(name)
        for name in parameters
    )
    pivoted = (
        grids.groupBy("time", *CELL).agg(*value_columns).withColumns(grid.coordinates())
    )
    return pivoted.select("time", *CELL, "lat", "lon", *parameters)


def pm25_grid(
    feed: DataFrame, grid_stations: DataFrame, grid: Grid = CITY_GRID
) -> DataFrame:
    """Interpolate PM2.5 to (hour, lat_idx, lon_idx, value) for hours in which a station with coordinates reported."""
    return interpolate(pm25_hours(feed), grid_stations, ["hour"], grid)


def nearest_reporting_stations(
    feed: DataFrame,
    grid_stations: DataFrame,
    parameter: str = "pm25",
    grid: Grid = CITY_GRID,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Return the k nearest reporting stations per hour and cell, with their minimum and maximum distance."""
    valid_readings = feed.filter(
        (F.col("parameter") == parameter)
        & F.isnotnull("datetime_utc")
        & is_finite("value")
    )
    cells = cell_neighbours(
        hourly_means(valid_readings, ["location_id"]), grid_stations, ["hour"], grid, k
    )
    return cells.withColumn("hour_start", hour_start()).selectExpr(
        "hour_start",
        *CELL,
        "neighbours.location_id AS station_ids",
        "sqrt(neighbours[0].squared_distance) AS nearest_distance",
        "sqrt(element_at(neighbours, -1).squared_distance) AS farthest_distance",
    )


def align_stations(
    feed: DataFrame,
    grid_stations: DataFrame,
    parameters: Sequence[str] = tuple(GRID_POLLUTANTS),
) -> DataFrame:
    """Reconcile the feed with the grid's station list, returning each station's row count and match status."""
    row_counts = (
        feed.filter(F.col("parameter").isin(*parameters)).groupBy("location_id").count()
    )
    listed_stations = grid_stations.selectExpr(
        "id AS location_id", "lat", "lon", "true AS listed"
    )
    alignment = (
        F.when(F.isnull("listed"), "unlisted")
        .when(~F.coalesce(WORLD.contains("lat", "lon"), F.lit(False)), "no_coordinates")
        .when(F.isnull("count"), "no_data")
        .otherwise("matched")
    )
    return row_counts.join(listed_stations, "location_id", "full").select(
        "location_id",
        F.zeroifnull("count").alias("row_count"),
        "lat",
        "lon",
        alignment.alias("alignment"),
    )
