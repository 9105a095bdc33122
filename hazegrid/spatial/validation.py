"""Leave-one-out cross-validation of the interpolation: each station is predicted from the others.

Station coordinates are fixed, so a shortlist of nearest neighbours is computed once per station. If at least k
shortlisted stations reported in an hour, the first k are the nearest of all reporting stations. The remaining
station-hours, mostly caused by feed outages, fall back to a full search of the stations reporting in that hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.regression import error_metrics
from hazegrid.operators.feed import pm25_hours
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.spatial.grid import NEIGHBOURS, grid_points
from hazegrid.spatial.neighbours import inverse_distance_mean, nearest_join

# Shortlist size as a multiple of k. This affects performance only.
_SHORTLIST_FACTOR = 4


def cross_validate(
    feed: DataFrame, grid_stations: DataFrame, k: int = NEIGHBOURS, power: float = 2.0
) -> DataFrame:
    """Compute error metrics per station by interpolating its PM2.5 from the other stations, as for a grid cell."""
    station_hours = materialize(
        pm25_hours(feed).join(grid_points(grid_stations), "location_id")
    )
    error = (inverse_distance_mean(k, power) - F.col("value")).alias("error")
    return (
        evaluate_leave_one_out(station_hours, k, error)
        .dropna()
        .groupBy("location_id")
        .agg(*error_metrics("error"))
    )


def evaluate_leave_one_out(
    station_hours: DataFrame, k: int, result_expr: Column
) -> DataFrame:
    """Add ``result_expr``, evaluated over each station-hour's ``neighbours``, and materialize the result.

    ``station_hours`` must be materialized, with columns (location_id, hour, value, lat, lon). ``neighbours`` holds
    up to k nearest other stations that reported in the same hour, each with its ``squared_distance``, ``value``,
    ``station_lat`` and ``station_lon``.
    """
    is_resolved = F.expr(f"array_size(neighbours) <=> {k} AS settled")
    first_pass = materialize(
        _with_shortlisted_neighbours(station_hours, k).select(
            *station_hours.columns, is_resolved, result_expr
        )
    )
    resolved = first_pass.filter("settled").drop("settled")
    unresolved = first_pass.filter("NOT settled").select(*station_hours.columns)
    if unresolved.isEmpty():
        return resolved
    candidates = station_hours.join(
        prepare_lookup_table(unresolved.select("hour").distinct()), "hour", "left_semi"
    )
    nearest = _nearest_others(unresolved, candidates, k, by=["hour"])
    top_k = nearest.withColumn(
        "neighbours", _first_neighbours("neighbours", k, "other.value")
    )
    return resolved.union(
        materialize(top_k.select(*station_hours.columns, result_expr))
    )


def _first_neighbours(neighbours_sql: str, k: int, value_sql: str) -> Column:
    struct_sql = f"struct(other.squared_distance, {value_sql} AS value, other.station_lat, other.station_lon)"
    return F.expr(f"transform(slice({neighbours_sql}, 1, {k}), other -> {struct_sql})")


def _nearest_others(
    targets: DataFrame, stations: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Run ``nearest_join`` without self-matches, so that ``neighbours`` starts with the k nearest other stations."""
    without_self = F.expr(
        "filter(neighbours, other -> other.location_id != location_id)"
    )
    candidates = stations.selectExpr("*", "lat AS station_lat", "lon AS station_lon")
    return nearest_join(targets, candidates, k + 1, by).withColumn(
        "neighbours", without_self
    )


def _with_shortlisted_neighbours(station_hours: DataFrame, k: int) -> DataFrame:
    """Add a ``neighbours`` column with the first k shortlisted stations that reported in the same hour.

    Hourly values are packed into one array per station and day, which gives the join 24 times fewer rows.
    """
    locations = materialize(
        station_hours.select("location_id", "lat", "lon").distinct()
    )
    shortlists = _nearest_others(
        locations, locations, _SHORTLIST_FACTOR * k
    ).selectExpr("location_id AS listed_by", "inline(neighbours)")
    slots_sql = ", ".join(
        f"max(value) FILTER (WHERE pmod(hour, 24) = {slot})" for slot in range(24)
    )
    station_days = station_hours.groupBy(
        *locations.columns, F.expr("floor(hour / 24) AS day")
    ).agg(F.expr(f"array({slots_sql}) AS values"))
    station_days = materialize(station_days)
    neighbour_struct = F.struct(
        "squared_distance", "location_id", "station_lat", "station_lon", "values"
    )
    daily_neighbours = (
        station_days.join(prepare_lookup_table(shortlists), "location_id")
        .groupBy("listed_by", "day")
        .agg(F.sort_array(F.collect_list(neighbour_struct)).alias("nearby"))
        .withColumnRenamed("listed_by", "location_id")
    )
    neighbours = _first_neighbours(
        "filter(nearby, other -> other.values[slot] IS NOT NULL)",
        k,
        "other.values[slot]",
    )
    exploded = station_days.join(
        daily_neighbours, ["location_id", "day"], "left"
    ).selectExpr("*", "posexplode(values) AS (slot, value)")
    reported_hours = exploded.filter("value IS NOT NULL").withColumn(
        "hour", F.expr("24 * day + slot")
    )
    return reported_hours.withColumn("neighbours", neighbours)
