"""Filters and lookups for stations and sensors in the nested catalogue."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import to_time, trimmed
from hazegrid.functions.clock import as_utc
from hazegrid.functions.geo import STUDY_AREA, WORLD, Box
from hazegrid.functions.vocabulary import (
    GRID_POLLUTANTS,
    MAIN_POLLUTANTS,
    pollutant_name,
)
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.ordered import with_row_number

DEFAULT_COUNTRY = "IN"


def in_country(country: str) -> Column:
    """Check whether a station has the given ISO country code. The argument is case-insensitive."""
    return F.col("country.code") == country.strip().upper()


def in_box(box: Box) -> Column:
    """Check whether a station is inside the bounding box."""
    return box.contains("coordinates.latitude", "coordinates.longitude")


def mentions_city(city: str) -> Column:
    """Check whether a station's name or locality contains ``city``, ignoring case. An empty string matches all."""
    search_term = F.lower(trimmed(F.lit(city)))
    name, locality = (
        F.lower(F.coalesce(col_name, F.lit(""))) for col_name in ("name", "locality")
    )
    return F.contains(name, search_term) | F.contains(locality, search_term)


def measures_any(parameter_ids: Sequence[int]) -> Column:
    """Check whether a station has a sensor with any of the given parameter ids."""
    has_match = F.exists(
        "sensors.parameter.id", lambda parameter_id: parameter_id.isin(*parameter_ids)
    )
    return F.coalesce(has_match, F.lit(False))


def measures_all(parameters: Sequence[str]) -> Column:
    """Check whether a station has a sensor for every given parameter name. Names must match exactly."""
    missing_parameters = F.array_except(
        F.lit(list(parameters)), "sensors.parameter.name"
    )
    return F.coalesce(F.array_size(missing_parameters) == 0, F.lit(False))


def select_stations(
    stations: DataFrame,
    country: str | None = DEFAULT_COUNTRY,
    city: str = "",
    cap: int = 0,
) -> DataFrame:
    """Filter stations by country and city, if given. A positive ``cap`` limits the result to the lowest ids."""
    filtered_df = stations.filter(in_country(country)) if country else stations
    if city:
        filtered_df = filtered_df.filter(mentions_city(city))
    return filtered_df.orderBy("id").limit(cap) if cap > 0 else filtered_df


def search_stations(
    stations: DataFrame, country: str = DEFAULT_COUNTRY, city: str = "", cap: int = 0
) -> DataFrame:
    """Return the id, name and locality of each ``select_stations`` match, with a row number ordered by id."""
    return with_row_number(
        select_stations(stations, country, city, cap).select("id", "name", "locality"),
        ["id"],
    )


def eligible_monitors(
    stations: DataFrame,
    as_of: datetime,
    country: str = DEFAULT_COUNTRY,
    parameters: Sequence[str] = MAIN_POLLUTANTS,
) -> DataFrame:
    """Return the stations in a country that are eligible for long-term analysis."""
    return stations.filter(in_country(country) & is_eligible(as_of, parameters))


def is_eligible(as_of: datetime, parameters: Sequence[str] = MAIN_POLLUTANTS) -> Column:
    """Check whether a station is a monitor with all ``parameters``, data in the last day and a year or more of history.

    A malformed sensor entry disqualifies the station. The result can be null when a field is missing.
    """
    as_of_utc = F.lit(as_utc(as_of))
    return (
        F.col("is_monitor")
        & measures_all(parameters)
        & F.forall("sensors.parameter", lambda parameter: parameter.isNotNull())
        & (to_time("datetime_last.utc") >= as_of_utc - F.expr("INTERVAL 1 DAY"))
        & (to_time("datetime_first.utc") <= as_of_utc - F.expr("INTERVAL 1 YEAR"))
    )


def explode_sensors(stations: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the sensor arrays into (location_id, position, sensor_id, parameter) rows, plus ``extra_cols``."""
    exploded_df = stations.select(
        "id", *extra_cols, F.posexplode("sensors").alias("position", "sensor")
    )
    return exploded_df.selectExpr(
        "id AS location_id",
        "position",
        "sensor.id AS sensor_id",
        "sensor.parameter",
        *extra_cols
    )


def build_sensor_lookup(stations: DataFrame) -> DataFrame:
    """Build a (sensor_id, location_id, entry) lookup, where ``entry`` is the sensor's first listed parameter."""
    valid_df = explode_sensors(stations).filter(
        "sensor_id IS NOT NULL AND parameter IS NOT NULL"
    )
    deduped_df = keep_first(valid_df, ["sensor_id"], ["location_id", "position"])
    return deduped_df.selectExpr("sensor_id", "location_id", "parameter AS entry")


def pollutant_sensors(
    stations: DataFrame,
    box: Box | None = STUDY_AREA,
    pollutants: dict[str, int] = GRID_POLLUTANTS,
) -> DataFrame:
    """Return the sensors for ``pollutants`` within an optional bounding box, matched by parameter id, not name."""
    filtered_df = (stations.filter(in_box(box)) if box else stations).filter(
        measures_any(list(pollutants.values()))
    )
    sensors_df = explode_sensors(filtered_df, "name", "coordinates").select(
        "location_id",
        "position",
        "sensor_id",
        pollutant_name(F.col("parameter.id"), pollutants).alias("parameter"),
        F.col("name").alias("location_name"),
        "coordinates.*",
    )
    return sensors_df.dropna(subset=["sensor_id", "parameter"])


def station_points(stations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return (location_id, lat, lon) and ``extra_cols`` for stations with valid coordinates."""
    return stations.filter(in_box(WORLD)).selectExpr(
        "id AS location_id",
        "coordinates.latitude AS lat",
        "coordinates.longitude AS lon",
        *extra_cols
    )


def station_cities(stations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return (location_id, city) and ``extra_cols``, using the trimmed, lowercased locality and dropping blanks."""
    cities_df = stations.select(
        F.col("id").alias("location_id"),
        F.lower(trimmed("locality")).alias("city"),
        *extra_cols
    )
    return cities_df.filter("city != ''")
