"""City-level aggregates. Readings are averaged per station first, so reporting frequency does not affect weighting."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import as_utc, hour_start, weekday_name
from hazegrid.functions.index_proxy import TOLERANCE, summary_columns
from hazegrid.functions.vocabulary import MAIN_POLLUTANTS
from hazegrid.operators.feed import (
    SERIES_KEYS,
    readings,
    station_hours,
    filter_usable_rows,
)
from hazegrid.operators.rollups import rollup
from hazegrid.operators.stations import measures_all, station_cities
from hazegrid.primitives.dedup import keep_first_n
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.quantiles import Distribution


def daily_means(
    feed: DataFrame, stations: DataFrame, parameters: Sequence[str] = MAIN_POLLUTANTS
) -> DataFrame:
    """Compute daily city means using only stations that measure all ``parameters``, so cities are comparable."""
    day = F.to_date("datetime_utc").alias("day")
    daily = (
        readings(feed, parameters)
        .groupBy(*SERIES_KEYS, day)
        .agg(F.avg("value").alias("value"))
    )
    return (
        daily.join(
            station_cities(stations.filter(measures_all(parameters))), "location_id"
        )
        .groupBy("city", "parameter", "day")
        .agg(F.avg("value").alias("mean_value"), F.count("*").alias("station_count"))
    )


def trend(
    feed: DataFrame,
    stations: DataFrame,
    city: str,
    provider: str,
    parameter: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute hourly, daily and monthly statistics for one pollutant across one provider's stations in a city."""
    city_stations = station_cities(
        stations.filter(F.col("provider") == provider)
    ).filter(F.col("city") == city.strip().lower())
    end_exclusive = last_day + timedelta(days=1)
    in_range = feed.filter(
        f"datetime_utc >= TIMESTAMP '{first_day}' AND datetime_utc < TIMESTAMP '{end_exclusive}'"
    )
    city_readings = readings(
        in_range.join(prepare_lookup_table(city_stations), "location_id", "left_semi"),
        [parameter],
    )
    return (
        rollup(city_readings, ["location_id"])
        .groupBy("grain", "period_start")
        .agg(
            F.avg("mean_value").alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.count("*").alias("station_count"),
            F.sum("reading_count").alias("reading_count"),
        )
    )


def period_means(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute hourly, daily and monthly city means from interpolated series, with observed and imputed hour counts."""
    grains = ", ".join(
        f"'{grain}', date_trunc('{grain}', hour_start)"
        for grain in ("hour", "day", "month")
    )
    periods = hourly.dropna(subset=["value"]).selectExpr(
        "*", f"stack(3, {grains}) AS (grain, period_start)"
    )
    per_station = periods.groupBy("grain", "period_start", *SERIES_KEYS).agg(
        F.avg("value").alias("value"),
        F.count("*").alias("hours"),
        F.count_if("imputed").alias("imputed"),
    )
    with_city = per_station.join(
        prepare_lookup_table(station_cities(stations)), "location_id"
    )
    return with_city.groupBy("grain", "period_start", "city", "parameter").agg(
        F.avg("value").alias("mean_value"),
        F.count("*").alias("station_count"),
        F.expr("sum(hours - imputed) AS observed_hours"),
        F.sum("imputed").alias("imputed_hours"),
    )


def weekly_profile(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean and exact median of hourly station values per city, parameter, weekday and hour of day."""
    hourly = station_hours(feed).join(station_cities(stations), "location_id")
    # Bucket by hour of week. Each slot is also the hour number of its earliest occurrence.
    bucketed = hourly.withColumn("slot", F.expr("pmod(hour, 7 * 24)"))
    distribution = Distribution(
        bucketed, "value", ["slot", "city", "parameter"], repetitive=False
    )
    return distribution.describe({"median_value": 0.5}).select(
        "city",
        "parameter",
        weekday_name(hour_start("slot")).alias("day_of_week"),
        F.hour(hour_start("slot")).alias("hour_utc"),
        "mean_value",
        "median_value",
        F.col("value_count").alias("station_hours"),
    )


def current_status(
    feed: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Compute each city's summary metrics from the latest PM2.5 reading per sensor within the lookback window."""
    as_of_utc = as_utc(as_of)
    recent = filter_usable_rows(feed, ["pm25"]).filter(
        F.col("datetime_utc").between(as_of_utc - lookback, as_of_utc)
    )
    latest_value = F.max_by("value", F.struct("datetime_utc", "ingest_seq"))
    city_means = (
        recent.groupBy("location_id", "sensor_id")
        .agg(latest_value.alias("value"))
        .groupBy("location_id")
        .agg(F.avg("value").alias("value"))
        .join(station_cities(stations), "location_id")
        .groupBy("city")
        .agg(F.count("*").alias("station_count"), F.avg("value").alias("mean_value"))
    )
    return city_means.withColumns(summary_columns(F.col("mean_value") + TOLERANCE))


def worst_hours(
    feed: DataFrame,
    stations: DataFrame,
    top_n: int = 10,
    parameters: Sequence[str] = MAIN_POLLUTANTS,
) -> DataFrame:
    """Return the ``top_n`` highest station-hours per city and parameter, with their ratio to the station's median."""
    hourly = materialize(
        station_hours(feed, parameters).join(station_cities(stations), "location_id")
    )
    sort_order = [F.round("value", 6).desc(), "hour", "location_id"]
    peaks = prepare_lookup_table(
        keep_first_n(hourly, ["city", "parameter"], sort_order, top_n)
    )
    medians = (
        hourly.join(peaks, SERIES_KEYS, "left_semi")
        .groupBy(*SERIES_KEYS)
        .agg(F.median("value").alias("median"))
    )
    return medians.join(peaks, SERIES_KEYS).select(
        "city",
        "parameter",
        "position",
        "location_id",
        hour_start().alias("hour_start"),
        F.col("value").alias("hourly_mean"),
        F.try_divide("value", "median").alias("spike_ratio"),
    )
