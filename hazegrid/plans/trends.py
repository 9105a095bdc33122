"""Time series queries for pollution levels by station and city."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazegrid.jobs import archive, loading
from hazegrid.operators import cities, episodes, estimates, national_index, rollups
from hazegrid.operators.feed import SERIES_KEYS, pm25_with_index, readings
from hazegrid.plans import AS_OF, CITY, LOCAL_ZONE
from hazegrid.session import scratch_folder
from hazegrid.sources.tables import load_table, load_tables


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular station series to a shared, continuous hourly index in local time."""
    return rollups.resample_hourly(load_table(spark, data_dir, "measurements"))


def time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by hour, day and month for each station and parameter."""
    return rollups.rollup(
        readings(load_table(spark, data_dir, "measurements")), SERIES_KEYS
    )


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily station aggregates in two incremental runs: the first half of the load dates, then the rest."""
    measurements_df = load_table(spark, data_dir, "measurements")
    output_dir = scratch_folder(spark, "daily")
    load_dates = archive.list_load_dates(measurements_df)
    archive.refresh_daily_rollup(
        measurements_df, output_dir, load_dates[: len(load_dates) // 2]
    )
    return archive.refresh_daily_rollup(measurements_df, output_dir, load_dates).table


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean for each station and parameter."""
    return rollups.trailing_means(load_table(spark, data_dir, "measurements"))


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pollution trend at each station."""
    return rollups.station_trends(load_table(spark, data_dir, "measurements"))


def station_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations and compare them with the network mean for each parameter."""
    return rollups.compare_stations(load_table(spark, data_dir, "measurements"))


def city_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily city means for the six main pollutants, using stations that measure all six."""
    return cities.daily_means(*load_tables(spark, data_dir, "measurements", "stations"))


def trend_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend chart data for the city's PM2.5 around the new year, filtered to one provider's stations."""
    measurements_df, stations_df = load_tables(
        spark, data_dir, "measurements", "stations"
    )
    return cities.trend(
        measurements_df,
        stations_df,
        CITY,
        "Civic Air Board",
        "pm25",
        date(2025, 12, 28),
        date(2026, 1, 4),
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's typical pollution levels by day of week and hour of day."""
    return cities.weekly_profile(
        *load_tables(spark, data_dir, "measurements", "stations")
    )


def city_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current PM2.5, estimated PM10, index proxy, status and alert."""
    return cities.current_status(
        *load_tables(spark, data_dir, "measurements", "stations"), AS_OF
    )


def index_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index proxy, status and alert for each PM2.5 reading."""
    return pm25_with_index(load_table(spark, data_dir, "measurements"))


def regulatory_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute India's National Air Quality Index and the dominant pollutant per station and day."""
    return national_index.daily_index(
        *load_tables(spark, data_dir, "measurements", "stations"), zone=LOCAL_ZONE
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive high-PM2.5 hours per station, with duration, peak and relative intensity."""
    return episodes.station_episodes(load_table(spark, data_dir, "measurements"))


def wide_to_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes in wide-format PM2.5 exports after filtering noise and filling short gaps."""
    return loading.analyse_exports(
        load_table(spark, data_dir, "export_lines"), scratch_folder(spark, "exports")
    ).table


def city_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect city-wide PM2.5 episodes and count the stations affected by each."""
    return episodes.city_episodes(
        *load_tables(spark, data_dir, "measurements", "stations")
    )


def pollution_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest station-hours per city and pollutant, scored against each station's baseline."""
    return cities.worst_hours(*load_tables(spark, data_dir, "measurements", "stations"))


def approx_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR outlier bounds per parameter."""
    return estimates.approximate_fences(load_table(spark, data_dir, "measurements"))


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per city, parameter and month."""
    return estimates.city_percentiles(
        *load_tables(spark, data_dir, "measurements", "stations")
    )


def approx_network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stations, sensors and readings per day and month."""
    measurements_df = load_table(spark, data_dir, "measurements")
    return archive.summarize_network(
        measurements_df, scratch_folder(spark, "network")
    ).table
