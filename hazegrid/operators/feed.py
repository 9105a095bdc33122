"""Derive deduplicated readings and hourly means from the sensor feed for downstream analyses.

A *reading* is a usable feed row after deduplication. A *station-hour* is the mean of a station's readings of
one parameter in one UTC hour. Regardless of reporting frequency, a station has at most 8,784 station-hours
per parameter and year, so per-station window partitions are bounded and do not need to be split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_number
from hazegrid.functions.index_proxy import summary_columns
from hazegrid.functions.vocabulary import EXTREME_VALUE
from hazegrid.primitives.dedup import reduce_by_key

SERIES_KEYS = ["location_id", "parameter"]
SENSOR_KEYS = ["location_id", "sensor_id", "parameter"]
READING_KEYS = [*SENSOR_KEYS, "datetime_utc", "value"]


def is_usable() -> Column:
    """Return whether a row has a timestamp and a value in the plausible range."""
    return F.expr(
        f"datetime_utc IS NOT NULL AND value >= 0 AND value <= {EXTREME_VALUE}"
    )


def filter_usable_rows(feed: DataFrame, parameters: Sequence[str] = ()) -> DataFrame:
    """Return usable feed rows, optionally restricted to the given parameters."""
    usable_df = feed.filter(is_usable())
    return (
        usable_df.filter(F.col("parameter").isin(*parameters))
        if parameters
        else usable_df
    )


def readings(feed: DataFrame, parameters: Sequence[str] = ()) -> DataFrame:
    """Return distinct readings as (location_id, sensor_id, parameter, datetime_utc, value)."""
    return filter_usable_rows(feed, parameters).select(*READING_KEYS).distinct()


def deduplicate_readings(feed: DataFrame, parameters: Sequence[str] = ()) -> DataFrame:
    """Deduplicate readings, keeping the earliest ``ingest_seq`` of each."""
    return (
        filter_usable_rows(feed, parameters)
        .groupBy(*READING_KEYS)
        .agg(F.min("ingest_seq").alias("ingest_seq"))
    )


def pm25_with_index(feed: DataFrame) -> DataFrame:
    """Return PM2.5 readings with their summary columns: estimated PM10, index proxy, status and alert."""
    pm25_df = deduplicate_readings(feed, ["pm25"]).select(
        "ingest_seq", "location_id", "datetime_utc", "value"
    )
    return pm25_df.withColumns(summary_columns(F.col("value"))).drop("value")


def hourly_means(df: DataFrame, by: Sequence[str], start_minute: int = 0) -> DataFrame:
    """Average ``value`` per group and ``hour``, with hourly buckets starting at ``start_minute``."""
    hour = hour_number("datetime_utc", start_minute).alias("hour")
    return df.groupBy(*by, hour).agg(F.avg("value").alias("value"))


def aggregate_hourly(
    feed: DataFrame, parameters: Sequence[str], by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate distinct readings per group and ``hour``, using a single shuffle and tasks of bounded size."""
    df = filter_usable_rows(feed, parameters).select(
        *READING_KEYS, hour_number("datetime_utc").alias("hour")
    )
    return reduce_by_key(
        df,
        [*by, "hour"],
        lambda part_df: part_df.distinct().groupBy(*by, "hour").agg(*aggs),
    )


def station_hours(feed: DataFrame, parameters: Sequence[str] = ()) -> DataFrame:
    """Return hourly station means as (location_id, parameter, hour, value)."""
    return aggregate_hourly(
        feed, parameters, SERIES_KEYS, F.avg("value").alias("value")
    )


def pm25_hours(feed: DataFrame) -> DataFrame:
    """Return hourly PM2.5 station means as (location_id, hour, value)."""
    return aggregate_hourly(
        feed, ["pm25"], ["location_id"], F.avg("value").alias("value")
    )
