"""Detect episodes of consecutive high-PM2.5 hours. A missing or non-exceeding hour ends an episode."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_start
from hazegrid.functions.index_proxy import HIGH_PM25, exceeds_threshold
from hazegrid.operators.feed import pm25_hours
from hazegrid.operators.stations import station_cities
from hazegrid.primitives.execution import (
    join_group_stats,
    prepare_lookup_table,
    materialize,
)


def _assign_exceedance_run_ids(
    hourly_df: DataFrame, partition_col: str, threshold: float
) -> DataFrame:
    """Return exceedance hours with a gaps-and-islands ``run`` ID: hour minus row number is constant within a run."""
    row_number = F.row_number().over(Window.partitionBy(partition_col).orderBy("hour"))
    return hourly_df.filter(exceeds_threshold("value", threshold)).withColumn(
        "run", F.col("hour") - row_number
    )


def station_episodes(feed: DataFrame, threshold: float = HIGH_PM25) -> DataFrame:
    """Return episodes per station, with each episode's mean relative to the mean of all station-hours."""
    return detect_episodes(materialize(pm25_hours(feed)), threshold)


def detect_episodes(
    hourly_df: DataFrame, threshold: float = HIGH_PM25, *extra_aggs: Column
) -> DataFrame:
    """Detect episodes in any (location_id, hour, value) table, computing ``extra_aggs`` over each episode's hours."""
    grouped_runs = _assign_exceedance_run_ids(
        hourly_df, "location_id", threshold
    ).groupBy("location_id", "run")
    episodes = grouped_runs.agg(
        hour_start(F.min("hour")).alias("episode_start"),
        hour_start(F.max("hour") + 1).alias("episode_end"),
        F.count("*").alias("duration_hours"),
        *extra_aggs,
        F.max("value").alias("peak_value"),
        F.avg("value").alias("mean_value"),
    )
    return join_group_stats(
        episodes, hourly_df.selectExpr("avg(value) AS network_mean")
    ).selectExpr(
        "* EXCEPT (run, network_mean)",
        "try_divide(mean_value, network_mean) AS relative_intensity",
    )


def city_episodes(
    feed: DataFrame, stations: DataFrame, threshold: float = HIGH_PM25
) -> DataFrame:
    """Detect episodes in each city's hourly mean, counting reporting stations and those that exceeded the threshold."""
    hourly_df = materialize(
        pm25_hours(feed).join(station_cities(stations), "location_id")
    )
    city_hours = hourly_df.groupBy("city", "hour").agg(F.avg("value").alias("value"))
    runs = _assign_exceedance_run_ids(city_hours, "city", threshold).withColumnRenamed(
        "value", "city_value"
    )
    station_groups = hourly_df.join(
        prepare_lookup_table(runs), ["city", "hour"]
    ).groupBy("city", "run", "location_id")
    station_stats = station_groups.agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.max("city_value").alias("peak_value"),
        F.max(exceeds_threshold("value", threshold)).alias("affected"),
    )
    episodes = station_stats.groupBy("city", "run").agg(
        hour_start(F.min("first_hour")).alias("episode_start"),
        F.expr("max(last_hour) - min(first_hour) + 1 AS duration_hours"),
        F.max("peak_value").alias("peak_value"),
        F.count("*").alias("stations_reporting"),
        F.count_if("affected").alias("stations_affected"),
    )
    return episodes.drop("run")
