"""Time-based aggregations of station series: hourly, daily and monthly rollups, rolling means and trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.cells import finite_or_null
from hazegrid.functions.clock import LOCAL_HOUR_MINUTE, hour_number, hour_start
from hazegrid.operators.feed import SENSOR_KEYS, SERIES_KEYS, readings, station_hours
from hazegrid.operators.harmonize import flag_quality, standardize
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    explode_range,
)
from hazegrid.primitives.ordered import with_row_number
from hazegrid.sources.raw import READING_KEY, typed


def rollup(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean, minimum, maximum and count of ``value`` per group and UTC hour, day and month.

    The input is aggregated once, by hour. Daily and monthly means are derived from the hourly sums and counts,
    so every reading has equal weight.
    """
    hourly_df = df.groupBy(
        hour_start(hour_number("datetime_utc")).alias("period_start"), *by
    ).agg(
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("*").alias("reading_count"),
    )
    periods_df = hourly_df.selectExpr(
        "* EXCEPT (period_start)",
        """stack(3, 'hour', period_start, 'day', date_trunc('day', period_start),
                    'month', date_trunc('month', period_start)) AS (grain, period_start)""",
    )
    return periods_df.groupBy("grain", "period_start", *by).agg(
        F.expr("sum(total) / sum(reading_count) AS mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("reading_count").alias("reading_count"),
    )


def standard_unit_means(raw: DataFrame) -> DataFrame:
    """Compute hourly, daily and monthly station means from deduplicated raw readings with no quality flags.

    Values are converted to standard units where a rule exists, and different units are never averaged together.
    """
    typed_df = typed(raw, "ingest_seq", *READING_KEY, "parameter", "units")
    deduped_df = keep_first(
        typed_df.dropna(subset=["location_id", "datetime_utc", "value"]),
        READING_KEY,
        ["ingest_seq"],
    )
    valid_df = flag_quality(standardize(deduped_df)).filter("quality_flags = ''")
    standardized_df = valid_df.selectExpr(
        "location_id",
        "parameter_normalized AS parameter",
        "unit_standard AS unit",
        "datetime_utc",
        "value_standardized AS value",
    )
    return rollup(standardized_df, [*SERIES_KEYS, "unit"]).drop(
        "min_value", "max_value"
    )


def resample_hourly(
    feed: DataFrame, start_minute: int = LOCAL_HOUR_MINUTE
) -> DataFrame:
    """Resample each station series to hourly means over its parameter's full time range; missing hours are null.

    Readings are deduplicated by sensor and timestamp, keeping the first ingested.
    """
    timestamped_df = feed.filter("datetime_utc IS NOT NULL")
    hour = hour_number("datetime_utc", start_minute)
    deduped_df = timestamped_df.groupBy(*SENSOR_KEYS, "datetime_utc").agg(
        finite_or_null(F.min_by("value", "ingest_seq")).alias("value")
    )
    hourly_df = deduped_df.groupBy(*SERIES_KEYS, hour.alias("hour")).agg(
        F.avg("value").alias("mean"), F.count("value").alias("n")
    )
    hour_ranges_df = timestamped_df.groupBy("parameter").agg(
        F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour")
    )

    # Each observed hour generates rows for the gap after it. The first in a series also covers the leading gap.
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    fill_bounds = {
        "since": F.when(
            F.row_number().over(series_window) == 1, F.col("first_hour")
        ).otherwise(F.col("hour")),
        "until": F.coalesce(F.lead("hour").over(series_window) - 1, "last_hour"),
    }
    fill_ranges_df = hourly_df.join(
        prepare_lookup_table(hour_ranges_df), "parameter"
    ).withColumns(fill_bounds)
    return explode_range(fill_ranges_df, "slot", "since", "until").select(
        "parameter",
        "location_id",
        hour_start("slot", start_minute).alias("hour_start"),
        F.expr("if(slot = hour, mean, NULL) AS mean_value"),
        F.expr("if(slot = hour, n, 0) AS reading_count"),
    )


def trailing_means(feed: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute the trailing mean over ``window_hours`` ending at each station-hour. Missing hours are not filled."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("hour")
        .rangeBetween(1 - window_hours, 0)
    )
    return station_hours(feed).select(
        *SERIES_KEYS,
        hour_start().alias("hour_start"),
        F.col("value").alias("hourly_mean"),
        F.avg("value").over(trailing_window).alias("rolling_mean"),
        F.count("*").over(trailing_window).cast("int").alias("hours_used"),
    )


def station_trends(feed: DataFrame) -> DataFrame:
    """Compute the least-squares slope of the daily means for each station and parameter."""
    day = F.unix_date(F.to_date("datetime_utc")).alias("day")
    daily_df = (
        readings(feed).groupBy(*SERIES_KEYS, day).agg(F.avg("value").alias("value"))
    )
    return daily_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("day_count"),
        F.avg("value").alias("mean_value"),
        F.regr_slope("value", "day").alias("slope_per_day"),
    )


def compare_stations(feed: DataFrame) -> DataFrame:
    """Compute each station's mean relative to the mean of all station means, and its descending dense rank."""
    means_df = (
        readings(feed)
        .groupBy("parameter", "location_id")
        .agg(F.avg("value").alias("station_mean"), F.count("*").alias("reading_count"))
    )
    # Round so that means differing only by floating-point summation order share a rank.
    means_df = materialize(
        means_df.withColumn("level", F.expr("-round(station_mean, 6)"))
    )
    ranks_df = with_row_number(
        means_df.select("parameter", "level").distinct(),
        ["level"],
        ["parameter"],
        "station_rank",
    )
    network_means_df = means_df.groupBy("parameter").agg(
        F.avg("station_mean").alias("network_mean")
    )
    return means_df.join(
        prepare_lookup_table(ranks_df.join(network_means_df, "parameter")),
        ["parameter", "level"],
    ).selectExpr(
        "parameter",
        "location_id",
        "station_mean",
        "reading_count",
        "network_mean",
        "try_divide(station_mean, network_mean) AS relative_level",
        "station_rank",
    )
