"""Sensor and station health checks: duplicates, noise, drift, stuck values, outages and completeness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazegrid.functions.cells import finite_or_null, is_finite
from hazegrid.functions.clock import hour_number, hours_between, exceeds_interval
from hazegrid.operators.feed import (
    READING_KEYS,
    SENSOR_KEYS,
    SERIES_KEYS,
    deduplicate_readings,
    is_usable,
)
from hazegrid.operators.stations import explode_sensors
from hazegrid.primitives.dedup import reduce_by_key
from hazegrid.primitives.execution import (
    join_group_stats,
    prepare_lookup_table,
    materialize,
)
from hazegrid.primitives.ordered import with_bounded_window, with_running_max

_SENSOR_TIME_KEYS = [*SENSOR_KEYS, "datetime_utc"]
_TIME_ORDER = ["datetime_utc", "ingest_seq"]

# Added to the standard deviation so that a small change in a flat series is not flagged as drift.
DEVIATION_FLOOR = 0.1


def deliveries_per_timestamp(feed: DataFrame) -> DataFrame:
    """Return the delivery count, retained record and value conflict flag for each sensor and timestamp.

    The first delivery is kept, even if its value is null. NaN is treated as null.
    """
    select_exprs = "nanvl(value, NULL) AS value", "ingest_seq", "received_at"
    return reduce_by_key(
        feed.filter("datetime_utc IS NOT NULL").selectExpr(
            *_SENSOR_TIME_KEYS, *select_exprs
        ),
        _SENSOR_TIME_KEYS,
        _aggregate_deliveries,
    )


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    per_value_df = deliveries.groupBy(*_SENSOR_TIME_KEYS, "value").agg(
        F.count("*").alias("copies"),
        F.min("ingest_seq").alias("first_seq"),
        F.min_by("received_at", "ingest_seq").alias("received_at"),
    )
    return per_value_df.groupBy(*_SENSOR_TIME_KEYS).agg(
        F.sum("copies").alias("row_count"),
        F.count("value").alias("value_count"),
        F.min("first_seq").alias("kept_seq"),
        F.min_by("value", "first_seq").alias("kept_value"),
        F.min_by("received_at", "first_seq").alias("received_at"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.expr("count(value) > 1 AS conflict"),
    )


def detect_drifting_readings(
    df: DataFrame,
    window_rows: int = 24,
    threshold: float = 3.0,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return rows more than ``threshold`` standard deviations from the centred rolling mean of their ``by`` group.

    Rows without a finite value still count towards the window size. Series shorter than the window and rows with
    a null timestamp or ``by`` column are excluded. A window whose sums overflow flags nothing.
    """
    preceding = window_rows // 2
    following = (window_rows - 1) // 2
    series_df = df.filter(
        " AND ".join(f"{col_name} IS NOT NULL" for col_name in (*by, "datetime_utc"))
    ).select(
        "ingest_seq", *by, "datetime_utc", finite_or_null(F.col("value")).alias("value")
    )

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-preceding, following)
        return {
            "rolling_mean": F.avg("value").over(frame),
            "rolling_std": F.stddev_samp("value").over(frame),
        }

    scored_df = with_bounded_window(
        series_df, by, _TIME_ORDER, compute_rolling_stats, preceding, following
    ).selectExpr(
        "*",
        f"abs(value - rolling_mean) / (rolling_std + {DEVIATION_FLOOR}) AS drift_score",
    )
    short_series_df = prepare_lookup_table(
        series_df.groupBy(*by).count().filter(f"count < {window_rows}")
    )
    flagged_df = scored_df.filter(
        f"drift_score > {threshold} AND NOT isnan(drift_score)"
    )
    return flagged_df.join(short_series_df, list(by), "left_anti").select(
        *scored_df.columns
    )


def smooth_with_rolling_median(feed: DataFrame, half_window: int = 2) -> DataFrame:
    """Add ``smoothed_value``, the centred rolling median with ``half_window`` readings on each side."""
    readings_df = materialize(deduplicate_readings(feed))

    def collect_window_values(window: WindowSpec) -> dict[str, Column]:
        values = F.array(
            *(
                F.lag("value", offset).over(window)
                for offset in range(-half_window, half_window + 1)
            )
        )
        return {"around": F.sort_array(values, asc=False)}

    # Offsets past either end of a series yield nulls, which sort last.
    non_null_count_sql = " + ".join(
        f"int(around[{index}] IS NOT NULL)" for index in range(2 * half_window + 1)
    )
    windowed_df = with_bounded_window(
        readings_df,
        SENSOR_KEYS,
        _TIME_ORDER,
        collect_window_values,
        half_window,
        half_window,
    ).withColumn("n", F.expr(non_null_count_sql))
    median_sql = "(around[int((n - 1) div 2)] + around[int(n div 2)]) / 2"
    return windowed_df.selectExpr(
        "ingest_seq", *READING_KEYS, f"{median_sql} AS smoothed_value"
    )


def detect_stuck_runs(
    feed: DataFrame,
    min_duration: timedelta = timedelta(hours=6),
    max_gap: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Find each sensor's constant-value runs that last at least ``min_duration`` with no gap above ``max_gap``.

    Zero and negative values are included. For duplicate timestamps, the first ingested finite value is used.
    """
    finite_df = feed.filter(F.isnotnull("datetime_utc") & is_finite("value"))
    deduped_df = materialize(
        finite_df.groupBy(*_SENSOR_TIME_KEYS).agg(
            (F.min_by("value", "ingest_seq") + 0.0).alias("value")
        )
    )

    def build_run_flags(window: WindowSpec) -> dict[str, Column]:
        def is_same_run(offset: int) -> Column:
            lag_time, lag_value = (
                F.lag(col_name, offset).over(window)
                for col_name in ("datetime_utc", "value")
            )
            gap_exceeded = exceeds_interval(
                "datetime_utc", lag_time, max_gap
            ) | exceeds_interval(lag_time, "datetime_utc", max_gap)
            return F.coalesce(
                (lag_value == F.col("value")) & ~gap_exceeded, F.lit(False)
            )

        return {"continues": is_same_run(1), "goes_on": is_same_run(-1)}

    # Most readings differ from both neighbours, so filtering first leaves few rows to group into runs.
    flagged_df = with_bounded_window(
        deduped_df, SENSOR_KEYS, ["datetime_utc"], build_run_flags, before=1, after=1
    )
    run_readings_df = materialize(flagged_df.filter("continues OR goes_on"))
    new_run_start = F.when(~F.col("continues"), F.col("datetime_utc"))
    runs_df = (
        with_running_max(run_readings_df, SENSOR_KEYS, ["datetime_utc"], new_run_start)
        .groupBy(
            *SENSOR_KEYS,
            F.coalesce(new_run_start, "max_before").alias("run_start"),
            "value",
        )
        .agg(
            F.max("datetime_utc").alias("run_end"), F.count("*").alias("reading_count")
        )
    )
    duration = hours_between("run_start", "run_end").alias("duration_hours")
    long_runs_df = runs_df.filter(
        exceeds_interval("run_end", "run_start", min_duration - timedelta.resolution)
    )
    return long_runs_df.select(
        *SENSOR_KEYS, "run_start", "run_end", duration, "value", "reading_count"
    )


def outages(
    feed: DataFrame, gap_threshold: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a sensor's consecutive finite readings.

    Readings are grouped into time buckets of that length. An outage cannot fit inside one bucket, so only each
    bucket's first and last timestamps matter. This bounds the sort size by the time range, not the reporting rate.
    """
    time_bucket = F.expr(
        f"floor(unix_seconds(datetime_utc) / {int(gap_threshold.total_seconds())}) AS period"
    )
    buckets_df = (
        feed.filter(F.isnotnull("datetime_utc") & is_finite("value"))
        .groupBy(*SENSOR_KEYS, time_bucket)
        .agg(
            F.min("datetime_utc").alias("next_seen"),
            F.max("datetime_utc").alias("latest"),
        )
    )
    previous_timestamp = F.lag("latest").over(
        Window.partitionBy(*SENSOR_KEYS).orderBy("period")
    )
    return (
        buckets_df.select(
            *SENSOR_KEYS, previous_timestamp.alias("last_seen"), "next_seen"
        )
        .filter(exceeds_interval("next_seen", "last_seen", gap_threshold))
        .withColumn("gap_hours", hours_between("last_seen", "next_seen"))
    )


def completeness(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the fraction of feed hours covered per station and parameter, including catalogued ones with no data."""
    usable_hour = F.when(is_usable(), hour_number("datetime_utc"))
    reported_df = (
        feed.select(*SERIES_KEYS, usable_hour.alias("hour"))
        .distinct()
        .withColumn("listed", F.lit(False))
    )
    catalogued_df = explode_sensors(stations).selectExpr(
        "location_id", "parameter.name AS parameter", "true AS listed"
    )
    coverage_df = materialize(
        reported_df.unionByName(catalogued_df.dropna(), allowMissingColumns=True)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("listed").alias("in_catalogue"),
            F.count("hour").alias("covered_hours"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
        )
    )
    expected_hours_df = coverage_df.selectExpr(
        "coalesce(max(last_hour) - min(first_hour) + 1, 0) AS expected_hours"
    )
    return join_group_stats(coverage_df, expected_hours_df).selectExpr(
        *SERIES_KEYS,
        "in_catalogue",
        "expected_hours",
        "covered_hours",
        "try_divide(covered_hours, expected_hours) AS completeness",
    )
