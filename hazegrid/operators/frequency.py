"""Station reporting frequency. A *gap* is the time between consecutive rows from the same sensor."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazegrid.functions.clock import hours_between
from hazegrid.operators.harmonize import parse_timestamped_rows
from hazegrid.primitives.execution import materialize
from hazegrid.primitives.ordered import with_bounded_window

_SENSOR_KEYS = ["location_id", "sensor_id"]


def reporting_gaps(
    raw_df: DataFrame, *extra_cols: str, in_file_order: bool = False
) -> DataFrame:
    """Return rows that have a station and a timestamp, adding ``gap_hours`` since the sensor's previous row.

    The gap is null for a sensor's first row and for rows without a sensor ID. Rows are ordered by timestamp, or
    by ingestion order if ``in_file_order`` is set, in which case out-of-order rows produce negative gaps.
    """
    df = materialize(
        parse_timestamped_rows(raw_df, "ingest_seq", *_SENSOR_KEYS, *extra_cols).dropna(
            subset=["location_id"]
        )
    )

    def compute_gap(window: WindowSpec) -> dict[str, Column]:
        gap_hours = hours_between(F.lag("datetime_utc").over(window), "datetime_utc")
        return {"gap_hours": F.when(F.isnotnull("sensor_id"), gap_hours)}

    order_cols = ["ingest_seq"] if in_file_order else ["datetime_utc", "ingest_seq"]
    return with_bounded_window(df, _SENSOR_KEYS, order_cols, compute_gap, before=1)


def reporting_frequency(
    raw_df: DataFrame,
    in_file_order: bool = False,
    counting: dict[str, Column] | None = None,
) -> DataFrame:
    """Return each station's first ingested name, row and sensor counts, and gap statistics across all its sensors.

    ``counting`` maps additional column names to conditions; each column counts the station's matching rows.
    """
    counting = counting or {}
    gaps = reporting_gaps(
        raw_df.withColumns(counting),
        "location_name",
        *counting,
        in_file_order=in_file_order,
    )
    sensor_stats = gaps.groupBy(*_SENSOR_KEYS).agg(
        F.min(F.struct("ingest_seq", "location_name")).alias("first_row"),
        F.count("*").alias("row_count"),
        *(F.count_if(name).alias(name) for name in counting),
        F.count("gap_hours").alias("gap_count"),
        F.sum("gap_hours").alias("gap_sum"),
        F.min("gap_hours").alias("shortest"),
        F.max("gap_hours").alias("longest"),
    )
    return sensor_stats.groupBy("location_id").agg(
        F.expr("min(first_row).location_name AS location_name"),
        F.sum("row_count").alias("measurement_count"),
        F.count("sensor_id").alias("unique_sensors"),
        *(F.sum(name).alias(name) for name in counting),
        F.expr("try_divide(sum(gap_sum), sum(gap_count)) AS avg_frequency_hours"),
        F.min("shortest").alias("min_frequency_hours"),
        F.max("longest").alias("max_frequency_hours"),
    )


def frequency_summary(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the station count and the mean, minimum and maximum of per-station mean gaps.

    A sensor's gaps sum to the span between its first and last timestamps, so no sort is needed.
    """
    df = parse_timestamped_rows(raw_df, *_SENSOR_KEYS).dropna(subset=["location_id"])
    sensor_stats = df.groupBy(*_SENSOR_KEYS).agg(
        hours_between(F.min("datetime_utc"), F.max("datetime_utc")).alias("span"),
        F.expr("count(*) - 1 AS gaps"),
    )
    sensor_filter = "FILTER (WHERE sensor_id IS NOT NULL)"
    station_stats = sensor_stats.groupBy("location_id").agg(
        F.expr(
            f"try_divide(sum(span) {sensor_filter}, sum(gaps) {sensor_filter}) AS hours"
        )
    )
    return station_stats.selectExpr(
        "count(*) AS station_count",
        "avg(hours) AS mean_hours",
        "min(hours) AS min_hours",
        "max(hours) AS max_hours",
    )
