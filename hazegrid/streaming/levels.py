"""Streaming jobs that incrementally maintain hourly means, grids and episodes from the sensor feed.

Each job logs the distinct readings it has processed, so duplicates are detected however late they arrive, and
recomputes only the part of its output affected by the batch's new readings.
"""

from abc import abstractmethod
from datetime import timedelta
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_number, hour_start, exceeds_interval
from hazegrid.functions.index_proxy import HIGH_PM25
from hazegrid.operators.feed import (
    READING_KEYS,
    SERIES_KEYS,
    hourly_means,
    filter_usable_rows,
)
from hazegrid.primitives.execution import run_concurrently
from hazegrid.sources.tables import SCHEMAS
from hazegrid.spatial.grid import CITY_GRID, Grid, interpolate
from hazegrid.storage.partitioned import DAY, HOUR, PeriodTable, ReadingLog
from hazegrid.storage.versioned import AppendTable, SnapshotTable
from hazegrid.streaming.job import ALLOWED_DELAY, StreamJob, is_late

_READINGS_SCHEMA = "location_id bigint, sensor_id bigint, parameter string, datetime_utc timestamp, value double"
_MEANS_SCHEMA = "location_id bigint, parameter string, hour_start timestamp, mean_value double, reading_count bigint"
_CELLS_SCHEMA = "hour_start timestamp, lat_idx int, lon_idx int, value double"
_EPISODES_SCHEMA = "location_id bigint, first_time timestamp, last_time timestamp, peak_value double, reading_count bigint"


class _ReadingStream(StreamJob):
    """Base job that logs the feed's distinct ``readings`` and updates a time-partitioned table from the new ones."""

    source_table = "measurements"
    table: PeriodTable

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.readings = ReadingLog(
            spark, f"{output}/readings", _READINGS_SCHEMA, READING_KEYS, DAY
        )

    @abstractmethod
    def update(self, new_readings: DataFrame, hours: list[int], batch_id: int) -> None:
        """Update the table from ``new_readings``. ``hours`` lists the hours they cover in ascending order."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_readings = self.readings.insert_new(
            batch_id, batch.select(*READING_KEYS).distinct()
        )
        if hours := self.readings.hours_in(new_readings):
            self.update(new_readings, hours, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyMeans(_ReadingStream):
    """Maintains ``hourly`` station means. Deliveries that exceed the allowed delay go to ``late_rows`` instead."""

    def __init__(
        self, spark: SparkSession, output: str, allowed_delay: timedelta = ALLOWED_DELAY
    ):
        super().__init__(spark, output)
        self.allowed_delay = allowed_delay
        self.table = PeriodTable(
            spark, f"{output}/hourly", _MEANS_SCHEMA, "hour_start", HOUR
        )
        self.late_rows = AppendTable(
            spark, f"{output}/late_rows", SCHEMAS["measurements"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_usable_rows(stream).withColumn(
            "late", is_late(self.allowed_delay)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        store_on_time = partial(super().store, batch.filter("NOT late"), batch_id)
        run_concurrently(
            self.spark,
            store_on_time,
            partial(self.late_rows.append, batch_id, batch.filter("late")),
        )

    def update(self, new_readings: DataFrame, hours: list[int], batch_id: int) -> None:
        hour = hour_start(hour_number("datetime_utc")).alias("hour_start")
        grouped = self.readings.read_hours(hours).groupBy(*SERIES_KEYS, hour)
        self.table.replace_periods(
            grouped.agg(
                F.avg("value").alias("mean_value"), F.count("*").alias("reading_count")
            )
        )


class LiveGrid(_ReadingStream):
    """Maintains the hourly PM2.5 ``grid``. Accepts arbitrarily late readings and re-interpolates only their hours."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grid_stations: DataFrame,
        grid: Grid = CITY_GRID,
    ):
        super().__init__(spark, output)
        self.grid_stations = grid_stations
        self.grid = grid
        self.table = PeriodTable(
            spark, f"{output}/grid", _CELLS_SCHEMA, "hour_start", HOUR
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_usable_rows(stream, ["pm25"])

    def update(self, new_readings: DataFrame, hours: list[int], batch_id: int) -> None:
        affected = self.readings.read_hours(hours)
        cells = interpolate(
            hourly_means(affected, ["location_id"]),
            self.grid_stations,
            ["hour"],
            self.grid,
        )
        self.table.replace_periods(cells.withColumn("hour_start", hour_start()))


class LiveEpisodes(_ReadingStream):
    """Maintains ``episodes``: runs of a station's on-time PM2.5 readings above threshold, at most ``max_gap`` apart.

    Spark's session windows emit a session only after it closes. Merging with the stored episodes also exposes the
    open ones. Episodes are partitioned by the day of their last reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold: float = HIGH_PM25,
        max_gap: timedelta = timedelta(hours=3),
        allowed_delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(spark, output)
        self.threshold = threshold
        self.max_gap = max_gap
        self.allowed_delay = allowed_delay
        self.table = PeriodTable(
            spark, f"{output}/episodes", _EPISODES_SCHEMA, "last_time", DAY
        )
        self.staged = SnapshotTable(
            spark, f"{output}/staged_episodes", _EPISODES_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_usable_rows(stream, ["pm25"]).filter(
            (F.col("value") > self.threshold) & ~is_late(self.allowed_delay)
        )

    def update(self, new_readings: DataFrame, hours: list[int], batch_id: int) -> None:
        # Readings in the same max_gap bucket share an episode, so pre-aggregate them to sort fewer rows per station.
        time_bucket = F.expr(
            f"floor(unix_seconds(datetime_utc) / {int(self.max_gap.total_seconds())}) AS period"
        )
        intervals = new_readings.groupBy("location_id", time_bucket).agg(
            F.min("datetime_utc").alias("first_time"),
            F.max("datetime_utc").alias("last_time"),
            F.max("value").alias("peak_value"),
            F.count("*").alias("reading_count"),
        )
        periods = self.table.periods_from(
            hours[0] - ceil(self.max_gap / timedelta(hours=1))
        )
        # Stage the merged episodes first, so that a replayed batch does not double-count its readings.
        self.staged.replace(
            batch_id,
            self._merged(
                self.table.read_periods(periods).union(intervals.drop("period"))
            ),
        )
        self.table.replace_periods(self.staged.read(before=batch_id + 1), periods)

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge each station's episode intervals that overlap or are at most ``max_gap`` apart."""
        station_window = Window.partitionBy("location_id").orderBy(
            "first_time", "last_time"
        )
        previous_end = F.max("last_time").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = intervals.withColumn(
            "follows_break", exceeds_interval("first_time", previous_end, self.max_gap)
        )
        numbered = flagged.withColumn(
            "episode", F.count_if("follows_break").over(station_window)
        )
        return numbered.groupBy("location_id", "episode").agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("peak_value").alias("peak_value"),
            F.sum("reading_count").alias("reading_count"),
        )
