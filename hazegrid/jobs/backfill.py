"""Backfill the sensor history archive from the station service, one date slice at a time.

Downloading years of history takes days under a rate limit. Slicing keeps pagination shallow and limits the impact of
a sensor failure or an interrupted run to one slice. The archive tracks completed days, so the same job resumes a
backfill, retries failures, picks up new sensors and runs daily incremental loads.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.jobs.download import history_readings, history_sensors
from hazegrid.jobs.result import JobResult, collect_metrics
from hazegrid.operators.feed import SENSOR_KEYS
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.sources.history import HistoryFetch
from hazegrid.sources.recording import RecordedService
from hazegrid.sources.service import Service
from hazegrid.storage.versioned import AppendTable

_SENSOR_DAY = [*SENSOR_KEYS, "day"]
_ARCHIVE = "location_id bigint, sensor_id bigint, parameter string, day date, datetime_utc timestamp, value double"


class HistoryArchive:
    """Readings for whole UTC days, each committed atomically with a completion marker (a null-timestamp row)."""

    def __init__(self, spark: SparkSession, output: str):
        self._table = AppendTable(spark, f"{output}/history_archive", _ARCHIVE)

    def readings(self) -> DataFrame:
        """Return the readings as received from the service, including duplicates and null values."""
        return self._table.read().filter("datetime_utc IS NOT NULL")

    def days(self) -> DataFrame:
        """Return the fully downloaded sensor-days, including those with no readings."""
        return self._table.read().filter("datetime_utc IS NULL").select(*_SENSOR_DAY)

    def add(self, sensor_days: DataFrame, readings: DataFrame) -> None:
        """Append sensor-days and their matching readings. The days must not already be archived."""
        sensor_days = materialize(sensor_days)
        matched = readings.withColumn("day", F.to_date("datetime_utc")).join(
            prepare_lookup_table(sensor_days), _SENSOR_DAY, "semi"
        )
        self._table.append(
            self._table.next_version(),
            matched.unionByName(sensor_days, allowMissingColumns=True),
        )


def backfill_histories(
    service: Service | RecordedService,
    stations: DataFrame,
    output: str,
    since: date,
    until: date,
    slice_days: int = 30,
) -> JobResult:
    """Backfill the sensor-days missing from ``history_archive`` for the given stations.

    Each slice is requested only for sensors with missing days in it. Days that have not ended are left for a later
    run. Stored days are never refreshed, so set ``until`` early enough for late readings to have reached the service.
    The date range and ``slice_days`` may change between runs. Returns one row per sensor and elapsed day in the range,
    with its ``stored`` flag, ``reading_count`` and ``mean_value``.
    """
    if slice_days < 1:
        raise ValueError("A slice needs at least one day.")
    archive = HistoryArchive(stations.sparkSession, output)
    expected_days = _with_each_day(
        materialize(history_sensors(stations)), since, min(until, service.now().date())
    )
    missing_days = materialize(expected_days.join(archive.days(), _SENSOR_DAY, "anti"))
    date_ranges = _missing_date_ranges(missing_days, since, slice_days)
    for start, end in date_ranges:
        pending_days = missing_days.filter(
            (F.col("day") >= start) & (F.col("day") < end)
        )
        sensors = pending_days.select(*SENSOR_KEYS).distinct()
        fetch = HistoryFetch(
            materialize(service.fetch_histories(sensors, start, end)),
            service.max_attempts,
        )
        completed_days = pending_days.join(
            fetch.complete_sensors(), "sensor_id", "semi"
        )
        archive.add(completed_days, history_readings(fetch, sensors, start, end))

    coverage = materialize(_build_coverage_report(archive, expected_days, since, until))
    metrics = collect_metrics(
        coverage.selectExpr(
            "count_if(stored) AS stored_days", "count_if(NOT stored) AS missing_days"
        )
    )
    return JobResult(coverage, {"slices_asked": len(date_ranges), **metrics})


def _with_each_day(sensors: DataFrame, since: date, until: date) -> DataFrame:
    days = F.explode(F.sequence(F.lit(since), F.lit(max(since, until))))
    return sensors.withColumn("day", days).filter(F.col("day") < until)


def _missing_date_ranges(
    missing_days: DataFrame, since: date, slice_days: int
) -> list[tuple[date, date]]:
    """Collect the [start, end) span of missing days in each slice. The result size is bounded by the date range."""
    by_slice = missing_days.groupBy(
        F.floor(F.date_diff("day", F.lit(since)) / slice_days)
    )
    return sorted(
        (start, end)
        for _, start, end in by_slice.agg(
            F.min("day"), F.date_add(F.max("day"), 1)
        ).collect()
    )


def _build_coverage_report(
    archive: HistoryArchive, expected_days: DataFrame, since: date, until: date
) -> DataFrame:
    in_period = F.col("day").between(since, until)
    by_sensor_day = archive.readings().filter(in_period).groupBy(*_SENSOR_DAY)
    daily_stats = by_sensor_day.agg(
        F.count("*").alias("reading_count"), F.avg("value").alias("mean_value")
    )
    stored_days = archive.days().filter(in_period).withColumn("stored", F.lit(True))
    coverage = expected_days.join(stored_days, _SENSOR_DAY, "left").join(
        daily_stats, _SENSOR_DAY, "left"
    )
    return coverage.fillna({"stored": False, "reading_count": 0})
