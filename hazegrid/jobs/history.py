"""Jobs that store and export historical sensor readings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.geo import STUDY_AREA, Box
from hazegrid.functions.vocabulary import GRID_POLLUTANTS
from hazegrid.jobs.result import JobResult
from hazegrid.operators.stations import pollutant_sensors
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.sources.history import HistoryFetch
from hazegrid.storage.files import write_csv
from hazegrid.storage.versioned import AppendTable
from hazegrid.storage.wide_csv import write_wide_csv

_STORED_READINGS = "sensor_id bigint, page int, position int, datetime string, value double, datetime_utc timestamp"


def store_sensor_histories(attempts: DataFrame, output: str) -> JobResult:
    """Append fully fetched histories to ``readings``, write ``failed_sensors`` and return a per-sensor summary.

    Sensors already stored are skipped, so the job is safe to rerun after refetching the failed sensors.
    """
    fetch = HistoryFetch(attempts)
    table = AppendTable(attempts.sparkSession, f"{output}/readings", _STORED_READINGS)
    new_readings = fetch.readings()
    if version := table.next_version():
        new_readings = new_readings.join(
            prepare_lookup_table(table.read().select("sensor_id").distinct()),
            "sensor_id",
            "left_anti",
        )
    table.append(version, new_readings)

    reading_stats = (
        table.read()
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("datetime_utc").alias("first_time"),
            F.max("datetime_utc").alias("last_time"),
        )
    )
    sensor_summary = materialize(
        fetch.outcomes()
        .join(reading_stats, "sensor_id", "left")
        .fillna(0, ["reading_count"])
    )
    failed_sensors = sensor_summary.filter("outcome = 'failed'").select(
        "sensor_id", "failed_page"
    )
    return JobResult(
        sensor_summary,
        {"failed_sensors": write_csv(failed_sensors, f"{output}/failed_sensors")},
    )


def station_histories(
    attempts: DataFrame,
    stations: DataFrame,
    since: date,
    until: date,
    box: Box = STUDY_AREA,
    pollutants: dict[str, int] = GRID_POLLUTANTS,
) -> DataFrame:
    """Return ``value`` and ``datetime_utc``, deduplicated by ``parameter``, ``datetime`` string and ``location_id``.

    ``since`` is inclusive and ``until`` is exclusive. If a station has several readings for a timestamp, its
    first-listed sensor takes precedence, even if that sensor's value is null.
    """
    sensors = pollutant_sensors(stations, box, pollutants).selectExpr(
        "sensor_id", "parameter", "location_id", "position AS place_in_list"
    )
    period_filter = (
        f"datetime_utc >= TIMESTAMP '{since}' AND datetime_utc < TIMESTAMP '{until}'"
    )
    readings = (
        HistoryFetch(attempts)
        .readings(of=prepare_lookup_table(sensors))
        .filter(period_filter)
    )
    dedup_keys = ["parameter", "datetime", "location_id"]
    return keep_first(
        readings, dedup_keys, ["place_in_list", "page", "position"]
    ).select(*dedup_keys, "value", "datetime_utc")


def export_wide_histories(
    attempts: DataFrame,
    stations: DataFrame,
    output: str,
    since: date,
    until: date,
    box: Box = STUDY_AREA,
) -> JobResult:
    """Write one time-by-station CSV table per pollutant under ``wide``, and return the non-null readings."""
    readings = materialize(
        station_histories(attempts, stations, since, until, box).drop("datetime_utc")
    )
    write_wide_csv(readings, f"{output}/wide")
    return JobResult(readings.dropna(subset=["value"]))
