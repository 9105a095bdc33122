"""Queries that ingest readings from the station service and from files."""

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hazegrid.jobs import (
    archive,
    backfill,
    download,
    history,
    ingest,
    loading,
    snapshot,
)
from hazegrid.jobs.city_trends import build_city_trends
from hazegrid.operators.quality import table_summary
from hazegrid.operators.stations import select_stations
from hazegrid.plans import AS_OF, COUNTRY_ID, HISTORY_SINCE, HISTORY_UNTIL
from hazegrid.primitives.execution import run_concurrently
from hazegrid.session import scratch_folder
from hazegrid.sources.history import HistoryFetch
from hazegrid.sources.listings import parse_listing
from hazegrid.sources.polls import (
    join_polls_to_stations,
    extract_unvalidated_rows,
    validation_counts,
)
from hazegrid.sources.raw import read_raw_csv, typed, cast_with_invalid_count
from hazegrid.sources.recording import RecordedService
from hazegrid.sources.tables import load_table, load_tables
from hazegrid.sources.text_files import read_pollutant_files
from hazegrid.sources.wide import unpivot_pollutants
from hazegrid.storage.files import write_csv


def _load_recording(spark: SparkSession, data_dir: str) -> RecordedService:
    """Load the recorded service. Its requests cannot be reissued, so the queries accept a partial station listing."""
    tables = load_tables(
        spark,
        data_dir,
        "listing_attempts",
        "station_polls",
        "parameter_pages",
        "history_attempts",
    )
    return RecordedService(*tables, AS_OF)


def live_service_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job against recorded requests and summarize latest readings and histories per station."""
    service = _load_recording(spark, data_dir)
    output_dir = scratch_folder(spark, "download")
    return download.download(
        spark,
        service,
        output_dir,
        (),
        (HISTORY_SINCE, HISTORY_UNTIL),
        allow_partial=True,
    ).table


def service_to_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the recorded service to hourly, daily and monthly city averages."""
    service = _load_recording(spark, data_dir)
    output_dir = scratch_folder(spark, "trends")
    period = HISTORY_SINCE, HISTORY_UNTIL
    return build_city_trends(
        spark, service, output_dir, COUNTRY_ID, *period, areas=(), allow_partial=True
    ).table


def backfill_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an archive from the recording in four-day batches; summarize it per listed sensor and completed day."""
    service = _load_recording(spark, data_dir)
    output_dir = scratch_folder(spark, "backfill")
    stations = download.listed_stations(parse_listing(service.list_stations(spark, ())))
    return backfill.backfill_histories(
        service, stations, output_dir, HISTORY_SINCE, HISTORY_UNTIL, slice_days=4
    ).table


def build_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all raw readings and history results and return each with its load status."""
    sources = load_tables(spark, data_dir, "raw_readings", "history_pages", "stations")
    return loading.build_measurements(
        *sources, scratch_folder(spark, "measurements")
    ).table


def ingest_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and deduplicate the latest API readings for the country's stations."""
    polls, stations = load_tables(spark, data_dir, "station_polls", "stations")
    return ingest.ingest_service(polls, stations, scratch_folder(spark, "ingest")).table


def ingest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide PM2.5 exports into the long-format raw table and assign station IDs."""
    return ingest.ingest_exports(
        load_table(spark, data_dir, "export_lines"), scratch_folder(spark, "ingest")
    ).table


def ingest_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest entry point under each configuration and report the selected source and a raw table summary."""

    def ingest_and_summarize(force_api: bool, file_present: bool) -> DataFrame:
        result = ingest.ingest(
            (
                partial(load_table, spark, data_dir, "export_lines")
                if file_present
                else None
            ),
            partial(load_tables, spark, data_dir, "station_polls", "stations"),
            scratch_folder(spark, "ingest"),
            force_api,
        )
        config_exprs = f"{force_api} AS force_api", f"{file_present} AS file_present"
        return table_summary(result.table).selectExpr(
            *config_exprs, f"'{result.report['source']}' AS source", "*"
        )

    tasks = (
        partial(ingest_and_summarize, *config)
        for config in product((False, True), repeat=2)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def ingest_api_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all polled items as received, then apply basic cleaning."""
    polls, stations = load_tables(spark, data_dir, "station_polls", "stations")
    return ingest.ingest_and_clean(
        polls, stations, scratch_folder(spark, "ingest")
    ).table


def flatten_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items polled from the country's stations into typed raw rows, without validation."""
    polls, stations = load_tables(spark, data_dir, "station_polls", "stations")
    return typed(
        extract_unvalidated_rows(
            join_polls_to_stations(polls, select_stations(stations))
        )
    )


def poll_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed responses, valid items and rejected items by reason for each polled station."""
    return validation_counts(load_table(spark, data_dir, "station_polls"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's readings from the last three hours in the study area."""
    pages = load_table(spark, data_dir, "parameter_pages")
    return snapshot.take_snapshots(pages, scratch_folder(spark, "snapshot")).table


def fetch_sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sensor's paginated history was fully fetched and summarize its readings."""
    attempts = load_table(spark, data_dir, "history_pages")
    return history.store_sensor_histories(
        attempts, scratch_folder(spark, "history")
    ).table


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all timestamped results for sensors whose history was fully fetched."""
    return HistoryFetch(load_table(spark, data_dir, "history_pages")).readings()


def history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export wide time-by-station tables for the study area and return their non-empty cells."""
    attempts, stations = load_tables(spark, data_dir, "history_pages", "stations")
    output_dir = scratch_folder(spark, "history")
    return history.export_wide_histories(
        attempts, stations, output_dir, HISTORY_SINCE, HISTORY_UNTIL
    ).table


def scan_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the study area's histories through wide CSV files and return them in long format."""
    attempts, stations = load_tables(spark, data_dir, "history_pages", "stations")
    output_dir = scratch_folder(spark, "history")
    history.export_wide_histories(
        attempts, stations, output_dir, HISTORY_SINCE, HISTORY_UNTIL
    )
    return unpivot_pollutants(read_pollutant_files(spark, f"{output_dir}/wide"))


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw table through CSV, cast its columns and count invalid cells per row."""
    path = scratch_folder(spark, "raw")
    write_csv(load_table(spark, data_dir, "raw_readings"), path)
    return cast_with_invalid_count(read_raw_csv(spark, path))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored, polled and exported readings into an archive and summarize it by source and month."""
    sources = load_tables(
        spark, data_dir, "raw_readings", "station_polls", "stations", "export_lines"
    )
    return archive.archive_sources(*sources, scratch_folder(spark, "archive")).table


def merge_new_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new polled readings into the stored readings (insert-only) and tag each row with its origin."""
    polls, raw_readings = load_tables(spark, data_dir, "station_polls", "raw_readings")
    return archive.merge_polls(
        polls, raw_readings, scratch_folder(spark, "merge")
    ).table
