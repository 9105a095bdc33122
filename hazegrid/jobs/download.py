"""Download data from the live or recorded station service into an input directory for downstream jobs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.functions.geo import STUDY_AREA, Box
from hazegrid.jobs.catalogue import IncompleteCrawlError
from hazegrid.jobs.result import JobResult, collect_metrics
from hazegrid.jobs.snapshot import take_snapshots
from hazegrid.operators.stations import pollutant_sensors, select_stations
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.session import prepare
from hazegrid.sources.history import HistoryFetch
from hazegrid.sources.listings import (
    is_last_page,
    parse_listing,
    extract_listing_records,
)
from hazegrid.sources.polls import validate_poll_items, join_polls_to_stations
from hazegrid.sources.raw import typed
from hazegrid.sources.recording import RecordedService
from hazegrid.sources.service import Service
from hazegrid.sources.tables import get_table_columns, table_path
from hazegrid.storage.files import write_parquet


def download(
    spark: SparkSession,
    service: Service | RecordedService,
    output: str,
    areas: Sequence[str | int | Box],
    history: tuple[date, date] | None = None,
    city: str = "",
    cap: int = 0,
    latest_hours: float = 3,
    allow_partial: bool = False,
    box: Box = STUDY_AREA,
) -> JobResult:
    """Download the stations in ``areas``, their latest readings and, given a ``history`` range, sensor histories.

    Service responses are saved as input tables for downstream jobs, along with each station's ``latest_readings``,
    the ``snapshots`` for ``box`` and the ``history_readings``. ``city`` and a positive ``cap`` filter the stations
    before any per-station request is made. The steps run sequentially because they share a rate limit.

    If a listing is incomplete, the job fails before writing any output, unless ``allow_partial`` is set.
    Failed pages, polls and sensors are reported without failing the job. Returns one summary row per station.
    """

    def save_table(rows: DataFrame, table_name: str) -> DataFrame:
        return write_parquet(rows, table_path(output, table_name))

    pages, listing_failures = read_listing(
        prepare(spark), service, areas, allow_partial
    )
    all_stations = listed_stations(parse_listing(save_table(pages, "location_pages")))
    catalogue = save_table(
        all_stations.select(*get_table_columns("stations")), "stations"
    )
    coordinate_cols = [
        "id",
        "name AS location_name",
        "coordinates.latitude AS lat",
        "coordinates.longitude AS lon",
    ]
    save_table(catalogue.selectExpr(*coordinate_cols), "grid_stations")
    parameter_pages = save_table(
        service.poll_parameters(spark, service.now() - timedelta(hours=latest_hours)),
        "parameter_pages",
    )
    snapshots = take_snapshots(
        parameter_pages, f"{output}/snapshots", latest_hours, box
    )

    stations = select_stations(catalogue, None, city, cap)
    polls = save_table(
        service.poll_stations(stations).dropDuplicates(["response_id"]), "station_polls"
    )
    poll_items = materialize(
        typed(validate_poll_items(join_polls_to_stations(polls, stations)))
    )
    save_table(poll_items.filter("verdict != 'failed'"), "latest_readings")
    station_stats = [
        _aggregate_by_station(
            poll_items,
            failed_polls="count_if(verdict = 'failed')",
            latest_items="count_if(verdict != 'failed')",
        ),
        _aggregate_by_station(snapshots.table, snapshot_items="count(*)"),
    ]
    if history:
        sensors = materialize(history_sensors(stations))
        fetch = HistoryFetch(
            save_table(service.fetch_histories(sensors, *history), "history_pages"),
            service.max_attempts,
        )
        failed_sensors = save_table(
            sensors.join(fetch.complete_sensors(), "sensor_id", "anti"),
            "failed_sensors",
        )
        readings = save_table(
            history_readings(fetch, sensors, *history), "history_readings"
        )
        time_range_exprs = {
            "first_time": "min(datetime_utc)",
            "last_time": "max(datetime_utc)",
        }
        station_stats += [
            _aggregate_by_station(sensors, sensor_count="count(*)"),
            _aggregate_by_station(failed_sensors, failed_sensors="count(*)"),
            _aggregate_by_station(
                readings,
                history_count="count(*)",
                **time_range_exprs,
                mean_value="avg(value)",
            ),
        ]

    summary = stations.selectExpr("id AS location_id", "name")
    for stats in station_stats:
        summary = summary.join(stats, "location_id", "left")
    summary = materialize(
        summary.fillna(0, [name for name, dtype in summary.dtypes if dtype == "bigint"])
    )
    failure_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in summary.columns
        if name.startswith("failed_")
    )
    metrics = collect_metrics(
        summary.selectExpr("count(*) AS stations", *failure_exprs)
    )
    return JobResult(
        summary,
        metrics
        | listing_failures
        | {"polls_cut_short": snapshots.report["polls_cut_short"]},
    )


def read_listing(
    spark: SparkSession,
    service: Service | RecordedService,
    areas: Sequence[str | int | Box],
    allow_partial: bool,
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``location_pages`` and failure counts. An incomplete listing raises unless ``allow_partial`` is set."""
    pages = service.list_stations(spark, areas)
    failures = _count_listing_failures(pages)
    if failures["unfinished_listings"] and not allow_partial:
        raise IncompleteCrawlError(
            f"{failures['unfinished_listings']} station listings broke off; nothing was stored."
        )
    return pages, failures


def listed_stations(parsed_pages: DataFrame) -> DataFrame:
    """Return the first listing record for each station, with the catalogue columns and ``country_id``."""
    unique_stations = keep_first(
        extract_listing_records(parsed_pages).dropna(subset=["id"]),
        ["id"],
        ["crawl_id", "page", "position"],
    )
    return unique_stations.select(*get_table_columns("stations"), "country_id")


def history_sensors(stations: DataFrame) -> DataFrame:
    """Return (location_id, sensor_id, parameter) for mapped pollutants, keeping the first per station and sensor."""
    sensors = pollutant_sensors(stations, box=None).select(
        "location_id", "sensor_id", "parameter", "position"
    )
    return keep_first(sensors, ["location_id", "sensor_id"], ["position"]).drop(
        "position"
    )


def history_readings(
    fetch: HistoryFetch, sensors: DataFrame, since: date, until: date
) -> DataFrame:
    """Return the sensors' readings in ``[since, until)``, without validating their values."""
    readings = fetch.readings(of=prepare_lookup_table(sensors)).drop("datetime")
    return readings.filter(
        f"datetime_utc >= TIMESTAMP '{since}' AND datetime_utc < TIMESTAMP '{until}'"
    )


def _aggregate_by_station(rows: DataFrame, **aggregates: str) -> DataFrame:
    return rows.groupBy("location_id").agg(
        *(F.expr(expr).alias(name) for name, expr in aggregates.items())
    )


def _count_listing_failures(pages: DataFrame) -> dict[str, int]:
    """Count failed pages and crawls that did not reach the last page."""
    crawls = (
        parse_listing(pages)
        .groupBy("crawl_id")
        .agg(
            F.bool_or(is_last_page()).alias("ended"),
            F.expr("count_if(NOT good) AS failed"),
        )
    )
    count_exprs = (
        "count_if(NOT ended) AS unfinished_listings",
        "coalesce(sum(failed), 0) AS failed_listing_pages",
    )
    return collect_metrics(crawls.selectExpr(*count_exprs))
