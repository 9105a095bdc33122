"""End-to-end pipeline from the station service to city chart data, with checkpointed stages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.functions.geo import Box
from hazegrid.jobs.download import (
    history_readings,
    history_sensors,
    listed_stations,
    read_listing,
)
from hazegrid.jobs.result import JobResult
from hazegrid.operators.cities import period_means
from hazegrid.operators.feed import SERIES_KEYS, hourly_means, is_usable
from hazegrid.operators.imputation import MAX_GAP_HOURS, interpolate
from hazegrid.operators.stations import is_eligible, station_cities
from hazegrid.primitives.ordered import with_bounded_window
from hazegrid.session import prepare
from hazegrid.sources.history import HistoryFetch
from hazegrid.sources.listings import parse_listing, skipped_pages
from hazegrid.sources.recording import RecordedService
from hazegrid.sources.service import Service
from hazegrid.storage.stages import StageStore


def build_city_trends(
    spark: SparkSession,
    service: Service | RecordedService,
    output: str,
    country_id: int,
    since: date,
    until: date,
    areas: Sequence[str | int | Box] | None = None,
    max_gap: int = MAX_GAP_HOURS,
    allow_partial: bool = False,
) -> JobResult:
    """Download the histories of a country's eligible monitors and write hourly, daily and monthly ``city_means``.

    Intermediate tables include the selected ``stations``, their ``readings``, ``dropped`` readings with a reason, and
    ``hourly`` series with short gaps interpolated. ``skipped_pages`` and ``failed_sensors`` do not fail the job.
    Stations are listed by country unless ``areas`` is given. Rerunning with the same output directory reuses
    completed stages, so their requests are not repeated.
    """
    stages = StageStore(prepare(spark), output)

    def select_eligible_stations() -> DataFrame:
        eligible = listed_stations(pages).filter(
            (F.col("country_id") == country_id) & is_eligible(service.now())
        )
        return station_cities(eligible, "*").drop("location_id")

    listing_areas = [country_id] if areas is None else areas
    pages = stages.table(
        "listing",
        lambda: parse_listing(
            read_listing(spark, service, listing_areas, allow_partial)[0]
        ),
    )
    skipped = stages.table("skipped_pages", lambda: skipped_pages(pages))
    stations = stages.table("stations", select_eligible_stations)
    sensors = history_sensors(stations)
    attempts = stages.table(
        "history_pages", lambda: service.fetch_histories(sensors, since, until)
    )

    def build_history_fetch() -> HistoryFetch:
        return HistoryFetch(attempts, service.max_attempts)

    failed_sensors = stages.table(
        "failed_sensors",
        lambda: sensors.join(
            build_history_fetch().complete_sensors(), "sensor_id", "anti"
        ),
    )
    readings = stages.table(
        "readings",
        lambda: history_readings(build_history_fetch(), sensors, since, until),
    )
    dropped = stages.table(
        "dropped", lambda: _with_drop_reason(readings).filter("reason IS NOT NULL")
    )
    hourly = stages.table(
        "hourly",
        lambda: interpolate(
            hourly_means(
                _with_drop_reason(readings).filter("reason IS NULL"), SERIES_KEYS
            ),
            max_gap,
        ),
    )
    city_means = stages.table(
        "city_means", lambda: period_means(hourly, stations), ["grain", "parameter"]
    )
    tables_to_count = {
        "stations": stations,
        "failed_sensors": failed_sensors,
        "readings": readings,
        "dropped_readings": dropped,
    }
    skipped_count = skipped.selectExpr(
        "coalesce(sum(last_page - first_page + 1), 0)"
    ).first()[0]
    return JobResult(
        city_means,
        {name: df.count() for name, df in tables_to_count.items()}
        | {"skipped_pages": skipped_count},
    )


def _with_drop_reason(readings: DataFrame) -> DataFrame:
    """Add a drop ``reason``, null for valid readings. All but the first per sensor and timestamp are duplicates."""
    dedup_keys = ["location_id", "sensor_id", "datetime_utc"]
    with_previous = with_bounded_window(
        readings,
        dedup_keys,
        ["page", "position"],
        lambda window: {"earlier": F.lag("page").over(window)},
        before=1,
    )
    reason = F.when(F.isnotnull("earlier"), "repeat").when(
        F.isnull("value"), "no_value"
    )
    return with_previous.select(
        *readings.columns, reason.when(~is_usable(), "out_of_range").alias("reason")
    )
