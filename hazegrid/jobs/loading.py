"""Jobs that load user-supplied raw tables, downloaded histories and export files for analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_number
from hazegrid.functions.index_proxy import HIGH_PM25
from hazegrid.jobs.ingest import RAW_TABLE
from hazegrid.jobs.result import JobResult, collect_metrics_by
from hazegrid.operators.episodes import detect_episodes
from hazegrid.operators.feed import SERIES_KEYS, hourly_means, readings
from hazegrid.operators.gases import convert_by_temperature
from hazegrid.operators.imputation import interpolate
from hazegrid.operators.loading import (
    LOADED,
    as_measurements,
    match_station_names,
    validate_readings,
)
from hazegrid.operators.rollups import rollup
from hazegrid.operators.sensors import smooth_with_rolling_median
from hazegrid.primitives.execution import prepare_lookup_table, run_concurrently
from hazegrid.primitives.ordered import with_row_number
from hazegrid.sources.history import HistoryFetch
from hazegrid.sources.raw import RAW_COLUMNS
from hazegrid.sources.tables import table_path
from hazegrid.sources.wide import CELL_ORDER, unpivot_exports
from hazegrid.storage.files import write_csv, write_parquet


def build_measurements(
    raw: DataFrame | None,
    attempts: DataFrame | None,
    stations: DataFrame,
    output: str,
    converted_gases: DataFrame | None = None,
) -> JobResult:
    """Load raw readings, downloaded histories or both into ``measurements``, writing rejected rows to ``set_aside``.

    The output can be used as the data directory for any measurements analysis. Reports row counts by source and
    status. Gas readings in mass units are rejected unless ``converted_gases`` for the same raw table is provided.
    """
    histories = None if attempts is None else HistoryFetch(attempts).readings()
    validated = validate_readings(raw, histories, stations, converted=converted_gases)
    is_loaded = F.col("status") == LOADED
    counts, *_ = run_concurrently(
        stations.sparkSession,
        validated.groupBy("source", "status").count().collect,
        lambda: write_parquet(
            as_measurements(validated.filter(is_loaded)),
            table_path(output, "measurements"),
        ),
        lambda: write_parquet(validated.filter(~is_loaded), f"{output}/set_aside"),
    )
    return JobResult(
        validated,
        {f"{source}_{status}": count for source, status, count in sorted(counts)},
    )


def convert_gases(
    raw: DataFrame, output: str, hours: float = 3, default_celsius: float = 25.0
) -> JobResult:
    """Convert gas mass concentrations to ppb or ppm and write ``converted_gases`` for loading into ``measurements``.

    Each conversion uses the station's latest temperature within the preceding ``hours``, falling back to
    ``default_celsius``. Reports, per gas, how many rows were converted and how many of those used the default.
    """
    converted = convert_by_temperature(raw, timedelta(hours=hours), default_celsius)
    stored = write_parquet(converted, table_path(output, "converted_gases"))
    count_exprs = F.count("*").alias("converted"), F.count_if("default_used").alias(
        "defaulted"
    )
    return JobResult(
        stored,
        collect_metrics_by(stored.groupBy("parameter").agg(*count_exprs), "parameter"),
    )


def analyse_exports(
    lines: DataFrame, output: str, zone: str | None = None, threshold: float = HIGH_PM25
) -> JobResult:
    """Build ``measurements``, ``rollups``, a smoothed ``hourly`` series and its ``episodes`` from wide PM2.5 exports.

    A rolling median filters noise and short gaps are interpolated, so that a spike or missing hour does not create
    or split an episode. ``imputed_hours`` counts the interpolated hours in each episode.
    """
    unpivoted = unpivot_exports(lines, zone=zone).dropna(
        subset=["datetime_utc", "value"]
    )
    projected = unpivoted.select(
        *CELL_ORDER, "location_id", "sensor_id", "parameter", "datetime_utc", "value"
    )
    numbered = with_row_number(projected, CELL_ORDER, name="ingest_seq")
    feed = write_parquet(as_measurements(numbered), table_path(output, "measurements"))

    def build_episodes() -> DataFrame:
        smoothed = smooth_with_rolling_median(feed).withColumn(
            "value", F.col("smoothed_value")
        )
        series = write_parquet(
            interpolate(hourly_means(smoothed, SERIES_KEYS)), f"{output}/hourly"
        )
        hourly = series.dropna(subset=["value"]).withColumn(
            "hour", hour_number("hour_start")
        )
        episodes = detect_episodes(
            hourly, threshold, F.count_if("imputed").alias("imputed_hours")
        )
        station_names = unpivoted.select("location_id", "location_name").distinct()
        return write_parquet(
            station_names.join(episodes, "location_id"), f"{output}/episodes"
        )

    episodes, _ = run_concurrently(
        lines.sparkSession,
        build_episodes,
        lambda: write_parquet(rollup(readings(feed), SERIES_KEYS), f"{output}/rollups"),
    )
    return JobResult(episodes, {"readings": feed.count(), "episodes": episodes.count()})


def link_exports(
    lines: DataFrame, stations: DataFrame, output: str, zone: str | None = None
) -> JobResult:
    """Match station names in wide exports to the station catalogue and write the mapping to ``links``.

    Matched readings are written to ``raw`` with the catalogue's IDs and coordinates. Unmatched readings keep their
    assigned IDs and are written to ``unlinked`` with a ``reason`` column.
    """
    unpivoted = unpivot_exports(lines, zone=zone)
    links = write_parquet(match_station_names(unpivoted, stations), f"{output}/links")
    station_lookup = links.select(
        "location_id", "link", "station_id", "listed_sensor", "latitude", "longitude"
    )
    joined = unpivoted.join(prepare_lookup_table(station_lookup), "location_id")
    catalogue_columns = {
        "location_id": F.col("station_id"),
        "sensor_id": F.col("listed_sensor"),
        "coordinates_latitude": F.col("latitude"),
        "coordinates_longitude": F.col("longitude"),
    }
    matched = (
        joined.filter("link = 'matched'")
        .withColumns(catalogue_columns)
        .select(*RAW_COLUMNS)
    )
    unmatched = joined.filter("link != 'matched'").selectExpr(
        *RAW_COLUMNS, "link AS reason"
    )
    matched_count, unmatched_count = run_concurrently(
        lines.sparkSession,
        lambda: write_csv(matched, f"{output}/{RAW_TABLE}"),
        lambda: write_csv(unmatched, f"{output}/unlinked"),
    )
    return JobResult(
        links.drop("listed_sensor"),
        {"matched_rows": matched_count, "unlinked_rows": unmatched_count},
    )
