"""Build and maintain the station and region catalogues."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import to_time
from hazegrid.functions.clock import as_utc
from hazegrid.functions.geo import Box
from hazegrid.jobs.result import JobResult, collect_metrics
from hazegrid.operators.stations import (
    DEFAULT_COUNTRY,
    eligible_monitors,
    in_box,
    is_eligible,
)
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.execution import materialize, run_concurrently
from hazegrid.primitives.ordered import with_row_number
from hazegrid.sources.geojson import parse_regions
from hazegrid.sources.listings import (
    LISTING_RECORD_ORDER,
    get_latest_listing_records,
    pages_within_crawl,
    parse_final_attempts,
    extract_listing_records,
    skipped_pages,
)
from hazegrid.sources.tables import get_table_columns, table_path
from hazegrid.spatial.regions import describe_regions
from hazegrid.storage.files import write_csv, write_parquet, write_table
from hazegrid.storage.versioned import SnapshotTable

_LISTED_FIELDS = ["name", "locality", "latitude", "longitude", "is_monitor"]
_LISTED = "name string, locality string, latitude double, longitude double, is_monitor boolean"

# ``seen`` identifies the source listing record, so an out-of-order crawl cannot overwrite newer values.
# ``original`` holds the field values from the initial load.
_STATION_LIST = f"""
    id bigint, {_LISTED}, seen struct<fetched_at timestamp, crawl_id bigint, page int, position int>,
    original struct<{_LISTED}>, action string"""


class IncompleteCrawlError(RuntimeError):
    """Raised when a crawl is missing required pages."""


def collect_crawls(pages: DataFrame, output: str, strict: bool = False) -> JobResult:
    """Write the ``stations`` and ``skipped_pages`` tables from crawled listing pages.

    With ``strict``, any skipped page fails the job before the station table is modified.
    """
    crawled_pages = pages_within_crawl(pages)
    metrics = _write_skipped_pages(crawled_pages, output)
    if strict and metrics["skipped_pages"]:
        raise IncompleteCrawlError(
            f"{metrics['skipped_pages']} pages could not be read; see {output}/skipped_pages."
        )
    stations = write_parquet(
        extract_listing_records(crawled_pages), f"{output}/stations"
    ).selectExpr(
        "crawl_id",
        "page",
        "position",
        "id",
        "name",
        "locality",
        "country.code AS country_code",
        "coordinates.*",
        "is_monitor",
        "array_size(sensors) AS sensor_count",
    )
    return JobResult(stations, metrics)


def list_stations_in(
    attempts: DataFrame, output: str, scope: Box | int, as_of: datetime
) -> JobResult:
    """Write ``stations`` for a bounding box or country id, plus ``skipped_pages``, from recorded listing requests.

    Deduplicates stations by id, keeping the first record. Returns each station with an ``eligible`` monitor flag.
    """
    crawled_pages = parse_final_attempts(attempts, as_utc(as_of))
    unique_stations = keep_first(
        extract_listing_records(crawled_pages).dropna(subset=["id"]),
        ["id"],
        LISTING_RECORD_ORDER,
    )
    selected_stations = materialize(
        unique_stations.filter(
            in_box(scope) if isinstance(scope, Box) else F.col("country_id") == scope
        )
    )
    station_count, page_metrics = run_concurrently(
        attempts.sparkSession,
        lambda: write_parquet(
            selected_stations.select(*get_table_columns("stations")),
            table_path(output, "stations"),
        ).count(),
        lambda: _write_skipped_pages(crawled_pages, output),
    )
    summary = selected_stations.select(
        "id",
        "name",
        "country_id",
        "coordinates.*",
        "is_monitor",
        *(
            to_time(f"{name}.utc").alias(name)
            for name in ("datetime_first", "datetime_last")
        ),
        F.array_size("sensors").alias("sensor_count"),
        F.coalesce(is_eligible(as_of), F.lit(False)).alias("eligible"),
    )
    return JobResult(summary, {"stations": station_count} | page_metrics)


def export_station_coordinates(grid_stations: DataFrame, output: str) -> JobResult:
    """Write the grid stations to ``coordinates`` as CSV, sorted by id, with a leading unnamed index column."""
    indexed = (
        with_row_number(grid_stations, ["id"])
        .orderBy("id")
        .selectExpr("position - 1", *get_table_columns("grid_stations"))
    )
    coordinates = indexed.toDF("", "id", "location", "lat", "lon")
    return JobResult(
        grid_stations, {"stations": write_csv(coordinates, f"{output}/coordinates")}
    )


def export_eligible_stations(
    stations: DataFrame, output: str, as_of: datetime, country: str = DEFAULT_COUNTRY
) -> JobResult:
    """Export monitors eligible for long-term study as ``full`` and ``reduced`` CSVs, with nested columns as JSON."""
    eligible = materialize(eligible_monitors(stations, as_of, country))
    station_count, _ = run_concurrently(
        stations.sparkSession,
        lambda: write_csv(eligible, f"{output}/full"),
        lambda: write_csv(
            eligible.select("name", "coordinates", "sensors", "coordinates.*"),
            f"{output}/reduced",
        ),
    )
    summary = eligible.selectExpr(
        "id", "name", "coordinates.*", "array_size(sensors) AS sensor_count"
    )
    return JobResult(summary, {"eligible_stations": station_count})


def upsert_station_list(
    pages: DataFrame, stations: DataFrame, output: str
) -> JobResult:
    """Upsert crawled stations into ``station_list``. The first run seeds the table from ``stations``.

    A station's latest listing record overwrites all its fields. ``action`` is the net change since the initial
    load, so it does not depend on the order of the crawls or on how they are split across runs.
    """
    table = SnapshotTable(pages.sparkSession, f"{output}/station_list", _STATION_LIST)
    fields = F.struct(*_LISTED_FIELDS)
    if not table.versions():
        table.replace(
            0, stations.select("*", "coordinates.*").withColumn("original", fields)
        )
    existing = table.read().select(
        "id", "original", fields.alias("old"), F.col("seen").alias("old_seen")
    )
    updates = get_latest_listing_records(pages).select("*", "coordinates.*")
    updates = updates.select(
        "id", fields.alias("new"), F.struct(*LISTING_RECORD_ORDER).alias("new_seen")
    )
    merged = existing.join(updates, "id", "full").withColumn(
        "seen", F.greatest("old_seen", "new_seen")
    )
    action_expr = """CASE WHEN original IS NULL THEN 'inserted' WHEN seen IS NULL THEN 'unseen'
                     WHEN kept = original THEN 'unchanged' ELSE 'updated' END AS action"""
    upserted = merged.withColumn("kept", F.expr("if(seen = new_seen, new, old)"))
    table.replace(
        table.next_version(),
        upserted.selectExpr("id", "kept.*", "seen", "original", action_expr),
    )
    return JobResult(table.read().drop("seen", "original"))


def load_regions(boundaries: DataFrame, output: str) -> JobResult:
    """Write GeoJSON features as a ``regions`` table of named polygons, and return a summary of each feature."""
    return JobResult(
        describe_regions(write_parquet(parse_regions(boundaries), f"{output}/regions"))
    )


def _write_skipped_pages(crawled_pages: DataFrame, output: str) -> dict[str, int]:
    skipped = write_table(
        skipped_pages(crawled_pages), f"{output}/skipped_pages", "csv"
    )
    return collect_metrics(
        skipped.selectExpr(
            "coalesce(sum(last_page - first_page + 1), 0) AS skipped_pages"
        )
    )
