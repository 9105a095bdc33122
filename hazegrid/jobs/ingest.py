"""Jobs that ingest station API responses or wide export files into the raw table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hazegrid.jobs.result import JobResult, collect_metrics
from hazegrid.operators.cleaning import clean_light
from hazegrid.operators.quality import table_summary
from hazegrid.operators.stations import DEFAULT_COUNTRY, select_stations
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.execution import materialize, run_concurrently
from hazegrid.sources.polls import (
    ITEM_ORDER,
    validate_poll_items,
    join_polls_to_stations,
    extract_unvalidated_rows,
)
from hazegrid.sources.raw import RAW_COLUMNS, READING_KEY, SERVICE_COLUMNS, typed
from hazegrid.sources.wide import unpivot_exports
from hazegrid.storage.files import write_csv
from hazegrid.storage.folders import Folder

RAW_TABLE = "raw"


def service_readings(station_polls: DataFrame) -> DataFrame:
    """Return valid, typed readings from ``join_polls_to_stations`` output, keeping the first of any duplicates."""
    return _deduplicate_valid_readings(validate_poll_items(station_polls))


def ingest_service(
    polls: DataFrame,
    stations: DataFrame,
    output: str,
    country: str = DEFAULT_COUNTRY,
    city: str = "",
    cap: int = 0,
) -> JobResult:
    """Write the latest readings for a country to ``raw``, optionally limited to one ``city`` or ``cap`` stations.

    Failed responses are skipped and counted. If no item is valid, any existing raw table is left unchanged.
    """
    items = materialize(
        validate_poll_items(
            join_polls_to_stations(polls, select_stations(stations, country, city, cap))
        )
    )
    validation_counts = (
        items.select(*ITEM_ORDER, "verdict")
        .distinct()
        .selectExpr(
            "count_if(verdict = 'failed') AS failed_responses",
            "count_if(verdict = 'valid_items') AS valid_items",
            "count_if(verdict NOT IN ('failed', 'valid_items')) AS rejected_items",
        )
    )
    readings, metrics = run_concurrently(
        polls.sparkSession,
        lambda: materialize(_deduplicate_valid_readings(items)),
        lambda: collect_metrics(validation_counts),
    )
    if not metrics["valid_items"]:
        return JobResult(readings, metrics | collect_metrics(table_summary(readings)))
    return JobResult(
        readings, metrics | _write_raw(readings.select(*SERVICE_COLUMNS), output)
    )


def ingest_exports(lines: DataFrame, output: str, zone: str | None = None) -> JobResult:
    """Unpivot wide PM2.5 exports into ``raw``. Timestamps without an offset are parsed in ``zone`` (default UTC)."""
    readings = unpivot_exports(lines, zone=zone)
    return JobResult(readings, _write_raw(readings.select(*RAW_COLUMNS), output))


def choose_source(force_api: bool, file_present: bool) -> str:
    """Return ``file`` or ``api``. Files are preferred because they need no API key or network access."""
    return "file" if file_present and not force_api else "api"


def ingest(
    open_exports: Callable[[], DataFrame] | None,
    open_service: Callable[[], tuple[DataFrame, DataFrame]],
    output: str,
    force_api: bool = False,
    country: str = DEFAULT_COUNTRY,
    city: str = "",
    cap: int = 0,
    zone: str | None = None,
) -> JobResult:
    """Write ``raw`` from the export files, or from the API if there are none or ``force_api`` is set.

    Only the selected source is opened: ``open_exports`` returns the export lines (pass None if there are none), and
    ``open_service`` returns the polls and station catalogue. There is no fallback to files if the API has no data.
    """
    source = choose_source(force_api, file_present=open_exports is not None)
    if source == "file":
        result = ingest_exports(open_exports(), output, zone)
    else:
        result = ingest_service(*open_service(), output, country, city, cap)
    return JobResult(
        result.table.select(*RAW_COLUMNS), {"source": source, **result.report}
    )


def ingest_and_clean(
    polls: DataFrame,
    stations: DataFrame,
    output: str,
    country: str = DEFAULT_COUNTRY,
    city: str = "",
    cap: int = 0,
) -> JobResult:
    """Write every polled item to ``raw`` without validation, and a lightly cleaned table to ``cleaned``."""
    items = materialize(
        extract_unvalidated_rows(
            join_polls_to_stations(polls, select_stations(stations, country, city, cap))
        )
    )
    raw_count, cleaned = run_concurrently(
        polls.sparkSession,
        lambda: write_csv(items.drop(*ITEM_ORDER), f"{output}/{RAW_TABLE}"),
        lambda: materialize(clean_light(items, ITEM_ORDER)),
    )
    cleaned_count = write_csv(cleaned.drop(*ITEM_ORDER), f"{output}/cleaned")
    return JobResult(cleaned, {"raw_rows": raw_count, "cleaned_rows": cleaned_count})


def _deduplicate_valid_readings(items: DataFrame) -> DataFrame:
    return keep_first(
        typed(items.filter("verdict = 'valid_items'").drop("verdict")),
        READING_KEY,
        ITEM_ORDER,
    )


def _write_raw(df: DataFrame, output: str) -> dict:
    """Overwrite the raw table and return its summary metrics."""
    table = Folder(df.sparkSession, output) / RAW_TABLE
    _, summary = run_concurrently(
        table.spark,
        lambda: write_csv(df, table.path),
        lambda: collect_metrics(table_summary(df)),
    )
    table.mark_finished()
    return summary
