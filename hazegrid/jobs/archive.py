"""Incremental maintenance of long-lived tables."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazegrid.functions.clock import is_on_days, month_label
from hazegrid.jobs.ingest import service_readings
from hazegrid.jobs.result import JobResult
from hazegrid.operators.estimates import daily_summaries, network_counts
from hazegrid.operators.feed import READING_KEYS, SERIES_KEYS, filter_usable_rows
from hazegrid.operators.stations import select_stations
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    run_concurrently,
)
from hazegrid.sources.polls import (
    parse_minimal_polls,
    join_polls_to_stations,
    extract_poll_readings,
)
from hazegrid.sources.raw import READING_KEY, typed
from hazegrid.sources.wide import unpivot_exports
from hazegrid.storage.files import write_parquet
from hazegrid.storage.partitioned import DAY, MONTH, PeriodTable, ReadingLog
from hazegrid.storage.versioned import AppendTable, SnapshotTable

_ARCHIVE = """
    location_id bigint, sensor_id bigint, location_name string, datetime_utc timestamp, datetime_local string,
    parameter string, parameter_display string, units string, value double, coordinates_latitude double,
    coordinates_longitude double, country_code string, country_name string, is_mobile boolean,
    is_monitor boolean, measurement_id bigint, sensor_name string, month string"""
_STORED_READINGS = (
    "location_id bigint, sensor_id bigint, datetime_utc timestamp, value double"
)
_APPLIED_READINGS = f"{_STORED_READINGS}, parameter string, load date"
_DAILY_ROLLUP = """
    location_id bigint, parameter string, day date, mean_value double, min_value double, max_value double,
    reading_count bigint, load_count bigint, last_load date"""


def archive_source(rows: DataFrame, source: str, output: str) -> None:
    """Overwrite one source's rows in ``archive``, which is partitioned by source and month.

    Missing columns are filled with nulls. Rows without a timestamp go to the ``unknown`` month partition.
    """
    with_month = typed(rows).withColumn(
        "month", F.coalesce(month_label("datetime_utc"), F.lit("unknown"))
    )
    write_parquet(
        with_month.to(StructType.fromDDL(_ARCHIVE)),
        f"{output}/archive/source={source}",
        ["month"],
    )


def archive_sources(
    raw: DataFrame, polls: DataFrame, stations: DataFrame, lines: DataFrame, output: str
) -> JobResult:
    """Archive the stored, polled and exported readings concurrently, and return counts by source and month."""
    spark = raw.sparkSession
    run_concurrently(
        spark,
        partial(archive_source, raw, "stored", output),
        lambda: archive_source(
            service_readings(join_polls_to_stations(polls, select_stations(stations))),
            "api",
            output,
        ),
        lambda: archive_source(unpivot_exports(lines), "file", output),
    )
    archive = spark.read.schema(f"{_ARCHIVE}, source string").parquet(
        f"{output}/archive"
    )
    inventory = archive.groupBy("source", "month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("location_id").alias("station_count"),
        F.count("measurement_id").alias("with_measurement_id"),
    )
    return JobResult(inventory)


def merge_polls(polls: DataFrame, raw: DataFrame, output: str) -> JobResult:
    """Insert polled readings that are not yet in ``readings``. The first run seeds the table from ``raw``.

    Returns the full table with each reading's ``origin`` relative to this run: stored, both or inserted.
    """
    spark = polls.sparkSession
    key_cols = list(READING_KEY)
    table = ReadingLog(spark, f"{output}/readings", _STORED_READINGS, key_cols, MONTH)

    def clean_readings(rows: DataFrame) -> DataFrame:
        return typed(rows, *key_cols).dropna().distinct()

    if not table.folder.is_finished():
        table.insert_new(0, clean_readings(raw))
        table.folder.mark_finished()
    batch_id = table.next_batch()
    polled = materialize(
        clean_readings(extract_poll_readings(parse_minimal_polls(polls)))
    )
    existing = table.read_batches(F.col("batch") < batch_id)
    inserted = table.insert_new(batch_id, polled)
    stored = existing.join(
        prepare_lookup_table(polled.selectExpr(*key_cols, "'both' AS origin")),
        key_cols,
        "left",
    )
    merged = stored.fillna({"origin": "stored"}).union(
        inserted.selectExpr(*key_cols, "'inserted'")
    )
    return JobResult(merged, {"inserted_rows": inserted.count()})


def list_load_dates(feed: DataFrame) -> list[date]:
    """Return the feed's sorted load dates. A load consists of all rows received on one UTC date."""
    return _distinct_dates(feed, F.to_date("received_at"))


def refresh_daily_rollup(
    feed: DataFrame, output: str, loads: Collection[date] | None = None
) -> JobResult:
    """Incrementally refresh the ``daily`` aggregates, recomputing only days with new readings.

    Applied readings are persisted in ``readings``, so the feed only needs to contain new data, and late or duplicate
    rows need no special handling. Loads recorded in ``applied_loads`` are never reprocessed. If ``loads`` is given,
    those loads are applied and recorded. Otherwise all loads are applied, but the latest is not recorded because it
    may still receive rows. An interrupted run is completed by the next one.
    """
    spark = feed.sparkSession
    reading_log = ReadingLog(
        spark, f"{output}/readings", _APPLIED_READINGS, READING_KEYS, DAY
    )
    daily_table = PeriodTable(spark, f"{output}/daily", _DAILY_ROLLUP, "day", DAY)
    refreshed_days = SnapshotTable(spark, f"{output}/refreshed_days", "day date")
    applied_loads = AppendTable(spark, f"{output}/applied_loads", "day date")
    candidate_loads = list_load_dates(feed) if loads is None else sorted(loads)
    pending_loads = set(candidate_loads).difference(
        _distinct_dates(applied_loads.read(), F.col("day"))
    )
    if pending_loads:
        pending_rows = filter_usable_rows(feed).filter(
            is_on_days("received_at", pending_loads)
        )
        deduplicated = pending_rows.groupBy(*READING_KEYS).agg(
            F.to_date(F.min("received_at")).alias("load")
        )
        reading_log.insert_new(reading_log.next_batch(), deduplicated)

    # The refreshed_days version is a high-water mark: the last log batch covered by the previous refresh.
    new_readings = reading_log.read_batches(
        F.col("batch") >= refreshed_days.next_version()
    )
    day_col = F.to_date("datetime_utc").alias("day")
    if affected_days := {hour // DAY for hour in reading_log.hours_in(new_readings)}:
        full_day_readings = reading_log.read_hours(
            [DAY * day + hour for day in affected_days for hour in range(DAY)]
        )
        daily_stats = full_day_readings.groupBy(*SERIES_KEYS, day_col).agg(
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count("*").alias("reading_count"),
            F.count_distinct("load").alias("load_count"),
            F.max("load").alias("last_load"),
        )
        daily_table.replace_periods(daily_stats)
        refreshed_days.replace(
            reading_log.next_batch() - 1, new_readings.select(day_col).distinct()
        )
    if completed_loads := sorted(
        pending_loads.difference(candidate_loads[-1:] if loads is None else ())
    ):
        applied_loads.append(
            applied_loads.next_version(),
            spark.range(0, 1, 1, 1).select(
                F.explode(F.lit(completed_loads)).alias("day")
            ),
        )
    new_loads = _distinct_dates(new_readings, F.col("load"))
    return JobResult(
        daily_table.read(),
        {"new_loads": len(new_loads), "touched_days": len(affected_days)},
    )


def summarize_network(feed: DataFrame, output: str) -> JobResult:
    """Write compact, mergeable ``daily_summaries`` and use them to estimate daily and monthly distinct counts."""
    return JobResult(
        network_counts(
            write_parquet(daily_summaries(feed), f"{output}/daily_summaries")
        )
    )


def _distinct_dates(rows: DataFrame, date_col: Column) -> list[date]:
    """Collect the sorted distinct dates. The result size is bounded by the date range, not the row count."""
    return sorted(value for (value,) in rows.select(date_col).distinct().collect())
