"""Reconcile the published bulletin with late-arriving data.

The bulletin finalizes each hour after a few hours' delay and never revises it, but readings can arrive days late.
This job recomputes the published hours from the stored feed with the same aggregation and reports the differences.
It does not modify the bulletin, so it can run concurrently with the stream.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_number, hour_start
from hazegrid.functions.index_proxy import HIGH_PM25, TOLERANCE, exceeds_threshold
from hazegrid.functions.vocabulary import MAIN_POLLUTANTS
from hazegrid.jobs.result import JobResult, collect_metrics_by
from hazegrid.operators.feed import READING_KEYS, filter_usable_rows
from hazegrid.storage.files import write_parquet
from hazegrid.streaming.closing import Punctuality, city_levels, equipped_cities

_CITY_HOUR = ["city", "parameter", "hour_start"]


def revise_bulletin(
    feed: DataFrame,
    stations: DataFrame,
    bulletin: DataFrame,
    output: str,
    since: date | None = None,
    threshold: float = HIGH_PM25,
    parameters: Sequence[str] = MAIN_POLLUTANTS,
    punctuality: Punctuality = Punctuality(),
) -> JobResult:
    """Recompute the bulletin with late data, writing all city-hours to ``settled`` and changed ones to ``errata``.

    ``change`` is confirmed, revised, added (no data arrived on time) or withdrawn (no longer produced by the feed
    and catalogue). ``crossed`` flags PM2.5 hours whose revision crosses ``threshold`` in either direction.
    Only hours from ``since`` through the last published hour are read. Readings received before their event time
    are excluded as clock errors. ``parameters`` and ``punctuality`` must match those used to produce the bulletin.
    """
    if since:
        feed = feed.filter(F.col("datetime_utc") >= since)
        bulletin = bulletin.filter(F.col("hour_start") >= since)
    (last_hour,) = bulletin.agg(F.max(hour_number("hour_start"))).first()
    is_finalized = F.col("datetime_utc") < hour_start(
        F.lit(last_hour).cast("bigint") + 1
    )
    valid_readings = filter_usable_rows(feed, parameters).filter(
        is_finalized & ~punctuality.fault().eqNullSafe("early")
    )
    levels = city_levels(
        valid_readings.select(*READING_KEYS), equipped_cities(stations, parameters)
    )

    reconciled = write_parquet(
        compare_levels(levels, bulletin, threshold), f"{output}/settled"
    )
    errata = write_parquet(
        reconciled.filter("change != 'confirmed'"), f"{output}/errata"
    )
    summary = reconciled.groupBy("parameter").agg(
        *(
            F.count_if(F.col("change") == name).alias(name)
            for name in ("confirmed", "revised", "added", "withdrawn")
        ),
        F.count_if("crossed").alias("crossed"),
        F.expr("max(abs(mean_value - published_mean)) AS largest_revision"),
    )
    return JobResult(errata, collect_metrics_by(summary, "parameter"))


def compare_levels(
    levels: DataFrame, bulletin: DataFrame, threshold: float = HIGH_PM25
) -> DataFrame:
    """Full outer join on city-hour, adding ``published_mean``, ``added_readings``, ``change`` and ``crossed``."""
    published = bulletin.select(*_CITY_HOUR, F.struct("*").alias("was"))
    within_tolerance = " AND ".join(
        f"abs({name} - was.{name}) <= {TOLERANCE}"
        for name in ("mean_value", "peak_value")
    )
    change_expr = f"""
        CASE WHEN was IS NULL THEN 'added' WHEN reading_count IS NULL THEN 'withdrawn'
             WHEN reading_count = was.reading_count AND station_count = was.station_count AND {within_tolerance}
             THEN 'confirmed' ELSE 'revised' END AS change"""
    comparison = levels.join(published, _CITY_HOUR, "full").selectExpr(
        "* EXCEPT (was)",
        "was.mean_value AS published_mean",
        "zeroifnull(reading_count) - zeroifnull(was.reading_count) AS added_readings",
        change_expr,
    )
    is_high, was_high = (
        exceeds_threshold(name, threshold).eqNullSafe(True)
        for name in ("mean_value", "published_mean")
    )
    return comparison.withColumn(
        "crossed", (F.col("parameter") == "pm25") & (is_high != was_high)
    )
