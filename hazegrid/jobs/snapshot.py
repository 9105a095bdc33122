"""Snapshots of the most recent readings in an area."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.geo import STUDY_AREA, Box
from hazegrid.functions.vocabulary import GRID_POLLUTANTS
from hazegrid.jobs.result import JobResult
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    run_concurrently,
)
from hazegrid.sources.latest import parse_latest, extract_readings_in_box
from hazegrid.sources.responses import find_last_page
from hazegrid.storage.files import write_csv


def take_snapshots(
    pages: DataFrame,
    output: str,
    hours: float = 3,
    box: Box = STUDY_AREA,
    pollutants: dict[str, int] = GRID_POLLUTANTS,
    save: bool = True,
) -> JobResult:
    """Return each poll's readings from the last ``hours`` within the bounding box.

    Writes one CSV table per pollutant if ``save`` is set. A complete poll ends with an empty page. If a page fails
    or is missing before that, the earlier pages are kept and the poll is counted and listed in ``polls_cut_short``.
    """
    parsed = materialize(parse_latest(pages, pollutants))
    polls = parsed.join(
        prepare_lookup_table(find_last_page(parsed, "poll_id", "size(items) > 0")),
        "poll_id",
    )
    cutoff = F.date_trunc(
        "minute", F.col("polled_at") - F.make_dt_interval(secs=F.lit(hours * 3600))
    )
    readings_in_box = extract_readings_in_box(polls.filter("page < last_page"), box)
    snapshot = readings_in_box.filter(F.col("datetime_utc") >= cutoff).drop("polled_at")

    poll_status = polls.groupBy("poll_id", F.col("last_page").alias("failed_page")).agg(
        F.expr("bool_or(parameter IS NOT NULL) AS wanted"),
        F.expr("bool_or(page = last_page AND good) AS ended_well"),
    )
    incomplete_polls = poll_status.filter("wanted AND NOT ended_well").select(
        "poll_id", "failed_page"
    )
    if not save:
        return JobResult(snapshot, {"polls_cut_short": incomplete_polls.count()})

    snapshot = materialize(snapshot)
    tables = {
        f"{name}_latest": snapshot.filter(F.col("parameter") == name)
        for name in pollutants
    }
    tables["polls_cut_short"] = incomplete_polls
    write_tasks = (
        partial(write_csv, df, f"{output}/{name}") for name, df in tables.items()
    )
    return JobResult(
        snapshot, dict(zip(tables, run_concurrently(pages.sparkSession, *write_tasks)))
    )
