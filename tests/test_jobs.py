"""Tests for batch job outputs, reports and rerun behaviour."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from hazegrid.functions.geo import STUDY_AREA
from hazegrid.jobs import (
    archive,
    audit,
    catalogue,
    grids,
    harmonize,
    history,
    ingest,
    snapshot,
)
from hazegrid.sources.raw import RAW_COLUMNS, SERVICE_COLUMNS, typed
from hazegrid.spatial.grid import Grid
from hazegrid.storage.partitioned import PeriodTable
from hazegrid.storage.versioned import AppendTable
from tests.building import (
    PARAMETER_IDS,
    at,
    body,
    make_delivery,
    feed,
    make_df,
    make_history_page,
    item,
    lines,
    make_polls,
    raw,
    collect_rows,
    sensor,
    format_timestamp,
    station,
    stations,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("spark")

PERIOD = date(2026, 1, 1), date(2026, 2, 1)
TWO_CELL_GRID = Grid(28.0, 77.0, 1.0, 1, 2)
EXPORT_CSV = f'datetime," Gate 2, north "\n{format_timestamp(0)},-1\n{format_timestamp(3)},4\njunk,5'


def read_csv(directory: str) -> list[dict[str, str]]:
    files = sorted(Path(directory).glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def read_csv_header(directory: str) -> list[str]:
    return next(Path(directory).glob("*.csv")).read_text().splitlines()[0].split(",")


def test_service_ingest_reports_metrics_and_skips_overwrite_without_valid_rows(output):
    result = ingest.ingest_service(
        make_polls(body(item(1), item(1), item(value=None)), None),
        stations(station(1)),
        output,
    )
    counts = {
        "failed_responses": 1,
        "valid_items": 2,
        "rejected_items": 1,
        "row_count": 1,
        "station_count": 1,
    }
    timestamp = "2026-01-01T01:00:00.000Z"
    assert result.report == counts | {
        "parameter_count": 0,
        "first_time": timestamp,
        "last_time": timestamp,
    }
    assert read_csv_header(f"{output}/raw") == list(SERVICE_COLUMNS)
    assert (
        ingest.ingest_service(make_polls(body()), stations(station(1)), output).report[
            "row_count"
        ]
        == 0
    )
    assert len(read_csv(f"{output}/raw")) == 1


@pytest.mark.parametrize(
    ("force_api", "has_files", "source"),
    [(False, True, "file"), (True, True, "api"), (False, False, "api")],
)
def test_ingest_opens_only_selected_source(output, force_api, has_files, source):
    opened_sources = []

    def open_exports():
        opened_sources.append("file")
        return lines(EXPORT_CSV)

    def open_service():
        opened_sources.append("api")
        return make_polls(None), stations(station(1))

    result = ingest.ingest(
        open_exports if has_files else None, open_service, output, force_api
    )
    assert opened_sources == [result.report["source"]] == [source]
    assert result.table.dtypes == typed(raw(), *RAW_COLUMNS).dtypes


def test_unvalidated_ingest_writes_raw_and_cleaned_tables(output):
    result = ingest.ingest_and_clean(
        make_polls(body(item(), item(value="ERR"))), stations(station(1)), output
    )
    assert result.report == {"raw_rows": 2, "cleaned_rows": 1}
    assert sorted(row["value"] for row in read_csv(f"{output}/raw")) == ["5", "ERR"]
    assert len(read_csv_header(f"{output}/cleaned")) == len(RAW_COLUMNS) + 5


def test_harmonize_writes_table_report_and_rules(output):
    result = harmonize.harmonize_raw(
        raw({}, {"value": "-1"}, {"units": "odd"}), output, "csv"
    )
    assert result.report == {
        "harmonized_rows": 3,
        "converted_rows": 2,
        "flagged_rows": 1,
    }
    assert len(read_csv(f"{output}/harmonized")) == 3
    assert read_csv(f"{output}/frequency_report")[0]["avg_frequency_hours"] == "1.0"
    rules = json.loads(Path(output, "unit_rules.json").read_text())
    assert rules["conversions"]["temperature"]["K"]["shift"] == -273.15
    assert rules["standard_units"]["co"] == "ppm" and rules["generated_at"]


def test_restart_reuses_raw_table_only_if_fully_written(output):
    raw({}).write.csv(f"{output}/raw", header=True)
    first_run = harmonize.exports_to_frequency_report(lines(EXPORT_CSV), output)
    rerun = harmonize.exports_to_frequency_report(lines(), output)
    assert (first_run.report["reused_raw_table"], rerun.report["reused_raw_table"]) == (
        False,
        True,
    )
    assert (
        collect_rows(first_run.table)
        == collect_rows(rerun.table)
        == [(0, " Gate 2, north ", 2, 1, 3.0, 3.0, 3.0)]
    )


def test_rollups_are_partitioned_by_grain_and_parameter_and_overwritten(spark, output):
    harmonize.build_rollups(raw({"parameter": "o3"}), output)
    # Synthetic parameter names that cannot be used as partition directory names.
    path_unsafe_rows = [{"parameter": " "}, {"parameter": "\0/é" * 200}]
    means_df = harmonize.build_rollups(
        raw({}, {"value": "0.007", "units": "mg/m3"}, *path_unsafe_rows), output
    ).table
    assert collect_rows(
        means_df.filter("grain = 'day'"), "parameter", "mean_value"
    ) == [("", 5), ("\0/é" * 200, 5), ("pm25", 6)]
    assert (
        spark.read.parquet(f"{output}/means/grain=hour/parameter_key=pm25").count() == 2
    )
    assert len(list(Path(output, "means/grain=day").iterdir())) == 3
    assert collect_rows(
        harmonize.read_means(spark, output, "day", ""), "parameter", "mean_value"
    ) == [("", 5)]
    assert spark.read.parquet(f"{output}/means").filter("parameter = ''").count() == 3


def test_audit_outputs_match_summary_and_are_overwritten_on_rerun(output):
    dirty_df = raw(
        *({"value": value} for value in ("4", "3", "2", "1", "0", "90")),
        {"datetime_utc": "junk"},
    )
    report_dirs = {
        "messy_rows": "messy_report",
        "outlier_rows": "outlier_report",
        "noise_rows": "noise_report",
    }
    for raw_df, expected_flagged, expected_cleaned in [
        (dirty_df, 1, 5),
        (raw({}), 0, 1),
    ]:
        report = dict(collect_rows(audit.audit_quality(raw_df, output).table))
        for metric, report_dir in report_dirs.items():
            assert (
                report[metric]
                == len(read_csv(f"{output}/{report_dir}"))
                == expected_flagged
            )
            assert set(RAW_COLUMNS) < set(read_csv_header(f"{output}/{report_dir}"))
        timestamps = [row["datetime_utc"] for row in read_csv(f"{output}/cleaned")]
        assert report["cleaned_rows"] == len(
            timestamps
        ) == expected_cleaned and timestamps == sorted(timestamps)
        assert len(read_csv(f"{output}/null_report")) == len(RAW_COLUMNS)


def test_duplicate_timestamps_resolve_to_first_delivery(spark, output):
    result = audit.resolve_repeated_timestamps(
        feed(make_delivery(0, None, delay=2), make_delivery(0, 4, delay=1)), output
    )
    assert result.report == {"repeated": 1, "conflicts": 0}
    assert collect_rows(spark.read.parquet(f"{output}/series")) == collect_rows(
        feed(make_delivery(0, None, delay=2))
    )


def test_strict_crawl_raises_on_failed_page(output):
    pages_df = make_df(
        "location_pages",
        [(1, 1, 5, at(0), 500, None), (1, 2, 5, at(0), 200, body({"id": 1}))],
    )
    with pytest.raises(catalogue.IncompleteCrawlError):
        catalogue.collect_crawls(pages_df, output, strict=True)
    assert not Path(output, "stations").exists()
    assert catalogue.collect_crawls(pages_df, output).report == {"skipped_pages": 1}


def test_station_exports_serialize_nested_columns_as_json(output):
    sensors = [
        sensor(parameter_id, name) for name, parameter_id in PARAMETER_IDS.items()
    ]
    eligible_station = station(
        1,
        sensors=sensors,
        datetime_first={"utc": format_timestamp(-9000)},
        datetime_last={"utc": format_timestamp(0)},
    )
    catalogue.export_eligible_stations(stations(eligible_station), output, at(1))
    for name in ("full", "reduced"):
        (row,) = read_csv(f"{output}/{name}")
        assert (
            json.loads(row["sensors"]) == sensors
            and json.loads(row["coordinates"]) == eligible_station["coordinates"]
        )


def test_upsert_does_not_overwrite_newer_crawl_with_older(output):
    def upsert_crawl(crawl_id: int, *items: dict) -> list[tuple]:
        pages_df = make_df(
            "location_pages", [(crawl_id, 1, 9, at(crawl_id), 200, body(*items))]
        )
        upserted_df = catalogue.upsert_station_list(
            pages_df, stations(station(1), station(2)), output
        ).table
        return collect_rows(upserted_df, "id", "name", "latitude", "action")

    cumulative_changes = [
        (1, "New", None, "updated"),
        (2, "Station 2", 28.5, "unseen"),
        (3, None, None, "inserted"),
    ]
    assert upsert_crawl(2, {"id": 1, "name": "New"}, {"id": 3}) == cumulative_changes
    assert upsert_crawl(1, {"id": 1, "name": "Old"}) == cumulative_changes


def test_scoped_station_list_handles_retries_and_end_of_pagination(spark, output):
    def make_location(station_id: int, lat: float = 28.5, **overrides) -> dict:
        return station(station_id, lat, country={"id": "9"}) | overrides

    eligible_fields = {
        "isMonitor": True,
        "datetimeFirst": {"utc": format_timestamp(-9000)},
        "datetimeLast": {"utc": format_timestamp(0)},
    }
    eligible_fields["sensors"] = [
        sensor(parameter_id, name) for name, parameter_id in PARAMETER_IDS.items()
    ]
    attempts = [
        (1, 1, '{"results": ['),
        (1, 2, body(make_location(1, **eligible_fields), make_location(2, 50))),
        (1, 3, body(make_location(7))),
    ]
    attempts += [
        (2, 1, None),
        (2, 2, None),
        (2, 3, None),
        (2, 4, body(make_location(8))),
    ]
    attempts += [
        (3, 1, body(make_location(2), make_location(3, country=None))),
        (4, 1, body({"id": None})),
        (5, 1, body(make_location(9))),
    ]
    attempts_df = make_df(
        "listing_attempts",
        [(1, page, attempt, 2, 200, text) for page, attempt, text in attempts],
    )
    for scope, ineligible_id in [(STUDY_AREA, 3), (9, 2)]:
        result = catalogue.list_stations_in(attempts_df, output, scope, at(1))
        assert collect_rows(result.table, "id", "eligible") == [
            (1, True),
            (ineligible_id, False),
        ]
        assert result.report == {"stations": 2, "skipped_pages": 1}
    assert spark.read.parquet(f"{output}/stations.parquet").dtypes == stations().dtypes


def test_snapshot_stops_at_failed_page_and_reports_incomplete_poll(output):
    polled_at = at(3.005)
    payload = body(item(0), item(-0.001), item(1, coordinates=None))
    pages = [(1, 1, 2, polled_at, 200, payload), (1, 3, 2, polled_at, 200, payload)]
    pages += [
        (2, 1, 3, polled_at, 200, payload),
        (2, 2, 3, polled_at, 200, body()),
        (3, 1, 9, polled_at, 500, None),
    ]
    dry_run = snapshot.take_snapshots(
        make_df("parameter_pages", pages), output, hours=4, save=False
    )
    assert dry_run.table.count() == 4 and not Path(output).exists()
    result = snapshot.take_snapshots(make_df("parameter_pages", pages), output)
    assert collect_rows(result.table, "poll_id", "page", "position") == [
        (1, 1, 0),
        (2, 1, 0),
    ]
    assert result.report == {
        "pm10_latest": 0,
        "pm25_latest": 1,
        "o3_latest": 1,
        "polls_cut_short": 1,
    }
    assert read_csv(f"{output}/polls_cut_short") == [
        {"poll_id": "1", "failed_page": "2"}
    ]


def test_history_rerun_adds_only_missing_sensors(output):
    attempts = [
        make_history_page(1, 1, [(0, 1.0)]),
        make_history_page(2, 1, None, status=500),
    ]
    assert history.store_sensor_histories(
        make_df("history_pages", attempts), output
    ).report == {"failed_sensors": 1}
    attempts.append(make_history_page(2, 1, [(5, 2.0)], attempt=2))
    rerun = history.store_sensor_histories(make_df("history_pages", attempts), output)
    assert collect_rows(rerun.table, "sensor_id", "outcome", "reading_count") == [
        (1, "complete", 1),
        (2, "complete", 1),
    ]


def test_stored_grids_use_float_columns_and_include_empty_hours(spark, output):
    files = {
        "pm25": [
            "datetime,1,7_x",
            f"{format_timestamp(1)},10,",
            f"{format_timestamp(3)},,5",
        ],
        "o3": ["datetime,1", f"{format_timestamp(4)},-2"],
    }
    rows = [
        (f, n, name, line)
        for f, (name, text) in enumerate(files.items())
        for n, line in enumerate(text)
    ]
    result = grids.grid_pollutant_files(
        make_df("pollutant_lines", rows),
        make_df("grid_stations", [(1, "", 28.0, 79.0)]),
        output,
        TWO_CELL_GRID,
    )
    assert collect_rows(
        result.table.filter("lon_idx = 0"), "time", "pm25", "pm10", "o3"
    ) == [
        (at(0.5), pytest.approx(10), None, None),
        (at(1.5), None, None, None),
        (at(2.5), None, None, None),
        (at(3.5), None, None, pytest.approx(-2)),
    ]
    for directory, expected_count in {"combined": 8, "grids/parameter=pm25": 6}.items():
        stored_df = spark.read.parquet(f"{output}/{directory}")
        dtypes = dict(stored_df.dtypes)
        assert (
            stored_df.count() == expected_count
            and dtypes["lat"] == "float"
            and "double" not in dtypes.values()
        )


def test_restarted_grid_job_skips_completed_pollutants(output, monkeypatch):
    attempts_df = make_df(
        "history_pages",
        [make_history_page(1, 1, [(1, 4.0)]), make_history_page(2, 1, [(1, 8.0)])],
    )
    stations_df = stations(station(1, sensors=[sensor(1, "pm25"), sensor(2, "o3")]))
    inputs = attempts_df, stations_df, make_df("grid_stations", [(1, "", 28.0, 77.0)])
    original_write = grids.write_parquet

    def write_then_fail_on_ozone(df, path, partition_by, **options):
        original_write(df, path, partition_by, **options)
        if path.endswith("parameter=o3"):
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(grids, "write_parquet", write_then_fail_on_ozone)
        grids.grid_histories(*inputs, output, *PERIOD, TWO_CELL_GRID)
    result = grids.grid_histories(*inputs, output, *PERIOD, TWO_CELL_GRID)
    assert result.report == {"gridded_pollutants": ["o3"]}
    assert collect_values(result.table, "value") == pytest.approx([4, 4, 8, 8])


def test_builds_map_layers_from_stored_grids_only(spark, output):
    pages = [
        make_history_page(10, 1, [(1, 4.0), (2, -8.0)]),
        make_history_page(10, 2, [(49, 1.0)]),
    ]
    inputs = (
        make_df("history_pages", pages),
        stations(station(1)),
        make_df("grid_stations", [(1, "", 28.0, 77.0)]),
    )
    grids.grid_histories(*inputs, output, *PERIOD, TWO_CELL_GRID)
    layers_df = grids.build_map_layers(
        grids.read_stored_grids(spark, f"{output}/grids"), output
    ).table
    assert collect_rows(
        layers_df.filter("lon_idx = 1"),
        "day",
        "lat",
        "lon",
        "hour_count",
        "mean_value",
        "peak_value",
    ) == [
        (date(2026, 1, 1), 28, 78, 2, pytest.approx(-2), pytest.approx(4)),
        (date(2026, 1, 2), 28, 78, 0, None, None),
        (date(2026, 1, 3), 28, 78, 1, pytest.approx(1), pytest.approx(1)),
    ]
    assert (
        spark.read.parquet(f"{output}/layers/parameter=pm25/day=2026-01-02").count()
        == 2
    )


def test_reloading_a_source_replaces_only_its_own_rows(spark, output):
    archive.archive_sources(
        raw({}, {"datetime_utc": None}),
        make_polls(body(item(id=5))),
        stations(station(1)),
        lines(),
        output,
    )
    archive.archive_source(
        raw({"datetime_utc": format_timestamp(-1)}), "stored", output
    )
    archive_df = spark.read.parquet(f"{output}/archive")
    assert collect_rows(archive_df, "source", "month", "measurement_id") == [
        ("api", "2026-01", 5),
        ("stored", "2025-12", None),
    ]


def test_merge_polls_is_idempotent(output):
    inputs = make_polls(body(item(0), item(0, 6), item(5, None))), raw({}, {}), output
    assert collect_rows(
        archive.merge_polls(*inputs).table, "datetime_utc", "value", "origin"
    ) == [
        (at(0), 5.0, "both"),
        (at(0), 6.0, "inserted"),
        (at(1), 5.0, "stored"),
    ]
    rerun = archive.merge_polls(*inputs)
    assert (rerun.report, rerun.table.count()) == ({"inserted_rows": 0}, 3)


def test_ingest_and_merge_handle_extreme_timestamps(output):
    polls_df = make_polls(
        body(
            item(datetime="0001-01-01T00:00:00+05:30"),
            item(datetime="9999-12-31T23:59:59-01:00"),
        )
    )
    assert (
        ingest.ingest_service(polls_df, stations(station(1)), output).report[
            "row_count"
        ]
        == 2
    )
    assert [
        archive.merge_polls(polls_df, raw(), output).report["inserted_rows"]
        for _ in range(2)
    ] == [2, 0]


@pytest.mark.parametrize(
    ("table", "method", "left"),
    [(PeriodTable, "replace_periods", 1), (AppendTable, "append", 0)],
)
def test_daily_refresh_recomputes_affected_days_and_recovers_from_failure(
    output, monkeypatch, table, method, left
):
    feed_df = feed(
        make_delivery(1, 2),
        make_delivery(25, 9),
        make_delivery(1, 2, delay=48),
        make_delivery(2, 4, delay=48),
    )
    archive.refresh_daily_rollup(feed_df, output, [date(2026, 1, 1), date(2026, 1, 2)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, method, lambda *_: 1 / 0)
        archive.refresh_daily_rollup(feed_df, output, [date(2026, 1, 3)])
    assert archive.refresh_daily_rollup(feed_df, output).report == {
        "new_loads": left,
        "touched_days": left,
    }
    rerun = archive.refresh_daily_rollup(feed_df, output)
    assert rerun.report == {"new_loads": 0, "touched_days": 0}
    assert collect_rows(
        rerun.table, "mean_value", "reading_count", "load_count", "last_load"
    ) == [
        (3.0, 2, 2, date(2026, 1, 3)),
        (9.0, 1, 1, date(2026, 1, 2)),
    ]


def test_daily_refresh_requires_only_incremental_load(output):
    archive.refresh_daily_rollup(
        feed(make_delivery(1, 10), make_delivery(2, 20)), output
    )
    result = archive.refresh_daily_rollup(
        feed(make_delivery(3, 90, delay=24), make_delivery(1, 10, delay=24)), output
    )
    assert collect_rows(result.table, "mean_value", "reading_count", "load_count") == [
        (40, 3, 2)
    ]


def test_partial_load_date_is_finalized_only_when_passed_explicitly(output):
    def refresh_and_count(
        values: list[int], load_dates: list[date] | None = None
    ) -> list[int]:
        feed_df = feed(*(make_delivery(value, value) for value in values))
        return collect_values(
            archive.refresh_daily_rollup(feed_df, output, load_dates).table,
            "reading_count",
        )

    assert refresh_and_count([1, 2]) == [2]
    assert (
        refresh_and_count([1, 2, 3], [date(2026, 1, 1)])
        == refresh_and_count([1, 2, 3, 4])
        == [3]
    )
