"""Tests for the history backfill, using a mock service with a fake URL, API key and readings."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from hazegrid.jobs.backfill import HistoryArchive, backfill_histories
from hazegrid.sources.service import Service
from hazegrid.storage.folders import Folder
from tests.building import at, collect_rows, station, stations


def january_date(day: int) -> date:
    return date(2026, 1, day)


def make_recording_service(log_path: Path, fail_on: tuple = ()) -> Service:
    """Mock a service where sensors 10 and 20 report the day of the month at each midnight, range end included."""

    def transport(url: str, headers: dict[str, str], timeout: float) -> tuple:
        query = dict(parse_qsl(urlsplit(url).query))
        sensor_id = int(url.split("/")[-2])
        start, end = (
            datetime.fromisoformat(query[f"datetime_{bound}"])
            for bound in ("from", "to")
        )
        with log_path.open("a") as log_file:
            log_file.write(f"{sensor_id} {start.day}-{end.day}\n")
        times = [
            start + timedelta(days)
            for days in range((end - start).days + 1)
            if sensor_id < 30
        ]
        results = [
            {"value": time.day, "period": {"datetimeFrom": {"local": time.isoformat()}}}
            for time in times
        ]
        return (
            (404, None)
            if (sensor_id, start.day) == fail_on
            else (200, json.dumps({"results": results}))
        )

    return Service(
        "https://stations.invalid",
        "made-up-key",
        1000,
        connections=1,
        transport=transport,
    )


@pytest.fixture(autouse=True)
def noon_of_the_sixth(spark, monkeypatch):
    monkeypatch.setattr(Service, "now", lambda self: datetime(2026, 1, 6, 12))


def test_reruns_fetch_only_missing_days_without_duplicates(spark, output, tmp_path):
    def run_backfill(log_name: str, end_day: int, slice_days: int, fail_on: tuple = ()):
        service = make_recording_service(tmp_path / log_name, fail_on)
        return backfill_histories(
            service,
            stations_df,
            output,
            january_date(1),
            january_date(end_day),
            slice_days,
        )

    stations_df = stations(station(1), station(2), station(3))
    first = run_backfill("first", end_day=5, slice_days=2, fail_on=(20, 1))
    assert first.report == {"slices_asked": 2, "stored_days": 10, "missing_days": 2}
    assert collect_rows(first.table.filter("NOT stored"), "sensor_id", "day") == [
        (20, january_date(1)),
        (20, january_date(2)),
    ]

    second = run_backfill("second", end_day=9, slice_days=4)
    assert sorted((tmp_path / "second").read_text().splitlines()) == [
        "10 5-6",
        "20 1-3",
        "20 5-6",
        "30 5-6",
    ]
    assert second.report == {"slices_asked": 2, "stored_days": 15, "missing_days": 0}
    expected = [
        (sensor_id, at(24 * day - 24), day)
        for sensor_id in (10, 20)
        for day in range(1, 6)
    ]
    assert (
        collect_rows(
            HistoryArchive(spark, output).readings(),
            "sensor_id",
            "datetime_utc",
            "value",
        )
        == expected
    )

    assert (
        run_backfill("third", end_day=9, slice_days=1).report["slices_asked"] == 0
        and not (tmp_path / "third").exists()
    )


def test_retries_interrupted_slice_spanning_a_stored_day(
    spark, output, tmp_path, monkeypatch
):
    def run_backfill(start_day: int, end_day: int):
        service = make_recording_service(tmp_path / "requests")
        return backfill_histories(
            service,
            stations(station(1)),
            output,
            january_date(start_day),
            january_date(end_day),
        )

    run_backfill(2, 3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "mark_finished", lambda *_: 1 / 0)
        run_backfill(1, 4)
    assert collect_rows(HistoryArchive(spark, output).readings(), "value") == [(2,)]
    assert collect_rows(run_backfill(1, 4).table, "reading_count", "mean_value") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]


def test_range_without_completed_days_makes_no_requests(output, tmp_path):
    service = make_recording_service(tmp_path / "requests")
    result = backfill_histories(
        service, stations(station(1)), output, january_date(7), january_date(9)
    )
    assert result.report == {"slices_asked": 0, "stored_days": 0, "missing_days": 0}
