"""Tests for reconciling the published bulletin with the feed."""

import json

import pytest

from hazegrid.cli import main
from hazegrid.jobs.errata import revise_bulletin
from tests.building import (
    at,
    make_delivery,
    feed,
    make_df,
    collect_rows,
    station,
    stations,
)

pytestmark = pytest.mark.usefixtures("spark")


def bulletin(*hourly_values: tuple[int, float]):
    """Build a published bulletin for one city, with a single reading per hour."""
    schema = """city string, parameter string, hour_start timestamp, mean_value double, peak_value double,
        station_count bigint, reading_count bigint"""
    return make_df(
        schema,
        [
            ("easton", "pm25", at(hour), value, value, 1, 1)
            for hour, value in hourly_values
        ],
    )


def test_late_data_revises_and_adds_hours_ignoring_duplicates_and_clock_skew(
    output, both_paths
):
    unchanged = [
        make_delivery(0, 10),
        make_delivery(0, 10, delay=50),
        make_delivery(0.5, 999, delay=-2),
        make_delivery(0, None, delay=9),
    ]
    late = [
        make_delivery(1, 100),
        make_delivery(1, 200, 2, delay=30),
        make_delivery(2, 20, delay=4),
        make_delivery(2, 900, 7, delay=4),
    ]
    corrected = make_delivery(3, 31)
    in_open_window = make_delivery(5, 5)
    published_df = bulletin((0, 10), (1, 100), (3, 30), (4, 400))
    feed_df = feed(*unchanged, *late, corrected, in_open_window)
    stations_df = stations(station(1), station(2))
    result = revise_bulletin(
        feed_df, stations_df, published_df, output, parameters=["pm25"]
    )
    assert collect_rows(
        result.table.drop("city", "parameter", "peak_value", "reading_count")
    ) == [
        (at(1), 150, 2, 100, 1, "revised", True),
        (at(2), 20, 1, None, 1, "added", False),
        (at(3), 31, 1, 30, 0, "revised", False),
        (at(4), None, None, 400, -1, "withdrawn", True),
    ]
    counts = {
        "confirmed": 1,
        "revised": 2,
        "added": 1,
        "withdrawn": 1,
        "crossed": 2,
        "largest_revision": 50,
    }
    assert result.report == {"pm25": counts}


def test_empty_bulletin_produces_no_revisions(output):
    result = revise_bulletin(
        feed(make_delivery(0, 10)),
        stations(station(1)),
        bulletin(),
        output,
        parameters=["pm25"],
    )
    assert (collect_rows(result.table), result.report) == ([], {})
