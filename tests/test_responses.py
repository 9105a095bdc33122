"""Tests for parsing and pagination of recorded API responses. The malformed bodies are synthetic."""

from datetime import date

import pytest

from hazegrid.jobs.history import station_histories
from hazegrid.jobs.ingest import service_readings
from hazegrid.sources.history import HistoryFetch
from hazegrid.sources.listings import (
    pages_within_crawl,
    extract_listing_records,
    skipped_pages,
)
from hazegrid.sources.polls import (
    join_polls_to_stations,
    extract_unvalidated_rows,
    validation_counts,
)
from hazegrid.sources.raw import typed
from tests.building import (
    at,
    body,
    make_df,
    make_history_page,
    item,
    make_polls,
    collect_rows,
    sensor,
    format_timestamp,
    station,
    stations,
)

pytestmark = pytest.mark.usefixtures("spark")

FLAT_ITEM = item(
    datetime=format_timestamp(1),
    parameter="pm10",
    units="mg/m3",
    sensorId=7,
    locationId=0,
    value="2.5",
)
NESTED_ITEM = item(
    2,
    parameter={"name": "o3", "displayName": 3},
    units="ignored",
    sensorId=0,
    locationId=9,
)


def test_parses_flat_and_nested_items():
    readings_df = service_readings(
        join_polls_to_stations(
            make_polls(body(FLAT_ITEM, NESTED_ITEM)), stations(station(1, name=None))
        )
    )
    columns = (
        "sensor_id",
        "location_name",
        "datetime_utc",
        "parameter",
        "parameter_display",
        "units",
        "value",
    )
    assert collect_rows(readings_df, *columns) == [
        (7, "Unknown", at(1), "pm10", None, "mg/m3", 2.5),
        (10, "Unknown", at(2), "o3", None, None, 5.0),
    ]


def test_unvalidated_rows_prefer_item_location_id_and_ignore_flat_string_fields():
    unvalidated_df = typed(
        extract_unvalidated_rows(
            join_polls_to_stations(
                make_polls(body(FLAT_ITEM, NESTED_ITEM)), stations(station(1))
            )
        )
    )
    assert collect_rows(
        unvalidated_df, "location_id", "sensor_id", "datetime_utc", "parameter"
    ) == [(1, 10, None, None), (9, 10, at(2), "o3")]


def test_non_numeric_values_pass_validation_and_first_duplicate_is_kept():
    polls_df = make_polls(
        body(None, item(value="ERR")),
        body(item(value="off"), item(value=0), item(value="-0.0")),
    )
    readings_df = service_readings(
        join_polls_to_stations(polls_df, stations(station(1)))
    )
    assert collect_rows(readings_df, "response_id", "position", "value") == [
        (0, 1, None),
        (1, 1, 0.0),
    ]


def test_each_item_has_one_validation_outcome():
    items = [
        5,
        None,
        item(value=None),
        item(value=[1]),
        item(datetime={"utc": ""}),
        item(datetime=3),
        item(value=0),
    ]
    valid_bodies = [body(*items), '{"detail": "nothing"}', '{"results": 3}']
    polls_df = make_polls(*valid_bodies, None, body(item())[:-2], "[]")
    station_zero_polls_df = make_df(
        "station_polls",
        [(8, 0, at(0), 200, body(item())), (9, 0, at(0), None, body(item()))],
    )
    assert collect_rows(
        validation_counts(polls_df.union(polls_df).union(station_zero_polls_df))
    ) == [
        (0, 2, 1, 0, 0, 1, 0),
        (1, 6, 3, 4, 2, 0, 1),
    ]


@pytest.mark.parametrize("rest", [',"x":1', ",{}", "}", "]", " 1"])
def test_json_with_trailing_content_counts_as_failed_response(rest):
    assert collect_rows(
        validation_counts(make_polls(body(item()) + rest, f" {body()}\n")),
        "failed_responses",
    ) == [(1,)]


def test_crawl_skips_failed_or_missing_pages_and_stops_at_partial_page():
    full_page = body({"id": "1", "sensors": [1, None]}, None)
    partial_page = body({"id": 2, "name": 5, "sensors": "none"})
    responses = {
        1: (500, full_page),
        2: (200, full_page),
        5: (200, partial_page),
        6: (200, full_page),
        7: (500, None),
    }
    pages_df = pages_within_crawl(
        make_df(
            "location_pages",
            [(1, page, 2, at(0), *response) for page, response in responses.items()],
        )
    )
    records_df = extract_listing_records(pages_df).selectExpr(
        "page", "position", "id", "name", "array_size(sensors)"
    )
    assert collect_rows(records_df) == [
        (2, 0, 1, None, 2),
        (2, 1, None, None, None),
        (5, 0, 2, None, None),
    ]
    assert collect_rows(skipped_pages(pages_df)) == [
        (1, 1, 1, "failed", 500),
        (1, 3, 4, "missing", None),
    ]


def test_history_outcomes():
    full_page = [(0, 1.0), (1, None)]
    attempts = [
        make_history_page(1, 1, None, status=429),
        make_history_page(1, 1, full_page, attempt=3),
        make_history_page(1, 2, None),
        make_history_page(1, 3, full_page),
        make_history_page(2, 1, full_page),
        make_history_page(2, 2, [(2, 1.0)], attempt=4),
        make_history_page(3, 2, [(2, 1.0)]),
        make_history_page(4, 1, None, status=None),
    ]
    fetch = HistoryFetch(make_df("history_pages", attempts))
    assert collect_rows(fetch.outcomes()) == [
        (1, "complete", None, 2, 2),
        (2, "failed", 2, 1, 0),
        (3, "failed", 1, 0, 0),
        (4, "failed", 1, 0, 0),
    ]
    assert collect_rows(fetch.readings(), "sensor_id", "datetime_utc", "value") == [
        (1, at(0), 1.0),
        (1, at(1), None),
    ]


def test_first_listed_sensor_takes_precedence_per_timestamp_even_with_null_value():
    catalogue_df = stations(station(1, sensors=[sensor(2, "pm25"), sensor(1, "pm25")]))
    attempts = [
        make_history_page(2, 1, [(0, None)]),
        make_history_page(1, 1, [(0, 5.0), (1, 6.0)]),
        make_history_page(1, 2, [(24, 7.0)]),
    ]
    histories_df = station_histories(
        make_df("history_pages", attempts),
        catalogue_df,
        date(2026, 1, 1),
        date(2026, 1, 2),
    )
    assert collect_rows(histories_df, "datetime_utc", "value") == [
        (at(0), None),
        (at(1), 6.0),
    ]
