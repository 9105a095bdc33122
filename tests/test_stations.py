"""Tests for filtering stations and sensors in the catalogue."""

from datetime import datetime

import pytest

from hazegrid.operators.stations import (
    eligible_monitors,
    pollutant_sensors,
    search_stations,
    station_cities,
)
from tests.building import (
    PARAMETER_IDS,
    collect_rows,
    sensor,
    station,
    stations,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_city_search():
    stations_df = stations(
        station(4, locality="NEW WESTON"),
        station(3, name="Weston Park", locality=None),
        station(2, name=None, locality=None),
        station(1, locality="Weston", country={"code": "NP"}),
    )
    assert collect_rows(
        search_stations(stations_df, "in", " Weston\t"), "position", "id"
    ) == [(1, 3), (2, 4)]
    assert collect_values(search_stations(stations_df, city=" "), "id") == [2, 3, 4]
    assert collect_values(search_stations(stations_df, cap=2), "id") == [2, 3]
    assert search_stations(stations_df, city="W.ston").isEmpty()


def test_monitor_eligibility_edge_cases():
    required_sensors = [
        sensor(parameter_id, name) for name, parameter_id in PARAMETER_IDS.items()
    ]
    eligible_fields = {
        "sensors": required_sensors,
        "datetime_first": {"utc": "2023-02-28T12:00:00Z"},
        "datetime_last": {"utc": "2024-02-28T12:00:00Z"},
        "coordinates": None,
    }
    overrides = [
        {},
        {"is_monitor": None},
        {"sensors": None},
        {"sensors": [*required_sensors, None]},
        {"sensors": [*required_sensors, {"id": 9}]},
        {"sensors": [sensor(1, "PM10"), *required_sensors[1:]]},
        {"datetime_first": {"utc": "2023-02-28T12:00:01Z"}},
        {"datetime_last": {"utc": "2024-02-28T11:59:59Z"}},
        {"datetime_last": {"utc": "today"}},
    ]
    stations_df = stations(
        *(
            station(i, **eligible_fields | override)
            for i, override in enumerate(overrides)
        )
    )
    assert collect_values(
        eligible_monitors(stations_df, datetime(2024, 2, 29, 12)), "id"
    ) == [0]


def test_malformed_sensors_do_not_affect_valid_sensors():
    sensors = [
        None,
        sensor(1, "PM25"),
        {"id": 2},
        sensor(None, "o3"),
        sensor(3, "co"),
        sensor(1, "pm25"),
    ]
    stations_df = stations(
        station(1, 28.05, 78.29, sensors=sensors),
        station(2, 28.049, 77),
        station(3, None, 77),
    )
    assert collect_rows(
        pollutant_sensors(stations_df),
        "location_id",
        "position",
        "sensor_id",
        "parameter",
    ) == [
        (1, 1, 1, "pm25"),
        (1, 5, 1, "pm25"),
    ]


def test_cities_are_trimmed_and_lower_cased():
    stations_df = stations(
        station(1, locality="\xa0ÉASTON "),
        station(2, locality=" "),
        station(3, locality=None),
    )
    assert collect_rows(station_cities(stations_df)) == [(1, "éaston")]
