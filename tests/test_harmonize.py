"""Tests for name normalization, unit conversion, quality flags and reporting gaps."""

import pytest

from hazegrid.functions.vocabulary import UnitRule
from hazegrid.operators.frequency import (
    frequency_summary,
    reporting_frequency,
    reporting_gaps,
)
from hazegrid.operators.harmonize import (
    harmonization_summary,
    harmonize,
    names_in_order_of_appearance,
)
from tests.building import raw, collect_rows, format_timestamp

pytestmark = pytest.mark.usefixtures("spark")


def collect_in_ingest_order(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_rows(df, "ingest_seq", *columns)]


def test_names_are_normalized():
    spellings = [
        (" PM2.5 ", "\N{GREEK SMALL LETTER MU}g/m3"),
        (None, None),
        ("", ""),
        ("  ", "\t"),
        ("NOx", "PPM"),
    ]
    harmonized_df = harmonize(
        raw(
            *(
                {"parameter": parameter, "units": units}
                for parameter, units in spellings
            )
        )
    )
    assert collect_in_ingest_order(
        harmonized_df, "parameter_normalized", "unit_normalized"
    ) == [
        ("pm25", "\N{MICRO SIGN}g/m³"),
        ("unknown", "unknown"),
        ("unknown", "unknown"),
        ("", ""),
        ("nox", "PPM"),
    ]


def test_values_are_converted_and_flagged():
    cases = {
        ("pm25", "mg/m3", "0.5"): (500.0, "µg/m³", True, ""),
        ("carbon monoxide", "ppb", "2000"): (2.0, "ppm", True, ""),
        ("temperature", "K", "273.15"): (0.0, "°C", True, ""),
        ("no2", "ug/m3", "40"): (40.0, "µg/m³", False, ""),
        ("pm25", "µg/m³", "1e6"): (1e6, "µg/m³", True, ""),
        ("pm25", "mg/m³", "1001"): (1001000.0, "µg/m³", True, "extreme_value"),
        ("pm25", "µg/m³", "ERR"): (None, "unknown", False, "unknown_unit"),
        (None, None, "-1"): (
            -1.0,
            "unknown",
            False,
            "negative_value|unknown_param|unknown_unit",
        ),
    }
    harmonized_df = harmonize(
        raw(*(dict(zip(("parameter", "units", "value"), case)) for case in cases))
    )
    columns = (
        "value_standardized",
        "unit_standard",
        "conversion_applied",
        "quality_flags",
    )
    assert collect_in_ingest_order(harmonized_df, *columns) == list(cases.values())


def test_applies_custom_unit_rules():
    harmonized_df = harmonize(
        raw({"parameter": "pressure", "units": "kPa"}),
        (UnitRule(("pressure",), "kPa", "hPa", 10.0),),
    )
    assert collect_in_ingest_order(
        harmonized_df, "value_standardized", "unit_standard"
    ) == [(50.0, "hPa")]


def test_derives_calendar_features_in_utc_and_drops_invalid_timestamps():
    harmonized_df = harmonize(
        raw({"datetime_utc": "2021-01-02T03:15:00+05:30"}, {"datetime_utc": "pending"})
    )
    columns = "year", "month", "day", "hour", "minute", "day_of_week", "week_of_year"
    assert collect_in_ingest_order(harmonized_df, *columns) == [
        (2021, 1, 1, 21, 45, "Friday", 53)
    ]


def test_null_and_empty_names_are_distinct():
    names_df = names_in_order_of_appearance(
        raw({"units": ""}, {"units": None}, {"units": ""})
    ).filter("field = 'units'")
    assert collect_rows(names_df, "position", "raw_name", "first_seq") == [
        (1, "", 0),
        (2, None, 1),
    ]


def test_summary_handles_empty_input():
    assert collect_rows(harmonization_summary(raw())) == [
        (0, 0, None, None, 0, 0, 0, 0, 0)
    ]


def test_gaps_in_time_order_and_in_file_order():
    raw_df = raw(
        {"datetime_utc": format_timestamp(4)},
        {"datetime_utc": format_timestamp(1)},
        {"sensor_id": None},
        {"sensor_id": None},
    )
    assert collect_in_ingest_order(reporting_gaps(raw_df), "gap_hours") == [
        (3.0,),
        (None,),
        (None,),
        (None,),
    ]
    assert collect_in_ingest_order(
        reporting_gaps(raw_df, in_file_order=True), "gap_hours"
    ) == [(None,), (-3.0,), (None,), (None,)]


def test_reporting_frequency_aggregates_sensors_by_station():
    sensor_hours = [("10", 0), ("10", 0), ("10", 4), ("11", 1), ("11", 3), (None, 9)]
    rows = [
        {"sensor_id": sensor_id, "datetime_utc": format_timestamp(hours)}
        for sensor_id, hours in sensor_hours
    ]
    raw_df = raw(rows[0] | {"location_name": None}, *rows[1:], {"location_id": "2"})
    assert collect_rows(reporting_frequency(raw_df)) == [
        (1, None, 6, 2, 2.0, 0.0, 4.0),
        (2, "Mill Road", 1, 1, None, None, None),
    ]
    assert collect_rows(frequency_summary(raw_df)) == [(2, 2.0, 2.0, 2.0)]
