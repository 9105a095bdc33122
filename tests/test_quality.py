"""Tests for data quality reports and for light and strict cleaning."""

import pytest

from hazegrid.operators.cleaning import backfill_parameters, clean_light, clean_strict
from hazegrid.operators.outliers import sudden_jumps
from hazegrid.operators.quality import messy_rows, null_profile, outlier_rows
from hazegrid.session import overridden
from tests.building import (
    raw,
    collect_rows,
    sensor,
    format_timestamp,
    station,
    stations,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_rows_with_values(*values: float, **overrides: str | None) -> list[dict]:
    return [{"value": str(value), **overrides} for value in values]


def test_null_profile_counts_empty_strings_and_rounds_half_to_even():
    profile_df = null_profile(
        raw({"value": ""}, {"value": " ", "units": "junk"}, *[{}] * 798),
        ["units", "value"],
    )
    assert collect_rows(profile_df) == [("units", 0, 0.0, 2), ("value", 1, 0.12, 1)]
    assert collect_rows(null_profile(raw(), ["value"])) == [("value", 0, None, 1)]


def test_flags_invalid_timestamps_names_and_coordinates():
    invalid_rows = [
        {"datetime_utc": None},
        {"location_name": " <NA>"},
        {"location_name": "\t"},
        {"coordinates_longitude": "181"},
    ]
    raw_df = raw(
        *invalid_rows,
        {"location_name": None},
        {"coordinates_latitude": "unknown"},
        {"coordinates_latitude": "-90"}
    )
    assert collect_values(messy_rows(raw_df), "ingest_seq") == [0, 1, 2, 3]
    assert collect_values(messy_rows(raw_df, report_null_names=True), "ingest_seq") == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_outliers_are_strictly_outside_iqr_bounds():
    assert collect_rows(
        outlier_rows(raw(*make_rows_with_values(1, 2, 3, 4, 100))),
        "value_num",
        "lower_bound",
        "upper_bound",
    ) == [(100.0, -1.0, 7.0)]
    assert outlier_rows(raw(*make_rows_with_values(1, 2, 3, 4, 7))).isEmpty()


def test_no_outliers_when_iqr_is_zero():
    raw_df = raw(*make_rows_with_values(5, 5, 5, 5, 100))
    assert outlier_rows(raw_df).isEmpty()
    assert clean_strict(raw_df).count() == 5


def test_outlier_bounds_can_be_computed_per_parameter():
    raw_df = raw(
        *make_rows_with_values(1, 2, 3, 4, 100, parameter=None),
        *make_rows_with_values(101, 102, 103, 104, 105)
    )
    assert outlier_rows(raw_df).isEmpty()
    assert collect_values(outlier_rows(raw_df, by=["parameter"]), "value_num") == [
        100.0
    ]


def test_jump_threshold_falls_back_to_median():
    jumps_df = sudden_jumps(raw(*make_rows_with_values(0, 1, 2, 3, 4, 54)))
    assert collect_rows(jumps_df, "value_num", "value_diff", "jump_threshold") == [
        (54.0, 50.0, 1.0)
    ]
    assert sudden_jumps(raw({"sensor_id": "1"}, {"sensor_id": "2"})).isEmpty()


def test_light_and_strict_cleaning_differ_on_negative_values_and_null_sensor_ids():
    parameters = ["temperature", " PM25 ", None, "pm2.5"]
    raw_df = raw(
        *({"parameter": parameter, "value": "-5"} for parameter in parameters),
        {"sensor_id": None}
    )
    assert collect_values(clean_light(raw_df), "ingest_seq") == [0, 2, 3, 4]
    assert clean_strict(raw_df).isEmpty()


def test_removes_duplicates_regardless_of_formatting():
    reformatted_row = {
        "location_id": "1.0",
        "datetime_utc": "2026-01-01 05:30:00+05:30",
        "value": "5.00",
    }
    raw_df = raw(
        {"location_name": " First "},
        reformatted_row,
        {"datetime_utc": format_timestamp(0), "value": "6", "location_name": None},
    )
    assert collect_rows(clean_light(raw_df), "value", "location_name") == [
        (5.0, "First"),
        (6.0, None),
    ]
    assert collect_rows(clean_strict(raw_df), "value", "location_name") == [
        (5.0, "First"),
        (6.0, "unknown"),
    ]


def test_backfill_fills_only_missing_values():
    catalogue_df = stations(
        station(2, sensors=[sensor(10, "o3", "ppb")]),
        station(1, sensors=[None, {"id": 10}, sensor(10, "co", "ppm")]),
    )
    raw_df = raw(
        {"parameter": None, "units": " "},
        {"units": ""},
        {"sensor_id": "99", "parameter": ""},
        {},
    )
    assert collect_rows(backfill_parameters(raw_df, catalogue_df)) == [
        (0, 10, "co", " ", True),
        (1, 10, "pm25", "ppm", True),
        (2, 99, None, "µg/m³", False),
    ]


def test_strict_cleaning_keeps_first_row_of_hot_key_and_sorts_output(spark, both_paths):
    rows = [
        {"datetime_utc": format_timestamp(-i if i % 3 == 0 else 0.5)}
        for i in range(300)
    ]
    cleaned_df = clean_strict(raw(*rows).repartition(4))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert [row.ingest_seq for row in cleaned_df.collect()] == [
            *range(297, -1, -3),
            1,
        ]
