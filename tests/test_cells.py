"""Tests for parsing text cells and JSON fields. The malformed inputs are synthetic."""

import csv
import io
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hazegrid.functions import cells
from hazegrid.functions.clock import hour_number, hour_start
from hazegrid.functions.index_proxy import summary_columns
from hazegrid.functions.json_fields import json_cell, json_object, json_text
from tests.building import make_df, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def read(parser, cases: dict) -> dict:
    input_df = make_df("text string", [(text,) for text in cases])
    return dict(
        collect_rows(input_df.select("text", parser(F.col("text")).alias("read")))
    )


def junk(*texts: str) -> dict:
    return dict.fromkeys([None, "", " ", *texts])


def test_parses_numbers():
    cases = {
        "12.5": 12.5,
        "\t+7\xa0": 7.0,
        "1e3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "-2.5E-1": -0.25,
    }
    cases |= junk("NaN", "inf", "12,5", "1d", "0x10", "1e999", "١٢", "1 2", ".")
    assert read(cells.to_number, cases) == cases


def test_normalizes_negative_zero():
    assert str(read(cells.to_number, {"-0.0": 0})["-0.0"]) == "0.0"


def test_parses_ids():
    cases = {
        "13": 13,
        " 13.0\n": 13,
        "-4": -4,
        "+007": 7,
        "9223372036854775807.0": 2**63 - 1,
    }
    cases |= junk("7.5", "13.", "1e3", "12_x", "9223372036854775808")
    assert read(cells.to_id, cases) == cases


def test_parses_booleans():
    cases = {"true": True, " FALSE ": False} | junk("yes", "1", "t", "truefalse")
    assert read(cells.to_flag, cases) == cases


def test_parses_timestamps():
    cases = dict.fromkeys(
        ["2024-02-29T04:00:00Z", "2024-02-29 09:30:00+05:30", " 2024-02-29 04:00:00"],
        datetime(2024, 2, 29, 4),
    )
    cases |= {"2024-02-28T23:00:00.25-05:00": datetime(2024, 2, 29, 4, 0, 0, 250000)}
    cases |= junk(
        "2025-02-29T04:00:00Z",
        "2025",
        "2025-01-01",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:00.1234567",
        "now",
    )
    assert read(cells.to_time, cases) == cases


def test_time_zone_applies_only_to_timestamps_without_offset():
    cases = {
        "2025-01-01 05:30:00": datetime(2025, 1, 1),
        "2025-01-01T05:30:00Z": datetime(2025, 1, 1, 5, 30),
    }
    assert read(lambda text: cells.to_time(text, "Asia/Kolkata"), cases) == cases


def test_wall_clock_ignores_the_offset():
    cases = {"2025-01-01T09:30:00+05:30": datetime(2025, 1, 1, 9, 30)} | junk("soon")
    assert read(cells.to_wall_clock, cases) == cases


def test_trims_unicode_whitespace():
    cases = {
        "\t a b\xa0\u3000": "a b",
        "µg/m³": "µg/m³",
        "a\n": "a",
        "x": "x",
        " ": "",
        "": "",
        None: None,
    }
    assert read(cells.trimmed, cases) == cases


def test_csv_cells_round_trips_csv_writer_output():
    cases = {}
    for row in (
        ["", "a", ""],
        ['the "Old" Tank, north', "", '"'],
        ["back\\slash", ",", "$1"],
        ["x," * 5000, "y"],
    ):
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow(row)
        cases[line.getvalue()] = row
    assert read(cells.csv_cells, cases) == cases


def test_json_object_requires_exactly_one_complete_object():
    cases = dict.fromkeys(["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}'], True)
    cases |= dict.fromkeys(
        [
            None,
            "",
            "[]",
            "null",
            "3",
            '{"a": 1',
            '{"a": 1} x',
            "{}{}",
            "{}}",
            "{'a': 1}",
        ],
        False,
    )
    assert read(lambda text: json_object(text, "a int").isNotNull(), cases) == cases


def test_json_fields_of_unexpected_type_are_null():
    null_cases = dict.fromkeys(["true", "null", "[1]", '{"a": 1}'])
    text_cases = {'"x"': "x", "1.5": None} | null_cases
    cell_cases = {'"x"': "x", "1.5": "1.5", "2": "2", "1e2": "100.0"} | null_cases
    assert read(lambda text: json_text(F.parse_json(text)), text_cases) == text_cases
    assert read(lambda text: json_cell(F.parse_json(text)), cell_cases) == cell_cases


def test_hour_buckets_apply_half_hour_offset_before_and_after_epoch():
    cases = {
        "2025-01-01T09:40:00+05:30": datetime(2025, 1, 1, 3, 30),
        "2025-01-01T10:00:00+05:30": datetime(2025, 1, 1, 4, 30),
        "1969-12-31T23:29:59.5Z": datetime(1969, 12, 31, 22, 30),
    }
    assert (
        read(lambda text: hour_start(hour_number(cells.to_time(text), 30), 30), cases)
        == cases
    )


def test_summary_columns_at_boundary_values():
    values_df = make_df(
        "value double",
        [(None,), (45.9,), (83.0,), (84.0,), (125.9,), (126.0,), (167.0,)],
    )
    assert collect_rows(
        values_df.withColumns(summary_columns(F.col("value"))).drop("value")
    ) == [
        (None, None, None, None, None),
        (45, 62, 54, "Good", False),
        (83, 116, 99, "Good", False),
        (84, 117, 100, "Moderate", False),
        (125, 175, 150, "Moderate", False),
        (126, 176, 151, "Moderate", True),
        (167, 233, 200, "Poor", True),
    ]
