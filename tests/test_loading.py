"""Tests for loading raw rows, histories and export files into the table used for analysis."""

import pytest

from hazegrid.jobs import loading
from hazegrid.sources.raw import read_raw_csv, typed
from hazegrid.sources.tables import load_table
from tests.building import (
    at,
    feed,
    make_df,
    make_history_page,
    lines,
    raw,
    collect_rows,
    sensor,
    format_timestamp,
    station,
    stations,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_assigns_first_matching_status_to_each_row(spark, output, both_paths):
    cases = [
        ({"units": "mg/m3", "value": "-2"}, ("pm25", "µg/m³", -2000, "loaded")),
        ({"parameter": "", "units": None}, ("pm25", "µg/m³", 5, "loaded")),
        ({"sensor_id": "x", "datetime_utc": None}, ("pm25", "µg/m³", 5, "no_id")),
        ({"datetime_utc": "junk", "value": None}, ("pm25", "unknown", None, "no_time")),
        ({"units": "mg/m3", "value": "1e308"}, ("pm25", "unknown", None, "no_value")),
        ({"parameter": " "}, ("", "µg/m³", 5, "no_parameter")),
        ({"sensor_id": "11", "units": None}, ("pm25", "unknown", 5, "no_unit")),
        ({"parameter": "co"}, ("co", "µg/m³", 5, "other_unit")),
        ({"parameter": "wind", "units": "m/s"}, ("wind", "m/s", 5, "other_unit")),
        ({"parameter": "wind", "units": "km/h"}, ("wind", "km/h", 5, "loaded")),
    ]
    result = loading.build_measurements(
        raw(*(overrides for overrides, _ in cases)), None, stations(station(1)), output
    )
    actual = collect_rows(
        result.table, "ingest_seq", "parameter", "unit", "value", "status"
    )
    assert actual == [
        (ingest_seq, *expected) for ingest_seq, (_, expected) in enumerate(cases, 1)
    ]
    assert (result.report["raw_loaded"], result.report["raw_other_unit"]) == (3, 2)
    assert spark.read.parquet(f"{output}/set_aside").count() == 7


def test_histories_load_after_or_instead_of_raw_rows(spark, output):
    attempts_df = make_df(
        "history_pages",
        [make_history_page(30, 1, [(1, 0.5)]), make_history_page(7, 1, [(1, 1.0)])],
    )
    catalogue_df = stations(station(3, sensors=[sensor(30, "o3", "ppm")]))
    combined_result = loading.build_measurements(
        raw({}), attempts_df, catalogue_df, output
    )
    assert collect_rows(
        combined_result.table, "ingest_seq", "source", "location_id", "status"
    ) == [
        (1, "raw", 1, "loaded"),
        (2, "history", None, "no_id"),
        (3, "history", 3, "loaded"),
    ]
    loading.build_measurements(None, attempts_df, catalogue_df, output)
    assert spark.read.parquet(f"{output}/measurements.parquet").dtypes == feed().dtypes
    assert collect_rows(load_table(spark, output, "measurements")) == [
        (2, 3, 30, "o3", at(1), 500, at(1))
    ]


def test_episode_spans_files_and_short_gaps_and_ignores_spike(spark, output):
    def make_export_csv(values_by_hour: dict[int, float]) -> str:
        return "\n".join(
            [
                "datetime,North",
                *(
                    f"{format_timestamp(hour)},{value}"
                    for hour, value in values_by_hour.items()
                ),
            ]
        )

    lines_df = lines(
        make_export_csv({0: 200, 1: 200, 2: 5, 3: 200}),
        make_export_csv({6: 200, 7: 200, 15: 200}),
        "datetime,Idle\njunk,1",
    )
    result = loading.analyse_exports(lines_df, output)
    assert collect_rows(result.table) == [
        (0, "North", at(0), at(8), 8, 2, 200, 200, 1),
        (0, "North", at(15), at(16), 1, 0, 200, 200, 1),
    ]
    assert result.report == {"readings": 7, "episodes": 2}
    assert collect_values(
        spark.read.parquet(f"{output}/hourly").filter("imputed"), "hour_start"
    ) == [at(4), at(5)]
    assert collect_values(
        spark.read.parquet(f"{output}/rollups").filter("grain = 'day'"), "min_value"
    ) == [5]


def test_links_station_names_only_on_unique_match(spark, output):
    names = {7: " MILL road", 8: "Twin", 9: "twin", 0: " ", 1: "Cafe", 2: None}
    catalogue_df = stations(
        *(station(station_id, name=name) for station_id, name in names.items())
    )
    lines_df = lines(
        f"datetime,Mill Road,mill road ,Twin,Café, \n{format_timestamp(0)},1,2,3,4,5\njunk,ERR"
    )
    result = loading.link_exports(lines_df, catalogue_df, output)
    assert collect_rows(
        result.table,
        "location_id",
        "reading_count",
        "candidate_count",
        "link",
        "station_id",
    ) == [
        (0, 2, 1, "matched", 7),
        (1, 1, 1, "matched", 7),
        (2, 1, 2, "ambiguous", None),
        (3, 1, 0, "unmatched", None),
        (4, 1, 0, "unmatched", None),
    ]
    matched_df = typed(read_raw_csv(spark, f"{output}/raw"))
    assert (
        collect_rows(matched_df, "location_id", "sensor_id", "coordinates_latitude")
        == [(7, 70, 28.5)] * 3
    )
    unlinked_df = spark.read.csv(f"{output}/unlinked", header=True)
    assert collect_values(unlinked_df, "reason") == [
        "ambiguous",
        "unmatched",
        "unmatched",
    ]
