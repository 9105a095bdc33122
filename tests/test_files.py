"""Tests for reading and writing CSV, wide-format and GeoJSON files. The edge-case strings are synthetic."""

import csv
import json
from itertools import product
from pathlib import Path

import pytest

from hazegrid.jobs.catalogue import export_station_coordinates
from hazegrid.session import overridden
from hazegrid.sources.csv_records import DamagedFileError
from hazegrid.sources.geojson import parse_regions, read_feature_collections
from hazegrid.sources.raw import (
    RAW_COLUMNS,
    read_raw_csv,
    typed,
    cast_with_invalid_count,
)
from hazegrid.sources.text_files import (
    read_csv_cells,
    read_export_files,
    read_pollutant_files,
    read_station_coordinates,
    read_station_list,
)
from hazegrid.sources.wide import unpivot_exports, unpivot_deduplicated_pollutants
from hazegrid.spatial.regions import describe_regions
from hazegrid.storage.files import write_csv
from hazegrid.storage.wide_csv import write_wide_csv
from tests.building import (
    at,
    make_df,
    lines,
    raw,
    collect_rows,
    format_timestamp,
    collect_values,
)

EDGE_CASE_STRINGS = [
    "lone\rreturn",
    "two\r\nlines\n",
    'a, "b"',
    '"',
    '""',
    "ends in a backslash\\",
    '\\"',
    "  padded\t",
    " ",
    "#hash",
    "nul,\0inside",
    "null",
    "चौक 🌫",
    "\ufeffmark",
    "long " * 2000,
]


@pytest.fixture(params=["whole files", "splits"])
def either_reader(spark, request):
    """Run a test twice: with each file read by a single task, and with files read in multiple splits."""
    with overridden(
        spark,
        (
            {"spark.sql.files.maxPartitionBytes": "200"}
            if request.param == "splits"
            else {}
        ),
    ):
        yield


def test_raw_csv_round_trips_edge_case_strings(spark, output, either_reader):
    raw_df = raw(
        *({"location_name": text, "country_name": text} for text in EDGE_CASE_STRINGS)
    )
    assert write_csv(raw_df.coalesce(2), output) == len(EDGE_CASE_STRINGS)
    reloaded_df = read_raw_csv(spark, output)
    assert collect_rows(reloaded_df) == collect_rows(raw_df)
    assert collect_rows(reloaded_df, "value", "location_name") == collect_rows(
        raw_df, "value", "location_name"
    )
    assert reloaded_df.count() == len(EDGE_CASE_STRINGS)


def test_raw_csv_round_trips_typed_rows(spark, output):
    typed_df = typed(
        raw(
            {
                "datetime_utc": "1850-01-01T00:00:00.000001Z",
                "value": "1e-300",
                "is_mobile": "TRUE",
            }
        )
    )
    write_csv(typed_df, output)
    assert collect_rows(typed(read_raw_csv(spark, output))) == collect_rows(typed_df)


def test_empty_cells_are_not_counted_as_invalid(spark):
    raw_df = raw(
        {"value": "NaN", "sensor_id": " ", "is_mobile": "", "location_id": None}
    )
    assert collect_values(cast_with_invalid_count(raw_df), "junk_cells") == [2]


def test_external_raw_csv_gets_ingest_seq_in_file_order(spark, tmp_path, either_reader):
    header = ",".join(reversed(RAW_COLUMNS))
    for name, ids in {"b.csv": [1], "a.csv": [3, 2]}.items():
        rows = [header, *("," * 14 + str(location_id) for location_id in ids)]
        (tmp_path / name).write_bytes(("\ufeff" + "\r\n".join(rows) + "\r\n").encode())
    rows = collect_rows(read_raw_csv(spark, str(tmp_path)), "ingest_seq", "location_id")
    assert [location_id for _, location_id in rows] == ["3", "2", "1"]


def test_large_raw_csv_preserves_row_order_across_partitions(spark, tmp_path):
    names = [
        EDGE_CASE_STRINGS[n % 5] if n % 3 else "a\n\nb\n" * (n % 90) or "plain"
        for n in range(900)
    ]
    with open(tmp_path / "big.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [RAW_COLUMNS, *((index, 1, name) for index, name in enumerate(names))]
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        raw_df = read_raw_csv(spark, str(tmp_path))
    assert raw_df.selectExpr("spark_partition_id()").distinct().count() > 10
    assert [
        row[1:]
        for row in collect_rows(raw_df, "ingest_seq", "location_id", "location_name")
    ] == [(str(index), name) for index, name in enumerate(names)]


def test_raw_csv_raises_on_missing_path_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="There is no table at"):
        read_raw_csv(spark, str(tmp_path / "absent"))
    (tmp_path / "other.csv").write_text("location_id,colour\n1,red\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_raw_csv(spark, str(tmp_path))


def test_raw_csv_raises_on_inconsistent_column_order(spark, tmp_path, either_reader):
    for name, header in {"a.csv": RAW_COLUMNS, "b.csv": RAW_COLUMNS[::-1]}.items():
        (tmp_path / name).write_text(",".join(header) + "\n1" + "," * 14 + "\n")
    with pytest.raises(Exception, match="header does not conform"):
        collect_rows(read_raw_csv(spark, str(tmp_path)))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_unescaped_quotes_next_to_multiline_fields(
    spark, tmp_path, either_reader, line_end
):
    records = [
        '1,5" inlet,"North\nGate"',
        '2,"South\r\nGate",5" inlet',
        '3,"\n","\n"',
        '4,"",","',
    ]
    (tmp_path / "inlets.csv").write_bytes(
        line_end.join(["a,b,c", *records * 4]).encode()
    )
    expected = list(csv.reader((tmp_path / "inlets.csv").open(newline="")))[1:]
    actual = collect_rows(
        read_csv_cells(spark, str(tmp_path), ["a"], order="seq"), "seq", "a", "b", "c"
    )
    assert [[cell or "" for cell in row[1:]] for row in actual] == expected


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            'a,b\n1,x\n2,"open\n' + "3,y\n" * 60,
            "Line 3 of .*damaged.csv has a quote that is never closed",
        ),
        (
            'a,b\n1,"open\n' + '2,"sound, quoted"\n' * 20,
            "Line 2 of .*damaged.csv has a quote that is never closed",
        ),
        (
            'a,b\n1,"open\n' + "2,y\n" * 60 + '3,"two\nlines"\n',
            "Line 2 of .*damaged.csv has a stray quote",
        ),
        (
            "a,b\r" + "1,x\r" * 60,
            "Line 1 of .*damaged.csv has .* a lone carriage return",
        ),
    ],
    ids=[
        "unclosed",
        "unclosed before quoted cells",
        "closed by a later cell",
        "carriage returns",
    ],
)
def test_malformed_csv_error_reports_file_and_line(
    spark, tmp_path, either_reader, text, complaint
):
    (tmp_path / "damaged.csv").write_bytes(text.encode())
    with pytest.raises(DamagedFileError, match=complaint):
        read_csv_cells(spark, str(tmp_path), ["a"])


def test_unpivots_exports_with_different_headers(spark):
    first_csv = f',datetime,"Sec. 14, ""Old""",Late\n0,{format_timestamp(0)},1.5,,surplus\n1,junk,ERR\n2,{format_timestamp(0)},1.50,2'
    second_csv = f"Late,Unnamed: 0,Early,datetime\n3,0,4,\n2,1,,{format_timestamp(0)}"
    readings_df = unpivot_exports(lines(first_csv, second_csv, "time,Ignored\n0,1"))
    assert collect_rows(
        readings_df,
        "file_id",
        "line_no",
        "location_id",
        "location_name",
        "datetime_utc",
        "value",
    ) == [
        (0, 1, 0, 'Sec. 14, "Old"', at(0), 1.5),
        (0, 2, 0, 'Sec. 14, "Old"', None, None),
        (0, 3, 1, "Late", at(0), 2.0),
        (1, 1, 1, "Late", None, 3.0),
        (1, 1, 2, "Early", None, 4.0),
    ]


def test_large_export_file_preserves_line_order(spark, tmp_path, tight_limits):
    (tmp_path / "year.csv").write_text("\n".join(map(str, range(3000))))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_export_files(spark, str(tmp_path))
    assert collect_rows(lines_df) == [
        (0, line_no, str(line_no)) for line_no in range(3000)
    ]


def test_multiline_quoted_header_preserves_all_stations(spark, tmp_path):
    text = f'datetime,"North\nGate",South\n{format_timestamp(0)},1,2\n{format_timestamp(1)},5" pipe,3\n{format_timestamp(2)},"4\n",\n{format_timestamp(3)},,"n/a"'
    (tmp_path / "export.csv").write_text(text)
    readings_df = unpivot_exports(read_export_files(spark, str(tmp_path)))
    assert collect_rows(readings_df, "location_name", "datetime_utc", "value") == [
        ("North\nGate", at(0), 1),
        ("North\nGate", at(1), None),
        ("North\nGate", at(2), 4),
        ("South", at(0), 2),
        ("South", at(1), 3),
        ("South", at(3), None),
    ]


ENTRY_SCHEMA = "parameter string, datetime string, location_id bigint, value double"


def test_wide_csv_layout(spark, output):
    cells = [(1, 9, 2.5), (0, 10, 1.0), (0, 11, None), (2, 9, float("nan"))]
    write_wide_csv(
        make_df(
            ENTRY_SCHEMA,
            [
                ("o3", format_timestamp(hour), station_id, value)
                for hour, station_id, value in cells
            ],
        ),
        output,
    )
    (file,) = Path(output).glob("parameter=*/*.csv")
    assert (
        file.read_text()
        == f"datetime,9,10,11\n{format_timestamp(0)},,1.0,\n{format_timestamp(1)},2.5,,\n{format_timestamp(2)},,,\n"
    )


def test_large_wide_csv_has_consistent_header_and_one_row_per_timestamp(spark, output):
    cells = {
        (format_timestamp(hour), n): hour + n / 4
        for hour, n in product(range(9), range(2500))
        if (hour + n) % 4
    }
    write_wide_csv(
        make_df(ENTRY_SCHEMA, [("o3", *cell, value) for cell, value in cells.items()]),
        output,
        10_000,
    )
    parts = [
        list(csv.reader(file.open()))
        for file in sorted(Path(output, "parameter=o3").glob("*.csv"))
    ]
    assert [part[0] for part in parts] == [["datetime", *map(str, range(2500))]] * 3
    rows = [row for part in parts for row in part[1:]]
    assert [(row[0], len(row)) for row in rows] == [
        (format_timestamp(hour), 2501) for hour in range(9)
    ]
    assert {
        (row[0], n): float(cell)
        for row in rows
        for n, cell in enumerate(row[1:])
        if cell
    } == cells


def test_wide_csv_round_trips_across_multiple_files(spark, output):
    cells = [
        (name, h, n)
        for name, h, n in product(("pm25", "o3"), range(7), range(8))
        if (h + n) % 3
    ]
    input_df = make_df(
        ENTRY_SCHEMA,
        [(name, format_timestamp(h), n, h + n / 8) for name, h, n in cells],
    )
    write_wide_csv(input_df, output, cells_per_file=32)
    assert len(list(Path(output).glob("*/*.csv"))) == 2 * 2
    entries_df, _ = unpivot_deduplicated_pollutants(read_pollutant_files(spark, output))
    assert collect_rows(entries_df) == sorted(
        (name, at(h), n, h + n / 8) for name, h, n in cells
    )


def test_reads_station_coordinates_with_index_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        ',id,location,lat,lon\n0,13,"Mill Road, Easton",28.7,77.1\n1,none,x,,\n'
    )
    assert collect_rows(read_station_coordinates(spark, str(tmp_path))) == [
        (13, "Mill Road, Easton", 28.7, 77.1)
    ]


def test_station_coordinates_round_trip_through_csv(spark, output):
    valid_rows = [
        (index, name, 0.1 * index, 77.1) for index, name in enumerate(EDGE_CASE_STRINGS)
    ]
    invalid_rows = [(90, "", float("nan"), 1.0), (2**63 - 1, None, 91.0, float("inf"))]
    export_station_coordinates(
        make_df("grid_stations", invalid_rows + valid_rows), output
    )
    assert (
        min(Path(output, "coordinates").glob("*.csv"))
        .read_text()
        .startswith(",id,location,lat,lon\n0,0,")
    )
    assert collect_rows(read_station_list(spark, f"{output}/coordinates")) == [
        *((index, index, *rest, True) for index, *rest in valid_rows),
        (90, len(valid_rows), None, None, 1.0, False),
        (2**63 - 1, len(valid_rows) + 1, None, 91.0, None, False),
    ]


def test_parses_regions_from_feature_collection(spark, tmp_path, either_reader):
    ring = [[0, 0], [4, 0], [4, 3.5], [0, 0]]
    geometries = [
        {"type": "MultiPolygon", "coordinates": [[ring, ring], [ring]]},
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "Polygon", "coordinates": "none"},
        None,
    ]
    features = [
        {"properties": {"ST_NM": "North"}, "geometry": geometry}
        for geometry in geometries
    ]
    (tmp_path / "regions.json").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    empty_stats = (0, 0, 0, None, None, None, None, 4)
    assert collect_rows(
        describe_regions(parse_regions(read_feature_collections(spark, str(tmp_path))))
    ) == [
        (0, "North", "MultiPolygon", 2, 1, 12, 0.0, 0.0, 4.0, 3.5, 4),
        (1, "North", "Point", *empty_stats),
        (2, "North", "Polygon", *empty_stats),
        (3, "North", None, *empty_stats),
    ]


def test_geojson_reader_ignores_other_members_and_braces_in_strings(
    spark, tmp_path, either_reader, tight_limits
):
    names = ["{", "}}]", 'a\\"{', "\\", '"features": [{', "चौक {x}", "[", ""]
    features = [
        {"properties": {"ST_NM": name, "features": [{"{": {}}]}, "id": n}
        for n, name in enumerate(names * 3)
    ]
    metadata = {
        "title": "{[",
        "crs": {"features": [{}], "properties": {"name": "made up"}},
        "links": [{}, {"a": {}}],
    }
    (tmp_path / "a.json").write_text(
        json.dumps(
            metadata | {"features": [None, *features[:20], {}]}, ensure_ascii=False
        )
    )
    (tmp_path / "b.json").write_text(
        json.dumps({"features": features[20:], "deep": [[{}]]} | metadata, indent=1)
    )
    (tmp_path / "c.json").write_text(json.dumps({"features": []} | metadata))
    actual = [
        (index, json.loads(text))
        for index, text in collect_rows(read_feature_collections(spark, str(tmp_path)))
    ]
    assert actual == list(enumerate([*features[:20], {}, *features[20:]]))


def test_reads_newline_delimited_geojson_alongside_feature_collections(
    spark, tmp_path, either_reader
):
    features = [{"type": "Feature", "id": index} for index in range(40)]
    (tmp_path / "a.geojsonl").write_text(
        "\r\n".join(map(json.dumps, features[:30])) + "\n\n"
    )
    (tmp_path / "b.geojson").write_text(
        "\ufeff" + json.dumps({"features": features[30:]})
    )
    actual = [
        (index, json.loads(text))
        for index, text in collect_rows(read_feature_collections(spark, str(tmp_path)))
    ]
    assert actual == list(enumerate(features))


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("cut.json", '{"features": [' + '{"id": 1}, ' * 30 + '{"id'),
        ("cut.json", '{"features": [' + '{"id": 1}, ' * 30 + "{}]"),
        ("cut.ndjson", '{"id": 1}\n' * 30 + "{"),
    ],
    ids=["in a feature", "after the list", "in a line"],
)
def test_truncated_geojson_error_reports_file_name(
    spark, tmp_path, either_reader, name, text
):
    (tmp_path / "sound.json").write_text('{"features": [{}]}')
    (tmp_path / name).write_text(text)
    with pytest.raises(DamagedFileError, match=f"/{name} is cut short"):
        read_feature_collections(spark, str(tmp_path))
