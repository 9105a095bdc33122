"""Unpivot wide CSV files, which have a ``datetime`` column followed by one column per station.

Each file has its own header, so files are processed as lines (file_id, line_no, line) rather than with
Spark's CSV reader, which requires a single schema across files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import (
    csv_cells,
    empty_to_null,
    split_csv,
    to_id,
    to_number,
    to_time,
    unquote,
)
from hazegrid.functions.vocabulary import MICROGRAMS
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    with_columns_once,
)
from hazegrid.primitives.ordered import with_row_number
from hazegrid.sources.raw import RAW_COLUMNS

TIME_HEADER = "datetime"

# Headers of index columns written by DataFrame libraries such as pandas. These are not station columns.
INDEX_HEADERS = ("", "Unnamed: 0")

CELL_ORDER = ("file_id", "line_no", "column_no")

# Constant values for the metadata columns that PM2.5 exports omit.
PM25_EXPORT = {
    "parameter": "pm25",
    "parameter_display": "PM2.5",
    "units": MICROGRAMS,
    "country_code": "IN",
    "country_name": "India",
    "is_mobile": False,
    "is_monitor": True,
}


def unpivot_exports(
    lines: DataFrame, constants: dict = PM25_EXPORT, zone: str | None = None
) -> DataFrame:
    """Unpivot exports with one column per station name into the raw schema, prefixed by the ``CELL_ORDER`` columns.

    Exports have no ids, so stations get zero-based ids in order of their first non-empty cell. Invalid timestamps and
    values become null and their rows are kept. Timestamps without an offset are parsed in ``zone`` (default UTC).
    """
    cells = _explode_non_empty_cells(
        _parse_line_timestamps(lines, _parse_headers(lines), zone),
        ["datetime_utc", "datetime_local"],
    )
    readings = cells.withColumnRenamed("header", "location_name")
    readings = materialize(
        keep_first(readings, ["location_name", "datetime_utc", "value"], CELL_ORDER)
    )

    first_cells = readings.groupBy("location_name").agg(
        F.min(F.struct(*CELL_ORDER)).alias("first_cell")
    )
    station_ids = with_row_number(first_cells, ["first_cell"]).selectExpr(
        "location_name", "position - 1 AS location_id", "position - 1 AS sensor_id"
    )
    null_coordinate = F.lit(None).cast("double")
    return (
        readings.join(prepare_lookup_table(station_ids), "location_name")
        .withColumns(
            {
                "coordinates_latitude": null_coordinate,
                "coordinates_longitude": null_coordinate,
            }
        )
        .withColumns({name: F.lit(value) for name, value in constants.items()})
        .select(*CELL_ORDER, *RAW_COLUMNS)
    )


def unpivot_pollutants(lines: DataFrame) -> DataFrame:
    """Unpivot per-pollutant files with one column per station id into (parameter, datetime_utc, location_id, value).

    Each non-empty cell produces a row. Invalid timestamps, headers and values become null.
    """
    return _unpivot_lines(_parse_line_timestamps(lines, _parse_headers(lines)))


def unpivot_deduplicated_pollutants(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unpivot like ``unpivot_pollutants``, keeping only the first line per file and valid timestamp.

    Also returns the (parameter, datetime_utc) of the deduplicated lines, including those with no readings.
    """
    headers = _parse_headers(lines)
    parsed_lines = (
        _parse_line_timestamps(lines, headers)
        .dropna(subset=["datetime_utc"])
        .drop("datetime_local", "headers")
    )
    parsed_lines = materialize(
        keep_first(parsed_lines, ["file_id", "datetime_utc"], ["line_no"])
    )
    return _unpivot_lines(parsed_lines.join(headers, "file_id")), parsed_lines.select(
        "parameter", "datetime_utc"
    )


def _unpivot_lines(parsed_lines: DataFrame) -> DataFrame:
    cells = _explode_non_empty_cells(parsed_lines, ["parameter", "datetime_utc"])
    return cells.select(
        "parameter", "datetime_utc", to_id("header").alias("location_id"), "value"
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the ``headers`` and timestamp column index of each file that has a timestamp column."""
    headers = lines.where("line_no = 0").select(
        "file_id", csv_cells("line").alias("headers")
    )
    indexed_headers = headers.withColumn(
        "time_column", (F.array_position("headers", TIME_HEADER) - 1).cast("int")
    )
    return prepare_lookup_table(
        indexed_headers.where("time_column >= 0"), entries=F.size("headers")
    )


def _parse_line_timestamps(
    lines: DataFrame, headers: DataFrame, zone: str | None = None
) -> DataFrame:
    """Join data lines to their ``headers`` and add the timestamp as both raw text and a parsed value."""
    data_lines = lines.where("line_no > 0").join(headers, "file_id")
    time_cell = F.get(split_csv("line", needed=F.col("time_column") + 1), "time_column")
    data_lines = with_columns_once(data_lines, {"datetime_local": time_cell}).drop(
        "time_column"
    )
    data_lines = data_lines.withColumn(
        "datetime_local", empty_to_null(unquote("datetime_local"))
    )
    return with_columns_once(
        data_lines, {"datetime_utc": to_time("datetime_local", zone)}
    )


def _explode_non_empty_cells(
    lines: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode lines with ``headers`` into one row per non-empty station cell, with ``header`` and numeric ``value``."""
    # Zip cells with headers before exploding to avoid copying the full header array for every cell.
    zipped = F.arrays_zip(
        split_csv("line").alias("cell"), F.col("headers").alias("header")
    )
    cells = lines.select(
        "file_id",
        "line_no",
        *passthrough_cols,
        F.posexplode(zipped).alias("column_no", "headed")
    )
    is_non_empty = ~F.col("headed.cell").isin("", '""')
    return cells.where(
        is_non_empty & ~F.col("headed.header").isin(TIME_HEADER, *INDEX_HEADERS)
    ).select(
        *CELL_ORDER,
        *passthrough_cols,
        "headed.header",
        to_number(unquote("headed.cell")).alias("value")
    )
