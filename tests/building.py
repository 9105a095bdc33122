"""Helpers for building small input DataFrames. All rows they produce are synthetic test data."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazegrid.sources.tables import SCHEMAS
from tests.comparing import to_arrow_table

START = datetime(2026, 1, 1)
PARAMETER_IDS = {"pm10": 1, "pm25": 2, "o3": 3, "co": 4, "no2": 5, "so2": 6}


def at(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` after the start of 2026."""
    return START + timedelta(hours=hours)


def format_timestamp(hours: float) -> str:
    """Format ``at(hours)`` as an ISO 8601 string."""
    return f"{at(hours).isoformat()}Z"


def make_df(schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing fields are null, and timestamps are UTC."""
    spark = SparkSession.getActiveSession()
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = to_arrow_table(df.select(*columns) if columns else df)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in ascending order."""
    return [value for (value,) in collect_rows(df, column)]


def make_delivery(
    hours: float | None,
    value: float | None,
    station: int = 1,
    delay: float = 0,
    **fields,
) -> dict:
    """Build a sensor feed row."""
    timestamps = {
        "datetime_utc": None if hours is None else at(hours),
        "received_at": at((hours or 0) + delay),
    }
    return (
        {
            "location_id": station,
            "sensor_id": 10 * station,
            "parameter": "pm25",
            "value": value,
        }
        | timestamps
        | fields
    )


def feed(*deliveries: dict) -> DataFrame:
    """Build a sensor feed DataFrame, assigning ``ingest_seq`` in argument order."""
    return make_df(
        "measurements",
        [{"ingest_seq": seq} | row for seq, row in enumerate(deliveries)],
    )


def raw(*overrides: dict) -> DataFrame:
    """Build hourly raw readings, one row per dict of overrides applied to valid defaults."""
    defaults = {
        "location_id": "1",
        "sensor_id": "10",
        "location_name": "Mill Road",
        "parameter": "pm25",
    }
    defaults |= {
        "units": "µg/m³",
        "value": "5",
        "coordinates_latitude": "28.5",
        "coordinates_longitude": "77.1",
    }
    return make_df(
        "raw_readings",
        [
            defaults | {"ingest_seq": n, "datetime_utc": format_timestamp(n)} | row
            for n, row in enumerate(overrides)
        ],
    )


def sensor(sensor_id: int | None, name: str, units: str = "µg/m³") -> dict:
    """Build an entry for a station's sensor list."""
    return {
        "id": sensor_id,
        "parameter": {"id": PARAMETER_IDS[name.lower()], "name": name, "units": units},
    }


def station(
    station_id: int, lat: float | None = 28.5, lon: float | None = 77.1, **fields
) -> dict:
    """Build a station catalogue row with one PM2.5 sensor."""
    return {
        "id": station_id,
        "name": f"Station {station_id}",
        "locality": "Easton",
        "country": {"code": "IN", "name": "India"},
        "is_monitor": True,
        "coordinates": {"latitude": lat, "longitude": lon},
        "sensors": [sensor(10 * station_id, "pm25")],
    } | fields


def stations(*rows: dict) -> DataFrame:
    """Build a station catalogue DataFrame."""
    return make_df("stations", list(rows))


def body(*items) -> str:
    """Build a JSON API response body containing the given items."""
    return json.dumps({"results": list(items)})


def item(hours: float = 0, value=5, **fields) -> dict:
    """Build a latest-reading item in the API's response format."""
    defaults = {
        "coordinates": {"latitude": 28.5, "longitude": 77.1},
        "sensorsId": 10,
        "locationsId": 1,
    }
    return (
        {"datetime": {"utc": format_timestamp(hours)}, "value": value}
        | defaults
        | fields
    )


def make_polls(*bodies: str | None, station_id: int = 1) -> DataFrame:
    """Build consecutive polls for one station, all with HTTP status 200."""
    return make_df(
        "station_polls",
        [(n, station_id, at(n), 200, text) for n, text in enumerate(bodies)],
    )


def make_history_page(
    sensor_id: int,
    page: int,
    results: list[tuple] | None,
    attempt: int = 1,
    status: int = 200,
) -> tuple:
    """Build one fetch attempt for a history page (page size 2) from (hours, value) pairs."""
    records = [
        {
            "value": value,
            "period": {"datetime_from": {"local": format_timestamp(hours)}},
        }
        for hours, value in results or []
    ]
    return sensor_id, page, attempt, 2, status, None if results is None else records


def lines(*files: str) -> DataFrame:
    """Build a DataFrame with one row per line from the contents of wide export files."""
    return make_df(
        "export_lines",
        [
            (f, n, line)
            for f, text in enumerate(files)
            for n, line in enumerate(text.split("\n"))
        ],
    )
