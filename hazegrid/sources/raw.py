"""Column definitions, type casting and CSV reading for the long-format raw table shared between jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.functions.cells import empty_to_null, to_flag, to_id, to_number, to_time
from hazegrid.primitives.execution import with_columns_once
from hazegrid.sources.text_files import read_csv_cells

RAW_COLUMNS = (
    "location_id",
    "sensor_id",
    "location_name",
    "datetime_utc",
    "datetime_local",
    "parameter",
    "parameter_display",
    "units",
    "value",
    "coordinates_latitude",
    "coordinates_longitude",
    "country_code",
    "country_name",
    "is_mobile",
    "is_monitor",
)

# Readings from the service have two additional columns.
SERVICE_COLUMNS = (*RAW_COLUMNS, "measurement_id", "sensor_name")

# Deduplication key. Different values at the same timestamp are distinct readings.
READING_KEY = ("location_id", "sensor_id", "datetime_utc", "value")

# Parsers for the non-string columns.
_COLUMN_PARSERS = {
    "location_id": to_id,
    "sensor_id": to_id,
    "datetime_utc": to_time,
    "value": to_number,
    "coordinates_latitude": to_number,
    "coordinates_longitude": to_number,
    "is_mobile": to_flag,
    "is_monitor": to_flag,
    "measurement_id": to_id,
}


def _untyped_columns(raw: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in raw.dtypes
        if name in _COLUMN_PARSERS and dtype == "string"
    ]


def typed(raw: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (default: all) and cast IDs, timestamps, numbers and booleans. Invalid values become null.

    Columns that are already typed are left unchanged, so transformations accept the raw table in either form.
    """
    raw = raw.select(*columns) if columns else raw
    return with_columns_once(
        raw, {name: _COLUMN_PARSERS[name](name) for name in _untyped_columns(raw)}
    )


def with_typed_copies(raw: DataFrame) -> DataFrame:
    """Add a ``typed_<name>`` copy of each untyped column, for jobs that need both raw and parsed values."""
    return with_columns_once(
        raw,
        {
            f"typed_{name}": _COLUMN_PARSERS[name](name)
            for name in _untyped_columns(raw)
        },
    )


def get_typed_column(raw: DataFrame, name: str) -> Column:
    """Return a column's typed copy if it exists, otherwise parse the untyped column."""
    return (
        F.col(f"typed_{name}")
        if f"typed_{name}" in raw.columns
        else _COLUMN_PARSERS[name](name)
    )


def drop_typed_copies(raw: DataFrame) -> DataFrame:
    """Drop all ``typed_<name>`` copies."""
    return raw.drop(*(f"typed_{name}" for name in _COLUMN_PARSERS))


def replace_with_typed_copies(df: DataFrame) -> DataFrame:
    """Replace the untyped columns with the copies added by ``with_typed_copies``."""
    return drop_typed_copies(
        df.withColumns(
            {name: get_typed_column(df, name) for name in _untyped_columns(df)}
        )
    )


def cast_with_invalid_count(raw: DataFrame) -> DataFrame:
    """Cast the raw table and add ``junk_cells``, the number of non-empty values per row that failed to parse."""
    columns = _untyped_columns(raw)
    non_empty_count = " + ".join(f"if({name} != '', 1, 0)" for name in columns)
    parsed_count = " + ".join(f"int({name} IS NOT NULL)" for name in columns)
    typed_df = typed(raw.withColumn("junk_cells", F.expr(non_empty_count)))
    return typed_df.withColumn("junk_cells", F.expr(f"junk_cells - ({parsed_count})"))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV file or directory as string columns, converting empty values to null.

    Several jobs use ``ingest_seq`` as a tiebreaker. If the column is missing, it is derived from row order.
    """
    raw = read_csv_cells(spark, path, required=RAW_COLUMNS, order="ingest_seq")
    string_cols = [
        empty_to_null(name).alias(name)
        for name in SERVICE_COLUMNS
        if name in raw.columns
    ]
    has_stored_seq = dict(raw.dtypes)["ingest_seq"] == "string"
    return raw.select(
        to_id("ingest_seq").alias("ingest_seq") if has_stored_seq else "ingest_seq",
        *string_cols,
    )
