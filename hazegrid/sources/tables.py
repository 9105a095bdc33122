"""Input table schemas and loaders. Each table is stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazegrid.session import prepare
from hazegrid.storage.folders import Folder

SCHEMAS = {
    # The sensor feed, one row per delivery.
    "measurements": """
        ingest_seq bigint, location_id bigint, sensor_id bigint, parameter string,
        datetime_utc timestamp, value double, received_at timestamp""",
    # The long-format raw table, with values stored as strings.
    "raw_readings": """
        ingest_seq bigint, location_id string, sensor_id string, location_name string, datetime_utc string,
        datetime_local string, parameter string, parameter_display string, units string, value string,
        coordinates_latitude string, coordinates_longitude string, country_code string, country_name string,
        is_mobile string, is_monitor string""",
    # Gas readings converted from mass concentration to mixing ratio, keyed by the raw table's ``ingest_seq``.
    "converted_gases": "ingest_seq bigint, value double, unit string",
    # The station catalogue.
    "stations": """
        id bigint, name string, locality string, country struct<code string, name string>, provider string,
        is_mobile boolean, is_monitor boolean, coordinates struct<latitude double, longitude double>,
        sensors array<struct<id bigint, parameter struct<id int, name string, units string>>>,
        datetime_first struct<utc string>, datetime_last struct<utc string>""",
    # Recorded responses from the station service.
    "location_pages": "crawl_id bigint, page int, page_size int, fetched_at timestamp, status int, body string",
    "station_polls": "response_id bigint, location_id bigint, fetched_at timestamp, status int, body string",
    "parameter_pages": "poll_id bigint, page int, parameter_id int, polled_at timestamp, status int, body string",
    "history_pages": """
        sensor_id bigint, page int, attempt int, page_size int, status int,
        results array<struct<value double, period struct<datetime_from struct<local string>>>>""",
    # Recorded requests, one row per page attempt, with the effective page size used by the service.
    "listing_attempts": "area_id bigint, page int, attempt int, page_size int, status int, body string",
    "history_attempts": "sensor_id bigint, page int, attempt int, page_size int, status int, body string",
    # Lines of wide-format CSV files, with one column per station name or station ID.
    "export_lines": "file_id bigint, line_no bigint, line string",
    "pollutant_lines": "file_id bigint, line_no bigint, parameter string, line string",
    # Station coordinates used for grid interpolation.
    "grid_stations": "id bigint, location_name string, lat double, lon double",
    # One GeoJSON feature per administrative region.
    "boundaries": "feature_id bigint, feature string",
}

# Evenly distributed repartition keys for text tables that are much more expensive to parse than to read.
_REPARTITION_KEYS = {
    "raw_readings": ["ingest_seq"],
    "location_pages": ["crawl_id", "page"],
    "station_polls": [],
    "parameter_pages": ["poll_id", "page"],
    "listing_attempts": ["area_id", "page"],
    "history_attempts": ["sensor_id", "page"],
    "export_lines": ["file_id", "line_no"],
    "pollutant_lines": ["file_id", "line_no"],
    "boundaries": ["feature_id"],
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def get_table_columns(name: str) -> list[str]:
    """Return the column names of an input table."""
    return StructType.fromDDL(SCHEMAS[name]).fieldNames()


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read an input table with its declared schema.

    A text table with too few partitions to use half the cores is repartitioned across all of them. Pass
    ``spread=False`` to skip the shuffle when the values will not be parsed.
    """
    table = Folder(prepare(spark), table_path(data_dir, name)).require()
    df = spark.read.schema(SCHEMAS[name]).parquet(table.path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        spread
        and name in _REPARTITION_KEYS
        and df.rdd.getNumPartitions() < parallelism / 2
    ):
        return df.repartition(parallelism, *_REPARTITION_KEYS[name])
    return df


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [load_table(spark, data_dir, name) for name in names]
