"""CSV readers that preserve raw text values and track row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hazegrid.functions.cells import (
    csv_cells,
    empty_to_null,
    split_csv,
    to_id,
    to_number,
    unquote,
)
from hazegrid.functions.geo import WORLD
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    with_columns_once,
)
from hazegrid.session import prepare, max_split_bytes
from hazegrid.sources.csv_records import (
    are_well_formed,
    assign_file_ids,
    list_files,
    read_csv_records,
)
from hazegrid.storage.files import CSV_DIALECT
from hazegrid.storage.folders import Folder

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Size limit for the well-formedness check, which loads the entire file into memory.
_SMALL_FILE_BYTES = 32 * 2**20

# The sort key is file_id * _ROWS_PER_FILE + row position. Spark uses 33 bits for the per-partition row counter.
_ROWS_PER_FILE = 2**33

# Names given to an unnamed first column by this module and by DataFrame libraries such as pandas.
_INDEX_COLUMNS = ("_unnamed_0", "Unnamed: 0")


def read_csv_cells(
    spark: SparkSession, path: str, required: Sequence[str], order: str | None = None
) -> DataFrame:
    """Read CSV files with a common header, loading every column as a string to avoid cast failures.

    If the ``order`` column is absent, it is generated as a sort key that increases by file name, then by row
    position. Raises a descriptive error if the files are missing, malformed or lack a required column, regardless of
    size. Files are read in splits unless all are small and well formed, in which case Spark's faster reader is used.
    """
    Folder(prepare(spark), path).require()
    first_line = (
        spark.read.text(path)
        .select(csv_cells(F.btrim("value", F.lit(_BYTE_ORDER_MARK))))
        .first()
    )
    header = first_line[0] if first_line else required
    if missing := [name for name in required if name not in header]:
        raise ValueError(f"The table at {path} lacks the columns {missing}.")
    all_small = (
        list_files(spark, path)
        .where(F.col("file_size") > min(max_split_bytes(spark), _SMALL_FILE_BYTES))
        .isEmpty()
    )
    use_native_reader = all_small and are_well_formed(spark, path)
    return (_read_whole_files if use_native_reader else _read_in_splits)(
        spark, path, header, None if order in header else order
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read wide CSV exports as an ``export_lines`` table. File ids and line numbers are zero-based."""
    return read_csv_records(spark, path).select("file_id", "line_no", "line")


def read_pollutant_files(spark: SparkSession, path: str) -> DataFrame:
    """Read wide CSV files as a ``pollutant_lines`` table.

    The pollutant comes from a partition directory (``parameter=pm25``), falling back to the file name (``pm25.csv``).
    """
    partition_value = F.regexp_extract("file_path", "/parameter=([^/]+)/", 1)
    file_stem = F.substring_index(F.substring_index("file_path", "/", -1), ".", 1)
    parameter = F.coalesce(empty_to_null(partition_value), file_stem).alias("parameter")
    return read_csv_records(spark, path).select("file_id", "line_no", parameter, "line")


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a station CSV with columns id, location, lat and lon, and an optional leading index column.

    Returns all rows with typed columns, a ``row_index`` and a ``usable`` flag that marks valid coordinates.
    """
    raw_df = read_csv_cells(spark, path, required=["id", "location", "lat", "lon"])
    index = raw_df[0] if raw_df.columns[0] in _INDEX_COLUMNS else F.lit("")
    columns = {
        "id": to_id("id"),
        "row_index": to_id(index),
        "lat": to_number("lat"),
        "lon": to_number("lon"),
    }
    is_valid = F.coalesce(WORLD.contains("lat", "lon"), F.lit(False))
    return with_columns_once(raw_df, columns).select(
        "id",
        "row_index",
        empty_to_null("location").alias("location_name"),
        "lat",
        "lon",
        is_valid.alias("usable"),
    )


def read_station_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Read a station CSV as a ``grid_stations`` table, dropping rows with a null id."""
    return (
        read_station_list(spark, path)
        .dropna(subset=["id"])
        .select("id", "location_name", "lat", "lon")
    )


def _column_names(header: Sequence[str]) -> list[str]:
    return [name or f"_unnamed_{index}" for index, name in enumerate(header)]


def _read_whole_files(
    spark: SparkSession, path: str, header: Sequence[str], order: str | None
) -> DataFrame:
    """Read each file in a single task, so the per-partition row counter reflects its row order.

    Counter values depend on how files are packed into partitions, which can vary by job, so they are materialized.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in _column_names(header)]
    )
    # If every column is named, fail on a mismatched header instead of mapping columns by position.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=not all(header)
    )
    raw_df = reader.csv(path, schema, recursiveFileLookup=True)
    if not order:
        return raw_df
    indexed_df = raw_df.selectExpr(
        "*",
        "_metadata.file_path",
        f"monotonically_increasing_id() % {_ROWS_PER_FILE} AS _row",
    )
    joined_df = indexed_df.join(
        prepare_lookup_table(assign_file_ids(spark, path)), "file_path"
    )
    return materialize(
        joined_df.select(
            *raw_df.columns, F.expr(f"file_id * {_ROWS_PER_FILE} + _row").alias(order)
        )
    )


def _read_in_splits(
    spark: SparkSession, path: str, header: Sequence[str], order: str | None
) -> DataFrame:
    records = read_csv_records(spark, path)
    if mismatch := records.where(
        (F.col("line_no") == 0) & (csv_cells("line") != F.lit(list(header)))
    ).first():
        raise ValueError(
            f"The header does not conform to that of the other files in {mismatch.file_path}."
        )
    rows = with_columns_once(
        records.where("line_no > 0 AND line != ''"), {"line": split_csv("line")}
    )
    columns = [
        empty_to_null(unquote(F.get("line", n))).alias(name)
        for n, name in enumerate(_column_names(header))
    ]
    return rows.select(
        *columns,
        *(
            [F.expr(f"file_id * {_ROWS_PER_FILE} + line_no").alias(order)]
            if order
            else []
        ),
    )
