"""CSV and Parquet writers. Every write overwrites any existing output at the same path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from hazegrid.primitives.execution import materialize

FILE_FORMATS = ("parquet", "csv")

# Standard CSV that preserves text exactly: quotes are escaped by doubling and whitespace is not trimmed.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# CSV files that may contain multiline values are fastest to read unsplit, so keep them small.
_CSV_ROWS_PER_FILE = 400_000


def write_csv(rows: DataFrame, path: str) -> int:
    """Write a folder of CSV files with headers and return the row count. Nested columns are serialized as JSON."""
    nested_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    observation = Observation()
    serialized = rows.withColumns(
        {name: F.to_json(name) for name in nested_columns}
    ).observe(observation, F.count("*").alias("rows"))
    serialized.write.options(
        **CSV_DIALECT, emptyValue="", maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path, mode="overwrite")
    return observation.get["rows"]


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), cluster: bool = True
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    Rows are first rebalanced by the partition columns, so small partitions get one file and large ones several.
    With only a few partitions, set ``cluster=False`` to skip that shuffle.
    """
    clustered = (
        rows.hint("rebalance", *partition_by) if partition_by and cluster else rows
    )
    writer = clustered.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_table(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a table in one of ``FILE_FORMATS`` and return a DataFrame that can be reused without recomputation."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {FILE_FORMATS}."
        )
    if file_format == "parquet":
        return write_parquet(rows, path)
    materialized = materialize(rows)
    write_csv(materialized, path)
    return materialized
