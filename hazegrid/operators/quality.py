"""Data quality reports on missing and malformed values in the raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import to_wall_clock, trimmed
from hazegrid.functions.geo import has_invalid_coordinates
from hazegrid.operators.outliers import iqr_outliers
from hazegrid.primitives.execution import with_columns_once
from hazegrid.primitives.ordered import top_rows
from hazegrid.sources.raw import RAW_COLUMNS, drop_typed_copies, get_typed_column

# Placeholder values that indicate a missing station name.
PLACEHOLDER_NAMES = ("", "<NA>")


def null_profile(raw_df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Return the count and percentage of null or empty values per column, in descending order of count."""
    count_exprs = (
        f"count_if(coalesce(string(`{name}`), '') = '') AS `{name}`" for name in columns
    )
    counts = raw_df.selectExpr("count(*) AS _rows", *count_exprs).unpivot(
        "_rows", list(columns), "column_name", "null_count"
    )
    report = counts.selectExpr(
        "column_name",
        "null_count",
        "bround(try_divide(100 * null_count, _rows), 2) AS null_percent",
    )
    return top_rows(report, len(columns), F.negate("null_count"), "column_name")


def messy_rows(raw_df: DataFrame, report_null_names: bool = False) -> DataFrame:
    """Return untyped rows with an unparseable timestamp, a placeholder station name or invalid coordinates.

    Adds the parsed UTC and local timestamps, which are null where parsing fails.
    """
    is_unnamed = F.coalesce(
        trimmed("location_name").isin(*PLACEHOLDER_NAMES), F.lit(report_null_names)
    )
    is_invalid_location = has_invalid_coordinates(
        get_typed_column(raw_df, "coordinates_latitude"),
        get_typed_column(raw_df, "coordinates_longitude"),
    )
    timestamp = get_typed_column(raw_df, "datetime_utc")
    invalid_df = raw_df.filter(
        F.isnull(timestamp) | is_unnamed | is_invalid_location
    ).withColumns(
        {
            "datetime_utc_parsed": timestamp,
            "datetime_local_parsed": to_wall_clock("datetime_local"),
        }
    )
    return drop_typed_copies(invalid_df)


def outlier_rows(raw_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return untyped rows whose value is an IQR outlier. Without ``by``, all parameters and units are pooled."""
    parsed_df = drop_typed_copies(
        with_columns_once(raw_df, {"value_num": get_typed_column(raw_df, "value")})
    )
    return iqr_outliers(
        parsed_df.withColumn("outlier_rule", F.lit("IQR")), "value_num", by
    )


def table_summary(typed_df: DataFrame) -> DataFrame:
    """Return a single-row summary of a typed raw table: row, station and parameter counts, and time range."""
    series_stats = typed_df.groupBy("location_id", "parameter").agg(
        F.count("*").alias("row_count"),
        F.min("datetime_utc").alias("first_time"),
        F.max("datetime_utc").alias("last_time"),
    )
    return series_stats.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "count(DISTINCT location_id) AS station_count",
        "count(DISTINCT parameter) AS parameter_count",
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
    )
