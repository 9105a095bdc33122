"""Data quality audits and cleaning for stored readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazegrid.jobs.result import JobResult, collect_metrics
from hazegrid.operators.cleaning import clean_strict
from hazegrid.operators.feed import SENSOR_KEYS
from hazegrid.operators.outliers import sudden_jumps
from hazegrid.operators.quality import messy_rows, null_profile, outlier_rows
from hazegrid.operators.sensors import deliveries_per_timestamp
from hazegrid.primitives.execution import selective_join, materialize, run_concurrently
from hazegrid.sources.raw import (
    replace_with_typed_copies,
    drop_typed_copies,
    with_typed_copies,
)
from hazegrid.storage.files import write_csv, write_parquet, write_table


def write_cleaned(
    raw: DataFrame,
    output: str,
    file_format: str = "parquet",
    fences_by: Sequence[str] = (),
) -> JobResult:
    """Apply strict cleaning and write the ``cleaned`` table, ordered by station, sensor and time."""
    return JobResult(
        write_table(clean_strict(raw, fences_by), f"{output}/cleaned", file_format)
    )


def audit_quality(
    raw: DataFrame, output: str, fences_by: Sequence[str] = ()
) -> JobResult:
    """Write four quality reports and the cleaned table as CSV, and return a (metric, value) summary.

    All five outputs are computed concurrently from the same uncleaned rows, so noisy rows are reported but not removed.
    The input is read and cast once into the ``typed`` Parquet table, and each output reads only the columns it needs.
    """
    spark = raw.sparkSession
    typed_rows = write_parquet(with_typed_copies(raw), f"{output}/typed")

    def write_null_report() -> int:
        return (
            write_table(null_profile(typed_rows), f"{output}/null_report", "csv")
            .filter("null_count > 0")
            .count()
        )

    tasks = {
        "input_rows": typed_rows.count,
        "columns_with_nulls": write_null_report,
        "messy_rows": lambda: write_csv(
            messy_rows(typed_rows), f"{output}/messy_report"
        ),
        "outlier_rows": lambda: write_csv(
            outlier_rows(typed_rows, fences_by), f"{output}/outlier_report"
        ),
        "noise_rows": lambda: write_csv(
            noise_report(typed_rows, fences_by), f"{output}/noise_report"
        ),
        "cleaned_rows": lambda: write_csv(
            clean_strict(replace_with_typed_copies(typed_rows), fences_by),
            f"{output}/cleaned",
        ),
    }
    metrics = dict(zip(tasks, run_concurrently(spark, *tasks.values())))
    counts = spark.range(1).selectExpr(
        *(f"{count}L AS {metric}" for metric, count in metrics.items())
    )
    return JobResult(counts.unpivot([], list(metrics), "metric", "value"), metrics)


def noise_report(typed_rows: DataFrame, fences_by: Sequence[str] = ()) -> DataFrame:
    """Return the original rows with sudden jumps, sorted by sensor and time. Only these are shuffled at full width."""
    jumps = sudden_jumps(
        replace_with_typed_copies(typed_rows), fences_by
    ).withColumnRenamed("sensor_id", "sensor")
    noisy_rows = selective_join(drop_typed_copies(typed_rows), jumps, "ingest_seq")
    return noisy_rows.orderBy("sensor", "datetime_utc_parsed", "ingest_seq").drop(
        "sensor"
    )


def resolve_repeated_timestamps(feed: DataFrame, output: str) -> JobResult:
    """Write the first row per sensor and timestamp to ``series``, and return the timestamps with duplicates."""
    timestamps = materialize(deliveries_per_timestamp(feed))
    series_cols = [
        "kept_seq AS ingest_seq",
        *SENSOR_KEYS,
        "datetime_utc",
        "kept_value AS value",
        "received_at",
    ]
    write_parquet(timestamps.selectExpr(*series_cols), f"{output}/series")
    duplicates = timestamps.filter("row_count > 1").drop("received_at")
    return JobResult(
        duplicates,
        collect_metrics(
            duplicates.selectExpr(
                "count(*) AS repeated", "count_if(conflict) AS conflicts"
            )
        ),
    )
