"""Jobs that harmonize the raw table and build the rollups used by charts."""

import json
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.functions.vocabulary import (
    UNIT_RULES,
    UnitRule,
    rules_by_parameter,
    standard_units,
)
from hazegrid.jobs.ingest import RAW_TABLE, ingest_exports
from hazegrid.jobs.result import JobResult, collect_metrics
from hazegrid.operators.frequency import reporting_frequency
from hazegrid.operators.harmonize import conversion_audit, harmonize
from hazegrid.operators.rollups import standard_unit_means
from hazegrid.primitives.execution import run_concurrently
from hazegrid.sources.raw import read_raw_csv
from hazegrid.storage.files import write_parquet, write_table
from hazegrid.storage.folders import Folder

_SAFE_PARTITION_PATTERN = r"\A[a-z0-9][a-z0-9_.-]{0,63}\z"
_STORED_MEANS = """
    grain string, period_start timestamp, location_id bigint, parameter string, unit string, mean_value double,
    reading_count bigint, parameter_key string"""


def export_unit_rules(
    spark: SparkSession, output: str, rules: tuple[UnitRule, ...] = UNIT_RULES
) -> None:
    """Write ``unit_rules.json``, so that whoever reads converted values can see how they came about."""
    document = {
        "generated_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
        "standard_units": standard_units(rules),
        "conversions": rules_by_parameter(rules),
    }
    Folder(spark, output).write_text(
        "unit_rules.json", json.dumps(document, indent=2, ensure_ascii=False)
    )


def harmonize_raw(
    raw: DataFrame, output: str, file_format: str = "parquet"
) -> JobResult:
    """Write the ``harmonized`` table, the per-station ``frequency_report`` and the unit rules."""
    harmonized, _, report = _harmonize_and_report(raw, output, file_format)
    return JobResult(harmonized, report)


def exports_to_frequency_report(
    lines: DataFrame, output: str, file_format: str = "parquet"
) -> JobResult:
    """Ingest and harmonize wide exports in two stages, and return the per-station frequency report.

    A rerun on the same output directory reuses a complete raw table and rebuilds a partially written one.
    """
    raw_table = Folder(lines.sparkSession, output) / RAW_TABLE
    reused = raw_table.is_finished()
    if not reused:
        ingest_exports(lines, output)
    _, frequency_report, report = _harmonize_and_report(
        read_raw_csv(raw_table.spark, raw_table.path), output, file_format
    )
    return JobResult(
        frequency_report.drop("unique_sensors"), {"reused_raw_table": reused, **report}
    )


def audit_unit_conversions(raw: DataFrame, output: str) -> JobResult:
    """Export the unit rules and return an audit of the (parameter, unit) pairs they convert."""
    export_unit_rules(raw.sparkSession, output)
    return JobResult(conversion_audit(raw))


def build_rollups(raw: DataFrame, output: str) -> JobResult:
    """Write hourly, daily and monthly station ``means`` in standard units, partitioned by grain and parameter.

    The ``parameter_key`` partition value is the parameter name, or its hash if the name is not path-safe.
    """
    means = standard_unit_means(raw).withColumn(
        "parameter_key", _partition_key(F.col("parameter"))
    )
    return JobResult(
        write_parquet(means, f"{output}/means", ["grain", "parameter_key"]).drop(
            "parameter_key"
        )
    )


def read_means(
    spark: SparkSession, output: str, grain: str, parameter: str
) -> DataFrame:
    """Read the stored ``means`` for one grain and parameter, scanning only the matching partition."""
    means = spark.read.schema(_STORED_MEANS).parquet(f"{output}/means")
    partition_filter = (F.col("grain") == grain) & (
        F.col("parameter_key") == _partition_key(F.lit(parameter))
    )
    return means.filter(partition_filter).drop("parameter_key")


def _partition_key(name: Column) -> Column:
    return F.when(name.rlike(_SAFE_PARTITION_PATTERN), name).otherwise(
        F.concat(F.lit("~"), F.sha2(name, 256))
    )


def _harmonize_and_report(
    raw: DataFrame, output: str, file_format: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Write all harmonization outputs and return the harmonized table, frequency report and run metrics."""
    spark = raw.sparkSession
    harmonized = write_table(harmonize(raw), f"{output}/harmonized", file_format)
    is_flagged = F.col("quality_flags") != ""
    frequency_report = reporting_frequency(
        harmonized, counting={"flagged_count": is_flagged}
    )
    counts = harmonized.select(
        F.count("*").alias("harmonized_rows"),
        F.count_if("conversion_applied").alias("converted_rows"),
        F.count_if(is_flagged).alias("flagged_rows"),
    )
    frequency_report, report = run_concurrently(
        spark,
        lambda: write_table(frequency_report, f"{output}/frequency_report", "csv"),
        lambda: collect_metrics(counts),
    )
    export_unit_rules(spark, output)
    return harmonized, frequency_report, report
