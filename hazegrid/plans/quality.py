"""Data quality checks and cleaning queries for the raw table and the sensor feed."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.jobs import audit
from hazegrid.operators import cleaning, outliers, quality, sensors
from hazegrid.operators.feed import SERIES_KEYS
from hazegrid.operators.harmonize import standard_values
from hazegrid.primitives.execution import materialize
from hazegrid.session import scratch_folder
from hazegrid.sources.raw import typed
from hazegrid.sources.tables import load_table, load_tables


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit, write its four reports and the cleaned table, and return the summary."""
    return audit.audit_quality(
        load_table(spark, data_dir, "raw_readings"), scratch_folder(spark, "audit")
    ).table


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unusable rows, negative values, out-of-range coordinates, outliers and duplicates from the raw table."""
    return audit.write_cleaned(
        load_table(spark, data_dir, "raw_readings"), scratch_folder(spark, "clean")
    ).table


def clean_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table per parameter, keeping extreme values and valid negatives."""
    return cleaning.clean_light(load_table(spark, data_dir, "raw_readings"))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how light and strict cleaning affect each station's reading count, mean and peak."""
    return cleaning.cleaning_impact(load_table(spark, data_dir, "raw_readings"))


def backfill_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows missing a parameter or units, backfilled from the sensor catalogue."""
    return cleaning.backfill_parameters(
        *load_tables(spark, data_dir, "raw_readings", "stations")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or empty values in each raw column."""
    return quality.null_profile(
        load_table(spark, data_dir, "raw_readings", spread=False)
    )


def messy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with an unparseable timestamp, a blank station name or out-of-range coordinates."""
    return quality.messy_rows(load_table(spark, data_dir, "raw_readings"))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values outside the IQR bounds computed over the whole table."""
    raw_df = load_table(spark, data_dir, "raw_readings").select(
        "ingest_seq", "location_id", "sensor_id", "value"
    )
    return typed(quality.outlier_rows(raw_df).drop("value"))


def iqr_outliers_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw values to standard units and return IQR outliers per parameter and unit."""
    harmonized_df = materialize(
        standard_values(load_table(spark, data_dir, "raw_readings"))
    )
    return outliers.iqr_outliers(harmonized_df, by=["parameter", "unit"])


def iqr_outliers_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements outside the IQR bounds for their station and parameter."""
    measurements_df = load_table(spark, data_dir, "measurements").select(
        "ingest_seq", *SERIES_KEYS, "value"
    )
    return outliers.iqr_outliers(measurements_df, by=SERIES_KEYS)


def jump_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden jumps between each sensor's consecutive raw values."""
    return outliers.sudden_jumps(load_table(spark, data_dir, "raw_readings"))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that deviate from the centred 24-row rolling mean for their station and parameter."""
    return sensors.detect_drifting_readings(load_table(spark, data_dir, "measurements"))


def harmonized_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift from the centred mean in harmonized readings. Units without a conversion rule stay separate."""
    harmonized_df = materialize(
        standard_values(load_table(spark, data_dir, "raw_readings"))
    )
    return sensors.detect_drifting_readings(harmonized_df, by=[*SERIES_KEYS, "unit"])


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of at least six hours in which a sensor reported a constant value."""
    return sensors.detect_stuck_runs(load_table(spark, data_dir, "measurements"))


def conflicting_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's duplicate timestamps and the row retained after deduplication."""
    measurements_df = load_table(spark, data_dir, "measurements")
    return audit.resolve_repeated_timestamps(
        measurements_df, scratch_folder(spark, "series")
    ).table


def smooth_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its centred rolling median."""
    return sensors.smooth_with_rolling_median(
        load_table(spark, data_dir, "measurements")
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than three hours in which a sensor reported no value."""
    return sensors.outages(load_table(spark, data_dir, "measurements"))


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of expected hours with data for each station and parameter."""
    return sensors.completeness(
        *load_tables(spark, data_dir, "measurements", "stations")
    )
