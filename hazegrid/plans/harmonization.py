"""Queries that harmonize the raw table and report on it."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.jobs import harmonize as jobs
from hazegrid.jobs.loading import convert_gases
from hazegrid.operators import frequency, harmonize
from hazegrid.session import scratch_folder
from hazegrid.sources.tables import load_table


def harmonize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize names and units in the raw table, and add calendar features and quality flags."""
    return jobs.harmonize_raw(
        load_table(spark, data_dir, "raw_readings"), scratch_folder(spark, "harmonize")
    ).table


def wide_to_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide exports into a persisted raw table and build the station frequency report from it."""
    lines = load_table(spark, data_dir, "export_lines")
    return jobs.exports_to_frequency_report(
        lines, scratch_folder(spark, "harmonize")
    ).table


def raw_to_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly, daily and monthly station means in standard units directly from the raw table."""
    return jobs.build_rollups(
        load_table(spark, data_dir, "raw_readings"), scratch_folder(spark, "rollups")
    ).table


def unit_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which conversion rule, if any, applies to each parameter and unit pair."""
    raw = load_table(spark, data_dir, "raw_readings")
    return jobs.audit_unit_conversions(raw, scratch_folder(spark, "units")).table


def name_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each parameter and unit spelling with its normalized name and row count."""
    return harmonize.name_variations(load_table(spark, data_dir, "raw_readings"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw parameters and units in order of first appearance."""
    return harmonize.names_in_order_of_appearance(
        load_table(spark, data_dir, "raw_readings", spread=False)
    )


def conversion_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two converted readings for each of the first five converted parameters."""
    return harmonize.conversion_examples(load_table(spark, data_dir, "raw_readings"))


def top_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent combinations of quality flags."""
    return harmonize.top_quality_flags(load_table(spark, data_dir, "raw_readings"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a harmonization run in one row: row count, time range, stations, sensors, conversions and flags."""
    return harmonize.harmonization_summary(load_table(spark, data_dir, "raw_readings"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading with the hours elapsed since its sensor's previous reading."""
    return frequency.reporting_gaps(load_table(spark, data_dir, "raw_readings"))


def reporting_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting frequency of each station."""
    return frequency.reporting_frequency(load_table(spark, data_dir, "raw_readings"))


def frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stations' mean reporting intervals across the network."""
    return frequency.frequency_summary(load_table(spark, data_dir, "raw_readings"))


def convert_gas_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert gas mass concentrations to ppb or ppm using each station's last known temperature."""
    return convert_gases(
        load_table(spark, data_dir, "raw_readings"), scratch_folder(spark, "gases")
    ).table
