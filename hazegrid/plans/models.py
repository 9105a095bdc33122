"""Imputation and sensor calibration queries."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.jobs import recalibration
from hazegrid.jobs.gap_filling import train_gap_model
from hazegrid.jobs.outages import reconstruct_outages
from hazegrid.operators import calibration, change_points, imputation
from hazegrid.operators.feed import station_hours
from hazegrid.session import scratch_folder
from hazegrid.sources.tables import load_table, load_tables


def impute_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly series with short gaps filled by linear interpolation."""
    return imputation.interpolate(
        station_hours(load_table(spark, data_dir, "measurements"))
    )


def impute_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing hours by regressing on the mean of the other stations."""
    return imputation.regress_on_network(
        station_hours(load_table(spark, data_dir, "measurements"))
    )


def compare_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare interpolation and regression errors on held-out hours."""
    return imputation.compare_methods(
        station_hours(load_table(spark, data_dir, "measurements"))
    )


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the imputation strategy affects each station's mean PM2.5 and episode count."""
    hourly_df = station_hours(load_table(spark, data_dir, "measurements"), ["pm25"])
    return imputation.strategy_impact(hourly_df).drop("parameter")


def impute_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one network-wide model and return actual and predicted PM2.5 for held-out hours."""
    measurements_df, stations_df = load_tables(
        spark, data_dir, "measurements", "stations"
    )
    return train_gap_model(
        measurements_df, stations_df, scratch_folder(spark, "model")
    ).table


def impute_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask whole days at many stations at once and return actual values with low-rank matrix completion estimates."""
    measurements_df, stations_df = load_tables(
        spark, data_dir, "measurements", "stations"
    )
    return reconstruct_outages(
        measurements_df, stations_df, scratch_folder(spark, "outages")
    ).table


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each PM2.5 sensor's drift rate relative to the other sensors in its city."""
    return calibration.drift_from_city(
        *load_tables(spark, data_dir, "measurements", "stations")
    )


def drift_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the onset and magnitude of each PM2.5 sensor's calibration shifts relative to its city."""
    return change_points.detect_drift_onsets(
        *load_tables(spark, data_dir, "measurements", "stations")
    )


def correct_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 measurements taken after a sensor's calibration shift, with drift-corrected values."""
    measurements_df, stations_df = load_tables(
        spark, data_dir, "measurements", "stations"
    )
    return recalibration.correct_drift(
        measurements_df, stations_df, scratch_folder(spark, "corrected")
    ).table


def calibrate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration for each low-cost PM2.5 station against the nearest reference monitor."""
    return calibration.fit_to_nearest_monitor(
        *load_tables(spark, data_dir, "measurements", "stations")
    )


def fit_pm10_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's PM10-to-PM2.5 ratio and compare it with the fixed baseline ratio."""
    return calibration.pm10_ratios(
        *load_tables(spark, data_dir, "measurements", "stations")
    )
