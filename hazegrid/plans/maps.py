"""Spatial pollution queries: grids, regions, sites and clusters."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.jobs import catalogue, grids, uncertainty
from hazegrid.plans import HISTORY_SINCE, HISTORY_UNTIL
from hazegrid.session import scratch_folder
from hazegrid.sources.geojson import parse_regions
from hazegrid.sources.tables import load_table, load_tables
from hazegrid.spatial import (
    clusters,
    exposure,
    hotspots,
    mapping,
    regions,
    sites,
    validation,
)


def pollution_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the wide pollutant files onto a single hourly grid of PM2.5, PM10 and ozone."""
    lines, coordinates = load_tables(
        spark, data_dir, "pollutant_lines", "grid_stations"
    )
    return grids.grid_pollutant_files(
        lines, coordinates, scratch_folder(spark, "grid")
    ).table


def history_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return hourly grids from the recorded history pages."""
    tables = load_tables(spark, data_dir, "history_pages", "stations", "grid_stations")
    return grids.grid_histories(
        *tables, scratch_folder(spark, "grid"), HISTORY_SINCE, HISTORY_UNTIL
    ).table


def grid_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly grids of the histories, then build daily map layers per pollutant from the stored grids only."""
    tables = load_tables(spark, data_dir, "history_pages", "stations", "grid_stations")
    output_dir = scratch_folder(spark, "grid")
    grids.grid_histories(*tables, output_dir, HISTORY_SINCE, HISTORY_UNTIL)
    return grids.build_map_layers(
        grids.read_stored_grids(spark, f"{output_dir}/grids"), output_dir
    ).table


def align_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reporting stations to the grid's coordinate list and flag those the grid would exclude."""
    return mapping.align_stations(
        *load_tables(spark, data_dir, "measurements", "grid_stations")
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four nearest stations that reported PM2.5 for each hour and grid cell."""
    return mapping.nearest_reporting_stations(
        *load_tables(spark, data_dir, "measurements", "grid_stations")
    )


def grid_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5 interpolation error per station using leave-one-out cross-validation."""
    return validation.cross_validate(
        *load_tables(spark, data_dir, "measurements", "grid_stations")
    )


def grid_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly PM2.5 by kriging, with an error variance for each cell."""
    measurements, coordinates = load_tables(
        spark, data_dir, "measurements", "grid_stations"
    )
    return uncertainty.map_with_uncertainty(
        measurements, coordinates, scratch_folder(spark, "kriging")
    ).table


def grid_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly PM2.5 per cell with a 90% interval and exceedance probability, calibrated on held-out errors."""
    measurements, coordinates = load_tables(
        spark, data_dir, "measurements", "grid_stations"
    )
    return uncertainty.map_exceedance(
        measurements, coordinates, scratch_folder(spark, "kriging")
    ).table


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of high-PM2.5 cells across space and time."""
    return hotspots.hotspots(
        mapping.pm25_grid(
            *load_tables(spark, data_dir, "measurements", "grid_stations")
        )
    )


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the boundary features with their names, polygon counts and bounding boxes."""
    return catalogue.load_regions(
        load_table(spark, data_dir, "boundaries"), scratch_folder(spark, "regions")
    ).table


def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to the administrative region that contains it."""
    stations, boundaries = load_tables(spark, data_dir, "stations", "boundaries")
    return regions.assign_stations(stations, parse_regions(boundaries))


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of pollution levels per region."""
    measurements, stations, boundaries = load_tables(
        spark, data_dir, "measurements", "stations", "boundaries"
    )
    return regions.region_statistics(measurements, stations, parse_regions(boundaries))


def region_grid_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the interpolated PM2.5 grid by region and day."""
    measurements, coordinates, boundaries = load_tables(
        spark, data_dir, "measurements", "grid_stations", "boundaries"
    )
    return regions.region_grid_means(
        measurements, coordinates, parse_regions(boundaries)
    )


def region_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's hourly area-weighted PM2.5 and the fraction of its area above the threshold."""
    measurements, coordinates, boundaries = load_tables(
        spark, data_dir, "measurements", "grid_stations", "boundaries"
    )
    return exposure.region_exposure(
        mapping.pm25_grid(measurements, coordinates), parse_regions(boundaries)
    )


def region_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected fraction of each region above the PM2.5 threshold per hour, with lower and upper bounds."""
    tables = load_tables(spark, data_dir, "measurements", "grid_stations", "boundaries")
    return uncertainty.assess_regions(*tables, scratch_folder(spark, "kriging")).table


def colocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into sites, defined as connected components of nearby stations."""
    return sites.colocated_stations(load_table(spark, data_dir, "stations"))


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into eight spatial clusters."""
    return clusters.cluster_stations(load_table(spark, data_dir, "stations"))


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5 and nitrogen dioxide statistics per spatial cluster."""
    return clusters.cluster_statistics(
        *load_tables(spark, data_dir, "measurements", "stations")
    )
