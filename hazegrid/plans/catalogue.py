"""Queries on the station catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazegrid.functions.geo import STUDY_AREA, Box
from hazegrid.jobs import catalogue, loading
from hazegrid.operators.stations import pollutant_sensors, search_stations
from hazegrid.plans import AS_OF, CITY, COUNTRY_ID
from hazegrid.primitives.execution import run_concurrently
from hazegrid.session import scratch_folder
from hazegrid.sources.tables import load_table, load_tables
from hazegrid.sources.text_files import read_station_list


def crawl_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations found by each crawl of the API's location listing."""
    return catalogue.collect_crawls(
        load_table(spark, data_dir, "location_pages"), scratch_folder(spark, "crawl")
    ).table


def eligible_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active monitors that measure all six main pollutants and have at least a year of history."""
    stations = load_table(spark, data_dir, "stations")
    return catalogue.export_eligible_stations(
        stations, scratch_folder(spark, "eligible"), AS_OF
    ).table


def stations_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations whose name or locality contains the default city name."""
    return search_stations(load_table(spark, data_dir, "stations"), city=CITY)


def station_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM10, PM2.5 and ozone sensors in the study area."""
    return pollutant_sensors(load_table(spark, data_dir, "stations"))


def upsert_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest crawl results into the station list and return each station with its merge action."""
    pages, stations = load_tables(spark, data_dir, "location_pages", "stations")
    return catalogue.upsert_station_list(
        pages, stations, scratch_folder(spark, "catalogue")
    ).table


def list_stations_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded listing's stations for the study area and for the country, with an eligibility flag."""
    attempts = load_table(spark, data_dir, "listing_attempts")

    def list_for_scope(scope_name: str, scope: Box | int) -> DataFrame:
        stations = catalogue.list_stations_in(
            attempts, scratch_folder(spark, "listing"), scope, AS_OF
        ).table
        return stations.selectExpr(f"'{scope_name}' AS scope", "*")

    box_df, country_df = run_concurrently(
        spark,
        partial(list_for_scope, "box", STUDY_AREA),
        partial(list_for_scope, "country", COUNTRY_ID),
    )
    return box_df.union(country_df)


def link_export_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station names in the wide exports, each linked to a catalogue station if the match is unique."""
    lines, stations = load_tables(spark, data_dir, "export_lines", "stations")
    return loading.link_exports(lines, stations, scratch_folder(spark, "links")).table


def scan_stations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grid station coordinates to CSV with an index column and read them back as typed columns."""
    output_dir = scratch_folder(spark, "coordinates")
    catalogue.export_station_coordinates(
        load_table(spark, data_dir, "grid_stations"), output_dir
    )
    return read_station_list(spark, f"{output_dir}/coordinates")
