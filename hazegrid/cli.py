"""Command-line interface with one subcommand per job, plus subcommands for named queries, streams and downloads."""

import argparse
import inspect
import json
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazegrid.functions.geo import Box
from hazegrid.jobs import (
    archive,
    audit,
    catalogue,
    gap_filling,
    grids,
    harmonize,
    history,
    ingest,
    loading,
    snapshot,
)
from hazegrid.jobs.backfill import backfill_histories
from hazegrid.jobs.city_trends import build_city_trends
from hazegrid.jobs.download import download
from hazegrid.jobs.errata import revise_bulletin
from hazegrid.jobs.outages import reconstruct_outages
from hazegrid.jobs.recalibration import correct_drift
from hazegrid.jobs.result import JobResult
from hazegrid.jobs.uncertainty import (
    assess_regions,
    map_exceedance,
    map_with_uncertainty,
)
from hazegrid.operators.stations import DEFAULT_COUNTRY
from hazegrid.plans.registry import discover_queries
from hazegrid.session import build_session
from hazegrid.sources.csv_records import DamagedFileError
from hazegrid.sources.geojson import read_feature_collections
from hazegrid.sources.raw import read_raw_csv
from hazegrid.sources.service import Service
from hazegrid.sources.tables import SCHEMAS, load_table, table_path
from hazegrid.sources.text_files import (
    read_export_files,
    read_pollutant_files,
    read_station_coordinates,
)
from hazegrid.spatial.grid import Grid
from hazegrid.storage.files import FILE_FORMATS, write_table
from hazegrid.storage.folders import Folder
from hazegrid.streaming.closing import (
    CityBulletin,
    CityEpisodeReports,
    EpisodeReports,
    ParticlePairs,
    RollingIndex,
    read_bulletin,
)
from hazegrid.streaming.expiring import ExpiringView
from hazegrid.streaming.ingest import HarmonizeStream, PollIngest
from hazegrid.streaming.levels import HourlyMeans, LiveEpisodes, LiveGrid
from hazegrid.streaming.status import AlertLog, LatestReadings, SensorMonitor

API_KEY_VARIABLE = "HAZEGRID_API_KEY"

# Maps each batch command to its job function, followed by its input tables.
JOBS = {
    "ingest-clean": (ingest.ingest_and_clean, "station_polls", "stations"),
    "harmonize": (harmonize.harmonize_raw, "raw_readings"),
    "convert-gases": (loading.convert_gases, "raw_readings"),
    "exports-to-report": (harmonize.exports_to_frequency_report, "export_lines"),
    "analyse-exports": (loading.analyse_exports, "export_lines"),
    "link-exports": (loading.link_exports, "export_lines", "stations"),
    "rollups": (harmonize.build_rollups, "raw_readings"),
    "audit": (audit.audit_quality, "raw_readings"),
    "clean": (audit.write_cleaned, "raw_readings"),
    "resolve-repeats": (audit.resolve_repeated_timestamps, "measurements"),
    "crawl": (catalogue.collect_crawls, "location_pages"),
    "list-stations": (catalogue.list_stations_in, "listing_attempts"),
    "export-coordinates": (catalogue.export_station_coordinates, "grid_stations"),
    "eligible": (catalogue.export_eligible_stations, "stations"),
    "upsert-stations": (catalogue.upsert_station_list, "location_pages", "stations"),
    "regions": (catalogue.load_regions, "boundaries"),
    "snapshot": (snapshot.take_snapshots, "parameter_pages"),
    "history": (history.store_sensor_histories, "history_pages"),
    "history-wide": (history.export_wide_histories, "history_pages", "stations"),
    "grid": (grids.grid_pollutant_files, "pollutant_lines", "grid_stations"),
    "history-grid": (
        grids.grid_histories,
        "history_pages",
        "stations",
        "grid_stations",
    ),
    "map-layers": (grids.build_map_layers, "stored_grids"),
    "krige": (map_with_uncertainty, "measurements", "grid_stations"),
    "exceedance": (map_exceedance, "measurements", "grid_stations"),
    "region-risk": (assess_regions, "measurements", "grid_stations", "boundaries"),
    "revise-bulletin": (revise_bulletin, "measurements", "stations", "bulletin"),
    "archive": (
        archive.archive_sources,
        "raw_readings",
        "station_polls",
        "stations",
        "export_lines",
    ),
    "merge-polls": (archive.merge_polls, "station_polls", "raw_readings"),
    "refresh-daily": (archive.refresh_daily_rollup, "measurements"),
    "summarize-network": (archive.summarize_network, "measurements"),
    "train-gap-model": (gap_filling.train_gap_model, "measurements", "stations"),
    "fill-gaps": (gap_filling.fill_gaps, "measurements", "stations"),
    "fill-outages": (reconstruct_outages, "measurements", "stations"),
    "correct-drift": (correct_drift, "measurements", "stations"),
}

# Maps each streaming command to its job class, followed by its static input tables.
STREAMS = {
    "stream-polls": (PollIngest, "stations"),
    "stream-harmonize": (HarmonizeStream,),
    "stream-latest": (LatestReadings,),
    "stream-hourly": (HourlyMeans,),
    "stream-grid": (LiveGrid, "grid_stations"),
    "stream-episodes": (LiveEpisodes,),
    "stream-alerts": (AlertLog,),
    "stream-sensors": (SensorMonitor,),
    "stream-bulletin": (CityBulletin, "stations"),
    "stream-index": (RollingIndex, "stations"),
    "stream-reports": (EpisodeReports,),
    "stream-city-reports": (CityEpisodeReports, "stations"),
    "stream-view": (ExpiringView, "stations"),
    "stream-pairs": (ParticlePairs,),
}

# Source tables for the measurements table. Any one of them may be missing.
_MEASUREMENT_SOURCES = ("raw_readings", "history_pages", "stations", "converted_gases")

# Tables that can be read from standalone files instead of the data directory, mapped to (CLI flag, reader).
FILE_INPUTS = {
    "raw_readings": ("--raw-csv", read_raw_csv),
    "export_lines": ("--export-files", read_export_files),
    "pollutant_lines": ("--pollutant-files", read_pollutant_files),
    "grid_stations": ("--coordinates-csv", read_station_coordinates),
    "boundaries": ("--geojson", read_feature_collections),
    "stored_grids": ("--grids", grids.read_stored_grids),
    "bulletin": ("--bulletin", read_bulletin),
}


def parse_box(text: str) -> Box:
    """Parse a bounding box from ``min_lon,min_lat,max_lon,max_lat``."""
    return Box(*map(float, text.split(",")))


def parse_grid(text: str) -> Grid:
    """Parse a grid from ``min_lon,min_lat,max_lon,max_lat,step``."""
    box, _, step = text.rpartition(",")
    return Grid.covering(parse_box(box), float(step))


def parse_scope(text: str) -> Box | int:
    """Parse either a bounding box or an API country id."""
    return parse_box(text) if "," in text else int(text)


def parse_pollutants(text: str) -> dict[str, int]:
    """Parse a mapping of pollutant names to API ids, such as ``pm25=2,o3=3``."""
    return {
        name: int(api_id)
        for name, api_id in (pair.split("=") for pair in text.split(","))
    }


# Job parameters exposed as CLI options. Each command accepts only those in its job's signature.
OPTIONS = {
    "country": {"help": "ISO code of the country"},
    "city": {"help": "keep only stations whose name or locality contains this"},
    "cap": {"type": int, "help": "keep only this many stations; 0 keeps all"},
    "force_api": {
        "action": "store_true",
        "help": "use the service's answers even if there are export files",
    },
    "zone": {"help": "time zone of export times that have no offset; UTC if not given"},
    "file_format": {"choices": FILE_FORMATS, "help": "format of the main table"},
    "fences_by": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "compute outlier fences per group instead of pooled",
    },
    "strict": {"action": "store_true", "help": "stop if a page failed or is missing"},
    "allow_partial": {
        "action": "store_true",
        "help": "store the stations even if a listing broke off",
    },
    "as_of": {"type": datetime.fromisoformat, "help": "the moment that counts as now"},
    "since": {"type": date.fromisoformat, "help": "first day of the period"},
    "until": {"type": date.fromisoformat, "help": "first day after the period"},
    "hours": {"type": float, "help": "how far back readings count"},
    "box": {"type": parse_box, "help": "min_lon,min_lat,max_lon,max_lat"},
    "scope": {
        "type": parse_scope,
        "help": "min_lon,min_lat,max_lon,max_lat, or the id of a country",
    },
    "grid": {"type": parse_grid, "help": "min_lon,min_lat,max_lon,max_lat,step"},
    "pollutants": {
        "type": parse_pollutants,
        "help": "names and service ids, as in pm25=2,o3=3",
    },
    "loads": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "complete dates of receipt; all rows if not given",
    },
    "threshold": {"type": float, "help": "PM2.5 level above which a reading is high"},
    "coverage": {
        "type": float,
        "help": "the chance with which an interval holds the level, between 0 and 1",
    },
    "default_celsius": {
        "type": float,
        "help": "the temperature to assume where a station has none",
    },
    "neighbours": {
        "type": int,
        "help": "how many of the nearest stations an estimate rests on",
    },
    "hide_every": {
        "type": int,
        "help": "test on one day in this many of each station; 0 hides nothing",
    },
    "country_id": {"type": int, "help": "the service's id of the country"},
    "slice_days": {
        "type": int,
        "help": "the most days that one request for a history spans",
    },
    "max_gain": {
        "type": float,
        "help": "set values aside that would have to grow or shrink by more than this factor",
    },
    "max_gap": {"type": int, "help": "the most missing hours in a row that are filled"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON and return the exit status."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:28}{_docstring_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
        return 0
    try:
        report = options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (
        FileNotFoundError,
        DamagedFileError,
        catalogue.IncompleteCrawlError,
    ) as error:
        print(f"hazegrid: {error}", file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps({"output": options.output, **report}, default=str))
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazegrid", description="Air-quality data jobs on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, tables: Sequence[str], handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--output", required=True, help="folder to write to")
        if tables:
            subparser.add_argument(
                "--data", help=f"folder with the Parquet tables {', '.join(tables)}"
            )
        for table in filter(FILE_INPUTS.get, tables):
            subparser.add_argument(
                FILE_INPUTS[table][0],
                dest=table,
                metavar="PATH",
                help=f"read {table} from files",
            )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
                )
        return subparser

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query, and show or store its result."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with the Parquet tables"
    )
    query_parser.add_argument(
        "--output",
        help="folder to store the result in, under its name; else the first rows are shown",
    )
    query_parser.add_argument(
        "--file-format", default="parquet", **OPTIONS["file_format"]
    )

    download_parser = add_command("download", download, [], _run_download)
    download_parser.add_argument(
        "--countries",
        nargs="+",
        default=[DEFAULT_COUNTRY],
        help="ISO codes of the countries to list",
    )
    download_parser.add_argument(
        "--area",
        type=parse_box,
        help="list this box instead: min_lon,min_lat,max_lon,max_lat",
    )
    download_parser.add_argument(
        "--history", type=date.fromisoformat, nargs=2, metavar=("SINCE", "UNTIL")
    )
    backfill_parser = add_command(
        "backfill", backfill_histories, ["stations"], _run_backfill
    )
    for api_parser in (
        download_parser,
        backfill_parser,
        add_command("city-trends", build_city_trends, [], _run_city_trends),
    ):
        api_parser.add_argument(
            "--base-url",
            required=True,
            help=f"the service's address; its key is {API_KEY_VARIABLE}",
        )
        api_parser.add_argument(
            "--requests-per-second", type=float, default=Service.requests_per_second
        )
        api_parser.add_argument("--connections", type=int, default=Service.connections)

    add_command(
        "ingest",
        ingest.ingest,
        ["export_lines", "station_polls", "stations"],
        _run_ingest,
    )
    add_command(
        "measurements", loading.build_measurements, _MEASUREMENT_SOURCES, _run_loading
    )
    for name, (job, *tables) in JOBS.items():
        add_command(name, job, tables, partial(_run_job, job, tables))
    for name, (job, *tables) in STREAMS.items():
        stream_parser = add_command(
            name, job, tables, partial(_run_stream, job, tables)
        )
        stream_parser.add_argument(
            "--landing",
            required=True,
            help=f"folder in which {job.source_table} files arrive",
        )
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
        stream_parser.add_argument(
            "--files-per-batch", type=int, help="the most files that one batch takes"
        )
        if job is ParticlePairs:
            stream_parser.add_argument(
                "--drain",
                action="store_true",
                help="then end the stream for good, releasing all rows",
            )
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> dict | None:
    result = discover_queries()[options.name](spark, options.data)
    if not options.output:
        return result.show(truncate=40)
    return {
        "rows": write_table(
            result, f"{options.output}/{options.name}", options.file_format
        ).count()
    }


def _run_job(
    job: Callable[..., JobResult],
    tables: Sequence[str],
    spark: SparkSession,
    options: argparse.Namespace,
) -> dict:
    return job(
        *_open_tables(spark, options, *tables), options.output, **_job_kwargs(options)
    ).report


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> dict:
    has_exports = _table_exists(spark, options, "export_lines")
    load_exports = (
        partial(_open_table, spark, options, "export_lines") if has_exports else None
    )
    load_api_tables = partial(_open_tables, spark, options, "station_polls", "stations")
    return ingest.ingest(
        load_exports, load_api_tables, options.output, **_job_kwargs(options)
    ).report


def _run_loading(spark: SparkSession, options: argparse.Namespace) -> dict:
    raw_df, history_pages_df, stations_df, converted_gases_df = (
        (
            _open_table(spark, options, table)
            if _table_exists(spark, options, table)
            else None
        )
        for table in _MEASUREMENT_SOURCES
    )
    if raw_df is None and (history_pages_df is None or options.raw_readings):
        raise FileNotFoundError(
            "This command needs raw readings or history_pages; see --raw-csv and --data."
        )
    stations_or_empty_df = (
        spark.createDataFrame([], SCHEMAS["stations"])
        if stations_df is None
        else stations_df
    )
    return loading.build_measurements(
        raw_df,
        history_pages_df,
        stations_or_empty_df,
        options.output,
        converted_gases_df,
    ).report


def _run_stream(
    job_class: type,
    tables: Sequence[str],
    spark: SparkSession,
    options: argparse.Namespace,
) -> dict:
    job = job_class(
        spark,
        options.output,
        *_open_tables(spark, options, *tables),
        **_job_kwargs(options),
    )
    query = job.start(
        job.open_source(options.landing, options.files_per_batch), options.every
    )
    query.awaitTermination()
    if getattr(options, "drain", False):
        job.drain(options.landing)
    return {"rows": job.result().count()}


def _run_download(spark: SparkSession, options: argparse.Namespace) -> dict:
    areas = [options.area] if options.area else options.countries
    return download(
        spark,
        _service(options),
        options.output,
        areas,
        options.history,
        **_job_kwargs(options),
    ).report


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> dict:
    stations_df = _open_table(spark, options, "stations")
    return backfill_histories(
        _service(options), stations_df, options.output, **_job_kwargs(options)
    ).report


def _run_city_trends(spark: SparkSession, options: argparse.Namespace) -> dict:
    return build_city_trends(
        spark, _service(options), options.output, **_job_kwargs(options)
    ).report


def _service(options: argparse.Namespace) -> Service:
    if not (api_key := os.environ.get(API_KEY_VARIABLE, "").strip()):
        raise SystemExit(
            f"hazegrid: set {API_KEY_VARIABLE} to your key for the service."
        )
    return Service(
        options.base_url.rstrip("/"),
        api_key,
        options.requests_per_second,
        options.connections,
    )


def _table_path(options: argparse.Namespace, table: str) -> str | None:
    """Resolve a table's path from its own CLI option, falling back to the ``--data`` directory."""
    return getattr(options, table, None) or (
        options.data and table_path(options.data, table)
    )


def _table_exists(spark: SparkSession, options: argparse.Namespace, table: str) -> bool:
    path = _table_path(options, table)
    return path is not None and Folder(spark, path).exists()


def _open_table(
    spark: SparkSession, options: argparse.Namespace, table: str
) -> DataFrame:
    if not (path := _table_path(options, table)):
        raise FileNotFoundError(
            f"This command needs the table {table}; give its folder with --data."
        )
    if getattr(options, table, None):
        return FILE_INPUTS[table][1](spark, Folder(spark, path).require().path)
    return load_table(spark, options.data, table)


def _open_tables(
    spark: SparkSession, options: argparse.Namespace, *tables: str
) -> list[DataFrame]:
    return [_open_table(spark, options, table) for table in tables]


def _job_kwargs(options: argparse.Namespace) -> dict:
    """Return the job arguments set on the command line. Omitted arguments use the job's defaults."""
    return {name: value for name, value in vars(options).items() if name in OPTIONS}


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
