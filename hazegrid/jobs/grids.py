"""Interpolate station histories onto hourly grids and store the results."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.jobs.history import station_histories
from hazegrid.jobs.result import JobResult
from hazegrid.primitives.execution import materialize, run_concurrently
from hazegrid.sources.wide import unpivot_deduplicated_pollutants
from hazegrid.spatial.grid import CELL, CITY_GRID, Grid
from hazegrid.spatial.mapping import combine_grids, hourly_grids
from hazegrid.storage.files import write_parquet
from hazegrid.storage.folders import Folder

MAPPED_POLLUTANTS = ("pm25", "pm10", "o3")

_STORED_HISTORY = "datetime string, location_id bigint, value double, datetime_utc timestamp, parameter string"
_STORED_GRID = """
    time timestamp, lat_idx int, lon_idx int, value double, lat double, lon double, parameter string, date date"""


def grid_pollutant_files(
    lines: DataFrame, grid_stations: DataFrame, output: str, grid: Grid = CITY_GRID
) -> JobResult:
    """Interpolate wide-format pollutant files; write a grid per pollutant to ``grids`` and all three to ``combined``.

    Values and coordinates are stored as 32-bit floats, which halves their size and still exceeds sensor precision.
    """
    readings, timestamps = unpivot_deduplicated_pollutants(
        lines.filter(F.col("parameter").isin(*MAPPED_POLLUTANTS))
    )
    grids = materialize(
        hourly_grids(readings, timestamps, grid_stations, grid)
    ).withColumns(grid.coordinates())
    combined = combine_grids(grids, MAPPED_POLLUTANTS, grid)
    run_concurrently(
        lines.sparkSession,
        lambda: write_parquet(
            _prepare_for_storage(grids), f"{output}/grids", ["parameter", "date"]
        ),
        lambda: write_parquet(
            _prepare_for_storage(combined), f"{output}/combined", ["date"]
        ),
    )
    return JobResult(combined)


def grid_histories(
    attempts: DataFrame,
    stations: DataFrame,
    grid_stations: DataFrame,
    output: str,
    since: date,
    until: date,
    grid: Grid = CITY_GRID,
) -> JobResult:
    """Write the stations' ``history``, then its ``grids`` with coordinates, partitioned by pollutant and date.

    Rerunning with the same output directory reuses the history and any pollutant partitions already completed.
    """
    spark = attempts.sparkSession
    history_dir = Folder(spark, f"{output}/history")
    grids_dir = Folder(spark, f"{output}/grids")
    if not history_dir.is_finished():
        write_parquet(
            station_histories(attempts, stations, since, until),
            history_dir.path,
            ["parameter"],
            cluster=False,
        )
        history_dir.mark_finished()
    history = spark.read.schema(_STORED_HISTORY).parquet(history_dir.path)

    def write_pollutant_grid(pollutant: str) -> None:
        readings = history.filter(F.col("parameter") == pollutant)
        partition_dir = grids_dir / f"parameter={pollutant}"
        cells = (
            hourly_grids(readings, readings, grid_stations, grid)
            .drop("parameter")
            .withColumns(grid.coordinates())
        )
        write_parquet(
            cells.withColumn("date", F.to_date("time")), partition_dir.path, ["date"]
        )
        partition_dir.mark_finished()

    pending = [
        pollutant
        for pollutant in MAPPED_POLLUTANTS
        if not (grids_dir / f"parameter={pollutant}").is_finished()
    ]
    run_concurrently(
        spark, *(partial(write_pollutant_grid, pollutant) for pollutant in pending)
    )
    stored_grids = read_stored_grids(spark, grids_dir.path).select(
        "parameter", "time", *CELL, "value"
    )
    return JobResult(stored_grids, {"gridded_pollutants": pending})


def read_stored_grids(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly ``grids`` written by ``grid_histories``."""
    return spark.read.schema(_STORED_GRID).parquet(path)


def build_map_layers(stored_grids: DataFrame, output: str) -> JobResult:
    """Aggregate stored hourly grids into daily map ``layers``, partitioned by pollutant and UTC day.

    Each cell has its non-null hour count, mean and peak. The files carry coordinates, so no grid definition is needed.
    """
    daily_cells = stored_grids.groupBy(
        "parameter", F.col("date").alias("day"), *CELL, "lat", "lon"
    ).agg(
        F.count("value").alias("hour_count"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("peak_value"),
    )
    return JobResult(
        write_parquet(daily_cells, f"{output}/layers", ["parameter", "day"])
    )


def _prepare_for_storage(cells: DataFrame) -> DataFrame:
    float_cols = {
        name: F.col(name).cast("float")
        for name, dtype in cells.dtypes
        if dtype == "double"
    }
    return cells.withColumns({**float_cols, "date": F.to_date("time")})
