"""Jobs that build PM2.5 maps with per-cell uncertainty estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_number, hour_start
from hazegrid.functions.index_proxy import HIGH_PM25
from hazegrid.jobs.result import JobResult, collect_metrics, collect_metrics_by
from hazegrid.operators.feed import pm25_hours
from hazegrid.primitives.execution import materialize, run_concurrently
from hazegrid.sources.geojson import parse_regions
from hazegrid.spatial.exceedance import COVERAGE, Calibration, region_risk
from hazegrid.spatial.grid import CELL, CITY_GRID, Grid, grid_points
from hazegrid.spatial.kriging import (
    KRIGING_NEIGHBOURS,
    krige_grid,
    leave_one_out_errors,
    leave_one_out_predictions,
)
from hazegrid.spatial.validation import evaluate_leave_one_out
from hazegrid.spatial.variogram import fit_variograms
from hazegrid.storage.files import write_parquet


def map_with_uncertainty(
    feed: DataFrame,
    grid_stations: DataFrame,
    output: str,
    grid: Grid = CITY_GRID,
    neighbours: int = KRIGING_NEIGHBOURS,
) -> JobResult:
    """Fit hourly PM2.5 ``variograms`` and write the ``kriged`` grid with per-cell variance, partitioned by date.

    The report compares kriging with inverse distance weighting, using leave-one-out cross-validation on station-hours.
    """
    hourly, with_neighbours, variograms = _fit_variograms(
        feed, grid_stations, output, neighbours
    )
    cells = krige_grid(hourly, grid_stations, variograms, grid, neighbours)
    cells = cells.select(hour_start().alias("hour_start"), *cells.columns[1:])
    georeferenced = cells.withColumns(
        grid.coordinates() | {"date": F.to_date("hour_start")}
    )
    stored, report = run_concurrently(
        feed.sparkSession,
        lambda: write_parquet(georeferenced, f"{output}/kriged", ["date"]),
        lambda: collect_metrics(leave_one_out_errors(with_neighbours, variograms)),
    )
    return JobResult(stored.select(*cells.columns), report)


def map_exceedance(
    feed: DataFrame,
    grid_stations: DataFrame,
    output: str,
    grid: Grid = CITY_GRID,
    neighbours: int = KRIGING_NEIGHBOURS,
    threshold: float = HIGH_PM25,
    coverage: float = COVERAGE,
) -> JobResult:
    """Write the ``exceedance`` grid with each cell's kriged PM2.5, prediction interval and exceedance probability.

    Intervals and probabilities are calibrated on leave-one-out residuals. The report evaluates them on stations
    held out from calibration and compares them with a Gaussian baseline.
    """
    hourly, with_neighbours, variograms = _fit_variograms(
        feed, grid_stations, output, neighbours
    )
    predictions = materialize(
        leave_one_out_predictions(with_neighbours, variograms).drop(
            "hour", "neighbours"
        )
    )
    calibration = Calibration.fit(predictions)

    kriged = krige_grid(hourly, grid_stations, variograms, grid, neighbours)
    estimates = kriged.select(
        hour_start().alias("hour_start"), *CELL, "value", "variance"
    )
    cells = estimates.withColumns(calibration.curve.outlook(threshold, coverage))
    georeferenced = cells.withColumns(
        grid.coordinates() | {"date": F.to_date("hour_start")}
    )
    stored, report = run_concurrently(
        feed.sparkSession,
        lambda: write_parquet(georeferenced, f"{output}/exceedance", ["date"]),
        lambda: collect_metrics_by(
            calibration.scorecard(predictions, threshold, coverage), "curve"
        ),
    )
    return JobResult(stored.select(*cells.columns), report)


def assess_regions(
    feed: DataFrame,
    grid_stations: DataFrame,
    boundaries: DataFrame,
    output: str,
    grid: Grid = CITY_GRID,
    threshold: float = HIGH_PM25,
    coverage: float = COVERAGE,
) -> JobResult:
    """Write the ``exceedance`` grid and ``region_risk``, the extent of confident or possible exceedance per region."""
    exceedance_result = map_exceedance(
        feed, grid_stations, output, grid, threshold=threshold, coverage=coverage
    )
    cells = exceedance_result.table.withColumn("hour", hour_number("hour_start"))
    risk = region_risk(cells, parse_regions(boundaries), grid, threshold)
    return JobResult(
        write_parquet(risk, f"{output}/region_risk"), exceedance_result.report
    )


def _fit_variograms(
    feed: DataFrame, grid_stations: DataFrame, output: str, k: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return station-hours with grid positions, those rows with their k nearest neighbours, and stored variograms."""
    hourly = materialize(
        pm25_hours(feed).join(grid_points(grid_stations), "location_id")
    )
    with_neighbours = evaluate_leave_one_out(hourly, k, F.col("neighbours"))
    variograms = fit_variograms(with_neighbours).withColumn("hour_start", hour_start())
    return (
        hourly,
        with_neighbours,
        write_parquet(variograms, f"{output}/variograms").drop("hour_start"),
    )
