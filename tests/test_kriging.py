"""Tests for variogram fitting on fields with known parameters, and for kriging against a dense reference solver."""

import numpy as np
import pytest

from hazegrid.jobs.uncertainty import map_with_uncertainty
from hazegrid.sources.tables import load_tables
from hazegrid.spatial import grid as grid_module
from hazegrid.spatial.grid import Grid
from hazegrid.spatial.variogram import fit_shape
from tests.building import at, make_delivery, feed, make_df, collect_rows


def run_kriging(
    coords: np.ndarray,
    values: np.ndarray,
    output: str,
    grid: Grid = Grid(0, 0, 0.3, 4, 3),
):
    """Run the kriging job on an array of shape (hours, stations), where NaN marks a missing reading."""
    rows = (
        make_delivery(hour, value, station_id)
        for (hour, station_id), value in np.ndenumerate(values)
    )
    stations_df = make_df(
        "grid_stations",
        [(station_id, "", *point) for station_id, point in enumerate(coords)],
    )
    return map_with_uncertainty(feed(*rows), stations_df, output, grid)


def reference_kriging(
    point, coords, values, nugget, partial_sill, variogram_range
) -> tuple[float, float, int]:
    """Compute kriging in covariance form: generalised least squares for the mean, then the best linear prediction."""
    observed = np.flatnonzero(np.isfinite(values))
    nearest = observed[
        np.argsort(((coords[observed] - point) ** 2).sum(axis=1), kind="stable")[:8]
    ]
    distances = np.linalg.norm(coords[nearest, None] - coords[nearest], axis=2)
    inv_cov = np.linalg.inv(
        partial_sill * np.exp(-distances / variogram_range)
        + nugget * np.eye(len(nearest))
    )
    target_cov = partial_sill * np.exp(
        -np.linalg.norm(coords[nearest] - point, axis=1) / variogram_range
    )
    mean = (inv_cov @ values[nearest]).sum() / inv_cov.sum()
    weights = inv_cov @ target_cov
    variance = (
        nugget
        + partial_sill
        - weights @ target_cov
        + (1 - weights.sum()) ** 2 / inv_cov.sum()
    )
    return mean + weights @ (values[nearest] - mean), variance, len(nearest)


def test_fit_shape_recovers_exact_variogram_regardless_of_sill():
    distances = np.geomspace(0.002, 5, 20)
    shape = fit_shape(
        distances, 7 * (1 - 0.7 * np.exp(-distances / 0.1)), np.arange(1, 21)
    )
    assert shape == pytest.approx((0.3, 0.1))


@pytest.mark.parametrize("scanned_cells", [5000, 0])
def test_grid_and_leave_one_out_predictions_match_reference(
    spark, output, monkeypatch, scanned_cells
):
    monkeypatch.setattr(grid_module, "MAX_SCANNED_CELLS", scanned_cells)
    rng = np.random.default_rng(0)
    coords = rng.random((45, 2))
    values = 100 * rng.random((5, 45))
    # Three stations are co-located with a grid cell. Later hours cover few stations, one station and constant values.
    coords[:3], values[1, 10:], values[2, 4:], values[3, 1:], values[4] = (
        0.3,
        np.nan,
        np.nan,
        np.nan,
        50,
    )
    result = run_kriging(coords, values, output)

    variograms = collect_rows(
        spark.read.parquet(f"{output}/variograms"),
        "hour_start",
        "nugget",
        "partial_sill",
        "reach",
    )
    models = {hour_start: model for hour_start, *model in variograms}
    assert (
        list(models) == [at(hour) for hour in range(5)]
        and (np.array(list(models.values())) > 0).all()
    )
    columns = "hour_start", "lat", "lon", "value", "variance", "station_count"
    cells = collect_rows(spark.read.parquet(f"{output}/kriged"), *columns)
    assert len(cells) == 5 * 12
    for hour_start, lat, lon, *estimate in cells:
        assert estimate == pytest.approx(
            reference_kriging(
                (lat, lon), coords, values[hour_start.hour], *models[hour_start]
            )
        )

    cv_results = [
        (
            value,
            *reference_kriging(
                coords[n],
                coords,
                np.where(np.arange(45) == n, np.nan, values[hour]),
                *models[at(hour)],
            ),
        )
        for (hour, n), value in np.ndenumerate(values)
        if hour != 3 and np.isfinite(value)
    ]
    actual, predicted, variances, _ = np.array(cv_results).T
    expected = len(cv_results), np.mean((predicted - actual) ** 2), variances.mean()
    assert [
        result.report[name] for name in ("predictions", "kriging_mse", "mean_variance")
    ] == pytest.approx(expected)


def test_fit_recovers_variogram_parameters_of_simulated_field(spark, output):
    rng = np.random.default_rng(1)
    coords = rng.random((150, 2))
    covariance = 0.8 * np.exp(
        -np.linalg.norm(coords[:, None] - coords, axis=2) / 0.15
    ) + 0.2 * np.eye(150)
    scales = np.repeat([1, 10], 20)[:, None]
    result = run_kriging(
        coords,
        100 + scales * rng.multivariate_normal(np.zeros(150), covariance, 40),
        output,
    )
    fits = np.array(
        [
            row[1:]
            for row in collect_rows(
                result.table, "hour_start", "nugget", "partial_sill", "reach"
            )
        ]
    )
    low_variance_fit, high_variance_fit = (
        half.mean(axis=0) for half in np.split(fits, 2)
    )
    assert low_variance_fit == pytest.approx(
        [0.2, 0.8, 0.15], rel=0.25
    ) and high_variance_fit == pytest.approx([20, 80, 0.15], rel=0.25)


def test_kriging_is_calibrated_and_outperforms_idw_on_sample_data(
    spark, data_dir, output
):
    report = map_with_uncertainty(
        *load_tables(spark, data_dir, "measurements", "grid_stations"), output
    ).report
    assert 0.5 < report["kriging_mse"] / report["mean_variance"] < 2
    assert report["kriging_mse"] < report["inverse_distance_mse"]


def test_empty_input_produces_no_predictions(spark, output):
    result = run_kriging(np.zeros((1, 2)), np.zeros((0, 1)), output)
    assert (collect_rows(result.table), result.report["predictions"]) == ([], 0)
