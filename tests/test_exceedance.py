"""Tests for calibrated intervals and exceedance probabilities, against empirical values and on held-out stations."""

from pathlib import Path

import numpy as np
import pytest

from hazegrid.jobs.uncertainty import assess_regions, map_exceedance
from hazegrid.sources.tables import load_tables
from hazegrid.spatial.exceedance import Calibration, region_risk
from tests.building import feed, make_df, collect_rows
from tests.test_exposure import GRID, box, regions

pytestmark = pytest.mark.usefixtures("spark")


def predictions(z_scores: np.ndarray, station_count: int = 100):
    """Build predictions of 1,000 with a standard deviation of 2 and the given standardized residuals."""
    rows = [
        (i % station_count, 1000 + 2 * z_score, 1000.0, 4.0)
        for i, z_score in enumerate(z_scores)
    ]
    return make_df(
        "location_id bigint, actual double, value double, variance double", rows
    )


def outlook(
    calibration: Calibration, values: list[float], threshold: float
) -> np.ndarray:
    """Return lower bounds, upper bounds and exceedance probabilities for ascending estimates with a stddev of 3."""
    cells_df = make_df(
        "value double, variance double", [(value, 9.0) for value in values]
    )
    return np.array(
        collect_rows(cells_df.withColumns(calibration.curve.outlook(threshold)))
    ).T[2:]


def test_bounds_and_probabilities_match_empirical_distribution_of_skewed_residuals():
    z_scores = np.random.default_rng(0).lognormal(size=20_000) - 1
    values = np.array([450.0, 495, 499, 500, 502, 510])
    lower, upper, probabilities = outlook(
        Calibration.fit(predictions(z_scores)), values.tolist(), threshold=500
    )
    assert lower == pytest.approx(values + 3 * np.quantile(z_scores, 0.05), abs=0.05)
    assert upper == pytest.approx(values + 3 * np.quantile(z_scores, 0.95), abs=0.05)
    assert probabilities == pytest.approx(
        [np.mean(value + 3 * z_scores > 500) for value in values], abs=0.002
    )


def test_empty_calibration_falls_back_to_normal_and_saturates_at_extremes():
    calibration = Calibration.fit(predictions(np.zeros(0)))
    lower, upper, probabilities = outlook(
        calibration, [-1e12, 97.0, 100.0, 1e12], threshold=100
    )
    assert probabilities == pytest.approx([0, 0.15866, 0.5, 1], abs=1e-4)
    assert (lower[0], upper[0], lower[2], upper[2]) == pytest.approx(
        (0, 0, 95.065, 104.935), abs=1e-3
    )
    with pytest.raises(ValueError, match="coverage"):
        calibration.curve.outlook(coverage=90)


def test_scorecard_excludes_evaluated_station_from_calibration():
    biased_df = predictions(np.linspace(5, 6, 1000), station_count=1)
    assert collect_rows(
        Calibration.fit(biased_df).scorecard(biased_df), "curve", "covered"
    ) == [("calibrated", 0), ("normal", 0)]


def test_region_shares_are_area_weighted():
    schema = "hour bigint, lat_idx int, lon_idx int, value double, lower double, upper double, high_chance double"
    rows = [
        (0, 0, 0, 150, 130, 170, 0.95),
        (0, 0, 1, 120, 100, 140, 0.3),
        (0, 0, 2, 60, 40, 80, 0),
    ]
    risk_df = region_risk(make_df(schema, rows), regions([[box(1, 0, 6, 2)]]), GRID)
    (shares,) = collect_rows(
        risk_df,
        "mean_value",
        "sure_share",
        "high_share",
        "expected_share",
        "possible_share",
    )
    assert shares == pytest.approx((102, 0.2, 0.2, 0.31, 0.6))


def test_intervals_reach_nominal_coverage_and_shares_are_ordered_on_sample_data(
    spark, data_dir, output
):
    result = assess_regions(
        *load_tables(spark, data_dir, "measurements", "grid_stations", "boundaries"),
        output,
    )
    assert result.report["calibrated"]["covered"] == pytest.approx(0.9, abs=0.05)
    cells_df = spark.read.parquet(f"{output}/exceedance")
    assert (
        cells_df.filter(
            "0 <= lower AND lower <= upper AND high_chance BETWEEN 0 AND 1"
        ).count()
        == cells_df.count()
        > 0
    )
    valid_df = result.table.filter(
        "sure_share <= high_share AND high_share <= possible_share"
    )
    assert valid_df.count() == result.table.count() > 0


def test_calibrated_curve_outperforms_normal_with_hundreds_of_stations(
    spark, data_dir, output
):
    """Use sf0.1 because the smaller samples have only a few dozen stations, too few to fit a better curve."""
    tables = load_tables(
        spark, str(Path(data_dir).with_name("sf0.1")), "measurements", "grid_stations"
    )
    report = map_exceedance(*tables, output).report
    calibrated = report["calibrated"]
    normal = report["normal"]
    assert calibrated["covered"] == pytest.approx(0.9, abs=0.01)
    assert (
        calibrated["mean_width"] < normal["mean_width"]
        and calibrated["brier"] < normal["brier"]
    )


def test_empty_feed_produces_empty_map(output):
    result = map_exceedance(feed(), make_df("grid_stations", []), output)
    assert (collect_rows(result.table), result.report) == ([], {})
