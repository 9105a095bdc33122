"""Tests for low-rank matrix completion on synthetic networks with known patterns and on held-out sample days."""

from functools import cache
from itertools import product

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from hazegrid.jobs.outages import reconstruct_outages
from hazegrid.operators.completion import CompletionSettings, fit_completion
from hazegrid.session import overridden
from hazegrid.sources.tables import load_tables
from tests.building import at, make_delivery, feed, make_df, collect_rows, stations

HOURLY_SCHEMA = "location_id bigint, parameter string, hour bigint, value double"


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@cache
def network() -> np.ndarray:
    """Return a station-by-hour matrix combining shared weather, station baselines and a factor with signed loadings."""
    rng = np.random.default_rng(0)
    pattern = rng.uniform(-1, 1, (30, 1)) * np.sin(np.arange(120) / 3)
    return np.exp(4 + rng.normal(0, 0.5, (30, 1)) + rng.normal(0, 0.3, 120) + pattern)


def is_held_out(station_id: int, hour: int) -> bool:
    return (np.datetime64(at(hour), "D").astype(int) - station_id) % 5 == 0


def test_latent_factors_outperform_bias_only_model():
    def compute_mae(rank: int) -> float:
        model = fit_completion(
            train_df,
            make_df("location_id bigint, city string", []),
            CompletionSettings(rank),
        )
        return (
            model.predict(holdout_df)
            .selectExpr("avg(abs(predicted_value - value))")
            .first()[0]
        )

    rows = [
        (station_id, "pm25", hour, value)
        for (station_id, hour), value in np.ndenumerate(network())
    ]
    train_df, holdout_df = (
        make_df(
            HOURLY_SCHEMA, [row for row in rows if is_held_out(*row[::2]) == held_out]
        )
        for held_out in (False, True)
    )
    assert compute_mae(rank=4) < 0.4 * compute_mae(rank=0)


def test_series_is_shuffled_only_to_als_blocks_of_its_parameter(monkeypatch):
    def spy_fit(solver: ALS, ratings):
        message_counts.append(
            ratings.selectExpr("user", f"item % {solver.getNumItemBlocks()}")
            .distinct()
            .count()
        )
        return original_fit(solver, ratings)

    original_fit, message_counts = ALS.fit, []
    monkeypatch.setattr(ALS, "fit", spy_fit)
    rows = [
        (n, parameter, hour, value)
        for (n, hour), value in np.ndenumerate(network())
        for parameter in ("pm25", "pm10")
    ]
    fit_completion(
        make_df(HOURLY_SCHEMA, rows),
        make_df("location_id bigint, city string", []),
        CompletionSettings(sweeps=1),
    )
    assert message_counts == [2 * len(network())]


def test_held_out_values_do_not_leak_and_real_outages_are_imputed(spark, output):
    def get_predictions(holdout_scale: float) -> list[float]:
        station_hours = [
            (n, hour) for n, hour in product(range(30), range(120)) if hour != 60
        ]
        rows = (
            make_delivery(
                hour, network()[n, hour] * holdout_scale ** is_held_out(n, hour), n
            )
            for n, hour in station_hours
        )
        result_df = reconstruct_outages(
            feed(*rows, make_delivery(0, holdout_scale, 4, parameter="co")),
            stations(),
            output,
        ).table
        return [
            value
            for *_, value in collect_rows(
                result_df, "parameter", "location_id", "hour_start", "predicted_value"
            )
        ]

    cold_start_prediction, *predictions = get_predictions(1)
    assert (
        cold_start_prediction == 0
        and len(predictions) == 6 * 119
        and get_predictions(50)[1:] == pytest.approx(predictions, rel=1e-4)
    )
    completed = collect_rows(spark.read.parquet(f"{output}/completed/parameter=pm25"))
    assert [(*row[:2], row[2] > 0, row[3]) for row in completed] == [
        (n, at(hour), True, hour == 60 or is_held_out(n, hour))
        for n, hour in product(range(30), range(120))
    ]


def test_model_outperforms_station_mean_on_sample_data(spark, data_dir, output):
    report = reconstruct_outages(
        *load_tables(spark, data_dir, "measurements", "stations"), output
    ).report
    mae_ratios = {
        parameter: errors["model_mae"] / errors["baseline_mae"]
        for parameter, errors in report.items()
    }
    assert (
        len(mae_ratios) == 6
        and max(mae_ratios.values()) < 1
        and max(mae_ratios["pm25"], mae_ratios["pm10"]) < 0.75
    )


def test_empty_feed_produces_empty_result(output):
    result = reconstruct_outages(feed(), stations(), output, hide_every=0)
    assert (collect_rows(result.table), result.report) == ([], {})
