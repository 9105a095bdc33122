"""Tests for the gap imputation model: holdout accuracy and absence of data leakage."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazegrid.jobs.gap_filling import fill_gaps, train_gap_model
from hazegrid.operators.feed import pm25_hours
from hazegrid.operators.imputation import is_held_out
from hazegrid.plans.models import impute_learned
from hazegrid.sources.tables import load_table
from tests.building import START, make_delivery, feed, collect_rows, station, stations

pytestmark = pytest.mark.usefixtures("spark")

FIRST_HOUR = (START.toordinal() - START.replace(year=1970).toordinal()) * 24


def is_hidden(hour: int, station_id: int) -> bool:
    return (FIRST_HOUR + hour - station_id) % 10 == 0


def test_model_outperforms_station_mean_baseline(spark, data_dir):
    train_df = pm25_hours(load_table(spark, data_dir, "measurements")).filter(
        ~is_held_out()
    )
    means_df = train_df.groupBy("location_id").agg(F.avg("value").alias("mean"))
    holdout_df = impute_learned(spark, data_dir).join(means_df, "location_id")
    actual, predicted, mean = np.array(
        collect_rows(holdout_df, "actual_value", "predicted_value", "mean")
    ).T
    assert np.abs(predicted - actual).mean() < 0.4 * np.abs(mean - actual).mean()


def test_held_out_values_do_not_leak_into_predictions(tmp_path):
    rng = random.Random(1)
    levels = {
        (h, s): s * (50 + 30 * math.sin(h / 4)) + rng.random()
        for h in range(40)
        for s in (1, 2, 3)
    }
    isolated_hour = next(hour for hour in range(100, 110) if is_hidden(hour, 4))
    predictions = []
    for name, scale in {"true": 1, "distorted": 50}.items():
        rows = [
            make_delivery(h, level * (scale if is_hidden(h, s) else 1), s)
            for (h, s), level in levels.items()
        ]
        rows.append(make_delivery(isolated_hour, scale, 4))
        holdout_df = train_gap_model(
            feed(*rows), stations(station(1)), str(tmp_path / name)
        ).table
        predictions.append(
            [
                row[2]
                for row in collect_rows(
                    holdout_df, "location_id", "hour_start", "predicted_value"
                )
            ]
        )
    assert len(predictions[0]) == 13 and min(predictions[0]) > 0
    assert predictions[0] == pytest.approx(predictions[1])
    assert Path(tmp_path, "true", "model", "metadata").exists()


def test_saved_model_imputes_long_gap_from_other_stations(output):
    def true_value(hour: int, station_id: int) -> float:
        return station_id * (50 + 30 * math.sin(hour * math.pi / 6))

    gap = range(24, 36)
    feed_df = feed(
        *(
            make_delivery(h, true_value(h, s), s)
            for h in range(72)
            for s in (1, 2, 3)
            if s != 2 or h not in gap
        )
    )
    with pytest.raises(FileNotFoundError):
        fill_gaps(feed_df, stations(), output)
    train_gap_model(feed_df, stations(), output)
    result = fill_gaps(feed_df, stations(), output)
    assert result.report == {"hours": 3 * 72, "imputed_hours": len(gap)}
    imputed = [
        value
        for _, value in collect_rows(
            result.table.filter("imputed"), "hour_start", "value"
        )
    ]
    assert imputed == pytest.approx([true_value(hour, 2) for hour in gap], rel=0.1)


@pytest.mark.parametrize("visible_hours", [0, 1])
def test_handles_empty_or_single_row_training_set(output, visible_hours):
    held_out_hour = next(hour for hour in range(10) if is_hidden(hour, 1))
    feed_df = feed(
        *(
            make_delivery(held_out_hour + offset, 8)
            for offset in range(visible_hours + 1)
        )
    )
    holdout_df = train_gap_model(feed_df, stations(), output).table
    assert collect_rows(holdout_df, "actual_value", "predicted_value") == [
        (8, pytest.approx(8 * visible_hours))
    ]
