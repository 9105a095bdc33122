"""Tests for binary segmentation against a recursive reference implementation and on injected level shifts."""

import random
from math import sqrt
from statistics import fmean

import pytest

from hazegrid.operators.change_points import detect_drift_onsets, detect_level_shifts
from tests.building import (
    at,
    make_delivery,
    feed,
    make_df,
    collect_rows,
    station,
    stations,
)

pytestmark = pytest.mark.usefixtures("spark")


def shifts(*series: list, **settings):
    rows = [
        (key, 2 * hour, value)
        for key, values in enumerate(series)
        for hour, value in enumerate(values)
    ]
    return detect_level_shifts(
        make_df("name int, hour bigint, value double", rows[::-1]), ["name"], **settings
    )


def reference_change_points(
    values: list[float], start: int, end: int, min_size: int
) -> list[int]:
    scores = {
        split: abs(fmean(values[start:split]) - fmean(values[split:end]))
        * sqrt((split - start) * (end - split) / (end - start))
        for split in range(start + min_size, end - min_size + 1)
    }
    best = next(
        (split for split in scores if scores[split] >= max(scores.values()) - 1e-9),
        None,
    )
    if best is None or scores[best] <= 1 + 1e-9:
        return []
    return [
        *reference_change_points(values, start, best, min_size),
        best,
        *reference_change_points(values, best, end, min_size),
    ]


def test_change_points_match_reference_including_ties():
    rng = random.Random(0)
    series = [
        [rng.choice([0, 0, 1, 2]) for _ in range(rng.randrange(1, 90))]
        for _ in range(60)
    ]
    expected = [
        (key, 2 * split)
        for key, values in enumerate(series)
        for split in reference_change_points(values, 0, len(values), 3)
    ]
    assert (
        collect_rows(shifts(*series, min_hours=3), "name", "hour") == expected
        and len(expected) > 100
    )


def test_flat_short_and_empty_series_have_no_shift():
    noise = random.Random(0).gauss
    assert (
        collect_rows(
            shifts(
                [1.1] * 500,
                [noise(1, 0.2) for _ in range(500)],
                [0] * 23 + [None] + [9] * 24,
            )
        )
        == []
    )
    assert collect_rows(shifts()) == []


def test_distinguishes_level_shift_from_weather_trend_and_spike():
    def gain(station_id: int, hour: int) -> float:
        return {1: 2 if 30 <= hour < 70 else 1, 2: 900 if hour == 50 else 1}.get(
            station_id, 1
        )

    rows = (
        make_delivery(hour, (20 + hour) * gain(station_id, hour), station_id)
        for station_id in range(5)
        for hour in range(95)
    )
    onsets_df = detect_drift_onsets(feed(*rows), stations(*map(station, range(5))))
    assert collect_rows(onsets_df.drop("sensor_id", "city", "score")) == [
        (1, at(30), 1, 2, 30, 40),
        (1, at(70), 2, 1, 40, 25),
    ]
