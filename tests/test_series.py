"""Tests for time series operators on the sensor feed, using cases small enough to verify by hand."""

import math
from datetime import date

import pytest

from hazegrid.operators import (
    calibration,
    cities,
    episodes,
    imputation,
    rollups,
    sensors,
)
from hazegrid.operators.feed import station_hours
from hazegrid.primitives.execution import materialize
from hazegrid.session import MAX_GROUP_ROWS, overridden
from tests.building import (
    at,
    make_delivery,
    feed,
    collect_rows,
    sensor,
    station,
    stations,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("spark")


def hourly(values: list[float | None], station_id: int = 1, **overrides) -> list[dict]:
    """Build one delivery per hour starting at hour 0, skipping hours whose value is None."""
    return [
        make_delivery(hour, value, station_id, **overrides)
        for hour, value in enumerate(values)
        if value is not None
    ]


def test_hourly_mean_excludes_invalid_and_duplicate_readings():
    invalid_rows = [
        make_delivery(0, value) for value in (None, -999, math.nan, math.inf, 1e6 + 1)
    ] + [make_delivery(None, 1)]
    feed_df = feed(
        make_delivery(0, 0.0),
        make_delivery(0, -0.0),
        make_delivery(0, 3),
        make_delivery(0.5, 6),
        make_delivery(0.5, 6),
        *invalid_rows
    )
    assert collect_values(station_hours(feed_df), "value") == [3.0]


def test_drift_detection_requires_full_window(both_paths):
    values_with_spike = [0.0] * 12 + [100.0] + [0.0] * 10
    feed_df = feed(
        *hourly([*values_with_spike, math.inf]),
        *hourly(values_with_spike, station_id=2),
        *hourly(values_with_spike, location_id=None)
    )
    assert collect_rows(
        sensors.detect_drifting_readings(feed_df),
        "location_id",
        "value",
        "rolling_mean",
    ) == [(1, 100.0, 100 / 23)]


def test_rolling_median_truncates_window_at_series_boundaries():
    smoothed_df = sensors.smooth_with_rolling_median(
        feed(*hourly([1, 2, 900, 4, 5]), *hourly([7], station_id=2))
    )
    assert [
        row[1] for row in collect_rows(smoothed_df, "ingest_seq", "smoothed_value")
    ] == [2, 3, 4, 4.5, 5, 7]


def test_duplicate_timestamps_keep_first_row_even_with_missing_value():
    feed_df = feed(
        make_delivery(0, math.nan),
        make_delivery(0, 4),
        make_delivery(0, 4),
        make_delivery(1, 1),
        make_delivery(1, 2),
        make_delivery(2, 1),
    )
    columns = "row_count", "value_count", "kept_value", "max_value", "conflict"
    assert collect_rows(sensors.deliveries_per_timestamp(feed_df), *columns) == [
        (1, 1, 1.0, 1.0, False),
        (2, 2, 1.0, 2.0, True),
        (3, 1, None, 4.0, False),
    ]


def test_gap_of_exactly_three_hours_is_not_an_outage():
    feed_df = feed(
        make_delivery(1, 1),
        make_delivery(4, -5),
        make_delivery(5, None),
        make_delivery(7.25, 1),
    )
    assert collect_rows(
        sensors.outages(feed_df), "last_seen", "next_seen", "gap_hours"
    ) == [(at(4), at(7.25), 3.25)]


def test_completeness_includes_empty_and_uncatalogued_series():
    completeness_df = sensors.completeness(
        feed(*hourly([1, None, None, 1], 2), make_delivery(9, -1, 3)),
        stations(station(1)),
    )
    assert collect_rows(completeness_df) == [
        (1, "pm25", True, 4, 0, 0.0),
        (2, "pm25", False, 4, 2, 0.5),
        (3, "pm25", False, 4, 0, 0.0),
    ]


def test_resampling_aligns_stations_to_same_hourly_grid():
    feed_df = feed(
        make_delivery(0.5, 2),
        make_delivery(1.4, -4),
        make_delivery(1.4, 99),
        make_delivery(2.5, None, 2),
    )
    assert collect_rows(
        rollups.resample_hourly(feed_df),
        "location_id",
        "hour_start",
        "mean_value",
        "reading_count",
    ) == [
        (1, at(0.5), -1.0, 2),
        *((1, at(hour), None, 0) for hour in (1.5, 2.5)),
        *((2, at(hour), None, 0) for hour in (0.5, 1.5, 2.5)),
    ]


def test_coarser_rollups_average_readings_not_hourly_means():
    rollup_df = rollups.rollup(
        feed(make_delivery(0, 1), make_delivery(0.5, 2), make_delivery(1, 9)),
        ["location_id"],
    )
    assert collect_rows(rollup_df, "grain", "mean_value") == [
        ("day", 4.0),
        ("hour", 1.5),
        ("hour", 9.0),
        ("month", 4.0),
    ]


def test_trend_slope_accounts_for_missing_days():
    trends_df = rollups.station_trends(
        feed(make_delivery(0, 10), make_delivery(96, 18), make_delivery(0, 1, 2))
    )
    assert collect_rows(trends_df, "location_id", "slope_per_day") == [
        (1, 2.0),
        (2, None),
    ]


def test_nearly_equal_means_share_a_rank():
    ranked_df = rollups.compare_stations(
        feed(
            make_delivery(0, 4, 1),
            make_delivery(0, 4 + 1e-8, 2),
            make_delivery(0, 1, 3),
        )
    )
    assert collect_rows(ranked_df, "location_id", "station_rank") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_city_mean_weights_stations_equally():
    feed_df = feed(
        *hourly([10] * 9),
        make_delivery(0, 30, 2),
        make_delivery(24, 99, 2),
        make_delivery(0, 99, 3)
    )
    catalogue_df = stations(
        station(1, provider="Board"),
        station(2, provider="Board"),
        station(3, sensors=[sensor(1, "o3")]),
    )
    first_day = date(2026, 1, 1)
    assert collect_rows(cities.daily_means(feed_df, catalogue_df, ["pm25"]))[0] == (
        "easton",
        "pm25",
        first_day,
        20.0,
        2,
    )
    trend_df = cities.trend(
        feed_df, catalogue_df, "Easton", "Board", "pm25", first_day, first_day
    )
    assert collect_rows(trend_df.filter("grain = 'month'")) == [
        ("month", at(0), 20.0, 10.0, 30.0, 2, 10)
    ]


def test_episode_ends_when_hour_is_missing_or_not_above_threshold():
    feed_df = feed(*hourly([130, 150, None, 140, 125, 126]), *hourly([200, 110], 2))
    station_episodes_df = episodes.station_episodes(feed_df).filter("location_id = 1")
    assert collect_rows(
        station_episodes_df, "episode_start", "episode_end", "peak_value"
    ) == [
        (at(0), at(2), 150.0),
        (at(3), at(4), 140.0),
        (at(5), at(6), 126.0),
    ]
    assert collect_rows(
        episodes.city_episodes(feed_df, stations(station(1), station(2)))
    )[0] == ("easton", at(0), 2, 165.0, 2, 2)


def test_only_short_gaps_are_interpolated():
    interpolated_df = imputation.interpolate(
        station_hours(feed(*hourly([0, None, None, 9, None, None, None, 1]))), max_gap=2
    )
    actual = [
        row[1:]
        for row in collect_rows(interpolated_df, "hour_start", "value", "imputed")
    ]
    assert actual == [
        (0, False),
        (3, True),
        (6, True),
        (9, False),
        *[(None, False)] * 3,
        (1, False),
    ]


def test_regression_recovers_linear_relationship():
    network_values = [float(hour * hour % 17) for hour in range(30)]
    target_values = [
        None if hour in (5, 6) else 3 + 2 * value
        for hour, value in enumerate(network_values)
    ]
    network_values[6] = None
    imputed_df = imputation.regress_on_network(
        station_hours(feed(*hourly(network_values), *hourly(target_values, 2)))
    )
    assert collect_rows(
        imputed_df.filter("location_id = 2"), "hour_start", "value", "slope"
    ) == [
        (at(5), pytest.approx(19), pytest.approx(2)),
        (at(6), None, pytest.approx(2)),
    ]


def test_calibration_uses_nearest_monitor_with_data():
    reference_values = [float(hour % 7) for hour in range(24)]
    feed_df = feed(
        *hourly(reference_values),
        *hourly([2 * value + 1 for value in reference_values], 3),
        *hourly([5] * 24, 4)
    )
    low_cost_stations = [
        station(station_id, 28, 77.5, is_monitor=False) for station_id in (3, 4)
    ]
    calibration_df = calibration.fit_to_nearest_monitor(
        feed_df, stations(station(1, 28, 77), station(2, 28, 77.5), *low_cost_stations)
    )
    assert collect_rows(calibration_df.drop("rmse_before")) == [
        pytest.approx((3, 1, 0.5, 24, -0.5, 0.5, 0)),
        (4, 1, 0.5, 24, None, None, None),
    ]


def test_detects_sensor_drift_from_city_baseline():
    feed_df = feed(
        *hourly([100] * 24),
        *hourly([100] * 24, 2),
        *hourly([100 + hour for hour in range(24)], 3)
    )
    drift_df = calibration.drift_from_city(
        feed_df, stations(station(1), station(2), station(3))
    )
    assert collect_values(drift_df, "drift_per_day") == pytest.approx([0, 0, 0.24])


def test_pm10_ratio_is_null_when_paired_pm25_is_zero():
    feed_df = feed(
        make_delivery(0, 0), make_delivery(0, 3, parameter="pm10"), make_delivery(1, 8)
    )
    assert collect_rows(calibration.pm10_ratios(feed_df, stations(station(1)))) == [
        ("easton", 1, None, None, 3.0)
    ]


def test_pairing_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    def measure_max_partition_rows(hours: int) -> int:
        readings = [
            (hour, *measurement)
            for hour in range(hours)
            for measurement in (("pm25", 10), ("pm10", 20))
        ]
        feed_df = feed(
            *(
                make_delivery(hour, value, parameter=name)
                for hour, name, value in readings
            )
        )
        assert collect_rows(
            calibration.pm10_ratios(feed_df, stations(station(1))),
            "pair_count",
            "ratio",
        ) == [(hours, 2)]
        return max(
            collect_values(
                materialized_dfs[-1]
                .selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )

    materialized_dfs = []
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        calibration,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    with overridden(spark, {MAX_GROUP_ROWS: "40"}):
        assert measure_max_partition_rows(
            400 * parallelism
        ) < 1.5 * measure_max_partition_rows(100 * parallelism)


def test_deduplicates_readings_in_skewed_and_sparse_hours(both_paths):
    feed_df = feed(
        *(make_delivery(0, i % 3) for i in range(100)),
        make_delivery(1, 7),
        make_delivery(0, 4, location_id=None)
    )
    assert collect_rows(station_hours(feed_df), "location_id", "value") == [
        (None, 4),
        (1, 1),
        (1, 7),
    ]
