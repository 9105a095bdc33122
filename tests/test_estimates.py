"""Tests that approximate aggregates stay within their stated error bounds of the exact values."""

import math
from datetime import date

import numpy as np
import pytest

from hazegrid.jobs.archive import summarize_network
from hazegrid.operators.estimates import approximate_fences, city_percentiles
from tests.building import make_delivery, feed, collect_rows, station, stations

pytestmark = pytest.mark.usefixtures("spark")

VALUES = np.random.default_rng(1).lognormal(4, 1, 30_000).round(2)


@pytest.fixture(scope="module")
def skewed_feed():
    """Build a three-day feed from 500 stations, one with a third of the rows, plus invalid rows to be excluded."""
    rows = [
        make_delivery(n % 72, value, 1 if n % 3 == 0 else n % 500)
        for n, value in enumerate(VALUES.tolist())
    ]
    stuck_sensor_rows = [make_delivery(0, 7, parameter="co")] * 9 + [
        make_delivery(0, 900, parameter="co")
    ]
    return feed(
        *rows,
        *stuck_sensor_rows,
        make_delivery(0, None),
        make_delivery(0, math.nan),
        make_delivery(0, -math.inf),
    ).repartition(5)


def assert_within_rank_error(
    estimate: float, quantile: float, tolerance: float
) -> None:
    assert (VALUES < estimate).mean() <= quantile + tolerance and (
        VALUES <= estimate
    ).mean() >= quantile - tolerance


def test_approximate_iqr_fences(skewed_feed):
    stuck_sensor_fences, (_, count, q1, q3, lower, upper, outliers) = collect_rows(
        approximate_fences(skewed_feed)
    )
    assert stuck_sensor_fences == ("co", 10, 7, 7, 7, 7, 0)
    assert_within_rank_error(q1, 0.25, 0.001)
    assert_within_rank_error(q3, 0.75, 0.001)
    assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert (count, outliers) == (
        len(VALUES),
        ((VALUES < lower - 1e-9) | (VALUES > upper + 1e-9)).sum(),
    )


def test_city_percentiles(skewed_feed):
    _, (*group_key, count, p50, p90, p98) = collect_rows(
        city_percentiles(skewed_feed, stations(*map(station, range(500))))
    )
    assert (group_key, count) == (["easton", "pm25", "2026-01"], len(VALUES))
    for estimate, quantile in ((p50, 0.5), (p90, 0.9), (p98, 0.98)):
        assert_within_rank_error(estimate, quantile, 0.01)


def test_monthly_rollup_counts_distinct_stations(skewed_feed, output):
    counts = collect_rows(summarize_network(skewed_feed, output).table)
    assert [row[0] for row in counts] == ["day"] * 4 + ["month"] * 2
    assert counts[-2] == ("month", date(2026, 1, 1), "co", 10, 1, 1, 2)
    distinct_count = len(
        {
            (n % 72, value, 1 if n % 3 == 0 else n % 500)
            for n, value in enumerate(VALUES)
        }
    )
    assert counts[-1][3] == len(VALUES) and counts[-1][4:] == pytest.approx(
        (500, 500, distinct_count), rel=0.03
    )
