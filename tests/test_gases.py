"""Tests for the as-of join against a brute-force reference, and for the gas unit conversion that uses it."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hazegrid.jobs.loading import build_measurements, convert_gases
from hazegrid.primitives.asof import asof_join
from hazegrid.session import overridden
from hazegrid.sources.tables import load_table
from tests.building import (
    at,
    make_df,
    raw,
    collect_rows,
    format_timestamp,
    stations,
    collect_values,
)

SCHEMA = "seq bigint, key bigint, time timestamp"


@pytest.mark.parametrize("tolerance", [None, timedelta(0), timedelta(hours=2)])
def test_asof_join_matches_latest_row_at_or_before_timestamp(
    spark, both_paths, tolerance
):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *map(at, range(90))]))
        for n in range(500)
    ]
    left_rows = rows[::2] + rows[:9]
    right_rows = rows[1::2]

    def find_expected_match(key, time):
        lags = [
            (time - right_time, seq)
            for seq, right_key, right_time in right_rows
            if key and right_key == key and time and right_time
        ]
        candidates = [pair for pair in lags if pair[0] >= timedelta(0)]
        return min(
            (pair for pair in candidates if tolerance is None or pair[0] <= tolerance),
            default=[None],
        )[-1]

    joined_df = asof_join(
        make_df(SCHEMA, left_rows),
        make_df(SCHEMA, right_rows),
        ["key"],
        "time",
        "seq",
        tolerance,
    )
    actual = collect_rows(joined_df.selectExpr("seq", "partner.seq AS met"))
    assert actual == sorted(
        (seq, find_expected_match(key, time)) for seq, key, time in left_rows
    )


def test_asof_join_splits_skewed_key_across_partitions_without_losing_matches(
    spark, tight_limits
):
    left_df = make_df(SCHEMA, [(n, 1, at(1)) for n in range(2000)])
    right_df = make_df(SCHEMA, [(7, 1, at(0))])
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = asof_join(left_df, right_df, ["key"], "time", "seq").filter(
            "partner.seq = 7"
        )
        partition_sizes = collect_values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000


def test_gases_are_converted_with_latest_station_temperature_and_loaded(spark, output):
    def make_reading(
        hours: float, parameter: str, value: float, units: str, **overrides
    ) -> dict:
        return {
            "datetime_utc": format_timestamp(hours),
            "parameter": parameter,
            "value": str(value),
            "units": units,
        } | overrides

    raw_df = raw(
        make_reading(0, "temperature", 273.15, "K"),
        make_reading(0, "temperature", 30, "C"),
        make_reading(1, "temperature", 61, "C"),
        make_reading(3, "Nitrogen Dioxide", 46.0055, "ug/m3"),
        make_reading(3.01, "co", 28.010, "mg/m3"),
        make_reading(4, "temperature", 10, "C"),
        make_reading(4, "no2", -46.0055, "ug/m3", location_id=None),
        make_reading(4, "no2", 7, "ppb"),
    )
    result = convert_gases(raw_df, output)
    # The molar volume of a gas is 22.41 L/mol at 0 degrees Celsius and 24.47 L/mol at 25.
    rounded_df = result.table.selectExpr(
        "ingest_seq", "temperature_seq", "default_used", "round(value, 2)", "unit"
    )
    assert collect_rows(rounded_df) == [
        (3, 0, False, 22.41, "ppb"),
        (4, None, True, 24.47, "ppm"),
        (6, None, True, -24.47, "ppb"),
    ]
    assert result.report == {
        "co": {"converted": 1, "defaulted": 1},
        "no2": {"converted": 2, "defaulted": 1},
    }

    load_result = build_measurements(
        raw_df, None, stations(), output, load_table(spark, output, "converted_gases")
    )
    gases_df = load_table(spark, output, "measurements").filter(
        "parameter != 'temperature'"
    )
    assert collect_values(gases_df, "value") == pytest.approx(
        [7, 22.41, 24.47], abs=0.01
    )
    assert load_result.report == {"raw_loaded": 7, "raw_no_id": 1}
