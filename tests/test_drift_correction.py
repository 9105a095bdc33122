"""Tests for correcting calibration shifts on feeds with injected faults."""

import pytest

from hazegrid.jobs.recalibration import correct_drift
from hazegrid.operators.drift_correction import with_corrections
from hazegrid.sources.tables import load_table, table_path
from tests.building import (
    at,
    make_delivery,
    feed,
    make_df,
    collect_rows,
    station,
    stations,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_corrects_injected_shifts_and_quarantines_dead_sensor_readings(spark, output):
    def true_value(station_id: int, hour: int) -> float:
        return (20 + hour) * (1.25 if station_id == 1 else 1)

    def fault_gain(station_id: int, hour: int) -> float:
        return {1: 2 if 30 <= hour < 70 else 1, 2: 0 if hour >= 60 else 1}.get(
            station_id, 1
        )

    station_hours = [
        (station_id, hour) for station_id in range(5) for hour in range(95)
    ]
    feed_df = feed(
        *(
            make_delivery(
                hour,
                true_value(station_id, hour) * fault_gain(station_id, hour),
                station_id,
            )
            for station_id, hour in station_hours
        )
    )
    result = correct_drift(feed_df, stations(*map(station, range(5))), output)
    assert result.report == {
        "sensors": 2,
        "shifts": 3,
        "corrected_rows": 65,
        "beyond_repair_rows": 35,
    }

    corrected = dict(
        collect_rows(load_table(spark, output, "measurements"), "ingest_seq", "value")
    )
    assert corrected == pytest.approx(
        {
            seq: true_value(*key)
            for seq, key in enumerate(station_hours)
            if fault_gain(*key)
        }
    )
    quarantined = collect_values(
        spark.read.parquet(f"{output}/set_aside"), "ingest_seq"
    )
    assert sorted([*corrected, *quarantined]) == list(range(len(station_hours)))
    assert load_table(spark, output, "stations").count() == 5


def test_gain_applies_from_onset_and_only_to_valid_pm25(both_paths):
    gain_rows = [(1, 10, at(4), None), (1, 10, at(2), 0.5), (1, 10, at(6), 2.0)]
    gains_df = make_df(
        "location_id bigint, sensor_id bigint, onset_hour timestamp, gain double",
        gain_rows,
    )
    eligible = [make_delivery(hours, 8) for hours in (1.99, 2, 2, 4, 999)]
    ineligible = (
        make_delivery(None, 8),
        make_delivery(3, None),
        make_delivery(3, -8),
        make_delivery(3, 8, parameter="o3"),
        make_delivery(3, 8, 2),
    )
    actual = collect_rows(
        with_corrections(feed(*eligible, *ineligible), gains_df),
        "ingest_seq",
        "corrected_value",
        "verdict",
    )
    assert [value for _, value, _ in actual] == [8, 4, 4, None, 16, 8, None, -8, 8, 8]
    assert "".join(verdict[0] for *_, verdict in actual) == "uccbcuuuuu"


def test_refuses_to_overwrite_input_feed(spark, output):
    folder = f"{output} with space"
    feed(make_delivery(0, 5)).write.parquet(table_path(folder, "measurements"))
    with pytest.raises(ValueError, match="Choose another output folder"):
        correct_drift(
            load_table(spark, folder, "measurements"), stations(), f"{folder}/"
        )
    assert collect_values(load_table(spark, folder, "measurements"), "value") == [5]


def test_empty_feed_produces_empty_tables(output):
    result = correct_drift(feed(), stations(), output)
    assert (
        collect_rows(result.table) == []
        and set(result.report.values()) == {0}
        and len(result.report) == 4
    )
