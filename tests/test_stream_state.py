"""Tests for streams backed by Spark's state store: output timing, consistency across restarts and bounded state."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazegrid.session import STATE_PARTITIONS, overridden
from hazegrid.streaming.expiring import merge_spans
from tests.building import at, make_delivery, collect_rows, sensor, stations

MINUTE, MICROSECOND = 1 / 60, 1 / 3.6e9


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {STATE_PARTITIONS: "1"}):
        yield


def coarse(hours: float, value: float, station_id: int = 1, delay: float = 0) -> dict:
    return make_delivery(hours, value, station_id, delay, parameter="pm10")


@pytest.mark.parametrize("seed", range(5))
def test_merges_overlapping_spans_into_sessions(seed):
    rng, expected = random.Random(seed), []
    starts = [(rng.randrange(3), rng.randrange(90)) for _ in range(70)]
    rows = [
        (sensor_id, start, start + rng.randrange(6), seq)
        for seq, (sensor_id, start) in enumerate(starts)
    ]
    for row in sorted(rows):
        if not (
            expected
            and any(row[0] == other[0] and row[1] <= other[2] for other in expected[-1])
        ):
            expected.append([])
        expected[-1].append(row)
    spans = dict(zip(["sensor", "entered", "expires", "ingest_seq"], np.array(rows).T))
    sessions = merge_spans(
        spans | {"heard": spans["entered"], "delivery_count": np.ones(70)},
        spans["sensor"],
    )
    assert list(zip(*sessions.values())) == [
        (
            *session[0][:2],
            *max(row[2:] for row in session),
            session[-1][1],
            len(session),
        )
        for session in expected
    ]
