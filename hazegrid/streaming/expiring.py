"""A live view of readings with a time to live (TTL), and a log of each sensor's sessions in that view.

A delivery is valid from its receipt until its event time plus the TTL. Overlapping or adjacent validity spans merge
into one *session*. Open sessions are held in state keyed by station group with an event-time timeout, so a sensor
expires and is evicted without needing a new input row. Spans are also merged before the shuffle, so a high-volume
sensor sends few rows to the stateful operator.
"""

from collections.abc import Collection, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hazegrid.functions.cells import finite_or_null
from hazegrid.functions.clock import MICROS_PER_HOUR, as_interval
from hazegrid.functions.geo import STUDY_AREA, Box
from hazegrid.functions.vocabulary import GRID_POLLUTANTS
from hazegrid.operators.feed import SENSOR_KEYS
from hazegrid.operators.stations import in_box
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.storage.versioned import AppendTable, SnapshotTable
from hazegrid.streaming.job import StreamJob, station_group

# Times are epoch microseconds. ``heard`` is the latest receipt time; the last two fields come from the newest delivery.
_SPAN_FIELDS = {
    "entered": "bigint",
    "expires": "bigint",
    "heard": "bigint",
    "delivery_count": "bigint",
    "ingest_seq": "bigint",
    "newest_value": "double",
}
_SENSOR_FIELDS = {"location_id": "bigint", "sensor_id": "bigint", "parameter": "string"}
_FIELDS = _SENSOR_FIELDS | _SPAN_FIELDS
_SPANS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _FIELDS.items())
_STATE_SCHEMA = ", ".join(f"{name} array<{dtype}>" for name, dtype in _FIELDS.items())
_SESSIONS_SCHEMA = """
    location_id bigint, sensor_id bigint, parameter string, entered_at timestamp, left_at timestamp,
    delivery_count bigint, newest_time timestamp, newest_value double"""

# Watermarks have millisecond precision, and a row exactly at the watermark counts as late.
_WATERMARK_STEP = timedelta(milliseconds=1)

Spans = dict[str, np.ndarray]


class ExpiringView(StreamJob):
    """Tracks sensors in the bounding box with a reading in the last ``hours`` in ``recent``, and logs ``departures``.

    The current time is the latest receipt time among qualifying deliveries. Files must arrive in ``received_at``
    order, or be out of order by at most ``disorder``.
    """

    source_table = "measurements"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stations: DataFrame,
        hours: float = 3,
        box: Box = STUDY_AREA,
        pollutants: Collection[str] = tuple(GRID_POLLUTANTS),
        disorder: timedelta = timedelta(0),
    ):
        super().__init__(spark, output)
        self.lifetime = round(hours * MICROS_PER_HOUR)
        self.pollutants = list(pollutants)
        self.disorder = disorder
        self.stations = prepare_lookup_table(
            stations.where(in_box(box)).selectExpr("id AS location_id")
        )
        self.departures = AppendTable(spark, f"{output}/departures", _SESSIONS_SCHEMA)
        self.recent = SnapshotTable(
            spark,
            f"{output}/recent",
            f"{_SESSIONS_SCHEMA}, expires bigint, heard bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        filtered = stream.where(F.col("parameter").isin(self.pollutants)).dropna(
            subset=SENSOR_KEYS
        )
        spans = filtered.join(self.stations, "location_id").select(
            *SENSOR_KEYS,
            F.unix_micros("received_at").alias("entered"),
            (F.unix_micros("datetime_utc") + self.lifetime).alias("expires"),
            F.unix_micros("received_at").alias("heard"),
            F.lit(1).cast("bigint").alias("delivery_count"),
            F.zeroifnull("ingest_seq").alias("ingest_seq"),
            finite_or_null(F.col("value")).alias("newest_value"),
        )
        merged = spans.where("entered <= expires").mapInPandas(
            _sessionize_batches, _SPANS_SCHEMA
        )
        keyed = merged.select(
            "*", station_group(), F.timestamp_micros("heard").alias("heard_at")
        )
        grouped = keyed.withWatermark(
            "heard_at", as_interval(self.disorder + _WATERMARK_STEP)
        ).groupBy("station_group")
        output_schema = f"{_SPANS_SCHEMA}, closed boolean"
        return grouped.applyInPandasWithState(
            _update_session_state,
            output_schema,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        times = {
            "entered_at": "entered",
            "left_at": "expires",
            "newest_time": F.col("expires") - self.lifetime,
        }
        sessions = materialize(
            batch.withColumns(
                {name: F.timestamp_micros(micros) for name, micros in times.items()}
            )
        )
        unchanged = self.recent.read(before=batch_id).join(
            sessions, SENSOR_KEYS, "anti"
        )
        recent = materialize(
            unchanged.unionByName(
                sessions.where("NOT closed").select(*self.recent.columns)
            )
        )
        is_expired = F.col("expires") < F.lit(recent.agg(F.max("heard")).first()[0])
        self.departures.append(batch_id, sessions.where("closed"))
        self.recent.replace(
            batch_id,
            recent.withColumn(
                "left_at", F.when(is_expired, F.timestamp_micros("expires"))
            ),
        )

    def in_view(self) -> DataFrame:
        """Return the sensors that have not expired, each with its latest reading."""
        return (
            self.recent.read()
            .where("left_at IS NULL")
            .select(*self.departures.columns)
            .drop("left_at")
        )

    def result(self) -> DataFrame:
        """Return all sessions as of the last completed batch. ``left_at`` is null for active sessions."""
        next_version = self.recent.next_version()
        return self.departures.read(next_version).union(
            self.recent.read(next_version).select(*self.departures.columns)
        )


def merge_spans(spans: Spans, group_ids: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans per sensor, as identified by ``group_ids``. Requires at least one span.

    With starts and ends sorted independently, a new session begins exactly where a start is after the previous end.
    """
    by_start = np.lexsort((spans["entered"], group_ids))
    by_end = np.lexsort((spans["ingest_seq"], spans["expires"], group_ids))
    is_boundary = (np.diff(group_ids[by_start]) != 0) | (
        spans["entered"][by_start[1:]] > spans["expires"][by_end[:-1]]
    )
    first_idx = np.flatnonzero(np.append(True, is_boundary))
    last_idx = np.flatnonzero(np.append(is_boundary, True))
    return {name: values[by_end[last_idx]] for name, values in spans.items()} | {
        "entered": spans["entered"][by_start[first_idx]],
        "heard": np.maximum.reduceat(spans["heard"][by_start], first_idx),
        "delivery_count": np.add.reduceat(spans["delivery_count"][by_start], first_idx),
    }


def _sessionize(spans: pd.DataFrame) -> Spans:
    group_ids = spans.groupby(SENSOR_KEYS, sort=False).ngroup().to_numpy()
    return merge_spans({name: spans[name].to_numpy() for name in _FIELDS}, group_ids)


def _sessionize_batches(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in filter(len, chunks):
        yield pd.DataFrame(_sessionize(chunk))


def _update_session_state(
    _group: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new spans into a group's state, emit all its sessions, and evict those ``closed`` by the watermark."""
    chunks = [
        *([dict(zip(_FIELDS, state.get))] if state.exists else []),
        *filter(len, arrivals),
    ]
    sessions = _sessionize(
        pd.DataFrame(
            {
                name: np.concatenate([chunk[name] for chunk in chunks])
                for name in _FIELDS
            }
        )
    )
    expiry_ms = sessions["expires"] // 1000
    is_closed = expiry_ms < state.getCurrentWatermarkMs()
    if is_closed.all():
        state.remove()
    else:
        state.update(tuple(sessions[name][~is_closed].tolist() for name in _FIELDS))
        state.setTimeoutTimestamp(int(expiry_ms[~is_closed].min()))
    yield pd.DataFrame(sessions | {"closed": is_closed})
