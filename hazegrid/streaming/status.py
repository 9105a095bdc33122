"""Streaming jobs that track per-sensor status. State size grows with the number of sensors, not readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.functions.clock import exceeds_interval
from hazegrid.functions.geo import STUDY_AREA, Box
from hazegrid.functions.index_proxy import ALERT_THRESHOLD, index_columns, index_proxy
from hazegrid.functions.vocabulary import GRID_POLLUTANTS
from hazegrid.operators.feed import SENSOR_KEYS, is_usable, filter_usable_rows
from hazegrid.primitives.dedup import keep_last
from hazegrid.primitives.execution import materialize, run_concurrently
from hazegrid.primitives.ordered import with_running_max
from hazegrid.sources.latest import ITEM_ORDER, parse_latest, extract_readings_in_box
from hazegrid.storage.versioned import AppendTable, SnapshotTable
from hazegrid.streaming.job import ALLOWED_DELAY, StreamJob, is_late

_LATEST_SCHEMA = """
    parameter string, sensor_id bigint, location_id bigint, datetime_utc timestamp, value double, lat double,
    lon double, index_proxy bigint, status string, alert boolean"""
_ACTIVITY_SCHEMA = """
    location_id bigint, sensor_id bigint, parameter string, last_time timestamp, delivery_count bigint,
    late_count bigint, silent boolean"""
_LAST_ACCEPTED_SCHEMA = (
    "location_id bigint, sensor_id bigint, datetime_utc timestamp, index_proxy bigint"
)
_CHANGES_SCHEMA = f"ingest_seq bigint, {_LAST_ACCEPTED_SCHEMA}, change string"

# Sort key whose maximum is a sensor's last accepted row: latest event time, with ties broken by earliest arrival.
_ACCEPTANCE_ORDER = """struct(
    datetime_utc, ingest_seq IS NULL AS carried, ~unix_micros(received_at) AS earliness, ~ingest_seq AS precedence,
    index_proxy)"""


class LatestReadings(StreamJob):
    """Maintains the latest reading per sensor in the bounding box in ``newest``, with status and alert for PM2.5."""

    source_table = "parameter_pages"
    output_mode = "update"
    keeps_state = True
    _KEY = ["parameter", "sensor_id"]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        box: Box = STUDY_AREA,
        pollutants: dict[str, int] = GRID_POLLUTANTS,
    ):
        super().__init__(spark, output)
        self.box, self.pollutants = box, pollutants
        self.table = SnapshotTable(spark, f"{output}/newest", _LATEST_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        items = extract_readings_in_box(
            parse_latest(stream, self.pollutants), self.box
        ).drop("polled_at", "datetime_local")
        usable = items.filter(F.isnotnull("sensor_id") & is_usable())
        latest = keep_last(usable, self._KEY, ["datetime_utc", *ITEM_ORDER])
        return latest.withColumns(
            index_columns(F.expr("if(parameter = 'pm25', value, NULL)"))
        ).drop(*ITEM_ORDER)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updated = materialize(batch)
        unchanged = self.table.read(before=batch_id).join(
            updated, self._KEY, "left_anti"
        )
        self.table.replace(batch_id, unchanged.unionByName(updated))

    def result(self) -> DataFrame:
        return self.table.read()


class SensorMonitor(StreamJob):
    """Maintains each sensor's ``status``: latest event time, delivery count, late count and ``silent`` flag.

    Inactivity is measured against the latest event time in the whole stream, so every batch re-evaluates all sensors.
    """

    source_table = "measurements"
    output_mode = "complete"
    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        silent_after: timedelta = timedelta(hours=3),
        allowed_delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(spark, output)
        self.silent_after = silent_after
        self.allowed_delay = allowed_delay
        self.table = SnapshotTable(spark, f"{output}/status", _ACTIVITY_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("datetime_utc IS NOT NULL")
            .groupBy(*SENSOR_KEYS)
            .agg(
                F.max("datetime_utc").alias("last_time"),
                F.count("*").alias("delivery_count"),
                F.count_if(is_late(self.allowed_delay)).alias("late_count"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        sensors = materialize(batch)
        max_time = sensors.select(F.max("last_time")).scalar()
        self.table.replace(
            batch_id,
            sensors.withColumn(
                "silent", exceeds_interval(max_time, "last_time", self.silent_after)
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class AlertLog(StreamJob):
    """Appends to ``changes`` whenever a sensor's index proxy crosses the alert threshold in either direction.

    A delivery is accepted only if it is newer than all previous deliveries from its sensor, so duplicate and
    out-of-order readings cannot toggle an alert. ``last_accepted`` persists per-sensor state between batches.
    """

    source_table = "measurements"
    _KEY = ["location_id", "sensor_id"]

    def __init__(
        self, spark: SparkSession, output: str, alert_above: int = ALERT_THRESHOLD
    ):
        super().__init__(spark, output)
        self.alert_above = alert_above
        self.changes = AppendTable(spark, f"{output}/changes", _CHANGES_SCHEMA)
        self.last_accepted = SnapshotTable(
            spark, f"{output}/last_accepted", _LAST_ACCEPTED_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        index = index_proxy(F.col("value")).alias("index_proxy")
        return filter_usable_rows(stream, ["pm25"]).select(
            "received_at", "ingest_seq", *self._KEY, "datetime_utc", index
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # State rows have null arrival columns and nulls sort first, so each precedes its sensor's new deliveries.
        combined = batch.unionByName(
            self.last_accepted.read(before=batch_id), allowMissingColumns=True
        )
        with_max = with_running_max(
            combined,
            self._KEY,
            ["received_at", "ingest_seq"],
            F.expr(_ACCEPTANCE_ORDER),
        )
        accepted = "ingest_seq IS NOT NULL AND (datetime_utc > max_before.datetime_utc) IS NOT FALSE"
        alert = f"(index_proxy > {self.alert_above})"
        was_alert = f"(max_before.index_proxy > {self.alert_above})"
        flagged = with_max.selectExpr(
            *combined.columns,
            f"if({accepted} AND {alert} != ({was_alert} IS TRUE), if({alert}, 'raised', 'cleared'), NULL) AS change",
            f"{_ACCEPTANCE_ORDER} = group_max AS accepted_last",
        )
        output_rows = materialize(flagged.filter("change IS NOT NULL OR accepted_last"))
        run_concurrently(
            self.spark,
            lambda: self.changes.append(
                batch_id, output_rows.filter("change IS NOT NULL")
            ),
            lambda: self.last_accepted.replace(
                batch_id, output_rows.filter("accepted_last")
            ),
        )

    def result(self) -> DataFrame:
        return self.changes.read()
