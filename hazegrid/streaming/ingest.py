"""Streaming ingestion jobs that deduplicate readings across overlapping polls.

A poll can return a reading that is years old, so no watermark could bound the deduplication state. Instead,
each batch is deduplicated against the time partitions it touches in the stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.operators.harmonize import (
    flag_quality,
    standardize,
    parse_timestamped_rows,
)
from hazegrid.operators.stations import DEFAULT_COUNTRY, select_stations
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.execution import materialize, run_concurrently
from hazegrid.sources.polls import (
    parse_minimal_polls,
    join_polls_to_stations,
    extract_poll_readings,
)
from hazegrid.sources.raw import READING_KEY, typed
from hazegrid.storage.partitioned import MONTH, ReadingLog
from hazegrid.storage.versioned import AppendTable
from hazegrid.streaming.job import StreamJob

_READINGS_SCHEMA = "location_id bigint, sensor_id bigint, datetime_utc timestamp, value double, location_name string"
_BATCH_COUNTS_SCHEMA = "batch_id bigint, failed_responses bigint, accepted_items bigint, rejected_items bigint"
_HARMONIZED_SCHEMA = """
    ingest_seq bigint, location_id bigint, sensor_id bigint, datetime_utc timestamp, parameter_normalized string,
    value_standardized double, unit_standard string, quality_flags string, value double"""


class PollIngest(StreamJob):
    """Appends new readings from a country's stations to ``readings``, and per-batch metrics to ``counts``."""

    source_table = "station_polls"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stations: DataFrame,
        country: str = DEFAULT_COUNTRY,
    ):
        super().__init__(spark, output)
        self.stations = select_stations(stations, country).filter("id != 0")
        self.readings = ReadingLog(
            spark, f"{output}/readings", _READINGS_SCHEMA, READING_KEY, MONTH
        )
        self.counts = AppendTable(spark, f"{output}/counts", _BATCH_COUNTS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_minimal_polls(join_polls_to_stations(stream, self.stations))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        responses = materialize(batch)
        items = typed(extract_poll_readings(responses, "location_name")).dropna(
            subset=["datetime_utc", "value"]
        )
        readings = materialize(
            items.groupBy(*READING_KEY, "location_name").agg(
                F.count("*").alias("accepted")
            )
        )
        response_counts = responses.selectExpr(
            "int(NOT good) AS failed", "size(items) AS items", "0 AS accepted"
        )
        batch_counts = response_counts.union(
            readings.selectExpr("0", "0", "accepted")
        ).selectExpr(
            f"{batch_id} AS batch_id",
            "coalesce(sum(failed), 0) AS failed_responses",
            "coalesce(sum(accepted), 0) AS accepted_items",
            "coalesce(sum(items - accepted), 0) AS rejected_items",
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.insert_new(batch_id, readings),
            lambda: self.counts.append(batch_id, batch_counts),
        )

    def result(self) -> DataFrame:
        return self.readings.read()


class HarmonizeStream(StreamJob):
    """Appends the first occurrence of each timestamped reading to ``harmonized``, standardized and quality-flagged."""

    source_table = "raw_readings"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.harmonized = ReadingLog(
            spark, f"{output}/harmonized", _HARMONIZED_SCHEMA, READING_KEY, MONTH
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_timestamped_rows(
            stream,
            "ingest_seq",
            "location_id",
            "sensor_id",
            "value",
            "parameter",
            "units",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = keep_first(batch, READING_KEY, ["ingest_seq"])
        self.harmonized.insert_new(batch_id, flag_quality(standardize(deduplicated)))

    def result(self) -> DataFrame:
        return self.harmonized.read().drop("value")
