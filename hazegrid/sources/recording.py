"""Replay recorded station service responses so that downloads can run without the live service."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.functions.clock import as_utc
from hazegrid.primitives.execution import prepare_lookup_table
from hazegrid.sources.history import MAX_ATTEMPTS, parse_history_attempts
from hazegrid.sources.listings import select_final_pages


@dataclass(frozen=True)
class RecordedService:
    """Offline replacement for ``Service`` that joins against stored tables and needs no API key or network.

    Use it to rebuild a data directory as of ``recorded_at``, for example after a processing rule changes.
    """

    listing_attempts: DataFrame
    station_polls: DataFrame
    parameter_pages: DataFrame
    history_attempts: DataFrame
    recorded_at: datetime
    max_attempts: int = MAX_ATTEMPTS

    def now(self) -> datetime:
        """Return the time the responses were recorded, in UTC."""
        return as_utc(self.recorded_at)

    def list_stations(self, spark: SparkSession, areas: Sequence[int]) -> DataFrame:
        """Return ``location_pages`` with one crawl per area ID, using all recorded areas if ``areas`` is empty."""
        attempts = (
            self.listing_attempts.filter(F.col("area_id").isin(*areas))
            if areas
            else self.listing_attempts
        )
        return select_final_pages(attempts, self.now(), self.max_attempts)

    def poll_stations(self, stations: DataFrame) -> DataFrame:
        """Return all recorded ``station_polls`` for each station ``id``."""
        station_ids = prepare_lookup_table(stations.selectExpr("id AS location_id"))
        return self.station_polls.join(station_ids, "location_id", "semi").select(
            *self.station_polls.columns
        )

    def poll_parameters(self, spark: SparkSession, since: datetime) -> DataFrame:
        """Return all recorded ``parameter_pages``. The caller must filter the items by ``since``."""
        return self.parameter_pages

    def fetch_histories(
        self, sensors: DataFrame, since: date, until: date
    ) -> DataFrame:
        """Return all recorded attempts for each ``sensor_id`` as ``history_pages``. The caller must filter by date."""
        sensor_ids = prepare_lookup_table(sensors.select("sensor_id").distinct())
        return parse_history_attempts(
            self.history_attempts.join(sensor_ids, "sensor_id", "semi")
        )
