"""Parse recorded request attempts for each sensor's paginated history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import to_number, to_time
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    with_columns_once,
)
from hazegrid.sources.responses import HTTP_OK, find_last_page, parse_responses

MAX_ATTEMPTS = 3

_HISTORY_ITEM_SCHEMA = "value string, period struct<datetimeFrom struct<local string>, datetime_from struct<local string>>"


def parse_history_attempts(attempts: DataFrame) -> DataFrame:
    """Parse the raw response bodies in ``history_attempts`` into ``history_pages``."""

    def parse_result(item: Column) -> Column:
        start = F.coalesce(
            item["period"]["datetimeFrom"], item["period"]["datetime_from"]
        )
        period = F.struct(start.alias("datetime_from"))
        return F.struct(to_number(item["value"]).alias("value"), period.alias("period"))

    parsed = parse_responses(attempts, _HISTORY_ITEM_SCHEMA)
    # Treat a truncated body as no response. Treating it as an empty page would end pagination early.
    status_expr = f"if(good OR status != {HTTP_OK}, status, NULL) AS status"
    return parsed.withColumn(
        "results", F.when(F.col("good"), F.transform("items", parse_result))
    ).selectExpr("sensor_id", "page", "attempt", "page_size", status_expr, "results")


class HistoryFetch:
    """Replay of a paginated fetch of each sensor's history, with a limited number of attempts per page.

    A history is complete once a partial or empty page is read. If an earlier page cannot be read, the sensor
    is marked failed and yields no readings, since a partial history would look like a sensor that stopped reporting.
    Completeness is determined from page metadata alone, so the results are processed only once.
    """

    def __init__(self, attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS):
        self._attempts = attempts
        successful = attempts.filter(
            f"status = {HTTP_OK} AND page >= 1 AND attempt BETWEEN 1 AND {max_attempts}"
        )
        is_full = F.expr("coalesce(array_size(results), 0) >= page_size")
        fetched_pages = materialize(
            successful.groupBy("sensor_id", "page").agg(
                F.min("attempt").alias("attempt"),
                F.min_by(is_full, "attempt").alias("is_full"),
            )
        )
        last_pages = find_last_page(
            fetched_pages, "sensor_id", "is_full"
        ).withColumnRenamed("last_page_present", "complete")
        self._pages_read = fetched_pages.join(
            prepare_lookup_table(last_pages), "sensor_id"
        ).filter("page <= last_page")

    def outcomes(self) -> DataFrame:
        """Return one row per sensor with ``outcome``, ``failed_page``, ``pages_read`` and ``retries``."""
        progress = self._pages_read.groupBy("sensor_id", "complete", "last_page").agg(
            F.count("*").alias("pages_read"), F.expr("sum(attempt - 1) AS retries")
        )
        sensors = self._attempts.select("sensor_id").distinct()
        return sensors.join(progress, "sensor_id", "left").selectExpr(
            "sensor_id",
            "if(complete, 'complete', 'failed') AS outcome",
            "if(complete, NULL, int(coalesce(last_page, 1))) AS failed_page",
            "coalesce(pages_read, 0) AS pages_read",
            "coalesce(retries, 0) AS retries",
        )

    def complete_sensors(self) -> DataFrame:
        """Return the ``sensor_id`` of each sensor whose history was fully fetched."""
        return self._pages_read.filter("complete AND page = 1").select("sensor_id")

    def readings(self, of: DataFrame | None = None) -> DataFrame:
        """Return the readings with valid timestamps from complete histories.

        The columns are (sensor_id, page, position, datetime, value, datetime_utc). ``datetime`` is the local start
        of the measurement period, as returned by the service. If given, ``of`` is inner-joined on ``sensor_id``
        before the pages are exploded, and its other columns are included in the output.
        """
        attempt_keys = prepare_lookup_table(
            self._pages_read.filter("complete").select("sensor_id", "page", "attempt")
        )
        pages = self._attempts.join(
            attempt_keys, attempt_keys.columns, "left_semi"
        ).select("sensor_id", "page", "results")
        if of is not None:
            pages = pages.join(of, "sensor_id")
        results = pages.select(
            "*", F.posexplode("results").alias("position", "result")
        ).selectExpr(
            "* EXCEPT (results, result)",
            "result.period.datetime_from.local AS datetime",
            "result.value",
        )
        return with_columns_once(results, {"datetime_utc": to_time("datetime")}).dropna(
            subset=["datetime_utc"]
        )
