"""HTTP client for the live station service. Requests are sent from executors.

Each fetch method returns the responses as received, in the schema of the corresponding recorded table. Live and
recorded data therefore share the same parsing and validation code, and bad responses can be inspected later.
"""

import json
import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone
from http.client import HTTPException
from itertools import chain, count, islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazegrid.functions.clock import as_utc
from hazegrid.functions.geo import Box
from hazegrid.functions.vocabulary import GRID_POLLUTANTS
from hazegrid.primitives.execution import join_group_stats, materialize
from hazegrid.sources.history import MAX_ATTEMPTS, parse_history_attempts
from hazegrid.sources.responses import HTTP_OK

# Takes (url, headers, timeout) and returns (status, body). Both are None if no response was received.
Transport = Callable[[str, dict[str, str], float], tuple[int | None, str | None]]

_REFUSED_KEY = (401, 403)
_WORTH_RETRYING = (None, HTTP_OK, 408, 429, 500, 502, 503, 504)

# ``listing_id`` and ``sent_at`` are epoch microseconds. ``final`` marks the last attempt for a page, and
# ``stops`` marks the page where pagination finished or was aborted.
_ATTEMPTS = """
    key bigint, listing_id bigint, page int, page_size int, attempt int, sent_at bigint, status int, body string,
    final boolean, stops boolean"""
_ATTEMPTS_PER_BATCH = 100


def http_get(
    url: str, headers: dict[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Send a GET request without forwarding headers on redirects. This is the default transport."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class _Pagination:
    """Pagination settings. A listing ends at the first non-full page, or the first empty page if ``until_empty``.

    A page is full when it reaches the page size reported by the service, which may be smaller than requested.
    Pages are assigned round-robin to ``readers`` connections, each of which checks the stop condition independently.
    """

    page_size: int
    until_empty: bool = False
    failed_pages_allowed: int = 0
    max_pages: int | None = None
    readers: int = 1

    def pages_from(self, first: int) -> Iterable[int]:
        """Return the page numbers assigned to the connection that starts at page ``first``."""
        return (
            range(first, self.max_pages + 1, self.readers)
            if self.max_pages
            else count(first, self.readers)
        )

    def stops_at(
        self, items: int | None, effective_page_size: int, consecutive_failures: int
    ) -> bool:
        """Return whether a connection should stop at a page. ``items`` is its item count, or None if it failed."""
        if items is None:
            return consecutive_failures >= self.failed_pages_allowed
        return items < (1 if self.until_empty else effective_page_size)


@dataclass(frozen=True)
class Service:
    """Station service client, configured with a base URL, API key and request limits.

    ``connections`` tasks share the ``requests_per_second`` rate limit without coordination: time is divided into
    single-request slots, assigned to the tasks round-robin. A retried task inherits the same slot assignment.
    """

    base_url: str
    api_key: str = field(repr=False)
    requests_per_second: float = 1.0
    connections: int = 4
    timeout_seconds: float = 30.0
    max_attempts: int = MAX_ATTEMPTS
    retry_seconds: float = 10.0
    failed_pages_allowed: int = 25
    transport: Transport = http_get

    def now(self) -> datetime:
        """Return the current UTC time, which is the as-of time for live responses."""
        return datetime.now(timezone.utc)

    def list_stations(
        self,
        spark: SparkSession,
        areas: Sequence[str | int | Box],
        page_size: int = 100,
        max_pages: int | None = None,
    ) -> DataFrame:
        """Fetch ``location_pages`` with one crawl per area (ISO country code, service country ID or bounding box).

        Pages are fetched in parallel, at the cost of one request per connection past the end of the listing. A crawl
        reads the whole listing unless ``max_pages`` is set, and continues past failed pages. If a connection exceeds
        ``failed_pages_allowed`` consecutive failures, the service is assumed to be down and the crawl stops early.
        """
        paths = F.lit(
            [f"/locations?{urlencode(_area_filter(area))}" for area in areas]
        ).cast("array<string>")
        requests = spark.range(1).select(F.posexplode(paths).alias("key", "path"))
        limits = {
            "failed_pages_allowed": self.failed_pages_allowed,
            "max_pages": max_pages,
        }
        pages = self._fetch_together(requests, _Pagination(page_size, **limits))
        return pages.selectExpr(
            "listing_id AS crawl_id",
            "page",
            "page_size",
            "fetched_at",
            "status",
            "body",
        )

    def poll_stations(
        self, stations: DataFrame, parameters: Sequence[str] = ()
    ) -> DataFrame:
        """Fetch the latest readings per station ``id`` as ``station_polls``, optionally filtered by ``parameters``."""
        query = (
            f"?{urlencode({'parameters': ','.join(parameters)})}" if parameters else ""
        )
        path = F.concat(
            F.lit("/locations/"), F.col("id").cast("string"), F.lit(f"/latest{query}")
        )
        responses = self._fetch(
            stations.select(F.col("id").alias("key"), path.alias("path")), None
        ).where("final")
        return responses.selectExpr(
            "listing_id AS response_id",
            "key AS location_id",
            "fetched_at",
            "status",
            "body",
        )

    def poll_parameters(
        self,
        spark: SparkSession,
        since: datetime,
        pollutants: dict[str, int] = GRID_POLLUTANTS,
        page_size: int = 1000,
    ) -> DataFrame:
        """Fetch each pollutant's latest readings from ``since`` on as ``parameter_pages``, using all connections."""
        query = urlencode({"datetime_min": f"{as_utc(since):%Y-%m-%dT%H:%M}:00Z"})
        paths = {
            parameter_id: f"/parameters/{parameter_id}/latest?{query}"
            for parameter_id in pollutants.values()
        }
        path_map = F.map_from_arrays(F.lit(list(paths)), F.lit(list(paths.values())))
        requests = spark.range(1).select(F.explode(path_map).alias("key", "path"))
        return self._fetch_together(
            requests, _Pagination(page_size, until_empty=True)
        ).selectExpr(
            "listing_id AS poll_id",
            "page",
            "int(key) AS parameter_id",
            "timestamp_micros(listing_id) AS polled_at",
            "status",
            "body",
        )

    def fetch_histories(
        self, sensors: DataFrame, since: date, until: date, page_size: int = 1000
    ) -> DataFrame:
        """Fetch ``history_pages`` for each ``sensor_id`` over the date range, with one row per page attempt."""
        query = urlencode({"datetime_from": since, "datetime_to": until})
        path = F.concat(
            F.lit("/sensors/"),
            F.col("sensor_id").cast("string"),
            F.lit(f"/measurements?{query}"),
        )
        requests = sensors.select(
            F.col("sensor_id").alias("key"), path.alias("path")
        ).distinct()
        return parse_history_attempts(
            self._fetch(requests, _Pagination(page_size)).withColumnRenamed(
                "key", "sensor_id"
            )
        )

    def _fetch_together(self, requests: DataFrame, paging: _Pagination) -> DataFrame:
        """Fetch each listing across all connections, keeping final attempts through the first page marked ``stops``."""
        pages = self._fetch(requests, replace(paging, readers=self.connections)).where(
            "final"
        )
        listings = pages.groupBy("key").agg(
            F.expr("min(listing_id) AS listing_id"),
            F.expr("min(page) FILTER (WHERE stops) AS last_page"),
        )
        return join_group_stats(pages.drop("listing_id"), listings, ["key"]).where(
            "page <= coalesce(last_page, page)"
        )

    def _fetch(self, requests: DataFrame, paging: _Pagination | None) -> DataFrame:
        """Send the (key, path) requests and materialize the responses so that later actions do not resend them."""
        schema = to_arrow_schema(StructType.fromDDL(_ATTEMPTS))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            connection = _Connection(self, TaskContext.get().partitionId())
            request_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            attempts = chain.from_iterable(
                connection.read(**row, paging=paging) for row in request_rows
            )
            while rows := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, schema)

        shards = requests.selectExpr(
            "*",
            f"explode(sequence(1, {paging.readers if paging else 1})) AS first_page",
        )
        partition_id = F.expr(
            f"int(pmod(bigint(hash(key)) + first_page, {self.connections}))"
        )
        attempts = materialize(
            shards.repartitionById(self.connections, partition_id).mapInArrow(
                fetch_partition, _ATTEMPTS
            )
        )
        return attempts.withColumn("fetched_at", F.timestamp_micros("sent_at"))


class _Connection:
    """Rate-limited service client for a single Spark task."""

    def __init__(self, service: Service, number: int):
        self.service = service
        self.number = number
        self.last_slot = 0
        api_key = service.api_key
        self.headers = {
            "X-API-Key": api_key,
            "Authorization": f"Bearer {api_key}",
            "Accept": "application/json",
        }

    def read(
        self, key: int, path: str, first_page: int, paging: _Pagination | None
    ) -> Iterator[dict]:
        """Fetch the pages of a listing assigned to this connection, yielding every attempt."""
        listing_id, consecutive_failures = None, 0
        for page in paging.pages_from(first_page) if paging else [1]:
            url = (
                self.service.base_url
                + path
                + (f"&limit={paging.page_size}&page={page}" if paging else "")
            )
            for attempt in self._attempts(url):
                listing_id = listing_id or attempt["sent_at"]
                size = paging and (attempt["limit"] or paging.page_size)
                should_stop = not paging or paging.stops_at(
                    attempt["items"], size, consecutive_failures
                )
                yield {
                    "key": key,
                    "listing_id": listing_id,
                    "page": page,
                    "page_size": size,
                    "stops": should_stop,
                    **attempt,
                }
            if should_stop:
                return
            consecutive_failures = (
                consecutive_failures + 1 if attempt["items"] is None else 0
            )

    def _attempts(self, url: str) -> Iterator[dict]:
        for attempt in range(1, self.service.max_attempts + 1):
            sent_at = self._wait_for_slot()
            status, body = self.service.transport(
                url, self.headers, self.service.timeout_seconds
            )
            if status in _REFUSED_KEY:
                raise PermissionError(
                    f"The service refused the API key with status {status}."
                )
            item_count, limit = _parse_page_counts(body if status == HTTP_OK else None)
            is_final = (
                item_count is not None
                or status not in _WORTH_RETRYING
                or attempt == self.service.max_attempts
            )
            response = dict(status=status, body=body, items=item_count, limit=limit)
            yield dict(response, attempt=attempt, sent_at=sent_at, final=is_final)
            if is_final:
                return
            time.sleep(self.service.retry_seconds)

    def _wait_for_slot(self) -> int:
        """Sleep until this connection's next unused rate-limit slot and return its start in epoch microseconds."""
        rate = self.service.requests_per_second
        earliest_slot = max(math.ceil(time.time() * rate), self.last_slot + 1)
        self.last_slot = (
            earliest_slot + (self.number - earliest_slot) % self.service.connections
        )
        time.sleep(max(0.0, self.last_slot / rate - time.time()))
        return round(self.last_slot / rate * 1e6)


def _parse_page_counts(body: str | None) -> tuple[int | None, int | None]:
    """Return the item count and the reported page size, if any. Both are None if the body is not a JSON object."""
    try:
        payload = json.loads(body or "")
        results = payload.get("results")
        meta = payload.get("meta")
    except (ValueError, AttributeError):
        return None, None
    limit = meta.get("limit") if isinstance(meta, dict) else None
    is_valid_limit = isinstance(limit, int) and 0 < limit < 2**31
    return len(results) if isinstance(results, list) else 0, (
        int(limit) if is_valid_limit else None
    )


def _area_filter(area: str | int | Box) -> dict[str, str | int]:
    if isinstance(area, Box):
        return {"bbox": ",".join(map(str, area))}
    return (
        {"iso": area.strip().upper()}
        if isinstance(area, str)
        else {"countries_id": area}
    )
