"""Tests for the API client using scripted responses. The base URL and API key are fake."""

import io
import json
from datetime import date
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark.errors import PythonException

from hazegrid.functions.geo import Box
from hazegrid.jobs import city_trends
from hazegrid.jobs.catalogue import IncompleteCrawlError
from hazegrid.jobs.download import download
from hazegrid.jobs.result import JobResult
from hazegrid.jobs.snapshot import take_snapshots
from hazegrid.plans.ingestion import history_wide, ingest_api
from hazegrid.sources import service as service_module
from hazegrid.sources.history import HistoryFetch
from hazegrid.sources.recording import RecordedService
from hazegrid.sources.service import Service, http_get
from hazegrid.sources.tables import load_table
from tests.building import (
    PARAMETER_IDS,
    at,
    body,
    make_df,
    item,
    make_polls,
    collect_rows,
    sensor,
    format_timestamp,
    station,
    collect_values,
)

# Dummy key for tests; not valid for any real service.
API_KEY = "made-up-key"
PERIOD = date(2026, 1, 1), date(2026, 1, 2)
RESULT = {"value": 4.5, "period": {"datetimeFrom": {"local": format_timestamp(1)}}}
COMPLETE_LISTING_COUNTS = {"unfinished_listings": 0, "failed_listing_pages": 0}
PARTIAL_FAILURE_COUNTS = {"stations": 2, "failed_polls": 1, "failed_sensors": 1}


def make_scripted_service(
    responses_by_path: dict[str, list[tuple]], **overrides
) -> Service:
    """Build a Service whose transport returns each path's responses in order, then 404 once they are exhausted."""
    expected_key = API_KEY

    def fake_transport(url: str, headers: dict[str, str], timeout: float) -> tuple:
        if headers["X-API-Key"] != expected_key:
            return 401, None
        responses = responses_by_path.get(url.removeprefix("https://stations.invalid"))
        return responses.pop(0) if responses else (404, None)

    defaults = {
        "api_key": API_KEY,
        "requests_per_second": 1000,
        "retry_seconds": 0,
        "transport": fake_transport,
    }
    return Service("https://stations.invalid", **defaults | overrides)


def history_path(sensor_id: int, page: int, page_size: int = 1) -> str:
    period = "datetime_from=2026-01-01&datetime_to=2026-01-02"
    return f"/sensors/{sensor_id}/measurements?{period}&limit={page_size}&page={page}"


def test_pages_are_retried_and_truncated_body_does_not_complete_history(spark):
    service = make_scripted_service(
        {
            history_path(1, 1): [(429, None), (None, None), (200, body(RESULT))],
            history_path(1, 2): [(200, body())],
            history_path(2, 1): [(200, body(RESULT))],
            history_path(2, 2): [(200, '{"results": [')] * 3 + [(200, body())],
        }
    )
    attempts_df = service.fetch_histories(
        make_df("sensor_id bigint", [(1,), (1,), (2,), (3,)]), *PERIOD, page_size=1
    )
    fetch = HistoryFetch(attempts_df)
    assert collect_rows(fetch.outcomes()) == [
        (1, "complete", None, 2, 2),
        (2, "failed", 2, 1, 0),
        (3, "failed", 1, 0, 0),
    ]
    assert collect_rows(fetch.readings(), "sensor_id", "datetime_utc", "value") == [
        (1, at(1), 4.5)
    ]
    assert attempts_df.filter("sensor_id = 3").count() == 1


def test_parameter_poll_paginates_until_empty_page_or_failure(spark):
    def build_path(parameter_id: int, page: int) -> str:
        return f"/parameters/{parameter_id}/latest?datetime_min=2026-01-01T02%3A30%3A00Z&limit=2&page={page}"

    pages = {
        (2, 1): body(item(3, 1), item(3, 2)),
        (2, 2): body(item(3, 3)),
        (2, 3): body(),
        (2, 4): body(item(3, 9)),
    }
    pages |= {(3, 1): body(item(3, 4), item(3, 5)), (3, 3): body(item(3, 9))}
    service = make_scripted_service(
        {build_path(*key): [(200, payload)] for key, payload in pages.items()}
        | {build_path(3, 2): [(503, None)] * 3}
    )
    pages_df = service.poll_parameters(
        spark, at(2.51), {"pm25": 2, "o3": 3}, page_size=2
    )
    assert collect_rows(pages_df, "parameter_id", "page", "status") == [
        (2, 1, 200),
        (2, 2, 200),
        (2, 3, 200),
        (3, 1, 200),
        (3, 2, 503),
    ]
    result = take_snapshots(pages_df, "", hours=1e6, save=False)
    assert collect_rows(result.table, "parameter", "value") == [
        ("o3", 4),
        ("o3", 5),
        ("pm25", 1),
        ("pm25", 2),
        ("pm25", 3),
    ]
    assert result.report == {"polls_cut_short": 1}


def listing(pages: range) -> dict[str, list[tuple]]:
    """Build responses for the given pages of a ten-page listing, with page size 1 regardless of the requested limit."""
    payloads = {
        page: {"meta": {"limit": 1}, "results": [station(page)] * (page < 10)}
        for page in pages
    }
    return {
        f"/locations?iso=IN&limit=100&page={page}": [(200, json.dumps(payload))]
        for page, payload in payloads.items()
    }


def test_crawl_skips_failed_pages_and_preserves_catalogue_if_incomplete(spark, output):
    result = download(
        spark,
        make_scripted_service(listing(range(1, 2)) | listing(range(5, 11))),
        output,
        ["IN"],
    )
    assert result.report["failed_listing_pages"] == 3
    with pytest.raises(IncompleteCrawlError, match="nothing was stored"):
        download(spark, make_scripted_service(listing(range(1, 3))), output, ["IN"])
    assert collect_values(load_table(spark, output, "stations"), "id") == [
        1,
        5,
        6,
        7,
        8,
        9,
    ]
    partial_report = download(
        spark,
        make_scripted_service(listing(range(1, 3))),
        output,
        ["IN"],
        allow_partial=True,
    ).report
    assert (partial_report["stations"], partial_report["unfinished_listings"]) == (2, 1)


def test_download_replays_recorded_responses(spark, output):
    history_attempts = [
        (10, 1, 1, 2, 200, '{"results": ['),
        (10, 1, 2, 2, 200, body(RESULT)),
        (99, 1, 1, 2, 200, body(RESULT)),
    ]
    listing_attempts = [
        (1, 1, 1, 5, 200, body(station(1), station(2))),
        (2, 1, 1, 5, 200, body(station(3))),
    ]
    recorded_service = RecordedService(
        make_df("listing_attempts", listing_attempts),
        make_polls(body(), None, body(item(3, 7.5))),
        make_df(
            "parameter_pages",
            [
                (1, 1, 2, at(4), 200, body(item(), item(2))),
                (2, 1, 3, at(4), 200, body()),
            ],
        ),
        make_df("history_attempts", history_attempts),
        at(4),
    )
    result = download(spark, recorded_service, output, [1], PERIOD)
    assert collect_rows(result.table) == [
        (1, "Station 1", 1, 1, 1, 1, 0, 1, at(1), at(1), 4.5),
        (2, "Station 2", 0, 0, 0, 1, 1, 0, None, None, None),
    ]
    assert collect_values(
        spark.read.parquet(f"{output}/latest_readings.parquet"), "value"
    ) == [7.5]
    assert collect_values(
        spark.read.parquet(f"{output}/history_readings.parquet"), "value"
    ) == [4.5]
    assert result.report == {
        **PARTIAL_FAILURE_COUNTS,
        **COMPLETE_LISTING_COUNTS,
        "polls_cut_short": 1,
    }
    assert collect_rows(history_wide(spark, output)) == [
        ("pm25", format_timestamp(1), 1, 4.5)
    ]


def test_city_trends_resume_without_refetching(spark, output, monkeypatch):
    def make_measurement(hours: float, value) -> dict:
        return {
            "value": value,
            "period": {"datetimeFrom": {"local": format_timestamp(hours)}},
        }

    def run_job(service) -> JobResult:
        return city_trends.build_city_trends(spark, service, output, 9, *PERIOD)

    monitor = station(
        1,
        lat=None,
        sensors=[
            sensor(parameter_id, name) for name, parameter_id in PARAMETER_IDS.items()
        ],
    )
    monitor |= {
        "country": {"id": 9},
        "isMonitor": True,
        "datetimeFirst": {"utc": format_timestamp(-99_999)},
    }
    listing_body = body(
        monitor | {"datetimeLast": {"utc": format_timestamp(999_999)}},
        monitor | {"id": 2},
    )
    history_body = body(
        make_measurement(0, 10),
        make_measurement(0, 99),
        make_measurement(1, -5),
        make_measurement(1, 99),
        make_measurement(2, None),
        make_measurement(3, 40),
    )
    bodies_by_path = {
        "/locations?countries_id=9&limit=100&page=2": listing_body,
        history_path(2, 1, 1000): history_body,
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(city_trends, "period_means", lambda *_: 1 / 0)
        run_job(
            make_scripted_service(
                {path: [(200, payload)] for path, payload in bodies_by_path.items()}
            )
        )

    resumed_result = run_job(
        make_scripted_service({}, api_key="a-made-up-key-that-is-refused")
    )
    assert resumed_result.report == dict(
        stations=1, failed_sensors=2, readings=6, dropped_readings=4, skipped_pages=1
    )
    assert collect_rows(resumed_result.table.filter("grain = 'day'")) == [
        ("day", at(0), "easton", "pm25", 25, 1, 2, 2)
    ]
    hourly_df = spark.read.parquet(f"{output}/city_means/grain=hour/parameter=pm25")
    assert collect_rows(hourly_df, "mean_value", "imputed_hours") == [
        (10, 0),
        (20, 1),
        (30, 1),
        (40, 0),
    ]
    assert collect_values(spark.read.parquet(f"{output}/dropped"), "reason") == [
        "no_value",
        "out_of_range",
        *["repeat"] * 2,
    ]


@pytest.mark.parametrize("connections", [1, 4])
def test_crawl_skips_failed_page_but_aborts_when_failure_limit_is_exceeded(
    spark, connections
):
    path = "/locations?bbox=1%2C2%2C3%2C4&limit=1&page="
    service = make_scripted_service(
        {f"{path}2": [(200, body({"id": 1}))], f"{path}3": [(200, body())]},
        connections=connections,
    )
    assert collect_rows(
        service.list_stations(spark, [Box(1, 2, 3, 4)], 1), "page", "status"
    ) == [(1, 404), (2, 200), (3, 200)]
    expected_failures = service.failed_pages_allowed * connections + 1
    assert (
        collect_values(service.list_stations(spark, [9]), "status")
        == [404] * expected_failures
    )
    assert collect_values(
        service.list_stations(spark, [Box(1, 2, 3, 4)], 1, max_pages=2), "page"
    ) == [1, 2]


def test_crawl_distributes_pages_across_all_connections(spark):
    service = make_scripted_service(listing(range(1, 15)), requests_per_second=100)
    pages_df = service.list_stations(spark, ["IN"]).selectExpr(
        "page", "crawl_id", "unix_millis(fetched_at) div 10 % 4"
    )
    pages, crawl_ids, connection_ids = zip(*collect_rows(pages_df))
    assert (
        pages == tuple(range(1, 11))
        and len(set(crawl_ids)) == 1
        and set(connection_ids) == {0, 1, 2, 3}
    )


def test_parallel_parameter_poll_has_one_poll_id_and_stops_at_first_empty_page(spark):
    path = "/parameters/2/latest?datetime_min=2026-01-01T00%3A00%3A00Z&limit=1&page="
    responses_by_path = {
        f"{path}{page}": [(200, body(*[item()] * (page < 9)))] for page in range(1, 14)
    }
    pages_df = make_scripted_service(
        responses_by_path, requests_per_second=100
    ).poll_parameters(spark, at(0), {"pm25": 2}, page_size=1)
    assert (
        collect_values(pages_df, "page") == list(range(1, 10))
        and len(set(collect_values(pages_df, "poll_id"))) == 1
    )


def test_crawl_is_incomplete_if_one_connection_aborts(spark, output):
    responses_by_path = {
        path: responses
        for path, responses in listing(range(1, 15)).items()
        if not path.endswith(("=2", "=6"))
    }
    with pytest.raises(IncompleteCrawlError):
        download(
            spark,
            make_scripted_service(responses_by_path, failed_pages_allowed=1),
            output,
            ["IN"],
        )


def test_connections_share_one_rate_limit(spark):
    responses_df = make_scripted_service(
        {}, requests_per_second=50, connections=4
    ).poll_stations(spark.range(40))
    timestamps_us = collect_values(responses_df, "response_id")
    assert len(timestamps_us) == 40 and np.diff(timestamps_us).min() >= 1e6 / 50 - 1


def test_rejected_api_key_fails_job_and_is_hidden_from_repr(spark):
    service = make_scripted_service({}, api_key="another-made-up-key")
    assert "made-up-key" not in repr(service)
    with pytest.raises(PythonException, match="refused the API key"):
        service.poll_stations(spark.range(1))


def test_download_output_is_readable_by_downstream_jobs(spark, output):
    service = make_scripted_service(
        {
            "/locations?iso=IN&limit=100&page=1": [
                (200, body(station(1), station(2), station(3, locality="Weston")))
            ],
            "/locations/1/latest": [(503, None), (200, body(item(3, 7.5)))],
            history_path(10, 1, page_size=1000): [(200, body(RESULT))],
        }
    )
    result = download(spark, service, output, ["in"], PERIOD, city="easton")
    assert collect_rows(result.table) == [
        (1, "Station 1", 0, 1, 0, 1, 0, 1, at(1), at(1), 4.5),
        (2, "Station 2", 1, 0, 0, 1, 1, 0, None, None, None),
    ]
    assert result.report == {
        **PARTIAL_FAILURE_COUNTS,
        **COMPLETE_LISTING_COUNTS,
        "polls_cut_short": 3,
    }
    assert collect_rows(
        ingest_api(spark, output), "location_name", "datetime_utc", "value"
    ) == [("Station 1", at(3), 7.5)]
    assert collect_rows(history_wide(spark, output)) == [
        ("pm25", format_timestamp(1), 1, 4.5)
    ]


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (FakeResponse(b"{}"), (200, "{}")),
        (
            HTTPError("https://stations.invalid", 429, "slow down", None, None),
            (429, None),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_handles_success_http_error_and_timeout(
    monkeypatch, outcome, expected
):
    def fake_urlopen(request, timeout):
        assert (request.unredirected_hdrs, request.headers, timeout) == (
            {"X-api-key": API_KEY},
            {},
            30,
        )
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(service_module, "urlopen", fake_urlopen)
    assert http_get("https://stations.invalid", {"X-API-Key": API_KEY}, 30) == expected
