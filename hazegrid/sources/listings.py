"""Parse the service's paginated station listing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import to_flag, to_id, to_number
from hazegrid.functions.json_fields import json_member, json_text
from hazegrid.primitives.dedup import keep_first, keep_last
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.ordered import with_bounded_window
from hazegrid.sources.history import MAX_ATTEMPTS
from hazegrid.sources.responses import explode_items, parse_responses

LISTING_ITEM_SCHEMA = """
    id string, name variant, locality variant, country struct<id string, code variant, name variant>,
    provider variant, isMobile string, isMonitor string, coordinates struct<latitude string, longitude string>,
    sensors array<struct<id string, parameter struct<id string, name variant, units variant>>>,
    datetimeFirst struct<utc variant>, datetimeLast struct<utc variant>"""

# Sort columns that order a station's records from oldest to latest.
LISTING_RECORD_ORDER = ("fetched_at", "crawl_id", "page", "position")


def _struct_if_present(source: Column, **fields: Column) -> Column:
    """Build a struct from ``fields``, or return null if the ``source`` JSON object is missing."""
    return F.when(
        F.isnotnull(source),
        F.struct(*(value.alias(name) for name, value in fields.items())),
    )


def _parse_sensor(entry: Column) -> Column:
    raw_parameter = entry["parameter"]
    parameter = _struct_if_present(
        raw_parameter,
        id=to_id(raw_parameter["id"]).try_cast("int"),
        name=json_text(raw_parameter["name"]),
        units=json_text(raw_parameter["units"]),
    )
    return _struct_if_present(entry, id=to_id(entry["id"]), parameter=parameter)


def parse_listing(pages: DataFrame) -> DataFrame:
    """Parse listing pages, replacing ``body`` with ``good`` and ``items``."""
    return parse_responses(pages, LISTING_ITEM_SCHEMA)


def extract_listing_records(parsed: DataFrame) -> DataFrame:
    """Return one row per item with its crawl metadata, the station catalogue columns and ``country_id``."""
    country = {
        "code": json_text("item.country.code"),
        "name": json_text("item.country.name"),
    }
    coordinates = {
        axis: to_number(f"item.coordinates.{axis}")
        for axis in ("latitude", "longitude")
    }
    columns = {
        "id": to_id("item.id"),
        "name": json_text("item.name"),
        "locality": json_text("item.locality"),
        "country": _struct_if_present(F.col("item.country"), **country),
        "provider": json_text(
            F.coalesce(json_member("item.provider", "name"), "item.provider")
        ),
        "is_mobile": to_flag("item.isMobile"),
        "is_monitor": to_flag("item.isMonitor"),
        "coordinates": _struct_if_present(F.col("item.coordinates"), **coordinates),
        "sensors": F.transform("item.sensors", _parse_sensor),
        "datetime_first": _struct_if_present(
            F.col("item.datetimeFirst"), utc=json_text("item.datetimeFirst.utc")
        ),
        "datetime_last": _struct_if_present(
            F.col("item.datetimeLast"), utc=json_text("item.datetimeLast.utc")
        ),
        "country_id": to_id("item.country.id"),
    }
    return (
        explode_items(parsed, "fetched_at", "crawl_id", "page")
        .withColumns(columns)
        .drop("item")
    )


def get_latest_listing_records(pages: DataFrame) -> DataFrame:
    """Return the latest record for each station across all valid pages."""
    return keep_last(
        extract_listing_records(parse_listing(pages)).dropna(subset=["id"]),
        ["id"],
        LISTING_RECORD_ORDER,
    )


def pages_within_crawl(pages: DataFrame) -> DataFrame:
    """Return each crawl's parsed pages up to and including its first valid page that is not full."""
    return _drop_pages_after_last(materialize(parse_listing(pages)))


def parse_final_attempts(
    attempts: DataFrame,
    fetched_at: datetime,
    max_attempts: int = MAX_ATTEMPTS,
    item_schema: str = LISTING_ITEM_SCHEMA,
) -> DataFrame:
    """Replay recorded ``listing_attempts`` into parsed pages, with one crawl per area.

    Keeps the first valid attempt for each page, or the last attempt within ``max_attempts`` if none is valid.
    Failed pages do not end the crawl. Pages past the end of the listing are dropped.
    """
    eligible_attempts = attempts.filter(
        f"page >= 1 AND attempt BETWEEN 1 AND {max_attempts}"
    )
    parsed = parse_responses(
        eligible_attempts.withColumnRenamed("area_id", "crawl_id"), item_schema
    )
    ranked = parsed.withColumn(
        "rank", F.expr("struct(NOT good, if(good, attempt, -attempt))")
    )
    pages = _drop_pages_after_last(
        materialize(keep_first(ranked, ["crawl_id", "page"], ["rank"]))
    )
    return pages.withColumn("fetched_at", F.lit(fetched_at))


def select_final_pages(
    attempts: DataFrame, fetched_at: datetime, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the pages selected by ``parse_final_attempts`` with their raw bodies, as ``location_pages``."""
    pages = parse_final_attempts(
        attempts.withColumn("text", F.col("body")),
        fetched_at,
        max_attempts,
        "id string",
    )
    return pages.selectExpr(
        "crawl_id", "page", "page_size", "fetched_at", "status", "text AS body"
    )


def is_last_page() -> Column:
    """Return a predicate for the last page of a listing: a parsed page that is valid and not full."""
    return F.expr("good AND size(items) < page_size")


def _drop_pages_after_last(parsed: DataFrame) -> DataFrame:
    last_pages = (
        parsed.filter(is_last_page())
        .groupBy("crawl_id")
        .agg(F.min("page").alias("last_page"))
    )
    joined = parsed.join(prepare_lookup_table(last_pages), "crawl_id", "left")
    return joined.filter("page <= coalesce(last_page, page)").drop("last_page")


def skipped_pages(crawl_pages: DataFrame) -> DataFrame:
    """Return failed or missing page ranges (crawl_id, first_page, last_page), with ``reason`` and HTTP ``status``."""
    pages = with_bounded_window(
        materialize(crawl_pages.select("crawl_id", "page", "status", "good")),
        ["crawl_id"],
        ["page"],
        lambda window: {"previous": F.lag("page", default=0).over(window)},
        before=1,
    )
    failed = pages.filter("NOT good").selectExpr(
        "crawl_id",
        "page AS first_page",
        "page AS last_page",
        "'failed' AS reason",
        "status",
    )
    missing = pages.filter("page > previous + 1").selectExpr(
        "crawl_id",
        "previous + 1 AS first_page",
        "page - 1 AS last_page",
        "'missing' AS reason",
    )
    return failed.unionByName(missing, allowMissingColumns=True)
