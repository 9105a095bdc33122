"""Flatten responses from the per-station latest readings endpoint into raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import is_empty, to_id
from hazegrid.functions.json_fields import (
    is_json_object,
    json_cell,
    json_member,
    json_text,
)
from hazegrid.primitives.execution import prepare_lookup_table, with_columns_once
from hazegrid.sources.raw import RAW_COLUMNS, SERVICE_COLUMNS
from hazegrid.sources.responses import explode_items, parse_responses

# ``datetime`` and ``parameter`` can be either JSON objects or plain strings.
_VALIDATED_FIELDS = "datetime variant, value variant"
_READING_FIELDS = f"{_VALIDATED_FIELDS}, sensorId string, sensorsId string"
POLL_ITEM_SCHEMA = f"""
    {_READING_FIELDS}, id string, locationId string, locationsId string, sensorName variant,
    parameter variant, units variant, coordinates struct<latitude string, longitude string>,
    country struct<code variant, name variant>, isMobile string, isMonitor string"""

ITEM_ORDER = ("response_id", "position")

# Possible validation results for an item, in order of precedence.
VERDICTS = ("no_value", "no_time", "no_station", "valid_items")


def _coalesce_id(preferred: str, fallback: str) -> Column:
    """Coalesce the service's two spellings of an ID field. A preferred value of 0 means "not set"."""
    return F.coalesce(F.nullifzero(to_id(preferred)), to_id(fallback))


def _utc_text(datetime: Column | str) -> Column:
    return json_text(F.coalesce(json_member(datetime, "utc"), datetime))


def _validate_item(value: Column, utc_text: Column) -> Column:
    """Check only that required fields are present. Malformed values pass and become null when cast."""
    return (
        F.when(F.isnull(value), "no_value")
        .when(is_empty(utc_text), "no_time")
        .when(F.col("location_id") == 0, "no_station")
        .otherwise("valid_items")
    )


def _reading_fields() -> dict[str, Column]:
    """Return expressions for an item's sensor ID, timestamp and value, covering all of the service's formats."""
    return {
        "sensor_id": _coalesce_id("item.sensorId", "item.sensorsId"),
        "datetime_utc": _utc_text("item.datetime"),
        "value": json_cell("item.value"),
    }


def _descriptive_fields() -> dict[str, Column]:
    """Return expressions for the raw metadata columns, assuming ``datetime`` and ``parameter`` are objects."""
    return {
        "datetime_local": json_text(json_member("item.datetime", "local")),
        "parameter": json_text(json_member("item.parameter", "name")),
        "parameter_display": json_text(json_member("item.parameter", "displayName")),
        "units": json_text(json_member("item.parameter", "units")),
        "coordinates_latitude": F.col("item.coordinates.latitude"),
        "coordinates_longitude": F.col("item.coordinates.longitude"),
        "country_code": json_text("item.country.code"),
        "country_name": json_text("item.country.name"),
        "is_mobile": F.col("item.isMobile"),
        "is_monitor": F.col("item.isMonitor"),
    }


def join_polls_to_stations(polls: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner-join polls to the station catalogue to add ``location_name``."""
    station_names = stations.selectExpr(
        "id AS location_id", "coalesce(name, 'Unknown') AS location_name"
    )
    return polls.join(prepare_lookup_table(station_names), "location_id")


def validate_poll_items(enriched_polls: DataFrame) -> DataFrame:
    """Return all items as untyped raw rows attributed to the polled station, with a validation ``verdict``.

    A failed response yields a single row with the verdict ``failed``.
    """
    parsed = parse_responses(enriched_polls, POLL_ITEM_SCHEMA).withColumn(
        "items", F.expr("if(good, items, array(NULL))")
    )
    items = explode_items(parsed, "response_id", "location_id", "location_name", "good")
    verdict = F.when(
        F.col("good"), _validate_item(F.col("value"), F.col("datetime_utc"))
    ).otherwise("failed")
    fields = _descriptive_fields()
    fields |= {
        "parameter": F.coalesce(fields["parameter"], json_text("item.parameter")),
        "units": F.when(is_json_object("item.parameter"), fields["units"]).otherwise(
            json_text("item.units")
        ),
        "measurement_id": F.col("item.id"),
        "sensor_name": json_text("item.sensorName"),
    }
    readings = with_columns_once(items, _reading_fields()).withColumns(fields)
    return readings.select(*ITEM_ORDER, *SERVICE_COLUMNS, verdict.alias("verdict"))


def extract_unvalidated_rows(enriched_polls: DataFrame) -> DataFrame:
    """Return all items as untyped raw rows, using each item's own location ID.

    Plain-string ``datetime`` and ``parameter`` fields are ignored.
    """
    responses = enriched_polls.dropDuplicates(["response_id"])
    items = explode_items(
        parse_responses(responses, POLL_ITEM_SCHEMA), "response_id", "location_name"
    )
    fields = _descriptive_fields() | {
        "location_id": _coalesce_id("item.locationId", "item.locationsId"),
        "sensor_id": F.col("item.sensorsId"),
        "datetime_utc": json_text(json_member("item.datetime", "utc")),
        "value": json_cell("item.value"),
    }
    return items.withColumns(fields).select(*ITEM_ORDER, *RAW_COLUMNS)


def parse_minimal_polls(polls: DataFrame) -> DataFrame:
    """Parse poll bodies into ``good`` and ``items``, reading only the sensor ID, timestamp and value."""
    return parse_responses(polls, _READING_FIELDS)


def extract_poll_readings(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode items into untyped (location_id, sensor_id, datetime_utc, value) rows, retaining ``keep_cols``."""
    return (
        explode_items(parsed, "location_id", *keep_cols)
        .withColumns(_reading_fields())
        .drop("position", "item")
    )


def validation_counts(polls: DataFrame) -> DataFrame:
    """Count total responses, failed responses and items by verdict for each polled station."""
    verdicts = F.transform(
        "items",
        lambda item: _validate_item(
            json_cell(item["value"]), _utc_text(item["datetime"])
        ),
    )
    validated = with_columns_once(
        parse_responses(polls, _VALIDATED_FIELDS), {"items": verdicts}
    )
    count_exprs = (
        f"size(items) - size(array_remove(items, '{verdict}')) AS {verdict}"
        for verdict in VERDICTS
    )
    # Deduplicate after counting: duplicate responses yield identical rows, which are cheaper to shuffle than bodies.
    responses = validated.selectExpr(
        "response_id", "location_id", "good", *count_exprs
    ).distinct()
    return responses.groupBy("location_id").agg(
        F.count("*").alias("response_count"),
        F.expr("count_if(NOT good) AS failed_responses"),
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS),
    )
