"""Parse paginated responses from the per-parameter latest readings endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import to_id, to_number, to_time
from hazegrid.functions.geo import Box
from hazegrid.functions.json_fields import json_text
from hazegrid.functions.vocabulary import pollutant_name
from hazegrid.primitives.execution import with_columns_once
from hazegrid.sources.responses import explode_items, parse_responses

LATEST_ITEM_SCHEMA = """
    datetime struct<utc string, local variant>, value string,
    coordinates struct<latitude string, longitude string>, sensorsId string, locationsId string"""

ITEM_ORDER = ("poll_id", "page", "position")


def parse_latest(pages: DataFrame, pollutants: dict[str, int]) -> DataFrame:
    """Parse page bodies into ``good`` and ``items``, and set the ``parameter`` name for the given pollutants."""
    named_pages = pages.withColumn(
        "parameter", pollutant_name(F.col("parameter_id"), pollutants)
    )
    return parse_responses(named_pages, LATEST_ITEM_SCHEMA)


def extract_readings_in_box(parsed: DataFrame, bbox: Box) -> DataFrame:
    """Return typed readings of the selected pollutants within the bounding box."""
    items = explode_items(
        parsed.dropna(subset=["parameter"]), "poll_id", "page", "polled_at", "parameter"
    )
    fields = {
        "datetime_utc": to_time("item.datetime.utc"),
        "datetime_local": json_text("item.datetime.local"),
        "value": to_number("item.value"),
        "lat": to_number("item.coordinates.latitude"),
        "lon": to_number("item.coordinates.longitude"),
        "sensor_id": to_id("item.sensorsId"),
        "location_id": to_id("item.locationsId"),
    }
    readings = with_columns_once(items, fields).filter(bbox.contains("lat", "lon"))
    return readings.select(*ITEM_ORDER, "polled_at", "parameter", *fields)
