"""Read and parse region boundaries from GeoJSON."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.functions.cells import to_number, trimmed
from hazegrid.functions.json_fields import json_object, json_text
from hazegrid.primitives.execution import materialize, with_columns_once
from hazegrid.primitives.ordered import with_row_number
from hazegrid.sources.csv_records import (
    DamagedFileError,
    list_files,
    read_numbered_lines,
)

NAME_PROPERTY = "ST_NM"

# File extensions for newline-delimited GeoJSON (one feature per line).
_LINE_FORMATS = ("geojsonl", "ndjson", "jsonl")

_COLLECTION_SCHEMA = "features array<string>, _corrupt_record string"
_RINGS_SCHEMA = "array<array<array<string>>>"


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files as a ``boundaries`` table, with zero-based feature IDs ordered by file path and position.

    Each feature collection is read by a single task. For large inputs, use newline-delimited files
    (``.geojsonl``, ``.ndjson`` or ``.jsonl``), which are splittable. A file that is truncated or does not match
    its extension's format raises ``DamagedFileError`` with the file path. Spark skips zero-byte files.
    """
    is_line_delimited = F.substring_index("file_path", ".", -1).isin(*_LINE_FORMATS)
    files = spark.read.json(
        path, _COLLECTION_SCHEMA, multiLine=True, recursiveFileLookup=True
    ).select("_metadata.*", "*")
    is_corrupt = F.isnull("features") | F.isnotnull("_corrupt_record")
    records = files.filter(~is_line_delimited).select(
        "file_path", is_corrupt, F.posexplode_outer("features")
    )
    if not list_files(spark, path).filter(is_line_delimited).isEmpty():
        lines = read_numbered_lines(
            spark, path, f"*.{{{','.join(_LINE_FORMATS)}}}"
        ).filter(F.col("line").rlike(r"\S"))
        is_corrupt = F.isnull(json_object("line", "type variant"))
        records = records.union(
            lines.select("file_path", is_corrupt, "line_no", trimmed("line"))
        )
    records = materialize(records.toDF("file_path", "damaged", "place", "feature"))
    if corrupt_record := records.filter("damaged").first():
        raise DamagedFileError(
            f"{corrupt_record.file_path} is cut short or is not GeoJSON."
        )
    features = with_row_number(
        records.filter(F.col("feature").startswith("{")), ["file_path", "place"]
    )
    return features.selectExpr("position - 1 AS feature_id", "feature")


def parse_regions(
    boundaries: DataFrame, name_property: str = NAME_PROPERTY
) -> DataFrame:
    """Parse each feature into a row of (feature_id, name, geometry_type, polygons).

    ``polygons`` is a nested array of polygons, their rings (exterior first) and each ring's (lon, lat) points.
    A Polygon yields a single-element array; non-polygon geometries yield an empty array.
    """
    schema = f"properties struct<`{name_property}` variant>, geometry struct<type variant, coordinates variant>"
    features = with_columns_once(
        boundaries, {"feature": json_object("feature", schema)}
    ).select(
        "feature_id",
        json_text(f"feature.properties.`{name_property}`").alias("name"),
        json_text("feature.geometry.type").alias("geometry_type"),
        "feature.geometry.coordinates",
    )
    raw_polygons = F.expr(
        f"""coalesce(CASE geometry_type
        WHEN 'Polygon' THEN array_compact(array(try_variant_get(coordinates, '$', '{_RINGS_SCHEMA}')))
        WHEN 'MultiPolygon' THEN try_variant_get(coordinates, '$', 'array<{_RINGS_SCHEMA}>') END, array())"""
    )

    def transform_or_empty(array: Column, func: Callable[[Column], Column]) -> Column:
        return F.transform(F.coalesce(array, F.array()), func)

    def parse_point(pair: Column) -> Column:
        return F.struct(
            to_number(F.get(pair, 0)).alias("lon"),
            to_number(F.get(pair, 1)).alias("lat"),
        )

    polygons = transform_or_empty(
        raw_polygons,
        lambda rings: transform_or_empty(
            rings, lambda ring: transform_or_empty(ring, parse_point)
        ),
    )
    return features.select(
        "feature_id", "name", "geometry_type", polygons.alias("polygons")
    )
