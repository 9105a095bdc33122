"""Point-in-polygon joins against administrative regions, and pollution statistics per area.

Containment uses ray casting: a point is inside a ring if an eastward ray from it crosses an odd number of the
ring's edges. Edges are stored as rows and indexed by the narrow latitude strips they span, so each point is joined
only to the few edges that its ray can intersect. Neither side of the join has to fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_start
from hazegrid.operators.feed import SERIES_KEYS, readings, filter_usable_rows
from hazegrid.operators.stations import station_points
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.quantiles import Distribution
from hazegrid.spatial.grid import CELL, CITY_GRID, Grid
from hazegrid.spatial.mapping import pm25_grid

# Height and width of an index strip in degrees. These affect performance only.
_STRIP_HEIGHT = 0.05
_STRIP_WIDTH = 10.0


def describe_regions(regions: DataFrame) -> DataFrame:
    """Return each feature's polygon, hole and point counts and bounding box, plus the total feature count."""
    bounds = (
        f"array_{agg}(points.{axis}) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in ("lon", "lat")
    )
    return regions.selectExpr("*", "flatten(flatten(polygons)) AS points").selectExpr(
        "feature_id",
        "name",
        "geometry_type",
        "size(polygons) AS polygon_count",
        "aggregate(polygons, 0, (holes, rings) -> holes + greatest(size(rings) - 1, 0)) AS hole_count",
        "size(points) AS point_count",
        *bounds,
        f"{regions.count()}L AS feature_count",
    )


def locate_points(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the points inside any region, with the lowest matching ``feature_id`` and the ``match_count``.

    ``points`` must contain distinct rows with valid ``lat`` and ``lon``.
    """
    probes = points.selectExpr(
        "*", f"{_lat_strip('lat')} AS lat_strip", f"{_lon_strip('lon')} AS lon_strip"
    )
    crossings = probes.join(
        prepare_lookup_table(_indexed_edges(regions)), ["lat_strip", "lon_strip"]
    ).filter(
        """lon >= west AND (a.lat > lat) != (b.lat > lat)
           AND lon < a.lon + try_divide((lat - a.lat) * (b.lon - a.lon), b.lat - a.lat)"""
    )
    group_keys = [*points.columns, "feature_id", "polygon_no"]
    ring_matches = (
        crossings.groupBy(*group_keys, "ring_no").count().filter("count % 2 = 1")
    )
    polygon_matches = (
        ring_matches.groupBy(*group_keys)
        .agg(F.max("ring_no").alias("last_ring"))
        .filter("last_ring = 0")
    )
    return polygon_matches.groupBy(*points.columns).agg(
        F.min("feature_id").alias("feature_id"),
        F.expr("int(count(DISTINCT feature_id)) AS match_count"),
    )


def assign_stations(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Return every station with its region (null if unmatched) and the number of regions that contain it."""
    regions = materialize(regions)
    matched = with_region_name(
        locate_points(station_points(stations), regions), regions
    )
    return (
        stations.selectExpr("id AS location_id")
        .join(matched, "location_id", "left")
        .selectExpr(
            "location_id",
            "feature_id",
            "region_name",
            "coalesce(match_count, 0) AS match_count",
        )
    )


def pooled_statistics(
    feed: DataFrame,
    station_areas: DataFrame,
    area_column: str,
    parameters: tuple[str, ...] = (),
) -> DataFrame:
    """Compute the mean, exact median, standard deviation, and reading and station counts per area and parameter.

    ``station_areas`` maps each ``location_id`` to a single area, stored in ``area_column``.
    """
    station_areas = prepare_lookup_table(
        station_areas.select("location_id", area_column)
    )
    group_keys = [area_column, "parameter"]
    distribution = Distribution(
        readings(feed, parameters).join(station_areas, "location_id"),
        "value",
        group_keys,
    )
    series = filter_usable_rows(feed, parameters).select(*SERIES_KEYS).distinct()
    station_counts = (
        series.join(station_areas, "location_id")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("station_count"))
    )
    return (
        distribution.describe_with_spread({"median_value": 0.5})
        .join(station_counts, group_keys)
        .selectExpr(
            *group_keys,
            "mean_value",
            "median_value",
            "stddev_value",
            "value_count AS reading_count",
            "station_count",
        )
    )


def region_statistics(
    feed: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute summary statistics per region and parameter from the stations inside each region."""
    regions = materialize(regions)
    statistics = pooled_statistics(
        feed, locate_points(station_points(stations), regions), "feature_id"
    )
    first_columns = ["feature_id", "parameter", "region_name"]
    return with_region_name(statistics, regions).selectExpr(
        *first_columns, f"* EXCEPT ({', '.join(first_columns)})"
    )


def region_grid_means(
    feed: DataFrame,
    grid_stations: DataFrame,
    regions: DataFrame,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Aggregate daily PM2.5 over each region's grid cells, which weights by area rather than station density."""
    cells = locate_points(
        grid.expand(regions.sparkSession.range(1).drop("id")), regions
    ).select(*CELL, "feature_id")
    return (
        pm25_grid(feed, grid_stations, grid)
        .join(prepare_lookup_table(cells), CELL)
        .groupBy("feature_id", F.to_date(hour_start()).alias("day"))
        .agg(
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            F.count("*").alias("cell_hours"),
        )
    )


def explode_rings(regions: DataFrame) -> DataFrame:
    """Explode regions into (feature_id, polygon_no, ring_no, ring) rows. Ring 0 is a polygon's exterior ring."""
    polygons = regions.selectExpr(
        "feature_id", "posexplode(polygons) AS (polygon_no, rings)"
    )
    return polygons.selectExpr(
        "feature_id", "polygon_no", "posexplode(rings) AS (ring_no, ring)"
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode each ``ring`` into edges from ``a`` to ``b``, including the closing edge."""
    vertices = rings.selectExpr(
        "*", "ring AS a", "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)) AS b"
    )
    return vertices.selectExpr("* EXCEPT (ring, a, b)", "inline(arrays_zip(a, b))")


def with_region_name(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region_name`` by joining on ``feature_id``."""
    return df.join(
        regions.selectExpr("feature_id", "name AS region_name"), "feature_id"
    )


def _lat_strip(lat: str) -> str:
    return f"floor(least(greatest({lat}, -90), 90) / {_STRIP_HEIGHT}d)"


def _lon_strip(lon: str) -> str:
    return f"floor(least(greatest({lon}, -180), 180) / {_STRIP_WIDTH}d)"


def _indexed_edges(regions: DataFrame) -> DataFrame:
    """Replicate each edge (``a``, ``b``) to every strip from which a ray inside its ring's bounds can intersect it."""
    rings = explode_rings(regions).filter(
        "forall(ring, point -> point.lat IS NOT NULL AND point.lon IS NOT NULL)"
    )
    edges = explode_edges(rings.withColumn("west", F.array_min("ring.lon")))
    south = _lat_strip("least(a.lat, b.lat)")
    north = _lat_strip("greatest(a.lat, b.lat)")
    west = _lon_strip("west")
    east = _lon_strip("greatest(a.lon, b.lon)")
    return (
        edges.filter("a.lat != b.lat")
        .selectExpr("*", f"explode(sequence({south}, {north})) AS lat_strip")
        .selectExpr("*", f"explode(sequence({west}, {east})) AS lon_strip")
    )
