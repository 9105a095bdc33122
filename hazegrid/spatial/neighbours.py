"""An exact k-nearest-neighbour join for any number of targets and stations, implemented with equi-joins.

1. Sort targets and stations along a Z-order curve. The stations adjacent to a target on the curve are not
   necessarily its nearest, but the k-th closest of them gives an upper bound on the search radius.
2. Choose a square tile size close to that radius for each target, and join the target to the stations in the few
   tiles covering its search circle. Tiles are therefore small in dense areas and large in sparse ones.
3. Subdivide skewed tiles (many targets and many stations, e.g. when a town's nearest stations are in a distant
   city) before joining, and match each target only to the child tiles that can still contain a neighbour.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.geo import (
    bounding_box,
    farthest_in_box,
    nearest_in_box,
    squared_distance,
    z_order,
)
from hazegrid.primitives.dedup import keep_first_n
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.ordered import materialize_grouped, with_running_sum
from hazegrid.session import max_group_rows

# Avoids division by zero in the weight when a station has the same coordinates as a target.
WEIGHT_GUARD = 1e-12

# Padding added to search radii, in degrees, so rounding errors cannot exclude a station on a tile boundary.
_RADIUS_MARGIN = 1e-7

# Tile size, in degrees, at which subdivision stops. Keeps tile indices within 64 bits.
_SMALLEST_TILE = 1e-12

# Sort-merge join key. The hash, which includes the group columns, comes first and resolves nearly all comparisons.
_TILE = ["tile_hash", "tile_size", "lat_tile", "lon_tile"]


def nearest_join(
    targets: DataFrame, stations: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``neighbours`` array to each target: the k nearest stations that match it on the ``by`` columns.

    Both inputs must have valid ``lat`` and ``lon``, and stations must have a ``location_id``. Each neighbour is a
    struct of squared_distance, location_id and the station's other columns. Neighbours are sorted by ascending
    distance, with ties broken by lowest id. Targets with no matching station are dropped.
    """
    point_key = ["lat", "lon", *by]
    payload_cols = [
        name for name in stations.columns if name not in ("location_id", *point_key)
    ]
    # Co-located targets need only one search, and only the k lowest ids among co-located stations can be neighbours.
    eligible_stations = keep_first_n(stations, point_key, ["location_id"], k)
    station_rows = eligible_stations.select(
        *point_key, F.struct("location_id", *payload_cols).alias("station")
    )
    combined = station_rows.unionByName(
        targets.select(*point_key).distinct(), allowMissingColumns=True
    )
    points, group = materialize_grouped(
        combined.withColumn("curve", z_order("lat", "lon")), by
    )

    circles = materialize(
        _search_circles(points, group, k).withColumn(
            "circle", F.monotonically_increasing_id()
        )
    )
    # Safe to collect: tile sizes are powers of four between the margin and the size of the globe, so at most 17.
    sizes = F.lit(
        [row.tile_size for row in circles.select("tile_size").distinct().collect()]
    ).cast("array<double>")
    stations_by_size = points.filter("station IS NOT NULL").withColumn(
        "tile_size", F.explode(sizes)
    )
    candidates = _find_candidate_neighbours(
        _explode_to_tiles(circles, group), _with_tile(stations_by_size, group), group, k
    )

    nearest = keep_first_n(
        candidates,
        ["circle"],
        ["neighbour.squared_distance", "neighbour.location_id"],
        k,
    )
    neighbours = nearest.groupBy("circle").agg(
        F.sort_array(F.collect_list("neighbour")).alias("neighbours")
    )
    return targets.join(circles.join(neighbours, "circle"), point_key).select(
        *targets.columns, "neighbours"
    )


def inverse_distance_mean(k: int, power: float = 2.0) -> Column:
    """Return the inverse-distance-weighted mean ``value`` of the first k ``neighbours``, or null if there are none."""
    weights, weighted_values = [], []
    for neighbour in (f"get(neighbours, {index})" for index in range(k)):
        weight = (
            f"1 / (pow({neighbour}.squared_distance, {power / 2}d) + {WEIGHT_GUARD})"
        )
        weights.append(f"coalesce({weight}, 0)")
        weighted_values.append(f"coalesce({weight} * {neighbour}.value, 0)")
    return F.expr(f"try_divide({' + '.join(weighted_values)}, {' + '.join(weights)})")


def _search_circles(points: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Compute each target's ``reach`` (a squared distance that covers k stations), ``radius`` and ``tile_size``."""
    ranked = with_running_sum(
        points, group, ["curve", "lat", "lon"], F.expr("int(station IS NOT NULL)")
    )
    ranked = materialize(
        ranked.select(
            *group, "lat", "lon", F.isnull("station").alias("is_target"), "sum_before"
        )
    )
    # Windows of 4 * k stations overlap by half, so one of them has at least k stations on each side of a target.
    station_windows = (
        ranked.filter("NOT is_target")
        .selectExpr(
            "*",
            f"explode(array(sum_before div {2 * k}, sum_before div {2 * k} + 1)) AS stretch",
        )
        .groupBy(*group, "stretch")
        .agg(F.collect_list(F.struct("lat", "lon")).alias("beside"))
    )
    targets = ranked.filter("is_target").withColumn(
        "stretch", F.expr(f"(sum_before + {k}) div {2 * k}")
    )
    distances = F.sort_array(
        F.transform(
            "beside", lambda station: squared_distance(station["lat"], station["lon"])
        )
    )
    return (
        targets.join(
            prepare_lookup_table(station_windows, entries=F.size("beside")),
            [*group, "stretch"],
        )
        .select(
            *group, "lat", "lon", F.array_max(F.slice(distances, 1, k)).alias("reach")
        )
        .selectExpr("*", f"sqrt(reach) + {_RADIUS_MARGIN} AS radius")
        .selectExpr("*", "pow(4, ceil(log(4, radius))) AS tile_size")
    )


def _explode_to_tiles(circles: DataFrame, group: Sequence[str]) -> DataFrame:
    """Explode each search circle into one row per tile that overlaps its bounding box."""
    for axis in ("lat", "lon"):
        tile_range = f"sequence(floor(({axis} - radius) / tile_size), floor(({axis} + radius) / tile_size))"
        circles = circles.withColumn(f"{axis}_tile", F.explode(F.expr(tile_range)))
    return circles.drop("radius").withColumn(
        "tile_hash", F.xxhash64(*group, *_TILE[1:])
    )


def _with_tile(stations: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the indices and hash of the tile containing each station, using the row's ``tile_size``."""
    tiled = stations.withColumns(
        {
            f"{axis}_tile": F.expr(f"floor({axis} / tile_size)")
            for axis in ("lat", "lon")
        }
    )
    return tiled.withColumn("tile_hash", F.xxhash64(*group, *_TILE[1:]))


def _find_candidate_neighbours(
    probes: DataFrame, stations: DataFrame, group: Sequence[str], k: int
) -> DataFrame:
    """Return (circle, neighbour) rows for candidate stations within each search circle, including its k nearest."""
    tile = [*_TILE, *group]
    skewed_tiles = _find_skewed_tiles(probes, stations, tile, k)
    if skewed_tiles is None:
        return _pairs(probes, stations, tile)

    skewed_stations = stations.join(skewed_tiles, tile, "left_semi").withColumn(
        "parent", F.struct(*tile)
    )
    retiled = materialize(
        _with_tile(
            skewed_stations.withColumn("tile_size", F.expr("tile_size / 4")), group
        )
    )
    child_tiles = materialize(
        retiled.groupBy("parent", *tile).agg(
            F.count("*").alias("count"), bounding_box().alias("box")
        )
    )
    # A child tile with at least k stations caps the reach at its box's farthest corner; prune the tiles beyond that.
    bound = F.min(
        F.when(F.col("count") >= k, squared_distance(*farthest_in_box()))
    ).over(Window.partitionBy("circle"))
    pruned_probes = (
        probes.select("circle", "lat", "lon", "reach", F.struct(*tile).alias("parent"))
        .join(child_tiles, "parent")
        .withColumn("reach", F.least("reach", bound))
        .filter(squared_distance(*nearest_in_box()) <= F.col("reach"))
    )
    child_candidates = _find_candidate_neighbours(
        materialize(pruned_probes.select(*probes.columns)), retiled, group, k
    )
    return _pairs(probes.join(skewed_tiles, tile, "left_anti"), stations, tile).union(
        child_candidates
    )


def _find_skewed_tiles(
    probes: DataFrame, stations: DataFrame, tile: list[str], k: int
) -> DataFrame | None:
    """Return the tiles whose probe and station counts both exceed the skew threshold, or None if there are none.

    All other tiles produce a linear number of pairs.
    """
    skew_condition = (
        f"count > {max(k, math.isqrt(max_group_rows(probes.sparkSession)))}"
    )
    hot_probe_tiles = materialize(
        probes.filter(f"tile_size > {_SMALLEST_TILE}")
        .groupBy(*tile)
        .count()
        .filter(skew_condition)
    )
    if hot_probe_tiles.isEmpty():
        return None
    skewed_tiles = materialize(
        stations.join(hot_probe_tiles, tile, "left_semi")
        .groupBy(*tile)
        .count()
        .filter(skew_condition)
    )
    return None if skewed_tiles.isEmpty() else skewed_tiles


def _pairs(probes: DataFrame, stations: DataFrame, tile: list[str]) -> DataFrame:
    aliased_stations = stations.selectExpr(
        *tile, "lat AS station_lat", "lon AS station_lon", "station"
    )
    return (
        probes.join(aliased_stations.hint("merge"), tile)
        .withColumn(
            "squared_distance",
            squared_distance(F.col("station_lat"), F.col("station_lon")),
        )
        .filter("squared_distance <= reach")
        .selectExpr("circle", "struct(squared_distance, station.*) AS neighbour")
    )
