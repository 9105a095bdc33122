"""Clustering of co-located stations into sites.

Stations are binned into squares small enough that any two in the same square are within the link distance. The
connected components graph then needs one node per square rather than one edge per station pair, regardless of
how dense a site is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.geo import bounding_box, nearest_in_box, squared_distance
from hazegrid.operators.stations import station_points
from hazegrid.primitives.components import connected_components
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.spatial.neighbours import nearest_join

# About 50 metres, in degrees.
LINK_DISTANCE = 0.0005

# Ratio of square side to link distance. Keeps the diagonal below that distance, and links span at most two squares.
_SQUARE_SIDE_RATIO = 0.7

_SQUARE_KEY = ["row", "column"]
_PAIR_KEY = ["a", "b"]


def colocated_stations(
    stations: DataFrame, link_distance: float = LINK_DISTANCE
) -> DataFrame:
    """Group stations with valid coordinates into sites by single-linkage clustering within ``link_distance``.

    ``site_id`` is the site's lowest station id and ``site_size`` is its station count.
    """
    side = _SQUARE_SIDE_RATIO * link_distance
    points = station_points(stations).selectExpr(
        "*", f"floor(lat / {side}d) AS row", f"floor(lon / {side}d) AS column"
    )
    squares = materialize(
        points.groupBy(*_SQUARE_KEY).agg(
            F.min("location_id").alias("node"),
            F.count("*").alias("size"),
            bounding_box().alias("box"),
        )
    )
    components = connected_components(
        _find_linked_squares(
            _find_link_candidates(points, squares, link_distance), link_distance
        )
    )
    labelled = squares.join(components, "node", "left").withColumn(
        "site", F.coalesce("component", "node")
    )
    labelled = materialize(labelled.drop("box"))
    sites = labelled.groupBy("site").agg(
        F.min("node").alias("site_id"), F.sum("size").alias("site_size")
    )
    members = points.join(labelled, _SQUARE_KEY)
    return members.join(prepare_lookup_table(sites), "site").select(
        "location_id", "site_id", "site_size"
    )


def _find_link_candidates(
    points: DataFrame, squares: DataFrame, link_distance: float
) -> DataFrame:
    """Return points in square ``a`` whose ``gap`` to the bounding box of ``b``'s stations is within link distance."""
    square_pairs = (
        squares.selectExpr(
            "node AS b",
            "box",
            "column AS middle",
            "explode(sequence(row - 2, row + 2)) AS row",
        )
        .selectExpr(
            "b", "box", "row", "explode(sequence(middle - 2, middle + 2)) AS column"
        )
        .join(squares.selectExpr(*_SQUARE_KEY, "node AS a"), _SQUARE_KEY)
        .filter("a != b")
    )
    distinct_points = points.groupBy(*_SQUARE_KEY, "lat", "lon").agg(
        F.min("location_id").alias("location_id")
    )
    candidates = distinct_points.join(
        prepare_lookup_table(square_pairs), _SQUARE_KEY
    ).withColumn("gap", F.sqrt(squared_distance(*nearest_in_box())))
    return materialize(
        candidates.filter(F.col("gap") <= link_distance).drop(*_SQUARE_KEY, "box")
    )


def _find_linked_squares(candidates: DataFrame, link_distance: float) -> DataFrame:
    """Return the square pairs (a, b) connected by at least one pair of stations within ``link_distance``."""
    left = candidates.filter("a < b").select(*_PAIR_KEY, "lat", "lon")
    right = candidates.filter("a > b").selectExpr(
        "b AS a", "a AS b", "location_id", "lat", "lon", "gap"
    )

    # Fast path: checking only b's closest station to a's bounding box resolves most pairs, especially dense ones.
    closest = right.groupBy(*_PAIR_KEY).agg(
        F.min_by(F.struct("lat", "lon"), "gap").alias("best")
    )
    distance = F.sqrt(squared_distance(F.col("best.lat"), F.col("best.lon")))
    first_pass = left.join(prepare_lookup_table(closest), _PAIR_KEY).groupBy(*_PAIR_KEY)
    first_pass = materialize(
        first_pass.agg((F.min(distance) <= link_distance).alias("linked"))
    )
    linked = first_pass.filter("linked").select(*_PAIR_KEY)
    unresolved = first_pass.filter("NOT linked")
    if unresolved.isEmpty():
        return linked
    nearest = nearest_join(
        *(df.join(unresolved, _PAIR_KEY, "left_semi") for df in (left, right)),
        k=1,
        by=_PAIR_KEY,
    )
    return linked.union(
        nearest.filter(
            f"sqrt(neighbours[0].squared_distance) <= {link_distance!r}d"
        ).select(*_PAIR_KEY)
    )
