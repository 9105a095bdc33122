"""Coordinate and distance helpers. Latitude and longitude are treated as planar coordinates, in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Box(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def contains(self, lat: str, lon: str) -> Column:
        """Check whether the point in the given columns is inside the box; null if a coordinate is missing."""
        return F.col(lat).between(self.min_lat, self.max_lat) & F.col(lon).between(
            self.min_lon, self.max_lon
        )


WORLD = Box(-180.0, -90.0, 180.0, 90.0)

# Default metropolitan area for snapshots and histories.
STUDY_AREA = Box(76.5, 28.05, 78.29, 29.18)


def has_invalid_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """Check whether either coordinate is non-null and out of range. Never returns null."""
    return F.coalesce((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit(False))


def squared_distance(other_lat: Column | float, other_lon: Column | float) -> Column:
    """Return the squared Euclidean distance from a row's ``lat`` and ``lon`` to another point."""
    delta_lat = F.col("lat") - other_lat
    delta_lon = F.col("lon") - other_lon
    return delta_lat * delta_lat + delta_lon * delta_lon


def bounding_box() -> Column:
    """Return an aggregate expression for the bounding box of a group's ``lat`` and ``lon``."""
    return F.expr(
        "struct(min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon)"
    )


def nearest_in_box() -> list[Column]:
    """Return the latitude and longitude of the point in a row's ``box`` nearest to its ``lat`` and ``lon``."""
    return [
        F.expr(f"least(greatest({axis}, box.min_{axis}), box.max_{axis})")
        for axis in ("lat", "lon")
    ]


def farthest_in_box() -> list[Column]:
    """Return the latitude and longitude of the corner of a row's ``box`` farthest from its ``lat`` and ``lon``."""
    bounds = [(axis, f"box.min_{axis}", f"box.max_{axis}") for axis in ("lat", "lon")]
    return [
        F.expr(f"if({axis} - {low} > {high} - {axis}, {low}, {high})")
        for axis, low, high in bounds
    ]


def z_order(lat: str, lon: str) -> Column:
    """Return the point's Z-order (Morton) code. Points with similar codes are usually close in space."""

    def spread_bits(coordinate: str) -> str:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
        return f"bigint(conv(bin(floor(({coordinate} + 180) * {2**22})), 4, 10))"

    return F.expr(f"2 * {spread_bits(lat)} + {spread_bits(lon)}")
