"""Hourly interpolation of station values onto a regular latitude/longitude grid.

The set of reporting stations changes hourly, so each cell's nearest stations are computed per hour. A city-sized
grid has few cells, so a task can track the k nearest stations for every cell while scanning one hash bucket of an
hour's stations. Only those candidates pass to the next level, until each hour's stations fit in one task. Larger
grids use the general nearest-neighbour join. Both strategies are exact and give the same result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazegrid.functions.geo import WORLD, Box
from hazegrid.primitives.execution import materialize
from hazegrid.session import max_group_rows, shuffle_partitions
from hazegrid.spatial.neighbours import inverse_distance_mean, nearest_join

CELL = ["lat_idx", "lon_idx"]
NEIGHBOURS = 4

# Above this many cells, a brute-force scan of all station-cell pairs costs more than the tile join.
MAX_SCANNED_CELLS = 5000

# Cell-station pairs per batch of distance computations, sized to fit in the CPU cache.
_PAIRS_PER_STEP = 2**16


@dataclass(frozen=True)
class Grid:
    """A regular grid with cells at ``first_lat + step * lat_idx`` and ``first_lon + step * lon_idx``."""

    first_lat: float
    first_lon: float
    step: float
    rows: int
    columns: int

    @classmethod
    def covering(cls, box: Box, step: float) -> "Grid":
        """Create a grid that starts at the box's south-west corner and excludes its north and east edges."""
        extents = box.max_lat - box.min_lat, box.max_lon - box.min_lon
        rows, columns = (math.ceil(round(extent / step, 9)) for extent in extents)
        return cls(box.min_lat, box.min_lon, step, rows, columns)

    @property
    def size(self) -> int:
        """The number of cells."""
        return self.rows * self.columns

    def coordinates(self) -> dict[str, Column]:
        """Return ``lat`` and ``lon`` column expressions computed from the cell indices."""
        return {
            "lat": F.expr(f"{self.first_lat!r}d + {self.step!r}d * lat_idx"),
            "lon": F.expr(f"{self.first_lon!r}d + {self.step!r}d * lon_idx"),
        }

    def expand(self, rows: DataFrame) -> DataFrame:
        """Explode each input row into one row per cell, adding the cell's indices and coordinates."""
        exploded_df = rows.selectExpr(
            "*", f"explode(sequence(0, {self.rows - 1})) AS lat_idx"
        )
        repartitioned_df = exploded_df.repartition(
            shuffle_partitions(rows.sparkSession), *exploded_df.columns
        )
        cells = repartitioned_df.selectExpr(
            "*", f"explode(sequence(0, {self.columns - 1})) AS lon_idx"
        )
        return cells.withColumns(self.coordinates())


# The mapped part of the study area. Stations outside it still contribute to the interpolation.
CITY_GRID = Grid.covering(Box(76.5, 28.05, 78.0, 29.18), step=0.05)


def grid_points(grid_stations: DataFrame) -> DataFrame:
    """Return (location_id, lat, lon) for the stations with valid coordinates."""
    return grid_stations.filter(WORLD.contains("lat", "lon")).selectExpr(
        "id AS location_id", "lat", "lon"
    )


def cell_neighbours(
    values: DataFrame,
    grid_stations: DataFrame,
    by: Sequence[str],
    grid: Grid = CITY_GRID,
    k: int = NEIGHBOURS,
    fields: Sequence[str] = ("value",),
) -> DataFrame:
    """Find the ``neighbours`` for each group and cell: the k nearest stations that have a row in the group.

    ``values`` must have one row per group and station, with the ``by`` columns (such as the hour), ``location_id``
    and the ``fields`` to include in each neighbour struct. Stations without valid coordinates are ignored.
    """
    points = grid_points(grid_stations)
    candidates = values.join(points, "location_id").select(
        *by, "location_id", "lat", "lon", *fields
    )
    if grid.size > MAX_SCANNED_CELLS:
        candidates = materialize(candidates)
        cells = grid.expand(candidates.select(*by).distinct())
        return nearest_join(cells, candidates, k, by).select(*by, *CELL, "neighbours")

    def prune_candidates(stations: pa.Table) -> pa.Table:
        stations = stations.sort_by("location_id")
        return stations.take(np.unique(_nearest_per_cell(grid, stations, k)[0]))

    def build_neighbour_lists(stations: pa.Table) -> pa.Table:
        return _neighbour_lists(grid, stations.sort_by("location_id"), k, by, fields)

    spark = values.sparkSession
    max_pruned_rows = k * grid.size
    rows_per_task = max(max_group_rows(spark), 4 * max_pruned_rows)
    max_candidates, level = points.count(), 0
    while max_candidates > rows_per_task:
        num_buckets = math.ceil(max_candidates / rows_per_task)
        bucket = F.expr(f"pmod(xxhash64(location_id, {level}), {num_buckets})")
        candidates = candidates.groupBy(*by, bucket).applyInArrow(
            prune_candidates, candidates.schema
        )
        max_candidates = num_buckets * max_pruned_rows
        level = level + 1

    neighbour_type = candidates.selectExpr(
        "double(NULL) AS squared_distance", "location_id", *fields
    ).schema.simpleString()
    cell_fields = StructType.fromDDL(
        f"lat_idx int, lon_idx int, neighbours array<{neighbour_type}>"
    )
    schema = StructType([*candidates.select(*by).schema, *cell_fields])
    # The input is much smaller than the output, so repartition explicitly to stop AQE from coalescing partitions.
    return (
        candidates.repartition(shuffle_partitions(spark), *by)
        .groupBy(*by)
        .applyInArrow(build_neighbour_lists, schema)
    )


def interpolate(
    values: DataFrame,
    grid_stations: DataFrame,
    by: Sequence[str],
    grid: Grid = CITY_GRID,
    k: int = NEIGHBOURS,
    power: float = 2.0,
) -> DataFrame:
    """Compute the inverse-distance-weighted mean ``value`` of the k nearest stations for each group and cell."""
    cells = cell_neighbours(values, grid_stations, by, grid, k)
    return cells.select(*by, *CELL, inverse_distance_mean(k, power).alias("value"))


def _nearest_per_cell(
    grid: Grid, stations: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and squared distances of each cell's k nearest stations, breaking ties by lowest index."""
    k = min(k, len(stations))
    lat_diff_sq = (
        np.subtract.outer(
            grid.first_lat + grid.step * np.arange(grid.rows),
            stations["lat"].to_numpy(),
        )
        ** 2
    )
    lon_diff_sq = (
        np.subtract.outer(
            grid.first_lon + grid.step * np.arange(grid.columns),
            stations["lon"].to_numpy(),
        )
        ** 2
    )
    nearest = np.empty((grid.size, k), np.int64)
    distances = np.empty((grid.size, k))
    batch_size = max(1, _PAIRS_PER_STEP // len(stations))
    for start in range(0, grid.size, batch_size):
        cells = np.arange(start, min(start + batch_size, grid.size))
        sq_distances = (
            lat_diff_sq[cells // grid.columns] + lon_diff_sq[cells % grid.columns]
        )
        for rank in range(k):
            min_idx = sq_distances.argmin(axis=1)
            nearest[cells, rank], distances[cells, rank] = (
                min_idx,
                sq_distances[cells - start, min_idx],
            )
            sq_distances[cells - start, min_idx] = np.inf
    return nearest, distances


def _neighbour_lists(
    grid: Grid, stations: pa.Table, k: int, by: Sequence[str], fields: Sequence[str]
) -> pa.Table:
    nearest, distances = _nearest_per_cell(grid, stations, k)
    columns = {
        name: stations[name].take(nearest.ravel()).combine_chunks()
        for name in ("location_id", *fields)
    }
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), *columns.values()], ["squared_distance", *columns]
    )
    offsets = np.arange(grid.size + 1, dtype=np.int32) * nearest.shape[1]
    lat_idx, lon_idx = np.divmod(np.arange(grid.size, dtype=np.int32), grid.columns)
    group_keys = {name: pa.repeat(stations[name][0], grid.size) for name in by}
    neighbour_lists = pa.ListArray.from_arrays(offsets, neighbours)
    return pa.table(
        {
            **group_keys,
            "lat_idx": lat_idx,
            "lon_idx": lon_idx,
            "neighbours": neighbour_lists,
        }
    )
