"""Hotspot detection: spatiotemporal connected components of grid cells above a threshold."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_start
from hazegrid.functions.index_proxy import HIGH_PM25, exceeds_threshold
from hazegrid.primitives.components import connected_components, min_component_labels
from hazegrid.primitives.execution import materialize
from hazegrid.spatial.grid import CELL

# Chunk size along each axis, in hours and cells. Each chunk is labelled by a single task.
CHUNK_SHAPE = {"hour": 24, "lat_idx": 64, "lon_idx": 64}


def hotspots(
    cells: DataFrame, threshold: float = HIGH_PM25, brick: dict[str, int] = CHUNK_SHAPE
) -> DataFrame:
    """Return one row per hotspot in an hourly grid (hour, lat_idx, lon_idx, value), keyed by its first cell.

    Cells above the threshold are adjacent if they differ by one step along exactly one axis. Chunks of shape ``brick``
    are labelled independently, then local components (patches) are merged across boundaries as a much smaller graph.
    """
    exceedances = materialize(
        cells.filter(exceeds_threshold("value", threshold)).withColumn(
            "patch", F.monotonically_increasing_id()
        )
    )
    chunks = exceedances.groupBy(
        *(
            F.expr(f"floor({axis} / {size}) AS {axis}_brick")
            for axis, size in brick.items()
        )
    )
    patches = materialize(
        chunks.applyInArrow(
            lambda table: _label_chunk(table, brick), exceedances.schema
        )
    )
    components = connected_components(
        _find_adjacent_patches(patches, brick)
    ).withColumnRenamed("node", "patch")

    cell_stats = patches.groupBy("patch", *CELL).agg(
        F.min("hour").alias("hour"),
        F.max("hour").alias("last_hour"),
        F.count("*").alias("cell_hours"),
        F.max("value").alias("peak_value"),
    )
    hotspot_stats = (
        cell_stats.join(components, "patch", "left")
        .groupBy(F.coalesce("component", "patch"))
        .agg(
            F.min(F.struct("hour", *CELL)).alias("first"),
            F.max("last_hour").alias("last_hour"),
            F.sum("cell_hours").alias("cell_hours"),
            F.count_distinct(*CELL).alias("cell_count"),
            F.max("peak_value").alias("peak_value"),
        )
    )
    return hotspot_stats.select(
        hour_start("first.hour").alias("first_hour"),
        "first.lat_idx",
        "first.lon_idx",
        hour_start("last_hour").alias("last_hour"),
        "cell_hours",
        "cell_count",
        "peak_value",
    )


def _label_chunk(cells: pa.Table, brick: dict[str, int]) -> pa.Table:
    """Assign the same ``patch`` label to cells that are connected within a chunk."""
    row_indices = np.full(tuple(brick.values()), -1)
    row_indices[
        tuple(cells[axis].to_numpy() % size for axis, size in brick.items())
    ] = np.arange(len(cells))
    axis_views = [np.moveaxis(row_indices, axis, 0) for axis in range(row_indices.ndim)]
    src = np.concatenate([view[:-1].ravel() for view in axis_views])
    dst = np.concatenate([view[1:].ravel() for view in axis_views])
    is_edge = (src >= 0) & (dst >= 0)
    roots = min_component_labels(len(cells), src[is_edge], dst[is_edge])
    return cells.set_column(
        cells.column_names.index("patch"), "patch", cells["patch"].take(roots)
    )


def _find_adjacent_patches(patches: DataFrame, brick: dict[str, int]) -> DataFrame:
    """Return the patch pairs (a, b) that have adjacent cells across a chunk boundary."""

    def build_face_expr(axis: str, size: int, offset: int) -> str:
        # Key each boundary face by its axis and the next cell along that axis.
        coordinates = ", ".join(
            f"{name} + {offset * (name == axis)} AS {name}" for name in brick
        )
        return f"if(pmod({axis} + {offset}, {size}) = 0, struct('{axis}' AS axis, {coordinates}), NULL)"

    faces = ", ".join(
        build_face_expr(axis, size, offset)
        for axis, size in brick.items()
        for offset in (0, 1)
    )
    boundary_patches = patches.selectExpr(
        "patch", f"explode(array({faces})) AS face"
    ).filter("face IS NOT NULL")
    return boundary_patches.groupBy("face").agg(
        F.min("patch").alias("a"), F.max("patch").alias("b")
    )
