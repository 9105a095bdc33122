"""Weight grid cells by their intersection area with each region.

This avoids polygon clipping. By Green's theorem, a ring's area is the signed sum of the areas under its edges, and
the same holds within any cell. Each edge becomes a row and is split at grid column boundaries. A segment adds partial
area to the few cells it crosses and its full width to all cells below, propagated by a running sum per grid column.
Cost scales with the sum of the edge and covered cell counts rather than their product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_start
from hazegrid.functions.index_proxy import HIGH_PM25, exceeds_threshold
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    with_columns_once,
)
from hazegrid.spatial.grid import CELL, CITY_GRID, Grid
from hazegrid.spatial.regions import explode_edges, explode_rings, with_region_name

# Intersection areas up to this tolerance, in square degrees, are rounding error from edges that cancel out.
_MIN_AREA = 1e-12


def cell_weights(regions: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return (feature_id, lat_idx, lon_idx, area) for each region-cell intersection, with area in square degrees.

    A cell is the square centred on its grid point. Holes are subtracted, rings may have either winding order and need
    not be closed, and overlapping regions each count in full. Regions with a null coordinate produce
    no rows. Rings must not self-intersect.
    """
    partition_cols = ["feature_id", "lon_idx"]
    crossed_cells = _explode_crossed_cells(
        _split_edges_by_column(_signed_edges(regions, grid), grid), grid
    )
    deltas = crossed_cells.groupBy(*partition_cols, "row").agg(
        F.sum("inside").alias("inside"), F.sum("cover").alias("cover")
    )
    window = Window.partitionBy(*partition_cols).orderBy(F.desc("row"))
    running_totals = deltas.withColumns(
        {
            "cover": F.sum("cover").over(window),
            "next_row": F.lead("row", default=-1).over(window),
        }
    )
    cells = running_totals.withColumn(
        "lat_idx", F.expr("explode(sequence(next_row + 1, row))")
    )
    area = F.expr("cover + if(lat_idx = row, inside, 0)") * grid.step**2
    return cells.select("feature_id", *CELL, area.alias("area")).filter(
        F.col("area") > _MIN_AREA
    )


def region_exposure(
    cells: DataFrame,
    regions: DataFrame,
    grid: Grid = CITY_GRID,
    threshold: float = HIGH_PM25,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the area-weighted mean and the fraction of area above the threshold for each region and hour.

    ``cells`` holds grid cells with ``hour`` and ``value``. Only the part of a region inside the grid (``covered_area``)
    is included. Regions smaller than a cell still get a value. ``extra_aggs`` adds aggregations over a region's cells.
    """
    regions = materialize(regions)
    exposure_df = (
        cells.join(prepare_lookup_table(cell_weights(regions, grid)), CELL)
        .groupBy("feature_id", "hour")
        .agg(
            F.expr("int(count(*)) AS cell_count"),
            F.sum("area").alias("covered_area"),
            area_weighted_mean(F.col("value")).alias("mean_value"),
            area_weighted_mean(
                exceeds_threshold("value", threshold).eqNullSafe(True).cast("int")
            ).alias("high_share"),
            *extra_aggs,
        )
    )
    enriched_df = with_region_name(exposure_df, regions)
    return enriched_df.select(
        "feature_id",
        hour_start().alias("hour_start"),
        "region_name",
        *exposure_df.columns[2:],
    )


def area_weighted_mean(value: Column) -> Column:
    """Return the mean over a region's cells, weighted by intersection ``area``."""
    return F.sum(F.col("area") * value) / F.sum("area")


def _signed_edges(regions: DataFrame, grid: Grid) -> DataFrame:
    """Return each edge's endpoints (x0, y0) and (x1, y1) in cell units, and the ``sign`` of its area contribution."""
    valid_regions = regions.filter(
        "forall(flatten(flatten(polygons)), point -> point.lon + point.lat IS NOT NULL)"
    )
    next_vertex = "ring[(n + 1) % size(ring)]"
    trapezoids = f"transform(ring, (a, n) -> ({next_vertex}.lon - a.lon) * ({next_vertex}.lat + a.lat - 2 * ring[0].lat))"
    orientation = F.expr(
        f"if(ring_no = 0, 1, -1) * signum(aggregate({trapezoids}, 0d, (total, area) -> total + area))"
    )
    edges = explode_edges(
        with_columns_once(explode_rings(valid_regions), {"turn": orientation})
    )
    origins = {"x": ("lon", grid.first_lon), "y": ("lat", grid.first_lat)}
    endpoint_cols = (
        ((F.col(f"{endpoint}.{axis}") - origin) / grid.step + 0.5).alias(
            f"{name}{index}"
        )
        for name, (axis, origin) in origins.items()
        for index, endpoint in enumerate("ab")
    )
    return edges.select(
        "feature_id", F.expr("turn * signum(b.lon - a.lon) AS sign"), *endpoint_cols
    )


def _split_edges_by_column(edges: DataFrame, grid: Grid) -> DataFrame:
    """Split each edge into one segment per grid column it crosses, with its signed ``width`` and vertical extent."""
    clipped_bounds = (
        "greatest(least(x0, x1), 0) AS west",
        f"least(greatest(x0, x1), {grid.columns}) AS east",
    )
    spans = edges.selectExpr("*", *clipped_bounds).filter("west < east")
    crossings = spans.selectExpr(
        "*", "explode(sequence(int(west), int(ceil(east)) - 1)) AS lon_idx"
    )
    segments = crossings.withColumns(
        {
            "west": F.expr("greatest(west, lon_idx)"),
            "east": F.expr("least(east, lon_idx + 1)"),
        }
    )
    heights = ", ".join(
        f"y0 + (y1 - y0) * try_divide({side} - x0, x1 - x0)"
        for side in ("west", "east")
    )
    extent = {
        "width": "sign * (east - west)",
        "low": f"least({heights})",
        "high": f"greatest({heights})",
    }
    return with_columns_once(
        segments, {name: F.expr(value) for name, value in extent.items()}
    ).filter("high > 0")


def _explode_crossed_cells(segments: DataFrame, grid: Grid) -> DataFrame:
    """Explode segments by grid ``row``, with partial area (``inside``) if crossed or full width (``cover``) below."""

    def clamp_row(height: str) -> str:
        return f"int(least(greatest({height}, 0), {grid.rows - 1}))"

    rows = segments.selectExpr(
        "*", f"explode(sequence({clamp_row('low - 1')}, {clamp_row('high')})) AS row"
    )
    bottom, top = (
        f"least(greatest({bound}, row), row + 1)" for bound in ("low", "high")
    )
    height_above = "greatest(high, row + 1) - greatest(low, row + 1)"
    mean_height = f"try_divide(({top} - {bottom}) * (({top} + {bottom}) / 2 - row) + ({height_above}), high - low)"
    return rows.selectExpr(
        "feature_id",
        "lon_idx",
        "row",
        f"if(low >= row + 1, 0, width * coalesce({mean_height}, {bottom} - row)) AS inside",
        "if(low >= row + 1, width, 0) AS cover",
    )
