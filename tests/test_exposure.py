"""Tests for region-cell intersection areas against a reference that clips polygons one cell at a time."""

import json
from itertools import product

import numpy as np
import pytest

from hazegrid.sources.geojson import parse_regions
from hazegrid.spatial.exposure import cell_weights, region_exposure
from hazegrid.spatial.grid import Grid
from tests.building import make_df, collect_rows

pytestmark = pytest.mark.usefixtures("spark")

# Five rows and four columns of 2x2 cells, from (0, 0) to (8, 10).
GRID = Grid(1, 1, 2, 5, 4)


def regions(*shapes: list):
    geometries = ({"type": "MultiPolygon", "coordinates": shape} for shape in shapes)
    features = (
        {"properties": {"ST_NM": "Same"}, "geometry": geometry}
        for geometry in geometries
    )
    return parse_regions(
        make_df("boundaries", list(enumerate(map(json.dumps, features))))
    )


def box(west: float, south: float, east: float, north: float) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def clipped_area(ring: list, row: int, column: int) -> float:
    """Clip the ring to the cell with the Sutherland-Hodgman algorithm and return the resulting area."""
    points = list(np.array(ring, float))
    for axis, edge, inward_sign in [
        (0, 2 * column, 1),
        (0, 2 * column + 2, -1),
        (1, 2 * row, 1),
        (1, 2 * row + 2, -1),
    ]:
        clipped_points = []
        for a, b in zip(points, points[1:] + points[:1]):
            distances = inward_sign * (a[axis] - edge), inward_sign * (b[axis] - edge)
            clipped_points += [a] * int(distances[0] >= 0)
            if distances[0] * distances[1] < 0:
                clipped_points.append(
                    a + (b - a) * distances[0] / (distances[0] - distances[1])
                )
        points = clipped_points
    return (
        abs(
            sum(
                a[0] * b[1] - a[1] * b[0]
                for a, b in zip(points, points[1:] + points[:1])
            )
        )
        / 2
    )


def polygon_area_in_cell(cell: tuple[int, int], exterior: list, *holes: list) -> float:
    return clipped_area(exterior, *cell) - sum(
        clipped_area(hole, *cell) for hole in holes
    )


def test_cell_weights_match_reference_for_irregular_polygons_with_holes():
    rng = np.random.default_rng(0)

    def make_star(centre: np.ndarray, min_radius: float, max_radius: float) -> list:
        angles = np.linspace(0, 2 * np.pi, 17)[:-1] * rng.choice([-1, 1])
        return (
            centre
            + rng.uniform(min_radius, max_radius, (16, 1))
            * np.c_[np.cos(angles), np.sin(angles)]
        ).tolist()

    shapes = [
        [[make_star(centre, 2, 7), make_star(centre, 0.2, 1.8)]]
        for centre in rng.uniform(-2, 11, (12, 2))
    ]
    shapes += [
        [[box(-50, -50, 50, 50)]],
        [[box(2, 2, 6, 8)], [box(7, 0, 9, 1)]],
        [[box(0, 11, 8, 12)]],
    ]
    expected_areas = {
        (region_id, *cell): sum(polygon_area_in_cell(cell, *rings) for rings in shape)
        for region_id, shape in enumerate(shapes)
        for cell in product(range(5), range(4))
    }
    actual_areas = {
        row[:3]: row[3] for row in collect_rows(cell_weights(regions(*shapes), GRID))
    }
    assert actual_areas == pytest.approx(
        {cell: area for cell, area in expected_areas.items() if area > 1e-12}
    )


def test_exposure_is_area_weighted_including_regions_smaller_than_a_cell(both_paths):
    values = [
        (0, row, column, 200 if column else 125)
        for row, column in product(range(5), range(4))
    ]
    cells_df = make_df("hour bigint, lat_idx int, lon_idx int, value double", values)
    tiny = [[box(2.5, 2.5, 3, 3)]]
    with_hole = [[box(-9, 0, 4, 2), box(0.5, 0.5, 1.5, 1.5)]]
    malformed = [[box(0, 0, 4, 4), [[1, 1], [2, "north"], [2, 2]]]]
    exposure_df = region_exposure(
        cells_df, regions(tiny, with_hole, malformed, [], [[[]]]), GRID
    ).drop("hour_start")
    assert collect_rows(exposure_df) == [
        (0, "Same", 1, 0.25, 200, 1),
        (1, "Same", 2, 7, (3 * 125 + 4 * 200) / 7, 4 / 7),
    ]
