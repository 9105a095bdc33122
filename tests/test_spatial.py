"""Tests comparing spatial operators with brute-force results on dense, equidistant and outlying points."""

import json
import math
import random
from itertools import product

import numpy as np
import pytest

from hazegrid.functions.clock import hour_number
from hazegrid.sources.geojson import parse_regions
from hazegrid.spatial import grid as grid_module
from hazegrid.spatial import neighbours
from hazegrid.spatial.clusters import cluster_statistics, cluster_stations
from hazegrid.spatial.grid import CITY_GRID, Grid, cell_neighbours, interpolate
from hazegrid.spatial.hotspots import CHUNK_SHAPE, hotspots
from hazegrid.spatial.neighbours import nearest_join
from hazegrid.spatial.regions import assign_stations
from hazegrid.spatial.sites import LINK_DISTANCE, colocated_stations
from hazegrid.spatial.validation import cross_validate
from tests.building import make_delivery, feed, make_df, collect_rows, station, stations

pytestmark = pytest.mark.usefixtures("spark")

POINT_SCHEMA = "location_id bigint, lat double, lon double"


def make_skewed_points(count: int, seed: int) -> list[tuple[float, float]]:
    """Generate equal shares of duplicate, clustered and lattice points (for distance ties), plus three outliers."""
    rng = random.Random(seed)
    cluster = [
        (rng.gauss(28.3, 0.01), rng.gauss(77.2, 0.01)) for _ in range(count // 3)
    ]
    lattice = [
        (28 + rng.randrange(8) / 4, 77 + rng.randrange(8) / 4)
        for _ in range(count // 3)
    ]
    points = (
        [(28.5, 77.5)] * (count // 3)
        + cluster
        + lattice
        + [(0.0, 0.0), (-90.0, -180.0), (90.0, 180.0)]
    )
    rng.shuffle(points)
    return points


def nearest(
    target: tuple[float, float], candidates: dict[int, tuple[float, float]], k: int
) -> list[int]:
    def squared_distance(point: tuple[float, float]) -> float:
        dlat = target[0] - point[0]
        dlon = target[1] - point[1]
        return dlat * dlat + dlon * dlon

    return sorted(
        candidates,
        key=lambda point_id: (squared_distance(candidates[point_id]), point_id),
    )[:k]


def find_connected_components(nodes: list, get_adjacent) -> list[list]:
    """Find connected components using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_adjacent(node))
            unvisited -= discovered
            component += discovered
        components.append(component)
    return components


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_join(both_paths, k):
    by_hour = {
        0: dict(enumerate(make_skewed_points(300, 1))),
        1: {7: (50.0, 10.0), 8: (-3.0, 4.0)},
    }
    candidates = [
        (hour, point_id, *point)
        for hour, points in by_hour.items()
        for point_id, point in points.items()
    ]
    targets = [
        (hour, point_id, *point)
        for hour in (0, 1, 2)
        for point_id, point in enumerate(make_skewed_points(90, 2))
    ]
    schema = f"hour int, {POINT_SCHEMA}"
    joined_df = nearest_join(
        make_df(schema, targets), make_df(schema, candidates), k, by=["hour"]
    )
    assert collect_rows(
        joined_df.selectExpr("hour", "location_id", "neighbours.location_id AS ids")
    ) == [
        (hour, point_id, nearest(point, by_hour[hour], k))
        for hour, point_id, *point in targets
        if hour in by_hour
    ]


def test_nearest_join_prunes_candidate_pairs_between_distant_clusters(
    monkeypatch, tight_limits
):
    rng = random.Random(7)
    left, right = (
        {n: (rng.gauss(lat, 0.02), rng.gauss(77, 0.02)) for n in range(600)}
        for lat in (20, 28)
    )
    pair_counts = []
    original_pairs = neighbours._pairs

    def spy_on_pairs(probes, candidates, tile):
        pair_counts.append(probes.select(*tile).join(candidates, tile).count())
        return original_pairs(probes, candidates, tile)

    monkeypatch.setattr(neighbours, "_pairs", spy_on_pairs)
    dfs = (
        make_df(POINT_SCHEMA, [(point_id, *point) for point_id, point in side.items()])
        for side in (left, right)
    )
    joined_df = nearest_join(*dfs, k=2).selectExpr(
        "location_id", "neighbours.location_id AS ids"
    )
    assert collect_rows(joined_df) == [
        (point_id, nearest(point, right, 2)) for point_id, point in left.items()
    ]
    assert sum(pair_counts) < len(left) * len(right) / 10


@pytest.mark.parametrize("way", ["one task", "levels of winners", "tile join"])
def test_cell_neighbours_matches_brute_force_for_every_strategy(
    request, monkeypatch, way
):
    if way == "levels of winners":
        request.getfixturevalue("tight_limits")
    if way == "tile join":
        monkeypatch.setattr(grid_module, "MAX_SCANNED_CELLS", 0)
    points = dict(enumerate(make_skewed_points(600, 3)))
    by_hour = {
        0: points,
        1: {point_id: points[point_id] for point_id in range(0, 600, 50)},
        2: {5: points[5]},
    }
    stations_df = make_df(
        "grid_stations",
        [(i, "", *point) for i, point in points.items()] + [(-1, "", 91.0, 77.0)],
    )
    values = [
        (hour, point_id, 1.0)
        for hour, hour_points in by_hour.items()
        for point_id in [*hour_points, -1, -2]
    ]
    cells_df = cell_neighbours(
        make_df("hour int, location_id bigint, value double", values),
        stations_df,
        ["hour"],
        Grid(28, 77, 0.25, 2, 3),
    )
    assert collect_rows(
        cells_df.selectExpr("hour", "lat_idx", "lon_idx", "neighbours.location_id")
    ) == [
        (hour, i, j, nearest((28 + i / 4, 77 + j / 4), by_hour[hour], 4))
        for hour, i, j in product(by_hour, range(2), range(3))
    ]


@pytest.mark.parametrize(("power", "off_centre"), [(2, 28.0), (1, 25.0)])
def test_inverse_distance_weights(power, off_centre):
    stations_df = make_df("grid_stations", [(1, "", 0.0, 0.0), (2, "", 0.0, 2.0)])
    values_df = make_df(
        "hour int, location_id bigint, value double", [(0, 1, 10.0), (0, 2, 30.0)]
    )
    cells_df = interpolate(
        values_df, stations_df, ["hour"], Grid(0, 0, 1, 1, 4), power=power
    )
    assert [
        row[1] for row in collect_rows(cells_df, "lon_idx", "value")
    ] == pytest.approx([10, 20, 30, off_centre])
    assert (CITY_GRID.rows, CITY_GRID.columns) == (23, 30)


def test_cross_validation_includes_colocated_stations_and_excludes_held_out_station():
    feed_df = feed(
        *(make_delivery(0, 10 * i, i) for i in range(1, 8)), make_delivery(1, 5, 7)
    )
    result_df = cross_validate(
        feed_df, make_df("grid_stations", [(i, "", 28.0, 77.0) for i in range(1, 8)])
    )
    biases = dict(
        collect_rows(result_df.filter("hour_count = 1"), "location_id", "bias")
    )
    assert (biases[1], biases[7]) == pytest.approx((35 - 10, 25 - 70))


def test_cross_validation_expands_neighbour_search_when_few_stations_report():
    first_hour_deliveries = [make_delivery(0, 10, i) for i in range(40)]
    feed_df = feed(
        *first_hour_deliveries, make_delivery(1, 10, 0), make_delivery(1, 50, 39)
    )
    result_df = cross_validate(
        feed_df,
        make_df("grid_stations", [(i, "", 28.0, 70 + i / 10) for i in range(40)]),
    )
    assert collect_rows(result_df.filter("hour_count = 2"), "location_id", "bias") == [
        (0, pytest.approx(20)),
        (39, pytest.approx(-20)),
    ]


def test_regions_with_holes_enclaves_and_overlaps():
    def make_square(west: float, south: float, side: float) -> list[list[float]]:
        return [
            [west, south],
            [west + side, south],
            [west + side, south + side],
            [west, south + side],
            [west, south],
        ]

    diamond = [[40, -5], [45, 0], [40, 5], [35, 0]]
    geometries = [
        (
            "Polygon",
            [make_square(-15, -15, 30), make_square(1, 1, 2), make_square(2, 2, 2)],
        ),
        (
            "MultiPolygon",
            [
                [make_square(1, 1, 1)],
                [make_square(10, 10, 10)],
                [make_square(11, 11, 2)],
            ],
        ),
        ("Polygon", [diamond]),
        ("LineString", make_square(-50, -50, 100)),
    ]
    features = [
        json.dumps({"geometry": {"type": geom_type, "coordinates": rings}})
        for geom_type, rings in geometries
    ]
    expected = {
        (0, 0): (0, 1),
        (1.5, 1.5): (1, 1),
        (2.5, 2.5): (None, 0),
        (12, 12): (0, 2),
        (0, 36): (2, 1),
    }
    expected |= {(0, 34): (None, 0), (4, 36): (None, 0), (None, 0): (None, 0)}
    stations_df = stations(*(station(i, *point) for i, point in enumerate(expected)))
    assigned_df = assign_stations(
        stations_df,
        parse_regions(make_df("boundaries", [*enumerate(features), (9, "{")])),
    )
    assert [
        row[1:]
        for row in collect_rows(assigned_df, "location_id", "feature_id", "match_count")
    ] == list(expected.values())


def test_groups_colocated_stations_into_sites(both_paths):
    rng = random.Random(4)
    scattered = [
        (rng.uniform(-0.004, 0.004), rng.uniform(-0.004, 0.004)) for _ in range(250)
    ]
    chain = [(10 + 0.00049 * step, 20.0) for step in range(40)]
    cluster = [(rng.gauss(30, 0.0002), rng.gauss(70, 0.0002)) for _ in range(150)]
    points = scattered + chain + cluster + [(5.0, 5.0)] * 150
    rng.shuffle(points)

    def get_adjacent(point_id: int) -> list[int]:
        return [
            i
            for i, point in enumerate(points)
            if math.dist(point, points[point_id]) <= LINK_DISTANCE
        ]

    sites = find_connected_components(range(len(points)), get_adjacent)
    stations_df = stations(
        *(station(i, *point) for i, point in enumerate(points)), station(-1, 95, 0)
    )
    assert collect_rows(colocated_stations(stations_df)) == sorted(
        (point_id, min(site), len(site)) for site in sites for point_id in site
    )


@pytest.mark.parametrize(
    "brick", [CHUNK_SHAPE, {"hour": 3, "lat_idx": 4, "lon_idx": 2}]
)
def test_hotspots(brick):
    rng = random.Random(5)
    cell_indices = product(range(-5, 30), range(7), range(6))
    values = {
        cell: rng.choice([rng.uniform(0, 125), 125.0, rng.uniform(126, 300)])
        for cell in cell_indices
    }

    def get_adjacent(cell: tuple) -> list[tuple]:
        return [
            cell[:axis] + (cell[axis] + step,) + cell[axis + 1 :]
            for axis in range(3)
            for step in (-1, 1)
        ]

    expected = [
        (
            *min(hotspot),
            max(hotspot)[0],
            len(hotspot),
            len({cell[1:] for cell in hotspot}),
            max(map(values.get, hotspot)),
        )
        for hotspot in find_connected_components(
            [cell for cell, value in values.items() if value > 125], get_adjacent
        )
    ]
    cells_df = make_df(
        "hour bigint, lat_idx int, lon_idx int, value double",
        [(*cell, value) for cell, value in values.items()],
    )
    hour_columns = {name: hour_number(name) for name in ("first_hour", "last_hour")}
    assert collect_rows(
        hotspots(cells_df, brick=brick).withColumns(hour_columns)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "points",
    [
        make_skewed_points(300, 6),
        [(28.1, 77.1)] * 5 + [(1 / 3, 0.0), (9.0, 9.0)],
        [(28 + step * 1e-7, 77.0) for step in range(12)] + [(-60.0, 10.0)],
        [(28.0, 77.0)],
    ],
    ids=["uneven", "three spots", "nearly one spot", "one station"],
)
def test_k_means_is_deterministic_and_converges_without_empty_clusters(points):
    stations_df = stations(
        *(station(i, *point) for i, point in enumerate(points)), station(-1, None, 5)
    )
    rows = collect_rows(cluster_stations(stations_df))
    assert rows == collect_rows(cluster_stations(stations_df.repartition(3)))

    coords = np.array(points)
    labels = np.array([row[3] for row in rows])
    centres = np.array([centre for _, *centre in sorted({row[3:] for row in rows})])
    assert (
        sorted(set(labels))
        == list(range(len(centres)))
        == list(range(min(8, len(set(points)))))
    )
    distances = np.linalg.norm(coords[:, None] - centres, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
    assert all(
        math.dist(centre, coords[labels == label].mean(axis=0)) <= 0.01
        for label, centre in enumerate(centres)
    )
    assert (assigned_distances**2).sum() <= (
        (coords - coords.mean(axis=0)) ** 2
    ).sum() / 2


def test_cluster_statistics_include_clusters_without_valid_readings():
    feed_df = feed(
        make_delivery(0, 1),
        make_delivery(0, 1),
        make_delivery(1, 2),
        make_delivery(0, 6, 2),
        make_delivery(0, -1, 3),
        make_delivery(0, 9, 4),
    )
    result_df = cluster_statistics(
        feed_df, stations(station(1, 1, 1), station(2, 1, 3), station(3, 50, 50)), k=2
    )
    assert collect_rows(result_df.drop("cluster_id")) == [
        ("no2", 1, 2, 2, 0, None, None, None),
        ("no2", 50, 50, 1, 0, None, None, None),
        ("pm25", 1, 2, 2, 3, 3, 2, pytest.approx(math.sqrt(7))),
        ("pm25", 50, 50, 1, 0, None, None, None),
    ]
