"""Compare proximity searches with brute force for dense clusters, coincident points, the antimeridian and the poles."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest

from skytally.functions.geo import EARTH_RADIUS_KM
from skytally.operators.medians import build_adaptive_grid, neighbour_medians
from skytally.operators.proximity import find_connected_areas, nearest_places
from skytally.plans.spatial.grid import find_nearby_nodes
from tests.building import make_df, collect_sorted_tuples

PLACES_SCHEMA = "place string, lat double, lon double"


def great_circle_distance_km(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    def to_unit_vector(lat: float, lon: float) -> list[float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return [
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        ]

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(
            min(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2, 1)
        )
    )


@pytest.fixture(scope="module")
def positions() -> dict[str, tuple[float, float]]:
    rng = random.Random(3)
    points = [
        (16 + rng.uniform(-0.7, 0.7), 106 + rng.uniform(-0.7, 0.7)) for _ in range(90)
    ]
    points += [(16 + rng.gauss(0, 0.002), 106 + rng.gauss(0, 0.002)) for _ in range(60)]
    points += [(16.1, 106.1)] * 60
    points += [
        (rng.uniform(-0.3, 0.3), rng.choice([1, -1]) * rng.uniform(179.7, 180))
        for _ in range(20)
    ]
    points += [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(20)]
    points += [(-45.0, 0.0)]
    rng.shuffle(points)
    return {f"place {index}": point for index, point in enumerate(points)}


@pytest.fixture(scope="module")
def places(spark, positions):
    return make_df(
        spark, [(name, *point) for name, point in positions.items()], PLACES_SCHEMA
    )


def find_places_within_radius(
    positions: dict, place: str, radius_km: float
) -> dict[str, float]:
    distances = {
        other: great_circle_distance_km(positions[place], point)
        for other, point in positions.items()
        if other != place
    }
    return {other: km for other, km in distances.items() if km <= radius_km}


def test_nearest_places(places, positions):
    expected = []
    for place in positions:
        neighbours_by_distance = sorted(
            (round(km * 1000), other)
            for other, km in find_places_within_radius(positions, place, 50).items()
        )
        expected += [
            (place, rank, other)
            for rank, (_, other) in enumerate(neighbours_by_distance[:5], 1)
        ]
    assert collect_sorted_tuples(
        nearest_places(places, 5, 50), "place", "neighbour_no", "neighbour"
    ) == sorted(expected)


def test_adaptive_grid_limits_boundary_candidates_per_cell_in_dense_cluster(spark):
    rng = random.Random(6)
    dense_places = [
        (str(n), 16 + rng.uniform(-0.2, 0.2), 106 + rng.uniform(-0.2, 0.2))
        for n in range(1500)
    ]

    def get_max_candidates(boundary_limit: int) -> int:
        _, candidates_df = build_adaptive_grid(
            make_df(spark, dense_places, PLACES_SCHEMA),
            25,
            crowd_from=50,
            most_on_rim=boundary_limit,
        )
        return max(
            count
            for _, count in candidates_df.filter("NOT in_crowd")
            .groupBy("cell")
            .count()
            .collect()
        )

    assert (
        get_max_candidates(boundary_limit=200)
        < 200 + 50
        < 400
        < get_max_candidates(boundary_limit=1500)
    )


@pytest.mark.parametrize(
    ("crowd_from", "most_on_rim"), [(1, 2000), (50, 2000), (1000, 2000), (5, 3)]
)
def test_neighbour_medians(spark, places, positions, crowd_from, most_on_rim):
    rng = random.Random(4)
    keys = [
        (place, hour)
        for place in positions
        for hour in (-1, 23, 24, 25)
        if rng.random() < 0.8
    ]
    values = {key: float(rng.randrange(40)) for key in keys}
    expected = []
    for place, hour in sorted(values):
        neighbour_values = [
            values[other, hour]
            for other in find_places_within_radius(positions, place, 25)
            if (other, hour) in values
        ]
        expected.append(
            (
                place,
                hour,
                len(neighbour_values),
                statistics.median(neighbour_values) if neighbour_values else None,
            )
        )
    df = make_df(
        spark,
        [(*key, value) for key, value in values.items()],
        "place string, period long, value double",
    )
    medians_df = neighbour_medians(df, places, 25, crowd_from, most_on_rim)
    assert (
        collect_sorted_tuples(medians_df, "place", "period", "neighbours", "median")
        == expected
    )


def test_connected_areas(spark, places, positions):
    rng = random.Random(5)
    places_by_hour = {
        hour: {place for place in positions if rng.random() < fraction}
        for hour, fraction in [(1, 0.2), (2, 0.6)]
    }
    expected = set()
    for hour, unvisited in (
        (hour, set(members)) for hour, members in places_by_hour.items()
    ):
        while unvisited:
            area = [unvisited.pop()]
            for place in area:
                neighbours = unvisited.intersection(
                    find_places_within_radius(positions, place, 25)
                )
                unvisited -= neighbours
                area += neighbours
            expected.add((hour, frozenset(area)))

    df = make_df(
        spark,
        [(place, hour) for hour in places_by_hour for place in places_by_hour[hour]],
        "place string, period long",
    )
    areas = defaultdict(set)
    for place, hour, area in collect_sorted_tuples(
        find_connected_areas(df, places, 25)
    ):
        areas[hour, area].add(place)
    assert {
        (hour, frozenset(members)) for (hour, _), members in areas.items()
    } == expected


@pytest.mark.parametrize(
    "point", [(16.1, 106.1), (0.0, 180.0), (70.0, -179.95), (89.9, 10.0), (-90.0, 0.0)]
)
def test_grid_nodes_within_radius(spark, point):
    lat_indices = [
        lat_index for lat_index in range(-360, 361) if abs(lat_index / 4 - point[0]) < 1
    ]
    nodes = [
        (lat_index, lon_index)
        for lat_index in lat_indices
        for lon_index in range(-720, 720)
    ]
    expected = [
        node
        for node in nodes
        if great_circle_distance_km(point, (node[0] / 4, node[1] / 4)) <= 30
    ]
    actual_df = find_nearby_nodes(
        make_df(spark, [("place", *point)], PLACES_SCHEMA), radius_km=30, per_degree=4
    )
    assert collect_sorted_tuples(actual_df, "lat_index", "lon_index") == expected
