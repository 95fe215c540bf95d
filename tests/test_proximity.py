"""Compare spatial and graph operators with all-pairs brute force on dense, skewed networks."""

import datetime
import random

import numpy as np
import pytest

from isotach.operators import proximity
from isotach.operators.chains import link_cells
from isotach.operators.components import connected_components, with_component
from isotach.operators.grid import with_neighbour_totals
from isotach.operators.neighbours import TASK_KEY, neighbour_medians, build_task_inputs
from isotach.operators.observations import on_globe
from tests.brute_force import group_by, find_connected_components
from tests.support import assert_same_rows


def generate_station_cluster(
    seed: int, count: int, lat: float, lon: float, spread: float
) -> list[tuple[str, str]]:
    offsets = np.random.default_rng(seed).uniform(-spread, spread, (count, 2))
    return [
        (f"{lat + y:.8f}", f"{(lon + x + 180) % 360 - 180:.8f}") for y, x in offsets
    ]


NETWORK = [
    *generate_station_cluster(1, 250, 48, 11, 0.001),
    *generate_station_cluster(2, 60, 48.2265, 11, 0.001),
    *generate_station_cluster(3, 60, 47.7729, 11, 0.001),
    *generate_station_cluster(4, 400, -17, 180, 1.6),
    *generate_station_cluster(5, 30, 5, 5, 0.00001),
    *generate_station_cluster(6, 30, 0, 0, 89),
    *[("89.8", str(lon)) for lon in range(-170, 180, 47)],
    *[("90", str(lon)) for lon in range(10)],
    *[("48." + "0" * zeros, "11") for zeros in range(20)],
]


def pairwise_distances_km(network: list[tuple[str, str]]) -> np.ndarray:
    y, x = np.radians(np.array(network, dtype=float)).T
    lon_term = np.outer(np.cos(y), np.cos(y)) * np.sin((x[:, None] - x) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((y[:, None] - y) / 2) ** 2 + lon_term))


def places(spark, network):
    return on_globe(spark.createDataFrame(network, "lat string, lon string")).drop(
        "x", "y"
    )


@pytest.mark.parametrize("network", [NETWORK, NETWORK[::300], NETWORK[:1]], ids=len)
def test_nearest_locations(spark, network):
    expected = []
    for location, distances in zip(
        network, np.floor(pairwise_distances_km(network) * 1000 + 0.5).astype(int)
    ):
        neighbours = sorted(
            pair for pair in zip(distances.tolist(), network) if pair[1] != location
        )
        expected += [
            (*location, rank, *neighbour, metres)
            for rank, (metres, neighbour) in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(proximity.nearest_locations(places(spark, network)), expected)


@pytest.mark.parametrize("link_km", [25.0, 15.0])
def test_location_clusters(spark, link_km):
    edges = np.argwhere(pairwise_distances_km(NETWORK) <= link_km)
    clusters = find_connected_components((NETWORK[a], NETWORK[b]) for a, b in edges)
    expected = [
        (*location, *min(cluster), len(cluster))
        for location, cluster in clusters.items()
    ]
    assert_same_rows(
        proximity.location_clusters(places(spark, NETWORK), link_km), expected
    )


@pytest.mark.parametrize("locations_per_task", [10_000, 70])
def test_neighbour_medians(spark, locations_per_task):
    rng = np.random.default_rng(7)
    adjacency = (pairwise_distances_km(NETWORK) <= 100) & ~np.eye(
        len(NETWORK), dtype=bool
    )
    rows, expected = [], []
    coverage_by_day = {
        "2023-01-01": 1.0,
        "2023-01-31": 0.5,
        "2023-01-09": 0.02,
        "2023-02-28": 0.9,
    }
    for day, coverage in coverage_by_day.items():
        values = rng.normal(50, 9, len(NETWORK)).round(int(coverage < 1) * 3)
        has_reading = rng.random(len(NETWORK)) < coverage
        for index in np.flatnonzero(has_reading):
            reading = (
                *NETWORK[index],
                datetime.date.fromisoformat(day),
                float(values[index]),
            )
            neighbour_values = values[adjacency[index] & has_reading]
            rows.append((*reading, day[:7]))
            median = (
                float(np.median(neighbour_values)) if len(neighbour_values) else None
            )
            expected.append((*reading, len(neighbour_values), median))
    schema = "lat string, lon string, day date, value double, month string"
    daily_df = spark.createDataFrame(rows, schema)
    assert_same_rows(neighbour_medians(daily_df, 100, locations_per_task), expected)


def test_dense_cluster_is_split_across_tasks(spark):
    network = [
        *generate_station_cluster(1, 3000, 48, 11, 0.02),
        *generate_station_cluster(2, 30, 48, 11, 0.4),
    ]
    values = np.random.default_rng(9).normal(50, 5, len(network)).tolist()
    rows = [
        (*location, datetime.date(2023, 1, 1), v, "2023-01")
        for location, v in zip(network, values)
    ]
    schema = "lat string, lon string, day date, value double, month string"
    members_df, median_candidates_df = build_task_inputs(
        spark.createDataFrame(rows, schema), 100, limit=200
    )
    task_counts_df = (
        members_df.select(TASK_KEY)
        .union(median_candidates_df.select(TASK_KEY))
        .groupBy(TASK_KEY)
        .count()
    )
    sizes = [row["count"] for row in task_counts_df.collect()]
    assert max(sizes) < 400 and sum(sizes) < 2 * len(network)


def test_spatiotemporal_components_match_brute_force(spark):
    network = [
        *generate_station_cluster(1, 150, 48, 11, 0.01),
        *generate_station_cluster(2, 150, 48.9, 11, 0.01),
        *NETWORK[370:770:2],
    ]
    seconds = (
        np.random.default_rng(10).integers(-400_000, 400_000, len(network)) // 600 * 600
    )
    adjacency = (pairwise_distances_km(network) <= 100) & (
        np.abs(seconds[:, None] - seconds) <= 10_800
    )
    expected = {
        frozenset(group)
        for group in find_connected_components(np.argwhere(adjacency).tolist()).values()
    }
    rows = [(n, *location, int(seconds[n])) for n, location in enumerate(network)]
    points_df = on_globe(
        spark.createDataFrame(rows, "id int, lat string, lon string, second long")
    )
    gridded_df, edges_df = link_cells(points_df, 100, 10_800)
    components = group_by(
        with_component(gridded_df, "home", edges_df).collect(),
        lambda row: row.component,
    )
    assert {
        frozenset(row.id for row in rows) for rows in components.values()
    } == expected


def test_neighbour_totals_exclude_self_and_distant_rows(spark):
    rows = [("0", "179.9", 1, 1.0), ("0", "-179.9", 1, 10.0), ("0.1", "180", 1, None)]
    rows += [("0", "170", 1, 100.0), ("0", "180", 2, 1000.0)]
    points_df = on_globe(
        spark.createDataFrame(rows, "lat string, lon string, day int, value double")
    )
    result_df = with_neighbour_totals(points_df, "value", ["day"], 50)
    result_df = result_df.select("value", "others", "others_total")
    assert_same_rows(
        result_df, [(1, 1, 10), (10, 1, 1), (None, 2, 11), (100, 0, 0), (1000, 0, 0)]
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(8)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(130)] + [(1, 0)]
    edges_df = spark.createDataFrame([*edges, (9999, 9999)], "a long, b long")
    components = group_by(
        connected_components(edges_df).collect(), lambda row: row.component
    )
    expected = {
        tuple(sorted(group)) for group in find_connected_components(edges).values()
    }
    assert {
        tuple(sorted(row.node for row in rows)) for rows in components.values()
    } == expected
