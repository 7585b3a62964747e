"""Tests for map layers: markers against known values, zones and heat tiles against brute force."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit
from hazemill.operators.cleaning import clean_readings
from hazemill.operators.components import connected_components
from hazemill.operators.features import with_calendar_features
from hazemill.operators.hourly import with_risk
from hazemill.operators.patterns import compute_risk_distribution
from hazemill.operators.zones import find_hotspot_zones
from tests.support import make_df

MARKERS_SCHEMA = "location string, latitude double, longitude double, radius_m double, risk_level int"
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

# Histogram (`PM2.5:count`) of 457 hourly readings from one station with known map statistics.
KNOWN_STATION = """
    4:1 6:2 7:1 8:4 11:4 12:3 13:5 14:3 15:3 16:4 17:10 18:9 19:11 20:13 21:8 22:10 23:6 24:13
    25:11 26:12 27:22 28:8 29:11 30:10 31:18 32:14 33:18 34:9 35:11 36:10 37:12 38:11 39:11
    40:14 41:16 42:15 43:11 44:12 45:7 46:4 47:7 48:3 49:6 50:3 51:8 52:2 53:6 54:5 55:4 56:2
    57:1 58:4 59:6 60:2 61:3 62:1 63:3 64:2 65:2 66:3 67:2 68:1 69:3 72:1
"""


def find_zones_brute_force(markers: list[tuple]) -> set[tuple]:
    names, latitudes, longitudes, radii, levels = map(np.array, zip(*markers))
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    adjacency = (
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1)))
        <= radii[:, None] + radii
    )
    unvisited = set(np.flatnonzero(levels >= 2))
    rows = set()
    while unvisited:
        zone = [unvisited.pop()]
        for member in zone:
            neighbours = unvisited.intersection(np.flatnonzero(adjacency[member]))
            unvisited -= neighbours
            zone += neighbours
        rows |= {
            (name, min(names[zone]), len(zone), max(levels[zone]))
            for name in names[zone]
        }
    return rows


def test_zones_match_brute_force_including_poles_and_antimeridian(spark):
    rng = random.Random(5)

    def sample_points(
        latitude: float, longitude: float, span_degrees: float, count: int
    ) -> list[tuple]:
        return [
            (
                latitude + rng.uniform(0, span_degrees),
                longitude + rng.uniform(0, span_degrees),
            )
            for _ in range(count)
        ]

    points = sample_points(6.8, 79.8, 0.2, 500)
    points += [
        point
        for centre in sample_points(40, 10, 0.09, 40)
        for point in sample_points(*centre, 0.002, 25)
    ]
    points += [
        (lat, (lon + 180) % 360 - 180)
        for lat, lon in sample_points(-0.03, 179.97, 0.06, 60)
    ]
    points += [(rng.uniform(89.97, 90), rng.uniform(-180, 180)) for _ in range(40)]
    points += [(90.0, 0.0), (90.0, 77.0), (5.0, 180.0), (5.0, -180.0)] + [
        (20.0, 20.0)
    ] * 30
    markers = [
        (f"m{i}", *point, rng.uniform(300, 700), rng.choice((1, 2, 2, 2, 2, 3, 5)))
        for i, point in enumerate(points)
    ]
    actual = find_hotspot_zones(make_df(spark, MARKERS_SCHEMA, markers)).collect()
    expected = find_zones_brute_force(markers)
    assert len(actual) == len(expected)
    assert set(map(tuple, actual)) == expected


@pytest.mark.parametrize(("gap_m", "n_zones"), [(799.99, 1), (800.01, 2)])
def test_dense_clusters_merge_only_if_nearest_markers_overlap(spark, gap_m, n_zones):
    side = col("id") % 2 * 2 - 1
    east_m = side * (gap_m / 2 + floor(col("id") / 2) * 0.005)
    markers_df = spark.range(100_000).select(
        col("id").cast("string").alias("location"),
        lit(0.0).alias("latitude"),
        (30 + east_m / METRES_PER_DEGREE).alias("longitude"),
        lit(400.0).alias("radius_m"),
        lit(2).alias("risk_level"),
    )
    zones = (
        find_hotspot_zones(markers_df).select("zone", "zone_size").distinct().collect()
    )
    assert [row.zone_size for row in zones] == [100_000 // n_zones] * n_zones


def test_connected_components_on_long_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(1000)] + [
        (-1, -leaf) for leaf in range(2, 500)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(-499, 0)),
        set(range(1001)),
    ]
