"""Check the nearest-site search against a brute-force reference."""

import numpy as np
import pytest
from hazemill.operators.nearest import find_nearest_sites
from tests.support import make_df

PLACES_SCHEMA = "place long, latitude double, longitude double"
SITES_SCHEMA = "site string, latitude double, longitude double"


def make_random_points(rng: np.random.Generator, n_per_group: int) -> list[list[float]]:
    """Generate points worldwide, plus clusters in a town, on the date line and around a pole."""
    global_points = rng.uniform((-90, -180), (90, 180), (n_per_group, 2))
    town_points = rng.normal((6.9, 79.9), 0.001, (n_per_group, 2))
    date_line_points = rng.uniform((-1, 179.9), (1, 180), (n_per_group, 2))
    date_line_points[::2] *= -1
    polar_points = rng.uniform((89.99, -180), (90, 180), (n_per_group, 2))
    return np.concatenate(
        [global_points, town_points, date_line_points, polar_points]
    ).tolist()


def find_nearest_brute_force(
    latitude: float, longitude: float, sites: list[tuple]
) -> tuple[str, float]:
    names, *site_coords = zip(*sites)
    (lat, lon), (query_lat, query_lon) = np.radians(site_coords), np.radians(
        [latitude, longitude]
    )
    lon_term = np.cos(lat) * np.cos(query_lat) * np.sin((lon - query_lon) / 2) ** 2
    distances_km = (
        2 * 6371 * np.arcsin(np.sqrt(np.sin((lat - query_lat) / 2) ** 2 + lon_term))
    )
    return min(zip(distances_km.round(6), names, distances_km))[1:]


@pytest.mark.parametrize("leaf_sites", [4, 1000])
def test_nearest_sites_match_brute_force(spark, leaf_sites):
    rng = np.random.default_rng(0)
    places = [(i, *point) for i, point in enumerate(make_random_points(rng, 60))]
    sites = [
        (f"site {i}", *point) for i, point in enumerate(make_random_points(rng, 200))
    ]
    nearest_df = find_nearest_sites(
        make_df(spark, PLACES_SCHEMA, places),
        "place",
        make_df(spark, SITES_SCHEMA, sites),
        leaf_sites,
    )
    expected = [(i, *find_nearest_brute_force(*point, sites)) for i, *point in places]
    assert sorted(map(tuple, nearest_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


def test_distance_ties_are_broken_by_site_name(spark):
    places = [(1, 0.0, 0.0), (2, 40.0, 180.0), (3, None, 5.0)]
    sites = [
        ("b", 0.0, 1.0),
        ("a, a hair farther", 0.0, -1.0 - 1e-10),
        ("same spot", 40.0, 180.0),
        ("Same spot", 40.0, 180.0),
        ("!off the globe", 0.0, 360.0),
    ]
    nearest_df = find_nearest_sites(
        make_df(spark, PLACES_SCHEMA, places),
        "place",
        make_df(spark, SITES_SCHEMA, sites),
    )
    assert sorted(map(tuple, nearest_df.collect())) == [
        (1, "a, a hair farther", pytest.approx(111.194927)),
        (2, "Same spot", 0),
    ]
