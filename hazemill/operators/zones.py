"""Cluster unhealthy map markers with overlapping circles into health-risk zones.

Pairwise marker comparison is avoided because the data is skewed: a city centre may hold a large
share of the markers. Instead, space is divided into a grid of cubes small enough that all markers
in a cube overlap. That leaves finding which nearby cubes are linked, and one summary row per cube
resolves most candidate pairs:

* a pair is linked if its largest markers overlap;
* it is not linked if the gap between its bounding boxes exceeds those markers' combined radii.

Linked cubes are grouped into connected components. Unresolved pairs only matter if they would
merge two components. In that case, both cubes are repeatedly subdivided into smaller boxes until
the same two tests resolve the pair.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    struct,
)

from hazemill.functions import geo
from hazemill.functions.air_quality import SENSITIVE_LEVEL
from hazemill.operators.components import connected_components, relabel_nodes
from hazemill.operators.locations import MARKER_RADIUS_M
from hazemill.sources.scratch import WorkingTables, materialize

AXES = "xyz"
SIDES = ("left", "right")
CUBE_SIZE_M = math.floor(2 * min(MARKER_RADIUS_M) / math.sqrt(3))
SEARCH_RADIUS_CUBES = math.ceil(2 * max(MARKER_RADIUS_M) / CUBE_SIZE_M)

# After MAX_DEPTH four-way splits per axis, a box is as small as a coordinate's rounding error.
SPLITS_PER_AXIS = 4
MAX_DEPTH = 18
ROUNDING_TOLERANCE_M = 1e-7


def find_hotspot_zones(markers: DataFrame) -> DataFrame:
    """Return each unhealthy marker with its zone's name (minimum `location`), size and max risk."""
    latitude = col("latitude")
    longitude = col("longitude")
    unhealthy_markers = materialize(
        markers.filter(
            (col("risk_level") >= SENSITIVE_LEVEL) & geo.on_globe(latitude, longitude)
        )
        .select("location", "risk_level", "radius_m", latitude, longitude)
        .withColumns(geo.cartesian_m(latitude, longitude))
    )
    classified_pairs = materialize(
        _judge(_find_candidate_cube_pairs(unhealthy_markers))
    )
    coarse_components = materialize(
        connected_components(classified_pairs.filter("linked"))
    )
    unresolved_pairs = relabel_nodes(
        classified_pairs.filter(~col("linked")), coarse_components, "a", "b"
    ).filter("a != b")
    refined_components = connected_components(
        _resolve_candidate_pairs(unresolved_pairs, unhealthy_markers)
    )

    marker_cubes = unhealthy_markers.select(
        "location", "risk_level", _box_id_at_depth(0).alias("group")
    )
    members = materialize(
        relabel_nodes(
            relabel_nodes(marker_cubes, coarse_components, "group"),
            refined_components,
            "group",
        )
    )
    zones = members.groupBy("group").agg(
        F.min("location").alias("zone"),
        count("*").alias("zone_size"),
        F.max("risk_level").alias("zone_risk"),
    )
    return members.join(materialize(zones), "group").drop("group", "risk_level")


def _box_id_at_depth(depth: int) -> Column:
    """Return the ID of a marker's box after `depth` subdivisions. Depth 0 boxes are the cubes."""
    scale = float(SPLITS_PER_AXIS) ** depth
    return struct(
        *(floor(col(axis) / CUBE_SIZE_M * scale).alias(axis) for axis in AXES)
    )


def _summarize_boxes(markers: DataFrame, depth: int, side: str) -> DataFrame:
    """Summarise each non-empty box's largest marker and bounds in a struct column named `side`."""
    boxes = markers.groupBy(
        _box_id_at_depth(depth).alias("box"),
        _box_id_at_depth(depth - 1).alias("parent"),
    ).agg(
        F.max(struct("radius_m", "latitude", "longitude")).alias("largest"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )
    return boxes.select(struct("*").alias(side))


def _find_candidate_cube_pairs(markers: DataFrame) -> DataFrame:
    """Pair cubes `a` and `b` in the same or adjacent blocks. The grid bounds the join fan-out."""

    def block_id(cube_column: str, offset: Column) -> Column:
        block_coords = [
            floor(col(cube_column)[axis] / SEARCH_RADIUS_CUBES) for axis in AXES
        ]
        return struct(
            *((block_coords[i] + offset[i]).alias(axis) for i, axis in enumerate(AXES))
        )

    neighbor_offsets = lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=len(AXES))]
    )
    left_cubes = _summarize_boxes(markers, 0, "left").withColumns(
        {"a": col("left.box"), "block": block_id("left.box", lit([0, 0, 0]))}
    )
    right_cubes = (
        _summarize_boxes(markers, 0, "right")
        .withColumn("shift", explode(neighbor_offsets))
        .withColumns(
            {"b": col("right.box"), "block": block_id("right.box", col("shift"))}
        )
    )
    return left_cubes.join(right_cubes, "block").filter("a < b")


def _judge(pairs: DataFrame) -> DataFrame:
    """Drop box pairs whose markers cannot overlap, and flag confirmed overlaps as `linked`."""
    left, right = map(col, SIDES)
    left_marker = left.largest
    right_marker = right.largest
    radius_sum_m = left_marker.radius_m + right_marker.radius_m
    distance_m = 1000 * geo.distance_km(
        left_marker.latitude,
        left_marker.longitude,
        right_marker.latitude,
        right_marker.longitude,
    )

    def axis_gap(axis: str) -> Column:
        left_gap = left.low[axis] - right.high[axis]
        right_gap = right.low[axis] - left.high[axis]
        return greatest(left_gap, right_gap, lit(0.0))

    can_subdivide = (left.low != left.high) | (right.low != right.high)
    return (
        pairs.filter(
            reduce(hypot, map(axis_gap, AXES)) <= radius_sum_m + ROUNDING_TOLERANCE_M
        )
        .withColumn("linked", distance_m <= radius_sum_m)
        .filter(col("linked") | can_subdivide)
        .select(
            "a",
            "b",
            "linked",
            *(col(f"{side}.box").alias(f"{side}_box") for side in SIDES),
        )
    )


def _resolve_candidate_pairs(
    unresolved_pairs: DataFrame, markers: DataFrame
) -> DataFrame:
    """Subdivide unresolved box pairs and return edges `a`-`b` for those whose markers overlap."""
    edges = unresolved_pairs.select("a", "b").limit(0)
    with WorkingTables() as work:
        for depth in range(1, MAX_DEPTH + 1):
            if unresolved_pairs.isEmpty():
                break
            for side in SIDES:
                is_child_box = col(f"{side}_box") == col(f"{side}.parent")
                unresolved_pairs = unresolved_pairs.join(
                    _summarize_boxes(markers, depth, side), is_child_box
                )
            classified_pairs = work.store(_judge(unresolved_pairs))
            new_edges = classified_pairs.filter("linked").select("a", "b").distinct()
            edges = edges.union(new_edges)
            unresolved_pairs = classified_pairs.join(new_edges, ["a", "b"], "left_anti")
        return materialize(edges)
