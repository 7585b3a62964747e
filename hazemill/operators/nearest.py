"""Exact nearest-neighbor search on the globe, with no distance limit and no cross join.

Sites are indexed in a tree of grid cells, each subdivided into 8 by 8 children. All query points
traverse the tree together, with one join per level. For each point, a cell is pruned if its
bounding box is farther away than a known site, and great-circle distances are computed only for
sites in the remaining leaf cells. Bounding boxes use 3D Cartesian coordinates, so the poles and
the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from hazemill.functions import geo
from hazemill.functions.numeric import comparable
from hazemill.sources.scratch import materialize

# Cells at the deepest level are about 4 cm wide. Traversal stops earlier if no cell exceeds the
# leaf size.
LEVELS = 10
BITS_PER_LEVEL = 3
MAX_SITES_PER_LEAF = 32

# Distances are compared to the millimeter, so a site that is slightly farther may still tie.
TIE_MARGIN_M = 0.002

AXES = ("x", "y", "z")


def find_nearest_sites(
    points: DataFrame, key: str, sites: DataFrame, leaf_size: int = MAX_SITES_PER_LEAF
) -> DataFrame:
    """Return each point's unique `key`, its nearest `site` and the great-circle `distance_km`.

    Both inputs need `latitude` and `longitude`; rows with invalid coordinates are ignored. `site`
    can be of any orderable type. Distances equal to the millimeter are tie-broken by the smallest
    `site`. The result is empty if there are no sites. `leaf_size` does not affect the result.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    has_valid_coords = geo.on_globe(latitude, longitude)
    cartesian_cols = geo.cartesian_m(latitude, longitude)
    unique_sites = materialize(
        sites.filter(has_valid_coords)
        .groupBy(latitude, longitude)
        .agg(F.min("site").alias("site"))
    )
    tree = materialize(_build_octree(unique_sites.withColumns(cartesian_cols)))
    deepest_overfull_level = (
        tree.filter(col("n_sites") > leaf_size).agg(F.max("level")).first()[0]
    )
    depth = min((deepest_overfull_level or 0) + 1, LEVELS)

    candidates = points.filter(has_valid_coords).select(key, latitude, longitude)
    candidates = candidates.withColumns({**cartesian_cols, "cell": _cell_id(lit(0))})
    for level in range(1, depth + 1):
        candidates = _expand_candidate_cells(
            candidates, key, tree.filter(col("level") == level)
        )

    leaves = unique_sites.select(_cell_id(lit(depth)), "site", latitude, longitude)
    distance = geo.distance_km(
        latitude, longitude, col("site_latitude"), col("site_longitude")
    )
    nearest = F.min(struct(comparable(distance), "site", distance.alias("distance_km")))
    return (
        candidates.join(
            leaves.toDF("cell", "site", "site_latitude", "site_longitude"), "cell"
        )
        .groupBy(key)
        .agg(nearest.alias("best"))
        .select(key, "best.site", "best.distance_km")
    )


def _cell_id(level: Column) -> Column:
    """Return the ID of the cell containing a row's coordinates. Level 0 is the whole globe."""
    grid_size = 1 << (LEVELS * BITS_PER_LEVEL)

    def grid_index(coord_col: str) -> Column:
        finest_index = least(
            floor((col(coord_col) + 180) / 360 * grid_size), lit(grid_size - 1)
        )
        return call_function(
            "shiftright", finest_index, (LEVELS - level) * BITS_PER_LEVEL
        )

    return grid_index("latitude") * grid_size + grid_index("longitude")


def _build_octree(sites: DataFrame) -> DataFrame:
    """Return each non-empty cell with its parent, bounding box and one site position (`member`)."""
    level = col("level")
    return (
        sites.withColumn("level", explode(sequence(lit(1), lit(LEVELS))))
        .groupBy(
            level, _cell_id(level - 1).alias("parent"), _cell_id(level).alias("cell")
        )
        .agg(
            count("*").alias("n_sites"),
            struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
            F.min(struct(*AXES)).alias("member"),
        )
    )


def _expand_candidate_cells(
    candidates: DataFrame, key: str, children: DataFrame
) -> DataFrame:
    """Replace each point's candidate cells with the children that may contain its nearest site."""

    def euclidean_norm(offsets: list[Column]) -> Column:
        return sqrt(sum(offset * offset for offset in offsets))

    def axis_offset(point_col: str, axis: str) -> Column:
        return col(point_col)[axis] - col(axis)

    box_distance = euclidean_norm(
        [
            greatest(axis_offset("low", x), -axis_offset("high", x), lit(0.0))
            for x in AXES
        ]
    )
    member_distance = euclidean_norm([axis_offset("member", axis) for axis in AXES])
    return (
        candidates.withColumnRenamed("cell", "parent")
        .join(children, "parent")
        .select(
            *candidates.columns,
            box_distance.alias("to_box"),
            member_distance.alias("to_member")
        )
        .withColumn("reach", F.min("to_member").over(Window.partitionBy(key)))
        .filter(col("to_box") <= col("reach") + TIE_MARGIN_M)
        .select(*candidates.columns)
    )
