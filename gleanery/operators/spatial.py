"""Spatial joins implemented as equi-joins on grid cells. Both inputs have ``latitude`` and ``longitude`` columns."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
)

from gleanery.functions.geo import (
    EARTH_RADIUS_KM,
    Z_ORDER_BITS,
    to_cartesian_km,
    distance_km,
    is_valid_position,
    z_order,
)
from gleanery.operators.cleaning import with_columns_no_pushdown
from gleanery.operators.joins import fan_out_join, join_dimension, salted_join
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize_with_count

POSITION_COLUMNS = ["latitude", "longitude"]

# Right shifts that turn a position's Z-order code into the IDs of its enclosing 4194, 262, 16 and 1 km cubes.
_CUBE_SHIFTS = (57, 45, 33, 21)

# Minimum and maximum distance from the point (x, y, z) to a bounding box.
MIN_BOX_DISTANCE_SQL = """sqrt(
    pow(greatest(min_x - x, x - max_x, 0), 2)
    + pow(greatest(min_y - y, y - max_y, 0), 2)
    + pow(greatest(min_z - z, z - max_z, 0), 2))"""
MAX_BOX_DISTANCE_SQL = """sqrt(
    pow(greatest(x - min_x, max_x - x), 2)
    + pow(greatest(y - min_y, max_y - y), 2)
    + pow(greatest(z - min_z, max_z - z), 2))"""

# Pad search distances by one millimetre so that rounding errors cannot drop a match on the boundary.
TOLERANCE_KM = 1e-6


def radius_join(origins: DataFrame, points: DataFrame, radius_km: float) -> DataFrame:
    """Join each origin to all points within ``radius_km``, returning their non-position columns and ``distance_km``.

    Rows without a valid position never match. Each point is assigned to one grid cell, and each origin probes the
    four nearest cells. Skewed cells are salted. Both inputs are read twice.
    """
    origin_cells = _assign_grid_cells(origins, radius_km, "_origin", surroundings=True)
    point_cells = _assign_grid_cells(points, radius_km, "_point", surroundings=False)
    pairs = salted_join(origin_cells, point_cells, "_cell").withColumn(
        "distance_km", distance_km("_origin", "_point")
    )
    return pairs.where(col("distance_km") <= radius_km).drop(
        "_cell", "_origin", "_point"
    )


def _assign_grid_cells(
    df: DataFrame, radius_km: float, position_col: str, surroundings: bool
) -> DataFrame:
    """Add each row's grid ``_cell``, or emit one row per nearby cell if ``surroundings`` is set.

    The globe is divided into latitude bands, and each band into as many cells as fit while staying at least
    ``2 * radius_km`` across. Cells wrap at longitude 180, and a band within the radius of a pole is a single cell.
    """
    radius_rad = (max(radius_km, 0.01) + TOLERANCE_KM) / EARTH_RADIUS_KM
    band_height = 2 * math.degrees(radius_rad)
    outer_edge = f"radians(greatest(abs(_band), abs(_band + 1)) * {band_height}D)"
    cells_per_band = f"floor(pi() / asin({math.sin(radius_rad)}D / cos({outer_edge})))"

    def build_index_exprs(coord: str) -> list[str]:
        return (
            [f"floor({coord} - 0.5D)", f"floor({coord} - 0.5D) + 1"]
            if surroundings
            else [f"floor({coord})"]
        )

    bands = ", ".join(build_index_exprs(f"latitude / {band_height}D"))
    lon_indices = build_index_exprs("(longitude + 180) / 360 * _around")
    cells = ", ".join(
        f"shiftleft(_band, 32) + pmod({lon_index}, _around)"
        for lon_index in lon_indices
    )
    return (
        df.where(is_valid_position())
        .selectExpr(
            "*",
            f"struct(latitude, longitude) AS {position_col}",
            f"explode(array({bands})) AS _band",
        )
        .selectExpr(
            "*",
            f"if({outer_edge} + {radius_rad}D < pi() / 2, greatest({cells_per_band}, 1), 1) AS _around",
        )
        .selectExpr("*", f"explode(array_distinct(array({cells}))) AS _cell")
        .drop("_band", "_around", *POSITION_COLUMNS)
    )


def nearest_join(
    points: DataFrame, nodes: DataFrame, initial_radius_km: float = 0.12
) -> DataFrame:
    """Add the nearest ``node_id`` and its ``distance_km`` to every point with a valid position, at any distance.

    Ties go to the lowest ID. Both columns are null only if no node has a valid position. Points with a node within
    ``initial_radius_km`` are resolved by a single radius join and the rest by an exact search, so the radius only
    affects performance. Points and nodes are both deduplicated by position before the search.
    """
    valid_points = points.where(is_valid_position())
    min_node_id = F.min("node_id").alias("node_id")
    unique_nodes, node_count = materialize_with_count(
        nodes.where(is_valid_position()).groupBy(POSITION_COLUMNS).agg(min_node_id)
    )
    unique_points = (
        valid_points.select(POSITION_COLUMNS)
        .distinct()
        .withColumn("spot", struct(POSITION_COLUMNS))
    )
    nearby = radius_join(unique_points, unique_nodes, initial_radius_km).unionByName(
        unique_points.select("spot"), allowMissingColumns=True
    )
    first_pass, unmatched_count = materialize_with_count(
        _select_nearest(nearby), isnull("node_id")
    )
    nearest = first_pass.where("node_id IS NOT NULL")
    unmatched = first_pass.where("node_id IS NULL").select(POSITION_COLUMNS)
    if unmatched_count:
        nearest = nearest.union(
            _select_nearest(
                find_nearest_candidates(unmatched, unique_nodes, node_count)
            )
        )
    return join_dimension(valid_points, nearest, POSITION_COLUMNS).select(
        *points.columns, "node_id", "distance_km"
    )


def _select_nearest(candidates: DataFrame) -> DataFrame:
    nearest = F.min(when(col("node_id").isNotNull(), struct("distance_km", "node_id")))
    return (
        candidates.groupBy("spot.latitude", "spot.longitude")
        .agg(nearest.alias("best"))
        .select(*POSITION_COLUMNS, "best.*")
    )


def find_nearest_candidates(
    points: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return candidate pairs that include each point's nearest node, using a top-down search of Z-order cubes.

    Each cube stores the bounding box of its nodes. A cube is pruned when its box's minimum distance from the point
    exceeds another box's maximum distance, so each point retains few cubes per level regardless of the node count.
    All points in a region share the same large cubes, so to avoid skew, no join sends all of a cube's points to a
    single task.
    """
    cartesian = to_cartesian_km(*POSITION_COLUMNS)
    indexed_nodes = with_columns_no_pushdown(
        nodes, cube=shiftright(z_order(*POSITION_COLUMNS), _CUBE_SHIFTS[-1])
    )
    enclosing_cubes = array(
        *(shiftright("cube", shift - _CUBE_SHIFTS[-1]) for shift in _CUBE_SHIFTS)
    )
    boxes, box_count = materialize_with_count(
        indexed_nodes.withColumns(cartesian)
        .select(*cartesian, posexplode(enclosing_cubes).alias("level", "cube"))
        .groupBy("level", "cube")
        .agg(
            *(
                expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in cartesian
                for bound in ("min", "max")
            )
        )
    )

    parent_shift = _CUBE_SHIFTS[0]
    root_cubes = sequence(lit(0), lit(2 ** (Z_ORDER_BITS - parent_shift) - 1))
    # Partition by a string key, because a key of doubles would make Spark reshuffle at every level.
    keyed_points = points.withColumns(
        {
            "spot": struct(POSITION_COLUMNS),
            "key": concat_ws(" ", *POSITION_COLUMNS),
            **cartesian,
        }
    )
    frontier = keyed_points.repartition(
        get_full_parallelism(points.sparkSession), "key"
    ).withColumn("cube", explode(root_cubes))
    for level, shift in enumerate(_CUBE_SHIFTS):
        children = boxes.where(col("level") == level).withColumn(
            "parent", shiftright("cube", parent_shift - shift)
        )
        max_boxes = min(box_count, 2 ** (Z_ORDER_BITS - shift))
        frontier = (
            fan_out_join(
                frontier.selectExpr("spot", "key", *cartesian, "cube AS parent"),
                children,
                "parent",
                max_boxes,
            )
            .withColumn(
                "sure_within",
                F.min(expr(MAX_BOX_DISTANCE_SQL)).over(Window.partitionBy("key")),
            )
            .where(f"{MIN_BOX_DISTANCE_SQL} <= sure_within + {TOLERANCE_KM}")
        )
        parent_shift = shift

    node_cubes = indexed_nodes.select(
        "cube", "node_id", struct(POSITION_COLUMNS).alias("site")
    )
    candidates = fan_out_join(
        frontier.select("spot", "cube"), node_cubes, "cube", node_count
    )
    return candidates.select(
        "spot", "node_id", distance_km("spot", "site").alias("distance_km")
    )
