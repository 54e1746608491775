"""Exact density clustering of weighted points, without enumerating every pair of points in dense areas.

Points are bucketed into grid cubes small enough that any two points in a cube are within the search radius. Within a
cube they are sorted along a Z-order curve and grouped into a tree of consecutive runs, each with a bounding box and a
total weight. A box entirely within the radius of a query point contributes its total weight directly. Only boxes that
cross the radius boundary are expanded.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, min_by, struct, xxhash64

from gleanery.functions.geo import (
    EARTH_RADIUS_KM,
    to_cartesian_km,
    distance_km,
    z_order,
)
from gleanery.operators.graph.components import find_connected_components
from gleanery.operators.joins import fan_out_join, join_dimension
from gleanery.operators.ranking import assign_ids
from gleanery.operators.spatial import (
    MAX_BOX_DISTANCE_SQL,
    MIN_BOX_DISTANCE_SQL,
    POSITION_COLUMNS,
    TOLERANCE_KM,
    radius_join,
)
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize, materialize_with_count

FAN_OUT = 32


class WeightedPointIndex:
    """Spatial index for radius queries of ``km``. Points must be distinct, valid and have a positive ``weight``."""

    def __init__(self, points: DataFrame, km: float, fan_out: int = FAN_OUT) -> None:
        if not km > TOLERANCE_KM:
            raise ValueError("the radius must be above a millimetre")
        self.km, self._fan_out = km, fan_out
        self._chord = (
            2 * EARTH_RADIUS_KM * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
        )
        bucketed = points.select(*POSITION_COLUMNS, "weight", self.cube().alias("cube"))
        numbered = assign_ids(
            bucketed,
            [z_order(*POSITION_COLUMNS), *POSITION_COLUMNS],
            "number",
            start=0,
            by=["cube"],
        )
        self._spots, self._count = materialize_with_count(
            numbered.withColumns(to_cartesian_km(*POSITION_COLUMNS))
        )
        max_number = self._spots.agg(F.max("number")).first()[0] or 0
        self._depth = 1
        while fan_out**self._depth <= max_number:
            self._depth += 1

    def cube(self) -> Column:
        """Return a 64-bit hash identifying the grid cube that contains a row's position."""
        side = (self._chord - TOLERANCE_KM) / math.sqrt(3)
        return xxhash64(
            *(
                floor(axis / side)
                for axis in to_cartesian_km(*POSITION_COLUMNS).values()
            )
        )

    def near(self, origins: DataFrame) -> DataFrame:
        """Return partial sums of ``weight`` for each ``origin`` and each ``cube`` with points in its radius.

        ``origins`` must be materialized, and its rows are returned as the ``origin`` struct. The partial sums for an
        origin add up to the total weight of all points at most ``km`` from it.
        """
        origin_cols = [
            struct("*").alias("origin"),
            *(
                axis.alias(name)
                for name, axis in to_cartesian_km(*POSITION_COLUMNS).items()
            ),
        ]
        # Double the radius, since every point in a cube is within `km` of the cube's representative point.
        candidates = radius_join(
            origins.select(*origin_cols, *POSITION_COLUMNS),
            self._boxes(self._depth),
            2 * self.km,
        )
        is_inside = expr(MAX_BOX_DISTANCE_SQL) < self._chord - TOLERANCE_KM
        partial_sums = []
        num_partitions = get_full_parallelism(origins.sparkSession)
        for level in reversed(range(self._depth)):
            in_range = candidates.where(
                expr(MIN_BOX_DISTANCE_SQL) <= self._chord + TOLERANCE_KM
            )
            in_range = materialize(
                in_range.select(
                    "origin", *"xyz", "cube", "run", "weight", is_inside.alias("inside")
                )
            )
            partial_sums.append(in_range.where("inside"))
            on_boundary = in_range.where("NOT inside").selectExpr(
                "origin", *"xyz", "struct(cube, run) AS parent"
            )
            parent = expr(f"struct(cube, run div {self._fan_out:d} AS run)")
            children = self._boxes(level).withColumn("parent", parent)
            candidates = fan_out_join(
                on_boundary.repartition(num_partitions, *"xyz"),
                children,
                "parent",
                self._count,
            )
        partial_sums.append(
            candidates.withColumn("spot", struct(POSITION_COLUMNS)).where(
                distance_km("origin", "spot") <= self.km
            )
        )
        return reduce(
            DataFrame.union,
            (df.select("origin", "cube", "weight") for df in partial_sums),
        )

    def _boxes(self, level: int) -> DataFrame:
        """Return the bounding box, total weight and representative point of each run of ``fan_out ** level`` points."""
        bounds = (
            expr(f"{func}({axis}) AS {func}_{axis}")
            for axis in "xyz"
            for func in ("min", "max")
        )
        representative = (
            min_by(name, "number").alias(name) for name in POSITION_COLUMNS
        )
        runs = self._spots.groupBy(
            "cube", expr(f"number div {self._fan_out**level:d} AS run")
        )
        return runs.agg(F.sum("weight").alias("weight"), *bounds, *representative)


class DensityClusters:
    """DBSCAN-style clustering of materialized ``points``: distinct, valid positions with a positive ``weight``.

    A point is a core point if the points within ``km``, including itself, have a total weight of at least
    ``min_weight``. Core points connected by steps of at most ``km`` form one cluster. ``members`` holds the core
    points with all their input columns, their ``nearby_weight`` and a ``cluster`` ID.
    """

    def __init__(
        self, points: DataFrame, km: float, min_weight: float, fan_out: int = FAN_OUT
    ) -> None:
        partial_sums = WeightedPointIndex(points, km, fan_out).near(
            points.select(POSITION_COLUMNS)
        )
        nearby_weights = (
            partial_sums.select("origin.*", "weight")
            .groupBy(POSITION_COLUMNS)
            .agg(F.sum("weight").alias("nearby_weight"))
        )
        core_points = materialize(
            points.join(
                nearby_weights.where(col("nearby_weight") >= min_weight),
                POSITION_COLUMNS,
            )
        )
        self._dense = WeightedPointIndex(core_points, km, fan_out)
        # Core points in the same cube always share a cluster, so use cubes as the graph nodes.
        neighbors = self._dense.near(
            core_points.select(*POSITION_COLUMNS, self._dense.cube().alias("src"))
        )
        edges = neighbors.groupBy("origin.src", col("cube").alias("dst")).agg(
            F.min("origin").alias("place")
        )
        edges, edge_count = materialize_with_count(
            edges.withColumn("place", z_order("place.latitude", "place.longitude"))
        )
        self._clusters = find_connected_components(edges, at_most=edge_count).toDF(
            "cube", "cluster"
        )
        self.members = join_dimension(
            core_points.withColumn("cube", self._dense.cube()), self._clusters, "cube"
        ).drop("cube")

    def near(self, points: DataFrame) -> DataFrame:
        """Return one row per point and ``cluster`` with a member within ``km``. ``points`` must be materialized."""
        matches = join_dimension(
            self._dense.near(points), self._clusters, "cube", "inner"
        )
        return matches.select("origin.*", "cluster").distinct()
