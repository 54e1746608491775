"""Snap bus routes and schools to the road graph and compute shortest paths.

If ``network_dir`` is set, the prepared graph is cached there and reused by later jobs on the same road data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from gleanery.functions.geo import is_valid_position
from gleanery.operators.graph import (
    distances_to_nearest,
    path_coordinates,
    shortest_paths,
    stored_network,
)
from gleanery.operators.graph.tiles import (
    RoadNetwork,
    find_road_components,
    partition_road_network,
)
from gleanery.operators.joins import join_dimension
from gleanery.operators.spatial import POSITION_COLUMNS, nearest_join
from gleanery.parallel import run_concurrently
from gleanery.plans.routes.stops import assign_stop_numbers
from gleanery.scratch import materialize


def snap_legs(stops: DataFrame, destinations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Snap each leg's endpoints to the nearest road nodes, as ``from_node`` and ``to_node``.

    ``destinations`` is the output of ``get_route_destinations``. A route's waypoints are its stops followed by its
    school. Each waypoint is snapped once and used as both the end of one leg and the start of the next.
    """
    schools = destinations.selectExpr(
        "path_id", "int(stops) AS stop_no", "school_latitude", "school_longitude"
    )
    waypoints = join_dimension(
        assign_stop_numbers(stops), schools, ["path_id", "stop_no"]
    ).selectExpr(
        "path_id",
        """stack(2, 'stop', stop_no, latitude, longitude, 'school', stop_no + 1, school_latitude, school_longitude)
            AS (kind, call_no, latitude, longitude)""",
    )
    return (
        nearest_join(materialize(waypoints.where(is_valid_position())), nodes)
        .withColumn("leg_no", expr("explode(array(call_no - 1, call_no))"))
        .groupBy("path_id", "leg_no")
        .agg(sort_array(collect_list(struct("call_no", "kind", "node_id"))).alias("at"))
        .where("size(at) = 2")
        .selectExpr(
            "* EXCEPT (at)",
            "at[1].kind AS to_kind",
            "at[0].node_id AS from_node",
            "at[1].node_id AS to_node",
        )
    )


def snap_stops(stops: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each stop's position with that of its nearest road node, where its legs start and end."""
    snapped = nearest_join(stops.select("path_id", "row_no", *POSITION_COLUMNS), nodes)
    return join_dimension(snapped.drop(*POSITION_COLUMNS), nodes, "node_id", "inner")


def find_leg_paths(
    stops: DataFrame,
    destinations: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    network_dir: str | None = None,
) -> DataFrame:
    """Return each leg with the ``length_m``, ``nodes`` and ``coordinates`` of a shortest road path, or nulls if none.

    ``destinations`` is the output of ``get_route_destinations``. Each distinct node pair is searched only once.
    """
    snapped, network = _snap_and_build_network(
        lambda: snap_legs(stops, destinations, nodes),
        "from_node",
        nodes,
        edges,
        network_dir,
    )
    paths = path_coordinates(shortest_paths(network, snapped), nodes)
    return join_dimension(snapped, paths, ["from_node", "to_node"]).select(
        *snapped.columns, "length_m", "nodes", "coordinates"
    )


def compute_school_distances(
    schools: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    network_dir: str | None = None,
) -> DataFrame:
    """Return each node with its nearest school and the road distance to it, or nulls if no school is reachable."""

    def snap_schools() -> DataFrame:
        school_points = schools.selectExpr("school_id AS target_id", *POSITION_COLUMNS)
        return nearest_join(school_points, nodes).select("node_id", "target_id")

    targets, network = _snap_and_build_network(
        snap_schools, "node_id", nodes, edges, network_dir
    )
    distances = distances_to_nearest(network, targets).withColumnRenamed(
        "target_id", "school_id"
    )
    return nodes.select("node_id").join(distances, "node_id", "left")


def _snap_and_build_network(
    snap_fn: Callable[[], DataFrame],
    source_col: str,
    nodes: DataFrame,
    edges: DataFrame,
    network_dir: str | None,
) -> tuple[DataFrame, RoadNetwork]:
    """Materialize the result of ``snap_fn`` while concurrently preparing a network for searches from ``source_col``."""
    spark = nodes.sparkSession
    if network_dir:
        return tuple(
            run_concurrently(
                spark,
                lambda: materialize(snap_fn()),
                lambda: stored_network(nodes, edges, network_dir),
            )
        )
    snapped, components = run_concurrently(
        spark,
        lambda: materialize(snap_fn()),
        lambda: find_road_components(nodes, edges),
    )
    return snapped, partition_road_network(
        nodes, components, used=snapped.select(col(source_col).alias("node"))
    )
