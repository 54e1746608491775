"""Exact shortest paths over a tiled road network.

Searches in a component that fits in one tile finish in a single step. For a component split across tiles, Spark keeps
the best known cost at each border node and repeats the step for the nodes that improved, so the number of passes
grows with the number of tiles a path crosses rather than its number of edges.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    flatten,
    lit,
    posexplode,
    struct,
)

from gleanery.functions.arrays import collect_ordered, remove_path_cycles
from gleanery.operators.graph import sweep
from gleanery.operators.graph.crossing import find_cross_tile_hops
from gleanery.operators.graph.labels import check_max_passes, relax_labels
from gleanery.operators.graph.tiles import PAIR_KEY, RoadNetwork, search_tiles
from gleanery.scratch import IterationStateTable, materialize


def shortest_paths(
    network: RoadNetwork, legs: DataFrame, max_passes: int | None = None
) -> DataFrame:
    """Return a shortest path's ``length_m`` and ``nodes`` for each distinct, reachable ``(from_node, to_node)`` pair.

    ``nodes`` is in travel order, includes both endpoints and has no duplicates. Path length is unlimited unless
    ``max_passes`` is given, in which case a search that needs more passes raises :class:`UnfinishedSearch`.
    """
    pairs = legs.select(PAIR_KEY).dropna().distinct()
    hops = _find_hops(network, pairs.where("from_node <> to_node"), max_passes)
    seeds = hops.selectExpr(
        "*", "false AS backward", "0D AS cost", "double('inf') AS cost_limit"
    )
    traced_hops = search_tiles(network, seeds, sweep.trace, sweep.TRACED_HOP_SCHEMA)

    path_nodes = array_prepend(
        flatten(collect_ordered("steps", "hop_no")), col("from_node")
    )
    paths = traced_hops.groupBy(PAIR_KEY).agg(
        F.sum("length_m").alias("length_m"), path_nodes.alias("nodes")
    )
    single_node_paths = pairs.where("from_node = to_node").select(
        *PAIR_KEY, lit(0.0), array("from_node")
    )
    # Hops are traced independently, so they can overlap on zero-length edges and form cycles.
    return paths.withColumn("nodes", remove_path_cycles(col("nodes"))).union(
        single_node_paths
    )


def _find_hops(
    network: RoadNetwork, pairs: DataFrame, max_passes: int | None
) -> DataFrame:
    """Return the path segments to trace, each within one tile. Pairs in different components are dropped."""
    from_components = network.components.withColumnRenamed("node", "from_node")
    to_components = network.components.selectExpr("node AS to_node", "component")
    connected_pairs = materialize(
        pairs.join(from_components, "from_node").join(
            to_components, ["to_node", "component"]
        )
    )
    single_tile_hops = connected_pairs.where("NOT is_cut").selectExpr(
        *PAIR_KEY,
        "component",
        "0L AS part",
        "0 AS hop_no",
        "from_node AS node",
        "to_node AS goal",
    )
    if network.cut_members is None:
        return single_tile_hops
    return materialize(
        single_tile_hops.unionByName(
            find_cross_tile_hops(network, connected_pairs.where("is_cut"), max_passes)
        )
    )


def path_coordinates(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the ``coordinates`` of each path's nodes, in path order, to the output of :func:`shortest_paths`."""
    waypoint = struct("node_id", struct("latitude", "longitude").alias("position"))
    return (
        paths.select(
            *PAIR_KEY, "length_m", posexplode("nodes").alias("step", "node_id")
        )
        .join(nodes, "node_id")
        .groupBy(PAIR_KEY)
        .agg(
            F.min("length_m").alias("length_m"),
            collect_ordered(waypoint, "step").alias("visits"),
        )
        .selectExpr(
            *PAIR_KEY,
            "length_m",
            "visits.node_id AS nodes",
            "visits.position AS coordinates",
        )
    )


def distances_to_nearest(
    network: RoadNetwork, targets: DataFrame, max_passes: int | None = None
) -> DataFrame:
    """Return ``distance_m`` and ``target_id`` of the nearest target for each ``node_id`` that can reach one.

    ``targets`` has ``node_id`` and ``target_id``. A single multi-source search runs from all targets over the reversed
    edges. Border nodes are settled first, then a final step computes the distances inside each tile.
    """
    target_nodes = (
        targets.dropna()
        .groupBy(col("node_id").alias("node"))
        .agg(F.min("target_id").alias("target_id"))
    )
    labels = materialize(target_nodes.selectExpr("*", "0D AS cost", "true AS is_open"))
    tile_members = network.components.where("NOT is_cut").selectExpr(
        "component", "0L AS part", "node"
    )

    def propagate_labels(
        source_labels: DataFrame, node_tiles: DataFrame, borders_only: bool
    ) -> DataFrame:
        null_endpoints = (f"bigint(NULL) AS {name}" for name in (*PAIR_KEY, "goal"))
        seeds = source_labels.join(node_tiles, "node").selectExpr(
            "*", *null_endpoints, "true AS backward", "double('inf') AS cost_limit"
        )
        return search_tiles(
            network,
            seeds,
            partial(sweep.reach, borders_only=borders_only),
            seeds.schema,
        )

    if network.cut_members is not None:
        backward_members = network.cut_members.where("backward").drop("backward")
        tile_members = tile_members.unionByName(backward_members)
        state = IterationStateTable()
        for completed_passes in count():
            frontier = labels.where("is_open")
            if frontier.isEmpty():
                break
            check_max_passes(completed_passes, max_passes)
            candidates = propagate_labels(frontier, backward_members, borders_only=True)
            labels = state.save(relax_labels(labels, candidates, ["node"]))

    final_labels = relax_labels(
        labels, propagate_labels(labels, tile_members, borders_only=False), ["node"]
    )
    return final_labels.selectExpr("node AS node_id", "cost AS distance_m", "target_id")
