"""Partition a road graph into tiles of bounded size and run searches within them."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, ceil, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gleanery.functions.numbers import is_finite
from gleanery.operators.graph.components import (
    find_connected_components,
    add_z_order_to_edges,
)
from gleanery.operators.joins import join_dimension
from gleanery.operators.ranking import assign_ids
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize, materialize_with_count
from gleanery.sources.storage import exists, read_first_line, write_line

MAX_TILE_EDGES = 32_768
HUB_DEGREE_THRESHOLD = 64
SEARCHES_PER_SALT = 1024

TILE_KEY = ["component", "part"]
PAIR_KEY = ["from_node", "to_node"]
_EDGE_COLUMNS = ["component", "src", "dst", "length_m"]
_STORED_TABLES = ("edges", "components", "cut_members")


@dataclass(frozen=True)
class RoadNetwork:
    """A tiled graph. A component that fits in one tile uses part 0; a larger one is split into several parts.

    ``edges`` holds each edge's tile and whether its endpoints are border nodes (nodes shared with other tiles). A
    tile's edges are distributed across partitions, so that all tasks share the work of replicating a hot tile.
    ``components`` has one row per node with an edge, with ``is_cut`` indicating whether its component is split.
    ``cut_members`` maps each node of a split component to the tiles where it has outgoing edges, or incoming edges
    when ``backward`` is true. It is None if no component is split.
    """

    nodes: DataFrame
    edges: DataFrame
    components: DataFrame
    cut_members: DataFrame | None


class RoadComponents(NamedTuple):
    """Materialized edges and nodes labelled by ``component``, plus any components that exceed the tile size."""

    roads: DataFrame
    labels: DataFrame
    oversized: DataFrame | None
    tile_edges: int


def tile_network(
    nodes: DataFrame, edges: DataFrame, tile_edges: int = MAX_TILE_EDGES
) -> RoadNetwork:
    """Partition the full graph into searchable tiles of at most ``tile_edges`` edges."""
    return partition_road_network(nodes, find_road_components(nodes, edges, tile_edges))


def stored_network(
    nodes: DataFrame, edges: DataFrame, folder: str, tile_edges: int = MAX_TILE_EDGES
) -> RoadNetwork:
    """Load the network from ``folder``, building and saving it on first use. Use a new folder when the roads change."""
    spark = nodes.sparkSession
    manifest_path = f"{folder}/_tables"
    table_names = (
        read_first_line(spark, manifest_path).split()
        if exists(spark, manifest_path)
        else []
    )
    if not table_names:
        network = tile_network(nodes, edges, tile_edges)
        table_names = [
            name for name in _STORED_TABLES if getattr(network, name) is not None
        ]
        for name in table_names:
            getattr(network, name).write.parquet(f"{folder}/{name}", mode="overwrite")
        write_line(spark, manifest_path, " ".join(table_names))
    return RoadNetwork(
        nodes,
        *(
            spark.read.parquet(f"{folder}/{name}") if name in table_names else None
            for name in _STORED_TABLES
        ),
    )


def find_road_components(
    nodes: DataFrame, edges: DataFrame, tile_edges: int = MAX_TILE_EDGES
) -> RoadComponents:
    """Find the connected components of a road graph.

    Edges with an unknown endpoint or a negative or non-finite length are dropped. Parallel edges are deduplicated,
    keeping the shortest.
    """
    valid_edges = edges.where((col("length_m") >= 0) & is_finite(col("length_m")))
    deduplicated_edges = valid_edges.groupBy("src", "dst").agg(
        F.min("length_m").alias("length_m")
    )
    z_ordered_edges, edge_count = materialize_with_count(
        add_z_order_to_edges(nodes, deduplicated_edges)
    )
    labels = find_connected_components(z_ordered_edges, at_most=edge_count)
    roads = materialize(
        z_ordered_edges.join(labels.withColumnRenamed("node", "src"), "src")
    )
    if edge_count <= tile_edges:
        return RoadComponents(roads, labels, None, tile_edges)
    oversized_sizes = (
        roads.groupBy("component").count().where(col("count") > tile_edges)
    )
    oversized, oversized_count = materialize_with_count(
        oversized_sizes.selectExpr("component", "true AS is_cut")
    )
    return RoadComponents(
        roads, labels, oversized if oversized_count else None, tile_edges
    )


def partition_road_network(
    nodes: DataFrame, road_components: RoadComponents, used: DataFrame | None = None
) -> RoadNetwork:
    """Partition the connected components into tiles.

    Oversized components are split along the Z-order curve. Partitioning is by edge, so the size limit holds even for
    a node whose degree exceeds it. If ``used`` is given, its ``node`` column lists the start node of every search,
    and oversized components that contain none of those nodes are skipped instead of being split.
    """
    roads, labels, oversized, tile_edges = road_components
    if oversized is None:
        return RoadNetwork(
            nodes,
            _assign_single_tile(roads),
            labels.withColumn("is_cut", lit(False)),
            None,
        )

    components_to_split = oversized
    if used is not None:
        components_to_split = oversized.join(
            labels.join(used.distinct(), "node").select("component").distinct(),
            "component",
        )
    single_tile_edges = _assign_single_tile(
        roads.join(oversized, "component", "left_anti")
    )
    split_edges, tile_members = _split_into_tiles(
        roads.join(components_to_split, "component", "left_semi"), tile_edges
    )
    tiled_edges = materialize(
        single_tile_edges.unionByName(split_edges).repartition("src", "dst")
    )
    components = labels.join(oversized, "component", "left").fillna({"is_cut": False})
    return RoadNetwork(nodes, tiled_edges, components, tile_members)


def _assign_single_tile(roads: DataFrame) -> DataFrame:
    return roads.selectExpr(
        *_EDGE_COLUMNS, "0L AS part", "false AS src_is_border", "false AS dst_is_border"
    )


def _split_into_tiles(roads: DataFrame, tile_edges: int) -> tuple[DataFrame, DataFrame]:
    """Return the edges with their part and border flags, and each tile's member nodes by search direction.

    An edge is assigned by the position of its source, or of its destination if the source is a hub. This makes the
    hub a border node instead of all its neighbours.
    """
    hubs = (
        roads.groupBy("src")
        .count()
        .where(col("count") > HUB_DEGREE_THRESHOLD)
        .selectExpr("src", "true AS from_hub")
    )
    z_ordered_edges = join_dimension(roads, hubs, "src").selectExpr(
        *_EDGE_COLUMNS, "if(from_hub, dst_place, place) AS place"
    )
    numbered_edges = assign_ids(
        z_ordered_edges, ["place", "src", "dst"], "number", start=0, by=["component"]
    )
    tiled_edges = numbered_edges.selectExpr(
        *_EDGE_COLUMNS, f"number div {tile_edges:d} AS part"
    )
    tile_members = materialize(
        tiled_edges.selectExpr(
            *TILE_KEY, "stack(2, src, false, dst, true) AS (node, backward)"
        ).distinct()
    )
    border_flags = tile_members.groupBy("node").agg(F.min("part") < F.max("part"))
    for endpoint in ("src", "dst"):
        tiled_edges = join_dimension(
            tiled_edges, border_flags.toDF(endpoint, f"{endpoint}_is_border"), endpoint
        )
    return tiled_edges, tile_members


def search_tiles(
    network: RoadNetwork,
    seeds: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call ``search_fn(seeds, edges)`` for each tile that has seeds.

    Each seed specifies its tile, direction (``backward``) and search (``from_node`` and ``to_node``). Searches in a
    hot tile are salted (``lane``) and its edges are replicated per salt, so each call's input size stays bounded.
    """
    search_hash = xxhash64(*PAIR_KEY)
    num_salts = ceil(approx_count_distinct(search_hash) / SEARCHES_PER_SALT)
    salt_counts, total_salts = materialize_with_count(
        seeds.groupBy(*TILE_KEY, "backward").agg(num_salts.alias("lanes")), col("lanes")
    )
    salted_seeds = seeds.join(salt_counts, [*TILE_KEY, "backward"]).select(
        *seeds.columns, pmod(search_hash, "lanes").alias("lane")
    )
    replicated_edges = (
        network.edges.join(salt_counts, TILE_KEY)
        .selectExpr("*", "explode(sequence(0L, lanes - 1)) AS lane")
        .drop("lanes")
    )

    group_keys = [*TILE_KEY, "backward", "lane"]
    num_partitions = min(
        get_full_parallelism(seeds.sparkSession), 2 * (total_salts or 1)
    )
    left, right = (
        df.toDF(*df.columns)
        .repartition(num_partitions, *group_keys)
        .groupBy(group_keys)
        for df in (salted_seeds, replicated_edges)
    )
    return left.cogroup(right).applyInArrow(
        lambda tile_seeds, edges: search_fn(tile_seeds.drop_columns("lane"), edges),
        schema,
    )
