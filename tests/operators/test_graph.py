import math
import random

import pytest
from pyspark.sql import functions as F

from gleanery.operators.graph import (
    connected_components,
    distances_to_nearest,
    shortest_paths,
    tile_network,
)
from gleanery.operators.graph.labels import UnfinishedSearch
from gleanery.operators.graph.tiles import (
    find_road_components,
    stored_network,
    partition_road_network,
)
from tests.models.geography import ReferenceRoadNetwork
from tests.support import assert_rows_equal, collect_dicts, collect_tuples

NODE_SCHEMA = "node_id bigint, latitude double, longitude double"
EDGE_SCHEMA = "src bigint, dst bigint, length_m double"
PAIR_SCHEMA = "from_node bigint, to_node bigint"


def node(node_id, latitude=0.0, longitude=0.0):
    return {"node_id": node_id, "latitude": latitude, "longitude": longitude}


def edge(src, dst, length=1.0):
    return {"src": src, "dst": dst, "length_m": length}


def town(grid_size=9):
    """Build a road grid across the antimeridian with one-way, missing, parallel, zero-length and invalid edges."""
    rng = random.Random(7)
    ids = rng.sample(range(-(2**61), 2**61), grid_size * grid_size)
    nodes = [
        node(
            ids[i],
            60 + i // grid_size / 1000,
            (359.996 + i % grid_size / 1000) % 360 - 180,
        )
        for i in range(grid_size * grid_size)
    ]
    neighbours = [
        (i, i + 1) for i in range(grid_size * grid_size) if (i + 1) % grid_size
    ] + [(i, i + grid_size) for i in range(grid_size * grid_size - grid_size)]
    edges = [
        edge(ids[a], ids[b], rng.choice([0.0, 0.1, 0.2, 0.3, 0.7]))
        for endpoints in neighbours
        for a, b in (endpoints, endpoints[::-1])
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    nodes += [node(1), node(2), node(3), node(4, 95.0, math.nan), node(5)]
    edges += [
        edge(1, 2),
        edge(2, 4),
        edge(3, 3),
        edge(2, 99),
        edge(99, ids[0]),
        edge(5, ids[0]),
    ]
    edges += [edge(ids[0], ids[-1], length) for length in (-1.0, math.nan, math.inf)]
    return nodes, edges


def create_graph_dfs(spark, nodes, edges):
    return spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(
        edges, EDGE_SCHEMA
    )


def assert_shortest_paths(spark, reference, network, pairs):
    path_rows = collect_dicts(
        shortest_paths(network, spark.createDataFrame(pairs, PAIR_SCHEMA))
    )
    paths = {
        (path["from_node"], path["to_node"]): (path["length_m"], path["nodes"])
        for path in path_rows
    }
    assert len(paths) == len(path_rows) and paths.keys() <= set(pairs)
    for pair in pairs:
        reference.check_path(*pair, *paths.get(pair, (None, None)))


@pytest.fixture(scope="module", params=[10_000, 60], ids=["whole", "cut"])
def tiled_town(request, spark):
    nodes, edges = town()
    return (
        ReferenceRoadNetwork(nodes, edges),
        tile_network(*create_graph_dfs(spark, nodes, edges), tile_edges=request.param),
        request.param,
    )


def test_tiles_respect_edge_limit(tiled_town):
    _, network, max_edges = tiled_town
    assert (
        network.edges.groupBy("component", "part")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= max_edges
    )


def test_shortest_paths_match_reference(spark, tiled_town):
    reference, network, _ = tiled_town
    rng, ids = random.Random(1), list(reference.nodes)
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(1500)] + [
        (1, 4),
        (4, 1),
        (3, 3),
        (5, ids[40]),
        (ids[40], 5),
    ]
    assert_shortest_paths(spark, reference, network, pairs)


def test_distances_to_nearest_target_match_reference(spark, tiled_town):
    reference, network, _ = tiled_town
    ids = list(reference.nodes)
    targets = {10: ids[3], 11: ids[3], 12: ids[70], 13: 3, 14: 4}
    distances_df = distances_to_nearest(
        network,
        spark.createDataFrame(
            list(targets.items()), "target_id bigint, node_id bigint"
        ),
    )
    reference.check_nearest_targets(
        targets,
        {
            node_id: (distance, target)
            for node_id, distance, target in collect_tuples(distances_df)
        },
    )


def test_high_degree_node_is_split_across_tiles(spark):
    nodes = [node(i) for i in range(120)]
    edges = [
        edge(*endpoints, float(i))
        for i in range(1, 120)
        for endpoints in ((0, i), (i, 0))
    ]
    network = tile_network(*create_graph_dfs(spark, nodes, edges), tile_edges=50)
    assert network.edges.groupBy("part").count().agg(F.max("count")).first()[0] == 50
    assert_shortest_paths(
        spark,
        ReferenceRoadNetwork(nodes, edges),
        network,
        [(i, 119 - i) for i in range(120)],
    )


@pytest.mark.parametrize("outward", [True, False])
def test_hub_neighbours_do_not_become_border_nodes(spark, outward):
    nodes = [node(i, i / 1000) for i in range(300)]
    hub_edges = [edge(0, i) if outward else edge(i, 0) for i in range(2, 300)]
    chain_edges = [edge(i, i + 1) for i in range(299)]
    network = tile_network(
        *create_graph_dfs(spark, nodes, hub_edges + chain_edges), tile_edges=150
    )
    assert network.edges.where("dst_is_border").select("dst").distinct().count() < 30


def test_shortest_paths_much_longer_than_straight_line_distance(spark):
    nodes, edges = town(6)
    edges = [edge_row | {"length_m": edge_row["length_m"] * 3000} for edge_row in edges]
    ids = [node_row["node_id"] for node_row in nodes]
    network = tile_network(*create_graph_dfs(spark, nodes, edges), tile_edges=30)
    assert_shortest_paths(
        spark,
        ReferenceRoadNetwork(nodes, edges),
        network,
        [(src, dst) for src in ids for dst in ids],
    )


def test_search_raises_when_max_passes_is_exceeded(spark):
    nodes = [node(i, i / 100) for i in range(60)]
    edges = [edge(i, i + 1) for i in range(59)]
    network = tile_network(*create_graph_dfs(spark, nodes, edges), tile_edges=5)
    with pytest.raises(UnfinishedSearch):
        shortest_paths(
            network, spark.createDataFrame([(0, 59)], PAIR_SCHEMA), max_passes=1
        )


def test_search_terminates_early_when_destination_has_no_incoming_edges(spark):
    nodes = [node(i, i / 100) for i in range(200)]
    edges = [edge(0, 1)] + [
        edge(*endpoints)
        for i in range(1, 199)
        for endpoints in ((i, i + 1), (i + 1, i))
    ]
    network = tile_network(*create_graph_dfs(spark, nodes, edges), tile_edges=10)
    assert shortest_paths(
        network, spark.createDataFrame([(100, 0)], PAIR_SCHEMA), max_passes=2
    ).isEmpty()


def test_only_used_components_are_partitioned_unless_network_is_persisted(
    spark, tmp_path
):
    two_chains = [edge(i, i + 1) for i in range(39) if i != 19]
    nodes_df, edges_df = create_graph_dfs(
        spark, [node(i, i / 100) for i in range(40)], two_chains
    )
    pruned_network = partition_road_network(
        nodes_df,
        find_road_components(nodes_df, edges_df, tile_edges=10),
        used=spark.range(1).toDF("node"),
    )
    assert_rows_equal(pruned_network.edges.select("src"), [(i,) for i in range(19)])
    for input_edges_df in (edges_df, edges_df.limit(0)):
        network = stored_network(nodes_df, input_edges_df, str(tmp_path), tile_edges=10)
    assert (
        network.edges.count() == 38
        and network.cut_members.select("component", "part").distinct().count() == 4
    )


def test_shortest_path_with_thousands_of_hops(spark):
    nodes = [node(i) for i in range(3000)]
    edges = [edge(i, i + 1) for i in range(2999)]
    paths_df = shortest_paths(
        tile_network(*create_graph_dfs(spark, nodes, edges)),
        spark.createDataFrame([(0, 2999)], PAIR_SCHEMA),
    )
    assert collect_tuples(paths_df) == [(0, 2999, 2999.0, list(range(3000)))]


@pytest.mark.parametrize("block_edges", [10_000, 16])
def test_connected_components_match_reference(spark, as_if_large, block_edges):
    nodes, edges = town()
    assert_rows_equal(
        connected_components(*create_graph_dfs(spark, nodes, edges), block_edges),
        ReferenceRoadNetwork(nodes, edges).components(),
    )


def test_connected_components_of_long_chain_without_spatial_locality(spark):
    rng = random.Random(3)
    nodes = [node(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(2000)]
    edges = [edge(i, i + 1) for i in range(1999) if i != 1499]
    expected = [(i, 0, 1500) if i < 1500 else (i, 1500, 500) for i in range(2000)]
    assert_rows_equal(
        connected_components(*create_graph_dfs(spark, nodes, edges), block_edges=200),
        expected,
    )
