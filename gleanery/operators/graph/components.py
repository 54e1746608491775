"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from gleanery.functions.geo import is_valid_position, z_order
from gleanery.operators.joins import join_dimension
from gleanery.scratch import materialize

EDGES_PER_BLOCK = 500_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each node with its component's ID (the lowest ``node_id`` in it) and node count.

    Edges are treated as undirected. Edges with an endpoint missing from ``nodes`` are ignored.
    """
    labels = find_connected_components(
        add_z_order_to_edges(nodes, edges.select("src", "dst")),
        block_edges,
        edges.count(),
    )
    members = nodes.select(col("node_id").alias("node")).join(labels, "node", "left")
    members = members.select(
        col("node").alias("node_id"), coalesce("component", "node").alias("component")
    )
    component_stats = members.groupBy("component").agg(
        F.min("node_id").alias("component_id"), F.count("*").alias("component_nodes")
    )
    return join_dimension(members, component_stats, "component").drop("component")


def add_z_order_to_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the endpoints' Z-order keys as ``place`` and ``dst_place``, dropping self-loops and dangling edges."""
    z_keys = nodes.select(
        "node_id",
        when(is_valid_position(), z_order("latitude", "longitude")).otherwise(0),
    )
    src_keys = z_keys.toDF("src", "place")
    dst_keys = z_keys.toDF("dst", "dst_place")
    return edges.where("src <> dst").join(dst_keys, "dst").join(src_keys, "src")


def find_connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK, at_most: float = math.inf
) -> DataFrame:
    """Label each endpoint ``node`` of ``edges`` with its ``component``, identified by one of the component's nodes.

    Each pass sorts the edges by ``place`` into evenly sized blocks and contracts each block's local components to one
    root each. Nodes shared by several blocks link their roots, and those links form the much smaller graph of the next
    pass. Roots are chosen with a new hash seed in each pass, so the graph shrinks by a constant factor even if
    ``place`` provides no locality. The final pass runs once the graph fits in one block. ``at_most`` is a known upper
    bound on the number of edges.
    """
    levels, sort_cols = [], ["place", "src", "dst"]
    for seed in count():
        edges = edges.select(sort_cols)
        is_last_pass = at_most <= block_edges
        blocks = (
            edges.repartition(1)
            if is_last_pass
            else edges.repartitionByRange(*sort_cols).sortWithinPartitions(sort_cols)
        )
        contract = partial(_contract_blocks, block_edges=block_edges, seed=seed)
        local_roots = materialize(
            blocks.mapInArrow(contract, "node bigint, root bigint, place bigint")
        )
        if is_last_pass:
            levels.append(local_roots.select("node", col("root").alias("component")))
            break
        aggregates = (
            F.min("root").alias("component"),
            F.max("root").alias("other"),
            F.count("*").alias("blocks"),
        )
        roots_per_node = materialize(local_roots.groupBy("node").agg(*aggregates))
        levels.append(roots_per_node.select("node", "component"))
        shared_nodes = roots_per_node.where("component <> other")
        at_most = shared_nodes.agg(F.sum(col("blocks") - 1)).first()[0]
        if not at_most:
            break
        edges = (
            local_roots.join(shared_nodes, "node")
            .where("root <> component")
            .groupBy(col("root").alias("src"), col("component").alias("dst"))
            .agg(F.min("place").alias("place"))
        )

    labels = levels.pop()
    while levels:
        merged = levels.pop().join(
            labels.toDF("component", "merged"), "component", "left"
        )
        labels = materialize(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_edges: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, block_edges):
        nodes, roots = _find_roots(
            block["src"].to_numpy(), block["dst"].to_numpy(), seed
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": roots,
                "place": pa.repeat(block["place"][0], len(nodes)),
            }
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _find_roots(
    src: np.ndarray, dst: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's nodes and their component roots, using vectorized union-find with pointer jumping."""
    ids = np.concatenate([src, dst])
    # The hash is a bijection on 64-bit integers, so it permutes the nodes without collisions.
    _, first_idx, endpoints = np.unique(
        pd.util.hash_array(ids ^ seed), return_index=True, return_inverse=True
    )
    nodes = ids[first_idx]
    root = np.arange(len(first_idx))
    a, b = np.split(endpoints, 2)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return nodes, nodes[root]
