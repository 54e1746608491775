"""Exact verification of candidate groups: find the bags connected by weighted Jaccard similarity >= a threshold.

Groups are split into blocks of bounded weight, and each tile (unit of comparison) holds at most two blocks. A tile emits
one link per member, to a root within that tile, so pairs are never materialized as rows. Each block is first compared
with the group's pivot, its most central member. Bags linked to the pivot already share a connected component and are
not compared with each other across blocks, which keeps the cost linear for large near-duplicate clusters. The
remaining bags are then compared with every block, so no link is missed.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from gleanery.llm.batches import lengths_to_offsets, offsets_to_run_indices
from gleanery.operators.joins import join_dimension, semi_join_ids
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize

BLOCK_WEIGHT = 400_000
BLOCK_BAGS = 800

# Items that occur in more bags than this are counted by matrix multiplication; the rest are counted pairwise.
_COMMON_ITEM_MIN_BAGS = 16
_COLUMNS_PER_PRODUCT = 2048


def find_verified_links(
    members: DataFrame, bags: DataFrame, threshold: float, block_weight: int
) -> DataFrame:
    """Return (``doc_id``, ``root``) links with the same connected components as the similar pairs within each group.

    ``members`` has ``doc_id``, ``group`` and ``centrality``; the materialized ``bags`` has ``doc_id``, ``weight`` and
    ``items``. A block holds about ``block_weight`` items, in at most about ``BLOCK_BAGS`` bags.
    """

    def count_blocks(load: Column) -> Column:
        return ceil(coalesce(F.sum(load), lit(0)) / block_weight)

    def assign_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("doc_id"), col(num_blocks_col))

    def make_tile_id(left_block: Column, right_block: Column) -> Column:
        return shiftleft(least(left_block, right_block), 32) + greatest(
            left_block, right_block
        )

    def list_block_ids(num_blocks: Column) -> Column:
        return sequence(lit(0).cast("bigint"), num_blocks - 1)

    # A bag is never split, so cap its load at one block regardless of its weight.
    load = least(greatest("weight", lit(block_weight // BLOCK_BAGS)), lit(block_weight))
    members = members.join(bags.select("doc_id", load.alias("load")), "doc_id")
    pivot = max_by("doc_id", struct("centrality", "doc_id")).alias("pivot")
    groups = members.groupBy("group").agg(
        pivot, count_blocks(col("load")).alias("blocks")
    )
    memberships = materialize(
        join_dimension(members.drop("centrality"), groups, "group", "inner")
    )
    is_pivot = col("doc_id") == col("pivot")
    tile_ids = when(is_pivot, list_block_ids(col("blocks"))).otherwise(
        array(assign_block("blocks"))
    )
    links = _link_tiles(memberships, tile_ids, bags, threshold)

    multi_block_members = memberships.where("blocks > 1")
    if multi_block_members.isEmpty():
        return links
    multi_block_members = multi_block_members.join(links, "doc_id", "left")
    multi_block_members = materialize(
        multi_block_members.withColumn(
            "settled", is_pivot | col("root").eqNullSafe(col("pivot"))
        )
    )
    block_counts = multi_block_members.groupBy("group").agg(
        count_blocks(when(~col("settled"), col("load"))).alias("open_blocks"),
        count_blocks(when(col("settled"), col("load"))).alias("settled_blocks"),
    )
    # Open blocks (not linked to the pivot) are numbered first and paired with all others; settled blocks only with open ones.
    is_settled = col("settled")
    num_open_blocks = col("open_blocks")
    block_id = when(
        is_settled, num_open_blocks + assign_block("settled_blocks")
    ).otherwise(assign_block("open_blocks"))
    paired_blocks = list_block_ids(
        when(is_settled, num_open_blocks).otherwise(
            num_open_blocks + col("settled_blocks")
        )
    )
    tile_ids = transform(
        F.filter(paired_blocks, lambda other: other != block_id),
        lambda other: make_tile_id(block_id, other),
    )
    pending_members = join_dimension(
        multi_block_members, block_counts.where("open_blocks > 0"), "group", "inner"
    )
    return links.union(
        _link_tiles(
            pending_members,
            tile_ids,
            semi_join_ids(bags, multi_block_members, "doc_id"),
            threshold,
        )
    )


def count_pairwise_overlaps(items: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Count the items shared by each pair of bags. ``items`` concatenates ``weights[i]`` distinct values per bag."""
    num_bags = len(weights)
    bag_indices = offsets_to_run_indices(lengths_to_offsets(weights))
    codes = pd.factorize(items)[0]
    frequencies = np.bincount(codes)[codes]
    overlaps = np.zeros((num_bags, num_bags), np.int32)
    is_common = frequencies > (
        _COMMON_ITEM_MIN_BAGS if num_bags > 4 * _COMMON_ITEM_MIN_BAGS else 1
    )

    is_rare = ~is_common & (frequencies > 1)
    item_idx, bag_idx = np.divmod(
        np.sort(codes[is_rare] * num_bags + bag_indices[is_rare]), num_bags
    )
    for lag in range(1, frequencies[is_rare].max(initial=0)):
        is_same_item = item_idx[lag:] == item_idx[:-lag]
        np.add.at(
            overlaps.ravel(),
            bag_idx[:-lag][is_same_item] * num_bags + bag_idx[lag:][is_same_item],
            np.int32(1),
        )
    overlaps += overlaps.T

    item_idx, bag_idx = np.divmod(
        np.sort(pd.factorize(codes[is_common])[0] * num_bags + bag_indices[is_common]),
        num_bags,
    )
    for start in range(0, item_idx.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(item_idx, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros((num_bags, item_idx[chunk][-1] - start + 1), np.float32)
        incidence[bag_idx[chunk], item_idx[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, weights)
    return overlaps


def _link_tiles(
    memberships: DataFrame, tile_ids: Column, bags: DataFrame, threshold: float
) -> DataFrame:
    member_bags = memberships.select(
        "doc_id", "group", "pivot", tile_ids.alias("tiles")
    ).join(bags, "doc_id")
    exploded = member_bags.select(
        "doc_id", "group", "pivot", "items", explode("tiles").alias("tile")
    )
    by_tile = exploded.repartition(
        get_full_parallelism(memberships.sparkSession), "group", "tile"
    ).groupBy("group", "tile")
    return materialize(
        by_tile.applyInArrow(
            lambda tile: _link_tile(tile, threshold), "doc_id bigint, root bigint"
        )
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each bag to the root of its connected component: the pivot if it is a member, otherwise the lowest id."""
    ids = tile["doc_id"].to_numpy()
    weights = pc.list_value_length(tile["items"]).to_numpy()
    overlaps = count_pairwise_overlaps(
        pc.list_flatten(tile["items"]).to_numpy(), weights
    )
    is_similar = overlaps / (weights[:, None] + weights - overlaps) >= threshold
    roots = ids.copy()
    is_unvisited = is_similar.sum(axis=1) > 1
    for start in np.lexsort((ids, ids != tile["pivot"][0].as_py())):
        frontier = np.array([start] if is_unvisited[start] else [], np.int64)
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & is_unvisited)
    return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})
