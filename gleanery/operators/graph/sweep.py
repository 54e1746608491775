"""Shortest-path search within a single tile, vectorized across many searches with NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LABELS_PER_SWEEP = 2_000_000
TRACED_HOP_SCHEMA = (
    "from_node bigint, to_node bigint, hop_no int, length_m double, steps array<bigint>"
)


class Tile:
    """A tile's edges in compressed sparse row (CSR) format.

    A label is the flat index ``search_idx * width + node_idx``. The last node index is a sentinel for missing nodes.
    """

    def __init__(self, edges: pa.Table, backward: bool):
        endpoint_cols = ("dst", "src") if backward else ("src", "dst")
        edges = edges.sort_by([(name, "ascending") for name in endpoint_cols])
        self.ids, node_idx = np.unique(
            np.concatenate([edges[name] for name in endpoint_cols]), return_inverse=True
        )
        self.width = len(self.ids) + 1
        tails, self.heads = np.split(node_idx, 2)
        self.lengths = edges["length_m"].to_numpy()
        self.first_edge = np.searchsorted(tails, np.arange(self.width + 1))
        self.is_border = np.zeros(self.width, bool)
        self.is_border[node_idx] = np.concatenate(
            [edges[f"{name}_is_border"] for name in endpoint_cols]
        )

    def labels(self, search_idx: np.ndarray, node_ids: pa.ChunkedArray) -> np.ndarray:
        in_tile = node_ids.is_valid().to_numpy() & np.isin(
            node_ids.fill_null(0), self.ids
        )
        return search_idx * self.width + np.where(
            in_tile, np.searchsorted(self.ids, node_ids.fill_null(0)), self.width - 1
        )

    def batches(
        self, seeds: pa.Table, search_idx: np.ndarray
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Yield the seeds in batches of searches that fit in memory, with each batch's searches reindexed from 0."""
        batch_ids, local_idx = np.divmod(
            search_idx, max(1, LABELS_PER_SWEEP // self.width)
        )
        for batch_id in range(batch_ids.max() + 1):
            yield seeds.filter(batch_ids == batch_id), local_idx[batch_ids == batch_id]

    def sweep(
        self, seeds: pa.Table, search_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Relax edges until convergence and return each label's minimum cost, predecessor and source seed index.

        A search prunes paths whose cost reaches its ``cost_limit`` or the best known cost to its ``goal``.
        """
        num_searches = search_idx.max() + 1
        cost_limit = np.empty(num_searches)
        goal = np.empty(num_searches, int)
        cost_limit[search_idx], goal[search_idx] = seeds["cost_limit"], self.labels(
            search_idx, seeds["goal"]
        )
        cost = np.full(num_searches * self.width, np.inf)
        predecessor, seed_idx = np.empty((2, len(cost)), np.int32)
        frontier = self.labels(search_idx, seeds["node"])
        cost[frontier], predecessor[frontier], seed_idx[frontier] = (
            seeds["cost"],
            -1,
            np.arange(len(seeds)),
        )
        while len(frontier):
            frontier_search, node_idx = np.divmod(frontier, self.width)
            degree = self.first_edge[node_idx + 1] - self.first_edge[node_idx]
            edge_idx = np.repeat(
                self.first_edge[node_idx + 1] - np.cumsum(degree), degree
            ) + np.arange(degree.sum())
            src = np.repeat(frontier, degree)
            frontier_search = np.repeat(frontier_search, degree)
            dst = frontier_search * self.width + self.heads[edge_idx]
            new_cost = cost[src] + self.lengths[edge_idx]
            improved = (new_cost < cost[dst]) & (
                new_cost < np.minimum(cost_limit, cost[goal])[frontier_search]
            )
            src = src[improved]
            dst = dst[improved]
            new_cost = new_cost[improved]
            np.minimum.at(cost, dst, new_cost)
            src = src[new_cost == cost[dst]]
            dst = dst[new_cost == cost[dst]]
            predecessor[dst], seed_idx[dst] = src, seed_idx[src]
            frontier = dst[predecessor[dst] == src]
        return cost, predecessor, seed_idx


def trace(seeds: pa.Table, edges: pa.Table) -> pa.Table:
    """Return ``length_m`` and ``steps`` (the nodes after the start) for each seed that reaches its goal in the tile."""
    tile, results = Tile(edges, backward=False), []
    for batch, search_idx in tile.batches(seeds, np.arange(len(seeds))):
        cost, predecessor, _ = tile.sweep(batch, search_idx)
        goal = tile.labels(search_idx, batch["goal"])
        reached = np.isfinite(cost[goal])
        paths = [goal[reached]]
        while (paths[-1] >= 0).any():
            paths.append(np.where(paths[-1] >= 0, predecessor[paths[-1]], -1))
        paths = np.column_stack(paths[::-1])
        is_step = (paths >= 0) & (predecessor[paths] >= 0)
        offsets = np.concatenate([[0], np.cumsum(is_step.sum(axis=1))])
        steps = pa.ListArray.from_arrays(offsets, tile.ids[paths[is_step] % tile.width])
        hops = batch.select(["from_node", "to_node", "hop_no"]).filter(reached)
        results.append(
            hops.append_column("length_m", [cost[goal[reached]]]).append_column(
                "steps", steps
            )
        )
    return pa.concat_tables(results)


def reach(seeds: pa.Table, edges: pa.Table, borders_only: bool = True) -> pa.Table:
    """Return the best seed row for each node that a search reaches, with ``node`` and ``cost`` updated.

    If ``borders_only`` is true, only border nodes and goals are returned.
    """
    tile = Tile(edges, seeds["backward"][0].as_py())
    results = []
    pair_keys = np.column_stack(
        [seeds[name].fill_null(0) for name in ("from_node", "to_node")]
    )
    for batch, search_idx in tile.batches(
        seeds, np.unique(pair_keys, axis=0, return_inverse=True)[1].ravel()
    ):
        cost, _, seed_idx = tile.sweep(batch, search_idx)
        labels = np.flatnonzero(np.isfinite(cost))
        if borders_only:
            labels = labels[
                tile.is_border[labels % tile.width]
                | np.isin(labels, tile.labels(search_idx, batch["goal"]))
            ]
        seed_columns = dict(
            zip(batch.column_names, batch.take(seed_idx[labels]).columns)
        )
        results.append(
            pa.table(
                seed_columns
                | {"node": tile.ids[labels % tile.width], "cost": cost[labels]}
            )
        )
    return pa.concat_tables(results)
