"""Find the tiles that a shortest path crosses in a component that spans multiple tiles.

Each node pair uses a bidirectional search. This gives an upper bound as soon as the two directions meet. It also stops
early when one-way streets isolate either endpoint, instead of exploring the whole component from the other.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, flatten, posexplode

from gleanery.functions.arrays import collect_ordered
from gleanery.functions.geo import distance_km
from gleanery.operators.graph import sweep
from gleanery.operators.graph.labels import check_max_passes, relax_labels
from gleanery.operators.graph.tiles import PAIR_KEY, RoadNetwork, search_tiles
from gleanery.scratch import IterationStateTable, materialize

# Most road paths are shorter than the straight-line distance times this factor, plus this margin. Affects speed only.
INITIAL_DETOUR_FACTOR = 2
INITIAL_DETOUR_M = 1000


def find_cross_tile_hops(
    network: RoadNetwork, pairs: DataFrame, max_passes: int | None
) -> DataFrame:
    """Split each pair's shortest path into numbered hops from a ``node`` to a ``goal``, each within a single tile.

    Each pass propagates all open labels through one more tile. Once a pair has converged, only the two labels at its
    meeting node are kept, so the state shrinks over successive passes.
    """
    state = IterationStateTable()
    labels = materialize(_init_labels(pairs, network.nodes))
    for completed_passes in count():
        progress = materialize(_compute_search_progress(labels))
        if progress.where("is_active").isEmpty():
            break
        check_max_passes(completed_passes, max_passes)
        cost_limit = expr("if(backward, backward_limit, forward_limit)")
        with_limits = (
            labels.drop("horizon")
            .join(progress, PAIR_KEY)
            .withColumn("cost_limit", cost_limit)
        )
        can_improve = expr("is_active AND cost < cost_limit")
        frontier = with_limits.where(can_improve & expr("is_open OR reopen")).select(
            *labels.columns, "cost_limit"
        )
        pruned_labels = with_limits.where(can_improve | expr("node = meeting")).select(
            labels.columns
        )
        labels = state.save(
            relax_labels(
                pruned_labels,
                _expand_frontier(network, frontier),
                [*PAIR_KEY, "backward", "node"],
            )
        )

    meeting_labels = labels.join(
        progress.selectExpr(*PAIR_KEY, "meeting AS node"), [*PAIR_KEY, "node"]
    )
    return (
        meeting_labels.groupBy(*PAIR_KEY, "component")
        .agg(flatten(collect_ordered("hops", "backward")).alias("hops"))
        .select(*PAIR_KEY, "component", posexplode("hops").alias("hop_no", "hop"))
        .select(*PAIR_KEY, "component", "hop_no", "hop.*")
    )


def _init_labels(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Create an open label at both endpoints of each pair, with a high estimate of the path length as ``horizon``."""
    start_positions = nodes.selectExpr(
        "node_id AS from_node", "struct(latitude, longitude) AS start"
    )
    end_positions = nodes.selectExpr(
        "node_id AS to_node", "struct(latitude, longitude) AS end"
    )
    return (
        pairs.join(start_positions, "from_node")
        .join(end_positions, "to_node")
        .withColumn(
            "horizon",
            distance_km("start", "end") * (1000 * INITIAL_DETOUR_FACTOR)
            + INITIAL_DETOUR_M,
        )
        .selectExpr(
            *PAIR_KEY, "component", "horizon", "explode(array(false, true)) AS backward"
        )
        .selectExpr(
            "*",
            "if(backward, to_node, from_node) AS node",
            "0D AS cost",
            "true AS is_open",
            "CAST(array() AS array<struct<part: bigint, node: bigint, goal: bigint>>) AS hops",
        )
    )


def _compute_search_progress(labels: DataFrame) -> DataFrame:
    """Return each pair's best meeting node, its ``is_active`` flag and the cost limit for each search direction.

    Any shorter path must pass through an open label in each direction. A direction's limit is therefore the best known
    length minus the lowest open cost in the other direction, and a pair has converged when no open label is below its
    limit. Initially the horizon caps the best length to keep the search small; if no path is found within it, the pair
    is reopened with an infinite horizon.
    """
    per_node = labels.groupBy(*PAIR_KEY, "horizon", "node").agg(
        expr("if(count(*) = 2, sum(cost), NULL) AS through"),
        expr("min(cost) FILTER (WHERE is_open AND backward) AS open_backward"),
        expr("min(cost) FILTER (WHERE is_open AND NOT backward) AS open_forward"),
    )
    per_pair = per_node.groupBy(*PAIR_KEY, "horizon").agg(
        expr("coalesce(min(through), double('inf')) AS shortest"),
        expr("min(nvl2(through, struct(through, node), NULL)).node AS meeting"),
        expr("min(open_backward) AS open_backward"),
        expr("min(open_forward) AS open_forward"),
    )
    can_improve = expr(
        "(open_forward + open_backward < least(shortest, horizon)) IS TRUE"
    )
    should_reopen = ~can_improve & expr("shortest > horizon")
    return per_pair.withColumns(
        {"reopen": should_reopen, "is_active": can_improve | should_reopen}
    ).selectExpr(
        *PAIR_KEY,
        "meeting",
        "reopen",
        "is_active",
        "if(reopen, double('inf'), horizon) AS horizon",
        "if(reopen, shortest, least(shortest, horizon) - open_backward) AS forward_limit",
        "if(reopen, shortest, least(shortest, horizon) - open_forward) AS backward_limit",
    )


def _expand_frontier(network: RoadNetwork, frontier: DataFrame) -> DataFrame:
    """Propagate each label through the tiles at its node, except the one it came from, and record the new hop."""
    seeds = (
        frontier.join(network.cut_members, ["component", "node", "backward"])
        .where("NOT part <=> try_element_at(hops, if(backward, 1, -1)).part")
        .selectExpr("*", "node AS entry", "if(backward, from_node, to_node) AS goal")
    )
    prepend_hop_sql = "array_prepend(hops, struct(part, node, entry AS goal))"
    append_hop_sql = "array_append(hops, struct(part, entry AS node, node AS goal))"
    candidates = search_tiles(network, seeds, sweep.reach, seeds.schema)
    return candidates.withColumn(
        "hops", expr(f"if(backward, {prepend_hop_sql}, {append_hop_sql})")
    )
