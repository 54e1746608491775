"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension is treated as a term. Documents are split into blocks by id range, and each block stores every
term's maximum and minimum weight. Summed over a query's terms, these give an upper bound on any score in the block. A
query visits blocks in descending order of upper bound, scores them using the forward index, and stops once the bound
falls below its k-th score. Pruning is most effective when vectors are sparse or neighbouring ids have similar vectors;
the result is always exact.

Blocks are grouped into shards and queries into batches, both of bounded size. A task searches one shard for one
batch, so neither side is broadcast or collected.
"""

import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    sequence,
    transform,
    when,
)

from gleanery.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_indices,
    positions_in_runs,
)
from gleanery.operators.ranking import assign_ids, top_k_per_group
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize_with_count

_NO_SCORE = np.iinfo(np.int64).min + 1
_BLOCKS_PER_STEP = 4
_QUERIES_PER_STEP = 256
_INDEX_SCHEMA = (
    "shard bigint, ids binary, forward binary, highest binary, lowest binary"
)
_QUERY_BATCH_SCHEMA = "batch bigint, query_ids binary, queries binary"


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Return null if the vector or any ``x`` is null or non-finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def search(
    documents_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_size: int = 8,
    shard_size: int = 8192,
    batch_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` documents by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by the smaller
    id, and ``skip_own_id`` excludes self-matches. Rows with a null id or vector are dropped. Null or missing components
    are treated as 0, so vector lengths may differ. Rows are deduplicated by id, keeping the minimum vector. A score
    that overflows 64 bits raises an error instead of wrapping around. If either input is empty, the result is empty.
    """
    documents_df, num_shards = _assign_id_ranges(documents_df, "shard", shard_size)
    queries_df, num_batches = _assign_id_ranges(queries_df, "batch", batch_size)
    index_df = documents_df.groupBy("shard").applyInArrow(
        lambda shard: _index_shard(shard, block_size), _INDEX_SCHEMA
    )
    query_batches_df = queries_df.groupBy("batch").applyInArrow(
        _pack_batch, _QUERY_BATCH_SCHEMA
    )

    def replicate(df: DataFrame, key_col: str, num_copies: int) -> DataFrame:
        replicated_df = df.withColumn(
            key_col, explode(sequence(lit(0).cast("bigint"), lit(num_copies - 1)))
        )
        return replicated_df.repartition(
            get_full_parallelism(df.sparkSession), "shard", "batch"
        )

    tiles_df = replicate(index_df, "batch", num_batches).join(
        replicate(query_batches_df, "shard", num_shards).hint("merge"),
        ["shard", "batch"],
    )
    search_fn = partial(_search_tiles, k=k, skip_own_id=skip_own_id)
    candidates_df = tiles_df.drop("shard", "batch").mapInArrow(
        search_fn, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k_df = top_k_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def search_blocks_top_k(
    forward_index: np.ndarray,
    upper_bounds: np.ndarray,
    queries: np.ndarray,
    candidate_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` positions and scores, and the total number of blocks scored across all queries.

    ``forward_index`` is indexed by (block, position, term), ``upper_bounds`` by (query, block) and ``candidate_mask``
    by (query, block, position). A block whose bound equals the k-th score is still visited, since it may contain a tie
    with a smaller id.
    """
    block_size = forward_index.shape[1]
    block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
    positions = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), _NO_SCORE)
    active = np.arange(len(queries))
    num_blocks_scored = 0
    for start in range(0, len(forward_index), _BLOCKS_PER_STEP):
        active = active[
            upper_bounds[active, block_order[active, start]] >= scores[active, -1]
        ]
        if not len(active):
            break
        blocks = block_order[active, start : start + _BLOCKS_PER_STEP]
        num_blocks_scored += blocks.size
        new_scores = np.einsum("qbpt,qt->qbp", forward_index[blocks], queries[active])
        new_scores = np.where(
            candidate_mask[active[:, None], blocks], new_scores, _NO_SCORE
        ).reshape(len(active), -1)
        may_improve = new_scores.max(axis=1) >= scores[active, -1]
        rows = active[may_improve]
        new_positions = (
            blocks[:, :, None] * block_size + np.arange(block_size)
        ).reshape(len(active), -1)
        merged_positions = np.hstack([positions[rows], new_positions[may_improve]])
        merged_scores = np.hstack([scores[rows], new_scores[may_improve]])
        top_k_idx = np.lexsort((merged_positions, -merged_scores))[:, :k]
        positions[rows], scores[rows] = (
            np.take_along_axis(merged, top_k_idx, axis=1)
            for merged in (merged_positions, merged_scores)
        )
    return positions, scores, num_blocks_scored


def _assign_id_ranges(
    vectors_df: DataFrame, range_col: str, size: int
) -> tuple[DataFrame, int]:
    """Split valid, deduplicated rows into even id ranges of up to ``size`` rows. Return them and the range count."""
    valid_df = vectors_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    valid_df, num_rows = materialize_with_count(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_ranges = max(1, -(-num_rows // size))
    numbered_df = assign_ids(valid_df, ["vec_id"], "place", start=0)
    return (
        numbered_df.withColumn(
            range_col, expr(f"place div {max(1, -(-num_rows // num_ranges)):d}")
        ),
        num_ranges,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), max(1, np.diff(offsets).max())), np.int64)
    matrix[offsets_to_run_indices(offsets), positions_in_runs(offsets)] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return matrix


def _serialize_array(array: np.ndarray) -> list[bytes]:
    """Serialize the array as a single-value binary column, using the narrowest integer type that fits."""
    stream = io.BytesIO()
    np.save(stream, array.astype(np.min_scalar_type(min(array.min(), ~array.max()))))
    return [stream.getvalue()]


def _index_shard(shard: pa.Table, block_size: int) -> pa.Table:
    shard = shard.sort_by("place")
    ids = shard["vec_id"].to_numpy()
    matrix = _to_matrix(shard["vector"])
    # Pad the last block by repeating its last vector, which leaves its bounds unchanged.
    forward_index = np.pad(
        matrix, [(0, -len(matrix) % block_size), (0, 0)], "edge"
    ).reshape(-1, block_size, matrix.shape[1])
    arrays = {
        "ids": ids,
        "forward": forward_index,
        "highest": forward_index.max(axis=1),
        "lowest": forward_index.min(axis=1),
    }
    return pa.table(
        {
            "shard": shard["shard"][:1],
            **{name: _serialize_array(array) for name, array in arrays.items()},
        }
    )


def _pack_batch(batch: pa.Table) -> pa.Table:
    ids = batch["vec_id"].to_numpy()
    matrix = _to_matrix(batch["vector"])
    return pa.table(
        {
            "batch": batch["batch"][:1],
            "query_ids": _serialize_array(ids),
            "queries": _serialize_array(matrix),
        }
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        tile = {
            name: np.load(io.BytesIO(serialized)).astype(np.int64)
            for name, serialized in row.items()
        }
        query_ids = tile.pop("query_ids")
        queries = tile.pop("queries")
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            query_slice = slice(start, start + _QUERIES_PER_STEP)
            yield _search_shard(
                query_ids[query_slice], queries[query_slice], tile, k, skip_own_id
            )


def _search_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    shard: dict[str, np.ndarray],
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    ids = shard["ids"]
    num_terms = min(shard["forward"].shape[2], queries.shape[1])
    forward_index, block_max, block_min = (
        shard[name][..., :num_terms] for name in ("forward", "highest", "lowest")
    )
    queries = queries[:, :num_terms]
    candidate_mask = np.zeros((len(queries), *forward_index.shape[:2]), bool)
    candidate_mask.reshape(len(queries), -1)[:, : len(ids)] = (
        ids != query_ids[:, None] if skip_own_id else True
    )
    upper_bounds = (
        np.maximum(queries, 0) @ block_max.T + np.minimum(queries, 0) @ block_min.T
    )

    # Disable pruning for queries whose bounds may have overflowed.
    max_abs_weights = np.maximum(
        block_max.max(axis=0), -block_min.min(axis=0).astype(float)
    )
    for query_idx in np.flatnonzero(
        np.abs(queries.astype(float)) @ max_abs_weights >= 2.0**62
    ):
        upper_bounds[query_idx] = np.iinfo(np.int64).max
        if (
            np.abs(
                forward_index[candidate_mask[query_idx]]
                @ queries[query_idx].astype(float)
            ).max(initial=0)
            >= 2.0**63
        ):
            raise OverflowError("a score exceeds 64 bits")

    positions, scores, _ = search_blocks_top_k(
        forward_index, upper_bounds, queries, candidate_mask, k
    )
    query_idx, rank = np.nonzero(scores > _NO_SCORE)
    columns = {
        "query_id": query_ids[query_idx],
        "vec_id": ids[positions[query_idx, rank]],
        "score": scores[query_idx, rank],
    }
    return pa.record_batch(columns)
