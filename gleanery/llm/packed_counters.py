"""Packed storage for :mod:`~gleanery.llm.phrase_counts`, with many counters per row.

Nearly every word pair has a counter, and almost all counts stay at one or two. One row per counter would cost far more
than the source text. Instead, counters are partitioned into equal ranges of hashed keys (``bucket``), and each
(block, bucket) pair is shuffled as one row, at about 9 bytes per counter. A block emits each phrase once regardless of
its frequency, which avoids skew. More buckets mean shorter rows, down to one counter per row.

Counters in a row share the same phrase ``size``, the ``last_stop`` of their cycle, and a ``block`` in which they occur.
After merging, only counters that have reached the threshold reference a block, since only those are resolved to text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gleanery.llm.batches import (
    to_binary_array,
    from_binary_array,
    offsets_to_run_indices,
)
from gleanery.llm.ngram_counts import from_varints, to_varints

PACKED_SCHEMA = (
    "bucket int, size int, last_stop int, block bigint, keys binary, counts binary"
)

_BELOW_THRESHOLD = -1
_INT64_MAX = np.iinfo(np.int64).max


def count_keys(
    keys: np.ndarray, size: int, last_stop: int, block: int, buckets: int
) -> pa.RecordBatch:
    """Return packed phrase counters for one block, given one key per phrase occurrence."""
    keys, counts = np.unique(keys, return_counts=True)
    bucket_ids = (((keys >> 32) + (1 << 31)) * buckets) >> 32
    row_offsets = _run_offsets(bucket_ids)
    return _pack_counters(
        keys, counts, row_offsets, bucket_ids[row_offsets[:-1]], size, last_stop, block
    )


def merge_counters(
    counters: DataFrame, buckets: int, min_count: int, stop: int
) -> DataFrame:
    """Sum the counters for each phrase, pruning those below ``min_count`` whose cycle has ended by ``stop``."""
    by_bucket = counters.repartitionById(buckets, "bucket").groupBy(
        "bucket", "size", "last_stop"
    )
    return by_bucket.applyInArrow(
        lambda group: _merge_counter_group(group, min_count, stop), PACKED_SCHEMA
    )


def select_frequent(merged_counters: DataFrame) -> DataFrame:
    """Filter the output of :func:`merge_counters` to counters that reached the threshold, then :func:`unpack_counters`."""
    return unpack_counters(merged_counters.where(col("block") != _BELOW_THRESHOLD))


def unpack_counters(counters: DataFrame) -> DataFrame:
    """Explode packed rows into one row per counter, with ``size``, ``last_stop``, ``block``, ``key`` and count ``n``."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets = from_binary_array(batch["keys"], np.int64)
            metadata = batch.select(["size", "last_stop", "block"]).take(
                offsets_to_run_indices(offsets)
            )
            yield metadata.append_column("key", keys).append_column(
                "n", from_varints(batch["counts"])
            )

    return counters.mapInArrow(
        unpack_batches, "size int, last_stop int, block bigint, key bigint, n bigint"
    )


def _merge_counter_group(group: pa.Table, min_count: int, stop: int) -> pa.Table:
    bucket, size, last_stop = (
        group[name][0].as_py() for name in ("bucket", "size", "last_stop")
    )
    keys, offsets = from_binary_array(group["keys"], np.int64)
    # Keys are already sorted within each row, so the stable sort only has to merge the runs.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    blocks = np.repeat(group["block"].to_numpy(), np.diff(offsets))[order]
    # Pick a pseudorandom source block per phrase to spread the work of resolving keys to text across blocks.
    block_priorities = np.where(
        blocks == _BELOW_THRESHOLD, _INT64_MAX, (blocks ^ keys) & _INT64_MAX
    )
    run_starts = _run_offsets(keys)[:-1]
    keys = keys[run_starts]
    counts = np.add.reduceat(from_varints(group["counts"])[order], run_starts)
    blocks = np.where(
        counts >= min_count,
        (np.minimum.reduceat(block_priorities, run_starts) ^ keys) & _INT64_MAX,
        _BELOW_THRESHOLD,
    )

    keep_indices = np.flatnonzero((counts >= min_count) | (last_stop > stop))
    keep_indices = keep_indices[np.argsort(blocks[keep_indices], kind="stable")]
    row_offsets = _run_offsets(blocks[keep_indices])
    return pa.table(
        _pack_counters(
            keys[keep_indices],
            counts[keep_indices],
            row_offsets,
            bucket,
            size,
            last_stop,
            blocks[keep_indices[row_offsets[:-1]]],
        )
    )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _pack_counters(
    keys: np.ndarray,
    counts: np.ndarray,
    row_offsets: np.ndarray,
    bucket: np.ndarray | int,
    size: int,
    last_stop: int,
    block: np.ndarray | int,
) -> pa.RecordBatch:
    metadata = {"bucket": bucket, "size": size, "last_stop": last_stop}
    columns = {
        name: np.full(len(row_offsets) - 1, value, np.int32)
        for name, value in metadata.items()
    }
    columns["block"] = np.full(len(row_offsets) - 1, block, np.int64)
    return pa.record_batch(
        columns
        | {
            "keys": to_binary_array(keys, row_offsets),
            "counts": to_varints(counts, row_offsets),
        }
    )
