"""Word shingle multisets (bags) and their BagMinHash signatures (Ertl, 2018).

The probability that two signatures match in a given component equals the weighted Jaccard similarity of their bags:
the sum of the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from gleanery.llm.batches import (
    rechunk_batches,
    hash_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_run_indices,
    positions_in_runs,
    split_words,
)

_CHUNK_BYTES = 2 << 20


def compute_band_keys(
    texts_df: DataFrame, shingle_size: int, bands: int, band_rows: int
) -> DataFrame:
    """Return each text's ``doc_id``, 128-bit ``bag`` digest and LSH keys (``bands``, one hash per signature band)."""
    sign_batches = partial(_sign, width=shingle_size, bands=bands, band_rows=band_rows)
    return texts_df.mapInArrow(
        sign_batches, "doc_id bigint, bag binary, bands array<bigint>"
    )


def compute_bag_items(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return each text's ``doc_id``, total bag ``weight`` and ``items`` (one per shingle occurrence).

    An item combines a shingle hash with its occurrence index, so multiset intersection reduces to set intersection.
    """
    return texts_df.mapInArrow(
        partial(_build_item_batches, width=shingle_size),
        "doc_id bigint, weight bigint, items array<bigint>",
    )


def compute_signatures(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Return ``size`` hashes per bag, where bag ``bag_ids[i]`` contains ``elements[i]`` with weight ``weights[i]``.

    Weights are discretised into an integer number of levels, below 2 ** 32. Each level of each element has a rate-1
    Poisson process whose points are assigned to random components, and each component keeps the earliest point among
    the levels covered by the bag's weights. The processes are hierarchical: one process represents a whole octave of
    levels (1, 2, 3-4, 5-8, ...) at their combined rate, and each point is assigned a level by random bisection. The
    cost per element is therefore logarithmic in its weight, and its points are identical in every bag. A bag's
    processes stop once all its components are filled, since no later point could be the earliest.
    """
    total_weights = np.bincount(bag_ids, weights)
    process_offsets = lengths_to_offsets(np.frexp(weights - 1)[1] + 1)
    element_idx = offsets_to_run_indices(process_offsets)
    octave = positions_in_runs(process_offsets)
    levels_below = (1 << octave) >> 1
    bag_idx, rate, level_limit = (
        bag_ids[element_idx],
        np.maximum(levels_below, 1),
        weights[element_idx] - levels_below,
    )
    rng_state = mix64(mix64(elements)[element_idx] + octave.astype(np.uint64))
    next_time = _to_exponential(rng_state) / rate

    min_times = np.full(len(total_weights) * size, np.inf)
    signatures = np.zeros(len(total_weights) * size, np.uint64)
    points_per_component = np.log(size) + 1
    while len(bag_idx):
        time_limit = (points_per_component * size / total_weights)[bag_idx]
        pending = np.flatnonzero(next_time <= time_limit)
        while len(pending):
            # The upper 32 bits of a point's hash select its component, and the lowest bits select its level.
            point_hash = mix64(rng_state[pending])
            point_time = next_time[pending]
            num_levels = rate[pending]
            slot = bag_idx[pending] * size + (
                ((point_hash >> np.uint64(32)).astype(np.int64) * size) >> 32
            )
            level = point_hash.view(np.int64) & (num_levels - 1)
            np.minimum.at(
                min_times,
                slot,
                np.where(level < level_limit[pending], point_time, np.inf),
            )
            is_earliest = min_times[slot] == point_time
            signatures[slot[is_earliest]] = point_hash[is_earliest]
            rng_state[pending] = next_state = mix64(point_hash)
            next_time[pending] = point_time = (
                point_time + _to_exponential(next_state) / num_levels
            )
            pending = pending[point_time <= time_limit[pending]]
        is_active = np.isinf(min_times).reshape(-1, size).any(axis=1)[bag_idx]
        bag_idx, rate, level_limit, rng_state, next_time = (
            values[is_active]
            for values in (bag_idx, rate, level_limit, rng_state, next_time)
        )
        points_per_component += 2
    return signatures.reshape(-1, size)


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)


def _sorted_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, sorted within each text, and offsets. A text under ``width`` words yields one shingle."""
    words = split_words(pc.utf8_lower(texts))
    word_hashes = np.append(
        hash_strings(words.vocabulary)[words.codes], np.zeros(width, np.uint64)
    )
    shingle_counts = np.maximum(np.diff(words.offsets) - width + 1, 1)
    offsets = lengths_to_offsets(shingle_counts)
    shingle_starts = np.repeat(words.offsets[:-1], shingle_counts) + positions_in_runs(
        offsets
    )
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for position in range(width):
        shingles = mix64(
            shingles
            ^ (
                word_hashes[shingle_starts + position]
                * (shingle_starts + position < text_ends)
            )
        )
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    return shingles, offsets


def _shingle_run_offsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of identical shingles within each text."""
    is_boundary = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _sign(
    batches: Iterator[pa.RecordBatch], width: int, bands: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, _CHUNK_BYTES):
        shingles, offsets = _sorted_shingle_hashes(chunk["text"], width)
        run_offsets = _shingle_run_offsets(shingles, offsets)
        signatures = compute_signatures(
            offsets_to_run_indices(offsets)[run_offsets[:-1]],
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            bands * band_rows,
        )
        band_keys = np.bitwise_xor.reduce(
            mix64(signatures).reshape(-1, band_rows), axis=1
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "bag": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "bands": to_list_array(band_keys, np.arange(len(chunk) + 1) * bands),
            }
        )


def _build_item_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, _CHUNK_BYTES):
        shingles, offsets = _sorted_shingle_hashes(chunk["text"], width)
        items = shingles + positions_in_runs(
            _shingle_run_offsets(shingles, offsets)
        ).astype(np.uint64)
        columns = {
            "doc_id": chunk["doc_id"],
            "weight": np.diff(offsets),
            "items": to_list_array(items, offsets),
        }
        yield pa.record_batch(columns)
