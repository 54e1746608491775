"""Pack tokenized documents into fixed-length sequences using best-fit decreasing with certified lower bounds.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed independently. Dual-feasible
functions give a lower bound on the number of sequences per partition. A partition that meets its bound is provably
optimal and is left unchanged. The others are paired up, and each pair pools and repacks its underfilled sequences.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    nullif,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from gleanery.llm.batches import (
    to_binary_array,
    rechunk_batches,
    lengths_to_offsets,
    offsets_to_run_indices,
    positions_in_runs,
)
from gleanery.llm.corpus import prepare_for_python_workers, select_texts
from gleanery.llm.tokens import Encoder
from gleanery.operators.copies import replicate_rows
from gleanery.operators.joins import BROADCAST_ROWS, fan_out_join, join_dimension
from gleanery.operators.ranking import add_running_total
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import IterationStateTable, materialize, materialize_with_count

PIECES_PER_PARTITION = 32_768
NUM_DUAL_FUNCTIONS = 20

_PLACEMENT_COLUMNS = ("part", "bin", "offset", "lower_bound")


class Packing(NamedTuple):
    """Packing result. ``certificates`` has one row per partition: ``part``, its ``sequences`` count and ``lower_bound``."""

    placement: DataFrame
    certificates: DataFrame

    def certified(self) -> DataFrame:
        """Return the placement with each piece's ``part`` and that partition's ``lower_bound`` and optimality ``gap``.

        A gap of 0 proves that the partition's pieces cannot fit into fewer sequences.
        """
        gaps = self.certificates.selectExpr(
            "part", "lower_bound", "sequences - lower_bound AS gap"
        )
        placement = self.placement.drop(*gaps.columns).withColumn(
            "part", shiftright("sequence_id", 32)
        )
        gaps, num_partitions = materialize_with_count(gaps)
        return fan_out_join(placement, gaps, "part", num_partitions).select(
            *placement.columns, "lower_bound", "gap"
        )


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents, splitting those longer than ``capacity`` tokens into full-length pieces and a remainder.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 token ids). A null or empty text produces only the end-of-text token. Duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    split_fn = partial(_split_batches, encoder=encoder, capacity=capacity)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return prepare_for_python_workers(select_texts(docs)).mapInArrow(split_fn, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_rounds: int = 3,
) -> Packing:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Other columns are carried through the shuffles, so drop large ones such as the token ids first. Ties in length are
    broken by id and piece, and duplicate rows are placed separately. A repacking round never increases the sequence
    count, and a round that does not reduce it still consolidates free space for the next. Repacking stops when fewer
    than two partitions exceed their lower bound, or after ``max_rounds``. Lengths must be between 1 and ``capacity``.
    """
    partitioned = _assign_initial_partitions(
        pieces.drop("sequence_id", "offset"), partition_pieces
    )
    state = IterationStateTable()
    parallelism = get_full_parallelism(pieces.sparkSession)
    schema = partitioned.schema.toNullable()
    by_part = partitioned.repartition(parallelism, "part").groupBy("part")
    packed = state.save(
        by_part.applyInArrow(lambda part: _pack_partition(part, capacity), schema)
    )

    for round_number in range(max_rounds):
        certificates = _build_certificates(packed)
        if (
            num_above_bound := certificates.where("sequences > lower_bound").count()
        ) < 2:
            break
        # This global window sees only one row per partition. Hashing in the round number varies the pairs each round.
        pairing_rank = row_number().over(
            Window.orderBy(xxhash64("part", lit(round_number)))
        )
        pairs = certificates.where("sequences > lower_bound").select(
            "part", ceil(pairing_rank / 2).alias("pair")
        )
        paired = join_dimension(
            packed,
            broadcast(pairs) if num_above_bound <= BROADCAST_ROWS else pairs,
            "part",
        )
        paired = paired.select(*packed.columns, "pair")
        by_pair = (
            paired.where("pair IS NOT NULL")
            .repartition(parallelism, "pair")
            .groupBy("pair")
        )
        repacked = by_pair.applyInArrow(
            lambda pair: _repack_partition_pair(pair.drop_columns("pair"), capacity),
            schema,
        )
        packed = state.save(repacked.union(paired.where("pair IS NULL").drop("pair")))

    sequence_id = shiftleft("part", 32) + col("bin")
    return Packing(
        packed.select("row.*", sequence_id.alias("sequence_id"), "offset"),
        _build_certificates(packed),
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, with_ids: bool = True
) -> Packing:
    """Split and pack documents. The placement has the piece columns plus ``ids_crc32``, ``sequence_id`` and ``offset``.

    Each text is tokenized once, and packing uses only the lengths. If ``with_ids`` is set, the token ids are
    materialized and joined back to the placement afterward. A null or empty text produces only the end-of-text token,
    and long texts are split into as many pieces as needed. Duplicate rows are packed separately, and tie-breaking is
    independent of input partitioning. Rows without an id and extra columns are dropped. Empty input returns no rows.
    """
    pieces = split_into_pieces(docs, encoder, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    if not with_ids:
        return pack_pieces(pieces.drop("ids"), capacity)
    pieces = materialize(pieces)
    packing = pack_pieces(pieces.drop("ids"), capacity)
    join_keys = pieces.drop("ids").columns
    return packing._replace(
        placement=packing.placement.join(
            pieces.repartition(*join_keys).dropDuplicates(join_keys), join_keys
        )
    )


def assemble_sequences(placement: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences = placement.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.offset AS offsets"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and offset, placing pieces longest first into the bin with the tightest fit."""
    bins = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    # Bit r of `free_space_mask` is set while at least one bin has exactly r tokens of free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[piece], offsets[piece] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins in any packing (Fekete and Schepers, 2001).

    A dual-feasible function transforms sizes so that any set of pieces that fit in a bin still fits, so the sum of the
    transformed sizes also gives a lower bound. For every margin, the functions used here first drop pieces smaller than
    the margin and round pieces within the margin of capacity up to a full bin. The remaining sizes are either left
    unchanged or rounded down to steps of ``1 / (k + 1)`` of a bin, with each step counted as ``1 / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    margins = np.arange(capacity // 2 + 1)
    num_rounded_up = len(lengths) - lengths_to_offsets(counts)[capacity - margins + 1]
    best_bound = 0
    for k in range(NUM_DUAL_FUNCTIONS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        transformed_sizes, scaled_capacity = (
            (np.where(remainder, steps * capacity, sizes * k), capacity * k)
            if k
            else (sizes, capacity)
        )
        prefix_sums = lengths_to_offsets(counts * transformed_sizes)
        total_sizes = (
            prefix_sums[capacity - margins + 1]
            - prefix_sums[margins]
            + num_rounded_up * scaled_capacity
        )
        best_bound = max(best_bound, -(-int(total_sizes.max()) // scaled_capacity))
    return best_bound


def _assign_initial_partitions(pieces: DataFrame, partition_pieces: int) -> DataFrame:
    """Assign each piece to an initial partition, keeping its original columns in a ``row`` struct.

    The partition is a hash of ``doc_id``, ``piece`` and ``copy``, the row's index among rows with the same id and piece.
    This makes packing independent of the input's file and task layout, and spreads heavily duplicated ids across all
    partitions.
    """
    distinct_pieces = (
        pieces.select("doc_id", "piece", struct("*").alias("row"))
        .groupBy("doc_id", "piece", "row")
        .count()
    )
    distinct_pieces, num_pieces = materialize_with_count(distinct_pieces, col("count"))
    running_counts = add_running_total(
        distinct_pieces, "count", [to_json("row")], "reach", by=["doc_id", "piece"]
    )
    copies = replicate_rows(running_counts, col("count"), "copy").withColumn(
        "copy", expr("reach - count + copy")
    )
    partition_hash = xxhash64("doc_id", "piece", nullif("copy", lit(0)))
    partition_id = pmod(
        partition_hash, max(1, math.ceil(num_pieces / partition_pieces))
    )
    indexed_pieces = copies.select(
        "doc_id", "piece", expr("bigint(row.length) AS length"), "copy", "row"
    )
    return indexed_pieces.withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, lit(0).cast("bigint"))
        | {"part": partition_id}
    )


def _build_certificates(packed: DataFrame) -> DataFrame:
    return packed.groupBy("part").agg(
        (F.max("bin") + 1).alias("sequences"), F.max("lower_bound").alias("lower_bound")
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        ids, offsets = encoder.encode(chunk["text"])
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = offsets_to_run_indices(piece_offsets)
        piece_indices = positions_in_runs(piece_offsets)
        boundaries = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(boundaries),
                "ids": to_binary_array(ids, boundaries),
            }
        )


def _sort_pieces(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by([(name, "ascending") for name in ("doc_id", "piece", "copy")])


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = _sort_pieces(pieces)
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"the length of a piece must be between 1 and {capacity}")
    return _attach_placement_and_bounds(
        pieces,
        pieces["part"].to_numpy(),
        *best_fit_decreasing(lengths, capacity),
        capacity,
    )


def _repack_partition_pair(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pool and repack the underfilled bins of two partitions, unless doing so would increase the bin count.

    The first partition receives the fullest bins, as many as it contributed, which brings it closest to its lower bound.
    Free space accumulates in the second partition, where a later round can use it.
    """
    pieces = _sort_pieces(pieces)
    lengths, parts, bins, offsets = (
        pieces[name].to_numpy().copy() for name in ("length", "part", "bin", "offset")
    )
    first_part, second_part = parts.min(), parts.max()
    bins = 2 * bins + (parts != first_part)
    pooled_indices = np.flatnonzero(np.bincount(bins, lengths)[bins] < capacity)
    underfilled_bins = np.unique(bins[pooled_indices])
    new_bins, new_offsets = best_fit_decreasing(lengths[pooled_indices], capacity)
    loads = np.bincount(new_bins, lengths[pooled_indices])
    if len(loads) > len(underfilled_bins):
        return pieces
    load_rank = np.argsort(np.argsort(-loads, kind="stable"))
    parts[pooled_indices] = np.where(
        load_rank[new_bins] < np.count_nonzero(underfilled_bins % 2 == 0),
        first_part,
        second_part,
    )
    bins[pooled_indices], offsets[pooled_indices] = (
        bins.max() + 1 + new_bins,
        new_offsets,
    )
    return _attach_placement_and_bounds(pieces, parts, bins, offsets, capacity)


def _attach_placement_and_bounds(
    pieces: pa.Table,
    parts: np.ndarray,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Update the placement columns, renumbering each partition's bins from 0 and computing its lower bound."""
    lengths = pieces["length"].to_numpy()
    bounds = np.zeros_like(bins)
    for part in np.unique(parts):
        in_part = parts == part
        bins[in_part], bounds[in_part] = np.unique(bins[in_part], return_inverse=True)[
            1
        ], lower_bound(lengths[in_part], capacity)
    for name, values in zip(_PLACEMENT_COLUMNS, (parts, bins, offsets, bounds)):
        pieces = pieces.set_column(
            pieces.column_names.index(name), name, pa.array(values)
        )
    return pieces
