import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from gleanery.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_documents,
    pack_pieces,
)
from gleanery.llm.queries import TOKENIZER, packed_pieces
from gleanery.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, ids_to_bytes, random_text
from tests.support import assert_rows_equal, get_final_plan, collect_dicts, stored

PIECE_COLS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def find_min_bin_count(lengths, capacity):
    @cache
    def search(index, loads):
        if index == len(lengths):
            return len(loads)
        options = [
            (*loads[:i], load + lengths[index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(index + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return search(0, ())


def collect_validated_sequences(rows, capacity):
    """Group pieces by sequence, asserting that they are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        pieces = sequences[row["sequence_id"]]
        assert (
            row["offset"]
            == sum(piece["length"] for piece in pieces)
            <= capacity - row["length"]
        )
        pieces.append(row)
    return sequences


def split_into_pieces(doc_id, ids, capacity):
    for piece, start in enumerate(range(0, len(ids), capacity)):
        chunk = ids[start : start + capacity]
        yield doc_id, piece, start, len(chunk), zlib.crc32(ids_to_bytes(chunk))


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.integers(1, 24).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=8)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case[0], np.array(case[1])
    bins, offsets = best_fit_decreasing(lengths, capacity)
    rows = [
        {"sequence_id": bin_id, "offset": offset, "length": size}
        for bin_id, offset, size in zip(bins, offsets, lengths)
    ]
    assert (
        lower_bound(lengths, capacity)
        <= find_min_bin_count(case[1], capacity)
        <= len(collect_validated_sequences(rows, capacity))
    )


@pytest.mark.parametrize(
    "lengths, bins",
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 9, 3), ([70] * 4 + [35] * 4, 6)],
)
def test_dual_feasible_functions_tighten_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10)[0].tolist() == [1, 0, 1, 1]


def test_exchange_rounds_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, rng.randint(1, 70), "kept", "replaced") for doc_id in range(400)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, piece int, length int, part string, offset string"
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 100, partition_pieces=16, max_rounds=rounds)
        for rounds in (0, 3)
    )
    before, after = (
        collect_validated_sequences(collect_dicts(packing.placement), 100)
        for packing in (baseline, exchanged)
    )
    assert len(after) < len(before)
    assert_rows_equal(
        exchanged.placement.select("doc_id", "piece", "length", "part"),
        [row[:4] for row in rows],
    )

    optimal_partitions = {
        row["part"]
        for row in collect_dicts(baseline.certificates)
        if row["sequences"] == row["lower_bound"]
    }
    assert optimal_partitions and all(
        after[seq_id] == before[seq_id]
        for seq_id in before
        if seq_id >> 32 in optimal_partitions
    )
    for row in collect_dicts(exchanged.certificates):
        partition_sequences = [
            pieces for seq_id, pieces in after.items() if seq_id >> 32 == row["part"]
        ]
        bound = lower_bound(
            np.array(
                [piece["length"] for pieces in partition_sequences for piece in pieces]
            ),
            100,
        )
        assert (row["sequences"], row["lower_bound"]) == (
            len(partition_sequences),
            bound,
        )


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    rows = [(7, 0, 30)] * 400 + [(doc_id, 0, 1 + doc_id % 90) for doc_id in range(800)]
    pieces_df = spark.createDataFrame(rows, "doc_id bigint, piece int, length int")
    placement_df = pack_pieces(
        pieces_df, 100, partition_pieces=100, max_rounds=0
    ).placement
    assert_rows_equal(placement_df.select("doc_id", "piece", "length"), rows)
    placed = [
        piece
        for pieces in collect_validated_sequences(
            collect_dicts(placement_df), 100
        ).values()
        for piece in pieces
    ]
    assert max(Counter(piece["sequence_id"] >> 32 for piece in placed).values()) < 160


def test_ties_and_duplicates_pack_deterministically_across_input_partitionings(spark):
    rows = [(7, 0, 30, "same")] * 100 + [
        (doc_id % 300, 0, 1 + doc_id % 60, str(doc_id)) for doc_id in range(600)
    ]
    schema = "doc_id bigint, piece int, length int, note string"
    first, second = (
        pack_pieces(
            spark.createDataFrame(data, schema).repartition(num_partitions),
            100,
            partition_pieces=50,
            max_rounds=1,
        )
        for data, num_partitions in ((rows, 1), (rows[::-1], 7))
    )
    assert_rows_equal(first.placement, collect_dicts(second.placement))


def test_assembled_sequences_include_all_edge_case_documents(spark, corpus, plain_ids):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, random_text(3000, 0)])
    )
    rows.append(rows[4])
    encoder = Encoder(spark, resolve_tokenizer_path(TOKENIZER), end_id=7)
    placement_df = pack_documents(
        corpus([*rows, (None, "no id")]), encoder, capacity=16
    ).placement
    expected = [
        piece
        for doc_id, text in rows
        for piece in split_into_pieces(doc_id, [*plain_ids(text), 7], 16)
    ]
    assert_rows_equal(placement_df.select(PIECE_COLS), expected)
    assert "MapInArrow" not in get_final_plan(placement_df)

    sequences = collect_validated_sequences(collect_dicts(placement_df), 16)
    for sequence in collect_dicts(assemble_sequences(placement_df)):
        pieces = sequences.pop(sequence["sequence_id"])
        assert sequence["doc_ids"] == [piece["doc_id"] for piece in pieces]
        for piece, offset in zip(pieces, sequence["offsets"]):
            assert (
                zlib.crc32(sequence["ids"][4 * offset :][: 4 * piece["length"]])
                == piece["ids_crc32"]
            )
    assert not sequences


def test_packs_full_table_near_lower_bound(spark, data_dir, plain_ids):
    documents = stored(data_dir, "documents")
    expected = [
        piece
        for row in documents
        for piece in split_into_pieces(
            row["doc_id"], [*plain_ids(row["text"]), 0], 2048
        )
    ]
    placement_df = packed_pieces(spark, data_dir)
    assert_rows_equal(placement_df.select(PIECE_COLS), expected)
    bound = lower_bound(np.array([piece[3] for piece in expected]), 2048)
    assert (
        bound
        <= len(collect_validated_sequences(collect_dicts(placement_df), 2048))
        <= 1.01 * bound + 1
    )
    certificates_df = placement_df.groupBy("part", "lower_bound", "gap").agg(
        count_distinct("sequence_id").alias("sequences")
    )
    assert all(
        row["sequences"] == row["lower_bound"] + row["gap"]
        for row in collect_dicts(certificates_df)
    )
