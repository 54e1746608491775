from collections import Counter

import numpy as np
import pyarrow as pa

from gleanery.llm.packed_counters import (
    PACKED_SCHEMA,
    merge_counters,
    count_keys,
    select_frequent,
    unpack_counters,
)
from tests.support import assert_rows_equal, collect_tuples

NUM_BUCKETS = 5
INT64_EDGE_VALUES = [-(2**63), -1, 0, 2**63 - 1]


def create_packed_counts_df(spark, keys_by_block):
    batches = [
        count_keys(np.array(keys, np.int64), 2, 1, block, NUM_BUCKETS)
        for block, keys in keys_by_block.items()
    ]
    return spark.createDataFrame(pa.Table.from_batches(batches), PACKED_SCHEMA)


def test_counts_accumulate_across_iterations_and_frequent_phrases_reference_source_block(
    spark,
):
    rng = np.random.default_rng(0)
    keys = np.append(rng.integers(-(2**63), 2**63, 400), INT64_EDGE_VALUES)
    first_shard, second_shard = (
        {block: rng.choice(keys, 300).tolist() for block in block_ids}
        for block_ids in ([0, 7], [9, 2**45])
    )
    first_shard[7] += [*INT64_EDGE_VALUES] * 20_000

    partial_df = merge_counters(
        create_packed_counts_df(spark, first_shard), NUM_BUCKETS, min_count=3, stop=0
    )
    assert_rows_equal(
        unpack_counters(partial_df).select("key", "n"),
        list(sum(map(Counter, first_shard.values()), Counter()).items()),
    )
    final_df = merge_counters(
        partial_df.union(create_packed_counts_df(spark, second_shard)),
        NUM_BUCKETS,
        min_count=3,
        stop=1,
    )
    totals = sum(map(Counter, (first_shard | second_shard).values()), Counter())
    expected = [(key, n) for key, n in totals.items() if n >= 3]
    assert_rows_equal(unpack_counters(final_df).select("key", "n"), expected)
    frequent_rows = collect_tuples(select_frequent(final_df).select("key", "block"))
    assert len(frequent_rows) == len(expected) and all(
        key in (first_shard | second_shard)[block] for key, block in frequent_rows
    )


def test_buckets_stay_balanced_with_skewed_keys():
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000),
        [42] * 100_000 + INT64_EDGE_VALUES,
    )
    rows = count_keys(keys, 2, 1, 0, NUM_BUCKETS).to_pylist()
    assert [row["bucket"] for row in rows] == list(range(NUM_BUCKETS))
    assert all(1_800 < len(row["keys"]) // 8 < 2_200 for row in rows)
