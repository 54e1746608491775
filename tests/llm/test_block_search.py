import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException

from gleanery.llm.block_search import search_blocks_top_k, quantize, search
from gleanery.llm.queries import nearest_vectors
from gleanery.registry import get_equivalent_sql
from gleanery.sources.landing import get_table_path
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, assert_scalable_plan, evaluate_expression


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(documents, queries, k, skip_own_id):
    for query_id, query in queries:
        candidates = [
            row for row in documents if not (skip_own_id and row[0] == query_id)
        ]
        scores = {
            vec_id: sum((a or 0) * (b or 0) for a, b in zip(query, vector))
            for vec_id, vector in candidates
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("k, skip_own_id", [(5, True), (400, False)])
def test_search_matches_brute_force_with_ties_and_edge_case_vectors(
    spark, k, skip_own_id
):
    rng = random.Random(0)
    rows = [(3 * i - 50, [rng.randint(-2, 2) for _ in range(4)]) for i in range(200)]
    rows += [(1000 + i, [2, 2, 2, 2]) for i in range(100)]
    rows += [
        (2000, []),
        (2001, [1]),
        (2002, [0, None, -1, 0, 9, 9]),
        (2003, [2**27 + 1] * 4),
    ]
    queries = [*rows[::11], *rows[-4:]]
    invalid_rows = [(None, [9, 9, 9, 9]), (3000, None), rows[0], (-50, [9] * 4)]
    input_dfs = create_vectors_df(spark, rows + invalid_rows), create_vectors_df(
        spark, queries + invalid_rows
    )
    result_df = search(
        *input_dfs, k, skip_own_id, block_size=3, shard_size=70, batch_size=8
    )
    assert_rows_equal(
        assert_scalable_plan(result_df),
        brute_force_top_k(rows, queries, k, skip_own_id),
    )


def test_prunes_blocks_with_upper_bound_below_kth_score():
    rng = np.random.default_rng(0)
    topics = np.repeat(np.eye(50, dtype=np.int64), 80, axis=0)
    matrix = topics * rng.integers(50, 100, topics.shape) + rng.integers(
        0, 3, topics.shape
    )
    forward_index = matrix.reshape(-1, 8, 50)
    queries = matrix[::400]
    upper_bounds = queries @ forward_index.max(axis=1).T
    candidate_mask = np.ones((len(queries), len(forward_index), 8), bool)
    top_indices, _, num_blocks_scored = search_blocks_top_k(
        forward_index, upper_bounds, queries, candidate_mask, k=10
    )
    assert np.array_equal(
        top_indices, np.argsort(-queries @ matrix.T, axis=1, kind="stable")[:, :10]
    )
    assert num_blocks_scored < 0.05 * upper_bounds.size


def test_large_scores_are_exact_and_overflow_raises(spark):
    large_values_df = create_vectors_df(
        spark, [(1, [2**32, 2**32]), (2**40, [2**29, 1])]
    )
    score = 2**61 + 2**32
    assert_rows_equal(
        search(large_values_df, large_values_df, skip_own_id=True),
        [(1, 1, 2**40, score), (2**40, 1, 1, score)],
    )
    with pytest.raises(PythonException, match="64 bits"):
        search(large_values_df, large_values_df).collect()


def test_search_handles_empty_documents_or_queries(spark):
    vectors_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        search(vectors_df, empty_df).isEmpty()
        and search(empty_df, vectors_df).isEmpty()
    )


def test_quantize(spark):
    vectors = [[0.5, -0.0001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    actual = evaluate_expression(
        spark, "v array<float>", [(vector,) for vector in vectors], quantize("v", 1024)
    )
    assert actual == [[512, -1, 0], [], None, None, None, None]


def test_nearest_vectors_matches_sql_on_full_table(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(get_table_path(data_dir, "embeddings")).create("embeddings")
    assert_rows_equal(
        nearest_vectors(spark, data_dir),
        connection.sql(get_equivalent_sql(nearest_vectors)).fetchall(),
    )
