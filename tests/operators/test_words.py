import sys
from collections import Counter

import pytest

from gleanery.operators.mapreduce import map_reduce
from gleanery.operators.words import find_frequent_words, get_top_terms, word_count
from tests.support import assert_rows_equal, collect_tuples


def test_top_terms_break_ties_by_code_point(spark):
    df = spark.createDataFrame(
        [("a", "The zoo, ZOO; été abc"), ("a", None), ("b", "the")],
        "label string, text string",
    )
    assert_rows_equal(
        get_top_terms(df, "label", "text", 2, ["the"]),
        [("a", "zoo", 2, 1, 1.0), ("a", "abc", 1, 2, 0.5)],
    )


def test_approximate_and_exact_counts_tokenize_identically(spark):
    special_chars = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ] + ["\u200b", "\u180e", "\ufeff", "\0"]
    df = spark.createDataFrame(
        [(f"{char}a{char}{char}b{char}",) for char in special_chars] + [("",), (None,)],
        "text string",
    )
    assert_rows_equal(
        find_frequent_words(df, "text", 0.001, 0.0001).drop("total_words"),
        collect_tuples(word_count(df, "text")),
    )


def test_frequent_word_is_found_when_rare_in_most_batches(spark):
    text_expr = "CASE WHEN id < 400 OR id % 100 = 0 THEN 'bursty' WHEN id % 2 = 0 THEN 'common' ELSE string(id) END AS text"
    df = spark.range(0, 8000, 1, 8).selectExpr(text_expr)
    exact_counts = dict(collect_tuples(word_count(df, "text")))
    frequent_words = collect_tuples(
        find_frequent_words(
            df, "text", support=exact_counts["bursty"] / 8000, error=0.02
        )
    )
    assert sorted(word for word, _, _ in frequent_words) == ["bursty", "common"]
    assert all(
        0 <= exact_counts[word] - estimate <= 160 and total == 8000
        for word, estimate, total in frequent_words
    )


@pytest.mark.parametrize(
    "combiner", [None, lambda key, values: sum(values)], ids=["plain", "combined"]
)
def test_reducer_is_called_once_per_key_across_batches(spark, configure, combiner):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def map_digits(row):
        return [
            (None if digit == "0" else digit, row["id"]) for digit in str(row["id"])[1:]
        ]

    def reduce_sum(key, values):
        return f"{key}={sum(values)}"

    result_df = map_reduce(
        spark.range(0, 500, 1, 3),
        map_digits,
        "key string, n bigint",
        reduce_sum,
        "digit string, sum string",
        combiner,
    )
    expected = Counter()
    for row_id in range(500):
        for key, value in map_digits({"id": row_id}):
            expected[key] += value
    assert_rows_equal(
        result_df, [(key, f"{key}={value}") for key, value in expected.items()]
    )


def test_reducer_can_partially_consume_values(spark):
    schema = "key bigint, value bigint"
    result_df = map_reduce(
        spark.range(90),
        lambda row: [(row["id"] % 3, 1)],
        schema,
        lambda _, values: next(values),
        schema,
    )
    assert_rows_equal(result_df, [(0, 1), (1, 1), (2, 1)])
