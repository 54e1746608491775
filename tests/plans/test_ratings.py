from itertools import permutations

import pytest

from gleanery.plans.ratings import queries
from gleanery.plans.ratings.summaries import estimate_distinct_users
from tests.support import (
    assert_query_matches_sql,
    assert_rows_equal,
    with_row_numbers,
    list_part_files,
    collect_tuples,
    read_output_lines,
)

VALID_LINES = {
    "movies": [
        "u,a,2,",
        " u,a, 2.5 ,1 ",
        "u,b,4.3,1",
        "u,b,4.4,1",
        "u,c,+445e-2,1",
        'u,"d,1e30,1',
    ],
    "products": ["u,p,5,1", ",p,4.0,", '"u ""x""",p,3,1,extra', 'u,"p,q","-1",1'],
}
# Intentionally malformed lines, mapped to their expected quarantine reason.
INVALID_LINES = {
    "movies": {
        " \t": "blank",
        "u,a,1": "fields",
        "u,a,1,1,1": "fields",
        "u,,x,1": "key",
        'u,a,"1",1': "rating",
    },
    "products": {
        "": "blank",
        'u,"p,1,1': "fields",
        '"u,v",p,1': "fields",
        'u,"",1,1': "key",
        "u,z,NaN,1": "rating",
    },
}


@pytest.fixture(scope="module")
def tables(land):
    lines = [
        {"dataset": dataset, "file_name": "f", "line": line}
        for dataset in VALID_LINES
        for line in [*VALID_LINES[dataset], *INVALID_LINES[dataset]]
    ]
    return land(file_lines=with_row_numbers(lines, "line_id"))


def test_movie_means_are_rounded_using_binary_float_value(spark, tables, tmp_path):
    assert_rows_equal(
        queries.movie_mean_rating(spark, tables, str(tmp_path)),
        [("a", 2.2), ("b", 4.3), ("c", 4.5), ('"d', 1e30)],
    )
    assert read_output_lines(tmp_path / "mean_ratings")[1:] == [
        "a\t2.2",
        "b\t4.3",
        "c\t4.5",
    ]


def test_products_are_summarised_from_gzipped_files(spark, tables, tmp_path):
    queries.product_rating_summary(spark, tables, str(tmp_path))
    assert {
        part_file.suffix for part_file in list_part_files(tmp_path / "ratings")
    } == {".gz"}
    assert read_output_lines(tmp_path / "rating_summary") == [
        "p\t3\t4.0",
        "p,q\t1\t-1.0",
    ]


def test_invalid_lines_are_quarantined_with_first_failure_reason(
    spark, tables, tmp_path
):
    queries.rating_line_quarantine(spark, tables, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "dataset", "line", "reason"
    )
    assert_rows_equal(
        quarantine_df,
        [
            (dataset, *case)
            for dataset in INVALID_LINES
            for case in INVALID_LINES[dataset].items()
        ],
    )
    assert_query_matches_sql(spark, queries.rating_line_quarantine, tables)


def test_reviewer_count_excludes_empty_user_ids(spark, tables):
    assert_rows_equal(
        queries.product_reviewers_approx(spark, tables), [("p", 3, 2), ("p,q", 1, 1)]
    )


def test_high_cardinality_user_estimate_ignores_duplicates_and_row_order(spark):
    ratings_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "string(id) AS user", "'popular' AS item"
    )
    (baseline,), (with_duplicates,) = (
        collect_tuples(estimate_distinct_users(df))
        for df in (ratings_df, ratings_df.union(ratings_df).repartition(7))
    )
    assert baseline[2] == with_duplicates[2] == pytest.approx(200_000, rel=0.03)


def test_large_ratings_cancel_exactly_in_any_order(spark, land):
    orderings = list(permutations(["1e17", "3", "-1e17"]))
    lines = [
        {"dataset": "movies", "line": f"u,{movie_id},{rating},1"}
        for movie_id, ordering in enumerate(orderings)
        for rating in ordering
    ]
    means_df = queries.movie_mean_rating(
        spark, land(file_lines=with_row_numbers(lines, "line_id"))
    )
    assert_rows_equal(means_df.select("mean_rating"), [(1.0,)] * len(orderings))


def test_carriage_return_is_not_a_line_terminator(spark, land):
    lines = ["u,q,4\r,1", "u,r,2,1\ru,s,5,1", 'u,crlf,3,"1"\r', "u,t,\r,1"]
    tables = land(
        file_lines=with_row_numbers(
            [{"dataset": "products", "line": line} for line in lines], "line_id"
        )
    )
    assert_rows_equal(
        queries.product_rating_summary(spark, tables),
        [("q", 1, 4.0), ("r", 1, 2.0), ("crlf", 1, 3.0)],
    )
    assert_rows_equal(
        queries.rating_line_quarantine(spark, tables).select("line"), [(lines[3],)]
    )
