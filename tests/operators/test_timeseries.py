from datetime import date

from gleanery.operators.timeseries import (
    add_cumulative_counts,
    count_by_day,
    fill_date_gaps,
    dtw_distance,
)
from tests.support import assert_rows_equal, evaluate_expression


def test_date_gaps_are_filled_within_each_series_date_range(spark):
    rows = [
        ("a", date(2024, 2, 28)),
        ("a", date(2024, 3, 1)),
        ("a", date(2024, 3, 1)),
        ("a", None),
        ("b", date(2020, 1, 1)),
    ]
    daily_df = count_by_day(
        spark.createDataFrame(rows, "series string, day date"), "day", "n", ["series"]
    )
    filled_df = add_cumulative_counts(
        fill_date_gaps(daily_df, "day", ["n"], ["series"]),
        "day",
        "n",
        "total",
        ["series"],
    )
    assert_rows_equal(
        filled_df,
        [
            (*rows[0], 1, 1),
            ("a", date(2024, 2, 29), 0, 1),
            (*rows[1], 2, 3),
            (*rows[4], 1, 1),
        ],
    )


def test_dtw_distance_ignores_time_stretching_but_not_shape(spark):
    series_pairs = [
        ([0.0, 1.0, 0.0], [0.0, 0.0, 1.0, 1.0, 0.0]),
        ([1.0], [0.5, 0.25, 1.0]),
        ([0.0, 1.0], [1.0, 0.0]),
        ([1.0], [1.0]),
    ]
    symmetric_pairs = series_pairs + [pair[::-1] for pair in series_pairs]
    assert (
        evaluate_expression(
            spark,
            "a array<double>, b array<double>",
            symmetric_pairs,
            dtw_distance("a", "b"),
        )
        == [0, 1.25, 2, 0] * 2
    )
