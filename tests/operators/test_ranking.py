from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from gleanery.operators import ranking
from tests.support import assert_rows_equal, get_final_plan, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return unsorted rows with a third of them in one group and some with a null group key."""
    return spark.range(0, 3000, 1, 5).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS group"
    )


def test_first_and_last_row_per_key(spark):
    rows = [("a", 2, "x"), ("a", None, "y"), ("a", 3, None), (None, 1, "z")]
    df = spark.createDataFrame(rows, "key string, position int, value string")
    assert_rows_equal(
        ranking.first_per_key(df, ["key"], ["position"], count("*").alias("n")),
        [(*rows[1], 3), (*rows[3], 1)],
    )
    assert_rows_equal(ranking.last_per_key(df, ["key"], ["position"]), rows[2:])


@pytest.mark.parametrize("by", [[], ["group"]])
def test_range_partitioned_ids_and_running_totals_match_window_functions(
    skewed, as_if_large, by
):
    window = Window.partitionBy(*by).orderBy(desc("id"))
    expected_ids_df = skewed.withColumn("n", row_number().over(window) + 9)
    assert_rows_equal(
        ranking.assign_ids(skewed, [desc("id")], "n", start=10, by=by),
        collect_tuples(expected_ids_df),
    )
    amounts_df = skewed.withColumn("amount", col("id") % 7)
    expected_totals_df = amounts_df.withColumn("total", F.sum("amount").over(window))
    assert_rows_equal(
        ranking.add_running_total(amounts_df, "amount", [desc("id")], "total", by),
        collect_tuples(expected_totals_df),
    )


@pytest.mark.parametrize("k", [3, 1001])
def test_top_k_per_group(skewed, k):
    doubled_df = skewed.union(skewed.withColumn("id", col("id") - 1))
    expected_df = doubled_df.withColumn(
        "n", row_number().over(Window.partitionBy("group").orderBy("id"))
    ).where(f"n <= {k}")
    assert_rows_equal(
        ranking.top_k_per_group(doubled_df, ["group"], ["id"], k, "n"),
        collect_tuples(expected_df),
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "3, Partial" in get_final_plan(
        ranking.top_k_per_group(skewed, ["group"], ["id"], 3, "n")
    )


def test_sample_depends_on_seed_but_not_on_partitioning(skewed):
    def collect_sample(df, seed):
        return sorted(
            collect_tuples(ranking.sample_per_class(df, "group", 100, seed, "id")),
            key=repr,
        )

    sample = collect_sample(skewed, 1)
    assert (
        sample
        == collect_sample(skewed.repartition(3).sortWithinPartitions(desc("id")), 1)
        != collect_sample(skewed, 2)
    )
    group_sizes = Counter(group for _, group, _ in sample)
    assert (group_sizes[0], group_sizes[2]) == (100, 40)


def test_head_and_tail_both_contain_all_rows_of_small_table(spark):
    expected = [
        (side, position, position - 1)
        for side in ("head", "tail")
        for position in (1, 2)
    ]
    assert_rows_equal(ranking.head_tail(spark.range(2), "id"), expected)


def test_argmax_breaks_ties_by_smallest_key(spark):
    hourly_df = spark.createDataFrame([(9, 5), (4, 5), (1, 2)], "hour int, trips int")
    assert collect_tuples(hourly_df.agg(ranking.argmax("hour", "trips"))) == [(4,)]
