from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from gleanery.operators import joins
from gleanery.operators.joins import (
    join_dimension,
    salted_join,
    semi_join_ids,
    anti_join_ids,
)
from tests.support import assert_rows_equal, get_final_plan, collect_tuples


def test_join_dimension_uses_skew_join_when_dimension_is_an_aggregate(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    dimension_df = spark.range(2000).groupBy((col("id") % 1000).alias("key")).count()
    joined_df = join_dimension(fact_df, dimension_df, "key")
    assert "skew=true" in get_final_plan(joined_df)
    assert collect_tuples(joined_df.agg(F.count("*"), F.sum("count"))) == [
        (60_000, 120_000)
    ]


def test_salted_join_matches_plain_join_and_balances_partitions(spark):
    left_df = spark.range(900).selectExpr(
        "id AS a", "if(id % 3 = 0, 0, nullif(id % 200, 7)) AS key"
    )
    right_df = spark.range(600).selectExpr(
        "id AS b", "if(id % 3 = 0, 0, nullif(id % 300, 7)) AS key"
    )
    joined_df = salted_join(left_df, right_df, "key", rows_per_salt=20)
    expected = collect_tuples(left_df.join(right_df, "key"))
    assert_rows_equal(joined_df, expected)
    assert (
        max(
            count
            for _, count in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < len(expected) / 4
    )


def test_anti_join_broadcasts_ids_only_within_threshold(
    spark, as_if_large, monkeypatch
):
    df = spark.range(10)
    existing_ids_df = spark.range(8)
    assert "Broadcast" in get_final_plan(anti_join_ids(df, existing_ids_df, "id"))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 7)
    unmatched_df = anti_join_ids(df, existing_ids_df, "id")
    assert "Broadcast" not in get_final_plan(unmatched_df)
    assert_rows_equal(unmatched_df, [(8,), (9,)])


def test_semi_join_broadcasts_ids_only_within_threshold(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    for id_count in (0, 2, 3):
        matched_df = semi_join_ids(
            spark.range(9), spark.range(id_count).union(spark.range(id_count)), "id"
        )
        assert_rows_equal(matched_df, [(i,) for i in range(id_count)])
        assert ("Broadcast" in get_final_plan(matched_df)) == (id_count == 2)
