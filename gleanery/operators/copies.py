"""Replicate rows according to a per-row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from gleanery.parallel import get_full_parallelism

COPIES_PER_CHUNK = 4096


def replicate_rows(
    df: DataFrame,
    num_copies: Column,
    index_column: str,
    chunk_size: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``num_copies`` times with a 0-based ``index_column``. Rows without a positive count are dropped.

    Copies are generated in chunks of at most ``chunk_size``, which are first repartitioned across tasks. This avoids
    skew when a single row accounts for a large share of the output.
    """
    counts_df = df.where(num_copies > 0).select(
        struct("*").alias("row"), num_copies.cast("bigint").alias("copies")
    )
    chunks_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), col("copies") - 1, lit(chunk_size)))
    )
    repartitioned_df = chunks_df.repartition(
        get_full_parallelism(df.sparkSession), xxhash64(to_json("row"), "first")
    )
    indices = sequence("first", least(col("first") + chunk_size, "copies") - 1)
    return repartitioned_df.select("row.*", explode(indices).alias(index_column))
