"""Rank, deduplicate and number rows without shuffling a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from gleanery.operators.joins import join_dimension
from gleanery.scratch import materialize

SortOrder = Sequence[Column | str]

TOP_K_SALTS = 1024


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *totals: Column
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), plus any ``totals`` aggregated over all its rows.

    Null keys form their own group. Partial aggregation reduces each task's rows to one per key before the shuffle.
    """
    return _reduce_per_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by)), totals
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *totals: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``; otherwise the same as :func:`first_per_key`."""
    return _reduce_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by)), totals
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _reduce_per_key(
    df: DataFrame, keys: Sequence[str], selected_row: Column, totals: Sequence[Column]
) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(selected_row.alias("_row"), *totals)
    total_columns = aggregated_df.columns[len(keys) + 1 :]
    return aggregated_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns),
        *total_columns,
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_column``. ``order_by`` must break all ties.

    Each group is first limited to ``k`` rows within each of ``TOP_K_SALTS`` sets of partitions, which bounds the input
    to the final ranking task. For ``k`` up to 1,000, Spark also applies the limit before each shuffle.
    """

    def filter_top_k(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates_df.withColumn(rank_column, rank).where(col(rank_column) <= k)

    salted_df = df.withColumn("_salt", spark_partition_id() % TOP_K_SALTS)
    return filter_top_k(filter_top_k(salted_df, [*by, "_salt"]).drop("_salt"), by)


def sample_per_class(
    df: DataFrame, label_column: str, n: int, seed: int, key: str
) -> DataFrame:
    """Return a stratified sample of ``n`` rows per class (all rows of a smaller class), numbered in ``draw_no``.

    Rows are ordered by the MD5 digest of ``seed:key``, where ``key`` identifies distinct rows. Sampling is therefore
    uniform within each class and independent of input order and partitioning.
    """
    sample_hash = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return top_k_per_group(
        df.withColumn("_lot", sample_hash), [label_column], ["_lot", key], n, "draw_no"
    ).drop("_lot")


def head_tail(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by a unique column, with ``side`` and ``side_pos`` columns prepended."""
    head = df.orderBy(asc(order_by)).limit(n).withColumn("side", lit("head"))
    tail = df.orderBy(desc(order_by)).limit(n).withColumn("side", lit("tail"))
    position = row_number().over(Window.partitionBy("side").orderBy(order_by))
    return head.union(tail).select("side", position.alias("side_pos"), *df.columns)


def argmax(position_column: str, value_column: str) -> Column:
    """Aggregate to the numeric position with the largest value, breaking ties by the lowest position."""
    return max_by(position_column, struct(value_column, -col(position_column)))


def assign_ids(
    df: DataFrame,
    order_by: SortOrder,
    id_column: str,
    start: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive ids from ``start`` within each ``by`` group. ``order_by`` must break all ties.

    The rows are range-partitioned, sorted and materialized. A row's id is its position within its partition plus its
    group's row count in preceding partitions, so a large group can span many partitions.
    """
    sort_keys = [*by, *order_by]
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(position_columns)
    )
    partition_sizes = partitioned_df.groupBy("_range", *by).agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offset = _sum_preceding_ranges("_size", by) - col("_first") + start
    with_offsets_df = _join_range_offsets(
        partitioned_df,
        partition_sizes.select("_range", *by, offset.alias("_shift")),
        by,
    )
    return with_offsets_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(id_column)
    )


def add_running_total(
    df: DataFrame,
    value_column: str,
    order_by: SortOrder,
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum of ``value_column``, for groups of any size. ``order_by`` must break all ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    partition_sums = partitioned_df.groupBy("_range", *by).agg(
        F.sum(value_column).alias("_sum")
    )
    with_offsets_df = _join_range_offsets(
        partitioned_df,
        partition_sums.select(
            "_range", *by, _sum_preceding_ranges("_sum", by).alias("_carried")
        ),
        by,
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_offsets_df.select(
        *df.columns,
        (col("_carried") + F.sum(value_column).over(running_window)).alias(
            output_column
        ),
    )


def _sum_preceding_ranges(value_column: str, by: Sequence[str]) -> Column:
    """Sum ``value_column`` over a group's preceding range partitions. The window has at most one row per partition."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_column).over(preceding_window), lit(0))


def _join_range_offsets(
    partitioned_df: DataFrame, offsets_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    if not by:
        # Without groups there is one offset row per partition regardless of data size, so broadcasting is safe.
        return partitioned_df.join(broadcast(offsets_df), "_range")
    # Join on a struct so that null group keys match.
    keyed_rows, keyed_offsets = (
        df.withColumn("_group", struct(*by)) for df in (partitioned_df, offsets_df)
    )
    return join_dimension(keyed_rows, keyed_offsets.drop(*by), ["_range", "_group"])
