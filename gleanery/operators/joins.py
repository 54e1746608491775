"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize

BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 4096
MAX_SALTS = 1024
MAX_SALTED_KEYS = 10_000


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a dimension table with few rows per key.

    Spark broadcasts the dimension if it is small enough, and otherwise splits the skewed partitions of ``rows``.
    Splitting requires both sides to be shuffled for the join itself, which does not happen when the dimension is
    already partitioned by a ``groupBy`` on the key. Adding the key's hash to the join keys forces that shuffle, and
    lets the sort compare numbers instead of long strings.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    joined_df = rows.withColumn("_hash", key_hash).join(
        dimension.withColumn("_hash", key_hash), ["_hash", *join_keys], how
    )
    return joined_df.drop("_hash")


def anti_join_ids(rows: DataFrame, exclude_df: DataFrame, id_column: str) -> DataFrame:
    """Return rows whose numeric id is not in ``exclude_df``. Small id sets are broadcast to avoid shuffling ``rows``."""
    ids = _get_distinct_ids(exclude_df, id_column)
    return rows if ids is None else rows.join(ids, id_column, "left_anti")


def semi_join_ids(rows: DataFrame, include_df: DataFrame, id_column: str) -> DataFrame:
    """Return rows whose numeric id is in ``include_df``. Small id sets are broadcast to avoid shuffling ``rows``."""
    ids = _get_distinct_ids(include_df, id_column)
    return (
        rows.where(lit(False))
        if ids is None
        else rows.join(ids, id_column, "left_semi")
    )


def _get_distinct_ids(df: DataFrame, id_column: str) -> DataFrame | None:
    """Return the distinct ids, with a broadcast hint if there are few enough, or None if there are none."""
    ids = df.select(id_column).distinct()
    id_count = ids.count()
    if id_count == 0:
        return None
    return broadcast(ids) if id_count <= BROADCAST_ROWS else ids


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join two DataFrames whose join key may be skewed on both sides.

    Spark detects skew from a task's input size, so it misses keys whose join output explodes. This salts each
    skewed key on both sides and joins every pair of salts separately. Both inputs are read twice, so they should be
    materialized or cheap to recompute.
    """
    salt_counts = _compute_skewed_key_salts(left, right, key, rows_per_salt)
    if salt_counts is None:
        return left.join(right, key)

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        return (
            df.join(broadcast(salt_counts), key, "left")
            .fillna(1, [salt_column, other_salt_column])
            .withColumn(salt_column, _deterministic_salt(df, col(salt_column)))
            .withColumn(
                other_salt_column, explode(sequence(lit(0), col(other_salt_column) - 1))
            )
            .repartition(get_full_parallelism(df.sparkSession), key, "_left", "_right")
        )

    joined_df = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), [key, "_left", "_right"]
    )
    return joined_df.drop("_left", "_right")


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, max_right_rows: int
) -> DataFrame:
    """Perform a many-to-many inner join to a materialized table of at most ``max_right_rows`` narrow rows.

    If ``right`` is small enough, it is broadcast and ``left`` keeps its partitioning regardless of key skew.
    Otherwise ``left`` is materialized and the join is salted.
    """
    if max_right_rows <= BROADCAST_ROWS:
        return left.join(broadcast(right), key)
    return salted_join(materialize(left), right, key)


def _compute_skewed_key_salts(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int
) -> DataFrame | None:
    """Return the ``_left`` and ``_right`` salt counts for each skewed key, or None if no key is skewed.

    Only the ``MAX_SALTED_KEYS`` most skewed keys are returned. Any other has a negligible share and is joined unsalted.
    """
    skewed_keys = (
        left.selectExpr(key, "true AS is_left")
        .union(right.selectExpr(key, "false"))
        .where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            expr("count_if(is_left) AS _left"), expr("count_if(NOT is_left) AS _right")
        )
        .where(
            f"least(_left, _right) > 0 AND greatest(_left, _right) > {rows_per_salt:d}"
        )
        .orderBy(expr("double(_left) * _right").desc())
        .limit(MAX_SALTED_KEYS)
    )
    salt_count_exprs = (
        f"int(least(ceil({side} / {rows_per_salt:d}), {MAX_SALTS})) AS {side}"
        for side in ("_left", "_right")
    )
    salt_counts = skewed_keys.selectExpr(key, *salt_count_exprs).toArrow()
    return (
        left.sparkSession.createDataFrame(salt_counts) if salt_counts.num_rows else None
    )


def _deterministic_salt(df: DataFrame, num_salts: Column) -> Column:
    """Derive a salt from the row's content, so that a retried task assigns the same salts."""
    return pmod(xxhash64(*df.columns), num_salts).cast("int")
