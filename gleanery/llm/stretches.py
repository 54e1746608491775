"""Split conversations into chunks of consecutive turns, each small enough to fit in one row.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text is treated as empty,
rows with a null ``conv_id`` are dropped, and other columns are ignored. Turns are ordered by number (nulls first), then
by role and text. Duplicate rows are preserved. Only built-in Spark functions are used.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from gleanery.llm.corpus import sanitize_text
from gleanery.operators.joins import semi_join_ids, anti_join_ids
from gleanery.operators.ranking import add_running_total
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize, materialize_with_count

MAX_CHUNK_BYTES = 1 << 20


class ConversationChunks(NamedTuple):
    """Rows of ``conv_id``, ``stretch`` (0-based chunk index) and ``turns``, an array of ``turn``, ``role`` and ``text``.

    ``whole`` holds the conversations that fit in one chunk. ``divided`` holds the rest, materialized, or is None.
    """

    whole: DataFrame
    divided: DataFrame | None


def select_turns(turns: DataFrame) -> DataFrame:
    text_columns = sanitize_text("role").alias("role"), sanitize_text().alias("text")
    return turns.where(col("conv_id").isNotNull()).select(
        "conv_id", col("turn").cast("bigint"), *text_columns
    )


def chunk_conversations(
    turns: DataFrame, max_turns: int, max_bytes: int = MAX_CHUNK_BYTES
) -> ConversationChunks:
    """Split each conversation after ``max_turns`` turns or about ``max_bytes`` of text, but never within a turn.

    Chunk boundaries come from a running total over sorted range partitions. This spreads a conversation across many
    tasks even if its turns all share one number or are all duplicates of one row.
    """
    min_weight = -(-max_bytes // max_turns)
    turns = select_turns(turns)
    capacity = min_weight * max_turns
    weight = least(greatest(octet_length("text"), lit(min_weight)), lit(capacity)).cast(
        "bigint"
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    conv_weights = turns.groupBy("conv_id").agg(F.sum(weight).alias("load"))
    oversized_convs, oversized_count = materialize_with_count(
        conv_weights.where(col("load") > capacity)
    )
    single_chunk_turns = (
        anti_join_ids(turns, oversized_convs, "conv_id") if oversized_count else turns
    )
    single_chunks = (
        single_chunk_turns.groupBy("conv_id")
        .agg(sorted_turns)
        .selectExpr("conv_id", "0L AS stretch", "turns")
    )
    if not oversized_count:
        return ConversationChunks(single_chunks, None)

    # Materialize the ids that break ties between duplicate rows, so that retried tasks see the same values.
    rows = semi_join_ids(turns, oversized_convs, "conv_id").withColumns(
        {"load": weight, "copy": monotonically_increasing_id()}
    )
    rows = add_running_total(
        materialize(rows),
        "load",
        ["turn", "role", "text", "copy"],
        "reach",
        by=["conv_id"],
    )
    chunked = rows.withColumn("stretch", expr(f"(reach - load) div {capacity:d}"))
    by_chunk = chunked.repartition(
        get_full_parallelism(turns.sparkSession), "conv_id", "stretch"
    ).groupBy("conv_id", "stretch")
    return ConversationChunks(single_chunks, materialize(by_chunk.agg(sorted_turns)))
