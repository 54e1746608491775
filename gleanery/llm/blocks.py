"""Balanced partitioning of blocks: large rows that each hold a few megabytes of a corpus."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, monotonically_increasing_id

from gleanery.operators.joins import fan_out_join
from gleanery.operators.ranking import add_running_total
from gleanery.scratch import materialize

TOKENS_PER_TASK = 2 << 20


class StoredBlocks(NamedTuple):
    """Materialized ``rows`` with total token and task counts. A row's ``block`` id is its midpoint's token offset."""

    rows: DataFrame
    tokens: int
    tasks: int

    def by_block(self, df: DataFrame) -> GroupedData:
        """Group a DataFrame by ``block``, partitioning it so that each task covers an equal range of tokens.

        Hash partitioning works for many small groups, but causes severe skew with a few large ones.
        """
        partition_id = expr(f"int(block div {self.tokens // self.tasks + 1:d})")
        return (
            df.withColumn("task", partition_id)
            .repartitionById(self.tasks, "task")
            .groupBy("task", "block")
        )


def store_blocks(blocks: DataFrame, tokens: Column, *partition_by: str) -> StoredBlocks:
    """Materialize blocks and assign their ids. ``tokens`` is each block's token count and must be at least 1."""
    stored_df = materialize(
        blocks.withColumn("row", monotonically_increasing_id()), *partition_by
    )
    sizes_df = materialize(
        add_running_total(
            stored_df.select("row", tokens.alias("tokens")), "tokens", ["row"], "reach"
        )
    )
    num_blocks, total_tokens = sizes_df.selectExpr(
        "count(*)", "coalesce(max(reach), 0)"
    ).first()
    block_ids_df = sizes_df.selectExpr("row", "reach - 1 - tokens div 2 AS block")
    num_tasks = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        -(-total_tokens // TOKENS_PER_TASK),
    )
    return StoredBlocks(
        fan_out_join(stored_df, block_ids_df, "row", num_blocks).drop("row"),
        total_tokens,
        num_tasks,
    )
