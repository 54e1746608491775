import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit

from gleanery.llm import blocks
from gleanery.scratch import materialize
from tests.support import get_final_plan, collect_tuples


def test_tasks_are_balanced_and_task_count_scales_with_corpus_size(spark, monkeypatch):
    def get_block_stats(block, matching_rows):
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "size": block["size"],
                "met": [len(matching_rows)],
            }
        )

    monkeypatch.setattr(blocks, "TOKENS_PER_TASK", 300)
    stored_blocks = blocks.store_blocks(
        spark.range(100).selectExpr("1 + id * 37 % 100 AS size"), col("size")
    )
    right_df = materialize(stored_blocks.rows.select("block", explode(lit([1, 2]))))
    cogrouped = stored_blocks.by_block(stored_blocks.rows).cogroup(
        stored_blocks.by_block(right_df)
    )
    stats_df = cogrouped.applyInArrow(
        get_block_stats, "task bigint, size bigint, met bigint"
    )
    assert "hashpartitioning" not in get_final_plan(stats_df)
    task_stats = collect_tuples(
        stats_df.groupBy("task").agg(F.sum("size"), collect_set("met"))
    )
    assert (stored_blocks.tokens, stored_blocks.tasks, len(task_stats)) == (
        5050,
        17,
        17,
    )
    assert all(
        200 < num_tokens < 400 and match_counts == [2]
        for _, num_tokens, match_counts in task_stats
    )
