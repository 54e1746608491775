"""Parallelism helpers for cases where Spark's size-based partitioning would underutilize the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES_PER_CORE = 64 << 20
MAX_SKETCH_TASKS = 10_000


def spread(
    df: DataFrame,
    bytes_per_task: int = 1 << 20,
    small_per_core: int | None = None,
    whole_files: bool = False,
) -> DataFrame:
    """Repartition a small file-based input across the cores ahead of compute-heavy work.

    ``bytes_per_task`` is the minimum stored input size that justifies a separate task. Inputs larger than
    ``small_per_core`` bytes per core already have enough splits and are returned without a shuffle. The same applies
    to inputs with at least one file per task if ``whole_files`` is set, meaning that no filter has concentrated the
    rows in just a few files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = _estimate_input_bytes(df)
    num_tasks = min(num_cores, input_bytes // bytes_per_task)
    is_small = input_bytes < num_cores * (small_per_core or SMALL_INPUT_BYTES_PER_CORE)
    if (
        num_tasks <= 1
        or not is_small
        or (whole_files and len(df.inputFiles()) >= num_tasks)
    ):
        return df
    return df.repartition(num_tasks)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the stored size of the sources of ``df``, or a very large value if Spark has no size statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce a very large scan so that each task reads several splits, without a shuffle.

    Each task produces one sketch per group, and a single reducer merges all of a group's sketches. Capping the task
    count bounds the size of that merge.
    """
    return df.coalesce(MAX_SKETCH_TASKS)


def get_full_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a small but compute-heavy shuffle whose partitions must not be coalesced."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
