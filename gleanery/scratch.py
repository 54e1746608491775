"""Intermediate tables on the cluster's shared storage, so that results survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gleanery.sources.storage import get_fs_and_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a folder that nothing has used yet, below ``spark.checkpoint.dir``.

    All folders of one application share a parent, which can be expired once the application has ended.
    """
    return f"{_get_scratch_root(spark)}/gleanery-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for reuse by consumers that read all columns, e.g. when a result is written and returned."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_get_scratch_root(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table partitioned by ``partition_by``, and read it back.

    This is slightly more expensive than a checkpoint, but enables column pruning downstream and gives Spark
    accurate size statistics for choosing between broadcast and shuffle joins.
    """
    return _save(df, new_scratch_path(df.sparkSession, "table"), *partition_by)


def materialize_with_count(
    df: DataFrame, amount: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, or the sum of ``amount``, without a second job."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation,
            F.sum(lit(1) if amount is None else amount.cast("bigint")).alias("total"),
        )
    )
    return materialized, observation.get["total"] or 0


@contextmanager
def temporary(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block, such as one micro-batch, and delete it on exit."""
    path = new_scratch_path(df.sparkSession, "batch")
    try:
        yield _save(df, path)
    finally:
        _delete_owned_dir(df.sparkSession, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each action completes, instead of waiting for garbage collection.

    For a chain of materialized steps, executor disk usage then peaks at the largest shuffle rather than the sum of
    all shuffles. An explicit value in the session config is not overridden. Safe to use from multiple threads.
    """
    with _shuffle_cleanup_lock:
        manages_setting = (
            _shuffle_cleanup_refcounts[spark] > 0
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if manages_setting:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if manages_setting:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


class IterationStateTable:
    """Persisted state of an iterative job. Each save deletes the previous version written by this instance."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def save(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = new_scratch_path(spark, "state")
        materialized = _save(df, folder)
        if self._folder:
            _delete_owned_dir(spark, self._folder)
        self._folder = folder
        return materialized


def _save(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _delete_owned_dir(spark: SparkSession, own_folder: str) -> None:
    filesystem, path = get_fs_and_path(spark, own_folder)
    filesystem.delete(path, True)
