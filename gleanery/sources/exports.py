"""Overwrite export directories that other tools read directly by path."""

from pyspark.sql import DataFrame, DataFrameWriter

from gleanery.scratch import checkpoint
from gleanery.sources.storage import find_first_file


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites ``path`` only after ``df`` has been fully computed.

    Spark clears the target directory before running the job, so one bad record would destroy the previous export.
    If an export exists, ``df`` is therefore checkpointed to shared scratch storage first, preserving partitioning
    and row order. This also lets ``df`` read from the files it replaces. The first export is written directly.

    The final write is not atomic. If readers must always see complete data, use :mod:`~gleanery.sources.versions`.
    """
    output_df = checkpoint(df) if find_first_file(df.sparkSession, path) else df
    return output_df.write.mode("overwrite")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet using :func:`create_overwrite_writer`, and read it back."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
