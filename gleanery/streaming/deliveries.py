"""Incrementally load a stored table into a stream's inbox.

A ledger tracks each delivered source file by path, size and modification time. A delivery lists the table's directory
and reads only the files that are not in the ledger. As long as the source is append-only, rows are copied without
deduplication or a shuffle.

Rows from a modified or deleted file may reappear in a new file, for example after compaction or a re-export. In that
case, rows from the new files are deduplicated against the rows of the replaced files.

The inbox has one directory per numbered delivery. The sibling ``INBOX_ledger`` directory contains:

``files``
    A change log of the files that each delivery found added (``is_held``) or removed. Writing it commits the delivery.
    The log compacts itself, so the number of files to read stays bounded even after years of hourly deliveries.
``contents``
    The keys of all rows in the source files of each deduplicated delivery. For other deliveries, the keys are derived
    from the inbox.
"""

import math
import re
import uuid
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from gleanery.operators.copies import replicate_rows
from gleanery.operators.joins import anti_join_ids
from gleanery.sources.change_log import ChangeLogTable
from gleanery.sources.parquet_files import to_struct_type
from gleanery.sources.storage import (
    count_files,
    exists,
    is_directory,
    list_subdirectories,
)
from gleanery.sources.versions import get_current_version
from gleanery.streaming.inbox import MicroBatchConfig

UNMERGED_DELIVERIES = 32

_LINEAGE_COLS = ["source_file", "delivery"]
_LINEAGE_SCHEMA = "source_file string, delivery int"
_FILE_IDENTITY_COLS = ("source_file", "size", "modified")
_LEDGER_ENTRY_SCHEMA = (
    f"{_LINEAGE_SCHEMA}, size bigint, modified timestamp, is_held boolean"
)
_LEDGER_CONTENTS_SCHEMA = f"{_LINEAGE_SCHEMA}, key struct<high: bigint, low: bigint>"


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory at ``path``, filtered by a SQL ``condition``.

    When deduplication is needed, rows are matched on the unique numeric ``id_column``. Without one, they are matched
    on all columns, and a row that occurs several times in the source is delivered that many times.

    A directory managed by :mod:`~gleanery.sources.versions` is read at its current version, so a stream can follow a
    table that is appended to and occasionally reloaded. It never sees a reload that failed validation.
    """

    path: str
    schema: str
    id_column: str | None = None
    condition: str = "true"


def deliver(
    spark: SparkSession, source: ParquetSource, inbox: str, batches: int = 2
) -> MicroBatchConfig:
    """Copy new ``source`` rows to the inbox and return a config that reads them in ``batches`` micro-batches.

    An interrupted call is safe to retry: the next call delivers the remaining rows. Deletes are not propagated, so
    removing a source file has no effect downstream.
    """
    if is_directory(spark, source.path):
        source = replace(source, path=get_current_version(spark, source.path).folder)
    ledger = ChangeLogTable(
        f"{inbox}_ledger/files",
        _LEDGER_ENTRY_SCHEMA,
        _FILE_IDENTITY_COLS,
        UNMERGED_DELIVERIES,
    )
    added_files, removed_files = _find_changed_files(
        spark, source.path, ledger.read(spark).where("is_held")
    )
    if not added_files.num_rows:
        return MicroBatchConfig()
    delivery_id = ledger.next_batch(spark)
    df = _read_source_files(spark, source, added_files["path"].to_pylist()).withColumn(
        "delivery", lit(delivery_id)
    )
    if (
        delivered_keys_df := _get_delivered_keys(
            spark, source, inbox, removed_files, delivery_id
        )
    ) is not None:
        df.select(*_LINEAGE_COLS, _build_row_key(source)).write.parquet(
            _get_ledger_contents_path(inbox, delivery_id), mode="overwrite"
        )
        df = _exclude_delivered_rows(df, delivered_keys_df, source)
    output_dir = f"{inbox}/{delivery_id}/{uuid.uuid4().hex}"
    df.withColumn("batch", monotonically_increasing_id() % batches).write.partitionBy(
        "batch"
    ).parquet(output_dir)

    entries_df = spark.createDataFrame(
        pa.concat_tables([added_files, removed_files])
    ).withColumn("delivery", lit(delivery_id))
    ledger.apply(
        entries_df.to(to_struct_type(_LEDGER_ENTRY_SCHEMA)).coalesce(1), delivery_id
    )
    file_count = sum(
        count_files(spark, batch_dir)
        for batch_dir in list_subdirectories(spark, output_dir)
    )
    return MicroBatchConfig(files_per_batch=math.ceil(file_count / batches))


def _find_changed_files(
    spark: SparkSession, path: str, held: DataFrame
) -> tuple[pa.Table, pa.Table]:
    """Return the files added and removed relative to the ledger entries in ``held``. Modified files appear in both."""
    # The binaryFile source lists files without opening them as long as `content` is not selected.
    files_df = spark.read.format("binaryFile").load(path).select("path", "_metadata.*")
    listing_df = files_df.selectExpr(
        "path",
        "file_path source_file",
        "file_size size",
        "file_modification_time modified",
    )
    changed_df = listing_df.join(held, list(_FILE_IDENTITY_COLS), "full").where(
        "path IS NULL OR is_held IS NULL"
    )
    changes = changed_df.selectExpr(
        *_FILE_IDENTITY_COLS, "path", "delivery", "path IS NOT NULL AS is_held"
    ).toArrow()
    return changes.filter(changes["is_held"]), changes.filter(
        pc.invert(changes["is_held"])
    )


def _read_source_files(
    spark: SparkSession, source: ParquetSource, paths: list[str]
) -> DataFrame:
    """Read the source's rows from the given files and add a ``source_file`` column."""
    # Spark treats every path as a glob, and needs basePath to infer partition values from individual file paths.
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    options = {"basePath": source.path} if is_directory(spark, source.path) else {}
    df = (
        spark.read.schema(source.schema)
        .options(**options)
        .parquet(*escaped_paths)
        .where(source.condition)
    )
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


def _get_delivered_keys(
    spark: SparkSession,
    source: ParquetSource,
    inbox: str,
    missed: pa.Table,
    number: int,
) -> DataFrame | None:
    """Return the ``key`` of each delivered row that could reappear in a new file, or None if none could.

    This covers rows from the removed files in ``missed`` and rows written by an interrupted attempt at this delivery.
    """

    def read_inbox_keys(dirs: list[str]) -> DataFrame:
        df = spark.read.schema(f"{source.schema}, {_LINEAGE_SCHEMA}").parquet(
            *dirs, recursiveFileLookup=True
        )
        return df.select(*_LINEAGE_COLS, _build_row_key(source))

    previous_ids = pc.unique(missed["delivery"]).to_pylist()
    deduplicated_ids = [
        delivery_id
        for delivery_id in previous_ids
        if exists(spark, _get_ledger_contents_path(inbox, delivery_id))
    ]
    candidate_dfs = (
        [
            spark.read.schema(_LEDGER_CONTENTS_SCHEMA).parquet(
                *(
                    _get_ledger_contents_path(inbox, delivery_id)
                    for delivery_id in deduplicated_ids
                )
            )
        ]
        if deduplicated_ids
        else []
    )
    if copied_dirs := [
        f"{inbox}/{delivery_id}"
        for delivery_id in previous_ids
        if delivery_id not in deduplicated_ids
    ]:
        candidate_dfs.append(read_inbox_keys(copied_dirs))
    delivered_dfs = [
        df.join(
            spark.createDataFrame(missed.select(_LINEAGE_COLS)),
            _LINEAGE_COLS,
            "left_semi",
        )
        for df in candidate_dfs
    ]
    # Before the first delivery is committed, anything in the inbox is output from an interrupted attempt.
    if exists(spark, uncommitted_dir := f"{inbox}/{number}" if number else inbox):
        delivered_dfs.append(read_inbox_keys([uncommitted_dir]))
    return (
        reduce(DataFrame.union, (df.select("key") for df in delivered_dfs))
        if delivered_dfs
        else None
    )


def _exclude_delivered_rows(
    rows: DataFrame, delivered_keys_df: DataFrame, source: ParquetSource
) -> DataFrame:
    if source.id_column:
        return anti_join_ids(
            rows,
            delivered_keys_df.select(F.col("key.low").alias(source.id_column)),
            source.id_column,
        )
    counts_df = rows.groupBy(_build_row_key(source)).agg(
        first(struct("*")).alias("row"), count("*").alias("copies")
    )
    joined_df = counts_df.join(delivered_keys_df.groupBy("key").count(), "key", "left")
    return replicate_rows(
        joined_df, F.col("copies") - coalesce("count", lit(0)), "copy"
    ).select("row.*")


def _build_row_key(source: ParquetSource) -> Column:
    """Build the deduplication key from the row's ID column, or from a 128-bit hash of all its columns."""
    if source.id_column:
        high, low = lit(0), F.col(source.id_column)
    else:
        # xxhash64 skips nulls, so include a null flag for each column.
        hash_inputs = [
            col
            for name in to_struct_type(source.schema).names
            for col in (isnull(name), name)
        ]
        high = xxhash64(lit(0), *hash_inputs)
        low = xxhash64(lit(1), *hash_inputs)
    return struct(
        high.cast("bigint").alias("high"), low.cast("bigint").alias("low")
    ).alias("key")


def _get_ledger_contents_path(inbox: str, number: int) -> str:
    return f"{inbox}_ledger/contents/{number}"
