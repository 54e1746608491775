"""Atomic upserts into a partitioned Parquet directory."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, when, xxhash64

from gleanery.operators.ranking import last_per_key
from gleanery.sources.parquet_files import scan_or_empty
from gleanery.sources.storage import read_first_line, write_line
from gleanery.sources.versions import VersionedWriter, get_current_version


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored in ``location/rows`` and hash-partitioned into ``buckets``.

    An upsert rewrites only the affected buckets. ``bucket_by`` is a SQL expression over the key; keys with equal
    values share a bucket, so choose one that co-locates rows that are updated together. Neither it nor ``buckets``
    may change once the table contains data.

    Buckets are double-buffered: bucket ``n`` alternates between partitions ``n`` and ``n + buckets``. An upsert writes
    to the inactive partitions, then commits a ``moved`` file listing the buckets that use their second partition.
    Storage is therefore at most twice the table size and no data needs to be expired. A read that started before an
    upsert remains valid until the next upsert starts.
    """

    location: str
    schema: str
    key: tuple[str, ...]
    bucket_by: str
    buckets: int

    def read(self, spark: SparkSession) -> DataFrame:
        return self._scan(spark, range(self.buckets), self._moved(spark)).drop("bucket")

    def upsert(
        self, updates_df: DataFrame, keep_greatest: Sequence[Column | str] = ()
    ) -> None:
        """Upsert ``updates_df``, keeping the greatest row per key by ``keep_greatest``. Incoming rows win ties.

        The operation is idempotent and atomic: a failure at any point leaves all rows unchanged.
        """
        bucket = pmod(xxhash64(expr(self.bucket_by)), lit(self.buckets)).cast("int")
        incoming_df = updates_df.withColumns(
            {"bucket": bucket, "is_new": lit(True)}
        ).persist()
        try:
            if affected_buckets := set(
                incoming_df.agg(collect_set("bucket")).first()[0]
            ):
                self._merge(incoming_df, affected_buckets, keep_greatest)
        finally:
            incoming_df.unpersist()

    def _merge(
        self,
        incoming_df: DataFrame,
        affected_buckets: set[int],
        keep_greatest: Sequence[Column | str],
    ) -> None:
        spark = incoming_df.sparkSession
        bucket = col("bucket")
        order_cols = [*keep_greatest, "is_new"]
        with self._switches.next_version(spark) as version_dir:
            moved_buckets = self._moved(spark)
            existing_df = self._scan(spark, affected_buckets, moved_buckets)
            combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
                last_per_key(incoming_df, self.key, order_cols)
            )
            # Each key now has at most two rows, so one range shuffle serves both the merge and the write. It produces
            # few files per bucket while still splitting large buckets, even when streaming disables AQE.
            repartitioned_df = combined_df.repartitionByRange("bucket", *self.key)
            merged_df = last_per_key(
                repartitioned_df, ["bucket", *self.key], order_cols
            ).to(existing_df.schema)
            inactive_partition = when(
                bucket.isin(moved_buckets & affected_buckets), bucket
            ).otherwise(bucket + self.buckets)
            writer = merged_df.withColumn(
                "bucket", inactive_partition
            ).write.partitionBy("bucket")
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                f"{self.location}/rows", mode="overwrite"
            )
            write_line(
                spark,
                f"{version_dir}/moved",
                " ".join(map(str, sorted(moved_buckets ^ affected_buckets))),
            )

    @cached_property
    def _switches(self) -> VersionedWriter:
        return VersionedWriter(f"{self.location}/switches", keep=2)

    def _moved(self, spark: SparkSession) -> set[int]:
        version_number, version_dir = get_current_version(
            spark, f"{self.location}/switches"
        )
        return (
            set(map(int, read_first_line(spark, f"{version_dir}/moved").split()))
            if version_number
            else set()
        )

    def _scan(
        self, spark: SparkSession, bucket_ids: Iterable[int], moved_buckets: set[int]
    ) -> DataFrame:
        partitions = [
            bucket + self.buckets * (bucket in moved_buckets) for bucket in bucket_ids
        ]
        df = scan_or_empty(spark, f"{self.location}/rows", f"{self.schema}, bucket int")
        return df.where(col("bucket").isin(partitions)).withColumn(
            "bucket", col("bucket") % self.buckets
        )
