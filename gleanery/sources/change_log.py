"""A merge-on-read table for streams where each micro-batch upserts a small fraction of a large key set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gleanery.operators.ranking import last_per_key
from gleanery.sources.parquet_files import create_empty_df
from gleanery.sources.storage import exists, read_first_line, write_line

_SNAPSHOT_DIRS = ("snapshot-a", "snapshot-b")


@dataclass(frozen=True)
class ChangeLogTable:
    """A table with one row per key, stored as a snapshot plus the changes from later batches.

    Each batch writes only its changed rows. After ``max_changes`` batches, the next one compacts the table into the
    inactive one of two snapshot directories, and the change directories are reused. A directory is committed only
    once its marker file records the batch ID, so partial writes are never read. The table is tied to a single
    streaming checkpoint.
    """

    location: str
    schema: str
    key: tuple[str, ...]
    max_changes: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        return self._latest(self._scan(spark, self._current(spark))).drop("batch")

    def next_batch(self, spark: SparkSession) -> int:
        """Return the last committed batch ID plus one, for writers that do not track batch IDs."""
        return max(self._current(spark).values(), default=-1) + 1

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes`` into the table. Replaying the last committed batch leaves the table unchanged."""
        spark = changes.sparkSession
        active_dirs = self._current(spark)
        last_batch_id = max(active_dirs.values(), default=-1)
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.location} already holds batch {last_batch_id}, so batch {batch_id} is from another stream"
            )
        output_df = changes.withColumn("batch", lit(batch_id).cast("bigint"))
        num_change_dirs = len(active_dirs.keys() - _SNAPSHOT_DIRS)
        if batch_id == last_batch_id:
            # Consume the replayed batch anyway, because Spark only commits streaming state when the batch is read.
            output_df.write.format("noop").mode("append").save()
            return
        if num_change_dirs < self.max_changes:
            folder = f"changes-{num_change_dirs}"
        else:
            folder = next(name for name in _SNAPSHOT_DIRS if name not in active_dirs)
            output_df = self._latest(
                self._scan(spark, active_dirs).unionByName(output_df)
            )
        output_df.write.parquet(f"{self.location}/{folder}", mode="overwrite")
        write_line(spark, self._mark(folder), str(batch_id))

    def _mark(self, folder: str) -> str:
        return f"{self.location}/{folder}/_batch"

    def _current(self, spark: SparkSession) -> dict[str, int]:
        """Map the latest snapshot directory and the change directories committed after it to their batch IDs."""

        def read_batch_id(folder: str) -> int:
            marker_path = self._mark(folder)
            return (
                int(read_first_line(spark, marker_path) or -1)
                if exists(spark, marker_path)
                else -1
            )

        last_batch_id, snapshot_dir = max(
            (read_batch_id(name), name) for name in _SNAPSHOT_DIRS
        )
        active_dirs = {snapshot_dir: last_batch_id} if last_batch_id >= 0 else {}
        while (
            batch_id := read_batch_id(
                folder := f"changes-{len(active_dirs.keys() - _SNAPSHOT_DIRS)}"
            )
        ) > last_batch_id:
            active_dirs[folder] = last_batch_id = batch_id
        return active_dirs

    def _scan(self, spark: SparkSession, active_dirs: dict[str, int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        paths = [f"{self.location}/{folder}" for folder in active_dirs]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.key, ["batch"])
