"""Read an inbox directory of Parquet files as a stream."""

import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# For state too large for the executor heap. Changelog checkpointing saves only the keys that each batch changed.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size, trigger, state partitioning and report retention for a stream.

    ``files_per_batch`` limits the number of files per trigger. ``every`` is the trigger interval; if unset, the query
    processes the available data and stops.

    Spark commits every state partition after each batch and never coalesces them. ``state_partitions`` fixes their
    number on the first start and defaults to the session's number of shuffle partitions.

    Streams that refresh a report after each batch retain the last ``report_versions`` versions for in-flight readers.
    """

    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None
    report_versions: int = 10

    def read(self, spark: SparkSession, inbox: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        # By default, Spark ignores late files whose modification time is over a week older than the newest file's.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(inbox)

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint: str,
        conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        conf = dict(conf or {})
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config when it starts, so the original values can be restored immediately.
        with _query_start_lock:
            original_conf = {key: spark.conf.get(key, None) for key in conf}
            _apply_conf(spark, conf)
            try:
                return (
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(**trigger)
                    .start()
                )
            finally:
                _apply_conf(spark, original_conf)


def _apply_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
