"""Maintain the history of collected forum posts and their daily trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gleanery.plans.forums.posts import cumulative_trend, count_posts_per_day
from gleanery.sources.landing import SCHEMAS
from gleanery.sources.parquet_files import scan_or_empty
from gleanery.sources.versions import VersionedWriter, get_current_version
from gleanery.streaming.inbox import MicroBatchConfig

TREND_SCHEMA = "forum string, post_date date, posts bigint, cumulative_posts bigint"


def start_post_trend(
    spark: SparkSession,
    inbox: str,
    history_path: str,
    trend_path: str,
    checkpoint: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> list[StreamingQuery]:
    """Append incoming posts to the history and refresh the trend after each batch.

    The state holds one count per forum and day. A backfilled post increases all later running totals, so the trend is
    recomputed from those counts on every batch, without rereading the history. Each trend is published as a new
    version, so :func:`read_trend` returns the previous one during a refresh or after a failed refresh.
    """
    posts_df = pace.read(spark, inbox, SCHEMAS["forum_posts"])
    report_writer = VersionedWriter(trend_path, pace.report_versions)

    def refresh_trend(daily_counts_df: DataFrame, _: int) -> None:
        with report_writer.next_version(daily_counts_df.sparkSession) as version_dir:
            cumulative_trend(daily_counts_df).write.parquet(version_dir)

    history_writer = posts_df.writeStream.format("parquet").option("path", history_path)
    trend_writer = (
        count_posts_per_day(posts_df)
        .writeStream.outputMode("complete")
        .foreachBatch(refresh_trend)
    )
    return [
        pace.start(spark, history_writer, f"{checkpoint}/history"),
        pace.start(spark, trend_writer, f"{checkpoint}/trend"),
    ]


def read_trend(spark: SparkSession, trend_path: str) -> DataFrame:
    """Read the trend as of the last completed batch, or return an empty DataFrame if no batch has completed."""
    return scan_or_empty(
        spark, get_current_version(spark, trend_path).folder, TREND_SCHEMA
    )
