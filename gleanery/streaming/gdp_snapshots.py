"""Ingest hourly GDP snapshots and refresh their reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from gleanery.parallel import run_concurrently
from gleanery.plans.gdp.reports import large_economies, leading_economies_mean
from gleanery.plans.gdp.snapshots import (
    announce_load,
    new_snapshots,
    newest_snapshot,
    store_snapshots,
)
from gleanery.scratch import temporary
from gleanery.sources.catalog import Table, create_table
from gleanery.sources.landing import SCHEMAS
from gleanery.sources.parquet_files import scan_or_empty
from gleanery.sources.versions import VersionedWriter, get_current_version
from gleanery.streaming.inbox import MicroBatchConfig


def start_gdp_snapshots(
    spark: SparkSession,
    inbox: str,
    continent_map_path: str,
    table: Table,
    report_dir: str,
    checkpoint: str,
    batch_config: MicroBatchConfig = MicroBatchConfig(),
) -> list[StreamingQuery]:
    """Append each incoming GDP page to the table and refresh both reports from the latest snapshot.

    Pages may arrive out of order. The continent mapping is reloaded for each batch. Reports are built from the
    batch's own rows, so no stored snapshot is read as long as IDs keep increasing, regardless of history size. A batch
    containing only older snapshots leaves the reports unchanged.

    Both reports are published atomically as one version of ``report_dir``, so they always describe the same snapshot.
    If either write fails, neither report is updated.
    """
    report_writer = VersionedWriter(report_dir, batch_config.report_versions)

    def process_batch(fetches_df: DataFrame, _: int) -> None:
        existing_df = announce_load(fetches_df, table)
        snapshots_df = new_snapshots(
            fetches_df, existing_df, continent_map_path
        ).withColumn("is_new", lit(True))
        if existing_df is not None:
            snapshots_df = snapshots_df.unionByName(
                existing_df.withColumn("is_new", lit(False))
            )
        with temporary(snapshots_df) as batch_df:
            store_snapshots(batch_df.where("is_new"), table)
            refresh_reports(batch_df.drop("is_new"))

    def refresh_reports(batch_df: DataFrame) -> None:
        session = batch_df.sparkSession
        timestamps_df = batch_df.select("fetch_id", "snapshot_ts")
        last_report_path = (
            f"{get_current_version(session, report_dir).folder}/leading_economies"
        )
        latest_id = newest_snapshot(
            timestamps_df.union(
                scan_or_empty(session, last_report_path, timestamps_df.schema)
            )
        )
        latest_df = batch_df.where(col("fetch_id") == lit(latest_id))
        if latest_df.isEmpty():
            return
        large_economies_df = large_economies(session, latest_df).drop("is_latest")
        leading_economies_df = leading_economies_mean(session, latest_df)
        with report_writer.next_version(session) as version_dir:
            run_concurrently(
                session,
                lambda: large_economies_df.write.parquet(
                    f"{version_dir}/large_economies"
                ),
                lambda: leading_economies_df.write.parquet(
                    f"{version_dir}/leading_economies"
                ),
            )

    pages_df = batch_config.read(spark, inbox, SCHEMAS["crawl_pages"]).where(
        "site = 'gdp'"
    )
    return [
        batch_config.start(
            spark, pages_df.writeStream.foreachBatch(process_batch), checkpoint
        )
    ]


def read_regional_overview(
    spark: SparkSession, table: Table, report_dir: str
) -> DataFrame:
    """Join the two stored reports into one row per region and add the table's total row count."""
    version_dir = get_current_version(spark, report_dir).folder
    large_economies_df = scan_or_empty(
        spark, f"{version_dir}/large_economies", "region string"
    )
    leading_economies_df = scan_or_empty(
        spark,
        f"{version_dir}/leading_economies",
        "region string, fetch_id bigint, top5_mean double",
    )
    joined_df = leading_economies_df.join(
        large_economies_df.groupBy("region").count(), "region", "left"
    )
    return joined_df.select(
        "region",
        "fetch_id",
        coalesce("count", lit(0)).alias("countries_over_100b"),
        "top5_mean",
        create_table(spark, table).groupBy().count().scalar().alias("table_rows"),
    )
