"""Run each streaming job over a landing table in micro-batches and return its stored result.

Reruns with the same ``out_dir`` are incremental: only new or modified source files are read.
"""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.geocoding import build_geocode_lookup
from gleanery.plans.routes.stops import select_homes
from gleanery.scratch import new_scratch_path
from gleanery.sources.landing import SCHEMAS, read_table, get_table_path
from gleanery.streaming import gdp_snapshots, incident_alerts, post_trend, totals
from gleanery.streaming.deliveries import ParquetSource, deliver
from gleanery.streaming.inbox import await_queries


def _get_stream_dirs(spark: SparkSession, out_dir: str | None) -> tuple[str, str, str]:
    out_dir = out_dir or new_scratch_path(spark, "stream")
    return out_dir, f"{out_dir}/inbox", f"{out_dir}/checkpoint"


def _get_landing_source(
    data_dir: str,
    table_name: str,
    id_column: str | None = None,
    condition: str = "true",
) -> ParquetSource:
    return ParquetSource(
        get_table_path(data_dir, table_name), SCHEMAS[table_name], id_column, condition
    )


def forum_trend_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Stream the collected posts into a history table and return each forum's daily and cumulative counts."""
    out_dir, inbox, checkpoint = _get_stream_dirs(spark, out_dir)
    batch_config = deliver(
        spark, _get_landing_source(data_dir, "forum_posts", "row_no"), inbox, batches
    )
    await_queries(
        post_trend.start_post_trend(
            spark,
            inbox,
            f"{out_dir}/history",
            f"{out_dir}/trend",
            checkpoint,
            batch_config,
        )
    )
    return post_trend.read_trend(spark, f"{out_dir}/trend")


def taxi_demand_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Stream the taxi trips and return the demand per calendar hour."""
    out_dir, inbox, checkpoint = _get_stream_dirs(spark, out_dir)
    table = totals.get_demand_table(f"{out_dir}/hourly_demand")
    batch_config = deliver(
        spark, _get_landing_source(data_dir, "taxi_trips"), inbox, batches
    )
    await_queries(
        totals.start_taxi_demand(spark, inbox, table, checkpoint, batch_config)
    )
    return table.read(spark)


def product_rating_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Stream the product rating lines and return each product's rating count and mean rating."""
    out_dir, inbox, checkpoint = _get_stream_dirs(spark, out_dir)
    table = totals.get_product_table(f"{out_dir}/product_ratings")
    batch_config = deliver(
        spark,
        _get_landing_source(data_dir, "file_lines", "line_id", "dataset = 'products'"),
        inbox,
        batches,
    )
    await_queries(
        totals.start_product_ratings(spark, inbox, table, checkpoint, batch_config)
    )
    return table.read(spark)


def incident_alert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Stream the incident pages and return one alert for each home and incident within walking distance."""
    out_dir, inbox, checkpoint = _get_stream_dirs(spark, out_dir)
    table = incident_alerts.get_alert_table(f"{out_dir}/alerts")
    homes_df = select_homes(read_table(spark, data_dir, "places"))
    geocode_lookup_df = build_geocode_lookup(read_table(spark, data_dir, "geocodes"))
    batch_config = deliver(
        spark,
        _get_landing_source(data_dir, "crawl_pages", "fetch_id", "site = 'incidents'"),
        inbox,
        batches,
    )
    await_queries(
        incident_alerts.start_incident_alerts(
            spark, inbox, homes_df, geocode_lookup_df, table, checkpoint, batch_config
        )
    )
    return table.read(spark)
