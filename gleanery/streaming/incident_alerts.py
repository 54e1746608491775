"""Store alerts for homes near reported incidents. Sending the alerts is left to downstream consumers."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.pages import extract_fetches
from gleanery.operators.spatial import POSITION_COLUMNS, radius_join
from gleanery.parallel import run_concurrently
from gleanery.plans.incidents import collect
from gleanery.plans.incidents.tables import located, cast_report_columns
from gleanery.plans.routes.stops import WALKING_DISTANCE_KM
from gleanery.scratch import materialize, temporary
from gleanery.sources.keyed_table import KeyedTable
from gleanery.sources.landing import SCHEMAS
from gleanery.streaming.inbox import MicroBatchConfig


def get_alert_table(location: str, buckets: int = 256) -> KeyedTable:
    """Return the alert table, keyed by home and incident and bucketed by incident ID range."""
    schema = "house_id bigint, incident_id bigint, distance_km double"
    return KeyedTable(
        location, schema, ("house_id", "incident_id"), "incident_id div 100000", buckets
    )


def start_incident_alerts(
    spark: SparkSession,
    inbox: str,
    homes_df: DataFrame,
    geocode_lookup_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    batch_config: MicroBatchConfig = MicroBatchConfig(),
    radius_km: float = WALKING_DISTANCE_KM,
) -> list[StreamingQuery]:
    """Upsert one alert for each home and incident within ``radius_km`` of each other as result pages arrive.

    Repeated reports of an incident are deduplicated, keeping the minimum distance. The homes and the geocode lookup
    are materialized once, on the first batch after each start, so a run with no pages reads neither.
    """

    @cache
    def materialize_static_inputs() -> list[DataFrame]:
        return run_concurrently(
            spark, lambda: materialize(homes_df), lambda: materialize(geocode_lookup_df)
        )

    def upsert_alerts(fetches_df: DataFrame, _: int) -> None:
        cached_homes_df, cached_lookup_df = materialize_static_inputs()
        reports_df = cast_report_columns(
            collect.select_valid_reports(
                collect.validate_rows(
                    extract_fetches(fetches_df, rows=collect.RESULT_ROWS_FIELD)
                )
            )
        )
        with temporary(
            located(reports_df, cached_lookup_df)
            .select("incident_id", *POSITION_COLUMNS)
            .dropna()
            .distinct()
        ) as incidents_df:
            table.upsert(
                radius_join(incidents_df, cached_homes_df, radius_km),
                keep_greatest=[-col("distance_km")],
            )

    pages_df = batch_config.read(spark, inbox, SCHEMAS["crawl_pages"]).where(
        "site = 'incidents'"
    )
    return [
        batch_config.start(
            spark, pages_df.writeStream.foreachBatch(upsert_alerts), checkpoint
        )
    ]
