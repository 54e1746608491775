"""Queries over the incident pages, ``geocodes`` and ``bus_stops``."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.geocoding import build_geocode_lookup
from gleanery.operators.pages import extract_latest
from gleanery.plans.incidents import collect, tables
from gleanery.plans.incidents.coverage import compute_crawl_coverage
from gleanery.plans.incidents.hotspots import find_hotspots
from gleanery.scratch import materialize, new_scratch_path
from gleanery.sources.landing import read_fetches, read_table

BATCH_FILTERS = {
    "december": "fetched_at >= TIMESTAMP_NTZ '2023-12-01' AND fetched_at < TIMESTAMP_NTZ '2024-01-01'",
    "later": "fetched_at >= TIMESTAMP_NTZ '2024-01-01'",
    "back_fill": "fetched_at < TIMESTAMP_NTZ '2023-12-01'",
}


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = extract_latest(
        read_fetches(spark, data_dir, "incidents"), rows=collect.RESULT_ROWS_FIELD
    )
    return collect.select_valid_reports(collect.validate_rows(pages))


def incident_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str | None = None,
    end: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Extract incident reports from the result pages as strings, with their links. Defaults to all search dates."""
    out_dir = out_dir or new_scratch_path(spark, "incidents")
    fetches = read_fetches(spark, data_dir, "incidents")
    return collect.collect_incidents(
        fetches, f"{out_dir}/collected", f"{out_dir}/skipped_rows", start, end, month
    )


def incident_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the reports, then cast, geocode and load them into the incident table."""
    out_dir = out_dir or new_scratch_path(spark, "incidents")
    addresses = incident_extract(spark, data_dir, out_dir).select(tables.full_address())
    geocode_lookup = build_geocode_lookup(
        read_table(spark, data_dir, "geocodes"), addresses
    )
    return tables.load_incidents(
        spark,
        f"{out_dir}/collected",
        geocode_lookup,
        tables.get_report_table(f"{out_dir}/incidents"),
    )


def incident_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert two batches and a backfill into the stored table, and return the latest report for each incident."""
    out_dir = out_dir or new_scratch_path(spark, "incidents")
    reports = materialize(_read_reports(spark, data_dir))
    table = tables.get_current_table(f"{out_dir}/current_incidents")
    for name, batch_filter in BATCH_FILTERS.items():
        tables.upsert_reports(
            reports.where(batch_filter), table, f"{out_dir}/without_id/delivery={name}"
        )
    return table.read(spark).drop("fetch_id", "row_pos")


def incident_hotspot_report(
    spark: SparkSession, data_dir: str, km: float = 0.5, min_incidents: int = 20
) -> DataFrame:
    """Return incident hotspots with their victim totals and the number of school bus routes that stop nearby.

    Only each incident's latest report is used. An incident belongs to a hotspot if ``min_incidents`` are within ``km``.
    """
    latest_reports = materialize(
        tables.get_latest_reports(_read_reports(spark, data_dir))
    )
    geocode_lookup = build_geocode_lookup(
        read_table(spark, data_dir, "geocodes"),
        latest_reports.select(tables.full_address()),
    )
    return find_hotspots(
        tables.located(latest_reports, geocode_lookup),
        read_table(spark, data_dir, "bus_stops"),
        km,
        min_incidents,
    )


def incident_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected and unfetched result pages for each day."""
    return compute_crawl_coverage(read_fetches(spark, data_dir, "incidents"))
