"""The stored incident tables: all reports with coordinates, and the current version of each incident."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, trim

from gleanery.functions.numbers import parse_digits
from gleanery.functions.times import parse_long_date
from gleanery.operators.geocoding import geocode_join
from gleanery.operators.ranking import last_per_key
from gleanery.parallel import run_concurrently
from gleanery.plans.incidents.collect import (
    COUNT_COLUMNS,
    LINK_LABELS,
    scan_collected_reports,
)
from gleanery.sources.catalog import Table, create_table, reconcile_counts, replacement
from gleanery.sources.exports import write_parquet
from gleanery.sources.keyed_table import KeyedTable

_FACT_SCHEMA = """incident_date date, state string, city_or_county string, address string, victims_killed bigint,
    victims_injured bigint, suspects_killed bigint, suspects_injured bigint, suspects_arrested bigint"""
REPORT_SCHEMA = f"""incident_id bigint, {_FACT_SCHEMA}, operations string, timestamp_text string, latitude double,
    longitude double"""
CURRENT_SCHEMA = f"incident_id bigint, fetched_at timestamp_ntz, {_FACT_SCHEMA}, fetch_id bigint, row_pos int"
_RECENCY_COLUMNS = ("fetched_at", "fetch_id", "row_pos")


def get_report_table(location: str) -> Table:
    return Table.at(location, REPORT_SCHEMA)


def get_current_table(location: str, buckets: int = 256) -> KeyedTable:
    """Return the current-incident table, bucketed by id range so that upserting recent incidents rewrites few buckets."""
    return KeyedTable(
        location, CURRENT_SCHEMA, ("incident_id",), "incident_id div 100000", buckets
    )


def cast_report_columns(reports: DataFrame) -> DataFrame:
    """Cast the id and count columns to numbers and the date column to a date. Unparseable values become null."""
    numeric_columns = {
        name: parse_digits(col(name)) for name in ("incident_id", *COUNT_COLUMNS)
    }
    return reports.withColumns(
        numeric_columns | {"incident_date": parse_long_date(col("incident_date"))}
    )


def full_address() -> Column:
    """Build a report's full address in the format used as the geocode join key."""
    return concat_ws(", ", "address", "city_or_county", "state").alias("address")


def located(reports: DataFrame, geocode_lookup: DataFrame) -> DataFrame:
    """Add coordinates to the reports from the geocode lookup table."""
    return geocode_join(reports, full_address(), geocode_lookup)


def load_incidents(
    spark: SparkSession, csv_path: str, geocode_lookup: DataFrame, table: Table
) -> DataFrame:
    """Overwrite the table with the collected reports, cast and geocoded, and reconcile the row counts.

    Counts are checked before publishing, so a load that fails or loses rows leaves the existing table intact.
    ``operations`` holds a report's links and ``timestamp_text`` its raw date string.
    """
    source_df = scan_collected_reports(spark, csv_path)
    observation = Observation()
    raw_columns = {
        "operations": trim(concat_ws(" ", *LINK_LABELS)),
        "timestamp_text": col("incident_date"),
    }
    observed_df = source_df.observe(observation, count("*").alias("rows"))
    with replacement(
        located(
            cast_report_columns(observed_df.withColumns(raw_columns)), geocode_lookup
        ),
        table,
    ) as staged_df:
        # Spark prunes an empty input from the query plan, along with its observation.
        staged_count = staged_df.count()
        reconcile_counts(
            observation.get["rows"] if staged_count else source_df.count(), staged_count
        )
    return create_table(spark, table)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each incident, typed, as :func:`upsert_reports` would write to an empty table."""
    return last_per_key(
        cast_report_columns(reports)
        .where("incident_id IS NOT NULL")
        .drop(*LINK_LABELS),
        ["incident_id"],
        _RECENCY_COLUMNS,
    )


def upsert_reports(reports: DataFrame, table: KeyedTable, quarantine_path: str) -> None:
    """Insert new incidents and update existing ones from newer reports. Reports without a valid id are quarantined.

    Recency is determined by ``fetched_at``, then ``fetch_id``, then ``row_pos``, so the upsert is idempotent and
    batches may arrive in any order.
    """
    has_id = parse_digits(col("incident_id")).isNotNull()
    valid_df = cast_report_columns(reports.where(has_id)).drop(*LINK_LABELS)
    run_concurrently(
        reports.sparkSession,
        lambda: write_parquet(reports.where(~has_id), quarantine_path),
        lambda: table.upsert(valid_df, keep_greatest=_RECENCY_COLUMNS),
    )
