"""Queries over the neighbourhood and listing pages and ``geocodes``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gleanery.operators.geocoding import build_geocode_lookup, geocode_join
from gleanery.operators.pages import extract_latest
from gleanery.plans.incidents import collect
from gleanery.plans.incidents.tables import located, cast_report_columns
from gleanery.plans.listings import houses
from gleanery.plans.listings.surroundings import summarize_surroundings
from gleanery.plans.routes.stops import WALKING_DISTANCE_KM
from gleanery.scratch import checkpoint, materialize, new_scratch_path
from gleanery.sources.csv_files import write_csv
from gleanery.sources.landing import read_fetches, read_table


def _read_listing_fetches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_fetches(spark, data_dir, "hoods"), read_fetches(
        spark, data_dir, "listings"
    )


def neighborhood_slugs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each town's neighbourhoods with their slugs and listing URLs, write them as CSV and return them."""
    out_dir = out_dir or new_scratch_path(spark, "listings")
    neighborhoods = checkpoint(
        houses.extract_neighborhoods(read_fetches(spark, data_dir, "hoods"))
    )
    write_csv(neighborhoods, f"{out_dir}/neighborhoods")
    return neighborhoods


def listing_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the single-family houses listed for each neighbourhood, write them as CSV and return them."""
    out_dir = out_dir or new_scratch_path(spark, "listings")
    town_fetches, listing_fetches = _read_listing_fetches(spark, data_dir)
    write_csv(houses.extract_neighborhoods(town_fetches), f"{out_dir}/neighborhoods")
    return houses.extract_listings(
        f"{out_dir}/neighborhoods", listing_fetches, f"{out_dir}/listings"
    )


def listing_geocode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode the listings, write them as CSV and return them."""
    out_dir = out_dir or new_scratch_path(spark, "listings")
    listings = checkpoint(
        houses.geocoded_listings(
            *_read_listing_fetches(spark, data_dir),
            read_table(spark, data_dir, "geocodes"),
        )
    )
    write_csv(listings, f"{out_dir}/geocoded_listings")
    return listings


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing addresses that still need geocoding."""
    town_fetches, listing_fetches = _read_listing_fetches(spark, data_dir)
    listings = houses.extract_houses(
        houses.extract_neighborhoods(town_fetches), listing_fetches
    )
    return houses.find_unresolved_addresses(
        listings, build_geocode_lookup(read_table(spark, data_dir, "geocodes"))
    )


def listing_surroundings(
    spark: SparkSession, data_dir: str, km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Summarize the school bus routes and incidents within ``km`` of each listing address."""
    geocode_lookup = materialize(
        build_geocode_lookup(read_table(spark, data_dir, "geocodes"))
    )
    result_pages = extract_latest(
        read_fetches(spark, data_dir, "incidents"), rows=collect.RESULT_ROWS_FIELD
    )
    incidents = located(
        cast_report_columns(
            collect.select_valid_reports(collect.validate_rows(result_pages))
        ),
        geocode_lookup,
    )
    town_fetches, listing_fetches = _read_listing_fetches(spark, data_dir)
    listings = geocode_join(
        houses.extract_houses(
            houses.extract_neighborhoods(town_fetches), listing_fetches
        ),
        col("address"),
        geocode_lookup,
    )
    return summarize_surroundings(
        listings, read_table(spark, data_dir, "bus_stops"), incidents, km
    )
