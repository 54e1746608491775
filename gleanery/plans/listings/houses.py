"""Extract each town's neighbourhoods and their house listings, and geocode the listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, format_string, posexplode

from gleanery.functions.text import slugify
from gleanery.functions.urls import last_segment
from gleanery.operators.fields import every, first, text, trimmed
from gleanery.operators.geocoding import build_geocode_lookup, geocode_join
from gleanery.operators.pages import (
    JSONLD_BLOCKS,
    extract_latest,
    extract_jsonld_entities,
)
from gleanery.scratch import checkpoint, materialize
from gleanery.sources.csv_files import scan_csv, write_csv

LISTING_URL_TEMPLATE = "https://homes.example.com/%s-%s/"
HOUSE_TYPE = "SingleFamilyResidence"
NEIGHBORHOOD_SCHEMA = (
    "town string, row_pos int, neighborhood string, slug string, listing_url string"
)


def extract_neighborhoods(
    town_fetches: DataFrame, url_template: str = LISTING_URL_TEMPLATE
) -> DataFrame:
    """Extract neighbourhood names from the first column of each town's table, with their slugs and listing URLs.

    ``url_template`` is formatted with the slug and then the town.
    """
    pages = extract_latest(
        town_fetches,
        names=first("table.wikitable", every("tr", text("td", trimmed), nested=False)),
    )
    rows = pages.select(
        last_segment(col("url")).alias("town"),
        posexplode("names").alias("row_pos", "neighborhood"),
    )
    neighborhoods = rows.where("row_pos > 0 AND neighborhood <> ''").withColumn(
        "slug", slugify(col("neighborhood"))
    )
    return neighborhoods.withColumn(
        "listing_url", format_string(url_template, "slug", "town")
    )


def extract_houses(neighborhoods: DataFrame, listing_fetches: DataFrame) -> DataFrame:
    """Extract the single-family houses from the listing page of each distinct neighbourhood."""
    pages = extract_latest(listing_fetches, blocks=JSONLD_BLOCKS).selectExpr(
        "url AS listing_url", "blocks"
    )
    matched_pages = (
        neighborhoods.select("town", "slug", "listing_url")
        .distinct()
        .join(pages, "listing_url")
        .drop("listing_url")
    )
    return extract_jsonld_entities(
        matched_pages, "blocks", HOUSE_TYPE, {"address": "name", "detail_url": "url"}
    )


def extract_listings(
    neighborhoods_path: str, listing_fetches: DataFrame, listings_path: str
) -> DataFrame:
    """Extract the listings for each row of the neighbourhood CSV, write them as CSV and return them."""
    neighborhoods = scan_csv(
        listing_fetches.sparkSession, neighborhoods_path, NEIGHBORHOOD_SCHEMA
    ).fillna("")
    listings = checkpoint(extract_houses(neighborhoods, listing_fetches))
    write_csv(listings, listings_path)
    return listings


def geocoded_listings(
    town_fetches: DataFrame, listing_fetches: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Return every listing with its coordinates from the stored geocoder responses, or nulls if unresolved."""
    listings = materialize(
        extract_houses(extract_neighborhoods(town_fetches), listing_fetches)
    )
    return geocode_join(
        listings, col("address"), build_geocode_lookup(geocodes, listings)
    )


def find_unresolved_addresses(
    listings: DataFrame, geocode_lookup: DataFrame
) -> DataFrame:
    """Return the listing addresses without coordinates, each with its geocoding attempt count and last request time."""
    addresses = (
        listings.where("address IS NOT NULL")
        .groupBy("address")
        .agg(count("*").alias("listings"))
    )
    unresolved_df = addresses.join(geocode_lookup, "address", "left").where(
        "latitude IS NULL"
    )
    return unresolved_df.select(
        "address", "listings", "attempts", "last_requested_at"
    ).fillna({"attempts": 0})
