"""Look up coordinates in a table of stored geocoder responses, without calling an external service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    struct,
    try_variant_get,
    when,
)

from gleanery.functions.json_values import json_number, parse_json_strictly
from gleanery.operators.cleaning import with_columns_no_pushdown
from gleanery.operators.joins import join_dimension
from gleanery.operators.ranking import last_per_key
from gleanery.parallel import spread

PARSE_BYTES_PER_TASK = 256 << 10


def build_geocode_lookup(
    geocodes: DataFrame, addresses: DataFrame | None = None
) -> DataFrame:
    """Return one row per requested address with its coordinates, number of ``attempts`` and last request time.

    Coordinates come from the latest response whose first candidate has both a latitude and a longitude, so a later
    failure does not overwrite a success. They are null if there is no such response. If ``addresses`` is given,
    responses that do not match its ``address`` column are filtered out before parsing.
    """
    geocodes = spread(geocodes, PARSE_BYTES_PER_TASK)
    if addresses is not None:
        geocodes = join_dimension(
            geocodes, addresses.select("address").distinct(), "address", "left_semi"
        )
    aggregates = count("*").alias("attempts"), F.max("requested_at").alias(
        "last_requested_at"
    )
    order_by = [isnotnull("position"), "requested_at", "request_id"]
    latest = last_per_key(
        _parse_responses(geocodes), ["address"], order_by, *aggregates
    )
    return latest.select("address", "position.*", "attempts", "last_requested_at")


def _parse_responses(geocodes: DataFrame) -> DataFrame:
    """Return each request with the ``position`` of its first candidate, or null if either coordinate is missing."""

    def extract_coordinate(name: str) -> Column:
        return json_number(
            try_variant_get("best", f"$.geometry.location.{name}", "variant")
        )

    candidates = parse_json_strictly(col("response"), "array<variant>")
    parsed = with_columns_no_pushdown(geocodes, best=get(candidates, 0))
    with_coordinates = with_columns_no_pushdown(
        parsed, latitude=extract_coordinate("lat"), longitude=extract_coordinate("lng")
    )
    position = when(
        isnotnull("latitude") & isnotnull("longitude"), struct("latitude", "longitude")
    )
    return with_coordinates.select(
        "address", "requested_at", "request_id", position.alias("position")
    )


def geocode_join(df: DataFrame, address: Column, lookup: DataFrame) -> DataFrame:
    """Left join ``latitude`` and ``longitude`` from :func:`build_geocode_lookup`. No rows are dropped or duplicated."""
    resolved = lookup.where("latitude IS NOT NULL").select(
        col("address").alias("_address"), "latitude", "longitude"
    )
    return join_dimension(
        df.withColumn("_address", address), resolved, "_address"
    ).drop("_address")
