"""Bus route and incident metrics within walking distance of each property listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from gleanery.functions.geo import is_valid_position
from gleanery.operators.joins import join_dimension
from gleanery.operators.spatial import POSITION_COLUMNS, radius_join
from gleanery.parallel import run_concurrently
from gleanery.scratch import materialize


def summarize_surroundings(
    listings: DataFrame, stops: DataFrame, incidents: DataFrame, radius_km: float
) -> DataFrame:
    """Return distinct bus route and incident counts and the nearest stop distance within ``radius_km`` of each address.

    Only geocoded addresses are included. Positions are deduplicated before the spatial join, so each is searched once
    regardless of how many addresses share it.
    """
    route_points = (
        stops.selectExpr("path_id AS id", *POSITION_COLUMNS)
        .distinct()
        .selectExpr("*", "1L AS weight", "true AS is_route")
    )
    addresses, points = run_concurrently(
        listings.sparkSession,
        lambda: materialize(
            listings.where(is_valid_position())
            .select("address", *POSITION_COLUMNS)
            .distinct()
        ),
        lambda: materialize(
            route_points.unionByName(
                _build_incident_points(incidents).withColumn("is_route", lit(False))
            )
        ),
    )
    distinct_positions = (
        addresses.select(POSITION_COLUMNS)
        .distinct()
        .withColumn("spot", struct(POSITION_COLUMNS))
    )
    pairs = radius_join(distinct_positions, points, radius_km)
    min_distances = pairs.groupBy("spot", "is_route", "id", "weight").agg(
        F.min("distance_km").alias("km")
    )
    totals = min_distances.groupBy("spot.latitude", "spot.longitude").agg(
        expr("count_if(is_route) AS bus_routes"),
        expr("min(km) FILTER (WHERE is_route) AS nearest_stop_km"),
        expr("sum(weight) FILTER (WHERE NOT is_route) AS incidents"),
    )
    return (
        join_dimension(addresses, totals, POSITION_COLUMNS)
        .drop(*POSITION_COLUMNS)
        .fillna(0, ["bus_routes", "incidents"])
    )


def _build_incident_points(incidents: DataFrame) -> DataFrame:
    """Build weighted points such that summing ``weight`` over distinct ids gives the distinct incident count.

    Single-position incidents are pre-aggregated into one point per position, so a hotspot does not fan out to one row
    per incident and house in the spatial join. An incident reported at several positions keeps a point at each.
    """
    valid_incidents = incidents.where(
        is_valid_position() & col("incident_id").isNotNull()
    )
    incident_positions = materialize(
        valid_incidents.selectExpr("incident_id AS id", *POSITION_COLUMNS).distinct()
    )
    multi_position_ids = (
        incident_positions.groupBy("id")
        .count()
        .where("count > 1")
        .selectExpr("id", "id AS moved_id")
    )
    grouped = join_dimension(incident_positions, multi_position_ids, "id").groupBy(
        *POSITION_COLUMNS, "moved_id"
    )
    return grouped.agg(F.min("id").alias("id"), count("*").alias("weight")).drop(
        "moved_id"
    )
