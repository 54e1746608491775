"""Density-based incident hotspots, with their victim totals and nearby school bus routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
)

from gleanery.functions.geo import is_valid_position
from gleanery.operators.density import DensityClusters
from gleanery.operators.joins import join_dimension
from gleanery.operators.spatial import POSITION_COLUMNS
from gleanery.scratch import materialize

VICTIM_COLUMNS = ("victims_killed", "victims_injured")


def find_hotspots(
    incidents: DataFrame, stops: DataFrame, km: float, min_incidents: int
) -> DataFrame:
    """Return one row per cluster of core incidents connected by distances of at most ``km``.

    ``incidents`` has one geocoded row per ``incident_id``. An incident is a core point if at least ``min_incidents``,
    itself included, are within ``km``. A hotspot's id is its lowest incident id, and its centre is the member with the
    most incidents nearby, with ties broken by lowest id. Null victim counts are treated as 0. ``bus_routes`` counts
    the routes with a stop within ``km`` of a member. Incidents and stops without valid coordinates are dropped.
    """
    victim_totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in VICTIM_COLUMNS
    ]
    by_position = incidents.where(is_valid_position()).groupBy(POSITION_COLUMNS)
    weighted_points = materialize(
        by_position.agg(
            count("*").alias("weight"),
            F.min("incident_id").alias("first_id"),
            *victim_totals
        )
    )
    clusters = DensityClusters(weighted_points, km, min_incidents)

    stops = stops.where(is_valid_position()).select("path_id", *POSITION_COLUMNS)
    nearby_stops = join_dimension(
        stops,
        clusters.near(materialize(stops.select(POSITION_COLUMNS).distinct())),
        POSITION_COLUMNS,
        "inner",
    )
    route_counts = nearby_stops.groupBy("cluster").agg(
        count_distinct("path_id").alias("bus_routes")
    )
    centre = max_by(
        struct(POSITION_COLUMNS), struct("nearby_weight", -col("first_id"))
    ).alias("centre")
    cluster_aggs = F.min("first_id").alias("hotspot_id"), F.sum("weight").alias(
        "incidents"
    )
    report = (
        clusters.members.groupBy("cluster")
        .agg(*cluster_aggs, centre, *victim_totals)
        .join(route_counts, "cluster", "left")
    )
    return report.select(
        "hotspot_id", "incidents", "centre.*", *VICTIM_COLUMNS, "bus_routes"
    ).fillna(0, ["bus_routes"])
