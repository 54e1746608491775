"""Find the bus routes that serve each home and compute their road paths to the destination schools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    expr,
    flatten,
    isnull,
)

from gleanery.functions.arrays import collect_ordered
from gleanery.operators.joins import join_dimension
from gleanery.parallel import run_concurrently
from gleanery.plans.routes.roads import find_leg_paths
from gleanery.plans.routes.stops import (
    WALKING_DISTANCE_KM,
    get_route_destinations,
    find_nearby_routes,
    deduplicate_schools,
)
from gleanery.scratch import materialize
from gleanery.sources.csv_files import write_csv
from gleanery.sources.ordered_csv import scan_ordered_csv

STOP_FILE_SCHEMA = "path_id bigint, school_id bigint, latitude double, longitude double"
SCHOOL_FILE_SCHEMA = "school_id bigint, name string, latitude double, longitude double"


def scan_stops(spark: SparkSession, path: str) -> DataFrame:
    return scan_ordered_csv(spark, path, STOP_FILE_SCHEMA)


def scan_schools(spark: SparkSession, path: str) -> DataFrame:
    return deduplicate_schools(scan_ordered_csv(spark, path, SCHOOL_FILE_SCHEMA))


def build_route_geometry(leg_paths: DataFrame) -> DataFrame:
    """Aggregate legs into each route's leg count, unrouted leg count, road length and ordered points."""
    points = expr(
        "transform(coordinates, at -> struct(leg_no, at.latitude, at.longitude))"
    )
    return leg_paths.groupBy("path_id").agg(
        count("*").cast("int").alias("legs"),
        count_if(isnull("length_m")).cast("int").alias("unrouted_legs"),
        F.sum("length_m").alias("road_m"),
        flatten(array_compact(collect_ordered(points, "leg_no"))).alias("geometry"),
    )


def build_school_routes(
    homes: DataFrame,
    stops_path: str,
    schools_path: str,
    nodes: DataFrame,
    edges: DataFrame,
    report_dir: str,
    radius_km: float = WALKING_DISTANCE_KM,
    network_dir: str | None = None,
) -> DataFrame:
    """Return one row per home and route with a stop within ``radius_km``, with the route's school, length and geometry.

    Paths are computed once per route, and only for routes that serve a home. Routes without a school and legs without
    a road path do not fail the job; both are reported as CSV in ``report_dir``.
    """
    spark = homes.sparkSession
    stops = scan_stops(spark, stops_path)
    schools = scan_schools(spark, schools_path)
    home_routes, destinations = run_concurrently(
        spark,
        lambda: materialize(find_nearby_routes(homes, stops, radius_km).drop("home")),
        lambda: materialize(get_route_destinations(stops, schools)),
    )
    route_stops = join_dimension(
        stops, home_routes.select("path_id").distinct(), "path_id", "left_semi"
    )
    leg_paths = materialize(
        find_leg_paths(
            materialize(route_stops), destinations, nodes, edges, network_dir
        )
    )
    error_reports = {
        "routes_without_school": destinations.where("NOT school_found").select(
            "path_id", "last_stop_row", "school_id"
        ),
        "legs_without_path": leg_paths.where("length_m IS NULL").select(
            "path_id", "leg_no", "from_node", "to_node"
        ),
    }
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, f"{report_dir}/{name}")
            for name, df in error_reports.items()
        ),
    )

    routes = (
        destinations.select("path_id", "school_id")
        .join(build_route_geometry(leg_paths), "path_id", "left")
        .fillna(0, ["legs", "unrouted_legs", "road_m"])
        .withColumn("geometry", coalesce("geometry", array()))
    )
    return join_dimension(home_routes, routes, "path_id").select(
        "house_id", *routes.columns
    )
