"""Queries over ``bus_stops``, ``places`` and the road graph.

Shortest-path queries accept a ``network_dir``. The first to run caches the prepared graph there for the others to reuse.
"""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.graph import connected_components
from gleanery.operators.spatial import POSITION_COLUMNS, nearest_join
from gleanery.parallel import run_concurrently
from gleanery.plans.routes import roads, stops
from gleanery.plans.routes.map_features import map_features
from gleanery.plans.routes.school_run import build_school_routes
from gleanery.plans.routes.stops import WALKING_DISTANCE_KM
from gleanery.scratch import checkpoint, new_scratch_path
from gleanery.sources.csv_files import write_csv
from gleanery.sources.landing import read_table
from gleanery.sources.text_files import write_text


def _read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bus_stops")


def _read_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stops.select_homes(read_table(spark, data_dir, "places"))


def _read_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    return stops.deduplicate_schools(
        stops.select_school_rows(read_table(spark, data_dir, "places"))
    )


def _read_roads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "road_nodes"), read_table(
        spark, data_dir, "road_edges"
    )


def home_nearby_stops(
    spark: SparkSession, data_dir: str, radius_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Return every bus stop within ``radius_km`` of each home."""
    return stops.find_nearby_stops(
        _read_homes(spark, data_dir), _read_stops(spark, data_dir), radius_km
    )


def home_route_stops(
    spark: SparkSession, data_dir: str, radius_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """For each home, return all stops on the routes that have a stop within ``radius_km``."""
    return stops.find_nearby_route_stops(
        _read_homes(spark, data_dir), _read_stops(spark, data_dir), radius_km
    )


def route_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's last stop and destination school."""
    return stops.get_route_destinations(
        _read_stops(spark, data_dir), _read_schools(spark, data_dir)
    )


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's stop-to-stop legs and final leg to the school, with their straight-line lengths."""
    return stops.compute_leg_lengths(
        stops.legs(_read_stops(spark, data_dir), _read_schools(spark, data_dir))
    )


def road_snap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap every stop, school and home to its nearest road node."""
    stop_points = _read_stops(spark, data_dir).selectExpr(
        "'stop' AS kind", "row_no", *POSITION_COLUMNS
    )
    points = stop_points.union(
        read_table(spark, data_dir, "places").select(stop_points.columns)
    )
    return nearest_join(points, read_table(spark, data_dir, "road_nodes")).drop(
        *POSITION_COLUMNS
    )


def route_leg_paths(
    spark: SparkSession, data_dir: str, network_dir: str | None = None
) -> DataFrame:
    """Return the shortest road path for every route leg, with its coordinates."""
    bus_stops = _read_stops(spark, data_dir)
    destinations = route_destinations(spark, data_dir)
    return roads.find_leg_paths(
        bus_stops, destinations, *_read_roads(spark, data_dir), network_dir
    ).drop("to_kind")


def route_map_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    network_dir: str | None = None,
) -> DataFrame:
    """Return the school bus map as labelled and coloured GeoJSON features, and write them one per line."""
    out_dir = out_dir or new_scratch_path(spark, "routes")
    bus_stops, schools, (nodes, edges) = (
        _read_stops(spark, data_dir),
        _read_schools(spark, data_dir),
        _read_roads(spark, data_dir),
    )
    homes = stops.select_homes(read_table(spark, data_dir, "places"), "address")
    snapped_stops, leg_paths = run_concurrently(
        spark,
        lambda: roads.snap_stops(bus_stops, nodes),
        lambda: roads.find_leg_paths(
            bus_stops,
            stops.get_route_destinations(bus_stops, schools),
            nodes,
            edges,
            network_dir,
        ),
    )
    features = checkpoint(map_features(homes, schools, snapped_stops, leg_paths))
    write_text(features.select("feature"), f"{out_dir}/map_features")
    return features


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road node with its connected component, to help identify disconnected streets."""
    return connected_components(*_read_roads(spark, data_dir))


def school_road_distances(
    spark: SparkSession, data_dir: str, network_dir: str | None = None
) -> DataFrame:
    """Return the road distance from every node to the nearest school."""
    return roads.compute_school_distances(
        _read_schools(spark, data_dir), *_read_roads(spark, data_dir), network_dir
    )


def home_school_routes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_km: float = WALKING_DISTANCE_KM,
    network_dir: str | None = None,
) -> DataFrame:
    """For each home, return every route with a stop within ``radius_km`` and its road path to the school."""
    out_dir = out_dir or new_scratch_path(spark, "routes")
    stops_path = f"{out_dir}/bus_stops"
    schools_path = f"{out_dir}/schools"
    write_csv(_read_stops(spark, data_dir), stops_path)
    write_csv(
        stops.select_school_rows(read_table(spark, data_dir, "places")), schools_path
    )
    homes, (nodes, edges) = _read_homes(spark, data_dir), _read_roads(spark, data_dir)
    return build_school_routes(
        homes,
        stops_path,
        schools_path,
        nodes,
        edges,
        f"{out_dir}/report",
        radius_km,
        network_dir,
    )
