"""Bus routes as sequences of stops. A route is identified by ``path_id``, and its stops are ordered by ``row_no``.

Stops without a valid position are excluded throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from gleanery.functions.geo import haversine_km, distance_km, is_valid_position
from gleanery.operators.joins import join_dimension, salted_join
from gleanery.operators.ranking import assign_ids, first_per_key, last_per_key
from gleanery.operators.spatial import POSITION_COLUMNS, radius_join
from gleanery.parallel import run_concurrently
from gleanery.scratch import materialize

WALKING_DISTANCE_KM = 0.5


def select_homes(places: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each home's ``house_id``, position and ``extra_cols``, keeping the first row for duplicate ids."""
    homes = places.where("kind = 'home'").selectExpr(
        "place_id AS house_id", "row_no", *POSITION_COLUMNS, *extra_cols
    )
    return first_per_key(homes, ["house_id"], ["row_no"]).drop("row_no")


def select_school_rows(places: DataFrame) -> DataFrame:
    """Select all school rows, including duplicate ids."""
    return places.where("kind = 'school'").selectExpr(
        "row_no", "place_id AS school_id", "place_name AS name", *POSITION_COLUMNS
    )


def deduplicate_schools(schools: DataFrame) -> DataFrame:
    """Deduplicate by ``school_id``, keeping the first row in ``row_no`` order."""
    return first_per_key(schools, ["school_id"], ["row_no"])


def assign_stop_numbers(stops: DataFrame) -> DataFrame:
    """Add ``stop_no``, each stop's sequence number in its route. Even a very long route is distributed across tasks."""
    valid_stops = stops.where(is_valid_position()).select(
        "path_id", "row_no", *POSITION_COLUMNS
    )
    numbered_stops = assign_ids(valid_stops, ["row_no"], "stop_no", by=["path_id"])
    return numbered_stops.withColumn("stop_no", col("stop_no").cast("int"))


def find_nearby_stops(
    homes: DataFrame, stops: DataFrame, radius_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Join each home to every stop within ``radius_km``."""
    return radius_join(
        homes,
        stops.selectExpr("row_no AS stop_row", "path_id", *POSITION_COLUMNS),
        radius_km,
    )


def find_nearby_routes(
    homes: DataFrame, stops: DataFrame, radius_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Return ``house_id``, ``home`` position and ``path_id`` for each home and route with a stop within ``radius_km``."""
    stop_positions = stops.select("path_id", *POSITION_COLUMNS).distinct()
    pairs = radius_join(
        homes.withColumn("home", struct(POSITION_COLUMNS)), stop_positions, radius_km
    )
    return pairs.select("house_id", "home", "path_id").distinct()


def find_nearby_route_stops(
    homes: DataFrame, stops: DataFrame, radius_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """For each home, return all stops on routes with a stop within ``radius_km``, and their distance from the home."""
    home_routes, numbered_stops = run_concurrently(
        stops.sparkSession,
        lambda: materialize(find_nearby_routes(homes, stops, radius_km)),
        lambda: materialize(assign_stop_numbers(stops)),
    )
    distance = haversine_km(
        col("home.latitude"), col("home.longitude"), col("latitude"), col("longitude")
    )
    return salted_join(home_routes, numbered_stops, "path_id").select(
        "house_id",
        col("row_no").alias("stop_row"),
        "path_id",
        "stop_no",
        distance.alias("distance_km"),
    )


def _get_last_stops(stops: DataFrame, schools: DataFrame) -> DataFrame:
    """Return each route's last stop, with the route's ``stops`` count and that stop's ``school`` (null if unmatched)."""
    valid_stops = stops.where(is_valid_position()).select(
        "path_id", "row_no", "school_id", *POSITION_COLUMNS
    )
    last_stops = last_per_key(
        valid_stops, ["path_id"], ["row_no"], count("*").alias("stops")
    )
    return join_dimension(
        last_stops,
        schools.select(
            "school_id", struct("row_no", "name", *POSITION_COLUMNS).alias("school")
        ),
        "school_id",
    )


def get_route_destinations(stops: DataFrame, schools: DataFrame) -> DataFrame:
    """Return each route's last stop and the school it references. Routes with no matching school are retained."""
    return _get_last_stops(stops, schools).selectExpr(
        "path_id",
        "stops",
        "row_no AS last_stop_row",
        "school_id",
        "school IS NOT NULL AS school_found",
        "school.name AS school_name",
        "school.latitude AS school_latitude",
        "school.longitude AS school_longitude",
    )


def legs(stops: DataFrame, schools: DataFrame) -> DataFrame:
    """Build one leg per pair of consecutive stops, plus a final leg to the school if it has a valid position.

    ``start`` and ``end`` are structs holding the ``row_no`` and position of the stop or school.
    """
    numbered_stops = assign_stop_numbers(stops).select(
        "path_id", "stop_no", struct("row_no", *POSITION_COLUMNS).alias("stop")
    )
    leg_starts = numbered_stops.selectExpr(
        "path_id", "stop_no AS leg_no", "stop AS start"
    )
    leg_ends = numbered_stops.selectExpr(
        "path_id", "stop_no - 1 AS leg_no", "'stop' AS to_kind", "stop AS end"
    )
    last_stops_with_school = _get_last_stops(stops, schools).where(
        is_valid_position("school.latitude", "school.longitude")
    )
    school_legs = last_stops_with_school.selectExpr(
        "path_id",
        "int(stops) AS leg_no",
        "struct(row_no, latitude, longitude) AS start",
        "'school' AS to_kind",
        "struct(school.row_no, school.latitude, school.longitude) AS end",
    )
    return leg_starts.join(leg_ends, ["path_id", "leg_no"]).unionByName(school_legs)


def compute_leg_lengths(route_legs: DataFrame) -> DataFrame:
    """Return each leg with the row numbers of its endpoints and its straight-line length."""
    return route_legs.withColumn("straight_km", distance_km("start", "end")).selectExpr(
        "path_id",
        "leg_no",
        "start.row_no AS from_row",
        "to_kind",
        "end.row_no AS to_row",
        "straight_km",
    )
