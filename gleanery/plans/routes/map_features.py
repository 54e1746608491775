"""Export homes, schools, stops and routed legs as GeoJSON features for rendering in any map viewer."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    lit,
    sequence,
    signum,
    size,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zip_with,
)

from gleanery.functions.geo import is_valid_position
from gleanery.functions.text import map_codes_to_labels

# Map colours: per-route overrides, followed by the defaults for other routes, homes and schools.
ROUTE_COLORS = {1: "blue", 2: "green", 3: "purple"}
OTHER_ROUTES_COLOR = "blue"
HOME_COLOR = "red"
SCHOOL_COLOR = "black"


def map_features(
    homes: DataFrame, schools: DataFrame, stops: DataFrame, leg_paths: DataFrame
) -> DataFrame:
    """Return one row per feature: ``kind``, ``path_id``, ``item`` number, ``label``, ``color`` and GeoJSON ``feature``.

    Homes are labelled with their ``address`` and schools with their ``name``. ``leg_paths`` holds the routed legs. The
    final leg to the school has its own ``kind`` so that it can be drawn dashed. Legs that have no path, or that start
    and end at the same node, are omitted.
    """
    route_label_and_color = format_string("Route %d", "path_id"), map_codes_to_labels(
        col("path_id"), ROUTE_COLORS, OTHER_ROUTES_COLOR
    )
    null_path_id = lit(None).cast("bigint")
    point = _to_geojson_geometry("Point", array("longitude", "latitude"))
    line = _to_line_geometry(col("coordinates"))
    homes, schools, stops = (
        df.where(is_valid_position()) for df in (homes, schools, stops)
    )
    layers = [
        homes.select(
            lit("home"), null_path_id, "house_id", "address", lit(HOME_COLOR), point
        ),
        schools.select(
            lit("school"), null_path_id, "school_id", "name", lit(SCHOOL_COLOR), point
        ),
        stops.select(lit("stop"), "path_id", "row_no", *route_label_and_color, point),
        leg_paths.where("size(nodes) > 1").select(
            expr("'leg_to_' || to_kind"),
            "path_id",
            "leg_no",
            *route_label_and_color,
            line
        ),
    ]
    properties = ["kind", "path_id", "item", "label", "color"]
    template = '{"type":"Feature","geometry":%s,"properties":%s}'
    feature = format_string(template, "geometry", to_json(struct(properties))).alias(
        "feature"
    )
    return (
        reduce(DataFrame.union, layers)
        .toDF(*properties, "geometry")
        .select(*properties, feature)
    )


def _to_geojson_geometry(geometry_type: str, coordinates: Column) -> Column:
    return to_json(
        struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )


def _to_line_geometry(points: Column) -> Column:
    """Build a line geometry, split at the antimeridian so that it does not wrap around the globe (RFC 7946)."""

    def to_positions(line_points: Column) -> Column:
        return transform(
            line_points, lambda point: array(point["longitude"], point["latitude"])
        )

    def interpolate_crossing(point: Column, neighbor: Column) -> Column:
        """Return the antimeridian crossing between two points, on the side of ``point``; null if ``neighbor`` is null."""
        point_offset = 180 - F.abs(point["longitude"])
        neighbor_offset = 180 - F.abs(neighbor["longitude"])
        fraction = coalesce(
            try_divide(point_offset, point_offset + neighbor_offset), lit(0)
        )
        latitude = (
            point["latitude"] + (neighbor["latitude"] - point["latitude"]) * fraction
        )
        return when(
            neighbor.isNotNull(), array(signum(point["longitude"]) * 180, latitude)
        )

    def build_part(start: Column, end: Column) -> Column:
        entry_point = interpolate_crossing(points[start], get(points, start - 1))
        exit_point = interpolate_crossing(points[end - 1], get(points, end))
        interior_points = to_positions(F.slice(points, start + 1, end - start))
        return array_compact(
            concat(array(entry_point), interior_points, array(exit_point))
        )

    indices = sequence(lit(1), size(points) - 1)
    split_indices = F.filter(
        indices,
        lambda i: F.abs(points[i]["longitude"] - points[i - 1]["longitude"]) > 180,
    )
    parts = zip_with(
        array_prepend(split_indices, 0),
        array_append(split_indices, size(points)),
        build_part,
    )
    line_string = _to_geojson_geometry("LineString", to_positions(points))
    return when(
        size(split_indices) > 0, _to_geojson_geometry("MultiLineString", parts)
    ).otherwise(line_string)
