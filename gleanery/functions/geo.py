"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0

Z_ORDER_BITS = 63
_Z_ORDER_CELL_KM = 0.008


def is_valid_position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check whether the coordinates are in range. NaN is out of range, and nulls propagate."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance between two valid positions."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term)
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return nanvl(asin(half_chord), pi() / 2) * (2 * EARTH_RADIUS_KM)


def distance_km(start_col: str, end_col: str) -> Column:
    """Apply :func:`haversine_km` to two struct columns with ``latitude`` and ``longitude`` fields."""
    return haversine_km(
        *(
            col(f"{name}.{axis}")
            for name in (start_col, end_col)
            for axis in ("latitude", "longitude")
        )
    )


def to_cartesian_km(
    latitude: Column | str, longitude: Column | str
) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which avoids special cases at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * cos(lon_rad),
        "y": axis_distance * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def z_order(latitude: Column | str, longitude: Column | str) -> Column:
    """Return the Z-order (Morton) code of the 8 m cubic cell that contains a valid position.

    Sorting by it preserves spatial locality, and dropping its lowest three bits gives the parent cell, twice as wide.
    """
    # Parsing binary digits as octal spreads the bits three positions apart, ready to be interleaved.
    x, y, z = (
        conv(F.bin(floor((axis + EARTH_RADIUS_KM) / _Z_ORDER_CELL_KM)), 8, 10).cast(
            "bigint"
        )
        for axis in to_cartesian_km(latitude, longitude).values()
    )
    return x * 4 + y * 2 + z
