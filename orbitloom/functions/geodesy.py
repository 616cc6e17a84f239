"""Distances and offsets, on a spherical Earth model unless noted. Angles are in degrees, lengths in metres."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, col, cos, expr, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_320.0

# The WGS 84 reference ellipsoid, used by orbits and file headers.
EQUATORIAL_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563


def distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the great-circle distance using the haversine formula, which is numerically stable at millimetre scale."""
    haversine = f"""
        pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)
        + cos(radians({latitude_a})) * cos(radians({latitude_b}))
          * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)
    """
    return expr(
        f"2 * {EARTH_RADIUS_M}D * asin(sqrt(least(1, greatest(0, {haversine}))))"
    )


def chord_m(arc_m: float) -> float:
    """Return the chord length for a great-circle distance of `arc_m`."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def north_m(latitude: str, origin_latitude: str) -> Column:
    """Return the north offset of a point from a nearby origin."""
    return (col(latitude) - col(origin_latitude)) * METRES_PER_DEGREE


def east_m(longitude: str, origin_longitude: str, origin_latitude: str) -> Column:
    """Return the east offset of a point from a nearby origin, wrapping at the antimeridian."""
    delta_lon = col(longitude) - col(origin_longitude)
    wrapped_delta = (
        when(delta_lon > 180, delta_lon - 360)
        .when(delta_lon < -180, delta_lon + 360)
        .otherwise(delta_lon)
    )
    return wrapped_delta * METRES_PER_DEGREE * cos(radians(origin_latitude))


def to_cartesian(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z`, which avoid discontinuities at the antimeridian and poles."""
    axis_distance = f"{EARTH_RADIUS_M}D * cos(radians({latitude}))"
    return {
        "x": expr(f"{axis_distance} * cos(radians({longitude}))"),
        "y": expr(f"{axis_distance} * sin(radians({longitude}))"),
        "z": expr(f"{EARTH_RADIUS_M}D * sin(radians({latitude}))"),
    }


def geodetic_to_ecef(latitude: str, longitude: str, height: str) -> Column:
    """Convert WGS 84 latitude, longitude and ellipsoidal height to an ECEF [x, y, z] array."""
    axis_ratio_sq = (1 - FLATTENING) ** 2
    sin_lat = sin(radians(latitude))
    cos_lat = cos(radians(latitude))
    normal_radius = EQUATORIAL_RADIUS_M / sqrt(
        cos_lat * cos_lat + axis_ratio_sq * sin_lat * sin_lat
    )
    axis_distance = (normal_radius + col(height)) * cos_lat
    lon_rad = radians(longitude)
    return array(
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        (axis_ratio_sq * normal_radius + col(height)) * sin_lat,
    )


def euclidean_distance_m(point_a: str, point_b: str) -> Column:
    """Return the Euclidean distance between two [x, y, z] arrays, or null if a coordinate is missing."""
    squared_diffs = (
        f"pow(get({point_a}, {axis}) - get({point_b}, {axis}), 2)" for axis in range(3)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")
