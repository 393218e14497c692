"""Geospatial distance functions using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that latitude and longitude, in degrees, are within their valid ranges."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert coordinates to Earth-centred ``(x, y, z)`` in km, avoiding edge cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        (cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_KM).alias("x"),
        (cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_KM).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def norm(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(x * x + y * y + z * z)


def chord_distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the straight-line distance between two Cartesian positions."""
    return norm(*(point_a[axis] - point_b[axis] for axis in AXES))


def great_circle_distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two Cartesian positions."""
    diameter = 2 * EARTH_RADIUS_KM
    return (
        asin(least(chord_distance_km(point_a, point_b) / diameter, lit(1.0))) * diameter
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(min(arc_km / diameter, math.pi / 2))
