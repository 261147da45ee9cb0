"""Coordinate and distance calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check that ``longitude`` and ``latitude`` are both non-null and in range."""
    return col("longitude").between(-180, 180) & col("latitude").between(-90, 90)


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Compute the haversine great-circle distance, rounded to the nearest metre."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return floor(EARTH_RADIUS_M * central_angle + 0.5)


def to_cartesian(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` in metres, avoiding antimeridian and polar edge cases."""
    xy_radius = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": xy_radius * cos(radians(longitude)),
        "y": xy_radius * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }


def chord_m(arc: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc / EARTH_RADIUS_M, math.pi) / 2)


def arc_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    sin_half_angle = least(greatest(chord / (2 * EARTH_RADIUS_M), lit(0.0)), lit(1.0))
    return floor(2 * EARTH_RADIUS_M * asin(sin_half_angle) + 0.5)
