"""Positions and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

AXES = ("x", "y", "z")


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates in km, avoiding edge cases at the poles and the antimeridian."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(F.radians(lon)),
        "y": xy_radius * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_KM,
    }


def is_within_distance(other: Column, radius_km: float) -> Column:
    """Check whether the Cartesian struct `other` is within `radius_km` of the row, without per-pair trigonometry."""
    x, y, z = (F.col(axis) * other[axis] for axis in AXES)
    return x + y + z >= EARTH_RADIUS_KM**2 * math.cos(radius_km / EARTH_RADIUS_KM)


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
