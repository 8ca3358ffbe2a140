"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km: exactly 0 for identical points, null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlng = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlng
        * sin_half_dlng
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to x, y and z on the unit sphere, where Euclidean distance preserves great-circle ordering."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    return {
        "x": F.cos(lat_rad) * F.cos(lng_rad),
        "y": F.cos(lat_rad) * F.sin(lng_rad),
        "z": F.sin(lat_rad),
    }
