"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null if any is null."""
    haversine = F.expr(
        f"pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
        f" + cos(radians({from_lat})) * cos(radians({to_lat}))"
        f" * pow(sin(radians({to_lng} - {from_lng}) / 2), 2)"
    )
    clamped = F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM)
