"""Distances between places on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Kilometres along the surface between two places given in radians."""
    half = lambda a, b: F.pow(F.sin((a - b) / 2), 2)
    chord = half(lat, other_lat) + F.cos(lat) * F.cos(other_lat) * half(lng, other_lng)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
