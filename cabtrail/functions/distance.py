"""Distances on a sphere as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def great_circle_m(from_lat: Column | str, from_lon: Column | str, to_lat: Column | str, to_lon: Column | str) -> Column:
    """Metres between two positions in degrees."""
    from_lat, from_lon, to_lat, to_lon = (F.col(c) if isinstance(c, str) else c for c in (from_lat, from_lon, to_lat, to_lon))
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    across = half(from_lat, to_lat) + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * half(from_lon, to_lon)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def cube(lat: str, lon: str, side_m: float) -> list[Column]:
    """Where a position lies in a grid of cubes laid through the globe: three whole numbers.

    Positions at most ``side_m`` apart lie in the same cube or in two that touch, also at the
    poles and across the date line.
    """
    side = side_m * (1 + 1e-6) + 0.01
    la, lo = F.radians(lat), F.radians(lon)
    axes = F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)
    return [F.floor(axis * EARTH_RADIUS_M / side) for axis in axes]
