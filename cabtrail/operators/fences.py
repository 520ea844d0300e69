"""Geofences and simple point filters.

Bounds are parameters. The two presets are the fences of the source
jobs: the open fence of the archive and segment jobs (strict bounds; its
upper latitude bound repeats the longitude bound, so it does not bind)
and the city fence of the occupancy job (inclusive bounds).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fence:
    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float
    inclusive: bool

    @classmethod
    def parse(cls, text: str) -> Fence:
        """A fence from ``min_lon,max_lon,min_lat,max_lat``, its bounds included."""
        min_lon, max_lon, min_lat, max_lat = map(float, text.split(","))
        return cls(min_lon, max_lon, min_lat, max_lat, inclusive=True)

    def contains(self, lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
        lon = F.col(lon) if isinstance(lon, str) else lon
        lat = F.col(lat) if isinstance(lat, str) else lat
        if self.inclusive:
            return (lon >= self.min_lon) & (lon <= self.max_lon) & (lat >= self.min_lat) & (lat <= self.max_lat)
        return (lon > self.min_lon) & (lon < self.max_lon) & (lat > self.min_lat) & (lat < self.max_lat)


# Open fence of the point-archive and segment jobs, bounds strict, kept literally.
OPEN_FENCE = Fence(114.3509, 114.3757, 30.5184, 114.3757, inclusive=False)
# City fence of the occupancy job, bounds inclusive.
CITY_FENCE = Fence(113.8499, 114.8854, 30.3071, 30.8692, inclusive=True)


def within(points: DataFrame, fence: Fence) -> DataFrame:
    """Points inside ``fence``; the predicate reaches the scan where the input is a table."""
    return points.filter(fence.contains())


def geofence_open(points: DataFrame) -> DataFrame:
    return within(points, OPEN_FENCE)


def geofence_closed(points: DataFrame) -> DataFrame:
    return within(points, CITY_FENCE)


def moving_points(points: DataFrame) -> DataFrame:
    """Points with a positive speed; NaN is not positive."""
    return points.filter(~F.isnan(F.col("speed")) & (F.col("speed") > 0))
