"""Segments with fewer points: those that an even move between their neighbours explains are left out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.distance import EARTH_RADIUS_M
from cabtrail.schemas import SEGMENT_POINT


def _metres(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    lat, lon, to_lat, to_lon = map(np.radians, (lat, lon, to_lat, to_lon))
    across = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(across, 1)))


def telling_points(utc: np.ndarray, lat: np.ndarray, lon: np.ndarray, within_m: float) -> np.ndarray:
    """Places of the points that are needed to know every position to ``within_m`` metres.

    Between two kept points, the one farthest from an even move is kept too if it is farther than
    that, the first of equals; then the parts before and after it are looked at.
    """
    kept = np.zeros(len(utc), bool)
    kept[[0, -1]] = True
    parts = [(0, len(utc) - 1)]
    while parts:
        first, last = parts.pop()
        if last - first < 2:
            continue
        inner, time = slice(first + 1, last), utc[last] - utc[first]
        share = (utc[inner] - utc[first]) / time if time else np.zeros(last - first - 1)
        off = _metres(lat[inner], lon[inner], lat[first] + share * (lat[last] - lat[first]), lon[first] + share * (lon[last] - lon[first]))
        worst = int(np.argmax(off))
        if off[worst] > within_m:
            at = first + 1 + worst
            kept[at] = True
            parts += [(first, at), (at, last)]
    return np.flatnonzero(kept)


def thinned(segments: DataFrame, within_m: float = 20.0) -> DataFrame:
    """Segment rows with only their telling points, each with its place ``pos`` (from 1) in the whole segment."""
    @F.pandas_udf("array<int>")
    def kept(utc: pd.Series, lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series([telling_points(*columns, within_m) + 1 for columns in zip(utc, lat, lon)])

    point = lambda pos: F.get("points", pos - 1)
    return (segments.withColumn("_kept", kept("points.utc", "points.lat", "points.lon"))
            .withColumn("points", F.transform("_kept", lambda pos: F.struct(pos.alias("pos"), *[point(pos)[f].alias(f) for f in SEGMENT_POINT.names])))
            .withColumn("n_points", F.size("points")).drop("_kept"))
