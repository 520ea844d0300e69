"""Slim points and first-point sampling per key and window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.timekeys import (DAY_FORMAT, MINUTE_FORMAT, MINUTE_MS, format_millis,
                                         window_start)

def traj_id(taxi_id="taxi_id", utc="utc"):
    """``yyyyMMdd-<taxi id>``: the day of the point and the whole taxi id."""
    return F.concat(format_millis(utc, DAY_FORMAT), F.lit("-"), F.col(taxi_id))


def simple_points(points: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``seq, row_key, traj_id, lon, lat, utc``; ``row_key`` is cell then ``yyyyMMddHHmm``."""
    return points.select("seq",
                         F.concat(F.col("cell_id"), format_millis("utc", MINUTE_FORMAT)).alias("row_key"),
                         traj_id().alias("traj_id"), "lon", "lat", "utc", *keep)


def first_per_key(df: DataFrame, key: Sequence[str] = ("row_key",)) -> DataFrame:
    """The whole row of the earliest point, by (utc, seq), of each key.

    ``min_by`` aggregates partially on the map side, so a hot key sends
    one row per task to the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    best = F.min_by(F.struct(*others), F.struct("utc", "seq")).alias("_b")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_b.{c}").alias(c) for c in others])


def first_per_window(points: DataFrame, key: Sequence[str] = ("cell_id", "taxi_id"),
                     window_ms: int = MINUTE_MS) -> DataFrame:
    """Earliest point per key and epoch-aligned window, re-keyed by cell and window start.

    Cell and taxi are the point's own where ``key`` leaves them out.
    """
    w = window_start("utc", window_ms).alias("_w")
    best = F.min_by(F.struct("seq", "lon", "lat", "utc", "cell_id", "taxi_id"), F.struct("utc", "seq")).alias("_b")
    agg = points.groupBy(*key, w).agg(best)
    return agg.select(
        F.concat(F.col("_b.cell_id"), format_millis("_w", MINUTE_FORMAT)).alias("row_key"),
        F.col("_b.taxi_id").alias("taxi_id"), F.col("_b.seq").alias("seq"),
        F.concat(format_millis("_b.utc", DAY_FORMAT), F.lit("-"), F.col("_b.taxi_id")).alias("traj_id"),
        F.col("_b.lon").alias("lon"), F.col("_b.lat").alias("lat"), F.col("_b.utc").alias("utc"))
