"""Stored versions: the last write per key wins, as a keyed store shows them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.timekeys import DAY_FORMAT, format_millis
from cabtrail.operators.sequence import previous_value, time_chunk

POINT_KEY = ["taxi_id", "utc"]
SEGMENT_KEY = ["code", "taxi_id"]


def latest_per_key(df: DataFrame, key: Sequence[str], order: str = "written_at") -> DataFrame:
    """One whole row per key: the one with the greatest ``order``; ties give any one row.

    ``max_by`` over a struct of the row aggregates partially on the map
    side, so rewrites collapse before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*others), F.col(order)).alias("_b")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_b.{c}").alias(c) for c in others])


def latest_point_versions(archive: DataFrame) -> DataFrame:
    """Point archive resolved per (taxi_id, utc); rows with utc 0 form one key per taxi."""
    cols = ["taxi_id", "utc", "time", "lon", "lat", "direction", "speed", "passenger",
            "cell_id", "batch_id", "written_at"]
    return latest_per_key(archive.select(*cols), POINT_KEY)


def latest_segment_writes(archive: DataFrame) -> DataFrame:
    """Every stored segment row whose write time is the greatest of its (code, taxi_id).

    Rows tied at that time all stay.
    """
    w = Window.partitionBy(*SEGMENT_KEY)
    return (archive.withColumn("_max", F.max("written_at").over(w))
            .filter(F.col("written_at") == F.col("_max")).drop("_max"))


def compact_segments(archive: DataFrame) -> DataFrame:
    """One row per (code, taxi_id), the latest write, with its point count."""
    latest = latest_per_key(archive.select("code", "taxi_id", "points", "batch_id", "written_at"),
                            SEGMENT_KEY)
    return latest.select("code", "taxi_id", F.size("points").alias("n_points"), "points",
                         "batch_id", "written_at")


def archive_occupancy_changes(latest: DataFrame) -> DataFrame:
    """Passenger changes per taxi in utc order over resolved versions with utc not 0."""
    pts = latest.filter(F.col("utc") != 0).select("taxi_id", "utc", "lat", "lon", "passenger")
    prev = previous_value(pts, ["taxi_id"], [F.col("utc")], "passenger", "_prev_p", default=0,
                          chunk=time_chunk("utc"))
    return (prev.select("taxi_id", "utc", "lat", "lon",
                        (F.col("passenger") - F.col("_prev_p")).cast("int").alias("delta"))
            .filter(F.col("delta") != 0))


def daily_trajectories(latest: DataFrame) -> DataFrame:
    """One time-ordered list of points per (day, taxi_id) from resolved versions."""
    pts = latest.filter(F.col("utc") != 0).withColumn("day", format_millis("utc", DAY_FORMAT))
    agg = (pts.groupBy("day", "taxi_id")
           .agg(F.array_sort(F.collect_list(F.struct("utc", "lon", "lat", "speed", "passenger")))
                .alias("points")))
    return agg.select("day", "taxi_id", F.size("points").alias("n_points"),
                      F.col("points")[0]["utc"].alias("first_utc"),
                      F.element_at("points", -1)["utc"].alias("last_utc"), "points")
