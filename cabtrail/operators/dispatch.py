"""Free vehicles near a pickup: how well is the fleet dispatched?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.distance import cube, great_circle_m
from cabtrail.functions.vehicles import vehicle_id
from cabtrail.operators.sequence import previous_value, time_chunk


def _last_known(points: DataFrame, max_age_ms: int) -> DataFrame:
    """Every point with the last moment ``until`` at which it is its vehicle's latest and not too old."""
    turned = points.select(vehicle_id().alias("vehicle_id"), "seq", "utc", "lat", "lon", "passenger",
                           (-F.col("utc")).alias("_back"), (-F.col("seq")).alias("_down"))
    # The point before in turned order is the next one in time.
    followed = previous_value(turned, ["vehicle_id"], [F.col("_back"), F.col("_down")], "utc", "_next", chunk=time_chunk("_back"))
    return followed.withColumn("until", F.least(F.col("utc") + max_age_ms, F.col("_next") - 1)).drop("_back", "_down", "_next")


def nearest_free(points: DataFrame, pickups: DataFrame, most: int = 3, within_m: float = 1000.0,
                 max_age_ms: int = 120_000) -> DataFrame:
    """The ``most`` nearest other vehicles that were free at each pickup: ``pickup_seq, rank, vehicle_id, point_seq, distance_m``.

    A vehicle is where its latest point (by utc, then seq) up to the pickup says, and free if that
    point has no passenger and is at most ``max_age_ms`` old. Points meet pickups by time slot and
    by cubes of the search radius, so no pickup is compared with the whole fleet.
    """
    place = ["_x", "_y", "_z"]
    slot = lambda c: F.floor(F.col(c) / max_age_ms)
    free = (_last_known(points, max_age_ms).filter((F.col("passenger") <= 0) & (F.col("until") >= F.col("utc")))
            .select("vehicle_id", F.col("seq").alias("point_seq"), "utc", "until", "lat", "lon",
                    *[c.alias(n) for c, n in zip(cube("lat", "lon", within_m), place)],
                    F.explode(F.sequence(slot("utc"), slot("until"))).alias("_slot")))
    near = pickups.select(F.col("seq").alias("pickup_seq"), vehicle_id().alias("_own"), F.col("utc").alias("_at"),
                          F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), slot("utc").alias("_slot"),
                          *[c.alias(n) for c, n in zip(cube("lat", "lon", within_m), place)])
    for axis in place:
        near = near.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    found = (near.join(free, ["_slot", *place])
             .filter((F.col("utc") <= F.col("_at")) & (F.col("_at") <= F.col("until")) & (F.col("vehicle_id") != F.col("_own")))
             .withColumn("distance_m", great_circle_m("lat", "lon", "_lat", "_lon")).filter(F.col("distance_m") <= within_m))
    order = Window.partitionBy("pickup_seq").orderBy("distance_m", "vehicle_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("pickup_seq", "rank", "vehicle_id", "point_seq", "distance_m"))
