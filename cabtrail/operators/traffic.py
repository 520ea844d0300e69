"""The city by small cells: how fast traffic moves, and where pickups cluster."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.geohash import cell_text, grid_span, with_geohash
from cabtrail.functions.timekeys import HALF_HOUR_MS, window_start
from cabtrail.operators.fences import Fence

PRECISION = 6
HOUR_MS = 3_600_000


def traffic_speeds(moving: DataFrame, window_ms: int = HALF_HOUR_MS, free_share: float = 0.85) -> DataFrame:
    """Per cell and window: points, taxis and median speed, against the speed at which the cell flows freely.

    That is the speed which ``free_share`` of all its points stay below. Both are exact; tasks
    exchange how often each speed occurs, so a busy cell costs no more than its distinct speeds.
    """
    placed = (with_geohash(moving.select("taxi_id", "utc", "speed", "lat", "lon"), "cell6", PRECISION)
              .select("cell6", window_start("utc", window_ms).alias("window_start"), "taxi_id", "speed"))
    windows = placed.groupBy("cell6", "window_start").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct("taxi_id").alias("n_taxis"), F.percentile("speed", 0.5).alias("median_kmh"))
    free = placed.groupBy("cell6").agg(F.percentile("speed", free_share).alias("free_kmh"))
    return (windows.join(free, "cell6").withColumn("slowdown", F.col("median_kmh") / F.col("free_kmh"))
            .select("cell6", "window_start", "n_points", "n_taxis", "median_kmh", "free_kmh", "slowdown"))


def pickup_counts(changes: DataFrame) -> DataFrame:
    """Pickups per cell and UTC hour of the day."""
    hour = F.pmod(F.floor(F.col("utc") / HOUR_MS), F.lit(24)).cast("int")
    return (with_geohash(changes.filter(F.col("delta") > 0), "cell6", PRECISION)
            .groupBy("cell6", hour.alias("hour")).agg(F.count(F.lit(1)).alias("pickups")))


def hotspots(counts: DataFrame, fence: Fence, best: int = 50) -> DataFrame:
    """The ``best`` boxes (a cell in an hour of the day) around which pickups exceed chance most.

    Takes the rows of :func:`pickup_counts`, which it reads twice. The score tells by how many
    standard deviations the pickups in a box and those that touch it, in space and time, exceed
    what as many boxes drawn at random would hold. Boxes without pickups count; no pickups at all,
    or the same number in every box, give no rows.
    """
    columns = grid_span(fence.min_lon, fence.max_lon, 180.0, (5 * PRECISION + 1) // 2)
    rows = grid_span(fence.min_lat, fence.max_lat, 90.0, 5 * PRECISION // 2)
    n = len(columns) * len(rows) * 24
    total, squares = counts.agg(F.sum("pickups"), F.sum(F.col("pickups") * F.col("pickups"))).first()
    mean = (total or 0) / n
    spread = math.sqrt(max(0, (squares or 0) * n - (total or 0) ** 2)) / n

    x, y = F.col("id") % len(columns) + columns.start, F.floor(F.col("id") / len(columns)) + rows.start
    cells = counts.sparkSession.range(len(columns) * len(rows)).select(x.alias("x"), y.alias("y")).withColumn("cell6", cell_text("x", "y", PRECISION))
    boxes = cells.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    around = counts.join(cells, "cell6")
    for axis in ("x", "y", "hour"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    around = around.groupBy("x", "y", F.pmod("hour", F.lit(24)).alias("hour")).agg(F.sum("pickups").alias("w"))

    across = lambda axis, span: F.least(F.col(axis) + 1, F.lit(span.stop - 1)) - F.greatest(F.col(axis) - 1, F.lit(span.start)) + 1
    k = (across("x", columns) * across("y", rows) * 3).cast("double")
    chance = F.sqrt((n * k - k * k) / (n - 1)) * spread
    return (boxes.join(counts, ["cell6", "hour"], "left").join(around, ["x", "y", "hour"], "left")
            .select("cell6", "hour", F.coalesce("pickups", F.lit(0)).alias("pickups"),
                    F.try_divide(F.coalesce("w", F.lit(0)) - k * mean, chance).alias("score"))
            .filter("score is not null").orderBy(F.desc("score"), "cell6", "hour").limit(best))
