"""Half-hour segments: each taxi's points per (30-minute window, coarse cell).

A segment is keyed by ``code`` (window start ``yyyyMMddHHmmss`` followed by
the 4-character cell) and the taxi id, compared verbatim. Windows are
``[start, start + 30 min)`` on ``utc``, aligned to the epoch. Points are
listed in (utc, seq) order; a taxi that leaves a cell and comes back in
the same window has one segment there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.distance import EARTH_RADIUS_M
from cabtrail.functions.timekeys import HALF_HOUR_MS, segment_code
from cabtrail.operators.sequence import position, time_chunk
from cabtrail.schemas import SEGMENT_POINT

SEGMENT_KEY = ["code", "taxi_id"]


def with_code(points: DataFrame, window_ms: int = HALF_HOUR_MS) -> DataFrame:
    return points.withColumn("code", segment_code(F.col("utc"), F.col("cell_id"), window_ms))


def segment_points(points: DataFrame, window_ms: int = HALF_HOUR_MS) -> DataFrame:
    """One row per point with its 1-based position ``pos`` in its segment.

    ``points`` must hold one row per ``seq``. The position is a running
    count per segment; a very large segment is counted in time chunks.
    """
    coded = with_code(points, window_ms)
    ranked = position(coded, SEGMENT_KEY, [F.col("utc"), F.col("seq")], "pos",
                      chunk=time_chunk("utc"))
    return ranked.select("code", "taxi_id", "pos", "seq", "utc", "lon", "lat", "speed", "passenger")


def _sorted_points(point: F.Column) -> F.Column:
    """Distinct points of a group in (utc, seq) order.

    A message delivered twice is the same ``seq`` with the same fields, so
    the set absorbs redelivered copies without a separate shuffle.
    """
    ordered = F.sort_array(F.collect_set(F.struct(F.col("utc").alias("_u"),
                                                  F.col("seq").alias("_s"),
                                                  point.alias("_p"))))
    return F.transform(ordered, lambda x: x["_p"])


def ordered_points(points: F.Column, *order: str) -> F.Column:
    """A list of points in the order of their fields, by default (utc, seq)."""
    keyed = F.transform(points, lambda p: F.struct(*[p[c].alias(f"_{c}") for c in order or ("utc", "seq")], p.alias("_p")))
    return F.transform(F.sort_array(keyed), lambda x: x["_p"])


def segment_rows(points: DataFrame, window_ms: int = HALF_HOUR_MS) -> DataFrame:
    """One nested row per segment: ``day, code, taxi_id, n_points, points``.

    The aggregate is partial on the map side; only the final list of a
    segment is assembled in one task.
    """
    point = F.struct(*[F.col(f.name) for f in SEGMENT_POINT.fields])
    return (with_code(points, window_ms)
            .groupBy(*SEGMENT_KEY).agg(_sorted_points(point).alias("points"))
            .select(F.substring("code", 1, 8).alias("day"), "code", "taxi_id",
                    F.size("points").alias("n_points"), "points"))


def segment_summary(points: DataFrame, window_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Per segment: point count, first and last time, and the path of ``seq`` values."""
    agg = (with_code(points, window_ms).groupBy(*SEGMENT_KEY)
           .agg(_sorted_points(F.col("seq")).alias("_seqs"),
                F.min("utc").alias("first_utc"), F.max("utc").alias("last_utc")))
    return agg.select("code", "taxi_id", F.size("_seqs").cast("long").alias("n_points"),
                      "first_utc", "last_utc",
                      F.array_join(F.transform("_seqs", lambda s: s.cast("string")), ";").alias("path"))


def segment_wide_rows(segment_table: DataFrame) -> DataFrame:
    """Per code, every taxi with a segment there mapped to its points."""
    return (segment_table.groupBy("code")
            .agg(F.map_from_entries(F.collect_list(F.struct("taxi_id", "points"))).alias("taxis"),
                 F.count(F.lit(1)).cast("int").alias("n_taxis"),
                 F.sum("n_points").cast("long").alias("n_points"))
            .select("code", "n_taxis", "n_points", "taxis"))


def speed_profile(segment_points: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Per segment: distance, mean and greatest speed between fixes, and the fixes that jump.

    Takes rows of :func:`segment_points`. ``jumps`` lists the ``seq`` of every point farther from
    the one before than ``max_kmh`` allows in their time. Speeds are null where no time passes.
    """
    order = Window.partitionBy(*SEGMENT_KEY).orderBy("pos")
    before = lambda c: F.lag(c).over(order)
    half = lambda c: F.pow(F.sin(F.radians(F.col(c) - before(c)) / 2), 2)
    across = half("lat") + F.cos(F.radians("lat")) * F.cos(F.radians(before("lat"))) * half("lon")
    steps = segment_points.select(*SEGMENT_KEY, "pos", "seq", "utc", (F.col("utc") - before("utc")).alias("ms"),
                                  (2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(across > 1, 1.0).otherwise(across)))).alias("m"))
    kmh = lambda m, ms: F.when(ms > 0, m * 3600 / ms)
    jump = F.when(F.col("m") * 3600 > max_kmh * F.col("ms"), F.struct("pos", "seq"))
    return (steps.groupBy(*SEGMENT_KEY)
            .agg(F.coalesce(F.sum("m"), F.lit(0.0)).alias("distance_m"), (F.max("utc") - F.min("utc")).alias("ms"),
                 F.max(kmh(F.col("m"), F.col("ms"))).alias("max_kmh"), F.sort_array(F.collect_list(jump)).alias("jumps"))
            .select(*SEGMENT_KEY, "distance_m", kmh(F.col("distance_m"), F.col("ms")).alias("mean_kmh"), "max_kmh",
                    F.transform("jumps", lambda j: j.seq).alias("jumps")))
