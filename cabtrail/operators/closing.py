"""When do windows close, and which points come too late for them?

A window is closed for a message once every partition of the topic has sent, before it, a
parsed line that is later than the window's end by the allowed delay. So a window's closing
is one arrival number: the greatest, over partitions, of their first such line. That needs
only the first arrival per partition and time step, a small table that can be added to in
any order, instead of a running maximum over the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.timekeys import HALF_HOUR_MS, window_start
from cabtrail.operators.segments import SEGMENT_KEY, with_code

DELAY_MS = 120_000


def window_end(utc: Column | str = "utc", window_ms: int = HALF_HOUR_MS) -> Column:
    return window_start(utc, window_ms) + F.lit(window_ms)


def first_arrivals(points: DataFrame, step_ms: int = HALF_HOUR_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """``kafka_partition, end, seq``: the first line that is ``delay_ms`` behind ``end``, and by less than a step more."""
    return (points.groupBy("kafka_partition", window_start(F.col("utc") - F.lit(delay_ms), step_ms).alias("end"))
            .agg(F.min("seq").alias("seq")))


def closings(arrivals: DataFrame, ends: DataFrame, partitions: int) -> DataFrame:
    """``end, closing`` for every row of ``ends``: messages with a greater ``seq`` find the window closed.

    Null while one of the ``partitions`` has not come so far. ``arrivals`` are rows of
    :func:`first_arrivals`, possibly of several parts of a feed.
    """
    wanted = ends.select("end").distinct()
    steps = arrivals.groupBy("kafka_partition", "end").agg(F.min("seq").alias("seq"))
    grid = wanted.crossJoin(arrivals.select("kafka_partition").distinct()).withColumn("asked", F.lit(True))
    # A line that is late enough for a window is so for every earlier one.
    later = Window.partitionBy("kafka_partition").orderBy(F.desc("end"))
    reached = grid.join(steps, ["kafka_partition", "end"], "full").withColumn("first", F.min("seq").over(later)).filter("asked")
    return reached.groupBy("end").agg(F.when(F.count("first") == partitions, F.max("first")).alias("closing"))


def marked_late(points: DataFrame, closing: DataFrame, window_ms: int = HALF_HOUR_MS) -> DataFrame:
    """``points`` with their segment's ``code``, their window's ``end`` and whether they come too late for it."""
    coded = with_code(points, window_ms).withColumn("end", window_end("utc", window_ms))
    return coded.join(F.broadcast(closing), "end", "left").withColumn("late", F.coalesce(F.col("seq") > F.col("closing"), F.lit(False))).drop("closing")


def segment_window_report(points: DataFrame, fenced: DataFrame, minutes: tuple[int, ...] = (5, 10, 15, 30, 60, 120),
                          delay_ms: int = DELAY_MS) -> DataFrame:
    """What each window length would mean for segments: how many there are, how large they get, how many points come late.

    Points are counted once by the smallest common step; all lengths are rolled up from there.
    ``points`` are all parsed points, which move the watermark, ``fenced`` those that segments keep.
    A window length has a row even without points.
    """
    from math import gcd
    step = reduce(gcd, minutes) * 60_000
    lengths = F.explode(F.array(*[F.lit(m) for m in minutes])).alias("window_minutes")
    small = (fenced.groupBy("cell_id", "taxi_id", window_start("utc", step).alias("start")).agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("last")))
    size = F.col("window_minutes") * F.lit(60_000)
    rolled = small.select("*", lengths).withColumn("start", F.col("start") - F.pmod(F.col("start"), size))
    segments = rolled.groupBy("window_minutes", "start", "cell_id", "taxi_id").agg(F.sum("n").alias("n"))
    windows = segments.groupBy("window_minutes", "start").agg(F.count(F.lit(1)).alias("segments"), F.max("n").alias("largest"), F.sum("n").alias("n"))
    sizes = windows.groupBy("window_minutes").agg(F.sum("segments").alias("n_segments"), F.max("largest").alias("max_segment_points"),
                                                  F.max("n").alias("max_window_points"))
    ends = windows.select((F.col("start") + size).alias("end"))
    closing = closings(first_arrivals(points.withColumn("kafka_partition", F.lit(0)), step, delay_ms), ends, 1)
    late = (fenced.select("seq", "utc", lengths).withColumn("end", F.col("utc") - F.pmod(F.col("utc"), size) + size)
            .join(F.broadcast(closing), "end").filter(F.col("seq") > F.col("closing")).groupBy("window_minutes").agg(F.count(F.lit(1)).alias("late_points")))
    every = fenced.sparkSession.range(1).select(lengths)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return every.join(sizes, "window_minutes", "left").join(late, "window_minutes", "left").select(
        "window_minutes", count("n_segments"), count("max_segment_points"), count("max_window_points"), count("late_points"))


def numbered_segments(on_time: DataFrame) -> DataFrame:
    """Points of segments with ``pos``, their place in order of arrival."""
    order = Window.partitionBy(*SEGMENT_KEY).orderBy("seq")
    return on_time.withColumn("pos", F.row_number().over(order))
