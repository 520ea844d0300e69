"""Reports on feed order, late data, stored segments and cell presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.timekeys import HALF_HOUR_MS, HOUR_FORMAT, format_millis, segment_code
from cabtrail.operators.fences import OPEN_FENCE, Fence
from cabtrail.operators.ingest import ingest_points_with_cell
from cabtrail.operators.sequence import CHUNK_SEQS, max_before, seq_chunk

SEGMENT_PROBLEMS = ("outside_window", "other_cell", "other_taxi", "out_of_order", "repeat")


def arrival_disorder_report(points: DataFrame, seq_unit: int = CHUNK_SEQS) -> DataFrame:
    """Per taxi: points, points behind the latest earlier time (in seq order), and the worst lag.

    ``points`` must hold one row per ``seq``.
    """
    scanned = max_before(points.select("taxi_id", "seq", "utc"), ["taxi_id"], [F.col("seq")],
                         "utc", "_prev_max", chunk=seq_chunk("seq", seq_unit))
    late = F.col("utc") < F.col("_prev_max")
    lag = F.when(late, F.col("_prev_max") - F.col("utc"))
    return (scanned.groupBy("taxi_id")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count(F.when(late, 1)).alias("n_out_of_order"),
                 F.coalesce(F.max(lag), F.lit(0)).cast("long").alias("max_lag_ms")))


def late_point_audit(points: DataFrame, fence: Fence = OPEN_FENCE, delay_ms: int = 120_000,
                     window_ms: int = HALF_HOUR_MS, seq_unit: int = CHUNK_SEQS) -> DataFrame:
    """Fenced points a windowed stream would drop: window end at or before the watermark.

    The watermark of a line is the greatest ``utc`` among parsed lines that
    arrived before it, less ``delay_ms``. It is a running maximum over the
    whole feed in ``seq`` order, computed per ``seq`` range with a carry
    between ranges, so no task sees the whole feed. ``points`` must hold
    one row per ``seq``; ``cell_id`` is needed for the segment code.
    """
    scanned = max_before(points, [], [F.col("seq")], "utc", "_prev_max",
                         chunk=seq_chunk("seq", seq_unit))
    watermark = F.col("_prev_max") - F.lit(delay_ms)
    window_end = F.col("utc") - F.pmod(F.col("utc"), F.lit(window_ms)) + F.lit(window_ms)
    return (scanned.filter(fence.contains())
            .withColumn("watermark", watermark)
            .filter(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
            .select("seq", "taxi_id", "utc",
                    segment_code(F.col("utc"), F.col("cell_id"), window_ms).alias("code"),
                    "watermark"))


def segment_consistency_check(stored: DataFrame, window_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Problems of stored segment rows, one row per (row, point position, problem).

    Checks run inside each row's points array with higher-order functions,
    so no shuffle is needed beyond choosing the stored rows.
    """
    start = F.unix_millis(F.try_to_timestamp(F.concat(F.substring("code", 1, 14), F.lit("Z")),
                                             F.lit("yyyyMMddHHmmssX")))
    cell = F.expr("substring(code, 15)")
    rows = stored.select("code", "taxi_id", "points", start.alias("_start"), cell.alias("_cell"))

    def problems(p, i):
        prev = F.when(i > 0, F.col("points")[i - 1])
        utc = p["utc"]
        outside = utc.isNull() | (utc < F.col("_start")) | (utc >= F.col("_start") + F.lit(window_ms))
        checks = [
            F.when(outside, F.lit("outside_window")),
            F.when(~p["cell_id"].eqNullSafe(F.col("_cell")), F.lit("other_cell")),
            F.when(~p["taxi_id"].eqNullSafe(F.col("taxi_id")), F.lit("other_taxi")),
            F.when((i > 0) & utc.isNotNull() & (utc < prev["utc"]), F.lit("out_of_order")),
            F.when((i > 0) & p.eqNullSafe(prev), F.lit("repeat")),
        ]
        return F.struct((i + 1).alias("pos"), utc.alias("utc"),
                        F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("problems"))

    per_point = rows.select("code", "taxi_id", F.explode(F.transform("points", problems)).alias("_p"))
    return per_point.select("code", "taxi_id", F.col("_p.pos").alias("pos"),
                            F.explode("_p.problems").alias("problem"),
                            F.col("_p.utc").alias("utc"))


def cell_taxi_presence_approx(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (cell, hour): exact point count and an estimate of distinct taxis (HyperLogLog++)."""
    return (points.withColumn("hour", format_millis("utc", HOUR_FORMAT))
            .groupBy("cell_id", "hour")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.approx_count_distinct("taxi_id", rsd).cast("double").alias("taxis_est")))


def taxi_day_activity(day_table: DataFrame, changes: DataFrame) -> DataFrame:
    """Per (day, taxi): stored points, first and last time, pickups and drop-offs.

    Both sides are aggregated to (day, taxi) before the join, so the join
    moves one row per taxi and day.
    """
    points = (day_table.groupBy("day", "taxi_id")
              .agg(F.count(F.lit(1)).alias("n_points"), F.min("utc").alias("first_utc"),
                   F.max("utc").alias("last_utc")))
    counts = (changes.withColumn("day", format_millis("utc", "yyyyMMdd"))
              .groupBy("day", "taxi_id")
              .agg(F.count(F.when(F.col("delta") > 0, 1)).alias("pickups"),
                   F.count(F.when(F.col("delta") < 0, 1)).alias("dropoffs")))
    return (points.join(counts, on=["day", "taxi_id"], how="left")
            .select("day", "taxi_id", "n_points", "first_utc", "last_utc",
                    F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
                    F.coalesce("dropoffs", F.lit(0)).cast("long").alias("dropoffs")))


def late_points_report(emitted_segments: DataFrame, lines: DataFrame,
                       fence: Fence = OPEN_FENCE, window_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Fenced points of the feed that no emitted segment holds: the points a windowed
    stream dropped as late. ``lines`` is the feed the stream read."""
    fenced = ingest_points_with_cell(lines).filter(fence.contains()).dropDuplicates(["seq"])
    kept = emitted_segments.select(F.explode("points.seq").alias("seq"))
    return (fenced.join(kept, on="seq", how="left_anti")
            .select("seq", "taxi_id", "utc",
                    segment_code(F.col("utc"), F.col("cell_id"), window_ms).alias("code")))


def watermark_report(progress: DataFrame, delay_ms: int = 120_000) -> DataFrame:
    """Per micro-batch: lines read, the greatest valid event time so far and the watermark.

    ``progress`` has one row per micro-batch, so the running maximum runs
    over a table whose size is the number of batches.
    """
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return (progress.select("batch", "n_lines", "n_timed", "max_utc")
            .withColumn("max_utc_seen", F.max("max_utc").over(w))
            .withColumn("watermark", F.col("max_utc_seen") - F.lit(delay_ms)))
