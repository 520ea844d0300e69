"""Segments from partitions that advance at different speeds, without losing the points of a slow one.

The watermark follows the slowest partition, message by message, so which points are late does
not depend on how the feed is cut into micro-batches. Late points are kept in a table of their
own. What passes from one micro-batch to the next is small: the first arrival per partition and
time step. Points wait for their window in a table on disk, not in the state of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabtrail.functions.timekeys import HALF_HOUR_MS
from cabtrail.operators.closing import DELAY_MS, closings, first_arrivals, marked_late, window_end
from cabtrail.operators.fences import OPEN_FENCE, Fence
from cabtrail.operators.ingest import accepted, parse_lines, rejected, with_cell
from cabtrail.operators.segments import ordered_points
from cabtrail.schemas import SEGMENT_POINT
from cabtrail.streaming.jobs import DEFAULT_TRIGGER, _start, _write_batch, batch_path

ARRIVALS = "kafka_partition int, end long, seq long"
POINTS = ", ".join(["code string", "late boolean", *[f"{f.name} {f.dataType.simpleString()}" for f in SEGMENT_POINT.fields], "batch_id int", "end long"])
SEGMENTS = f"code string, taxi_id string, points array<{SEGMENT_POINT.simpleString()}>"


def _segments(waiting: DataFrame) -> DataFrame:
    """Segments of points in order of arrival; a message that came twice counts once."""
    point = F.struct(*[f.name for f in SEGMENT_POINT.fields])
    return waiting.groupBy("code", "taxi_id").agg(ordered_points(F.collect_set(point), "seq").alias("points"))


def _waiting(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(POINTS).parquet(f"{output}/waiting")


def lossless_segment_stream(lines: DataFrame, output: str, checkpoint: str, partitions: int, trigger: str | None = DEFAULT_TRIGGER,
                            tz: str = "UTC", fence: Fence = OPEN_FENCE, window_ms: int = HALF_HOUR_MS, delay_ms: int = DELAY_MS) -> StreamingQuery:
    """Lines with their ``kafka_partition`` → segments, each written once when the slowest partition has passed its window.

    ``partitions`` is their number in the topic: no window closes before each has been heard of.
    Micro-batches must come in order of arrival. :func:`close_open_windows` writes what is left
    at the end of a finite feed.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, state = batch.sparkSession, f"{checkpoint}/arrivals"
        raw = f"{checkpoint}/lines/{batch_id % 2}"
        batch.write.mode("overwrite").parquet(raw)
        batch = spark.read.schema(batch.schema).parquet(raw)
        parsed = parse_lines(batch, tz, keep=("kafka_partition",))
        _write_batch(rejected(parsed), f"{output}/rejects", batch_id)
        points = with_cell(accepted(parsed, keep=("kafka_partition",)))
        arrivals = first_arrivals(points, window_ms, delay_ms)
        before = spark.read.schema(ARRIVALS).parquet(f"{state}/{(batch_id - 1) % 2}") if batch_id else spark.createDataFrame([], ARRIVALS)
        merged = before.unionByName(arrivals).groupBy("kafka_partition", "end").agg(F.min("seq").alias("seq"))
        merged.coalesce(1).write.mode("overwrite").parquet(f"{state}/{batch_id % 2}")
        now = spark.read.schema(ARRIVALS).parquet(f"{state}/{batch_id % 2}")

        fenced = points.filter(fence.contains())
        ends = fenced.select(window_end("utc", window_ms).alias("end"))
        marked = marked_late(fenced, closings(now, ends, partitions), window_ms)
        columns = ["code", "late", *[f.name for f in SEGMENT_POINT.fields], "end"]
        marked.select(*columns).write.mode("overwrite").partitionBy("end").parquet(batch_path(f"{output}/waiting", batch_id))
        waiting = _waiting(spark, output).filter(F.col("batch_id") <= batch_id)
        _write_batch(waiting.filter((F.col("batch_id") == batch_id) & F.col("late")).drop("batch_id", "end"), f"{output}/late_points", batch_id)

        open_ends = waiting.select("end")
        closed = lambda arrived: closings(arrived, open_ends, partitions).filter("closing is not null").select("end")
        new = [r.end for r in closed(now).join(closed(before), "end", "left_anti").collect()]
        _write_batch(_segments(waiting.filter(F.col("end").isin(new) & ~F.col("late"))), f"{output}/segments", batch_id)
        spark.createDataFrame([(e,) for e in new], "end long").coalesce(1).write.mode("overwrite").parquet(batch_path(f"{output}/closed", batch_id))
    return _start(lines.select("seq", "value", "kafka_partition"), sink, checkpoint, trigger)


def close_open_windows(spark: SparkSession, output: str) -> None:
    """At the end of a finite feed: write the segments whose windows are still open."""
    closed = spark.read.schema("end long, batch_id int").parquet(f"{output}/closed").select("end").distinct()
    rest = _waiting(spark, output).filter(~F.col("late")).join(F.broadcast(closed), "end", "left_anti")
    _segments(rest).write.mode("overwrite").parquet(f"{output}/segments/batch_id=2147483647")


def segment_and_late_points(spark: SparkSession, output: str) -> DataFrame:
    """Every fenced point once: with its place in its segment, or marked as late."""
    stored = spark.read.schema(SEGMENTS).parquet(f"{output}/segments")
    kept = stored.select("code", F.posexplode("points").alias("at", "p")).select(
        "p.seq", "code", "p.taxi_id", "p.utc", F.lit(False).alias("late"), (F.col("at") + 1).alias("pos"))
    late = spark.read.schema(POINTS).parquet(f"{output}/late_points").dropDuplicates(["seq"])
    return kept.unionByName(late.select("seq", "code", "taxi_id", "utc", "late", F.lit(None).cast("int").alias("pos")))
