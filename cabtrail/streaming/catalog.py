"""Named streaming queries over a data folder, run to the end of the stored feed.

Each reads ``gps_lines`` as a file stream from the earliest message,
runs until all available input is processed (``availableNow``), and
returns what its sinks stored, read back. Windowed streams are closed
afterwards with an end-of-input marker sent through a second, control
source, then resumed from their checkpoint so their last windows are
emitted.
"""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from cabtrail.schemas import GPS_LINES
from cabtrail.session import run_dir
from cabtrail.sinks import tables as tb
from cabtrail.sinks.documents import read_documents
from cabtrail.sinks.versioned import read_versioned
from cabtrail.streaming import jobs as sj
from cabtrail.streaming import lossless
from cabtrail.streaming.sources import stream_topic_files

FEED_FILE = "gps_lines.parquet"
#: How long the report of a finished query may take.
EVENTS_SECONDS = 120


def feed_stream(spark: SparkSession, folder: str, pattern: str = FEED_FILE,
                max_files_per_trigger: int | None = None, recursive: bool = False,
                columns: tuple[str, ...] = ("seq", "value", "broker_time")) -> DataFrame:
    """The stored feed as a stream. A feed named without a wildcard may be a file or a folder of part files."""
    if "*" not in pattern:
        folder, pattern, recursive = f"{folder}/{pattern}", "*.parquet", True
    return stream_topic_files(spark, folder, pattern, max_files_per_trigger, columns, recursive)


class LateRows(StreamingQueryListener):
    """Counts, for every run of a query, the rows dropped behind the watermark in all its micro-batches."""

    def __init__(self):
        self.dropped: Counter = Counter()
        self.ended: defaultdict = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.runId)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def run_to_end(start: Callable[..., object], lines: DataFrame, root: str,
               output_root: str | None = None, **kwargs) -> int:
    """Run a query until all available input is processed; returns the rows it dropped as late.

    The checkpoint lives under ``root``; outputs go under ``output_root`` (default ``root``).
    """
    late, streams = LateRows(), lines.sparkSession.streams
    streams.addListener(late)
    try:
        query = start(lines, output_root or root, f"{root}/_checkpoint", trigger=None, **kwargs)
        query.awaitTermination()
        # Events come in order but later than the query's own end.
        if not late.ended[str(query.runId)].wait(EVENTS_SECONDS):
            raise TimeoutError("the end of the query was not reported, so its late rows are unknown")
        return late.dropped[str(query.runId)]
    finally:
        streams.removeListener(late)


def run_windowed_to_end(spark: SparkSession, start: Callable[..., object], folder: str, root: str,
                        pattern: str = FEED_FILE, max_files_per_trigger: int | None = None,
                        recursive: bool = False, arrivals: Iterable[object] | None = None, **kwargs) -> int:
    """Run a windowed stream over a finite feed, then close every window with a marker line.

    The marker arrives through a second file source in ``<root>/_control``.
    When the feed is read in one micro-batch the marker is sent with it:
    the watermark moves only after the batch, so no line of it is late,
    and the following no-data batch emits every window. When the feed is
    read in several micro-batches the marker is sent after the last one
    and the query is resumed from its checkpoint. A feed that is still arriving
    passes ``arrivals``, each step of which adds files to the folder; what one
    step adds is read before the next. Returns the number of
    rows dropped as late, which is also stored in ``<root>/_late_rows``.
    """
    control = f"{root}/_control"
    marker = spark.createDataFrame([(-1, sj.end_marker_line())], "seq long, value string").select(
        "seq", F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("long").alias("kafka_offset"),
        F.lit(None).cast("string").alias("msg_key"), "value",
        F.lit("9999-12-31 23:59:59").cast("timestamp").alias("broker_time"))

    def lines() -> DataFrame:
        return feed_stream(spark, folder, pattern, max_files_per_trigger, recursive).unionByName(
            stream_topic_files(spark, control))

    if max_files_per_trigger is None and arrivals is None:
        marker.write.mode("overwrite").parquet(control)
        dropped = run_to_end(start, lines(), root, **kwargs)
    else:
        spark.createDataFrame([], GPS_LINES).write.mode("overwrite").parquet(control)
        dropped = sum(run_to_end(start, lines(), root, **kwargs) for _ in arrivals or [None])
        marker.write.mode("append").parquet(control)
        dropped += run_to_end(start, lines(), root, **kwargs)
    # The count of late rows is kept beside the output for operators.
    spark.createDataFrame([(dropped,)], "rows_dropped_as_late long").write.mode("overwrite") \
        .parquet(f"{root}/_late_rows")
    return dropped


def fleet_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where was each vehicle last seen, when, and was it occupied?"""
    root = run_dir(spark, "fleet_status_stream")
    run_to_end(sj.fleet_status_stream, feed_stream(spark, data_dir), root)
    return read_versioned(spark, tb.FLEET_STATUS, f"{root}/fleet_status")


def lossless_segment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fenced point with its place in its segment, or marked as late for it."""
    root = run_dir(spark, "lossless_segment_stream")
    partitions = spark.read.schema(GPS_LINES).parquet(f"{data_dir}/{FEED_FILE}").select("kafka_partition").distinct().count()
    lines = feed_stream(spark, data_dir, columns=("seq", "value", "kafka_partition"))
    run_to_end(lossless.lossless_segment_stream, lines, root, partitions=partitions)
    lossless.close_open_windows(spark, root)
    return lossless.segment_and_late_points(spark, root)


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_lines")
    run_to_end(sj.store_lines, feed_stream(spark, data_dir), root)
    return spark.read.parquet(f"{root}/lines").select("seq", "value").dropDuplicates(["seq"])


def point_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "point_archive_stream")
    run_to_end(sj.point_archive_stream, feed_stream(spark, data_dir), root)
    return sj.read_stream_table(spark, tb.POINT_TABLE, f"{root}/point_table")


def daily_trajectory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "daily_trajectory_stream")
    run_to_end(sj.daily_trajectory_stream, feed_stream(spark, data_dir), root)
    return sj.read_stream_table(spark, tb.DAILY_TRAJECTORY_TABLE, f"{root}/daily_trajectory_table")


def cell_minute_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "cell_minute_index_stream")
    run_to_end(sj.cell_minute_index_stream, feed_stream(spark, data_dir), root)
    return sj.read_stream_table(spark, tb.CELL_MINUTE_TABLE, f"{root}/cell_minute_table")


def point_document_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "point_document_stream")
    run_to_end(sj.point_document_stream, feed_stream(spark, data_dir), root)
    return read_documents(spark, f"{root}/documents")


def occupancy_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "occupancy_change_stream")
    run_to_end(sj.occupancy_change_stream, feed_stream(spark, data_dir), root)
    run_to_end(sj.quarantine_stream, feed_stream(spark, data_dir), f"{root}/_quarantine_run",
               output_root=root)
    return spark.read.parquet(f"{root}/changes").select("seq", "taxi_id", "utc", "lat", "lon", "delta")


def segment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "segment_stream")
    run_windowed_to_end(spark, sj.segment_stream, data_dir, root)
    return tb.read_table(spark, tb.SEGMENT_TABLE, f"{root}/segment_table")


def first_point_sample_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "first_point_sample_stream")
    run_windowed_to_end(spark, sj.first_point_sample_stream, data_dir, root)
    return spark.read.parquet(f"{root}/first_point_sample").select(
        "row_key", "taxi_id", "seq", "traj_id", "lon", "lat", "utc")
