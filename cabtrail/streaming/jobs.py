"""Streaming jobs. Each starts a query over a ``seq, value`` stream and returns it.

Sinks are replay-safe: every micro-batch overwrites its own
``batch_id=N`` folder, and readers resolve keys across folders (see
:mod:`cabtrail.sinks.tables`), so a batch replayed after a failure, or a
query resumed from its checkpoint, changes nothing. Checkpoints hold the
source offsets and operator state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabtrail.functions.timekeys import DAY_FORMAT, HALF_HOUR_MS, MINUTE_FORMAT, format_millis
from cabtrail.functions.vehicles import vehicle_id
from cabtrail.operators.closing import window_end
from cabtrail.operators.fences import CITY_FENCE, OPEN_FENCE, Fence
from cabtrail.operators.ingest import accepted, parse_lines, parse_to_keep, rejected, with_cell
from cabtrail.operators.occupancy import ARRIVAL_ORDER, occupancy_changes
from cabtrail.operators.sampling import simple_points
from cabtrail.operators.segments import segment_rows
from cabtrail.schemas import POINT_WITH_CELL_COLUMNS, SEGMENT_POINT
from cabtrail.sinks import tables as tb
from cabtrail.sinks.documents import documents
from cabtrail.sinks.versioned import compact, found_paths, resolved
from cabtrail.sources.lines import spread
from cabtrail.streaming.sources import MAX_OFFSETS_PER_TRIGGER, stream_kafka_lines, stream_topic_files

DEFAULT_TRIGGER = "10 seconds"
WATERMARK_DELAY = "120 seconds"
#: A micro-batch's arrival range is cut into so many pieces, which spreads each taxi over tasks.
BATCH_CHUNKS = 1000
#: A watermark in epoch milliseconds that no window has passed.
BEFORE_ALL_TIME = -2**62


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: str | None, name: str | None = None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id: int, partition: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(batch_path(root, batch_id))


def _points(lines: DataFrame, tz: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_lines(lines, tz)
    return parsed, with_cell(accepted(parsed)).select(*POINT_WITH_CELL_COLUMNS)


def drop_redelivered(lines: DataFrame) -> DataFrame:
    """Drops a message delivered again (same ``seq``), however late either copy comes.

    The state keeps every ``seq``, a few bytes each in the state store on disk. A time limit
    would bound it, but would also drop first copies that arrive behind the limit.
    """
    return lines.select("seq", "value").dropDuplicates(["seq"])


def store_lines(lines: DataFrame, output: str, checkpoint: str,
                trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """The raw messages, one folder per micro-batch.

    A copy within the micro-batch is dropped here; readers keep one row per ``seq``, which
    covers copies in other micro-batches, so the stream needs no state.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.dropDuplicates(["seq"]), f"{output}/lines", batch_id)
    return _start(lines.select("seq", "value"), sink, checkpoint, trigger)


def point_archive_stream(lines: DataFrame, output: str, checkpoint: str,
                         trigger: str | None = DEFAULT_TRIGGER, preview_rows: int = 10,
                         tz: str = "UTC", fence: Fence = OPEN_FENCE) -> StreamingQuery:
    """Lines → open-fence points → point table upserted per micro-batch, plus a console preview."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed, _ = _points(batch, tz)
        _write_batch(rejected(parsed), f"{output}/rejects", batch_id)
        fenced = accepted(parsed).filter(fence.contains())
        if preview_rows:
            fenced.show(preview_rows, truncate=False)
        _write_batch(tb.point_table_rows(fenced).select(*tb.POINT_TABLE.columns),
                     f"{output}/point_table", batch_id, "day")
        batch.unpersist()
    return _start(lines, sink, checkpoint, trigger)


def daily_trajectory_stream(lines: DataFrame, output: str, checkpoint: str,
                            trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC",
                            fence: Fence = CITY_FENCE) -> StreamingQuery:
    """Lines → city-fence points → day table upserted by (day, taxi_id, utc)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed, points = _points(batch, tz)
        _write_batch(rejected(parsed), f"{output}/rejects", batch_id)
        rows = tb.daily_trajectory_rows(points.filter(fence.contains()))
        _write_batch(rows.select(*tb.DAILY_TRAJECTORY_TABLE.columns),
                     f"{output}/daily_trajectory_table", batch_id, "day")
        batch.unpersist()
    return _start(lines, sink, checkpoint, trigger)


def cell_minute_index_stream(lines: DataFrame, output: str, checkpoint: str,
                             trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC",
                             fence: Fence = CITY_FENCE) -> StreamingQuery:
    """Lines → city-fence slim points → cell-minute index upserted by (row_key, qualifier)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed, points = _points(batch, tz)
        _write_batch(rejected(parsed), f"{output}/rejects", batch_id)
        slim = simple_points(points.filter(fence.contains()), keep=("taxi_id",))
        _write_batch(tb.cell_minute_rows(slim).select(*tb.CELL_MINUTE_TABLE.columns),
                     f"{output}/cell_minute_table", batch_id, "day")
        batch.unpersist()
    return _start(lines, sink, checkpoint, trigger)


def point_document_stream(lines: DataFrame, output: str, checkpoint: str,
                          trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC",
                          fence: Fence = CITY_FENCE) -> StreamingQuery:
    """Lines → city-fence slim points → one JSON document per point, per micro-batch folder.

    Redelivered messages are dropped before the sink; each micro-batch is
    parsed once for both its rejects and its documents.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed, points = _points(batch, tz)
        _write_batch(rejected(parsed), f"{output}/rejects", batch_id)
        slim = simple_points(points.filter(fence.contains()))
        documents(slim).write.mode("overwrite").json(batch_path(f"{output}/documents", batch_id))
        batch.unpersist()
    return _start(drop_redelivered(lines), sink, checkpoint, trigger)


def quarantine_stream(lines: DataFrame, output: str, checkpoint: str,
                      trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC") -> StreamingQuery:
    """The rejected lines of a stream, one ``batch_id=N`` folder per micro-batch.

    Runs beside a stateful job whose own output holds only points; it has
    its own checkpoint, so both resume independently.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(rejected(parse_lines(batch, tz)), f"{output}/rejects", batch_id)
    return _start(lines.select("seq", "value"), sink, checkpoint, trigger)


def occupancy_change_stream(lines: DataFrame, output: str, checkpoint: str,
                            trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC",
                            fence: Fence = CITY_FENCE) -> StreamingQuery:
    """Lines → city-fence points → per-taxi passenger deltas in arrival order → changes and documents.

    The last passenger value of every taxi, with its arrival number, passes to the next micro-batch
    in one of two small tables beside the checkpoint. A message that is not newer came before. They are written in turn, so a replayed micro-batch finds what
    its predecessor left. Values never expire: forgetting one would invent a pickup.
    """
    _, points = _points(lines, tz)
    fenced = points.filter(fence.contains()).select("seq", "taxi_id", "utc", "lat", "lon", "passenger")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, passengers = batch.sparkSession, f"{checkpoint}/passengers"
        batch = batch.dropDuplicates(["seq"])
        if batch_id:
            before = spark.read.schema("taxi_id string, passenger int, seq long").parquet(f"{passengers}/{(batch_id - 1) % 2}")
            known_to = before.select("taxi_id", F.col("seq").alias("known"))
            batch = batch.join(known_to, "taxi_id", "left").filter("known is null or seq > known").drop("known")
        batch = batch.persist()
        first, last = batch.agg(F.min("seq"), F.max("seq")).first()
        known = batch.unionByName(before, allowMissingColumns=True) if batch_id else batch
        (known.groupBy("taxi_id").agg(F.max_by("passenger", "seq").alias("passenger"), F.max("seq").alias("seq"))
         .write.mode("overwrite").parquet(f"{passengers}/{batch_id % 2}"))
        changes = occupancy_changes(known, order=ARRIVAL_ORDER, seq_unit=((last or 0) - (first or 0)) // BATCH_CHUNKS + 1)
        _write_batch(changes.filter("utc is not null"), f"{output}/changes", batch_id)
        stored = spark.read.parquet(batch_path(f"{output}/changes", batch_id))
        documents(stored).write.mode("overwrite").json(batch_path(f"{output}/documents", batch_id))
        batch.unpersist()
    return _start(fenced, sink, checkpoint, trigger)


def fleet_status_stream(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC",
                        fence: Fence = CITY_FENCE, compact_every: int = 100) -> StreamingQuery:
    """Lines → city-fence points → where each vehicle was last seen, in a table that readers see grow.

    A micro-batch adds its latest point per vehicle; after every ``compact_every`` of them the
    table is folded to one row per vehicle. The stream itself keeps no state.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed, points = _points(batch, tz)
        _write_batch(rejected(parsed), f"{output}/rejects", batch_id)
        seen = points.filter(fence.contains()).withColumn("vehicle_id", vehicle_id())
        root = f"{output}/fleet_status"
        _write_batch(resolved(seen.select(*tb.FLEET_STATUS.columns), tb.FLEET_STATUS), root, batch_id)
        if batch_id % compact_every == compact_every - 1:
            compact(batch.sparkSession, tb.FLEET_STATUS, root)
        batch.unpersist()
    return _start(lines, sink, checkpoint, trigger)


def _watermarked_points(lines: DataFrame, tz: str, delay: str) -> DataFrame:
    """Parsed points with an event-time watermark taken over all of them, fenced or not."""
    _, points = _points(lines, tz)
    return points.withColumn("event_time", F.timestamp_millis("utc")).withWatermark("event_time", delay)


def _guarded(fence: Fence) -> F.Column:
    """The fence as a predicate that mentions event time.

    A filter that does not reference the event-time column is pushed below
    the watermark, and lines outside the fence would then stop advancing
    it; mentioning the column keeps the filter above.
    """
    return F.when(F.col("event_time").isNotNull(), fence.contains()).otherwise(F.lit(False))


def segment_stream(lines: DataFrame, output: str, checkpoint: str,
                   trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC",
                   delay: str = WATERMARK_DELAY, window_ms: int = HALF_HOUR_MS,
                   preview_rows: int = 10, fence: Fence = OPEN_FENCE) -> StreamingQuery:
    """Half-hour windows per (cell, taxi), each written once when the watermark has passed its end.

    The watermark is the greatest time of all parsed lines, fenced or not, less ``delay``. A point whose
    window it had passed in an earlier micro-batch goes to ``<output>/late_points``. Points of windows
    still open wait in ``<output>/waiting``, by the end of their window, so that what passes from one
    micro-batch to the next is a single number. A replayed micro-batch adds its points again, and segments count each once.
    """
    fields = [f.name for f in SEGMENT_POINT.fields]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, state, waiting = batch.sparkSession, f"{checkpoint}/watermark", f"{output}/waiting"
        parsed = parse_to_keep(spread(batch), tz).persist()
        points = accepted(parsed, keep=("cell_id",))
        _write_batch(rejected(parsed), f"{output}/rejects", batch_id)
        before = spark.read.schema("passed long").parquet(f"{state}/{(batch_id - 1) % 2}").first().passed if batch_id else BEFORE_ALL_TIME
        reached = F.unix_millis(F.timestamp_millis(F.max("utc")) - F.expr(f"interval {delay}"))
        now = max(before, points.agg(F.coalesce(reached, F.lit(before))).first()[0])
        spark.createDataFrame([(now,)], "passed long").coalesce(1).write.mode("overwrite").parquet(f"{state}/{batch_id % 2}")

        fenced = points.filter(fence.contains()).select(*fields, window_end("utc", window_ms).alias("end"))
        _write_batch(fenced.filter(F.col("end") <= before).drop("end"), f"{output}/late_points", batch_id)
        fenced.filter(F.col("end") > now).write.mode("append").partitionBy("end").parquet(waiting)

        complete = fenced.filter((F.col("end") > before) & (F.col("end") <= now)).drop("end")
        closed = [p for p in found_paths(spark, f"{waiting}/end=*") if before < int(p.rsplit("=", 1)[1]) <= now]
        if closed:
            complete = complete.unionByName(spark.read.schema(SEGMENT_POINT).parquet(*closed))
        _write_batch(segment_rows(complete, window_ms), f"{output}/segment_table", batch_id, "day")
        parsed.unpersist()
        if preview_rows:
            tb.read_table(spark, tb.SEGMENT_TABLE, batch_path(f"{output}/segment_table", batch_id)).show(preview_rows, truncate=False)
    return _start(lines.select("seq", "value"), sink, checkpoint, trigger)


def late_points(spark: SparkSession, output: str) -> DataFrame:
    """The points that came too late for their segment, each once."""
    return spark.read.schema(SEGMENT_POINT).parquet(f"{output}/late_points").dropDuplicates(["seq"])


def first_point_sample_stream(lines: DataFrame, output: str, checkpoint: str,
                              trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC",
                              delay: str = WATERMARK_DELAY, window: str = "1 minute",
                              fence: Fence = CITY_FENCE) -> StreamingQuery:
    """Earliest city-fence point per (cell, taxi, minute), emitted once the minute closes."""
    pts = _watermarked_points(lines, tz, delay).filter(_guarded(fence))
    best = F.min_by(F.struct("seq", "lon", "lat", "utc"), F.struct("utc", "seq")).alias("_b")
    agg = pts.groupBy(F.window("event_time", window).alias("w"), "cell_id", "taxi_id").agg(best)
    rows = agg.select(
        F.concat(F.col("cell_id"), format_millis(F.unix_millis(F.col("w.start")), MINUTE_FORMAT)).alias("row_key"),
        "taxi_id", F.col("_b.seq").alias("seq"),
        F.concat(format_millis(F.col("_b.utc"), DAY_FORMAT), F.lit("-"), F.col("taxi_id")).alias("traj_id"),
        F.col("_b.lon").alias("lon"), F.col("_b.lat").alias("lat"), F.col("_b.utc").alias("utc"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{output}/first_point_sample", batch_id)
    return _start(rows, sink, checkpoint, trigger)


def watermark_progress(lines: DataFrame, output: str, checkpoint: str,
                       trigger: str | None = DEFAULT_TRIGGER, tz: str = "UTC") -> StreamingQuery:
    """Per micro-batch: lines, parsed lines and the greatest valid event time seen in it."""
    parsed = parse_lines(lines, tz)

    def sink(batch: DataFrame, batch_id: int) -> None:
        stats = batch.agg(F.count(F.lit(1)).alias("n_lines"),
                          F.count("utc").alias("n_timed"),
                          F.max(F.when(F.col("reject_reason").isNull(), F.col("utc"))).alias("max_utc"))
        _write_batch(stats.withColumn("batch", F.lit(batch_id).cast("long")), f"{output}/progress", batch_id)
    return _start(parsed, sink, checkpoint, trigger)


def end_marker_line(seq: int = -1) -> str:
    """A valid line far in the future and outside every fence.

    Appended once a finite input is exhausted, it moves the watermark past
    every open window, so windowed streams emit their last windows.
    """
    return f"end-of-input,9999-12-31 23:59:59,0,0,0,0,0,{seq}"


def read_stream_table(spark: SparkSession, spec: tb.TableSpec, path: str) -> DataFrame:
    """A table written by micro-batches, each key resolved to its greatest ``seq``."""
    return tb.read_table(spark, spec, path, resolve=True)


def compact_stream_table(spark: SparkSession, spec: tb.TableSpec, source: str, target: str) -> DataFrame:
    """Fold the micro-batch folders of a streamed table into a new table with one row per key.

    The source stays as it is and its stream may run on; the new table holds what was stored
    when the compaction began. Readers then need no ``resolve``.
    """
    tb.write_table(read_stream_table(spark, spec, source), spec, target, mode="errorifexists")
    return tb.read_table(spark, spec, target)


STREAMS = {
    "lines": store_lines,
    "point_archive": point_archive_stream,
    "segment": segment_stream,
    "occupancy_change": occupancy_change_stream,
    "daily_trajectory": daily_trajectory_stream,
    "cell_minute_index": cell_minute_index_stream,
    "point_document": point_document_stream,
    "first_point_sample": first_point_sample_stream,
    "fleet_status": fleet_status_stream,
    "watermark": watermark_progress,
    "quarantine": quarantine_stream,
}

WINDOWED = {"segment", "first_point_sample"}
FENCED = {*STREAMS} - {"lines", "watermark", "quarantine"}

# Jobs whose output holds only points; their rejects come from a companion query.
WITH_QUARANTINE = {"occupancy_change"}


def main(argv: list[str] | None = None) -> None:
    """Start one streaming job and wait for it::

        python -m cabtrail.streaming.jobs segment --kafka broker:9092 --topic taxi \\
            --output /data/out --checkpoint /data/out/_checkpoint
    """
    import argparse

    from cabtrail.session import build_session

    parser = argparse.ArgumentParser(description="Run one streaming job over the position topic.")
    parser.add_argument("job", choices=sorted(STREAMS))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the topic")
    source.add_argument("--folder", help="folder where stored topic files arrive")
    parser.add_argument("--topic", default="taxi")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True, help="shared folder for offsets and state")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER, help='e.g. "10 seconds"')
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--max-files-per-trigger", type=int, default=100)
    parser.add_argument("--max-offsets-per-trigger", type=int, default=MAX_OFFSETS_PER_TRIGGER)
    parser.add_argument("--fence", type=Fence.parse, help="min_lon,max_lon,min_lat,max_lat, bounds included")
    parser.add_argument("--delay", default=WATERMARK_DELAY, help="how late lines of windowed jobs may come")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.kafka:
        lines = stream_kafka_lines(spark, args.kafka, args.topic, args.max_offsets_per_trigger)
    else:
        lines = stream_topic_files(spark, args.folder, max_files_per_trigger=args.max_files_per_trigger,
                                   recursive=True)
    trigger = None if args.once else args.trigger
    options = {"delay": args.delay} if args.job in WINDOWED else {}
    if args.fence and args.job in FENCED:
        options["fence"] = args.fence
    queries = [STREAMS[args.job](lines, args.output, args.checkpoint, trigger=trigger, **options)]
    if args.job in WITH_QUARANTINE:
        queries.append(quarantine_stream(lines, args.output, f"{args.checkpoint}/_quarantine",
                                         trigger=trigger))
    for query in queries:
        query.awaitTermination()
    if args.job == "segment":
        print(f"segment: {late_points(spark, args.output).count()} points came too late, see {args.output}/late_points")


if __name__ == "__main__":
    main()
