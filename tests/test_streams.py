"""Streams over files fed in arrival order: equal to batch, safe to stop and resume."""

from pyspark.sql import functions as F

from cabtrail.plans import catalog
from cabtrail.schemas import GPS_LINES
from cabtrail.sinks import tables as tb
from cabtrail.streaming import jobs as sj
from cabtrail.streaming.catalog import run_to_end, run_windowed_to_end
from cabtrail.streaming.sources import stream_topic_files
from tests.helpers import duck_connection, duck_rows, spark_rows

# Changes in arrival order: per taxi, seq order, fenced points only.
ARRIVAL_ORDER_CHANGES_SQL = """
WITH pts AS ({points}),
d AS (SELECT seq, taxi_id, utc, lat, lon,
  (passenger - coalesce(lag(passenger) OVER (PARTITION BY taxi_id ORDER BY seq), 0))::INTEGER AS delta
  FROM pts)
SELECT * FROM d WHERE delta <> 0"""


def _feed(spark, data_dir, folder, n):
    lines = spark.read.schema(GPS_LINES).parquet(f"{data_dir}/gps_lines.parquet")
    hi = lines.agg(F.max("seq")).collect()[0][0] + 1
    for i in range(n):
        part = lines.filter((F.col("seq") >= i * hi // n) & (F.col("seq") < (i + 1) * hi // n))
        part.coalesce(1).write.parquet(f"{folder}/part_{i:03d}")


def test_point_table_stream_with_restart(spark, small_dir, tmp_path):
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    _feed(spark, small_dir, feed, 4)
    first = stream_topic_files(spark, feed, max_files_per_trigger=1, recursive=True)
    run_to_end(sj.point_archive_stream, first, root)
    # Stop, add more arrivals (a replay of the first part included), resume from the checkpoint.
    spark.read.parquet(f"{feed}/part_000").write.parquet(f"{feed}/part_900")
    again = stream_topic_files(spark, feed, max_files_per_trigger=1, recursive=True)
    run_to_end(sj.point_archive_stream, again, root)
    got = sj.read_stream_table(spark, tb.POINT_TABLE, f"{root}/point_table")
    assert spark_rows(got) == spark_rows(catalog.point_table(spark, small_dir))


def test_occupancy_stream_in_arrival_order(spark, small_dir, tmp_path):
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    _feed(spark, small_dir, feed, 3)
    lines = stream_topic_files(spark, feed, max_files_per_trigger=1, recursive=True)
    run_to_end(sj.occupancy_change_stream, lines, root)
    got = spark.read.parquet(f"{root}/changes").select("seq", "taxi_id", "utc", "lat", "lon", "delta")
    from cabtrail.plans.reference_sql import PARSED_CTE
    sql = ARRIVAL_ORDER_CHANGES_SQL.format(points="SELECT * FROM closed_points")
    sql = f"WITH {PARSED_CTE},\n" + sql.strip()[len("WITH "):]
    assert spark_rows(got) == duck_rows(duck_connection(small_dir), sql)


def test_occupancy_stream_resumes_with_last_values(spark, tmp_path):
    """Made-up lines of one taxi: its passenger flag carries over micro-batches and a restart."""
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    flags = [1, 1, 0, 0, 0, 1, 1, 1, 0]
    lines = [(i, f"T1,2024-01-01 08:00:{i:02d},114.36,30.53,90,30,{flag},x") for i, flag in enumerate(flags)]
    for part in range(3):
        rows = spark.createDataFrame(lines[3 * part:3 * part + 3], "seq long, value string").withColumn("broker_time", F.current_timestamp())
        rows.coalesce(1).write.parquet(f"{feed}/part_{part}")
        if part:  # part 0 and 1 are two micro-batches of one run, part 2 comes after a restart
            run_to_end(sj.occupancy_change_stream, stream_topic_files(spark, feed, max_files_per_trigger=1, recursive=True), root)
    got = spark.read.parquet(f"{root}/changes").select("seq", "delta").collect()
    assert sorted(map(tuple, got)) == [(0, 1), (2, -1), (5, 1), (8, -1)]


def _one_line_batches(spark, feed, times, start=0):
    """Made-up lines of one taxi, each a file of its own."""
    for i, time in enumerate(times, start):
        row = spark.createDataFrame([(i, f"T1,2024-01-01 {time},114.36,30.53,90,30,1,x")], "seq long, value string")
        row.withColumn("broker_time", F.current_timestamp()).coalesce(1).write.parquet(f"{feed}/part_{i}")


def test_every_late_point_is_kept_and_counted(spark, tmp_path, capsys):
    """After a jump of two hours come three more lines of the first half hour."""
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    _one_line_batches(spark, feed, ["08:00:00", "10:00:00", "08:00:01", "08:00:02", "08:00:03"])
    sj.main(["segment", "--folder", feed, "--output", root, "--checkpoint", f"{root}/_ck", "--once", "--max-files-per-trigger", "1"])
    assert sorted(r.seq for r in sj.late_points(spark, root).collect()) == [2, 3, 4]
    assert "3 points came too late" in capsys.readouterr().out
    segment, = tb.read_table(spark, tb.SEGMENT_TABLE, f"{root}/segment_table").collect()
    assert [p.seq for p in segment.points] == [0]


def test_watermark_edges(spark, tmp_path):
    """A window closes when the watermark, 120 s behind, reaches its end; one second before, it is open."""
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    _one_line_batches(spark, feed, ["08:29:59", "08:31:59", "08:00:00", "08:32:00", "08:29:58"])
    run_to_end(sj.segment_stream, stream_topic_files(spark, feed, max_files_per_trigger=1, recursive=True), root)
    segment, = tb.read_table(spark, tb.SEGMENT_TABLE, f"{root}/segment_table").collect()
    assert [p.seq for p in segment.points] == [2, 0]
    assert [r.seq for r in sj.late_points(spark, root).collect()] == [4]


def test_segment_stream_that_stops_and_resumes(spark, small_dir, tmp_path):
    """A stop between micro-batches changes no row, and every fenced point is in a segment or among the late ones."""
    feed, results = str(tmp_path / "feed"), []
    _feed(spark, small_dir, feed, 4)
    spark.createDataFrame([(-1, sj.end_marker_line())], "seq long, value string").coalesce(1).write.parquet(f"{feed}/part_end")
    for name, stops in (("through", ["part_*"]), ("stopped", ["part_00[01]", "part_*"])):
        root = str(tmp_path / name)
        for pattern in stops:
            run_to_end(sj.segment_stream, stream_topic_files(spark, f"{feed}/{pattern}", max_files_per_trigger=1), root, preview_rows=0)
        segments = tb.read_table(spark, tb.SEGMENT_TABLE, f"{root}/segment_table")
        results.append((spark_rows(segments), spark_rows(sj.late_points(spark, root))))
        kept = [r.seq for r in segments.select(F.explode("points.seq").alias("seq")).collect()]
        late = [r.seq for r in sj.late_points(spark, root).collect()]
        every = catalog.segment_table(spark, small_dir).select(F.explode("points.seq").alias("seq"))
        assert sorted(kept + late) == sorted(r.seq for r in every.collect())
    assert results[0] == results[1]


def test_segment_stream_single_batch_equals_table(spark, small_dir, tmp_path):
    root = str(tmp_path / "seg")
    run_windowed_to_end(spark, sj.segment_stream, small_dir, root)
    got = tb.read_table(spark, tb.SEGMENT_TABLE, f"{root}/segment_table")
    assert spark_rows(got) == spark_rows(catalog.segment_table(spark, small_dir))


def test_segment_stream_keeps_outside_lines_in_watermark(spark, tmp_path):
    """A line outside the fence must still move the watermark and close the window."""
    feed, root = tmp_path / "feed", str(tmp_path / "out")
    rows = [(1, "T1,2024-01-01 08:00:00,114.36,30.53,90,30,1,x"),
            (2, "T2,2024-01-01 09:00:00,100.0,10.0,90,30,1,x")]     # outside the fence
    df = spark.createDataFrame(rows, "seq long, value string").select(
        "seq", F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
        F.lit(None).cast("string").alias("msg_key"), "value",
        F.lit("2024-01-01 09:00:00").cast("timestamp").alias("broker_time"))
    df.coalesce(1).write.parquet(str(feed / "a"))
    lines = stream_topic_files(spark, str(feed), recursive=True)
    run_to_end(sj.segment_stream, lines, root)
    got = spark.read.parquet(f"{root}/segment_table").collect()
    assert [r.code for r in got] == ["20240101080000wt3m"]


def test_arrival_order_batch_equals_stream(spark, small_dir, tmp_path):
    from cabtrail.operators.occupancy import ARRIVAL_ORDER, occupancy_changes
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    _feed(spark, small_dir, feed, 2)
    run_to_end(sj.occupancy_change_stream, stream_topic_files(spark, feed, max_files_per_trigger=1,
                                                              recursive=True), root)
    stream = spark.read.parquet(f"{root}/changes").select("seq", "taxi_id", "utc", "lat", "lon", "delta")
    batch = occupancy_changes(catalog._closed_points(spark, small_dir), order=ARRIVAL_ORDER, seq_unit=50)
    assert spark_rows(stream) == spark_rows(batch)


def test_command_line_runs_a_stream(spark, small_dir, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _feed(spark, small_dir, feed, 2)
    sj.main(["cell_minute_index", "--folder", feed, "--output", out, "--checkpoint", f"{out}/_ck", "--once"])
    got = sj.read_stream_table(spark, tb.CELL_MINUTE_TABLE, f"{out}/cell_minute_table")
    assert spark_rows(got) == spark_rows(catalog.cell_minute_table(spark, small_dir))
    compacted = sj.compact_stream_table(spark, tb.CELL_MINUTE_TABLE, f"{out}/cell_minute_table", f"{out}/compacted")
    assert spark_rows(compacted) == spark_rows(got)


def test_streams_quarantine_bad_lines(spark, small_dir):
    import glob
    import os

    from cabtrail.session import shared_dir
    from cabtrail.streaming import catalog as sq
    expected = spark_rows(catalog.ingest_rejects_query(spark, small_dir))
    for name in ("segment_stream", "occupancy_change_stream", "point_document_stream"):
        getattr(sq, name)(spark, small_dir)
        roots = sorted(glob.glob(f"{shared_dir(spark)}/{name}-*"), key=os.path.getmtime)
        got = spark.read.parquet(f"{roots[-1]}/rejects").select("seq", "value", "reject_reason").dropDuplicates(["seq"])
        assert spark_rows(got) == expected, name
