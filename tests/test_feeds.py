"""Feeds stored in parts, delivered twice, or read from a broker; parameters other than the defaults."""

from pyspark.sql import functions as F

from cabtrail.operators.ingest import ingest_points, ingest_rejects
from cabtrail.operators.legacy import legacy_parse
from cabtrail.operators.sampling import first_per_window
from cabtrail.plans import catalog
from cabtrail.plans.jobs import segment_job
from cabtrail.schemas import GPS_LINES
from cabtrail.sinks.documents import read_documents
from cabtrail.sources.lines import kafka_to_lines
from cabtrail.streaming import catalog as sq
from cabtrail.streaming import jobs as sj
from cabtrail.streaming.sources import stream_topic_files
from tests.helpers import spark_rows

LINE = "T1,2026-03-02 08:00:00,114.36,30.53,90,30,1,x"


def test_two_fleets_of_one_day_lose_no_message(spark, small_dir, tmp_path):
    """The second fleet's messages come hours behind the latest broker time of the first."""
    feed = spark.read.schema(GPS_LINES).parquet(f"{small_dir}/gps_lines.parquet")
    shift = feed.agg(F.max("seq")).first()[0] + 1
    other = feed.withColumn("seq", F.col("seq") + shift)
    middle = shift // 2
    for i, part in enumerate((feed.filter(F.col("seq") < middle), feed.filter(F.col("seq") >= middle), other)):
        part.coalesce(1).write.parquet(f"{tmp_path}/feed/part_{i}")
    lines = lambda: stream_topic_files(spark, f"{tmp_path}/feed", max_files_per_trigger=1, recursive=True)
    sq.run_to_end(sj.store_lines, lines(), f"{tmp_path}/lines")
    stored = spark.read.parquet(f"{tmp_path}/lines/lines").select("seq", "value").dropDuplicates(["seq"])
    assert stored.count() == 2 * feed.select("seq").distinct().count()
    sq.run_to_end(sj.point_document_stream, lines(), f"{tmp_path}/documents")
    assert read_documents(spark, f"{tmp_path}/documents/documents").count() == 2 * catalog.point_documents(spark, small_dir).count()


def test_streams_read_a_feed_of_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/gps_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/gps_lines.parquet")
    for query in (sq.stream_lines, sq.point_archive_stream):
        assert spark_rows(query(spark, str(tmp_path))) == spark_rows(query(spark, small_dir))


def test_broker_messages_are_numbered_by_arrival(spark):
    # Made-up broker records: partition 0 has the later message.
    rows = [(11, 5, b"early", "2026-03-02 08:00:00"), (0, 9, b"late", "2026-03-02 08:00:01")]
    raw = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp string").withColumn(
        "timestamp", F.col("timestamp").cast("timestamp"))
    assert [r.value for r in kafka_to_lines(raw).orderBy("seq").collect()] == ["early", "late"]


def test_commas_before_a_line_break_are_tokens(spark):
    lines = spark.createDataFrame([(1, LINE + ",\n"), (2, LINE + ",\r\n"), (3, LINE + ",,")], "seq long, value string")
    assert [r.seq for r in ingest_points(lines).collect()] == [3]
    assert {r.seq for r in ingest_rejects(lines).collect()} == {1, 2}


def test_no_time_stops_the_lenient_parser(spark):
    times = ["2026-99999999999-02 08:00:00", "2026-03-02 9999999999999999:00:00", " 2026-03-02 08:00:00", "2026-03-02 08:00:99999999999999999999"]
    lines = spark.createDataFrame([(i, LINE.replace("2026-03-02 08:00:00", t)) for i, t in enumerate(times)], "seq long, value string")
    assert [r.utc for r in legacy_parse(lines).orderBy("seq").collect()] == [0, 0, 1772438400000, 0]
    assert legacy_parse(lines, "Asia/Shanghai").count() == 4


def test_window_key_and_label_zone(spark, small_dir):
    points = catalog._closed_points(spark, small_dir)
    by_cell = first_per_window(points, key=("cell_id",))
    assert by_cell.count() == by_cell.select("row_key").distinct().count() < first_per_window(points).count()
    east = catalog.with_time_buckets(spark, small_dir, tz="Asia/Shanghai").alias("e")
    both = east.join(catalog.with_time_buckets(spark, small_dir).alias("u"), "seq")
    assert both.filter("e.utc > 0 and e.second_label <= u.second_label").count() == 0


def test_a_repeated_append_changes_no_segment(spark, small_dir, tmp_path):
    path = f"{small_dir}/gps_lines.parquet"
    first = spark_rows(segment_job(spark, path, str(tmp_path), "append", preview_rows=0))
    assert spark_rows(segment_job(spark, path, str(tmp_path), "append", preview_rows=0)) == first
