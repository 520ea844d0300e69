"""Streams cut at different places and resumed, against plain loops over the messages."""

import string

import pytest
from pyspark.sql import functions as F

from cabtrail.functions.timekeys import HALF_HOUR_MS
from cabtrail.operators.fences import CITY_FENCE, OPEN_FENCE
from cabtrail.operators.ingest import ingest_points_with_cell
from cabtrail.schemas import GPS_LINES
from cabtrail.sinks import tables as tb
from cabtrail.sinks.versioned import read_versioned
from cabtrail.streaming import jobs as sj
from cabtrail.streaming import lossless
from cabtrail.streaming.catalog import run_to_end
from cabtrail.streaming.sources import stream_topic_files


def inside(p, f):
    if f.inclusive:
        return f.min_lon <= p.lon <= f.max_lon and f.min_lat <= p.lat <= f.max_lat
    return f.min_lon < p.lon < f.max_lon and f.min_lat < p.lat < f.max_lat


def parsed(spark, lines):
    """Points in order of arrival, each once, and the partition of every message."""
    where = {r.seq: r.kafka_partition for r in lines.select("seq", "kafka_partition").collect()}
    return sorted({p.seq: p for p in ingest_points_with_cell(lines).collect()}.values(), key=lambda p: p.seq), where


def expected(points, where, partitions):
    progress, places = {}, {}
    for p in points:
        end = p.utc - p.utc % HALF_HOUR_MS + HALF_HOUR_MS
        if inside(p, OPEN_FENCE):
            late = len(progress) == partitions and end <= min(progress.values()) - 120_000
            if not late:
                segment = end, p.cell_id, p.taxi_id
                places[segment] = places.get(segment, 0) + 1
            yield p.seq, late, None if late else places[segment]
        progress[where[p.seq]] = max(p.utc, progress.get(where[p.seq], p.utc))


def run(spark, lines, feed, root, cuts, start, **options):
    """Feed the lines in files cut at some arrival numbers, with a stop after the first half of them."""
    edges = [-1, *cuts, 1 << 62]
    for n, (low, high) in enumerate(zip(edges, edges[1:])):
        lines.filter((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.parquet(f"{feed}/part_{n:03d}")
        if n in (len(cuts) // 2, len(cuts)):
            columns = ("seq", "value", "kafka_partition")
            run_to_end(start, stream_topic_files(spark, feed, max_files_per_trigger=1, recursive=True, columns=columns), root, **options)


@pytest.mark.parametrize("cuts", [[], [700, 701, 1500, 2000]])
def test_points_are_late_only_behind_the_slowest_partition(spark, small_dir, tmp_path, cuts):
    lines = spark.read.schema(GPS_LINES).parquet(f"{small_dir}/gps_lines.parquet")
    lines = lines.withColumn("kafka_partition", F.col("kafka_partition") % 3)  # fewer partitions, so that some windows close early
    root = str(tmp_path / "out")
    run(spark, lines, str(tmp_path / "feed"), root, cuts, lossless.lossless_segment_stream, partitions=3)
    lossless.close_open_windows(spark, root)
    got = lossless.segment_and_late_points(spark, root).collect()
    points, where = parsed(spark, lines)
    want = {seq: (late, pos) for seq, late, pos in expected(points, where, 3)}
    assert len(got) == len(want) and {r.seq: (r.late, r.pos) for r in got} == want
    assert any(late for late, _ in want.values())
    segments = spark.read.schema(lossless.SEGMENTS).parquet(f"{root}/segments")
    assert segments.count() == segments.select("code", "taxi_id").distinct().count()


@pytest.mark.parametrize("cuts", [[], [300, 900, 2100]])
def test_fleet_status_is_the_latest_point_of_each_vehicle(spark, small_dir, tmp_path, cuts):
    lines, root = spark.read.schema(GPS_LINES).parquet(f"{small_dir}/gps_lines.parquet"), str(tmp_path / "out")
    run(spark, lines, str(tmp_path / "feed"), root, cuts, sj.fleet_status_stream, compact_every=2)
    want = {}
    capitals = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
    for p in parsed(spark, lines)[0]:
        if inside(p, CITY_FENCE):
            vehicle = p.taxi_id.replace("\ufeff", "").strip(" ").translate(capitals)
            want[vehicle] = max(want.get(vehicle, (0, 0)), (p.utc, p.seq))
    got = read_versioned(spark, tb.FLEET_STATUS, f"{root}/fleet_status").collect()
    assert len(got) == len(want) and {r.vehicle_id: (r.utc, r.seq) for r in got} == want
