"""Scans in chunks give the same rows as a whole-key scan."""

from pyspark.sql import functions as F

from cabtrail.operators import audit, occupancy
from cabtrail.operators.segments import segment_points
from cabtrail.plans import catalog as q
from cabtrail.plans.reference_sql import (ARRIVAL_DISORDER_REPORT_SQL, OCCUPANCY_DELTA_SQL,
                                          OCCUPIED_TRIPS_SQL, SEGMENTS_SQL)
from tests.helpers import duck_connection, duck_rows, spark_rows

CHUNK_SEQS = 50   # arrival numbers of a chunk, so that taxis span many; time chunks are an hour long


def test_occupancy_delta_chunked(spark, small_dir):
    pts = q._closed_points(spark, small_dir)
    got = occupancy.occupancy_delta(pts)
    assert spark_rows(got) == duck_rows(duck_connection(small_dir), OCCUPANCY_DELTA_SQL)


def test_trips_chunked(spark, small_dir):
    got = occupancy.occupied_trips(q._closed_points(spark, small_dir))
    assert spark_rows(got) == duck_rows(duck_connection(small_dir), OCCUPIED_TRIPS_SQL)


def test_segment_positions_chunked(spark, odd_dir):
    got = segment_points(q._open_points(spark, odd_dir))
    assert spark_rows(got) == duck_rows(duck_connection(odd_dir), SEGMENTS_SQL)


def test_arrival_disorder_chunked(spark, odd_dir):
    from cabtrail.operators.ingest import ingest_points
    from cabtrail.sources.lines import read_lines
    pts = ingest_points(read_lines(spark, f"{odd_dir}/gps_lines.parquet"))
    got = audit.arrival_disorder_report(pts, seq_unit=CHUNK_SEQS)
    assert spark_rows(got) == duck_rows(duck_connection(odd_dir), ARRIVAL_DISORDER_REPORT_SQL)


def test_deltas_sum_to_last_passenger(spark, small_dir):
    pts = q._closed_points(spark, small_dir)
    deltas = occupancy.occupancy_delta(pts).groupBy("taxi_id").agg(F.sum("delta").alias("s"))
    last = pts.groupBy("taxi_id").agg(F.max_by("passenger", F.struct("utc", "seq")).alias("p"))
    assert deltas.join(last, "taxi_id").filter(F.col("s") != F.col("p")).count() == 0


def test_segments_partition_their_input(spark, small_dir):
    pts = q._open_points(spark, small_dir)
    seg = segment_points(pts)
    assert seg.count() == pts.count() == seg.select("seq").distinct().count()
    summary = q.segment_summary(spark, small_dir)
    assert summary.agg(F.sum("n_points")).collect()[0][0] == pts.count()
