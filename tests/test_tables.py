"""Keyed tables: reruns change nothing, write modes, compaction."""

import pytest
from pyspark.sql import functions as F

from cabtrail.plans import jobs
from cabtrail.sinks import tables as tb
from tests.helpers import spark_rows


def test_job_rerun_changes_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path / "run")
    first = spark_rows(jobs.point_archive_job(spark, f"{small_dir}/gps_lines.parquet", out))
    second = spark_rows(jobs.point_archive_job(spark, f"{small_dir}/gps_lines.parquet", out))
    assert first == second
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == rejects.select("seq").distinct().count() > 0


def test_command_line_takes_a_fence(spark, small_dir, tmp_path):
    out = str(tmp_path / "fenced")
    jobs.main(["daily_trajectory", "--input", f"{small_dir}/gps_lines.parquet", "--output", out, "--fence", "114.2,114.3,30.5,30.6"])
    got = tb.read_table(spark, tb.DAILY_TRAJECTORY_TABLE, f"{out}/daily_trajectory_table")
    whole = jobs.daily_trajectory_job(spark, f"{small_dir}/gps_lines.parquet", str(tmp_path / "whole"))
    inside = "lon BETWEEN 114.2 AND 114.3 AND lat BETWEEN 30.5 AND 30.6"
    assert got.filter(f"NOT ({inside})").isEmpty()
    # Fixes of one taxi in the same second share a key, so the fence may let another of them win.
    assert got.count() >= whole.filter(inside).count() > 0


def test_write_modes(spark, small_dir, tmp_path):
    from cabtrail.operators.fences import geofence_open
    from cabtrail.operators.ingest import ingest_points
    from cabtrail.sources.lines import read_lines
    lines = read_lines(spark, f"{small_dir}/gps_lines.parquet", dedupe=False)
    rows_a = tb.point_table_rows(geofence_open(ingest_points(lines.filter(F.col("seq") % 2 == 0))))
    rows_b = tb.point_table_rows(geofence_open(ingest_points(lines)))
    path = str(tmp_path / "t")
    tb.write_table(rows_a, tb.POINT_TABLE, path)
    tb.write_table(rows_b, tb.POINT_TABLE, path, mode="ignore")
    assert spark_rows(tb.read_table(spark, tb.POINT_TABLE, path)) == spark_rows(rows_a.select(*tb.POINT_TABLE.columns))
    tb.write_table(rows_b, tb.POINT_TABLE, path, mode="append")
    assert spark_rows(tb.read_table(spark, tb.POINT_TABLE, path, resolve=True)) == \
        spark_rows(rows_b.select(*tb.POINT_TABLE.columns))
    tb.write_table(rows_b, tb.POINT_TABLE, path, mode="overwrite")
    assert spark_rows(tb.read_table(spark, tb.POINT_TABLE, path)) == spark_rows(rows_b.select(*tb.POINT_TABLE.columns))


def test_fail_fast_writes_nothing(spark, small_dir, tmp_path):
    out = tmp_path / "v"
    with pytest.raises(jobs.RejectedLines):
        jobs.line_validation_job(spark, f"{small_dir}/gps_lines.parquet", str(out), fail_fast=True)
    assert not out.exists()


def test_compaction_is_idempotent(spark, odd_dir, tmp_path):
    first = jobs.compact_point_archive(spark, f"{odd_dir}/point_archive.parquet", str(tmp_path / "a"))
    assert first.count() == first.select("taxi_id", "utc").distinct().count()
    first.write.parquet(str(tmp_path / "a_copy"))
    second = jobs.compact_point_archive(spark, str(tmp_path / "a_copy"), str(tmp_path / "b"))
    assert spark_rows(first) == spark_rows(second)


def test_readers_in_other_sessions_switch_to_the_compacted_archive(spark, odd_dir, tmp_path):
    from cabtrail.sinks.versioned import current, published, switch
    target, source, other = str(tmp_path / "segments"), f"{odd_dir}/segment_archive.parquet", spark.newSession()
    switch(spark, target, [source])
    before = published(other, target).count()
    compacted = spark_rows(jobs.compact_segment_archive(spark, source, target))
    assert spark_rows(published(other, target)) == compacted and len(compacted) < before
    assert spark.read.parquet(source).count() == before
    jobs.compact_segment_archive(other, current(spark, target)[1][0], target)
    assert spark_rows(published(spark, target)) == compacted


def test_daily_qualifier_order_is_time_order(spark, small_dir):
    from cabtrail.plans import catalog
    t = catalog.daily_trajectory_table(spark, small_dir)
    rows = t.select("row_key", F.hex("qualifier").alias("q"), "utc").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.row_key, []).append((r.q, r.utc))
    for pts in by_key.values():
        assert sorted(pts) == sorted(pts, key=lambda x: x[1])
