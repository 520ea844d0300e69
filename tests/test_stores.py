"""Backfill, restored archives, store cells, place lookups and window lengths, by their laws."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from cabtrail.functions.geohash import covering_cells, with_geohash
from cabtrail.operators.audit import late_point_audit
from cabtrail.operators.fences import Fence
from cabtrail.operators.occupancy import trip_flows
from cabtrail.operators.segments import segment_summary
from cabtrail.plans import catalog as q
from cabtrail.plans import stores
from cabtrail.schemas import POINT_ARCHIVE, SEGMENT_ARCHIVE, STORED_POINT
from cabtrail.sinks.versioned import read_versioned
from cabtrail.sources.lines import drop_redelivered, kafka_to_lines, read_topic_table
from tests.helpers import norm, spark_rows


def test_backfill_gives_the_tables_of_the_whole_feed(spark, small_dir, tmp_path):
    path, root = q.lines_path(small_dir), str(tmp_path / "tables")
    stores.merge_lines(spark, read_topic_table(spark, path).filter("kafka_partition <> 7"), root, "first")
    gap = spark_rows(stores.stored_points(spark, root))
    for run in ("replay", "again"):
        stores.merge_lines(spark, stores.topic_range(spark, path, 7), root, run)
        whole = {"point": q.point_table, "segment": q.segment_table, "cell_minute": q.cell_minute_table, "day": q.daily_trajectory_table}
        for name, build in whole.items():
            assert spark_rows(read_versioned(spark, stores.TABLES[name], f"{root}/{name}")) == spark_rows(build(spark, small_dir)), name
    assert len(gap) < stores.stored_points(spark, root).count()


def test_a_range_of_offsets_includes_both_ends(spark, small_dir):
    offsets = [r.kafka_offset for r in stores.topic_range(spark, q.lines_path(small_dir), 3, 5, 9).collect()]
    assert set(offsets) == {5, 6, 7, 8, 9}


def test_messages_with_one_timestamp_all_stay(spark):
    # Made-up Kafka records: one partition, one timestamp.
    raw = spark.range(10_000).select(F.lit("same text").cast("binary").alias("value"), F.lit(2000).alias("partition"), F.col("id").alias("offset"),
                                     F.lit(datetime.datetime(2026, 3, 2)).alias("timestamp"))
    lines = drop_redelivered(kafka_to_lines(raw))
    assert lines.count() == lines.select("seq").distinct().count() == 10_000 and lines.filter("seq <= 0").count() == 0


def restored(flat, nested):
    """Plain Python: one entry per distinct point, from rows of (point, taxi, written_at)."""
    found, rejects = {}, 0
    for source, rows in (("flat", flat), ("nested", nested)):
        for p, taxi, written in rows:
            utc, rest = p and p["utc"], p and [p[c] for c in ("direction", "speed", "passenger")]
            if p and not utc:
                rest = [v or None for v in rest]
                try:
                    time = datetime.datetime.strptime(p["time"] or "", "%Y-%m-%d %H:%M:%S")
                    utc = int(time.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000) if len(p["time"]) == 19 else None
                except ValueError:
                    utc = None
            lon, lat = (p["lon"], p["lat"]) if p else (None, None)
            if utc is None or lon is None or lat is None or not (abs(lon) <= 180 and abs(lat) <= 90) or lon == lat == 0:
                rejects += 1
                continue
            entry = found.setdefault(tuple(map(norm, (taxi, utc, lon, lat, *rest))), [written, False, False])
            entry[0] = max(entry[0], written)
            entry[1 if source == "flat" else 2] = True
    return found, rejects


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_archives_are_restored_point_by_point(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    points = spark.read.schema(POINT_ARCHIVE).parquet(q.point_archive_path(folder))
    segments = spark.read.schema(SEGMENT_ARCHIVE).parquet(q.segment_archive_path(folder))
    # Made-up records: half-filled ones, one without a place, a missing element.
    at = datetime.datetime(2026, 3, 3)
    bad = [("T", "2026-03-02 08:00:00", 114.4, 30.5, 0.0, 0.0, 0, 0, None), ("T", "N/A", 114.4, 30.5, 0.0, 5.0, 0, None, "x"),
           ("T", "2026-03-02 08:00:00", 0.0, 0.0, 1.0, 1.0, 1, 5, "x"), ("T", None, math.nan, 30.5, 1.0, 1.0, 1, 5, "x")]
    points = points.union(spark.createDataFrame([(*b, 1, at) for b in bad], POINT_ARCHIVE))
    segments = segments.union(spark.createDataFrame([("c", "T2", [*bad, None], 1, at)], SEGMENT_ARCHIVE))
    got = stores.restore_archives(spark, points, segments, str(tmp_path / "out"))
    want, rejects = restored([(r, r["taxi_id"], r["written_at"]) for r in points.collect()],
                             [(p, r["taxi_id"], r["written_at"]) for r in segments.collect() for p in r["points"] or []])
    rows = {tuple(map(norm, r[:7])): [r.last_written_at, r.in_points, r.in_segments] for r in got.collect()}
    assert rows == want and got.count() == len(want)
    assert spark.read.parquet(str(tmp_path / "out" / "rejects")).count() == rejects
    assert got.join(with_geohash(got.select("lat", "lon").distinct(), "cell", 4), ["lat", "lon"]).filter("cell <> cell_id").count() == 0
    assert len(STORED_POINT) == len(bad[0])


def test_store_cells_are_in_key_order_and_unique(spark, small_dir):
    cells = q.store_load_job(spark, small_dir)
    assert cells.select("table_name", "row_key", "qualifier").distinct().count() == cells.count()
    assert cells.groupBy("table_name").count().collect() and {r.table_name: r["count"] for r in cells.groupBy("table_name").count().collect()} == {
        "taxiTable": q.point_table(spark, small_dir).count(), "segmentTable": q.segment_table(spark, small_dir).count()}
    ranges = sorted((r.name, r.first, r.last) for r in cells.groupBy(F.input_file_name().alias("file"), F.col("table_name").alias("name"))
                    .agg(F.min("row_key").alias("first"), F.max("row_key").alias("last")).collect())
    assert all(a[2] <= b[1] for a, b in zip(ranges, ranges[1:]) if a[0] == b[0])


@pytest.mark.parametrize("area", [Fence(114.35, 114.38, 30.51, 30.6, False), Fence(110, 118, 28, 33, False), Fence(-180, 180, -90, 90, False)])
def test_lookups_equal_a_scan(spark, small_dir, tmp_path, area):
    path = str(tmp_path / "places")
    stores.write_place_store(q.ingest_points_query(spark, small_dir), path)
    start, middle, end = q.EVENING[0], q.EVENING[0] + 1_234_567, q.EVENING[1]
    found = stores.look_up(spark, path, area, start, end)
    scan = spark.read.parquet(path).filter((F.col("utc") >= start) & (F.col("utc") < end) & area.contains()).select(found.columns)
    assert spark_rows(found) == spark_rows(scan) and scan.count() > 0
    assert spark_rows(found) == sorted(spark_rows(stores.look_up(spark, path, area, start, middle)) + spark_rows(stores.look_up(spark, path, area, middle, end)))


def test_covering_cells_hold_every_point_of_the_area(spark):
    corners = [(114.351, 30.5184), (114.3757, 30.9), (114.36, 30.7)]
    cells = covering_cells(114.351, 114.3757, 30.5184, 30.9)
    assert 1 < len(cells) <= 64
    for r in with_geohash(spark.createDataFrame(corners, "lon double, lat double"), "cell", 8).collect():
        assert any(r.cell.startswith(c) for c in cells)


def test_window_lengths_agree_with_segments_and_late_points(spark, small_dir):
    points = q._points(spark, small_dir)
    fenced = q._open_points(spark, small_dir)
    for row in q.segment_window_report(spark, small_dir).collect():
        size = row.window_minutes * 60_000
        sizes = [r.n_points for r in segment_summary(fenced, size).collect()]
        windows = fenced.groupBy(F.floor(F.col("utc") / size)).count().agg(F.max("count")).first()[0]
        late = late_point_audit(points, window_ms=size, seq_unit=100).count()
        assert tuple(row)[1:] == (len(sizes), max(sizes), windows, late), row
    empty = spark.createDataFrame([], points.schema)
    from cabtrail.operators.closing import segment_window_report
    assert sorted(map(tuple, segment_window_report(empty, empty, (5, 30)).collect())) == [(5, 0, 0, 0, 0), (30, 0, 0, 0, 0)]


def test_trip_flows_roll_up(spark, small_dir):
    trips = q.occupied_trips(spark, small_dir)
    flows = q.trip_flow_job(spark, small_dir)
    assert flows.agg(F.sum("n_trips")).first()[0] == trips.count()
    rolled = flows.groupBy(F.substring("from_cell", 1, 4), F.substring("to_cell", 1, 4), "hour").agg(F.sum("n_trips"))
    assert spark_rows(rolled) == spark_rows(trip_flows(trips, 4).drop("mean_minutes"))
    # Made-up trips: the hour is that of the start, and a single point lasts no time.
    rows = [("A", 1_704_106_740_000, 1_704_106_860_000), ("B", 1_704_106_740_000, 1_704_106_740_000)]
    made = spark.createDataFrame(rows, "taxi_id string, start_utc long, end_utc long").selectExpr("*", "30.5 start_lat", "114.4 start_lon", "30.5 end_lat", "114.4 end_lon")
    flow, = trip_flows(made.withColumns({c: F.col(c).cast("double") for c in ("start_lat", "start_lon", "end_lat", "end_lon")})).collect()
    assert (flow.hour, flow.n_trips, flow.mean_minutes) == ("2024010110", 2, 1.0)


def test_stored_points_read_only_their_own_fields(spark, small_dir, tmp_path):
    root = str(tmp_path / "tables")
    for partition in (7, 8):
        stores.merge_lines(spark, stores.topic_range(spark, q.lines_path(small_dir), partition), root, f"run{partition}")
    plan = stores.stored_points(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "line#" in step and "Relation" not in step]
    assert "array_distinct" not in plan  # compares every point of a segment with all others
