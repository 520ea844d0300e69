"""Named queries over a data folder holding ``gps_lines``, ``point_archive`` and
``segment_archive`` Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; queries
that store something write under a fresh folder of the session's shared
folder and return what was stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.geohash import with_geohash
from cabtrail.functions.timekeys import (DAY_FORMAT, HALF_HOUR_MS, MINUTE_FORMAT, SECOND_FORMAT,
                                         big_endian_long, day_key, minute_key,
                                         segment_code, taxi_time_qualifier, time_label)
from cabtrail.operators import audit
from cabtrail.operators.closing import segment_window_report as window_report_of
from cabtrail.operators.fences import OPEN_FENCE, Fence, geofence_closed, geofence_open, moving_points
from cabtrail.operators.ingest import (FINE_PRECISION, accepted, ingest_points, ingest_points_with_cell,
                                       ingest_rejects, line_quality_report, parse_lines, with_event_time)
from cabtrail.operators.legacy import legacy_parse as legacy_parse_lines
from cabtrail.operators.occupancy import (occupancy_changes as changes_of, occupancy_delta as delta_of,
                                          occupied_trips as trips_of,
                                          pickup_dropoff_by_cell_hour as by_cell_hour)
from cabtrail.operators.sampling import first_per_key as first_of_key
from cabtrail.operators.sampling import first_per_window as first_of_window
from cabtrail.operators.sampling import simple_points as slim_points
from cabtrail.operators.segments import segment_points, segment_rows, speed_profile
from cabtrail.operators.segments import segment_summary as summary_of
from cabtrail.operators.segments import segment_wide_rows as wide_rows_of
from cabtrail.operators.versions import (archive_occupancy_changes as archive_changes_of,
                                         latest_point_versions,
                                         latest_segment_writes)
from cabtrail.operators.versions import daily_trajectories as trajectories_of
from cabtrail.plans import jobs, stores
from cabtrail.session import run_dir
from cabtrail.sinks import exports
from cabtrail.sinks import tables as tb
from cabtrail.sinks.documents import documents, read_documents, write_documents
from cabtrail.sources.archives import read_point_archive, read_segment_archive
from cabtrail.sources.lines import arrival_unit, drop_redelivered, read_lines, read_topic_table


def lines_path(data_dir: str) -> str:
    return f"{data_dir}/gps_lines.parquet"


def point_archive_path(data_dir: str) -> str:
    return f"{data_dir}/point_archive.parquet"


def segment_archive_path(data_dir: str) -> str:
    return f"{data_dir}/segment_archive.parquet"


# ---- building blocks over the feed -------------------------------------------------------

def _raw_lines(spark, data_dir) -> DataFrame:
    return read_lines(spark, lines_path(data_dir), dedupe=False)


def _points(spark, data_dir) -> DataFrame:
    """Points with cell, one row per seq (copies dropped after parsing)."""
    return drop_redelivered(ingest_points_with_cell(_raw_lines(spark, data_dir)))


def _open_points(spark, data_dir) -> DataFrame:
    return drop_redelivered(geofence_open(ingest_points_with_cell(_raw_lines(spark, data_dir))))


def _closed_points(spark, data_dir) -> DataFrame:
    return drop_redelivered(geofence_closed(ingest_points_with_cell(_raw_lines(spark, data_dir))))


def _segment_table_rows(spark, data_dir) -> DataFrame:
    return segment_rows(geofence_open(ingest_points_with_cell(_raw_lines(spark, data_dir))))


def _arrival_unit(spark, data_dir) -> int:
    return arrival_unit(read_topic_table(spark, lines_path(data_dir)))


# ---- reading and parsing -----------------------------------------------------------------

def read_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, lines_path(data_dir))


def ingest_points_query(spark, data_dir):
    return drop_redelivered(ingest_points(_raw_lines(spark, data_dir)))


def ingest_points_with_cell_query(spark, data_dir):
    return _points(spark, data_dir)


def ingest_rejects_query(spark, data_dir):
    return drop_redelivered(ingest_rejects(_raw_lines(spark, data_dir)))


def legacy_parse(spark, data_dir):
    return legacy_parse_lines(read_lines(spark, lines_path(data_dir)))


def line_quality_report_query(spark, data_dir):
    return line_quality_report(read_lines(spark, lines_path(data_dir)))


def with_event_time_query(spark, data_dir):
    return with_event_time(read_lines(spark, lines_path(data_dir)))


def with_time_buckets(spark, data_dir, tz="UTC"):
    pts = drop_redelivered(ingest_points(_raw_lines(spark, data_dir)))
    return pts.select("seq", "utc", time_label("utc", SECOND_FORMAT, tz).alias("second_label"),
                      time_label("utc", MINUTE_FORMAT, tz).alias("minute_label"),
                      time_label("utc", DAY_FORMAT, tz).alias("day_label"))


def with_geohash_query(spark, data_dir):
    pts = drop_redelivered(ingest_points(_raw_lines(spark, data_dir))).select("seq", "lat", "lon")
    return (with_geohash(pts, "cell8", FINE_PRECISION)
            .withColumn("cell4", F.substring("cell8", 1, 4)))


def with_storage_keys(spark, data_dir):
    pts = with_geohash(_points(spark, data_dir), "_cell8", FINE_PRECISION)
    return pts.select(
        "seq",
        F.concat("_cell8", F.col("utc").cast("string")).alias("point_key"),
        segment_code("utc", "cell_id", HALF_HOUR_MS).alias("segment_key"),
        minute_key("cell_id", "utc").alias("minute_key"),
        taxi_time_qualifier("taxi_id", "utc").alias("minute_qualifier"),
        day_key("taxi_id", "utc").alias("day_key"),
        big_endian_long("utc").alias("day_qualifier"))


# ---- filters -----------------------------------------------------------------------------

def geofence_open_query(spark, data_dir):
    return _open_points(spark, data_dir)


def geofence_closed_query(spark, data_dir):
    return _closed_points(spark, data_dir)


def moving_points_query(spark, data_dir):
    return drop_redelivered(moving_points(ingest_points_with_cell(_raw_lines(spark, data_dir))))


def simple_points_query(spark, data_dir):
    return slim_points(_closed_points(spark, data_dir))


# ---- segments ----------------------------------------------------------------------------

def segments(spark, data_dir):
    return segment_points(_open_points(spark, data_dir))


def segment_speed_profile(spark, data_dir):
    """How far and how fast did each taxi go in each segment, and which fixes jump?"""
    return speed_profile(segments(spark, data_dir))


def segment_summary(spark, data_dir):
    return summary_of(geofence_open(ingest_points_with_cell(_raw_lines(spark, data_dir))))


def segment_table(spark, data_dir):
    path = f"{run_dir(spark, 'segment_table')}/segment_table"
    tb.write_table(_segment_table_rows(spark, data_dir), tb.SEGMENT_TABLE, path)
    return tb.read_table(spark, tb.SEGMENT_TABLE, path)


def segment_wide_rows(spark, data_dir):
    return wide_rows_of(segment_table(spark, data_dir))


# ---- occupancy ---------------------------------------------------------------------------

def occupancy_delta(spark, data_dir):
    return delta_of(_closed_points(spark, data_dir))


def occupancy_changes(spark, data_dir):
    return changes_of(_closed_points(spark, data_dir))


def occupied_trips(spark, data_dir):
    return trips_of(_closed_points(spark, data_dir))


def pickup_dropoff_by_cell_hour(spark, data_dir):
    return by_cell_hour(changes_of(_closed_points(spark, data_dir), keep=("cell_id",)))


def change_documents(spark, data_dir):
    path = f"{run_dir(spark, 'change_documents')}/documents"
    write_documents(documents(changes_of(_closed_points(spark, data_dir))), path)
    return read_documents(spark, path)


def point_documents(spark, data_dir):
    path = f"{run_dir(spark, 'point_documents')}/documents"
    write_documents(documents(slim_points(_closed_points(spark, data_dir))), path)
    return read_documents(spark, path)


# ---- sampling ----------------------------------------------------------------------------

def first_per_key(spark, data_dir):
    return first_of_key(slim_points(geofence_closed(ingest_points_with_cell(_raw_lines(spark, data_dir)))))


def first_per_window(spark, data_dir):
    return first_of_window(geofence_closed(ingest_points_with_cell(_raw_lines(spark, data_dir))))


# ---- keyed tables ------------------------------------------------------------------------

def point_table(spark, data_dir):
    path = f"{run_dir(spark, 'point_table')}/point_table"
    rows = tb.point_table_rows(geofence_open(ingest_points(_raw_lines(spark, data_dir))))
    tb.write_table(rows, tb.POINT_TABLE, path)
    return tb.read_table(spark, tb.POINT_TABLE, path)


def cell_minute_table(spark, data_dir):
    path = f"{run_dir(spark, 'cell_minute_table')}/cell_minute_table"
    slim = slim_points(geofence_closed(ingest_points_with_cell(_raw_lines(spark, data_dir))),
                       keep=("taxi_id",))
    tb.write_table(tb.cell_minute_rows(slim), tb.CELL_MINUTE_TABLE, path)
    return tb.read_table(spark, tb.CELL_MINUTE_TABLE, path)


def daily_trajectory_table(spark, data_dir):
    path = f"{run_dir(spark, 'daily_trajectory_table')}/daily_trajectory_table"
    rows = tb.daily_trajectory_rows(geofence_closed(ingest_points_with_cell(_raw_lines(spark, data_dir))))
    tb.write_table(rows, tb.DAILY_TRAJECTORY_TABLE, path)
    return tb.read_table(spark, tb.DAILY_TRAJECTORY_TABLE, path)


def taxi_day_activity(spark, data_dir):
    day_table = daily_trajectory_table(spark, data_dir)
    return audit.taxi_day_activity(day_table, changes_of(_closed_points(spark, data_dir)))


# ---- exports -----------------------------------------------------------------------------

def _stored_once(rows: DataFrame, folder: str) -> DataFrame:
    """Rows that both files and a result are made from, stored so that the feed is parsed once."""
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.parquet(f"{folder}/rows")


def csv_export(spark, data_dir):
    out = run_dir(spark, "csv_export")
    lines = _stored_once(exports.csv_lines(drop_redelivered(ingest_points(_raw_lines(spark, data_dir)))), out)
    exports.write_csv_lines(lines, f"{out}/lines")
    return lines


def point_avro_export(spark, data_dir):
    out = run_dir(spark, "point_avro")
    pts = _stored_once(_points(spark, data_dir), out)
    exports.write_point_avro(pts, f"{out}/points")
    return exports.point_payloads(pts)


def simple_point_avro_export(spark, data_dir):
    out = run_dir(spark, "simple_point_avro")
    slim = _stored_once(slim_points(_closed_points(spark, data_dir)), out)
    exports.write_simple_point_avro(slim, f"{out}/points")
    return exports.simple_point_payloads(slim)


def segment_avro_export(spark, data_dir):
    out = run_dir(spark, "segment_avro")
    segs = _stored_once(segment_table(spark, data_dir), out)
    exports.write_segment_avro(segs, f"{out}/segments")
    return exports.segment_payloads(segs)


# ---- whole batch jobs --------------------------------------------------------------------

def point_archive_job(spark, data_dir):
    return jobs.point_archive_job(spark, lines_path(data_dir), run_dir(spark, "point_archive_job"))


def segment_job(spark, data_dir):
    return jobs.segment_job(spark, lines_path(data_dir), run_dir(spark, "segment_job"))


def occupancy_change_job(spark, data_dir):
    return jobs.occupancy_change_job(spark, lines_path(data_dir), run_dir(spark, "occupancy_change_job"))


def daily_trajectory_job(spark, data_dir):
    return jobs.daily_trajectory_job(spark, lines_path(data_dir), run_dir(spark, "daily_trajectory_job"))


def cell_minute_index_job(spark, data_dir):
    return jobs.cell_minute_index_job(spark, lines_path(data_dir), run_dir(spark, "cell_minute_index_job"))


def point_document_job(spark, data_dir):
    return jobs.point_document_job(spark, lines_path(data_dir), run_dir(spark, "point_document_job"))


def first_point_sample_job(spark, data_dir):
    return jobs.first_point_sample_job(spark, lines_path(data_dir), run_dir(spark, "first_point_sample_job"))


def line_validation_job(spark, data_dir):
    return jobs.line_validation_job(spark, lines_path(data_dir), run_dir(spark, "line_validation_job"))


def trip_flow_job(spark, data_dir):
    """How many occupied trips go from one district to another in each hour, and how long do they take?"""
    return jobs.trip_flow_job(spark, lines_path(data_dir), run_dir(spark, "trip_flow_job"))


def free_taxi_search_job(spark, data_dir):
    """Which free vehicles were nearest at each pickup?"""
    return jobs.free_taxi_search_job(spark, lines_path(data_dir), run_dir(spark, "free_taxi_search_job"))


def trip_time_model_job(spark, data_dir):
    """How long does each trip take, as other trips tell it?"""
    return jobs.trip_time_model_job(spark, lines_path(data_dir), run_dir(spark, "trip_time_model_job"))


def segment_thinning_job(spark, data_dir):
    """Which points of each segment tell its path?"""
    stored = jobs.segment_thinning_job(spark, lines_path(data_dir), run_dir(spark, "segment_thinning_job"))
    return stored.select("code", "taxi_id", F.explode("points").alias("p")).select(
        "code", "taxi_id", "p.pos", "p.seq", "p.utc", "p.lon", "p.lat", "p.speed", "p.passenger")


def traffic_speed_job(spark, data_dir):
    """How fast does traffic move in each small cell and half hour, against its free flow?"""
    return jobs.traffic_speed_job(spark, lines_path(data_dir), run_dir(spark, "traffic_speed_job"))


def pickup_hotspot_job(spark, data_dir):
    """Where and at which hours do pickups cluster beyond chance?"""
    return jobs.pickup_hotspot_job(spark, lines_path(data_dir), run_dir(spark, "pickup_hotspot_job"))


def store_load_job(spark, data_dir):
    """The cells of the wide-column store, as the live jobs write them, ready to load in bulk."""
    out = run_dir(spark, "store_load_job")
    points = jobs.point_archive_job(spark, lines_path(data_dir), out, preview_rows=0)
    tb.write_table(_segment_table_rows(spark, data_dir), tb.SEGMENT_TABLE, f"{out}/segment_table")
    return stores.store_cells(spark, points, tb.read_table(spark, tb.SEGMENT_TABLE, f"{out}/segment_table"), f"{out}/cells")


def archive_restore_job(spark, data_dir):
    """One clean point table from both archives, for when the topic no longer holds the messages."""
    return stores.restore_archives(spark, read_point_archive(spark, point_archive_path(data_dir)),
                                   read_segment_archive(spark, segment_archive_path(data_dir)), run_dir(spark, "archive_restore_job"))


#: An evening rush, 2026-03-02 17:00 to 19:00 UTC.
EVENING = (1_772_470_800_000, 1_772_478_000_000)


def area_lookup_job(spark, data_dir, area: Fence = OPEN_FENCE, span: tuple[int, int] = EVENING):
    """Who was in an area during a span of time?"""
    out = run_dir(spark, "area_lookup_job")
    parsed = parse_lines(_raw_lines(spark, data_dir))
    jobs.quarantine(parsed, out)
    stores.write_place_store(accepted(parsed), f"{out}/places")
    return stores.look_up(spark, f"{out}/places", area, *span)


# ---- stored versions ---------------------------------------------------------------------

def latest_per_key(spark, data_dir):
    return latest_point_versions(read_point_archive(spark, point_archive_path(data_dir)))


def point_archive_compaction(spark, data_dir):
    return jobs.compact_point_archive(spark, point_archive_path(data_dir),
                                      f"{run_dir(spark, 'point_archive_compaction')}/point_archive")


def segment_archive_compaction(spark, data_dir):
    return jobs.compact_segment_archive(spark, segment_archive_path(data_dir),
                                        f"{run_dir(spark, 'segment_archive_compaction')}/segment_archive")


def archive_occupancy_changes(spark, data_dir):
    return archive_changes_of(latest_per_key(spark, data_dir))


def daily_trajectories(spark, data_dir):
    return trajectories_of(latest_per_key(spark, data_dir))


def segment_points_exploded(spark, data_dir):
    stored = latest_segment_writes(read_segment_archive(spark, segment_archive_path(data_dir)))
    exploded = stored.select("code", "taxi_id", F.posexplode("points").alias("_i", "p"))
    return exploded.select("code", "taxi_id", (F.col("_i") + 1).cast("int").alias("pos"),
                           F.col("p.taxi_id").alias("point_taxi_id"), "p.time", "p.lon", "p.lat",
                           "p.direction", "p.speed", "p.passenger", "p.utc", "p.cell_id")


def segment_consistency_check(spark, data_dir):
    stored = latest_segment_writes(read_segment_archive(spark, segment_archive_path(data_dir)))
    report = audit.segment_consistency_check(stored)
    path = f"{run_dir(spark, 'segment_consistency_check')}/report"
    report.write.parquet(path)
    return spark.read.parquet(path)


# ---- reports -----------------------------------------------------------------------------

def arrival_disorder_report(spark, data_dir):
    return audit.arrival_disorder_report(drop_redelivered(ingest_points(_raw_lines(spark, data_dir))), _arrival_unit(spark, data_dir))


def late_point_audit(spark, data_dir):
    return audit.late_point_audit(_points(spark, data_dir), seq_unit=_arrival_unit(spark, data_dir))


def segment_window_report(spark, data_dir):
    """How many segments, how large and with how many late points, for windows of six lengths?"""
    points = _points(spark, data_dir)
    return window_report_of(points, geofence_open(points))


def cell_taxi_presence_approx(spark, data_dir):
    return audit.cell_taxi_presence_approx(_closed_points(spark, data_dir))
