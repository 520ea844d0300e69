"""Each catalog query equals its reference SQL, on the small tables and on the odd copy."""

import pytest

from cabtrail.plans import catalog as q
from cabtrail.plans.reference_sql import REFERENCE_SQL, STREAM_REFERENCE_SQL
from cabtrail.streaming import catalog as sq
from tests.helpers import duck_connection, duck_rows, spark_rows

QUERIES = {
    "read_lines": q.read_lines_query, "ingest_points": q.ingest_points_query,
    "ingest_points_with_cell": q.ingest_points_with_cell_query, "ingest_rejects": q.ingest_rejects_query,
    "line_quality_report": q.line_quality_report_query, "geofence_open": q.geofence_open_query,
    "geofence_closed": q.geofence_closed_query, "moving_points": q.moving_points_query,
    "simple_points": q.simple_points_query, "with_time_buckets": q.with_time_buckets,
    "with_geohash": q.with_geohash_query, "with_storage_keys": q.with_storage_keys,
    "segments": q.segments, "segment_summary": q.segment_summary, "segment_table": q.segment_table,
    "segment_job": q.segment_job, "occupancy_delta": q.occupancy_delta,
    "occupancy_changes": q.occupancy_changes, "occupancy_change_job": q.occupancy_change_job,
    "occupied_trips": q.occupied_trips, "pickup_dropoff_by_cell_hour": q.pickup_dropoff_by_cell_hour,
    "first_per_key": q.first_per_key, "first_per_window": q.first_per_window,
    "first_point_sample_job": q.first_point_sample_job, "cell_minute_table": q.cell_minute_table,
    "cell_minute_index_job": q.cell_minute_index_job, "daily_trajectory_table": q.daily_trajectory_table,
    "daily_trajectory_job": q.daily_trajectory_job, "line_validation_job": q.line_validation_job,
    "arrival_disorder_report": q.arrival_disorder_report, "late_point_audit": q.late_point_audit,
    "segment_points_exploded": q.segment_points_exploded,
    "segment_consistency_check": q.segment_consistency_check, "change_documents": q.change_documents,
    "point_documents": q.point_documents, "point_document_job": q.point_document_job,
    "csv_export": q.csv_export, "point_table": q.point_table, "point_archive_job": q.point_archive_job,
    "taxi_day_activity": q.taxi_day_activity,
}

STREAMS = {
    "stream_lines": sq.stream_lines, "point_archive_stream": sq.point_archive_stream,
    "segment_stream": sq.segment_stream, "daily_trajectory_stream": sq.daily_trajectory_stream,
    "cell_minute_index_stream": sq.cell_minute_index_stream,
    "point_document_stream": sq.point_document_stream,
    "first_point_sample_stream": sq.first_point_sample_stream,
    "occupancy_change_stream": sq.occupancy_change_stream,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)
    assert set(STREAM_REFERENCE_SQL) == set(STREAMS)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = QUERIES[name](spark, data_dir)
    con = duck_connection(data_dir)
    rel = con.sql(REFERENCE_SQL[name])
    assert df.columns == rel.columns
    assert spark_rows(df) == duck_rows(con, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(STREAM_REFERENCE_SQL))
def test_stream_equals_reference(spark, small_dir, name):
    df = STREAMS[name](spark, small_dir)
    con = duck_connection(small_dir)
    assert df.columns == con.sql(STREAM_REFERENCE_SQL[name]).columns
    assert spark_rows(df) == duck_rows(con, STREAM_REFERENCE_SQL[name])
