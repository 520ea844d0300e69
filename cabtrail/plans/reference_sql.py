"""Reference SQL (DuckDB dialect) for the catalog queries whose results are fully determined.

Each constant states in plain SQL what the query of the same name returns,
over the tables ``gps_lines``, ``point_archive`` and ``segment_archive``
registered as views. The tests run both and compare the rows. Shared
steps (line parsing, geohash) are common table expressions prepended to
each statement.
"""

from __future__ import annotations

_WS = r"[ \t\n\x0B\f\r]"
_DEC = rf"{_WS}*[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}*"
_INT = rf"{_WS}*[+-]?[0-9]+{_WS}*"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _num(i: int, typ: str, pattern: str) -> str:
    tok = f"t[{i}]"
    return (f"CASE WHEN n_ok AND regexp_full_match({tok}, '{pattern}') "
            f"THEN TRY_CAST(trim({tok}, ' \t\n\x0B\f\r') AS {typ}) END")


def _axis(v: str, half: float, bits: int) -> str:
    n = 1 << bits
    step = 2 * half / n
    i0 = f"least(greatest(floor(({v} + {half}) / {2 * half} * {n}), 0), {n - 1})::BIGINT"
    return (f"(CASE WHEN {v} < {i0} * {step} - {half} THEN {i0} - 1 "
            f"WHEN {i0} < {n - 1} AND {v} >= ({i0} + 1) * {step} - {half} THEN {i0} + 1 "
            f"ELSE {i0} END)")


def _geohash(lat: str, lon: str, precision: int) -> str:
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    lo, la = _axis(lon, 180.0, lon_bits), _axis(lat, 90.0, lat_bits)
    chars = []
    for k in range(precision):
        terms = []
        for j in range(5 * k, 5 * k + 5):
            src, bits = (lo, lon_bits) if j % 2 == 0 else (la, lat_bits)
            terms.append(f"((({src} >> {bits - 1 - j // 2}) & 1) << {5 * k + 4 - j})")
        chars.append(f"substr('{_BASE32}', 1 + ({' | '.join(terms)})::INTEGER, 1)")
    return " || ".join(chars)


LINES_CTE = "lines AS (SELECT DISTINCT seq, value FROM gps_lines)"

PARSED_CTE = f"""{LINES_CTE},
tok AS (SELECT seq, value, string_split(regexp_replace(value, ',+$', ''), ',') AS t FROM lines),
tok2 AS (SELECT *, t IS NOT NULL AND len(t) = 8 AS n_ok FROM tok),
fields AS (
  SELECT seq, value, n_ok,
    CASE WHEN n_ok THEN t[1] END AS taxi_id,
    CASE WHEN n_ok THEN t[2] END AS time,
    {_num(3, 'DOUBLE', _DEC)} AS lon,
    {_num(4, 'DOUBLE', _DEC)} AS lat,
    {_num(5, 'DOUBLE', _DEC)} AS direction,
    {_num(6, 'DOUBLE', _DEC)} AS speed,
    {_num(7, 'INTEGER', _INT)} AS passenger,
    CASE WHEN n_ok AND regexp_full_match(t[2], '{_TIME}')
         THEN epoch_ms(try_strptime(t[2], '%Y-%m-%d %H:%M:%S')) END AS utc
  FROM tok2),
parsed AS (
  SELECT *, CASE
    WHEN NOT n_ok THEN 'field_count'
    WHEN utc IS NULL THEN 'bad_time'
    WHEN lon IS NULL OR lat IS NULL OR direction IS NULL OR speed IS NULL OR passenger IS NULL
      THEN 'bad_number'
    WHEN isnan(lon) OR isnan(lat) OR lon < -180 OR lon > 180 OR lat < -90 OR lat > 90
      THEN 'bad_coordinate'
  END AS reject_reason FROM fields),
points AS (
  SELECT seq, taxi_id, time, lon, lat, direction, speed, passenger, utc FROM parsed
  WHERE reject_reason IS NULL),
cells AS (SELECT *, {_geohash('lat', 'lon', 4)} AS cell_id FROM points),
open_points AS (SELECT * FROM cells
  WHERE lon > 114.3509 AND lon < 114.3757 AND lat > 30.5184 AND lat < 114.3757),
closed_points AS (SELECT * FROM cells
  WHERE lon >= 113.8499 AND lon <= 114.8854 AND lat >= 30.3071 AND lat <= 30.8692)"""


def _fmt(ms: str, fmt: str) -> str:
    return f"strftime(make_timestamp(({ms})::BIGINT * 1000), '{fmt}')"


def _with(body: str) -> str:
    return f"WITH {PARSED_CTE}\n{body}"


POINT_COLS = "seq, taxi_id, time, lon, lat, direction, speed, passenger, utc"

READ_LINES_SQL = f"WITH {LINES_CTE} SELECT seq, value FROM lines"
INGEST_POINTS_SQL = _with(f"SELECT {POINT_COLS} FROM points")
INGEST_POINTS_WITH_CELL_SQL = _with(f"SELECT {POINT_COLS}, cell_id FROM cells")
INGEST_REJECTS_SQL = _with("SELECT seq, value, reject_reason FROM parsed WHERE reject_reason IS NOT NULL")
LINE_QUALITY_REPORT_SQL = _with("""SELECT coalesce(reject_reason, 'ok') AS outcome,
  count(*) AS n_messages,
  CASE WHEN reject_reason IS NULL THEN count(DISTINCT taxi_id) END AS n_taxis
FROM parsed GROUP BY reject_reason""")
GEOFENCE_OPEN_SQL = _with(f"SELECT {POINT_COLS}, cell_id FROM open_points")
GEOFENCE_CLOSED_SQL = _with(f"SELECT {POINT_COLS}, cell_id FROM closed_points")
MOVING_POINTS_SQL = _with(f"SELECT {POINT_COLS}, cell_id FROM cells WHERE NOT isnan(speed) AND speed > 0")
SIMPLE_POINTS_SQL = _with(f"""SELECT seq, cell_id || {_fmt('utc', '%Y%m%d%H%M')} AS row_key,
  {_fmt('utc', '%Y%m%d')} || '-' || taxi_id AS traj_id, lon, lat, utc FROM closed_points""")
WITH_TIME_BUCKETS_SQL = _with(f"""SELECT seq, utc,
  CASE WHEN utc = 0 THEN '' ELSE {_fmt('utc', '%Y%m%d%H%M%S')} END AS second_label,
  CASE WHEN utc = 0 THEN '' ELSE {_fmt('utc', '%Y%m%d%H%M')} END AS minute_label,
  CASE WHEN utc = 0 THEN '' ELSE {_fmt('utc', '%Y%m%d')} END AS day_label FROM points""")
WITH_GEOHASH_SQL = _with(f"""SELECT seq, lat, lon, {_geohash('lat', 'lon', 8)} AS cell8,
  substr({_geohash('lat', 'lon', 8)}, 1, 4) AS cell4 FROM points""")
WITH_STORAGE_KEYS_SQL = _with(f"""SELECT seq,
  {_geohash('lat', 'lon', 8)} || utc::VARCHAR AS point_key,
  {_fmt('utc - (utc % 1800000 + 1800000) % 1800000', '%Y%m%d%H%M%S')} || cell_id AS segment_key,
  cell_id || {_fmt('utc', '%Y%m%d%H%M')} AS minute_key,
  taxi_id || utc::VARCHAR AS minute_qualifier,
  {_fmt('utc', '%Y%m%d')} || '-' || taxi_id AS day_key,
  unhex(lpad(hex(utc), 16, '0')) AS day_qualifier FROM cells""")

_SEGMENT_CTE = f""",
coded AS (SELECT *, {_fmt('utc - (utc % 1800000 + 1800000) % 1800000', '%Y%m%d%H%M%S')} || cell_id AS code
  FROM open_points),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code, taxi_id ORDER BY utc, seq)::INTEGER AS pos
  FROM coded)"""

SEGMENTS_SQL = f"WITH {PARSED_CTE}{_SEGMENT_CTE}\n" \
    "SELECT code, taxi_id, pos, seq, utc, lon, lat, speed, passenger FROM ranked"
SEGMENT_SUMMARY_SQL = f"WITH {PARSED_CTE}{_SEGMENT_CTE}\n" + """SELECT code, taxi_id,
  count(*) AS n_points, min(utc) AS first_utc, max(utc) AS last_utc,
  string_agg(seq::VARCHAR, ';' ORDER BY pos) AS path
FROM ranked GROUP BY code, taxi_id"""

_DELTA_CTE = """,
delta AS (SELECT seq, taxi_id, utc, lat, lon, cell_id, passenger,
  (passenger - coalesce(lag(passenger) OVER (PARTITION BY taxi_id ORDER BY utc, seq), 0))::INTEGER AS delta
  FROM closed_points)"""

OCCUPANCY_DELTA_SQL = f"WITH {PARSED_CTE}{_DELTA_CTE}\nSELECT seq, taxi_id, utc, lat, lon, delta FROM delta"
OCCUPANCY_CHANGES_SQL = OCCUPANCY_DELTA_SQL + " WHERE delta <> 0"
PICKUP_DROPOFF_BY_CELL_HOUR_SQL = f"WITH {PARSED_CTE}{_DELTA_CTE}\n" + f"""SELECT cell_id,
  {_fmt('utc', '%Y%m%d%H')} AS hour,
  count(*) FILTER (WHERE delta > 0) AS pickups, count(*) FILTER (WHERE delta < 0) AS dropoffs,
  count(DISTINCT taxi_id) AS taxis
FROM delta WHERE delta <> 0 GROUP BY ALL"""
OCCUPIED_TRIPS_SQL = _with("""
, flagged AS (SELECT *, passenger > 0 AS occ,
    coalesce(lag(passenger > 0) OVER (PARTITION BY taxi_id ORDER BY utc, seq), false) AS prev_occ
  FROM closed_points),
numbered AS (SELECT *, sum(CASE WHEN occ AND NOT prev_occ THEN 1 ELSE 0 END)
    OVER (PARTITION BY taxi_id ORDER BY utc, seq ROWS UNBOUNDED PRECEDING) AS trip
  FROM flagged)
SELECT taxi_id, arg_min(seq, (utc, seq)) AS start_seq, min(utc) AS start_utc,
  arg_min(lat, (utc, seq)) AS start_lat, arg_min(lon, (utc, seq)) AS start_lon,
  max(utc) AS end_utc, arg_max(lat, (utc, seq)) AS end_lat, arg_max(lon, (utc, seq)) AS end_lon,
  count(*) AS n_points
FROM numbered WHERE occ GROUP BY taxi_id, trip""")
FIRST_PER_WINDOW_SQL = _with(f"""SELECT
  cell_id || {_fmt('utc - (utc % 60000 + 60000) % 60000', '%Y%m%d%H%M')} AS row_key, taxi_id,
  arg_min(seq, (utc, seq)) AS seq,
  {_fmt('min(utc)', '%Y%m%d')} || '-' || taxi_id AS traj_id,
  arg_min(lon, (utc, seq)) AS lon, arg_min(lat, (utc, seq)) AS lat, min(utc) AS utc
FROM closed_points GROUP BY cell_id, taxi_id, utc - (utc % 60000 + 60000) % 60000""")
FIRST_PER_KEY_SQL = _with(f"""
, slim AS (SELECT seq, cell_id || {_fmt('utc', '%Y%m%d%H%M')} AS row_key,
  {_fmt('utc', '%Y%m%d')} || '-' || taxi_id AS traj_id, lon, lat, utc FROM closed_points)
SELECT row_key, arg_min(seq, (utc, seq)) AS seq, arg_min(traj_id, (utc, seq)) AS traj_id,
  arg_min(lon, (utc, seq)) AS lon, arg_min(lat, (utc, seq)) AS lat, min(utc) AS utc
FROM slim GROUP BY row_key""")
CELL_MINUTE_TABLE_SQL = _with(f"""
, keyed AS (SELECT {_fmt('utc', '%Y%m%d')} AS day, cell_id || {_fmt('utc', '%Y%m%d%H%M')} AS row_key,
  taxi_id || utc::VARCHAR AS qualifier, seq,
  {_fmt('utc', '%Y%m%d')} || '-' || taxi_id AS traj_id, lon, lat, utc FROM closed_points)
SELECT day, row_key, qualifier, max(seq) AS seq, arg_max(traj_id, seq) AS traj_id,
  arg_max(lon, seq) AS lon, arg_max(lat, seq) AS lat, arg_max(utc, seq) AS utc
FROM keyed GROUP BY day, row_key, qualifier""")
DAILY_TRAJECTORY_TABLE_SQL = _with(f"""
, keyed AS (SELECT {_fmt('utc', '%Y%m%d')} AS day, * FROM closed_points),
best AS (SELECT day, taxi_id, utc, max(seq) AS seq FROM keyed GROUP BY day, taxi_id, utc)
SELECT k.day || '-' || k.taxi_id AS row_key, unhex(lpad(hex(k.utc), 16, '0')) AS qualifier,
  k.day, k.taxi_id, k.utc, k.seq, k.time, k.lon, k.lat, k.direction, k.speed, k.passenger, k.cell_id
FROM keyed k JOIN best b USING (day, taxi_id, utc, seq)""")
ARRIVAL_DISORDER_REPORT_SQL = _with("""
, scanned AS (SELECT taxi_id, utc,
  max(utc) OVER (PARTITION BY taxi_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM points)
SELECT taxi_id, count(*) AS n_points, count(*) FILTER (WHERE utc < m) AS n_out_of_order,
  coalesce(max(CASE WHEN utc < m THEN m - utc END), 0) AS max_lag_ms
FROM scanned GROUP BY taxi_id""")
LATE_POINT_AUDIT_SQL = _with(f"""
, scanned AS (SELECT *,
  max(utc) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000 AS watermark
  FROM cells)
SELECT seq, taxi_id, utc,
  {_fmt('utc - (utc % 1800000 + 1800000) % 1800000', '%Y%m%d%H%M%S')} || cell_id AS code, watermark
FROM scanned
WHERE lon > 114.3509 AND lon < 114.3757 AND lat > 30.5184 AND lat < 114.3757
  AND watermark IS NOT NULL
  AND utc - (utc % 1800000 + 1800000) % 1800000 + 1800000 <= watermark""")

_STORED_SEGMENTS = """stored AS (
  SELECT * FROM (SELECT *, max(written_at) OVER (PARTITION BY code, taxi_id) AS m FROM segment_archive)
  WHERE written_at = m)"""
SEGMENT_POINTS_EXPLODED_SQL = f"""WITH {_STORED_SEGMENTS},
ex AS (SELECT code, taxi_id, unnest(points) AS p, generate_subscripts(points, 1) AS pos FROM stored)
SELECT code, taxi_id, pos::INTEGER AS pos, p.taxi_id AS point_taxi_id, p.time AS time, p.lon AS lon,
  p.lat AS lat, p.direction AS direction, p.speed AS speed, p.passenger AS passenger, p.utc AS utc,
  p.cell_id AS cell_id FROM ex"""


def _segment_table_sql() -> str:
    return f"WITH {PARSED_CTE}{_SEGMENT_CTE}\n" + """SELECT substr(code, 1, 8) AS day, code, taxi_id,
  count(*)::INTEGER AS n_points,
  list({'seq': seq, 'taxi_id': taxi_id, 'time': time, 'lon': lon, 'lat': lat, 'direction': direction,
        'speed': speed, 'passenger': passenger, 'utc': utc, 'cell_id': cell_id} ORDER BY pos) AS points
FROM ranked GROUP BY code, taxi_id"""


SEGMENT_TABLE_SQL = _segment_table_sql()

def _text(x: str) -> str:
    """Double as text with at least one fractional digit (the values here need no exponent)."""
    return f"CASE WHEN isnan({x}) THEN 'NaN' ELSE {x}::VARCHAR END"


_LINE = (f"taxi_id || ',' || time || ',' || {_text('lon')} || ',' || {_text('lat')} || ',' || "
         f"{_text('direction')} || ',' || {_text('speed')} || ',' || passenger::VARCHAR || ',' || utc::VARCHAR")

CHANGE_DOCUMENTS_SQL = f"WITH {PARSED_CTE}{_DELTA_CTE}\n" + \
    f"SELECT utc::VARCHAR AS time, {_text('lat')} || ',' || {_text('lon')} AS location FROM delta WHERE delta <> 0"
POINT_DOCUMENTS_SQL = _with(f"SELECT utc::VARCHAR AS time, {_text('lat')} || ',' || {_text('lon')} AS location "
                            "FROM closed_points")
CSV_EXPORT_SQL = _with(f"SELECT seq, {_LINE} AS line FROM points")
POINT_TABLE_SQL = _with(f"""
, keyed AS (SELECT *, {_geohash('lat', 'lon', 8)} AS cell8 FROM points
  WHERE lon > 114.3509 AND lon < 114.3757 AND lat > 30.5184 AND lat < 114.3757),
best AS (SELECT cell8, utc, taxi_id, max(seq) AS seq FROM keyed GROUP BY ALL)
SELECT {_fmt('k.utc', '%Y%m%d')} AS day, k.cell8, k.utc, k.taxi_id, k.cell8 || k.utc::VARCHAR AS row_key,
  k.seq, {_LINE.replace('taxi_id', 'k.taxi_id').replace("time ||", "k.time ||")} AS line
FROM keyed k JOIN best b USING (cell8, utc, taxi_id, seq)""")
TAXI_DAY_ACTIVITY_SQL = f"WITH {PARSED_CTE}{_DELTA_CTE}" + f""",
days AS (SELECT {_fmt('utc', '%Y%m%d')} AS day, taxi_id, utc FROM closed_points GROUP BY ALL),
pts AS (SELECT day, taxi_id, count(*) AS n_points, min(utc) AS first_utc, max(utc) AS last_utc
  FROM days GROUP BY ALL),
ch AS (SELECT {_fmt('utc', '%Y%m%d')} AS day, taxi_id, count(*) FILTER (WHERE delta > 0) AS pickups,
  count(*) FILTER (WHERE delta < 0) AS dropoffs FROM delta WHERE delta <> 0 GROUP BY ALL)
SELECT p.day, p.taxi_id, n_points, first_utc, last_utc, coalesce(pickups, 0) AS pickups,
  coalesce(dropoffs, 0) AS dropoffs FROM pts p LEFT JOIN ch USING (day, taxi_id)"""
ARRIVAL_ORDER_CHANGES_SQL = _with("""
, d AS (SELECT seq, taxi_id, utc, lat, lon,
  (passenger - coalesce(lag(passenger) OVER (PARTITION BY taxi_id ORDER BY seq), 0))::INTEGER AS delta
  FROM closed_points)
SELECT * FROM d WHERE delta <> 0""")
SEGMENT_CONSISTENCY_CHECK_SQL = f"""WITH {_STORED_SEGMENTS},
rows AS (SELECT row_number() OVER () AS rid, * FROM stored),
ex AS (SELECT rid, code, taxi_id, unnest(points) AS p, generate_subscripts(points, 1) AS pos FROM rows),
win AS (SELECT *, lag(p) OVER (PARTITION BY rid ORDER BY pos) AS prev,
  epoch_ms(strptime(substr(code, 1, 14), '%Y%m%d%H%M%S')) AS start FROM ex),
problems AS (
  SELECT code, taxi_id, pos, 'outside_window' AS problem, p.utc AS utc FROM win
    WHERE p.utc IS NULL OR p.utc < start OR p.utc >= start + 1800000
  UNION ALL SELECT code, taxi_id, pos, 'other_cell', p.utc FROM win
    WHERE p.cell_id IS DISTINCT FROM substr(code, 15)
  UNION ALL SELECT code, taxi_id, pos, 'other_taxi', p.utc FROM win
    WHERE p.taxi_id IS DISTINCT FROM taxi_id
  UNION ALL SELECT code, taxi_id, pos, 'out_of_order', p.utc FROM win
    WHERE pos > 1 AND p.utc < prev.utc
  UNION ALL SELECT code, taxi_id, pos, 'repeat', p.utc FROM win
    WHERE pos > 1 AND p IS NOT DISTINCT FROM prev)
SELECT code, taxi_id, pos::INTEGER AS pos, problem, utc FROM problems"""


REFERENCE_SQL = {
    "read_lines": READ_LINES_SQL,
    "ingest_points": INGEST_POINTS_SQL,
    "ingest_points_with_cell": INGEST_POINTS_WITH_CELL_SQL,
    "ingest_rejects": INGEST_REJECTS_SQL,
    "line_quality_report": LINE_QUALITY_REPORT_SQL,
    "geofence_open": GEOFENCE_OPEN_SQL,
    "geofence_closed": GEOFENCE_CLOSED_SQL,
    "moving_points": MOVING_POINTS_SQL,
    "simple_points": SIMPLE_POINTS_SQL,
    "with_time_buckets": WITH_TIME_BUCKETS_SQL,
    "with_geohash": WITH_GEOHASH_SQL,
    "with_storage_keys": WITH_STORAGE_KEYS_SQL,
    "segments": SEGMENTS_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "segment_table": SEGMENT_TABLE_SQL,
    "segment_job": SEGMENT_TABLE_SQL,
    "occupancy_delta": OCCUPANCY_DELTA_SQL,
    "occupancy_changes": OCCUPANCY_CHANGES_SQL,
    "occupancy_change_job": OCCUPANCY_CHANGES_SQL,
    "occupied_trips": OCCUPIED_TRIPS_SQL,
    "pickup_dropoff_by_cell_hour": PICKUP_DROPOFF_BY_CELL_HOUR_SQL,
    "first_per_key": FIRST_PER_KEY_SQL,
    "first_per_window": FIRST_PER_WINDOW_SQL,
    "first_point_sample_job": FIRST_PER_WINDOW_SQL,
    "cell_minute_table": CELL_MINUTE_TABLE_SQL,
    "cell_minute_index_job": CELL_MINUTE_TABLE_SQL,
    "daily_trajectory_table": DAILY_TRAJECTORY_TABLE_SQL,
    "daily_trajectory_job": DAILY_TRAJECTORY_TABLE_SQL,
    "line_validation_job": INGEST_POINTS_WITH_CELL_SQL,
    "arrival_disorder_report": ARRIVAL_DISORDER_REPORT_SQL,
    "late_point_audit": LATE_POINT_AUDIT_SQL,
    "segment_points_exploded": SEGMENT_POINTS_EXPLODED_SQL,
    "segment_consistency_check": SEGMENT_CONSISTENCY_CHECK_SQL,
    "change_documents": CHANGE_DOCUMENTS_SQL,
    "point_documents": POINT_DOCUMENTS_SQL,
    "point_document_job": POINT_DOCUMENTS_SQL,
    "csv_export": CSV_EXPORT_SQL,
    "point_table": POINT_TABLE_SQL,
    "point_archive_job": POINT_TABLE_SQL,
    "taxi_day_activity": TAXI_DAY_ACTIVITY_SQL,
}

# The streaming queries store exactly what their batch forms compute.
STREAM_REFERENCE_SQL = {
    "stream_lines": READ_LINES_SQL,
    "point_archive_stream": POINT_TABLE_SQL,
    "segment_stream": SEGMENT_TABLE_SQL,
    "daily_trajectory_stream": DAILY_TRAJECTORY_TABLE_SQL,
    "cell_minute_index_stream": CELL_MINUTE_TABLE_SQL,
    "point_document_stream": POINT_DOCUMENTS_SQL,
    "first_point_sample_stream": FIRST_PER_WINDOW_SQL,
    "occupancy_change_stream": ARRIVAL_ORDER_CHANGES_SQL,
}
