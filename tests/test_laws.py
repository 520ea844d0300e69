"""Queries without a single fixed answer, checked by their laws and by exact round trips."""

import struct

import duckdb
from pyspark.sql import functions as F

from cabtrail.plans import catalog as q
from cabtrail.plans.reference_sql import PARSED_CTE
from tests.helpers import duck_connection, norm


def test_latest_per_key_picks_a_latest_whole_row(spark, odd_dir):
    latest = q.latest_per_key(spark, odd_dir)
    archive = spark.read.parquet(f"{odd_dir}/point_archive.parquet")
    assert latest.count() == latest.select("taxi_id", "utc").distinct().count() == \
        archive.select("taxi_id", "utc").distinct().count()
    # Every chosen row is a stored row, and no stored row of its key was written later.
    assert latest.select(*archive.columns).exceptAll(archive).count() == 0
    newest = archive.groupBy("taxi_id", "utc").agg(F.max("written_at").alias("m"))
    assert latest.join(newest, ["taxi_id", "utc"]).filter(F.col("written_at") != F.col("m")).count() == 0


def _resolved_duck(spark, odd_dir, tmp_path):
    path = str(tmp_path / "latest")
    q.latest_per_key(spark, odd_dir).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW latest AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def test_archive_changes_follow_the_chosen_rows(spark, odd_dir, tmp_path):
    con = _resolved_duck(spark, odd_dir, tmp_path)
    expected = con.sql("""WITH d AS (SELECT taxi_id, utc, lat, lon,
        (passenger - coalesce(lag(passenger) OVER (PARTITION BY taxi_id ORDER BY utc), 0))::INTEGER AS delta
        FROM latest WHERE utc <> 0) SELECT * FROM d WHERE delta <> 0""").fetchall()
    from cabtrail.operators.versions import archive_occupancy_changes
    got = archive_occupancy_changes(spark.read.parquet(str(tmp_path / "latest"))).collect()
    assert sorted(tuple(norm(x) for x in r) for r in got) == sorted(tuple(norm(x) for x in r) for r in expected)


def test_daily_trajectories_follow_the_chosen_rows(spark, odd_dir, tmp_path):
    con = _resolved_duck(spark, odd_dir, tmp_path)
    expected = con.sql("""SELECT strftime(make_timestamp(utc * 1000), '%Y%m%d') AS day, taxi_id,
        count(*)::INTEGER, min(utc), max(utc),
        list({'utc': utc, 'lon': lon, 'lat': lat, 'speed': speed, 'passenger': passenger} ORDER BY utc)
        FROM latest WHERE utc <> 0 GROUP BY ALL""").fetchall()
    from cabtrail.operators.versions import daily_trajectories
    got = daily_trajectories(spark.read.parquet(str(tmp_path / "latest"))).collect()
    assert sorted(tuple(norm(x) for x in r) for r in got) == sorted(tuple(norm(x) for x in r) for r in expected)


def test_segment_compaction_keeps_lists_whole(spark, odd_dir):
    out = q.segment_archive_compaction(spark, odd_dir)
    archive = spark.read.parquet(f"{odd_dir}/segment_archive.parquet")
    assert out.count() == archive.select("code", "taxi_id").distinct().count()
    assert out.select(*archive.columns).exceptAll(archive).count() == 0
    assert out.filter(F.size("points") != F.col("n_points")).count() == 0


def test_wide_rows_hold_every_segment(spark, small_dir):
    wide = q.segment_wide_rows(spark, small_dir)
    table = q.segment_table(spark, small_dir)
    assert wide.agg(F.sum("n_taxis")).collect()[0][0] == table.count()
    back = wide.select("code", F.explode("taxis").alias("taxi_id", "points"))
    assert sorted(map(norm, back.collect())) == sorted(map(norm, table.select("code", "taxi_id", "points").collect()))


def test_presence_estimate_within_ten_percent(spark, odd_dir):
    got = {(r.cell_id, r.hour): r for r in q.cell_taxi_presence_approx(spark, odd_dir).collect()}
    exact = duck_connection(odd_dir).sql(f"""WITH {PARSED_CTE}
SELECT cell_id, strftime(make_timestamp(utc * 1000), '%Y%m%d%H') AS hour, count(*), count(DISTINCT taxi_id)
FROM closed_points GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for cell, hour, n, taxis in exact:
        row = got[(cell, hour)]
        assert row.n_points == n
        assert abs(row.taxis_est - taxis) <= 0.1 * taxis


def _zigzag(data, i):
    shift, value = 0, 0
    while True:
        b = data[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (value >> 1) ^ -(value & 1), i


def _decode_point(data, i=0):
    """Decode one bare point record (made-up minimal decoder for the test)."""
    out = []
    for kind in ("s", "s", "d", "d", "d", "d", "i", "i", "s"):
        if kind == "s":
            n, i = _zigzag(data, i)
            out.append(data[i:i + n].decode("utf-8"))
            i += n
        elif kind == "d":
            out.append(struct.unpack("<d", data[i:i + 8])[0])
            i += 8
        else:
            v, i = _zigzag(data, i)
            out.append(v)
    return tuple(out), i


def test_point_payloads_decode_to_the_points(spark, odd_dir):
    payloads = {r.seq: bytes(r.payload) for r in q.point_avro_export(spark, odd_dir).collect()}
    points = q.ingest_points_with_cell_query(spark, odd_dir).collect()
    assert len(payloads) == len(points)
    for p in points:
        decoded, end = _decode_point(payloads[p.seq])
        assert end == len(payloads[p.seq])
        assert norm(decoded) == norm((p.taxi_id, p.time, p.lon, p.lat, p.direction, p.speed, p.passenger,
                                      p.utc, p.cell_id))


def test_segment_payload_counts(spark, small_dir):
    segs = {(r.code, r.taxi_id): r for r in q.segment_table(spark, small_dir).collect()}
    for r in q.segment_avro_export(spark, small_dir).collect():
        data = bytes(r.payload)
        n, i = _zigzag(data, 0)
        assert n == segs[(r.code, r.taxi_id)].n_points
        for _ in range(n):
            _, i = _decode_point(data, i)
        assert data[i] == 0


def test_event_time_matches_points(spark, small_dir):
    ev = q.with_event_time_query(spark, small_dir)
    pts = q.ingest_points_query(spark, small_dir)
    joined = pts.join(ev, "seq")
    assert joined.filter(ev.utc != pts.utc).count() == 0
    assert ev.filter(F.unix_millis("event_time") != F.col("utc")).count() == 0
