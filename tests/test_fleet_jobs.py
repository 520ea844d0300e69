"""Jobs that judge dispatch, trips, traffic and hotspots, against plain versions over all rows."""

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
from pyspark.sql import functions as F

from cabtrail.functions.distance import EARTH_RADIUS_M, great_circle_m
from cabtrail.functions.geohash import BASE32
from cabtrail.operators import trip_times
from cabtrail.operators.dispatch import nearest_free
from cabtrail.operators.fences import CITY_FENCE, Fence
from cabtrail.operators.thinning import telling_points
from cabtrail.operators.traffic import hotspots, traffic_speeds
from cabtrail.plans import catalog as q

PLACED = "seq long, taxi_id string, utc long, lat double, lon double, passenger int"


def metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))


def vehicle(taxi_id):
    return taxi_id.replace("\ufeff", "").strip(" ").upper()


def free_vehicles(points, pickups, most=3, reach=1000):
    rows = []
    by_vehicle = defaultdict(list)
    for p in sorted(points, key=lambda p: (p.utc, p.seq)):
        by_vehicle[vehicle(p.taxi_id)].append(p)
    for c in pickups:
        found = []
        for name, seen in by_vehicle.items():
            last = next((p for p in reversed(seen) if p.utc <= c.utc), None)
            if last and name != vehicle(c.taxi_id) and last.passenger <= 0 and c.utc - last.utc <= 120_000:
                far = metres(last.lat, last.lon, c.lat, c.lon)
                if far <= reach:
                    found.append((far, name, last.seq))
        rows += [(c.seq, i + 1, name, seq, round(far, 4)) for i, (far, name, seq) in enumerate(sorted(found)[:most])]
    return sorted(rows)


def test_free_vehicles_near_pickups(spark, small_dir):
    points, changes = q.geofence_closed_query(spark, small_dir).collect(), q.occupancy_changes(spark, small_dir).filter("delta > 0").collect()
    got = sorted((*r[:4], round(r[4], 4)) for r in q.free_taxi_search_job(spark, small_dir).collect())
    assert got == free_vehicles(points, changes)


def test_free_vehicles_in_a_dense_fleet(spark):
    """Made-up vehicles that cross the date line near a pole, with ties in time and place."""
    rng = np.random.default_rng(5)
    places = 84 + rng.random(40) * 0.02
    rows = [(i, f"{'aA'[i % 2]}{rng.integers(25)}", int(rng.integers(600)) * 1000, float(rng.choice(places)),
             float(rng.choice([179.99, -179.99, 179.95])), int(rng.integers(2))) for i in range(600)]
    points = spark.createDataFrame(rows, PLACED)
    pickups = points.filter("passenger = 1 and seq % 7 = 0")
    got = sorted((*r[:4], round(r[4], 4)) for r in nearest_free(points, pickups, 4).collect())
    assert len(got) > 50 and got == free_vehicles(points.collect(), pickups.collect(), 4)
    assert nearest_free(points.limit(0), pickups).count() == 0


def test_trip_times_beat_the_median(spark, data_root):
    out = q.trip_time_model_job(spark, f"{data_root}/sf0.01")
    rows = out.collect()
    trips = q.occupied_trips(spark, f"{data_root}/sf0.01")
    assert len(rows) == trips.count() >= 500 and all(r.minutes_est >= 0 and math.isfinite(r.minutes_est) for r in rows)
    middle = median(r.minutes for r in rows)
    off = lambda guess: sum(abs(math.log1p(guess(r)) - math.log1p(r.minutes)) for r in rows)
    assert off(lambda r: r.minutes_est) <= 0.5 * off(lambda r: middle)


def test_a_trip_does_not_tell_its_own_time(spark, small_dir):
    trips = q.occupied_trips(spark, small_dir).persist()

    def estimates(known, without):
        paces = trip_times.learn_paces(known)
        return {r.start_seq: r.minutes_est for r in trip_times.estimate(known, paces, trip_times.learn_durations(known, paces), without).collect()}

    own = trips.first().start_seq
    later = trips.withColumn("end_utc", F.when(F.col("start_seq") == own, F.col("end_utc") + 3_600_000_000).otherwise(F.col("end_utc")))
    assert estimates(trips, trip_times.own_part())[own] == estimates(later, trip_times.own_part())[own]
    assert set(estimates(trips, None)) == {r.start_seq for r in trips.collect()}
    assert estimates(trips.filter(F.col("start_seq") == own), trip_times.own_part()) == {own: 0.0}
    assert estimates(trips.limit(0), None) == {}


def _explained(points, within=20):
    """Places of the points to keep, by the rule itself."""
    first, last = points[0], points[-1]
    worst, at = within, None
    for i, p in enumerate(points[1:-1], 1):
        share = (p.utc - first.utc) / (last.utc - first.utc) if last.utc > first.utc else 0
        off = metres(p.lat, p.lon, first.lat + share * (last.lat - first.lat), first.lon + share * (last.lon - first.lon))
        if off > worst:
            worst, at = off, i
    if at is None:
        return {first.pos, last.pos}
    return _explained(points[:at + 1], within) | _explained(points[at:], within)


def test_thinned_segments(spark, small_dir):
    whole = defaultdict(list)
    for p in sorted(q.segments(spark, small_dir).collect(), key=lambda p: p.pos):
        whole[p.code, p.taxi_id].append(p)
    want = {tuple(p) for points in whole.values() for p in points if p.pos in _explained(points)}
    got = q.segment_thinning_job(spark, small_dir)
    assert {tuple(r) for r in got.collect()} == want and got.columns == q.segments(spark, small_dir).columns
    assert 0 < len(want) < sum(map(len, whole.values()))


def test_thinning_again_changes_nothing():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 50, 400):
        utc = np.sort(rng.integers(0, 300, size)) * 1000
        lat, lon = 30.5 + np.cumsum(rng.normal(0, 2e-4, size)), 114.3 + np.cumsum(rng.normal(0, 2e-4, size))
        kept = telling_points(utc, lat, lon, 20.0)
        assert {0, size - 1} <= set(kept) and len(telling_points(utc[kept], lat[kept], lon[kept], 20.0)) == len(kept)


def cell6(lat, lon):
    """Bisects both axes in turns, longitude first."""
    spans, code = {0: [-180.0, 180.0], 1: [-90.0, 90.0]}, 0
    for bit in range(30):
        span, value = spans[bit % 2], (lon, lat)[bit % 2]
        middle = sum(span) / 2
        span[0 if value >= middle else 1] = middle
        code = code << 1 | (value >= middle)
    return "".join(BASE32[code >> 5 * k & 31] for k in reversed(range(6)))


def test_traffic_speeds(spark, small_dir):
    windows, cells = defaultdict(list), defaultdict(list)
    for p in q.geofence_closed_query(spark, small_dir).collect():
        if p.speed > 0:
            windows[cell6(p.lat, p.lon), p.utc // 1_800_000 * 1_800_000].append(p)
            cells[cell6(p.lat, p.lon)].append(p.speed)
    got = q.traffic_speed_job(spark, small_dir).collect()
    assert len(got) == len(windows)
    for r in got:
        seen = windows[r.cell6, r.window_start]
        want = median(p.speed for p in seen), np.percentile(cells[r.cell6], 85)
        assert (r.n_points, r.n_taxis) == (len(seen), len({p.taxi_id for p in seen}))
        assert np.allclose((r.median_kmh, r.free_kmh, r.slowdown), (*want, want[0] / want[1]))
    assert traffic_speeds(q.geofence_closed_query(spark, small_dir).limit(0)).count() == 0


def test_pickup_hotspots(spark, small_dir):
    pickups = Counter((cell6(c.lat, c.lon), c.utc // 3_600_000 % 24) for c in q.occupancy_changes(spark, small_dir).collect() if c.delta > 0)
    side = 180 / 2 ** 15
    xs = range(int((CITY_FENCE.min_lon + 180) / side / 2), int((CITY_FENCE.max_lon + 180) / side / 2) + 1)
    ys = range(int((CITY_FENCE.min_lat + 90) / side), int((CITY_FENCE.max_lat + 90) / side) + 1)
    names = [[cell6((y + 0.5) * side - 90, (x + 0.5) * side * 2 - 180) for y in ys] for x in xs]
    table = np.array([[[pickups[name, hour] for hour in range(24)] for name in row] for row in names])
    assert table.sum() == sum(pickups.values()) > 0
    around, boxes = np.zeros(table.shape), np.zeros(table.shape)
    for source, into in ((table, around), (np.ones(table.shape), boxes)):
        padded = np.pad(source, ((1, 1), (1, 1), (0, 0)))
        for x in range(3):
            for y in range(3):
                for hour in (-1, 0, 1):
                    into += np.roll(padded, hour, axis=2)[x:x + len(xs), y:y + len(ys)]
    n = table.size
    score = (around - table.mean() * boxes) / (table.std() * np.sqrt((n * boxes - boxes ** 2) / (n - 1)))
    ranked = sorted((-round(score[x, y, h], 9), names[x][y], h) for x, y, h in zip(*np.nonzero(score > 0)))
    got = q.pickup_hotspot_job(spark, small_dir).collect()
    assert sorted((-round(r.score, 9), r.cell6, r.hour) for r in got) == ranked[:50]
    assert all(r.pickups == pickups[r.cell6, r.hour] for r in got)


def test_hotspots_of_a_small_area(spark):
    """Made-up pickups: midnight touches the hour before, and boxes without pickups fill the list."""
    area = Fence(114.30, 114.34, 30.50, 30.52, True)
    counts = spark.createDataFrame([(cell6(30.51, 114.32), 23, 5)], "cell6 string, hour int, pickups long")
    found = hotspots(counts, area, 10_000).collect()
    assert {r.hour for r in found if r.score > 0} == {22, 23, 0} and len(found) % 24 == 0 and found[-1].score < 0
    assert hotspots(counts.limit(0), area).count() == 0


def test_distance_of_a_degree(spark):
    row = spark.range(1).select(great_circle_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("m")).first()
    assert math.isclose(row.m, EARTH_RADIUS_M * math.pi / 180)
