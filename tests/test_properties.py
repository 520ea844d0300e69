"""Generated feeds: the chunked scans equal a plain-Python brute force over many chunks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabtrail.operators import audit, occupancy
from cabtrail.operators.segments import segment_points

# Made-up points: a few taxis, times within a few minutes (ties likely), passenger 0-2.
POINT = st.tuples(st.sampled_from(["A", "B", "a", "00000000"]), st.integers(0, 400),
                  st.integers(0, 2), st.sampled_from(["wt3m", "wt3q"]))


def _frame(spark, rows):
    data = [(seq, taxi, 1_700_000_000_000 + sec * 1000, 30.5, 114.36, 10.0, p, cell)
            for seq, (taxi, sec, p, cell) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, taxi_id string, utc long, lat double, lon double, "
                                       "speed double, passenger int, cell_id string")


def _by_taxi(rows, key):
    out = {}
    for seq, r in enumerate(rows):
        out.setdefault(r[0], []).append((seq, r))
    return {t: sorted(v, key=key) for t, v in out.items()}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])


@SETTINGS
@given(st.lists(POINT, min_size=1, max_size=60))
def test_deltas(spark, rows):
    got = {r.seq: r.delta for r in occupancy.occupancy_delta(_frame(spark, rows)).collect()}
    expect = {}
    for pts in _by_taxi(rows, key=lambda x: (x[1][1], x[0])).values():
        prev = 0
        for seq, r in pts:
            expect[seq] = r[2] - prev
            prev = r[2]
    assert got == expect


@SETTINGS
@given(st.lists(POINT, min_size=1, max_size=60))
def test_trips(spark, rows):
    got = sorted((r.taxi_id, r.start_seq, r.n_points)
                 for r in occupancy.occupied_trips(_frame(spark, rows)).collect())
    expect = []
    for taxi, pts in _by_taxi(rows, key=lambda x: (x[1][1], x[0])).items():
        run = None
        for seq, r in pts:
            if r[2] > 0:
                run = [seq, run[1] + 1] if run else [seq, 1]
                if run[1] == 1:
                    expect.append([taxi, seq, 0])
                expect[-1][2] = run[1]
            else:
                run = None
    assert got == sorted(tuple(e) for e in expect)


@SETTINGS
@given(st.lists(POINT, min_size=1, max_size=60))
def test_positions(spark, rows):
    got = {r.seq: (r.code, r.pos) for r in segment_points(_frame(spark, rows)).collect()}
    groups = {}
    for seq, (taxi, sec, _, cell) in enumerate(rows):
        groups.setdefault((sec // 1800, cell, taxi), []).append((sec, seq))
    for members in groups.values():
        for pos, (_, seq) in enumerate(sorted(members), start=1):
            assert got[seq][1] == pos


@SETTINGS
@given(st.lists(POINT, min_size=1, max_size=60), st.integers(1, 20))
def test_disorder(spark, rows, chunk):
    df = _frame(spark, rows)
    got = {r.taxi_id: (r.n_points, r.n_out_of_order, r.max_lag_ms)
           for r in audit.arrival_disorder_report(df, seq_unit=chunk).collect()}
    expect = {}
    for taxi, pts in _by_taxi(rows, key=lambda x: x[0]).items():
        best, late, lag = None, 0, 0
        for _, r in pts:
            utc = r[1] * 1000
            if best is not None and utc < best:
                late += 1
                lag = max(lag, best - utc)
            best = utc if best is None else max(best, utc)
        expect[taxi] = (len(pts), late, lag)
    assert got == expect
