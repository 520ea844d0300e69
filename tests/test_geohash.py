import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cabtrail.functions.geohash import BASE32, with_geohash

EXAMPLES = [
    (57.64911, 10.40744, "u4pruydq"), (30.53, 114.36, "wt3mdmf6"), (30.531, 114.361, "wt3mdmgp"),
    (30.6, 114.36, "wt3q46d3"), (30.5859375, 114.2578125, "wt3q0000"),
    (30.5859374, 114.2578124, "wt3jzzzz"), (0.0, 0.0, "s0000000"), (90.0, 180.0, "zzzzzzzz"),
    (-90.0, -180.0, "00000000"), (-1e-20, -1e-20, "7zzzzzzz"),
]


def bisect_geohash(lat: float, lon: float, precision: int) -> str:
    """Brute force: halve the ranges bit by bit, longitude first; a midpoint goes up."""
    ranges = [[-180.0, 180.0], [-90.0, 90.0]]
    bits = []
    for i in range(5 * precision):
        lo, hi = ranges[i % 2]
        v = lon if i % 2 == 0 else lat
        mid = (lo + hi) / 2
        if v >= mid:
            bits.append(1)
            ranges[i % 2][0] = mid
        else:
            bits.append(0)
            ranges[i % 2][1] = mid
    return "".join(BASE32[int("".join(map(str, bits[k:k + 5])), 2)] for k in range(0, len(bits), 5))


def test_known_cells(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in EXAMPLES], "lat double, lon double")
    got = [r.g for r in with_geohash(df, "g", 8).collect()]
    assert got == [c for _, _, c in EXAMPLES]
    assert [bisect_geohash(a, b, 8) for a, b, _ in EXAMPLES] == got


def _edges(n_bits, half):
    step = 2 * half / (1 << n_bits)
    return st.integers(0, (1 << n_bits)).map(lambda i: i * step - half).flatmap(
        lambda e: st.sampled_from([e, math.nextafter(e, -math.inf), math.nextafter(e, math.inf)]))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.floats(-90, 90), _edges(20, 90.0)).filter(lambda x: -90 <= x <= 90),
                          st.one_of(st.floats(-180, 180), _edges(20, 180.0)).filter(lambda x: -180 <= x <= 180)),
                min_size=1, max_size=40))
def test_matches_bisection(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    rows = with_geohash(with_geohash(df, "g8", 8), "g5", 5).collect()
    for r in rows:
        assert r.g8 == bisect_geohash(r.lat, r.lon, 8)
        assert r.g5 == bisect_geohash(r.lat, r.lon, 5)
        assert r.g8.startswith(r.g5[:4])
