"""Distances and speeds between the fixes of a segment."""

import pytest

from cabtrail.operators.segments import speed_profile


def test_speed_profile(spark):
    """Made-up fixes on a meridian, where 0.001 degrees are 111.19 m."""
    rows = [("a", "T1", 1, 11, 0, 30.000), ("a", "T1", 2, 12, 10_000, 30.001), ("a", "T1", 3, 9, 10_000, 30.001),
            ("a", "T1", 4, 14, 11_000, 30.002), ("a", "T1", 5, 8, 11_000, 30.003), ("b", "T1", 1, 20, 0, 30.0)]
    points = spark.createDataFrame(rows, "code string, taxi_id string, pos int, seq long, utc long, lat double").selectExpr("*", "114.36D AS lon")
    moving, single = speed_profile(points).orderBy("code").collect()
    assert moving.distance_m == pytest.approx(333.585, abs=0.01)
    assert moving.mean_kmh == pytest.approx(333.585 * 3.6 / 11, abs=0.01)
    assert moving.max_kmh == pytest.approx(111.195 * 3.6, abs=0.01)
    assert moving.jumps == [14, 8]
    assert tuple(single)[2:] == (0.0, None, None, [])
