"""Tables that are merged into, compacted and read by others meanwhile. All rows are made up."""

from cabtrail.sinks import tables as tb
from cabtrail.sinks.versioned import compact, current, merge_rows, read_versioned


def status(spark, *rows):
    """Rows of (vehicle, seq, utc)."""
    return spark.createDataFrame([(v, v.lower(), seq, utc, 1.0, 2.0, 3.0, 0, "s00t") for v, seq, utc in rows], tb.FLEET_STATUS.schema)


def seen(spark, root):
    return sorted((r.vehicle_id, r.seq, r.utc) for r in read_versioned(spark, tb.FLEET_STATUS, root).collect())


def test_batches_merge_and_compact_without_a_change_for_readers(spark, tmp_path):
    root, other = str(tmp_path / "t"), spark.newSession()
    assert seen(spark, root) == []
    for n, rows in enumerate([[("A", 1, 10), ("B", 2, 10)], [("A", 3, 5), ("B", 4, 10)]]):
        status(spark, *rows).write.parquet(f"{root}/batch_id={n}")
    latest = [("A", 1, 10), ("B", 4, 10)]
    assert seen(spark, root) == seen(other, root) == latest
    compact(spark, tb.FLEET_STATUS, root)
    assert seen(spark, root) == seen(other, root) == latest
    version = current(spark, root)[0]
    compact(spark, tb.FLEET_STATUS, root)
    assert current(spark, root)[0] == version and seen(other, root) == latest
    # An older arrival that is streamed after the compaction does not replace a newer one.
    status(spark, ("A", 0, 9), ("C", 9, 1)).write.parquet(f"{root}/batch_id=2")
    assert seen(other, root) == [*latest, ("C", 9, 1)]
    compact(other, tb.FLEET_STATUS, root)
    assert seen(spark, root) == [*latest, ("C", 9, 1)]


def test_half_written_folders_are_not_read(spark, tmp_path):
    root = str(tmp_path / "t")
    status(spark, ("A", 1, 10)).write.parquet(f"{root}/batch_id=0")
    status(spark, ("A", 2, 20)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/batch_id=1")
    assert seen(spark, root) == [("A", 1, 10)]


def test_segments_gain_the_points_they_lack(spark, tmp_path):
    root = str(tmp_path / "t")
    point = lambda seq, utc: (seq, "T", "t", 1.0, 2.0, 0.0, 0.0, 0, utc, "wt3m")
    segment = lambda *points: spark.createDataFrame([("20240101", "20240101080000wt3m", "T", len(points), list(points))], tb.SEGMENT_TABLE.schema)
    merge_rows(spark, tb.SEGMENT_TABLE, root, segment(point(1, 5), point(4, 9)))
    for _ in range(2):  # merging again changes nothing
        merge_rows(spark, tb.SEGMENT_TABLE, root, segment(point(4, 9), point(7, 5), point(2, 7)))
        row, = read_versioned(spark, tb.SEGMENT_TABLE, root).collect()
        assert row.n_points == 4 and [p.seq for p in row.points] == [1, 7, 2, 4]
