"""Plan shape: batch queries stay in the JVM, read only the columns they need, and prune days."""

import pytest
from pyspark.sql import functions as F

from cabtrail.plans import catalog as q, jobs
from cabtrail.sinks import tables as tb


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["segment_summary", "segments", "occupancy_changes", "first_per_window",
                                  "late_point_audit", "csv_export", "point_avro_export"])
def test_no_python_in_batch_plans(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_feed_scan_reads_two_columns(spark, small_dir):
    plan = _plan(q.segment_summary(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan or "struct<seq:bigint,value:string>" in plan


def test_day_filter_prunes_partitions(spark, small_dir, tmp_path):
    table = jobs.daily_trajectory_job(spark, f"{small_dir}/gps_lines.parquet", str(tmp_path / "out"))
    days = sorted(r.day for r in table.select("day").distinct().collect())
    one = tb.read_table(spark, tb.DAILY_TRAJECTORY_TABLE, str(tmp_path / "out/daily_trajectory_table")) \
        .filter(F.col("day") == days[0])
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert one.count() == table.filter(F.col("day") == days[0]).count()


def test_command_line(spark, small_dir, tmp_path, capsys):
    jobs.main(["segment", "--input", f"{small_dir}/gps_lines.parquet", "--output", str(tmp_path / "cli"),
               "--preview", "0"])
    assert "segment:" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "cli/segment_table")).count() > 0


def test_a_repeated_append_changes_nothing(spark, small_dir, tmp_path):
    from cabtrail.sinks.documents import read_documents
    for name in ("line_validation", "point_document", "occupancy_change", "trip_flow"):
        out = str(tmp_path / name)
        first, second = (jobs.JOBS[name](spark, q.lines_path(small_dir), out, mode="append").count() for _ in range(2))
        assert first == second > 0, name
        if name == "occupancy_change":
            assert read_documents(spark, f"{out}/documents").count() == first
