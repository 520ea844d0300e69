"""Batch jobs: raw position lines in, keyed tables, documents and rejects out.

Each job reads the feed with a fixed schema, quarantines lines that do
not parse into ``<output>/rejects``, computes its table from the whole
input and writes it under ``<output>``. Tables are recomputed from all
input, so running a job twice on the same input leaves its outputs
unchanged. Run one from the command line::

    python -m cabtrail.plans.jobs segment --input gps_lines.parquet --output out/ --mode overwrite
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators import trip_times
from cabtrail.operators.dispatch import nearest_free
from cabtrail.operators.fences import CITY_FENCE, OPEN_FENCE, Fence, moving_points, within
from cabtrail.operators.ingest import accepted, parse_lines, rejected, with_cell
from cabtrail.operators.occupancy import occupancy_changes, occupied_trips, trip_flows
from cabtrail.operators.sampling import first_per_window, simple_points
from cabtrail.operators.segments import segment_rows
from cabtrail.operators.thinning import thinned
from cabtrail.operators.traffic import hotspots, pickup_counts, traffic_speeds
from cabtrail.operators.versions import compact_segments, latest_point_versions
from cabtrail.schemas import POINT_WITH_CELL_COLUMNS
from cabtrail.sinks import tables as tb
from cabtrail.sinks.documents import documents, read_documents, write_documents
from cabtrail.sinks.versioned import current, publish, switch
from cabtrail.sources.archives import read_point_archive, read_segment_archive
from cabtrail.sources.lines import drop_redelivered, read_lines

CHANGE_COLUMNS = ["seq", "taxi_id", "utc", "lat", "lon", "delta"]


class RejectedLines(RuntimeError):
    """Raised in fail-fast mode when the feed holds a line that does not parse."""


def _parse(spark: SparkSession, input_path: str, tz: str) -> DataFrame:
    """The parsed feed. A job's table and its rejects each scan it anew: two columns read
    twice cost less than a copy of the whole feed on the executors."""
    return parse_lines(read_lines(spark, input_path, dedupe=False), tz)


def quarantine(parsed: DataFrame, output: str, mode: str = "overwrite") -> None:
    """Writes the rejected lines, one per ``seq``, with their reasons to ``<output>/rejects``."""
    drop_redelivered(rejected(parsed)).write.mode(mode).parquet(f"{output}/rejects")


def preview(df: DataFrame, rows: int) -> None:
    """Prints the first rows, as the console preview of the streaming form does."""
    if rows > 0:
        df.show(rows, truncate=False)


def _points_with_cell(parsed: DataFrame) -> DataFrame:
    return with_cell(accepted(parsed)).select(*POINT_WITH_CELL_COLUMNS)


def point_archive_job(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite",
                      tz: str = "UTC", preview_rows: int = 20, fence: Fence = OPEN_FENCE) -> DataFrame:
    """Lines → points inside the open fence → point table keyed by (cell8, utc, taxi_id)."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    tb.write_table(tb.point_table_rows(within(accepted(parsed), fence)), tb.POINT_TABLE, f"{output}/point_table", mode)
    stored = tb.read_table(spark, tb.POINT_TABLE, f"{output}/point_table", resolve=(mode == "append"))
    preview(stored, preview_rows)
    return stored


def segment_job(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite",
                tz: str = "UTC", preview_rows: int = 20, fence: Fence = OPEN_FENCE) -> DataFrame:
    """Lines → open-fence points → half-hour segments per (cell, taxi) → segment table."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    rows = segment_rows(within(_points_with_cell(parsed), fence))
    tb.write_table(rows, tb.SEGMENT_TABLE, f"{output}/segment_table", mode)
    stored = tb.read_table(spark, tb.SEGMENT_TABLE, f"{output}/segment_table", resolve=(mode == "append"))
    preview(stored, preview_rows)
    return stored


def occupancy_change_job(spark: SparkSession, input_path: str, output: str,
                         mode: str = "overwrite", tz: str = "UTC", fence: Fence = CITY_FENCE) -> DataFrame:
    """Lines → city-fence points → passenger changes → change table and search documents."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    points = drop_redelivered(within(_points_with_cell(parsed), fence))
    changes = occupancy_changes(points)
    changes.select(*CHANGE_COLUMNS).write.mode(mode).parquet(f"{output}/changes")
    stored = drop_redelivered(spark.read.parquet(f"{output}/changes"))
    write_documents(documents(stored), f"{output}/documents", "overwrite" if mode == "append" else mode)
    return stored.select(*CHANGE_COLUMNS)


def trip_flow_job(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite", tz: str = "UTC",
                  fence: Fence = CITY_FENCE, precision: int = 5) -> DataFrame:
    """Lines → city-fence points → occupied trips → how many go from cell to cell in each hour."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    occupied_trips(drop_redelivered(within(_points_with_cell(parsed), fence))).write.mode(mode).parquet(f"{output}/trips")
    # A repeated append stores the same trips again; each counts once.
    trips = spark.read.parquet(f"{output}/trips").dropDuplicates(["taxi_id", "start_seq"])
    trip_flows(trips, precision).write.mode("overwrite" if mode == "append" else mode).parquet(f"{output}/flows")
    return spark.read.parquet(f"{output}/flows")


def _stored(result: DataFrame, path: str, mode: str) -> DataFrame:
    """Writes a table that follows from the whole input, so that a repeated append replaces it, and reads it back."""
    result.write.mode("overwrite" if mode == "append" else mode).parquet(path)
    return result.sparkSession.read.parquet(path)


def free_taxi_search_job(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite", tz: str = "UTC",
                         fence: Fence = CITY_FENCE, most: int = 3, within_m: float = 1000.0) -> DataFrame:
    """Lines → city-fence points → pickups → the free vehicles that were nearest to each."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    points = drop_redelivered(within(_points_with_cell(parsed), fence))
    pickups = occupancy_changes(points).filter("delta > 0")
    return _stored(nearest_free(points, pickups, most, within_m), f"{output}/free_taxis", mode)


def trip_time_model_job(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite", tz: str = "UTC",
                        fence: Fence = CITY_FENCE) -> DataFrame:
    """Lines → occupied trips → a model of how long trips take, and what it says of each trip, learned from others.

    ``<output>/paces`` and ``<output>/durations`` are the model, which ``trip_times.estimate`` takes
    for new trips; ``<output>/errors`` has its error beside that of the median.
    """
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    trips = _stored(occupied_trips(drop_redelivered(within(_points_with_cell(parsed), fence))), f"{output}/trips", mode)
    paces = _stored(trip_times.learn_paces(trips), f"{output}/paces", mode)
    durations = _stored(trip_times.learn_durations(trips, paces), f"{output}/durations", mode)
    estimated = trip_times.estimate(trip_times.with_minutes(trips), paces, durations, without=trip_times.own_part())
    estimated = _stored(estimated.select("start_seq", "minutes", "minutes_est"), f"{output}/estimates", mode)
    preview(_stored(trip_times.errors(estimated), f"{output}/errors", mode), 1)
    return estimated


def segment_thinning_job(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite", tz: str = "UTC",
                         fence: Fence = OPEN_FENCE, within_m: float = 20.0) -> DataFrame:
    """Lines → open-fence points → half-hour segments → segments without the points that an even move explains."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    rows = thinned(segment_rows(within(_points_with_cell(parsed), fence)), within_m)
    tb.write_table(rows, tb.THINNED_SEGMENTS, f"{output}/thinned_segments", mode)
    return tb.read_table(spark, tb.THINNED_SEGMENTS, f"{output}/thinned_segments", resolve=(mode == "append"))


def traffic_speed_job(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite", tz: str = "UTC",
                      fence: Fence = CITY_FENCE) -> DataFrame:
    """Lines → moving city-fence points → speed of traffic per small cell and half hour."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    moving = drop_redelivered(moving_points(within(accepted(parsed), fence)))
    return _stored(traffic_speeds(moving), f"{output}/traffic", mode)


def pickup_hotspot_job(spark: SparkSession, input_path: str, output: str, mode: str = "overwrite", tz: str = "UTC",
                       fence: Fence = CITY_FENCE, best: int = 50) -> DataFrame:
    """Lines → city-fence points → pickups → the cells and hours around which they exceed chance most."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    changes = occupancy_changes(drop_redelivered(within(_points_with_cell(parsed), fence)))
    counts = _stored(pickup_counts(changes), f"{output}/pickups", mode)
    return _stored(hotspots(counts, fence, best), f"{output}/hotspots", mode)


def daily_trajectory_job(spark: SparkSession, input_path: str, output: str,
                         mode: str = "overwrite", tz: str = "UTC", fence: Fence = CITY_FENCE) -> DataFrame:
    """Lines → city-fence points → one stored point per (day, taxi, utc)."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    rows = tb.daily_trajectory_rows(within(_points_with_cell(parsed), fence))
    tb.write_table(rows, tb.DAILY_TRAJECTORY_TABLE, f"{output}/daily_trajectory_table", mode)
    return tb.read_table(spark, tb.DAILY_TRAJECTORY_TABLE, f"{output}/daily_trajectory_table", resolve=(mode == "append"))


def cell_minute_index_job(spark: SparkSession, input_path: str, output: str,
                          mode: str = "overwrite", tz: str = "UTC", fence: Fence = CITY_FENCE) -> DataFrame:
    """Lines → city-fence slim points → cell-minute index keyed by (row_key, taxi+utc)."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    slim = simple_points(within(_points_with_cell(parsed), fence), keep=("taxi_id",))
    tb.write_table(tb.cell_minute_rows(slim), tb.CELL_MINUTE_TABLE, f"{output}/cell_minute_table", mode)
    return tb.read_table(spark, tb.CELL_MINUTE_TABLE, f"{output}/cell_minute_table", resolve=(mode == "append"))


def point_document_job(spark: SparkSession, input_path: str, output: str,
                       mode: str = "overwrite", tz: str = "UTC", fence: Fence = CITY_FENCE) -> DataFrame:
    """Lines → city-fence slim points → one search document per point."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    slim = simple_points(drop_redelivered(within(_points_with_cell(parsed), fence)))
    slim.write.mode(mode).parquet(f"{output}/points")
    # Documents have no number of their own, so a repeated append is told by that of their points.
    stored = drop_redelivered(spark.read.parquet(f"{output}/points"))
    write_documents(documents(stored), f"{output}/documents", "overwrite" if mode == "append" else mode)
    return read_documents(spark, f"{output}/documents")


def first_point_sample_job(spark: SparkSession, input_path: str, output: str,
                           mode: str = "overwrite", tz: str = "UTC", fence: Fence = CITY_FENCE) -> DataFrame:
    """Lines → city-fence points → first point per (cell, taxi, minute) → sample table."""
    parsed = _parse(spark, input_path, tz)
    quarantine(parsed, output, mode)
    sample = first_per_window(within(_points_with_cell(parsed), fence))
    tb.write_table(tb.first_point_sample_rows(sample), tb.FIRST_POINT_SAMPLE,
                   f"{output}/first_point_sample", mode)
    return tb.read_table(spark, tb.FIRST_POINT_SAMPLE, f"{output}/first_point_sample",
                         resolve=(mode == "append")).drop("day")


def line_validation_job(spark: SparkSession, input_path: str, output: str,
                        mode: str = "overwrite", tz: str = "UTC", fail_fast: bool = False) -> DataFrame:
    """Split the feed into clean points and rejects.

    In fail-fast mode nothing is written when any line is rejected; the
    error names the first rejected ``seq``. Only the rejected seqs are
    scanned for that check (``min`` is a partial aggregate).
    """
    parsed = _parse(spark, input_path, tz)
    if fail_fast:
        first = rejected(parsed).agg(F.min("seq").alias("s")).collect()[0]["s"]
        if first is not None:
            raise RejectedLines(f"line with seq {first} does not parse; nothing was written")
    clean = drop_redelivered(_points_with_cell(parsed))
    clean.write.mode(mode).parquet(f"{output}/points")
    quarantine(parsed, output, mode)
    stored = spark.read.parquet(f"{output}/points").select(*POINT_WITH_CELL_COLUMNS)
    return drop_redelivered(stored) if mode == "append" else stored


def _compacted(latest: DataFrame, source: str, target: str) -> DataFrame:
    """Readers of ``published(spark, target)`` find the archive itself until its compacted form is complete."""
    spark = latest.sparkSession
    if not current(spark, target)[1]:
        switch(spark, target, [source])
    return publish(spark, target, latest)


def compact_point_archive(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Latest write per (taxi_id, utc) as a new version of ``target``; the source is left as it is.

    Sessions that read ``versioned.published(spark, target)`` get the new table from then on.
    """
    return _compacted(latest_point_versions(read_point_archive(spark, source)), source, target)


def compact_segment_archive(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Latest write per (code, taxi_id) as a new version of ``target``; the source is left as it is."""
    return _compacted(compact_segments(read_segment_archive(spark, source)), source, target)


JOBS = {
    "point_archive": point_archive_job,
    "segment": segment_job,
    "occupancy_change": occupancy_change_job,
    "daily_trajectory": daily_trajectory_job,
    "cell_minute_index": cell_minute_index_job,
    "point_document": point_document_job,
    "first_point_sample": first_point_sample_job,
    "line_validation": line_validation_job,
    "trip_flow": trip_flow_job,
    "free_taxi_search": free_taxi_search_job,
    "trip_time_model": trip_time_model_job,
    "segment_thinning": segment_thinning_job,
    "traffic_speed": traffic_speed_job,
    "pickup_hotspot": pickup_hotspot_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one batch job over a stored position feed.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="Parquet copy of the position topic")
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "ignore"])
    parser.add_argument("--tz", default="UTC", help="zone of the time text in the lines")
    parser.add_argument("--fence", type=Fence.parse, help="min_lon,max_lon,min_lat,max_lat, bounds included")
    parser.add_argument("--fail-fast", action="store_true", help="line_validation: stop on a bad line")
    parser.add_argument("--preview", type=int, default=20, help="rows to print (point_archive, segment)")
    args = parser.parse_args(argv)
    from cabtrail.session import build_session
    spark = build_session()
    kwargs = {"mode": args.mode, "tz": args.tz}
    if args.job == "line_validation":
        kwargs["fail_fast"] = args.fail_fast
    elif args.fence:
        kwargs["fence"] = args.fence
    if args.job in ("point_archive", "segment"):
        kwargs["preview_rows"] = args.preview
    result = JOBS[args.job](spark, args.input, args.output, **kwargs)
    print(f"{args.job}: {result.count()} rows stored under {args.output}")


if __name__ == "__main__":
    main()
