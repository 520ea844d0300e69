"""Jobs that mend, restore, load and search stored points.

* :func:`merge_lines` merges messages into the keyed tables, to backfill what a stream lost.
* :func:`restore_archives` rebuilds one clean point table from two old stores.
* :func:`store_cells` prepares the cells of a wide-column store in row-key order.
* :func:`write_place_store` and :func:`look_up` answer who was where from a store in place order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.geohash import covering_cells, with_geohash
from cabtrail.functions.parsing import parse_time_utc_millis
from cabtrail.functions.timekeys import DAY_FORMAT, format_millis
from cabtrail.operators.fences import CITY_FENCE, OPEN_FENCE, Fence, within
from cabtrail.operators.ingest import FINE_PRECISION, accepted, parse_to_keep, rejected, with_cell
from cabtrail.operators.sampling import simple_points
from cabtrail.operators.segments import ordered_points, segment_rows
from cabtrail.sinks import tables as tb
from cabtrail.sinks.exports import segment_payloads
from cabtrail.sinks.versioned import merge_rows, read_versioned
from cabtrail.sources.lines import read_topic_table, spread

TABLES = {"point": tb.POINT_TABLE, "segment": tb.SEGMENT_TABLE, "cell_minute": tb.CELL_MINUTE_TABLE, "day": tb.DAILY_TRAJECTORY_TABLE}


# ---- backfill ----------------------------------------------------------------------------

def topic_range(spark: SparkSession, path: str, partition: int, first: int | None = None, last: int | None = None) -> DataFrame:
    """Stored messages of one partition from offset ``first`` to ``last``, both included; all by default."""
    lines = read_topic_table(spark, path).filter(F.col("kafka_partition") == partition)
    if first is not None:
        lines = lines.filter(F.col("kafka_offset") >= first)
    return lines if last is None else lines.filter(F.col("kafka_offset") <= last)


def merge_lines(spark: SparkSession, lines: DataFrame, output: str, run: str, tz: str = "UTC") -> None:
    """Merge messages into the point, segment, cell-minute and day tables under ``output``.

    The latest arrival per key wins, and segments gain the points they lack; so merging
    messages that are stored already changes nothing. Lines are parsed once, into ``merged/<run>``,
    from where all four tables take their points and ``rejects/<run>`` the bad lines.
    """
    parse_to_keep(spread(lines.select("seq", "value")), tz).write.mode("overwrite").parquet(f"{output}/merged/{run}")
    parsed = spark.read.parquet(f"{output}/merged/{run}")
    rejected(parsed).dropDuplicates(["seq"]).write.mode("overwrite").parquet(f"{output}/rejects/{run}")
    points = accepted(parsed, keep=("cell_id",))
    fenced, city = within(points, OPEN_FENCE), within(points, CITY_FENCE)
    rows = {"point": tb.point_table_rows(fenced), "segment": segment_rows(fenced),
            "cell_minute": tb.cell_minute_rows(simple_points(city, keep=("taxi_id",))), "day": tb.daily_trajectory_rows(city)}
    for name, spec in TABLES.items():
        merge_rows(spark, spec, f"{output}/{name}", rows[name])


def stored_points(spark: SparkSession, output: str) -> DataFrame:
    """``table_name, row_key, taxi_id, utc, seq`` of every point in the four tables."""
    fields = {"point": ("row_key", "seq"), "cell_minute": ("traj_id", "utc", "seq"), "day": ("taxi_id", "utc", "seq")}
    read = {name: read_versioned(spark, spec, f"{output}/{name}", fields.get(name)) for name, spec in TABLES.items()}
    read["segment"] = read["segment"].select(F.col("code").alias("row_key"), "taxi_id", F.explode("points").alias("p")).select("row_key", "taxi_id", "p.utc", "p.seq")
    read["cell_minute"] = read["cell_minute"].withColumn("taxi_id", F.expr("substring(traj_id, 10)"))  # after the day and a hyphen
    found = None
    for name, table in read.items():
        rows = table.select(F.lit(name).alias("table_name"), "row_key", "taxi_id", "utc", "seq")
        found = rows if found is None else found.unionByName(rows)
    return found


# ---- restoring ---------------------------------------------------------------------------

RESTORED_KEY = ["taxi_id", "utc", "lon", "lat", "direction", "speed", "passenger"]


def restore_archives(spark: SparkSession, points: DataFrame, segments: DataFrame, output: str) -> DataFrame:
    """One row per distinct point of a flat and a nested archive, with half-filled records repaired.

    A record without ``utc`` gets it from its time text; its fields that the old parser left
    at 0 are unknown. Records without a time or a place are stored under ``<output>/rejects``.
    """
    flat = points.select("taxi_id", "written_at", F.struct(*[c for c in points.columns if c not in ("taxi_id", "written_at")]).alias("p"), F.lit(True).alias("flat"))
    nested = segments.select("taxi_id", "written_at", F.explode("points").alias("p"), F.lit(False).alias("flat"))
    fields = ["time", "lon", "lat", "direction", "speed", "passenger", "utc"]
    rows = flat.select("taxi_id", "written_at", "flat", F.lit(False).alias("missing"), *[f"p.{c}" for c in fields]).unionByName(
        nested.select("taxi_id", "written_at", "flat", F.col("p").isNull().alias("missing"), *[f"p.{c}" for c in fields]))
    broken = F.coalesce(F.col("utc") == 0, F.lit(True))
    known = lambda c: F.when(~F.col("broken") | (F.col(c) != 0), F.col(c)).alias(c)
    rows = rows.withColumn("broken", broken).withColumn("utc", F.when(broken, parse_time_utc_millis(F.col("time"))).otherwise(F.col("utc")))
    rows = rows.select("taxi_id", "written_at", "flat", "missing", "time", "utc", "lon", "lat", *[known(c) for c in ("direction", "speed", "passenger")])
    placed = (~F.isnan("lon") & ~F.isnan("lat") & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90) & ~((F.col("lon") == 0) & (F.col("lat") == 0)))
    good = F.coalesce(~F.col("missing") & F.col("utc").isNotNull() & placed, F.lit(False))
    rows.filter(~good).drop("missing").write.mode("overwrite").parquet(f"{output}/rejects")
    merged = rows.filter(good).groupBy(*RESTORED_KEY).agg(F.max("written_at").alias("last_written_at"), F.max("flat").alias("in_points"), F.max(~F.col("flat")).alias("in_segments"))
    (with_cell(merged).withColumn("day", format_millis("utc", DAY_FORMAT)).sortWithinPartitions("day", "taxi_id", "utc")
     .write.mode("overwrite").partitionBy("day").parquet(f"{output}/points"))
    return spark.read.parquet(f"{output}/points").select(*RESTORED_KEY, "cell_id", "last_written_at", "in_points", "in_segments")


# ---- bulk load ---------------------------------------------------------------------------

def store_cells(spark: SparkSession, point_table: DataFrame, segment_table: DataFrame, output: str) -> DataFrame:
    """The cells of a wide-column store, each store table in the bytewise order of its row keys.

    Files follow each other in key order, so a bulk loader hands each to one region. The points
    of a segment stand in order of arrival, as the live job keeps them.
    """
    taxi = point_table.select(F.lit("taxiTable").alias("table_name"), "row_key", F.lit("taxiData").alias("family"), F.col("taxi_id").alias("qualifier"),
                              F.col("utc").alias("version"), F.encode("line", "UTF-8").alias("value"))
    arrived = segment_payloads(segment_table.withColumn("points", ordered_points(F.col("points"), "seq")))
    segment = arrived.select(F.lit("segmentTable").alias("table_name"), F.col("code").alias("row_key"), F.lit("segmentData").alias("family"),
                             F.col("taxi_id").alias("qualifier"), F.lit(None).cast("long").alias("version"), F.col("payload").alias("value"))
    stored = []
    for name, cells in (("taxiTable", taxi), ("segmentTable", segment)):
        cells.repartitionByRange("row_key", "qualifier").sortWithinPartitions("row_key", "qualifier").write.mode("overwrite").parquet(f"{output}/{name}")
        stored.append(spark.read.parquet(f"{output}/{name}"))
    return stored[0].unionByName(stored[1])


# ---- place store -------------------------------------------------------------------------

#: Characters of the cells that folders are named by.
FOLDER_PRECISION = 4


def write_place_store(points: DataFrame, path: str, mode: str = "overwrite") -> None:
    """All points in place order, one per (fine cell, time, taxi), the last arrival winning."""
    keyed = with_geohash(points, "cell8", FINE_PRECISION).select("cell8", "utc", "taxi_id", "seq", "lon", "lat", "speed", "passenger")
    latest = tb.latest_by_seq(keyed, ["cell8", "utc", "taxi_id"]).withColumn("area", F.substring("cell8", 1, FOLDER_PRECISION))
    (latest.repartitionByRange("cell8", "utc").sortWithinPartitions("area", "cell8", "utc", "taxi_id")
     .write.mode(mode).partitionBy("area").parquet(path))


def look_up(spark: SparkSession, path: str, area: Fence, start_ms: int, end_ms: int) -> DataFrame:
    """Stored points inside ``area`` from ``start_ms`` up to, but not including, ``end_ms``.

    Only folders whose cells meet the area are opened, and within them only the row groups whose
    cells and times do; the points' own coordinates then decide.
    """
    cells = covering_cells(area.min_lon, area.max_lon, area.min_lat, area.max_lat)
    folders = sorted({c[:FOLDER_PRECISION] for c in cells})
    stored = spark.read.parquet(path)
    short = [c for c in cells if len(c) < FOLDER_PRECISION]
    if short:
        near = F.lit(False)
        for cell in short:
            near = near | F.col("area").startswith(cell)
    else:
        near = F.col("area").isin(folders) & (F.col("cell8") >= min(cells)) & (F.col("cell8") <= max(cells) + "~")
    return (stored.filter(near & (F.col("utc") >= start_ms) & (F.col("utc") < end_ms) & area.contains())
            .select("cell8", "utc", "taxi_id", "seq", "lon", "lat", "speed", "passenger"))
