"""Passenger changes, occupied trips and their counts per cell and hour.

Per taxi (id compared verbatim) points are taken in (utc, seq) order. The
delta of a point is its passenger value minus that of the taxi's previous
point, with 0 before the first point, so a taxi first seen occupied gives
a pickup. With a 0/1 flag, +1 is a pickup and -1 a drop-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.geohash import with_geohash
from cabtrail.functions.timekeys import HOUR_FORMAT, format_millis
from cabtrail.operators.sequence import (CHUNK, CHUNK_SEQS, previous_value, seq_chunk,
                                         time_chunk)

TIME_ORDER = ("utc", "seq")
ARRIVAL_ORDER = ("seq",)


def _time_order():
    return [F.col(c) for c in TIME_ORDER]


def occupancy_delta(points: DataFrame,
                    keep: tuple[str, ...] = (), order: tuple[str, ...] = TIME_ORDER,
                    seq_unit: int = CHUNK_SEQS) -> DataFrame:
    """``seq, taxi_id, utc, lat, lon, delta`` (plus ``keep``) for every point.

    ``points`` must hold one row per ``seq``. ``order`` is (utc, seq) by
    default, which is reproducible; ``ARRIVAL_ORDER`` gives what a per-taxi
    stream in arrival order computes.
    """
    chunk = seq_chunk("seq", seq_unit) if order[0] == "seq" else time_chunk(order[0])
    prev = previous_value(points, ["taxi_id"], [F.col(c) for c in order], "passenger", "_prev_p",
                          default=0, chunk=chunk)
    return prev.select("seq", "taxi_id", "utc", "lat", "lon",
                       (F.col("passenger") - F.col("_prev_p")).cast("int").alias("delta"), *keep)


def occupancy_changes(points: DataFrame,
                      keep: tuple[str, ...] = (), order: tuple[str, ...] = TIME_ORDER,
                      seq_unit: int = CHUNK_SEQS) -> DataFrame:
    """Points where the passenger value changes (delta not 0)."""
    return occupancy_delta(points, keep, order, seq_unit).filter(F.col("delta") != 0)


def occupied_trips(points: DataFrame) -> DataFrame:
    """Maximal runs of consecutive points with ``passenger > 0``, one row per run.

    Runs are numbered by a running count of run starts. The
    count runs per time chunk, and a per-chunk summary (last point
    occupied? starts counted?) carries it across chunk boundaries.
    """
    occ = (F.col("passenger") > 0)
    c = points.withColumn("_occ", occ).withColumn(CHUNK, time_chunk("utc"))
    local = Window.partitionBy("taxi_id", CHUNK).orderBy(*_time_order())
    prev_occ = F.coalesce(F.lag("_occ").over(local), F.lit(False))
    c = c.withColumn("_start", (F.col("_occ") & ~prev_occ).cast("long"))
    c = c.withColumn("_cum", F.sum("_start").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    across = Window.partitionBy("taxi_id").orderBy(CHUNK)
    summary = (c.groupBy("taxi_id", CHUNK)
               .agg(F.sum("_start").alias("_starts"),
                    F.max_by("_occ", F.struct(*_time_order())).alias("_last_occ"),
                    F.min_by("_occ", F.struct(*_time_order())).alias("_first_occ"))
               .withColumn("_join", F.coalesce(F.lag("_last_occ").over(across), F.lit(False))
                           & F.col("_first_occ"))
               .withColumn("_net", F.col("_starts") - F.col("_join").cast("long"))
               .withColumn("_carry", F.coalesce(
                   F.sum("_net").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("taxi_id", CHUNK, "_join", "_carry"))
    numbered = (c.join(summary, on=["taxi_id", CHUNK], how="left")
                .withColumn("_trip", F.col("_cum") - F.col("_join").cast("long") + F.col("_carry"))
                .filter(F.col("_occ")))
    first = F.min_by(F.struct("seq", "utc", "lat", "lon"), F.struct(*_time_order()))
    last = F.max_by(F.struct("utc", "lat", "lon"), F.struct(*_time_order()))
    trips = (numbered.groupBy("taxi_id", "_trip")
             .agg(first.alias("_s"), last.alias("_e"), F.count(F.lit(1)).alias("n_points")))
    return trips.select("taxi_id", F.col("_s.seq").alias("start_seq"),
                        F.col("_s.utc").alias("start_utc"), F.col("_s.lat").alias("start_lat"),
                        F.col("_s.lon").alias("start_lon"), F.col("_e.utc").alias("end_utc"),
                        F.col("_e.lat").alias("end_lat"), F.col("_e.lon").alias("end_lon"),
                        "n_points")


def trip_flows(trips: DataFrame, precision: int = 5) -> DataFrame:
    """Occupied trips between pairs of cells by the hour in which they start, with their mean length in minutes.

    Counts roll up: those of a shorter precision are sums over the cells within.
    """
    placed = with_geohash(with_geohash(trips, "from_cell", precision, "start_lat", "start_lon"), "to_cell", precision, "end_lat", "end_lon")
    return (placed.groupBy("from_cell", "to_cell", format_millis("start_utc", HOUR_FORMAT).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg((F.col("end_utc") - F.col("start_utc")) / 60_000).alias("mean_minutes")))


def pickup_dropoff_by_cell_hour(changes: DataFrame) -> DataFrame:
    """Pickups, drop-offs and distinct taxis per (cell, hour); ``changes`` carries ``cell_id``."""
    return (changes.withColumn("hour", format_millis("utc", HOUR_FORMAT))
            .groupBy("cell_id", "hour")
            .agg(F.count(F.when(F.col("delta") > 0, 1)).alias("pickups"),
                 F.count(F.when(F.col("delta") < 0, 1)).alias("dropoffs"),
                 F.count_distinct("taxi_id").alias("taxis")))
