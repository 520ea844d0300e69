"""CSV lines and Avro records of points, slim points and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions import avro_binary as ab
from cabtrail.functions.text import point_line
from cabtrail.schemas import point_avro_schema, segment_avro_schema, simple_point_avro_schema
from cabtrail.sources.avro import write_avro


def csv_lines(points: DataFrame) -> DataFrame:
    """``seq, line``: eight fields with epoch milliseconds last."""
    return points.select("seq", point_line("taxi_id", "time", "lon", "lat", "direction",
                                           "speed", "passenger", "utc").alias("line"))


def write_csv_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    lines.select("line").write.mode(mode).text(path)


def point_payloads(points: DataFrame) -> DataFrame:
    """``seq, payload``: the bare Avro record of each point (with ``cell_id``)."""
    rec = ab.point_record_hex("taxi_id", "time", "lon", "lat", "direction", "speed",
                              "passenger", "utc", "cell_id")
    return points.select("seq", ab.payload(rec).alias("payload"))


def simple_point_payloads(slim: DataFrame) -> DataFrame:
    """``seq, row_key, payload``: the bare Avro record of each slim point."""
    rec = ab.simple_point_record_hex("traj_id", "lon", "lat", "utc")
    return slim.select("seq", "row_key", ab.payload(rec).alias("payload"))


def segment_payloads(segments: DataFrame) -> DataFrame:
    """``code, taxi_id, payload``: the bare Avro record of each segment row."""
    rec = ab.segment_record_hex("points", "code", "taxi_id")
    return segments.select("code", "taxi_id", ab.payload(rec).alias("payload"))


def _avro_point(p) -> F.Column:
    """A point struct with the record's field names."""
    return F.struct(p["taxi_id"].alias("taxiId"), p["time"].alias("time"), p["lon"].alias("lon"),
                    p["lat"].alias("lat"), p["direction"].alias("direction"),
                    p["speed"].alias("speed"), p["passenger"].alias("passenger"),
                    p["utc"].alias("utc"), p["cell_id"].alias("cellID"))


def write_point_avro(points: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Avro container files of the stored point schema."""
    rec = _avro_point(F.struct(*[F.col(c) for c in ("taxi_id", "time", "lon", "lat", "direction",
                                                    "speed", "passenger", "utc", "cell_id")]))
    write_avro(points.select(rec.alias("r")).select("r.*"), path, point_avro_schema(), mode)


def write_simple_point_avro(slim: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Avro container files of the simple point schema."""
    write_avro(slim.select(F.col("traj_id").alias("trajId"), "lon", "lat", "utc"), path,
               simple_point_avro_schema(), mode)


def write_segment_avro(segments: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Avro container files of the segment schema (points, code, taxiID)."""
    out = segments.select(F.transform("points", _avro_point).alias("points"), "code",
                          F.col("taxi_id").alias("taxiID"))
    write_avro(out, path, segment_avro_schema(), mode)
