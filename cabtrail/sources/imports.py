"""Stored points and segments loaded back from Avro container files.

The reader schemas below are ours; Avro resolves the writer's field
order, unions with null and missing fields with defaults against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.schemas import point_avro_schema
from cabtrail.sources.avro import read_avro

# Reader schema of stored points: archive columns in order, plus where they came from.
POINT_READER_SCHEMA = {
    "type": "record", "name": "StoredPoint", "namespace": "cabtrail",
    "fields": [
        {"name": "taxi_id", "type": "string"}, {"name": "time", "type": "string"},
        {"name": "lon", "type": "double"}, {"name": "lat", "type": "double"},
        {"name": "direction", "type": "double"}, {"name": "speed", "type": "double"},
        {"name": "passenger", "type": "int"}, {"name": "utc", "type": "long"},
        {"name": "cell_id", "type": ["null", "string"], "default": None},
        {"name": "batch_id", "type": "long"},
        {"name": "source", "type": "string", "default": "archive"},
    ],
}


def segment_reader_schema() -> dict:
    """The segment record read in the order taxiID, code, points."""
    point = point_avro_schema(nullable=True)
    return {"type": "record", "name": "TrajSegmentAvro", "namespace": "model.avro",
            "fields": [{"name": "taxiID", "type": ["null", "string"]},
                       {"name": "code", "type": ["null", "string"]},
                       {"name": "points", "type": ["null", {"type": "array", "items": point}]}]}


def import_points(spark: SparkSession, path: str) -> DataFrame:
    return read_avro(spark, path, POINT_READER_SCHEMA)


def import_segments(spark: SparkSession, path: str) -> DataFrame:
    raw = read_avro(spark, path, segment_reader_schema())
    return raw.select("code", F.col("taxiID").alias("taxi_id"),
                      F.size("points").alias("n_points"),
                      F.transform("points", _our_point).alias("points"))


def _our_point(p) -> F.Column:
    return F.struct(p["taxiId"].alias("taxi_id"), p["time"].alias("time"), p["lon"].alias("lon"),
                    p["lat"].alias("lat"), p["direction"].alias("direction"),
                    p["speed"].alias("speed"), p["passenger"].alias("passenger"),
                    p["utc"].alias("utc"), p["cellID"].alias("cell_id"))
