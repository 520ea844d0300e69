"""Fixed schemas of the feed, the stored records and the Avro payloads.

Nothing is inferred: every reader passes one of these.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The position topic as stored: one message per row.
GPS_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
])

# What the jobs read from the topic.
LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Columns of a parsed point, in record order.
POINT_FIELDS = ["taxi_id", "time", "lon", "lat", "direction", "speed", "passenger", "utc"]
POINT_COLUMNS = ["seq"] + POINT_FIELDS
POINT_WITH_CELL_COLUMNS = POINT_COLUMNS + ["cell_id"]

# A stored point (the record kept in segments and the archive).
STORED_POINT = T.StructType([
    T.StructField("taxi_id", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("direction", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("passenger", T.IntegerType()),
    T.StructField("utc", T.LongType()),
    T.StructField("cell_id", T.StringType()),
])

# A point inside our own segment and trajectory tables keeps its arrival number.
SEGMENT_POINT = T.StructType([T.StructField("seq", T.LongType())] + STORED_POINT.fields)

POINT_ARCHIVE = T.StructType(STORED_POINT.fields + [
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

SEGMENT_ARCHIVE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("taxi_id", T.StringType()),
    T.StructField("points", T.ArrayType(STORED_POINT)),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

# Avro schemas of the stored records (field names as the record formats define them).
POINT_AVRO_FIELDS = [
    ("taxiId", "string"), ("time", "string"), ("lon", "double"), ("lat", "double"),
    ("direction", "double"), ("speed", "double"), ("passenger", "int"), ("utc", "long"),
    ("cellID", "string"),
]
SIMPLE_POINT_AVRO_FIELDS = [("trajId", "string"), ("lon", "double"), ("lat", "double"),
                            ("utc", "long")]


def avro_record(name: str, fields, namespace: str = "model.avro", nullable: bool = False) -> dict:
    """An Avro record schema; with ``nullable`` every field is a union with null."""
    out = []
    for fname, ftype in fields:
        out.append({"name": fname, "type": ["null", ftype] if nullable else ftype})
    return {"type": "record", "name": name, "namespace": namespace, "fields": out}


def point_avro_schema(nullable: bool = False) -> dict:
    return avro_record("TrajPointAvro", POINT_AVRO_FIELDS, nullable=nullable)


def simple_point_avro_schema(nullable: bool = False) -> dict:
    return avro_record("SimplePointAvro", SIMPLE_POINT_AVRO_FIELDS, nullable=nullable)


def segment_avro_schema(nullable: bool = False, order=("points", "code", "taxiID")) -> dict:
    point = point_avro_schema(nullable)
    types = {"points": {"type": "array", "items": point}, "code": "string", "taxiID": "string"}
    fields = []
    for fname in order:
        ftype = types[fname]
        fields.append({"name": fname, "type": ["null", ftype] if nullable else ftype})
    return {"type": "record", "name": "TrajSegmentAvro", "namespace": "model.avro",
            "fields": fields}


def to_json(schema: dict) -> str:
    return json.dumps(schema, separators=(",", ":"))
