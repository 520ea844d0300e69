"""Avro container files, read and written through Spark's Avro file format.

Reads take an explicit reader schema; Avro schema resolution then maps
the writer's fields by name, so reordered fields, unions with null and
reader fields with defaults all resolve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.schemas import to_json

# The Avro file format class; the short name "avro" is only registered
# when the external Avro package is deployed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, schema: dict, mode: str = "overwrite",
               compression: str = "snappy") -> None:
    (df.write.format(AVRO_FORMAT).option("avroSchema", to_json(schema))
     .option("compression", compression).mode(mode).save(path))


def read_avro(spark: SparkSession, path: str, reader_schema: dict) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", to_json(reader_schema)).load(path)
