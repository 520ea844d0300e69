"""Search documents: ``{"time": "<epoch ms>", "location": "<lat>,<lon>"}``, both strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.functions.text import location_text

DOCUMENT_SCHEMA = T.StructType([T.StructField("time", T.StringType()),
                                T.StructField("location", T.StringType())])


def documents(rows: DataFrame) -> DataFrame:
    """One document per row of ``rows`` (which has ``utc``, ``lat``, ``lon``)."""
    return rows.select(F.col("utc").cast("string").alias("time"),
                       location_text("lat", "lon").alias("location"))


def document_json(docs: DataFrame) -> DataFrame:
    """The JSON text of each document, as an indexing client would send it."""
    return docs.select(F.to_json(F.struct("time", "location")).alias("json"))


def write_documents(docs: DataFrame, path: str, mode: str = "overwrite") -> None:
    docs.select("time", "location").write.mode(mode).json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).json(path).select("time", "location")
