"""Readers of the stored point versions and stored segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.schemas import POINT_ARCHIVE, SEGMENT_ARCHIVE


def read_point_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POINT_ARCHIVE).parquet(path)


def read_segment_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_ARCHIVE).parquet(path)
