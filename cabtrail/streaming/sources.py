"""The position topic as an unbounded stream of ``seq, value`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.schemas import GPS_LINES
from cabtrail.sources.lines import kafka_to_lines

#: Messages of one micro-batch at most, so that a backlog is worked off in pieces.
MAX_OFFSETS_PER_TRIGGER = 10_000_000


def stream_topic_files(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None,
                       columns: tuple[str, ...] = ("seq", "value", "broker_time"),
                       recursive: bool = False) -> DataFrame:
    """Stored topic files arriving in ``folder`` (fixed schema, oldest files first)."""
    reader = (spark.readStream.schema(GPS_LINES).option("pathGlobFilter", pattern)
              .option("latestFirst", "false"))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*columns)


def stream_kafka_lines(spark: SparkSession, servers: str, topic: str,
                       max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """The live topic from its earliest offset; needs the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)))
    return kafka_to_lines(reader.load())
