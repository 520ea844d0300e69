"""The position topic as a table of text lines with their arrival number.

A stored copy of the topic (Parquet with the ``GPS_LINES`` schema) is
read with a fixed schema; the live topic is read from Kafka with the
same two columns. ``seq`` orders arrivals; rows sharing a ``seq`` are the
same message delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.schemas import GPS_LINES


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """All stored messages, with the fixed topic schema."""
    return spark.read.schema(GPS_LINES).parquet(path)


def read_lines(spark: SparkSession, path: str, dedupe: bool = True) -> DataFrame:
    """``seq, value`` per message.

    With ``dedupe`` (the default) a message delivered twice gives one row.
    Jobs that filter first pass ``dedupe=False`` and drop copies after the
    filter, where far fewer rows take part in the shuffle.
    """
    lines = read_topic_table(spark, path).select("seq", "value")
    return drop_redelivered(lines) if dedupe else spread(lines)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than there are cores.

    Parsing is CPU-bound, and a feed written with large row groups scans as a few tasks. One
    split is at most ``spark.sql.files.maxPartitionBytes``, so little is ever shuffled, and
    nothing of a large feed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def drop_redelivered(df: DataFrame) -> DataFrame:
    """One row per message: copies of a message are identical, so any one is kept.

    Numbers made for Kafka messages can meet in rare cases; such messages differ in their text.
    """
    return df.dropDuplicates(["seq", *[c for c in ("value", "taxi_id", "time") if c in df.columns]])


def arrival_unit(lines: DataFrame, chunks: int = 1000) -> int:
    """Width of an arrival number range that cuts the feed into ``chunks``, however it is numbered."""
    first, last = lines.agg(F.min("seq"), F.max("seq")).first()
    return ((last or 0) - (first or 0)) // chunks + 1


def read_kafka_lines(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "earliest") -> DataFrame:
    """Batch read of the live topic: ``seq`` is derived from partition and offset.

    Requires the Kafka connector on the classpath.
    """
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return kafka_to_lines(raw).select("seq", "value")


def kafka_to_lines(raw: DataFrame) -> DataFrame:
    """Kafka records to ``seq, value, broker_time, kafka_partition``, where a larger ``seq`` arrived later.

    ``seq`` holds the broker's milliseconds since 2020 and 23 bits of the offset, shifted by
    partition. It is the same for every read of a message. A partition would have to take in
    over 8 million messages with one timestamp to use a number twice.
    """
    shifted = F.col("offset").cast("long") + F.col("partition").cast("long") * 5_039_567
    return raw.select(
        (F.shiftleft(F.unix_millis("timestamp") - 1_577_836_800_000, 23) + shifted.bitwiseAND(F.lit((1 << 23) - 1))).alias("seq"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("broker_time"),
        F.col("partition").cast("int").alias("kafka_partition"))
