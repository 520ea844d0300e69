"""Ordered scans per key (previous value, running max, position, running sum)
that stay balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
the feed's factory-default taxi id alone holds about a tenth of all lines.
Here every key is cut into chunks that are contiguous in scan order
(``floor(order / unit)``), by one rule for all keys and sizes. The window
runs per (key, chunk); a small per-chunk summary, aggregated map-side,
carries the state of earlier chunks (last value, maximum, count, sum)
across the chunk boundary and is joined back on (key, chunk). Chunking
changes balance, never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: An hour of event time: most keys have dozens of rows in a chunk, and a key with a tenth of all rows still spreads.
CHUNK_MS = 3_600_000
#: Arrival numbers of one chunk.
CHUNK_SEQS = 1_000_000
CHUNK = "_chunk"


def _windows(keys: Sequence[str], order: Sequence[Column]):
    local = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    across = Window.partitionBy(*keys).orderBy(CHUNK) if keys else Window.orderBy(CHUNK)
    return local, across


def _attach(chunked: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    return chunked.join(summary, on=[*keys, CHUNK], how="left")


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                   out: str, default=None, chunk: Column | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same key in ``order``.

    The first row of a key gets ``default``.
    """
    chunk = chunk if chunk is not None else F.lit(0)
    c = df.withColumn(CHUNK, chunk.cast("long"))
    local, across = _windows(keys, order)
    c = (c.withColumn("_prev", F.lag(value).over(local))
         .withColumn("_first", F.row_number().over(local) == 1))
    summary = (c.groupBy(*keys, CHUNK)
               .agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
               .withColumn("_carry", F.lag("_last").over(across))
               .drop("_last"))
    prev = F.when(F.col("_first"), F.coalesce(F.col("_carry"), F.lit(default))).otherwise(F.col("_prev"))
    return (_attach(c, summary, keys).withColumn(out, prev)
            .drop("_prev", "_first", "_carry", CHUNK))


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
               out: str, chunk: Column | None = None) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among earlier rows of the key (null for the first)."""
    chunk = chunk if chunk is not None else F.lit(0)
    c = df.withColumn(CHUNK, chunk.cast("long"))
    local, across = _windows(keys, order)
    c = c.withColumn("_local", F.max(value).over(local.rowsBetween(Window.unboundedPreceding, -1)))
    summary = (c.groupBy(*keys, CHUNK).agg(F.max(value).alias("_m"))
               .withColumn("_carry", F.max("_m").over(across.rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_m"))
    return (_attach(c, summary, keys).withColumn(out, F.greatest("_local", "_carry"))
            .drop("_local", "_carry", CHUNK))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                out: str, chunk: Column | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over this and all earlier rows of the key.

    With ``value`` = 1 it is the 1-based position of the row.
    """
    chunk = chunk if chunk is not None else F.lit(0)
    c = df.withColumn("_v", value).withColumn(CHUNK, chunk.cast("long"))
    local, across = _windows(keys, order)
    c = c.withColumn("_local", F.sum("_v").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    summary = (c.groupBy(*keys, CHUNK).agg(F.sum("_v").alias("_s"))
               .withColumn("_carry", F.sum("_s").over(across.rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_s"))
    total = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))
    return (_attach(c, summary, keys).withColumn(out, total.cast("long"))
            .drop("_v", "_local", "_carry", CHUNK))


def position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "pos",
             chunk: Column | None = None) -> DataFrame:
    """Adds ``out``: 1-based position of each row within its key in ``order``."""
    res = running_sum(df, keys, order, F.lit(1), out, chunk)
    return res.withColumn(out, F.col(out).cast("int"))


def time_chunk(utc: str = "utc", unit_ms: int = CHUNK_MS) -> Column:
    """Chunks by event time."""
    return F.floor(F.col(utc) / F.lit(unit_ms))


def seq_chunk(seq: str = "seq", unit: int = CHUNK_SEQS) -> Column:
    """Chunks by arrival number."""
    return F.floor(F.col(seq) / F.lit(unit))
