"""Turns logged conversations into training text, without the snapshots that a log repeats.

A chat log often holds a conversation once after every turn. Each of those snapshots is a
prefix of a longer one, so running hashes over the turns find them: a conversation whose
last hash occurs inside another one is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How a turn is written, and what ends it.
TURN_START, TURN_END = "<|{role}|>\n", "\n<|end|>\n"
#: Turns of one rendered part; longer conversations have several parts.
PART_TURNS = 256


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Turns with ``at``, their place from 1, and ``prefix``, a hash of all turns up to them.

    The hash is a running sum of 64-bit hashes of place, role and text, in two parts, so it
    needs no list of turns. Rows that repeat a turn wholly count once; several texts for one
    turn number follow each other in text order. Null roles and texts count as empty.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("at", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    part = lambda salt: F.sum(F.xxhash64(F.lit(salt), "at", "role", "text").cast("decimal(20,0)")).over(so_far)
    return placed.withColumn("prefix", F.xxhash64("at", part(0), part(1)))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` of conversations that no longer one begins with; of equal ones the smallest id."""
    last = prefixes.groupBy("conv_id").agg(F.max_by("prefix", "at").alias("prefix"), F.max("at").alias("turns"))
    inside = prefixes.join(last.select("conv_id", "turns"), "conv_id").filter(F.col("at") < F.col("turns")).select("prefix").distinct()
    return last.join(inside, "prefix", "left_anti").groupBy("prefix").agg(F.min("conv_id").alias("conv_id")).select("conv_id")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as ``conv_id, part, n_turns, text``, in parts of bounded length.

    The parts of a conversation, joined in order, are its whole text. Turns without a
    conversation id are left out.
    """
    prefixes = turn_prefixes(conversations)
    start, end = TURN_START.split("{role}")
    line = F.concat(F.lit(start), "role", F.lit(end), "text", F.lit(TURN_END))
    part = F.floor((F.col("at") - 1) / PART_TURNS).alias("part")
    return (prefixes.join(maximal_conversations(prefixes), "conv_id", "left_semi")
            .groupBy("conv_id", part).agg(F.count(F.lit(1)).alias("n_turns"),
                                          F.sort_array(F.collect_list(F.struct("at", line.alias("line")))).alias("lines"))
            .select("conv_id", "part", "n_turns", F.array_join(F.col("lines.line"), "").alias("text")))
