"""Samples documents so that sources, languages and topics get the token shares asked for.

Iterative proportional fitting finds one factor for every source, language and topic, so
that the kept tokens meet all three marginals at once. A document is then kept with a
probability in proportion to its three factors, and never more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.session import run_dir

#: Topics by the first pattern that a text has; the rest is ``prose``. Each is a plain
#: sign of what a text is about, so that no model is needed to balance a corpus.
TOPICS = {
    "licensing": r"(?i)\blicen[sc]e|\bcopyright\b|\ball rights reserved\b",
    "contact": r"[A-Za-z0-9._-]@[A-Za-z0-9-]+\.[A-Za-z]|\+\d{1,3} ?\(",
    "figures": r"[0-9]{3}",
}
GROUPS = ["source", "lang", "topic"]
#: Fitting ends when no share is farther off than this, when a turn changes that by less than a tenth of it, or after so many turns.
TOLERANCE, TURNS = 2e-3, 12


def topic_of(text: Column) -> Column:
    return reduce(lambda seen, t: seen.when(text.rlike(TOPICS[t]), t), TOPICS, F.when(text.isNull(), "prose")).otherwise("prose")


def group_targets(cells: DataFrame, column: str, power: float, budget: float) -> DataFrame:
    """Tokens that each group should have in a sample of ``budget`` tokens: in proportion to ``tokens ** power``.

    No group can give more than it has. A group too small for its part is taken whole, and
    what it lacks is shared among the others.
    """
    groups = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("held"))
    part = F.pow("held", F.lit(power))
    rate, whole = 0.0, -1
    while True:
        taken = part * rate >= F.col("held") if rate else F.lit(False)
        sums = groups.agg(F.count(F.when(taken, 1)).alias("whole"), F.sum(F.when(taken, F.col("held"))).alias("given"),
                          F.sum(F.when(~taken, part)).alias("parts")).first()
        if sums.whole == whole or not sums.parts:
            return groups.select(column, F.least("held", part * rate).alias("target"))
        rate, whole = (budget - (sums.given or 0.0)) / sums.parts, sums.whole


def fitted_rates(cells: DataFrame, targets: dict[str, DataFrame], budget: float, folder: str) -> DataFrame:
    """``cells`` with ``rate``, the share of its tokens to keep, so that all ``targets`` are met at once.

    ``cells`` has one row for each combination of the columns in ``targets``, and ``tokens``.
    Each turn scales the rates of every group in each column to its target. No rate exceeds 1: a
    cell at its bound stays whole, and the next turns raise the others instead. Where missing
    combinations rule out that all targets are met, the last turn is as near as fitting comes.
    """
    spark, before = cells.sparkSession, float("inf")
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    table = cells.withColumn("rate", F.lit(budget / total))
    kept = F.col("tokens") * F.least(F.col("rate"), F.lit(1.0))
    for turn in range(TURNS):
        table = table.withColumn("off", F.lit(0.0))
        for column, wanted in targets.items():
            now = table.groupBy(column).agg(F.sum(kept).alias("now"))
            table = table.join(wanted.join(now, column), column).withColumn("scale", F.col("target") / F.col("now"))
            table = table.withColumn("rate", F.col("rate") * F.col("scale")).withColumn(
                "off", F.greatest("off", F.abs(F.col("scale") - 1))).drop("target", "now", "scale")
        table.write.parquet(f"{folder}/{turn}")
        table = spark.read.parquet(f"{folder}/{turn}")
        error = table.agg(F.max("off")).first()[0] or 0.0
        table = table.drop("off")
        if error < TOLERANCE or before - error < error / 10:
            break
        before = error
    return table.withColumn("rate", F.least("rate", F.lit(1.0)))


def mixing_probabilities(docs: DataFrame, power: float = 0.7, keep: float = 0.25) -> DataFrame:
    """Per document: source, language, topic, tokens, the probability to keep it, and whether it is kept.

    Tokens are words, at least one a document. The sample holds the share ``keep`` of all tokens.
    Target shares are tempered by ``power``, which gives small groups more than their part.
    A null source, language or text counts as a group of its own. The draw depends on the
    id alone, so it is the same in every run.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+"))
    (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                 topic_of(F.col("text")).alias("topic"), words.cast("long").alias("tokens")).write.parquet(f"{folder}/documents"))
    listed = spark.read.parquet(f"{folder}/documents")
    listed.groupBy(*GROUPS).agg(F.sum("tokens").alias("tokens")).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    rates = fitted_rates(cells, {c: group_targets(cells, c, power, budget) for c in GROUPS}, budget, f"{folder}/turns")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 40)) / float(1 << 40)
    return listed.join(rates.select(*GROUPS, F.col("rate").alias("probability")), GROUPS).withColumn("kept", draw < F.col("probability")).select(
        "doc_id", *GROUPS, "tokens", "probability", "kept")


def mixed(docs: DataFrame, power: float = 0.7, keep: float = 0.25) -> DataFrame:
    """The sampled documents with all their columns. Rows that share an id, or have none, stay if any of them does."""
    kept = mixing_probabilities(docs, power, keep).filter("kept").select(F.col("doc_id").alias("id")).alias("kept")
    return docs.alias("docs").join(kept, F.col("docs.doc_id").eqNullSafe(F.col("kept.id")), "left_semi")
