"""Links documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Equal sets are joined first. The others meet in an inverted index over the rarest quarter
of each set, in which two similar sets must share a shingle. Sets are then related to each
other so that most of the index is never compared:

* A list's most typical set is verified against all others in it. Sets similar to it take
  over its answer, its component, and are not compared with each other.
* What is left is looked up in blocks of like size and position, and a block is skipped
  when so late a first common shingle leaves too small an overlap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.llm.components import connected_components
from cabtrail.llm.shingle_sets import common_shingles, set_keys, sets_with_shared_shingles
from cabtrail.session import run_dir

#: Each size class spans a factor of 4/3, so similar sets are at most one class apart.
SIZE_STEP = math.log(4 / 3)
#: Blocks of positions in an eighth of a set each; an index covers a quarter of a set.
POSITION_BLOCKS = 8


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(u, v)`` whose similarity is 0.75 or more, by their exact overlap."""
    side = lambda c: sets.select(F.col("set_key").alias(c), F.col("n").alias(f"n_{c}"), F.col("shared").alias(f"shared_{c}"))
    both = F.size(F.array_intersect("shared_u", "shared_v"))
    return (pairs.join(side("u"), "u").join(side("v"), "v")
            .filter(100 * both >= 75 * (F.col("n_u") + F.col("n_v") - both)).select("u", "v"))


def _enough(n_u: Column, n_v: Column, left: Column) -> Column:
    """Whether an overlap of ``left`` suffices for sets of these sizes: at least 3/7 of their sum."""
    return 7 * left >= 3 * (n_u + n_v)


def _unresolved_pairs(index: DataFrame) -> DataFrame:
    """Pairs of different components that share an index entry and can still be similar."""
    size_class = F.floor(F.log("n") / SIZE_STEP)
    block = F.floor(F.col("at") * POSITION_BLOCKS / F.col("n"))
    entries = index.select("shingle", F.col("set_key").alias("v"), F.col("n").alias("n_v"), F.col("at").alias("at_v"),
                           F.col("component").alias("component_v"), size_class.alias("size_class"), block.alias("block"))
    near_classes = F.explode(F.sequence(size_class - 1, size_class + 1)).alias("size_class")
    probes = (index.filter("component <> main")
              .select("shingle", F.col("set_key").alias("u"), "n", "at", "component", near_classes)
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(POSITION_BLOCKS // 4).cast("long"))).alias("block")))
    smallest, largest = F.exp(F.col("size_class") * SIZE_STEP), F.exp((F.col("size_class") + 1) * SIZE_STEP)
    left = F.least(F.col("n") - F.col("at"), largest * (1 - F.col("block") / POSITION_BLOCKS) + 1)
    open_blocks = probes.filter(_enough(F.col("n"), smallest - 1, left))
    overlap = F.least(F.col("n") - F.col("at"), F.col("n_v") - F.col("at_v"))
    return (open_blocks.join(entries, ["shingle", "size_class", "block"])
            .filter((F.col("component") != F.col("component_v")) & _enough(F.col("n"), F.col("n_v"), overlap))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())


def set_components(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``(set_key, component)`` of the sets that have a similar other set."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "jaccard")
    sets_with_shared_shingles(docs, common_shingles(keys)).write.parquet(f"{folder}/sets")
    copies = spark.read.parquet(f"{folder}/sets")
    first = copies.groupBy("set_key").agg(F.min("slice").alias("slice"))
    sets = copies.join(first, ["set_key", "slice"], "left_semi").drop("slice")

    # Positions before the shared shingles are taken by those that no other set has.
    alone = F.col("n") - F.size("shared")
    indexed = F.col("n") - F.ceil(0.75 * F.col("n")) + 1 - alone
    typical = F.struct((alone / F.col("n")).alias("alone"), F.col("set_key").alias("set_key"))
    lists = Window.partitionBy("shingle")
    (sets.filter(indexed > 0).select("set_key", "n", alone.alias("alone"), typical.alias("typical"),
                                     F.posexplode(F.slice("shared", F.lit(1), indexed.cast("int"))).alias("i", "shingle"))
     .select("shingle", "set_key", "n", (F.col("alone") + F.col("i")).alias("at"),
             F.min("typical").over(lists).getField("set_key").alias("pivot"), F.count(F.lit(1)).over(lists).alias("sets"))
     .filter("sets > 1").drop("sets").write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")

    stars = index.filter("set_key <> pivot").select(F.col("set_key").alias("u"), F.col("pivot").alias("v")).distinct()
    _similar(stars, sets).write.parquet(f"{folder}/stars")
    links = spark.read.parquet(f"{folder}/stars")
    resolved = connected_components(links)
    named = lambda node, name: resolved.select(F.col("node").alias(node), F.col("component").alias(name))
    related = (index.join(named("set_key", "component"), "set_key", "left").join(named("pivot", "main"), "pivot", "left")
               .withColumns({"component": F.coalesce("component", "set_key"), "main": F.coalesce("main", "pivot")}))
    _similar(_unresolved_pairs(related), sets).write.parquet(f"{folder}/rest")
    return connected_components(links.union(spark.read.parquet(f"{folder}/rest"))).withColumnRenamed("node", "set_key")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Links carry over: a document belongs with all that it reaches. A text without words,
    null included, has no shingles and stands alone. Only ``doc_id`` and ``text`` are read.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "set-keys")
    set_keys(docs).write.parquet(folder)
    keys = spark.read.parquet(folder)
    grouped = (keys.join(set_components(docs, keys), "set_key", "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "set_key").alias("component")))
    least = grouped.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(least, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, with all its columns.

    A row that repeats both id and text of another is dropped. Rows that share an id, or have
    none, but differ in text stay if any of them does.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "groups")
    similar_documents(docs).write.parquet(folder)
    ids = spark.read.parquet(folder).groupBy(F.col("doc_id").alias("__id")).agg(
        F.count(F.lit(1)).alias("__rows"), F.bool_or(F.expr("doc_id <=> component_id")).alias("__first")).filter("__first")
    rows_of = lambda chosen: docs.join(ids.filter(chosen), docs["doc_id"].eqNullSafe(F.col("__id")), "left_semi")
    return rows_of("__rows = 1").union(rows_of("__rows > 1").dropDuplicates(["doc_id", "text"]))
