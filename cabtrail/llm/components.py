"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.session import run_dir


def _least(edges: DataFrame) -> DataFrame:
    """Add each ``u``'s smallest neighbour or itself; the minimum is taken before the shuffle."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``; the component is its smallest node.

    Alternates two steps that hang nodes on smaller neighbours until every component is a
    star; the number of turns grows with the logarithm of the longest chain. Each turn is
    written to the shared folder, so neither lineage nor a lost executor piles up work.
    A link of a node to itself keeps the node as a component of its own.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    links.select("u", "v").write.parquet(f"{folder}/0")
    nodes = spark.read.parquet(f"{folder}/0")
    edges, before, turn = nodes.filter("u <> v"), None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()
        small = _least(down)
        stars = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
        turn += 1
        stars.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    every = nodes.select(F.col("u").alias("node")).union(nodes.select("v")).distinct()
    return (every.join(edges.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
