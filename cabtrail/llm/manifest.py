"""A manifest that proves a dataset row by row: one hash tree for each source, one above all.

Rows are leaves; every three neighbouring nodes become their common hash until one is left.
A row that was tampered with gives a new *version* of the tree. It copies only the ancestors
of that row and shares all other nodes, so checking a row costs a few hashes and no copy of
the tree. Trees are built from aligned blocks of leaves that Spark spreads over tasks, then
from the blocks' tops; a version goes on from its block through the tops above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.session import run_dir

FAN_OUT = 3
#: Levels that one task builds at once: a block has 3**7 = 2,187 leaves at most.
BLOCK_LEVELS = 7
#: What a leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

NODES = "tree string, pos long, n long, hash string"
PATHS = "tree string, pos long, label string, subroot string, path array<string>"


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def levels_over(nodes: int) -> int:
    """How often ``nodes`` nodes are joined by threes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def leaf_hash(values: list[Column]) -> Column:
    """Hash of a row: each value's UTF-8 length and text, or ``-`` for null, one after the other."""
    text = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(t, F.lit("-")) for t in text]), 256)


class HashBlock:
    """Neighbouring nodes and their ancestors. Nodes never change; versions share them."""

    def __init__(self, nodes: list[str], levels: int):
        self.levels = [nodes]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest("".join(below[i:i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])

    def siblings(self, at: int) -> list[str]:
        """What stands left and right of a node and of each of its ancestors, level by level."""
        path = []
        for level in self.levels[:-1]:
            start = at - at % FAN_OUT
            path += ["".join(level[start:at]), "".join(level[at + 1:start + FAN_OUT])]
            at //= FAN_OUT
        return path

    def version(self, at: int, node: str) -> list[str]:
        """The nodes that a version with ``node`` at this place has of its own, up to its top."""
        copies = [node]
        for level in self.levels[:-1]:
            start = at - at % FAN_OUT
            copies.append(digest("".join([*level[start:at], copies[-1], *level[at + 1:start + FAN_OUT]])))
            at //= FAN_OUT
        return copies


def continue_version(top: str, path: list[str]) -> str:
    """The root of a version whose own part ends in ``top``, below the siblings in ``path``."""
    for left, right in zip(path[::2], path[1::2]):
        top = digest(left + top + right)
    return top


def _placed(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``nodes`` with their place ``pos`` in their tree's ``order`` and the tree's size ``n``.

    Rows are sorted by ranges, so a tree with a large share of all rows spans many tasks.
    Each task numbers its own rows; how many rows of a tree stand before a task's is a small sum.
    """
    (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
     .write.parquet(folder))
    stored = nodes.sparkSession.read.parquet(folder)
    runs = stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("size").over(tree).alias("n"))
    return stored.join(runs, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block, from batches sorted by tree and block."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, members in groupby(rows, key=lambda r: (r["tree"], r["block"])):
        yield list(members)


def _by_block(nodes: DataFrame, size: int) -> DataFrame:
    """Whole blocks, spread over tasks. A place below 0 is that of the path above block ``~pos``."""
    block = F.when(F.col("pos") < 0, F.bitwise_not("pos")).otherwise(F.floor(F.col("pos") / size)).alias("block")
    return nodes.select("*", block).repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _tops(nodes: DataFrame, levels: int, folder: str) -> DataFrame:
    """The top of every block, as the nodes of the next part of the tree."""
    size = FAN_OUT**levels
    schema = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("n", pa.int64()), ("hash", pa.string())])

    def run(batches):
        for rows in _blocks(batches):
            n = rows[0]["n"]
            top = HashBlock([r["hash"] for r in rows], min(levels, levels_over(n))).levels[-1][0]
            yield _batch([(rows[0]["tree"], rows[0]["block"], -(-n // size), top)], schema)

    _by_block(nodes.select("tree", "pos", "n", "hash"), size).mapInArrow(run, NODES).write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def _below(nodes: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Nodes by block, each block led by the path above it."""
    above = paths.withColumn("pos", F.bitwise_not("pos")).drop("label")
    return _by_block(nodes.unionByName(above, allowMissingColumns=True), FAN_OUT**levels)


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The siblings from every node up to the root."""
    schema = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("label", pa.string()), ("subroot", pa.string()),
                        ("path", pa.list_(pa.string()))])

    def run(batches):
        for lead, *rows in _blocks(batches):
            block = HashBlock([r["hash"] for r in rows], min(levels, levels_over(rows[0]["n"])))
            for start in range(0, len(rows), 1000):
                yield _batch([(lead["tree"], r["pos"], r["label"], lead["subroot"] or r["hash"], block.siblings(at) + lead["path"])
                              for at, r in enumerate(rows[start:start + 1000], start)], schema)

    return _below(nodes, above, levels).mapInArrow(run, PATHS)


def _grow(nodes: DataFrame, levels: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """All parts of the trees over ``nodes``, lowest first, and the one node that each tree ends in."""
    parts = [nodes]
    tops = _tops(nodes, levels, f"{folder}/0")
    while (tops.agg(F.max("n")).first()[0] or 0) > 1:
        parts.append(tops)
        tops = _tops(tops, levels, f"{folder}/{len(parts)}")
    return parts, tops


def verified_manifest(docs: DataFrame, found: dict[str, Column], columns: tuple[str, ...] = COLUMNS, key: str = "doc_id",
                      source: str = "source", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Per row: its leaf, subroot and root, a digest of its proof, and whether what was found proves right.

    ``found`` gives columns as they are now, over ``docs`` as the manifest saw it. The root is
    folded anew from the leaf that they make and the siblings of the original one.

    A source's leaves stand in the order of ``key``, sources in bytewise order. A null source
    is a source of its own and comes first, as a null key does within its source. Rows with
    the same key are ordered by leaf; repeated rows are leaves of their own. No rows give no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "manifest")
    leaf, now = (leaf_hash([given.get(c, F.col(c)) for c in columns]) for given in ({}, found))
    # "=" keeps an empty source apart from a null one, which sorts before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    docs.select(F.col(key).alias("key"), tree.alias("tree"), leaf.alias("hash"), now.alias("now")).select(
        "key", "tree", "hash", F.nullif("now", "hash").alias("now")).write.parquet(f"{folder}/rows")
    leaves = _placed(spark.read.parquet(f"{folder}/rows"), ["key", "hash"], f"{folder}/leaves")
    parts, subroots = _grow(leaves, levels, f"{folder}/sources")
    sources = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("label"), "hash"), ["label"], f"{folder}/subroots")
    upper, top = _grow(sources, levels, f"{folder}/root")
    root = top.first()

    paths = spark.createDataFrame([("", 0, None, None, [])] if root else [], PATHS)
    for part in reversed(upper):
        named = part if "label" in part.columns else part.withColumn("label", F.lit(None).cast("string"))
        paths = _paths(named, paths.withColumn("subroot", F.lit(None).cast("string")), levels)
    paths = paths.select(F.col("label").alias("tree"), F.lit(0).cast("long").alias("pos"), F.lit(None).cast("string").alias("label"),
                         "subroot", "path")
    for part in reversed(parts[1:]):
        paths = _paths(part.withColumn("label", F.lit(None).cast("string")), paths, levels)

    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = pa.schema([("key", pa.string()), *[(n, pa.string()) for n in names], ("verified", pa.bool_())])
    root_hash = root.hash if root else None

    def run(batches):
        for lead, *rows in _blocks(batches):
            block = HashBlock([r["hash"] for r in rows], min(levels, levels_over(rows[0]["n"])))
            for start in range(0, len(rows), 5000):
                out = []
                for at, r in enumerate(rows[start:start + 5000], start):
                    folded = continue_version(block.version(at, r["now"] or r["hash"])[-1], lead["path"])
                    out.append((r["key"], r["hash"], lead["subroot"], root_hash, digest("".join(block.siblings(at) + lead["path"])),
                                folded, folded == root_hash))
                yield _batch(out, schema)

    leaves = leaves.withColumn("key", F.col("key").cast("string"))
    rows = _below(leaves, paths, levels).mapInArrow(run, ", ".join(f"{n} string" for n in ["key", *names]) + ", verified boolean")
    return rows.select(F.col("key").cast(docs.schema[key].dataType).alias(key), *names, "verified")


def without_line_ends(every: int = 2) -> dict[str, Column]:
    """A test of the manifest: documents whose text lost its line ends, one in ``every`` by a checksum of the id."""
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == 0
    return {"text": F.when(hit, F.translate("text", "\n", "")).otherwise(F.col("text"))}
