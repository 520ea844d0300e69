"""Keyed tables that can be extended and compacted while others read them.

A table is a folder. Streams add a ``batch_id=N`` folder for each micro-batch, and batch jobs add
folders of rows to merge. A small log names the folders that count at present, so adding or
compacting takes effect for all readers of all sessions at once: the log grows by one file, which
Spark moves into place when it is complete. Readers resolve what they find by key, so no row is
ever changed in place and a reader never sees half a folder.

Streams may go on while a table is compacted. Run one job that adds or compacts at a time.
Folders that no longer count stay until the operator of the table removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators.segments import ordered_points
from cabtrail.sinks.tables import TableSpec, write_table

#: ``folded`` is the last micro-batch whose rows the folders hold.
LOG = "version long, folders array<string>, folded long"


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [s.getPath().toString() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]


def _log(root: str) -> str:
    return f"{root}/_table/versions"


def current(spark: SparkSession, root: str) -> tuple[int, list[str], int]:
    """The latest version of a table: its number, its folders and the last micro-batch in them."""
    if not found_paths(spark, _log(root)):
        return 0, [], -1
    last = spark.read.schema(LOG).parquet(_log(root)).orderBy(F.desc("version")).first()
    return last.version, last.folders, last.folded


def switch(spark: SparkSession, root: str, folders: list[str], folded: int = -1) -> None:
    """Make ``folders``, and the micro-batches after ``folded``, what every reader gets from now on."""
    row = (current(spark, root)[0] + 1, folders, folded)
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(_log(root))


def published(spark: SparkSession, root: str) -> DataFrame:
    """The table that :func:`publish` or :func:`switch` last named, as it is stored."""
    return spark.read.parquet(*current(spark, root)[1])


def publish(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Store ``rows``, of any columns, as the whole table and switch readers of all sessions to it."""
    folder = f"{root}/_table/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(folder)
    switch(spark, root, [folder])
    return published(spark, root)


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Micro-batches that are stored whole."""
    return sorted(int(p.rsplit("batch_id=", 1)[1].split("/")[0]) for p in found_paths(spark, f"{root}/batch_id=*/_SUCCESS"))


def resolved(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: the greatest in the table's order, or for segments all their points, each once.

    Other columns that ``rows`` lacks are left out.
    """
    if "points" in spec.columns:
        merged = rows.groupBy(*spec.key).agg(ordered_points(F.flatten(F.collect_list("points"))).alias("points"))
        # Copies of a point are neighbours now, so no point is compared with all others.
        first = lambda p, i: (i == 0) | ~p.eqNullSafe(F.get("points", i - 1))
        merged = merged.withColumn("points", F.filter("points", first))
        return merged.select(F.substring("code", 1, 8).alias("day"), *spec.key, F.size("points").alias("n_points"), "points").select(*spec.columns)
    others = [c for c in rows.columns if c not in spec.key]
    best = rows.groupBy(*spec.key).agg(F.max_by(F.struct(*others), F.struct(*spec.order)).alias("best"))
    return best.select(*spec.key, "best.*").select(*[c for c in spec.columns if c in rows.columns])


def _stored(spark: SparkSession, spec: TableSpec, root: str) -> tuple[list[DataFrame], list[int]]:
    _, folders, folded = current(spark, root)
    read = lambda *paths, **options: spark.read.schema(spec.schema).options(**options).parquet(*paths).select(*spec.columns)
    fresh = [n for n in committed_batches(spark, root) if n > folded]
    parts = [read(folder) for folder in folders]
    if fresh:
        parts.append(read(*[f"{root}/batch_id={n}" for n in fresh], basePath=root))
    return parts, [folded, *fresh]


def read_versioned(spark: SparkSession, spec: TableSpec, root: str, fields: Sequence[str] | None = None) -> DataFrame:
    """The table as it is now, one row per key. An unused folder gives an empty table.

    With ``fields``, which must hold those that order the rows of a key, only they and the key are read.
    """
    parts, _ = _stored(spark, spec, root)
    if not parts:
        parts = [spark.createDataFrame([], spec.schema)]
    if fields is not None:
        parts = [part.select(*dict.fromkeys([*spec.key, *fields])) for part in parts]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows if len(parts) == 1 and current(spark, root)[1] else resolved(rows, spec)


def merge_rows(spark: SparkSession, spec: TableSpec, root: str, rows: DataFrame) -> None:
    """Add rows to the table, to be resolved with what it holds. Adding them again changes nothing."""
    folder = f"{root}/_table/{uuid.uuid4().hex}"
    write_table(rows, spec, folder, mode="errorifexists")
    _, folders, folded = current(spark, root)
    switch(spark, root, [*folders, folder], folded)


def compact(spark: SparkSession, spec: TableSpec, root: str) -> None:
    """Fold all that is stored into one folder with a row per key, and switch readers to it.

    Micro-batches that end meanwhile stay outside it and are resolved against it.
    """
    parts, batches = _stored(spark, spec, root)
    if len(parts) == 1 and len(batches) == 1 or not parts:
        return
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    folder = f"{root}/_table/{uuid.uuid4().hex}"
    write_table(resolved(rows, spec), spec, folder, mode="errorifexists")
    switch(spark, root, [folder], max(batches))
