"""Exact top-k search by inner product, with candidates in buckets of like length.

Long vectors are searched first, which gives every query a score to beat. For a bucket of
shorter ones, that score and the two lengths set the least cosine a candidate needs. Where
no candidate of the bucket can have it, the query skips the bucket; where it is high,
candidates whose largest coordinate of the query differs too much are dropped; the rest is
multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.session import run_dir

#: Vectors of one block, which is what a task multiplies at once.
BLOCK_ROWS = 4096
#: From this cosine on, single coordinates rule out enough candidates to be worth a look.
COORDINATE_COSINE = 0.8


def integer_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``.

    Rows without an id or a vector, or with a null, NaN or infinite component, are left out.
    """
    fit = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fit)
            .select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double")).alias("vector")))


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Vectors of like length and equal dimension in blocks of bounded size, packed into bytes.

    ``vectors`` has ``least`` and ``bar``: a query's further answers must beat that score, or equal it
    with a smaller id.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sized = vectors.select("vec_id", "vector", length.alias("length"), F.size("vector").alias("dim"), "least", "bar")
    parts = max(1, -(-vectors.count() // BLOCK_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                packed = [part.column("vec_id").to_numpy(), part.column("vector").flatten().to_numpy(), part.column("least").to_numpy(), part.column("bar").to_numpy()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(dim)], pa.int32()), pa.array([float(part.column("length").to_numpy().max())]),
                     *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                    names=["dim", "longest", "ids", "values", "least", "bar"])

    rows = (sized.repartitionByRange(parts, F.desc("length"), "vec_id").dropDuplicates(["length", "vec_id", "vector"])
            .sortWithinPartitions(F.desc("length"), "vec_id")
            .mapInArrow(run, "dim int, longest double, ids binary, values binary, least binary, bar binary"))
    return rows.select("dim", F.monotonically_increasing_id().alias(f"{name}_block"),
                       *[F.col(c).alias(f"{name}_{c}") for c in ("longest", "ids", "values", "least", "bar")])


def _best_rows(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The k highest finite scores of each query, ties to the smaller id."""
    owners, found, values = [], [], []
    for query, row in zip(query_ids, scores):
        usable = np.flatnonzero(np.isfinite(row))
        if len(usable) > k:
            usable = usable[row[usable] >= np.partition(row[usable], -k)[-k]]
        best = usable[np.lexsort((ids[usable], -row[usable]))][:k]
        owners.append(np.full(len(best), query))
        found.append(ids[best])
        values.append(row[best])
    join = lambda x, kind: pa.array(np.concatenate(x) if x else [], kind)
    return pa.RecordBatch.from_arrays([join(owners, pa.int64()), join(found, pa.int64()), pa.array(
        (np.concatenate(values) if values else np.zeros(0)).astype(np.int64))], names=["query_id", "vec_id", "score"])


def _near(values: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows can have that cosine with a query, judged by the query's largest coordinate.

    Unit vectors of cosine c are ``sqrt(2 - 2c)`` apart, so no coordinate differs by more.
    """
    top = int(np.argmax(np.abs(query)))
    lengths = np.maximum(np.linalg.norm(values, axis=1), 1e-300)
    return np.abs(values[:, top] / lengths - query[top] / np.linalg.norm(query)) <= np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """The k best of a candidate block for each query of a query block, one pair of blocks a call."""

    def run(pair: pa.Table) -> pa.Table:
        row = pair.to_pylist()[0]
        ids, query_ids = np.frombuffer(row["c_ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
        values = np.frombuffer(row["c_values"], np.float64).reshape(len(ids), row["dim"])
        queries = np.frombuffer(row["q_values"], np.float64).reshape(len(query_ids), row["dim"])
        least, bar = np.frombuffer(row["q_least"], np.float64), np.frombuffer(row["q_bar"], np.int64)
        cosine = least / np.maximum(np.linalg.norm(queries, axis=1) * row["c_longest"], 1e-300)
        found = [_best_rows(query_ids[:0], np.zeros((0, 0)), ids, k)]
        for start in range(0, len(query_ids), 256):
            at = np.flatnonzero(cosine[start:start + 256] <= 1 + 1e-9) + start
            scores = np.full((len(at), len(ids)), -np.inf)
            sharp = cosine[at] >= COORDINATE_COSINE
            scores[~sharp] = queries[at[~sharp]] @ values.T
            for i in np.flatnonzero(sharp):
                near = _near(values, queries[at[i]], cosine[at[i]])
                scores[i, near] = values[near] @ queries[at[i]]
            beaten = (scores < least[at][:, None]) | (scores == least[at][:, None]) & (ids[None, :] >= bar[at][:, None])
            scores[(query_ids[at][:, None] == ids[None, :]) | beaten] = -np.inf
            found.append(_best_rows(query_ids[at], scores, ids, k))
        return pa.Table.from_batches(found)

    return pairs.groupBy("q_block", "c_block").applyInArrow(run, "query_id long, vec_id long, score long")


def _pairs(queries: DataFrame, candidates: DataFrame, salts: int) -> DataFrame:
    """Every block of queries beside every block of candidates of its dimension.

    Mostly all vectors have one dimension, so candidates are dealt over ``salts`` keys, and queries go to each.
    """
    salt = F.pmod(F.xxhash64("c_block"), F.lit(salts)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    return queries.withColumn("salt", every).join(candidates.withColumn("salt", salt), ["dim", "salt"]).drop("salt")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` candidates of the highest inner product, itself left out.

    Both tables are ``(vec_id, vector)`` with whole-number components, as from
    :func:`integer_vectors`; vectors are compared with those of their own dimension. A row
    that repeats another counts once; different vectors of one id all take part. Returns
    ``query_id, rank, vec_id, score``; equal scores rank by the smaller id. Every block of
    queries meets every block of candidates, so the work is their product.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "top-products")
    open_to_all = {"least": F.lit(float("-inf")), "bar": F.lit(0).cast("long")}
    _blocks(vectors.withColumns(open_to_all), "c").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    salts = max(1, min(candidates.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    longest = candidates.groupBy("dim").agg(F.max_by("c_block", F.struct("c_longest", -F.col("c_block"))).alias("c_block"))

    first = candidates.join(longest, ["dim", "c_block"], "left_semi")
    _ranked(_search(_pairs(_blocks(queries.withColumns(open_to_all), "q"), first, 1), k), k).write.parquet(f"{folder}/first")
    found = spark.read.parquet(f"{folder}/first")
    to_beat = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"), F.col("vec_id").alias("bar"))

    sharper = queries.join(to_beat, "vec_id", "left").withColumns({c: F.coalesce(c, value) for c, value in open_to_all.items()})
    rest = candidates.join(longest, ["dim", "c_block"], "left_anti")
    every = found.select("query_id", "vec_id", "score").union(_search(_pairs(_blocks(sharper, "q"), rest, salts), k))
    return _ranked(every, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` best partners of every ``every``-th embedding among all others, by whole-number products."""
    vectors = integer_vectors(embeddings)
    return top_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
