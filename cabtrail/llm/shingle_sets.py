"""Texts as sets of hashed five-word shingles, and which shingles other texts share.

A shingle that only one text has can never link two texts. To find the others, shingles
travel packed in byte blocks: by hash range to be counted, then back to the slice of
documents that sent them. Texts without enough shared shingles end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.batches import slices

WORDS = 5
#: A shingle is a hash range and this many further bits.
REST_BITS = 40
#: Shingles in more than one of so many sets are common; there are at most this many times
#: the mean set size of them, which bounds the list that every task gets.
COMMON_PART = 64
#: Rank of common shingles, above the bit length of any count.
COMMON_RANK = 100


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of a text's word hashes; a shorter text is one shingle."""
    size = min(WORDS, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = _mix(out + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(out)


def _sets(texts: pa.Array, memo: _WordHashes) -> Iterator[np.ndarray]:
    """Shingle sets of texts in lower-case ASCII letters, parted at ASCII white space."""
    if len(memo) > 200_000:
        memo.clear()
    for text in texts.to_pylist():
        words = (text or "").encode("utf-8").lower().split()
        yield shingle_set(np.fromiter(map(memo.__getitem__, words), np.uint64, len(words)))


def _key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def set_keys(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles`` and ``set_key``, equal for equal sets and null for empty ones.

    The first row of a slice of documents also lists its ``frequent`` shingles with counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _WordHashes()
        for batch in batches:
            for start, end in slices(batch.column(1)):
                distinct, keys, sizes = {}, [], []
                for shingles in _sets(batch.column(1).slice(start, end - start), memo):
                    sizes.append(len(shingles))
                    keys.append(_key(shingles) if len(shingles) else None)
                    distinct[keys[-1]] = shingles
                values, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
                often = counts >= max(32, len(distinct) // (2 * COMMON_PART))
                frequent = [{"shingle": int(s), "sets": int(n)} for s, n in zip(values[often].view(np.int64), counts[often])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                    pa.array([frequent] + [None] * (len(keys) - 1),
                             pa.list_(pa.struct([("shingle", pa.int64()), ("sets", pa.int64())])))],
                    names=["doc_id", "n_shingles", "set_key", "frequent"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key long, frequent array<struct<shingle: long, sets: long>>")


def common_shingles(keys: DataFrame) -> np.ndarray:
    """Shingles that stand in more than one of ``COMMON_PART`` sets, sorted; bounded by that share."""
    least = keys.agg(F.count("set_key")).first()[0] / COMMON_PART
    rows = (keys.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.sets").alias("sets"))
            .filter(F.col("sets") > least).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


#: ``part`` is a hash range to count in, or negative for blocks that only pass through;
#: ``shingles`` holds the low five bytes of each shingle, set by set, ``ranks`` a byte of
#: frequency rank each, ``sizes`` the number of shingles of each set of the slice.
BLOCKS = "part long, slice long, range long, shingles binary, ranks binary, sizes binary, keys binary"


def _packed(shingles: np.ndarray) -> bytes:
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :REST_BITS // 8]).tobytes()


def _unpacked(block: bytes) -> np.ndarray:
    wide = np.zeros((len(block) * 8 // REST_BITS, 8), np.uint8)
    wide[:, :REST_BITS // 8] = np.frombuffer(block, np.uint8).reshape(-1, REST_BITS // 8)
    return wide.view("<u8").ravel()


def _block_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] * 4
    columns = zip(*rows) if rows else [[]] * 7
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)],
                                      names=[f.split()[0] for f in BLOCKS.split(", ")])


def _send(docs: DataFrame, common: np.ndarray, ranges: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, often = _WordHashes(), shared.value
        for batch in batches:
            for start, end in slices(batch.column(0)):
                sets = {_key(s): s for s in _sets(batch.column(0).slice(start, end - start), memo) if len(s)}
                if not sets:
                    continue
                keys = np.fromiter(sets, np.int64, len(sets))
                lengths = np.fromiter(map(len, sets.values()), np.int64, len(sets))
                shingles, owner = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets)), lengths)
                name = xxhash.xxh3_64_intdigest(keys.tobytes()) >> 1
                is_common = np.isin(shingles, often)
                where = ((shingles >> np.uint64(REST_BITS)) % np.uint64(ranges)).astype(np.int64)
                rows = [(-1 - name, name, -1, b"", b"", lengths.astype("<u4").tobytes(), keys.tobytes())]
                for kind in (False, True):
                    chosen = np.flatnonzero(is_common == kind)
                    chosen = chosen[np.argsort(where[chosen], kind="stable")]
                    cuts = np.searchsorted(where[chosen], np.arange(ranges + 1))
                    for r in np.flatnonzero(np.diff(cuts)):
                        at = chosen[cuts[r]:cuts[r + 1]]
                        sizes = np.bincount(owner[at], minlength=len(sets)).astype("<u4").tobytes()
                        ranks = bytes([COMMON_RANK]) * len(at) if kind else b""
                        rows.append((-1 - name if kind else r, name, r, _packed(shingles[at]), ranks, sizes, None))
                yield _block_batch(rows)

    return docs.select("text").mapInArrow(run, BLOCKS)


def _count(blocks: pa.Table) -> pa.Table:
    """Of one hash range, keep the shingles that stand in two sets or more, with their rank."""
    if blocks.column("part")[0].as_py() < 0:
        return blocks
    rows = blocks.to_pylist()
    parts = [_unpacked(r["shingles"]) for r in rows]
    _, inverse, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    ranks = np.ceil(np.log2(counts)).astype(np.uint8)[inverse]
    out, at = [], 0
    for r, shingles in zip(rows, parts):
        own = ranks[at:at + len(shingles)]
        at += len(shingles)
        shared = own > 0
        if shared.any():
            sizes = np.frombuffer(r["sizes"], "<u4")
            owner = np.repeat(np.arange(len(sizes)), sizes)[shared]
            out.append((r["part"], r["slice"], r["range"], _packed(shingles[shared]), own[shared].tobytes(),
                        np.bincount(owner, minlength=len(sizes)).astype("<u4").tobytes(), None))
    return pa.Table.from_batches([_block_batch(out)])


def _gather(blocks: pa.Table) -> pa.Table:
    """Of one slice, the sets with enough shared shingles to be similar to another set.

    Slices that hold the same sets in the same order have one name and equal blocks, which count once.
    """
    rows = blocks.to_pylist()
    head = next(r for r in rows if r["keys"] is not None)
    keys, lengths = np.frombuffer(head["keys"], np.int64), np.frombuffer(head["sizes"], "<u4").astype(np.int64)
    parts = list({(r["part"], r["range"]): r for r in rows if r["keys"] is None}.values())
    shingles = np.concatenate([np.zeros(0, np.uint64), *(
        _unpacked(r["shingles"]) | np.uint64(r["range"] << REST_BITS) for r in parts)]).view(np.int64)
    ranks = np.concatenate([np.zeros(0, np.uint8), *(np.frombuffer(r["ranks"], np.uint8) for r in parts)])
    owner = np.concatenate([np.zeros(0, np.int64), *(
        np.repeat(np.arange(len(keys)), np.frombuffer(r["sizes"], "<u4")) for r in parts)])
    shared = np.bincount(owner, minlength=len(keys))
    enough = 4 * shared >= 3 * lengths
    mine = enough[owner]
    shingles, ranks, owner = shingles[mine], ranks[mine], owner[mine]
    order = np.lexsort((shingles, ranks, owner))
    ends = np.concatenate([[0], np.cumsum(shared[enough])])
    return pa.table({"set_key": keys[enough], "slice": np.full(enough.sum(), head["slice"], np.int64), "n": lengths[enough],
                     "shared": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles[order]))})


def sets_with_shared_shingles(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Sets that can be similar to another: ``set_key``, ``slice``, size ``n`` and ``shared``.

    ``shared`` lists the shingles that other sets have too, rarest first in an order that
    all sets follow. A set that several slices hold has a row for each. Sets of which less
    than three quarters are shared are left out: no other set can reach that similarity.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_send(docs, common, ranges).groupBy("part").applyInArrow(_count, BLOCKS)
            .groupBy("slice").applyInArrow(_gather, "set_key long, slice long, n long, shared array<long>"))
