"""Phrases whose words stand together far more often than chance explains, by language.

Texts are turned into runs of word ids once. Longer phrases are then counted as pairs of
neighbouring shorter ones: ids are ranked by frequency, so that common pairs fall into a few
small square tiles of the pair table, which are counted by direct address; all other pairs are
sorted. The pairs that are frequent get ranks of their own and are paired again.

Which phrases are frequent is known only over the whole corpus. Between two lengths, tasks
share a bit map of fixed size that marks the frequent ones by hash. A wrongly marked phrase
costs a little counting and changes nothing, since counts are exact at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.llm.batches import slices
from cabtrail.session import run_dir

MAX_WORDS = 5
MIN_COUNT = 100
#: Phrases reported for a language.
BEST = 2000
#: Side of a tile of the pair table; a tile is counted by address if it has a pair for every 16 cells.
TILE, CELLS_PER_PAIR = 1024, 16
#: The map of frequent phrases has 2**25 bits (4 MB), whatever the size of the corpus.
MAP_BITS = 25
#: Places of the map that are summed up together.
BLOCK_BITS = 15
#: Bytes of text in a row of the encoded corpus at most, unless a single text is longer.
RUN_BYTES = 2_000_000
UNKNOWN = "und"
#: Ends a piece of text. No word can hold it, since it is a separator itself.
BREAK = "\n"
SEPARATORS = r"[.,;:!?\x0A-\x0D]+"


def word_runs(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The corpus as runs of word ids: ``lang, n_words, words, ids``.

    A row holds all texts of one language in a slice of the table. ``ids`` are 32-bit numbers
    from 1 into ``words``, the most frequent first; 0 stands between pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), RUN_BYTES):
                lang, text = batch.slice(start, end - start).columns
                for language in pc.unique(lang):
                    words, ids = _encoded(text.filter(pc.equal(lang, language)))
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([language.as_py()], pa.string()), "n_words": pa.array([np.count_nonzero(ids)], pa.int64()),
                        "words": pa.array([words.to_pylist()], pa.list_(pa.string())), "ids": pa.array([ids.tobytes()], pa.binary())})

    return (docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, "lang string, n_words long, words array<string>, ids binary"))


def _encoded(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lower = pc.replace_substring(pc.ascii_lower(texts), "\t", " ")
    pieces = pc.replace_substring_regex(lower, SEPARATORS, f" {BREAK} ")
    tokens = pc.split_pattern(pc.binary_join_element_wise(pieces, pa.scalar(BREAK), " "), " ").flatten().dictionary_encode()
    words, codes = tokens.dictionary, tokens.indices.to_numpy()
    counts = np.bincount(codes, minlength=len(words))
    names = {name: pc.index(words, name).as_py() for name in ("", BREAK)}
    skipped = [code for code in names.values() if code >= 0]
    counts[skipped] = 0
    order = np.argsort(-counts, kind="stable")[:len(words) - len(skipped)]
    ids = np.zeros(len(words), np.int32)
    ids[order] = np.arange(1, len(order) + 1)
    return words.take(pa.array(order)), ids[codes[codes != names[""]]]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs: where each is first met, how often, and which one stands at each place."""
    first, counts, which = [], [], np.empty(len(left), np.int64)
    side = int(max(left.max(initial=0), right.max(initial=0))) // TILE + 1
    tile = left // TILE * side + right // TILE
    found, pairs = np.unique(tile[tile < side * 4], return_counts=True)  # ids are ranks: dense tiles are near the corner
    rest, seen = np.ones(len(left), bool), 0
    for dense in found[pairs * CELLS_PER_PAIR >= TILE * TILE]:
        at = np.flatnonzero(tile == dense)
        cells = left[at] % TILE * TILE + right[at] % TILE
        table = np.bincount(cells, minlength=TILE * TILE)
        places = np.empty(TILE * TILE, np.int64)
        places[cells[::-1]] = at[::-1]  # the first place is written last
        used = np.flatnonzero(table)
        names = np.cumsum(table > 0) - 1 + seen
        which[at], rest[at], seen = names[cells], False, seen + len(used)
        first.append(places[used])
        counts.append(table[used])
    at = np.flatnonzero(rest)
    _, places, names, table = np.unique(left[at].astype(np.int64) << 32 | right[at], return_index=True, return_inverse=True, return_counts=True)
    which[at] = names + seen
    return np.concatenate([*first, at[places]]), np.concatenate([*counts, table]), which


def phrase_hash(word_hashes: np.ndarray, ids: np.ndarray, first: np.ndarray, size: int, seed: np.uint64) -> np.ndarray:
    """Hashes of the phrases of ``size`` words that begin at ``first`` in ``ids``."""
    found = np.full(len(first), seed + np.uint64(size), np.uint64)
    for step in range(size):
        found = (found ^ word_hashes[ids[first + step] - 1]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def is_marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - MAP_BITS)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def phrases(lang: str, words: pa.Array, ids: np.ndarray, maps: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of 1, 2, ... words: size, first places, counts and hashes of the distinct ones.

    A phrase is looked at only if ``maps`` mark both phrases that are one word shorter; so sizes
    go up to one more than there are maps.
    """
    hash_of = lambda texts: pd.util.hash_array(np.asarray(texts, dtype=object), categorize=False)
    hashes, seed = hash_of(words.to_pylist()), hash_of([lang])[0] >> np.uint64(1)
    starts = np.flatnonzero(ids)
    counts = np.bincount(ids, minlength=len(words) + 1)[1:]
    first = np.empty(len(words), np.int64)
    first[ids[starts[::-1]] - 1] = starts[::-1]
    which = ids[starts].astype(np.int64) - 1
    for size in range(1, len(maps) + 2):
        found = phrase_hash(hashes, ids, first, size, seed)
        yield size, first, counts, found
        if size > len(maps):
            return
        frequent = np.flatnonzero(is_marked(found, maps[size - 1]))
        ranks = np.full(len(first), -1, np.int64)
        ranks[frequent[np.argsort(-counts[frequent], kind="stable")]] = np.arange(len(frequent))
        rank = ranks[which]
        starts, rank = starts[rank >= 0], rank[rank >= 0]
        pair = np.flatnonzero(starts[1:] == starts[:-1] + 1)
        starts = starts[pair]
        places, counts, which = count_pairs(rank[pair], rank[pair + 1])
        first = starts[places]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch["lang"][row].as_py(), batch["words"][row].values, np.frombuffer(batch["ids"][row].as_buffer(), np.int32)


def _frequent_map(runs: DataFrame, maps: list[Broadcast], min_count: int) -> np.ndarray:
    """Marks the phrases one word longer than the last map's that may have ``min_count`` occurrences.

    A place of the map is marked if all phrases that hash to it occur so often together. Runs send
    their counts by block of the map, six bytes for a place, and each block is summed up by itself.
    """
    def run(batches):
        for lang, words, ids in _runs(batches):
            *_, (_, _, counts, hashes) = phrases(lang, words, ids, [m.value for m in maps])
            places = (hashes >> np.uint64(64 - MAP_BITS)).astype(np.uint32)
            order = np.argsort(places)
            places, counts = places[order], counts[order].astype("<u4")
            blocks, starts = np.unique(places >> BLOCK_BITS, return_index=True)
            ends, within = [*starts[1:], len(places)], (places & (1 << BLOCK_BITS) - 1).astype("<u2")
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(blocks, pa.int32()),
                "places": pa.array([within[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()),
                "counts": pa.array([counts[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary())})

    def add_up(batches):
        block, total = None, np.zeros(1 << BLOCK_BITS)
        done = lambda: pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": pa.array(
            [np.packbits(total >= min_count, bitorder="little").tobytes()], pa.binary())})
        for batch in batches:
            for number, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if number != block:
                    if block is not None:
                        yield done()
                    block, total = number, np.zeros(1 << BLOCK_BITS)
                total += np.bincount(np.frombuffer(places, "<u2"), np.frombuffer(counts, "<u4"), 1 << BLOCK_BITS)
        if block is not None:
            yield done()

    marked = (runs.mapInArrow(run, "block int, places binary, counts binary").repartition("block").sortWithinPartitions("block")
              .mapInArrow(add_up, "block int, bits binary").toArrow())
    bits = np.zeros((1 << MAP_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for block, found in zip(marked["block"].to_pylist(), marked["bits"].to_pylist()):
        bits[block] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def phrase_counts(runs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, size, n``: every phrase of up to ``max_words`` words with at least ``min_count`` occurrences."""
    maps: list[Broadcast] = []
    for _ in range(max_words):
        maps.append(runs.sparkSession.sparkContext.broadcast(_frequent_map(runs, maps, min_count)))

    def run(batches):
        bits = [m.value for m in maps]
        for lang, words, ids in _runs(batches):
            for size, first, counts, hashes in phrases(lang, words, ids, bits[:-1]):
                kept = is_marked(hashes, bits[size - 1])
                texts = [words.take(pa.array(ids[first[kept] + step] - 1)) for step in range(size)]
                text = pc.binary_join_element_wise(*texts, " ") if size > 1 else texts[0]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(text), pa.string()), text, pa.array(np.full(len(text), size, np.int32)),
                                                  pa.array(counts[kept], pa.int64())], names=["lang", "phrase", "size", "n"])

    return (runs.mapInArrow(run, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _part(first: int | str, size: str) -> F.Column:
    return F.expr(f"array_join(slice(words, {first}, {size}), ' ')")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """Per language, the ``best`` phrases of 2 to ``max_words`` words, by how far they exceed chance.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words. The
    score is 1000 * a * n / (l * r), rounded down. A phrase that never stands outside a longer
    frequent one is left out. A null language is ``und``; null and empty texts add nothing;
    repeated rows count each time; words of any length stay whole.
    """
    folder = run_dir(docs.sparkSession, "collocations")
    word_runs(docs).write.parquet(f"{folder}/runs")
    runs = docs.sparkSession.read.parquet(f"{folder}/runs")
    phrase_counts(runs, max_words, min_count).write.parquet(f"{folder}/phrases")
    known = docs.sparkSession.read.parquet(f"{folder}/phrases")
    totals = runs.groupBy("lang").agg(F.sum("n_words").alias("n"))
    long = known.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    inner = (long.filter("size > 2").select("lang", "a", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("part"), "size")
             .select("lang", "a", "words", "part", F.explode(F.expr("sequence(1, size - part + 1)")).alias("start"))
             .groupBy("lang", _part("start", "part").alias("phrase")).agg(F.max("a").alias("within")))
    cuts = long.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "words", "size").select(
        "lang", "phrase", "a", "k", _part(1, "k").alias("head"), _part("k + 1", "size - k").alias("tail"))
    count_of = lambda column, name: known.select("lang", F.col("phrase").alias(column), F.col("n").alias(name))
    big = lambda column: F.col(column).cast("decimal(19,0)")
    scored = (cuts.join(count_of("head", "l"), ["lang", "head"]).join(count_of("tail", "r"), ["lang", "tail"]).join(totals, "lang")
              .withColumn("above", (F.col("a") * 1000).cast("decimal(19,0)") * big("n")).withColumn("below", big("l") * big("r"))
              .withColumn("score", F.expr("above div below")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    free = weakest.join(inner, ["lang", "phrase"], "left").filter("within is null or within < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
