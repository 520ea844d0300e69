"""Scores texts by their nearest labelled examples, which also serve as evidence.

Examples are TF-IDF vectors over terms that mark the positive label. The nearest by exact
cosine come from an inverted index whose lists are cut into blocks of examples: a block
whose largest weights cannot beat the neighbours found so far is never opened. Neighbours
vote by their cosine against a constant vote of the background rate, so a score reads as
the share of positive labels among such texts. A vote shrinks as the two texts differ in
marking terms per word, so one chance mark in a long text counts little.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.llm.batches import slices, with_columns

#: Labelled rows that the index holds at most, chosen by a hash of their id.
MAX_EXAMPLES = 20_000
#: Least share of positive labels among the examples that hold a term; common words, which
#: any large sample links weakly with the label, stay out.
MIN_SHARE = 0.5
#: Least log-likelihood ratio between a term and the positive label (one in 100,000 by chance).
MIN_ASSOCIATION = 20.0
NEIGHBOURS = 15
BLOCK = 64
#: Searches that a worker remembers, each with the neighbours found.
MEMO_ENTRIES = 10_000
TERM = re.compile(r"\w+")


def term_counts(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").lower()))


class ExampleIndex:
    """Finds the examples nearest to a text.

    ``examples`` are ``(id, label, {term: count})`` over the chosen terms only; those
    without any of them set the background rate. ``words`` has the number of all words of
    each example; without it, they are taken to hold nothing but their terms.
    """

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], words: list[int] | None = None):
        marks = [sum(terms.values()) for _, _, terms in examples]
        held = sorted(((*e, m / n) for e, m, n in zip(examples, marks, words or marks) if e[2]),
                      key=lambda e: (min(e[2]), e[0]))  # like terms share blocks
        blank = [label for _, label, terms in examples if not terms]
        self.background = (sum(blank) + 0.5) / (len(blank) + 10)
        found = Counter(t for _, _, terms, _ in held for t in terms)
        self.terms = {t: i for i, t in enumerate(sorted(found))}
        self.idf = np.array([np.log((1 + len(examples)) / (1 + found[t])) + 1 for t in self.terms])
        self.ids = np.array([e[0] for e in held], dtype=np.int64)
        self.labels = np.array([e[1] for e in held], dtype=np.float64)
        self.marks_per_word = np.array([e[3] for e in held], dtype=np.float64)
        self.blocks = -(-len(held) // BLOCK)
        lists: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for row, (_, _, terms, _) in enumerate(held):
            for term, weight in zip(*self.vector(terms)):
                lists[term].append((row, weight))
        self.rows = [np.array([r for r, _ in x], dtype=np.int64) for x in lists]
        self.weights = [np.array([w for _, w in x]) for x in lists]
        self.cuts = [np.searchsorted(r, np.arange(self.blocks + 1) * BLOCK) for r in self.rows]
        self.largest = np.zeros((len(lists), self.blocks))
        for term, (rows, weights) in enumerate(zip(self.rows, self.weights)):
            np.maximum.at(self.largest[term], rows // BLOCK, weights)
        self.memo: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights of unit length."""
        known = sorted((self.terms[t], n) for t, n in counts.items() if t in self.terms)
        at = np.array([t for t, _ in known], dtype=np.int64)
        weights = (1 + np.log([n for _, n in known])) * self.idf[at] if known else np.zeros(0)
        return at, weights / np.linalg.norm(weights) if known else weights

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact cosines of the nearest examples, best first."""
        bounds = weights @ self.largest[terms]
        best, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] <= cosines[-1] + 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                part = slice(*self.cuts[term][block:block + 2])
                scores[self.rows[term][part] - block * BLOCK] += weight * self.weights[term][part]
            hit = np.flatnonzero(scores)
            rows, values = np.concatenate([best, hit + block * BLOCK]), np.concatenate([cosines, scores[hit]])
            order = np.lexsort((rows, -values))[:NEIGHBOURS]
            best, cosines = rows[order], values[order]
        return best, cosines

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The share of positive labels among texts like this, and the ids that show it."""
        words = term_counts(text)
        counts = {t: n for t, n in words.items() if t in self.terms}
        if not counts:
            return float(self.background), []
        key = tuple(sorted(counts.items()))
        if key not in self.memo:
            if len(self.memo) >= MEMO_ENTRIES:
                self.memo.clear()
            self.memo[key] = self.nearest(*self.vector(counts))
        rows, cosines = self.memo[key]
        own, theirs = sum(counts.values()) / words.total(), self.marks_per_word[rows]
        votes = cosines**2 * np.minimum(own, theirs) / np.maximum(own, theirs)
        share = (votes @ self.labels[rows] + self.background) / (votes.sum() + 1)
        return float(min(1.0, share)), self.ids[rows].tolist()


def _association(both: Column, term: Column, positive: float, total: float) -> Column:
    """Log-likelihood ratio of a term and the positive label; 0 where the term speaks against it."""
    cell = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    parts = [(both, term * positive), (term - both, term * (total - positive)),
             (positive - both, (total - term) * positive), (total - positive - term + both, (total - term) * (total - positive))]
    return F.when(both / positive > term / total, 2 * sum((cell(s, e / total) for s, e in parts), F.lit(0.0))).otherwise(0.0)


def learn_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Build the index from rows of ``labels`` with a label of 0 or 1 and a text in ``docs``.

    More than ``max_examples`` rows are sampled by a hash of their id, which bounds what is
    sent to the driver and to every task, their marking terms included. Without labels, every score is the background rate.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples).dropDuplicates(["doc_id"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(2)):
                part = batch.slice(start, end - start)
                found = [list(term_counts(t).items()) for t in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.map_(pa.string(), pa.int64()))],
                                                 names=["doc_id", "label", "terms"])

    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("label").cast("int"), "text")
                .mapInArrow(run, "doc_id long, label int, terms map<string, long>"))
    totals = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not totals[1]:
        return ExampleIndex([(0, 0, {})] * min(totals[0], 1000))
    counted = (examples.select("label", F.explode(F.map_keys("terms")).alias("term")).groupBy("term")
               .agg(F.sum("label").alias("both"), F.count(F.lit(1)).alias("n"))
               .filter((F.col("both") > 1) & (F.col("both") >= MIN_SHARE * F.col("n")))
               .withColumn("ratio", _association(F.col("both"), F.col("n"), float(totals[1]), float(totals[0]))))
    terms = [r.term for r in counted.filter(F.col("ratio") >= MIN_ASSOCIATION).collect()]
    marked = F.map_filter("terms", lambda term, _: term.isin(terms) if terms else F.lit(False))
    words = F.aggregate(F.map_values("terms"), F.lit(0).cast("long"), lambda total, n: total + n)
    rows = examples.select("doc_id", "label", marked, words).collect()
    return ExampleIndex([(r[0], r[1], r[2]) for r in rows], [r[3] for r in rows])


def with_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Add ``score`` between 0 and 1 and ``evidence``, the ids of the nearest examples.

    Null and empty texts, and texts without a marking term, get the background rate and no
    evidence. Other columns stay; older ones of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compute():
        def each(texts: pa.Array) -> list[pa.Array]:
            scored = [shared.value.score(t) for t in texts.to_pylist()]
            return [pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], pa.list_(pa.int64()))]

        return each

    return with_columns(docs, "text", [T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))], compute)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: its score, whether that reaches ``threshold``, and the examples behind it."""
    index = learn_examples(docs, labels.filter(~held_out()))
    return with_toxicity(docs.select("doc_id", "text"), index).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Drop the documents whose score reaches ``threshold``; all others stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_examples(docs, labels.filter(~held_out())))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(at)):
                part = batch.slice(start, end - start)
                yield part.filter(pa.array([shared.value.score(t)[0] < threshold for t in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
