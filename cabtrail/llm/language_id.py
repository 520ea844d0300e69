"""Names the language of a text: first its family, then the language within the family.

Close languages share most of their letter sequences, so each pair of them gets a linear
support vector machine of its own that sees only those two. Families are told apart the
same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.llm.batches import slices, with_columns

#: Families by language code. A language that is in none is a family of its own.
FAMILIES = {
    "germanic": {"en", "de", "nl", "sv", "da", "no", "is"},
    "romance": {"fr", "es", "it", "pt", "ro", "ca"},
    "slavic": {"ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"},
}
#: Labelled texts a language is learned from at most, chosen by a hash of their id.
MAX_PER_LANGUAGE = 600
FEATURES = 4096
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def letter_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed sequences of one to three bytes, of unit length."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-8"), np.uint8).astype(np.uint32)
    counts, seen = np.zeros(FEATURES), codes
    for size in range(1, 4):
        if size > 1:
            seen = seen[:-1] * np.uint32(257) + codes[size - 1:]
        counts += np.bincount((seen * np.uint32(2654435761) + np.uint32(size * 97)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def train_svm(rows: np.ndarray, positive: np.ndarray, turns: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights and intercept of a linear SVM with squared hinge loss, by accelerated descent."""
    x = np.hstack([rows, np.ones((len(rows), 1), dtype=np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    weights = before = np.zeros(x.shape[1], dtype=np.float32)
    for turn in range(turns):  # rows have length sqrt(2), so a step of 1/4 is safe
        ahead = weights + turn / (turn + 3) * (weights - before)
        short = np.maximum(0, 1 - y * (x @ ahead))
        before, weights = weights, ahead - 0.25 * (penalty * ahead - 2 * x.T @ (share * y * short))
    return weights


class PairwiseVote:
    """One SVM for every pair of classes; the class with the most wins is chosen."""

    def __init__(self, rows: np.ndarray, names: np.ndarray):
        self.names = sorted(set(names))
        self.pairs = list(combinations(range(len(self.names)), 2))
        of = [names == n for n in self.names]
        self.weights = [train_svm(rows[of[a] | of[b]], of[a][of[a] | of[b]]) for a, b in self.pairs]

    def choose(self, row: np.ndarray) -> tuple[str, float]:
        """The winner, and how sure its closest duel was, between 0 and 1."""
        wins, least = np.zeros(len(self.names)), np.ones(len(self.names))
        for (a, b), w in zip(self.pairs, self.weights):
            sure = 1 / (1 + np.exp(-4 * float(row @ w[:-1] + w[-1])))
            wins[a], wins[b] = wins[a] + sure, wins[b] + 1 - sure
            least[a], least[b] = min(least[a], sure), min(least[b], 1 - sure)
        best = int(np.argmax(wins))
        return self.names[best], float(least[best])


class LanguageModel:
    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(x) for x in languages], dtype=object)
        self.family = PairwiseVote(rows, families) if len(rows) else None
        self.within = {f: PairwiseVote(rows[families == f], languages[families == f]) for f in set(families)}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or self.family is None or not LETTER.search(text):
            return UNKNOWN, 0.0
        row = letter_features(text)
        family, sure = self.family.choose(row)
        language, surer = self.within[family].choose(row)
        return language, sure * surer


def learn_languages(docs: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of rows that have both, at most so many a language."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
              .withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= max_per_language).select("doc_id").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                rows = [letter_features(t).tobytes() if LETTER.search(t) else None for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], names=["lang", "row"])

    rows = (docs.select("doc_id", "lang", "text").filter("lang is not null and text is not null")
            .join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
            .mapInArrow(run, "lang string, row binary").filter("row is not null").orderBy("lang", F.xxhash64("row")).toPandas())
    features = np.frombuffer(b"".join(map(bytes, rows["row"])), np.float32).reshape(-1, FEATURES)
    return LanguageModel(features, rows["lang"].to_numpy(dtype=object))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``; a text that is null or has no letter is ``und`` with score 0.

    Other columns stay; older ones of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        def each(texts: pa.Array) -> list[pa.Array]:
            found = [shared.value.predict(t) for t in texts.to_pylist()]
            return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

        return each

    return with_columns(docs, "text", [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], compute)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all documents, which are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: the predicted language and how sure it is, learned from the other two thirds."""
    model = learn_languages(docs.filter(~held_out()))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
