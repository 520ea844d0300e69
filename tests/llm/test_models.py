"""Held-out accuracy of the toxicity and language models, and exactness of their search."""

import random

import numpy as np

from cabtrail.llm.language_id import language_report
from cabtrail.llm.toxicity import ExampleIndex, toxicity_report, without_toxic

#: Common words by language, for made-up texts.
COMMON = {"en": "the of and that with from this which have not", "de": "der die und nicht mit sich auch eine wird ist",
          "fr": "le les des dans que pour une avec sur est", "es": "el los que para una con las por del como"}


def made_up_docs(n):
    """Texts of invented words; every eighth has a made-up insult and a label that says so."""
    draw = random.Random(2)
    docs, labels = [], []
    for i in range(n):
        lang = draw.choice(list(COMMON))
        words = [draw.choice(COMMON[lang].split()) if draw.random() < 0.6 else f"{draw.choice('abcdef')}{draw.choice('aeiou')}r" for _ in range(40)]
        if i % 8 == 0:
            words[draw.randrange(40)] = draw.choice(["blorp", "snarg"])
        docs.append((i, " ".join(words), lang if i % 5 else None, "s"))
        labels.append((i, int(i % 8 == 0)))
    return docs, labels


def test_block_search_finds_the_exact_nearest():
    draw = random.Random(4)
    terms = [f"t{i}" for i in range(40)]
    examples = [(i, i % 2, {t: draw.randint(1, 5) for t in draw.sample(terms, draw.randint(0, 6))}) for i in range(700)]
    index = ExampleIndex(examples)
    dense = np.zeros((len(index.ids), len(index.terms)))
    for term, (rows, weights) in enumerate(zip(index.rows, index.weights)):
        dense[rows, term] = weights
    for _ in range(100):
        at, weights = index.vector({t: draw.randint(1, 3) for t in draw.sample(terms, 5)})
        _, cosines = index.nearest(at, weights)
        assert np.allclose(cosines, np.sort(dense[:, at] @ weights)[::-1][:len(cosines)])


def test_toxicity_on_held_out_documents(spark):
    rows, labels = made_up_docs(1200)
    rows += [(2000, None, None, None), (2001, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    truth = dict(labels)
    label_rows = spark.createDataFrame([*labels, (2000, None)], "doc_id long, toxic int")
    found = toxicity_report(docs, label_rows).collect()
    assert len(found) == len(rows)
    assert all(r.predicted == truth.get(r.doc_id, 0) for r in found if r.held_out)
    kept = without_toxic(docs, label_rows)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows if not truth.get(r[0])}
    assert toxicity_report(docs, label_rows.limit(0)).filter("predicted = 1").count() == 0


def test_a_chance_mark_in_a_long_text_counts_little(spark):
    rows, labels = made_up_docs(1200)
    # Made-up long texts of common words with one made-up insult each.
    rows += [(3000 + i, "the of and that " * 1000 + insult, "en", "s") for i, insult in enumerate(["blorp", "snarg"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: r for r in toxicity_report(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert all(found[i].evidence and not found[i].predicted for i in (3000, 3001))
    assert all(found[i].predicted for i, toxic in labels if toxic)


def test_language_on_held_out_documents(spark):
    rows = made_up_docs(900)[0]
    truth = {r[0]: r[2] for r in rows}
    rows += [(2000, None, "en", None), (2001, "123 !?", "en", None), (2002, "", None, None)]
    found = {r.doc_id: r for r in language_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")).collect()}
    judged = [r for r in found.values() if r.held_out and truth.get(r.doc_id)]
    assert sum(r.lang_pred == truth[r.doc_id] for r in judged) >= 0.97 * len(judged)
    assert [found[i].lang_pred for i in (2000, 2001, 2002)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_only_letters_count_as_text(spark):
    docs, _ = made_up_docs(200)
    odd = [(1000, "100 ½ ² ①", None, "s"), (1001, "_ 7", None, "s"), (1002, "ª der die", None, "s")]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.lang_pred for r in language_report(table).filter("doc_id >= 1000").collect()}
    assert found[1000] == found[1001] == "und" and found[1002] != "und"
