"""Text measures and binomial bounds against plain Python."""

import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from cabtrail.llm.quality import binomial_tail, quality_verdicts, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_measures_match_python(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a b", "a b c a b c", "x " * 3000, "\x0bone\x0ctwo three\r\n\r\n#*$ é🙂"]
    texts += ["".join(draw.choices(["a ", "b ", "c\n", "dd ", "\n", "#|", " \t"], k=40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in text_measures(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id]), texts[r.doc_id]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 300), (3, 500), (7, 900), (19, 2000), (25, 4000), (40, 900)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.0166).alias("p"))
    for k, n, p in rows.collect():
        exact = sum(comb(n, j) * 0.0166**j * (1 - 0.0166) ** (n - j) for j in range(k + 1))
        assert abs(p - (exact if k <= n * 0.0166 else 1.0)) < 1e-9


def test_rules_spare_good_documents_and_wait_for_evidence(spark):
    # Made-up documents: good ones without symbols, bad ones full of them.
    draw = random.Random(5)
    prose = lambda: " ".join(f"w{draw.randrange(10**6)}" for _ in range(60))
    rows = [(i, prose() + (" ###" * 30 if i % 10 == 0 else ""), "en", 0 if i % 10 == 0 else 1) for i in range(900)]
    rows += [(1000 + i, prose() + " ###" * 30, "xx", 1) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id: r.kept for r in quality_verdicts(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    assert all(kept[i] == (i % 10 != 0) for i in range(900))
    assert all(kept[1000 + i] for i in range(5))  # too few labels to judge this language
