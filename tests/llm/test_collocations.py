"""Phrase counts and scores against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabtrail.llm import collocations as co

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in frequent.items():
            if p not in hidden:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("tile, best", [(1024, 2000), (4, 2000), (4, 7)])
def test_collocations_equal_plain_counts(spark, monkeypatch, tile, best):
    monkeypatch.setattr(co, "TILE", tile)
    draw = random.Random(5)
    words = ["New", "york", "city", "of", "the", "ÉTÉ", "été", "a b", "x" * 3000, "\x1fodd", "is"]
    stock = ["new york city", "a a a a", "once upon a time there", "in\tNew  York"]
    rows = [(draw.choice(["en", "en", "de", None]), "".join(draw.choice([*words, *stock]) + draw.choice([" ", " ", "  ", ", ", "\n", "\v"])
                                                             for _ in range(draw.randint(0, 60)))) for _ in range(300)]
    rows += [("fr", None), ("fr", ""), ("en", None), ("it", " .. ")] + rows[:5]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = co.collocations(docs.withColumn("n", docs.text), min_count=20, best=best)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 20, best))
    assert co.collocations(docs.limit(0)).count() == 0


def test_dense_and_sparse_tiles_agree(monkeypatch):
    draw = np.random.default_rng(1)
    left, right = (draw.geometric(0.02, 20000).astype(np.int64) for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for tile in (8, 64, 1024):
        monkeypatch.setattr(co, "TILE", tile)
        first, counts, which = co.count_pairs(left, right)
        assert Counter({(left[i], right[i]): n for i, n in zip(first, counts)}) == want
        assert (left[first[which]] == left).all() and (right[first[which]] == right).all()
