"""Source mixing, chat texts and vector search against brute-force versions."""

import random
from collections import defaultdict
from math import floor

from pyspark.sql import functions as F

from cabtrail.llm import vector_search
from cabtrail.llm.chat import chat_texts
from cabtrail.llm.mixing import fitted_rates, group_targets, mixed, mixing_probabilities


def test_fitted_tokens_meet_all_targets(spark, tmp_path):
    draw = random.Random(1)
    rows = [(s, la, t, draw.randint(10, 5000)) for s in "abcdef" for la in ("en", "de") for t in ("x", "y", "z")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    budget = sum(r[3] for r in rows) / 2
    shares = {"source": {s: 1 / 6 for s in "abcdef"}, "lang": {"en": 0.55, "de": 0.45}, "topic": {"x": 0.4, "y": 0.3, "z": 0.3}}
    held = defaultdict(int)
    for *names, tokens in rows:
        for name in names:
            held[name] += tokens
    assert all(held[n] > share * budget for group in shares.values() for n, share in group.items())
    targets = {c: spark.createDataFrame([(n, budget * v) for n, v in group.items()], f"{c} string, target double") for c, group in shares.items()}
    sums = defaultdict(float)
    for r in fitted_rates(cells, targets, budget, str(tmp_path / "turns")).collect():
        assert 0 <= r.rate <= 1
        for key in (r.source, r.lang, r.topic):
            sums[key] += r.tokens * r.rate
    assert all(abs(sums[n] / budget - v) < 0.005 for group in shares.values() for n, v in group.items())


def test_groups_give_no_more_than_they_have(spark):
    cells = spark.createDataFrame([("a", 10000), ("b", 10000), ("c", 40), ("d", 1)], "source string, tokens long")
    targets = {r.source: r.target for r in group_targets(cells, "source", 0.5, 10000.0).collect()}
    assert targets["c"] == 40 and targets["d"] == 1 and abs(targets["a"] - 4979.5) < 1e-6 and targets["a"] == targets["b"]


def test_one_odd_document_hardly_changes_the_sample(spark):
    rows = [(i, "some plain words here", "en", f"s{i % 3}") for i in range(6000)]
    table = lambda more: spark.createDataFrame(rows + more, "doc_id long, text string, lang string, source string")
    before, after = ({r.doc_id for r in mixing_probabilities(table(more)).filter("kept").collect()} for more in ([], [(9999, "in 1999", "xx", "rare")]))
    assert len(before) > 1350 and len(before ^ after) < len(before) / 100 and 9999 in after


def test_mixing_tempers_a_hot_source(spark):
    rows = [(i, f"text {i}", "en", "hot" if i % 3 else f"s{i % 7}") for i in range(1500)] + [(5000, None, None, None), (5001, "", "de", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mixing_probabilities(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.probability <= 1 for r in found)
    rate = lambda hot: sum(r.kept for r in found if (r.source == "hot") == hot) / sum((r.source == "hot") == hot for r in found)
    assert rate(True) < rate(False)
    assert {r.doc_id for r in mixed(docs).collect()} == {r.doc_id for r in found if r.kept}
    assert mixing_probabilities(docs.limit(0)).count() == 0


def test_kept_tokens_meet_the_target_shares(spark):
    # Made-up texts; rare languages and topics meet in combinations that are wanted far above the mean.
    rows = [(i, "in 1999 it was" if i % 20 == 0 else "some plain words here", "de" if i % 11 == 0 else "en", "hot" if i % 3 else "rare")
            for i in range(6600)]
    found = mixing_probabilities(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    expected = sum(r.tokens * r.probability for r in found)
    for column in ("source", "lang", "topic"):
        tokens, kept = defaultdict(int), defaultdict(float)
        for r in found:
            tokens[r[column]] += r.tokens
            kept[r[column]] += r.tokens * r.probability
        total = sum(n**0.7 for n in tokens.values())
        assert all(abs(kept[k] / expected - n**0.7 / total) < 0.002 for k, n in tokens.items()), column
    assert abs(expected / sum(r.tokens for r in found) - 0.25) < 0.002


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # Made-up chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "yes")]
    logs = {1: talk[:2], 2: talk, 3: talk, 4: talk[:1] + [("assistant", "other")], 5: talk[1:], 6: talk * 100}
    rows = [(c, t, *turn) for c, turns in logs.items() for t, turn in enumerate(turns)]
    rows.append(rows[0])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    texts = defaultdict(str)
    for r in chat_texts(table).orderBy("conv_id", "part").collect():
        texts[r.conv_id] += r.text
    render = lambda turns: "".join(f"<|{role}|>\n{text or ''}\n<|end|>\n" for role, text in turns)
    assert dict(texts) == {c: render(logs[c]) for c in (4, 5, 6)}  # 1, 2 and 3 begin 6
    assert chat_texts(table.limit(0)).count() == 0


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    draw = random.Random(6)
    rows = [(i, [draw.gauss(0, 1) * (1 + i % 9) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, [8.0, 0.1, 0.0, 0.0, 0.0, 0.0]) for i in range(60)]  # ties, and sharp thresholds
    rows += [(600, None), (620, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (640, [float("nan")] * 6), (660, [0.0] * 6)]
    table = spark.createDataFrame([*rows, rows[0], rows[5], (None, rows[0][1])], "vec_id long, embedding array<double>")
    usable = {i: [floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and x == x for x in v)}
    want = []
    for q in (i for i in usable if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:20]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    found = vector_search.nearest_embeddings(table).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert vector_search.nearest_embeddings(table.limit(0)).count() == 0


def test_ties_over_many_blocks_go_to_the_smallest_ids(spark, monkeypatch):
    """Made-up vectors, all alike and in many blocks: only ids decide."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 30)
    table = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(0.5)).alias("embedding"))
    found = vector_search.nearest_embeddings(table, every=100, k=5).collect()
    expected = {(q, [i for i in range(6) if i != q][r], r + 1) for q in (0, 100, 200, 300) for r in range(5)}
    assert {(r.query_id, r.vec_id, r.rank) for r in found} == expected and len(found) == 20
