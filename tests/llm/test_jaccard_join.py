"""Groups of similar documents against all pairs compared one by one."""

import random

from cabtrail.llm.jaccard_join import one_of_each_group, similar_documents


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_groups_match_brute_force(spark):
    # Made-up texts: chains of edits, copies, a passage that all share, and very short ones.
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(5000)}"
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t", "One two", "one TWO", "one two three four five", "é É", "É É"]
    for _ in range(12):
        text = [word() for _ in range(draw.randint(20, 120))]
        for _ in range(draw.randint(1, 14)):
            for _ in range(draw.choice([0, 1, 1, 2, 3])):
                text[draw.randrange(len(text))] = word()
            texts.append(" ".join(text + passage * draw.choice([0, 0, 1])))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component long").repartition(3)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect())
    assert found == brute_force(texts)
    assert {r.doc_id for r in one_of_each_group(docs).collect()} == {g for _, _, g in found}
    assert similar_documents(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, "p q r"), (3, "other words here"), (None, "x y z"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, one_of_each_group(docs).collect()))) == sorted(map(str, [rows[0], *rows[3:]]))


def test_copies_that_fill_whole_partitions_keep_their_links(spark):
    # Made-up nested texts of 100, 85 and 70 shingles: only neighbours are similar. Every row is a partition.
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[:n]) for n, copies in ((104, 5), (89, 4), (74, 1)) for _ in range(copies)]
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), len(texts))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, 0) for i in range(len(texts))]
