"""The hash-tree manifest against a tree built row by row."""

import random
import zlib
from hashlib import sha256

import pytest

from cabtrail.llm.manifest import HashBlock, continue_version, verified_manifest, without_line_ends

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes, at):
    """The root over ``nodes``, and the siblings on the way up from one of them."""
    proof = []
    while len(nodes) > 1:
        start = at - at % 3
        proof += nodes[start:at], nodes[at + 1:start + 3]
        nodes, at = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], proof


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], plain_leaf(r, r[4]))):
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [plain_leaf(r, r[4]) for r in trees[s]] for s in order}
    subroots = [climb(leaves[s], 0)[0] for s in order]
    for number, source in enumerate(order):
        root, upper = climb(subroots, number)
        for at, row in enumerate(trees[source]):
            subroot, lower = climb(leaves[source], at)
            text = row[4].replace("\n", "") if row[4] and zlib.crc32(str(row[0]).encode()) % 2 == 0 else row[4]
            folded = plain_leaf(row, text)
            for left, right in zip((lower + upper)[::2], (lower + upper)[1::2]):
                folded = H(*left, folded, *right)
            proof = H(*(h for side in lower + upper for h in side))
            yield row[0], leaves[source][at], subroot, root, proof, folded, folded == root


@pytest.mark.parametrize("levels", [2, 9])
def test_manifest_equals_a_plain_tree(spark, levels):
    # Made-up rows: a hot source, single-leaf sources, a null and an empty one, null texts and repeated rows.
    draw = random.Random(3)
    rows = [(i, draw.choice(["hot", "hot", "b", "é", "", None]), draw.choice(["en", None]), i % 7, draw.choice(["a\nb", "ab", "", None, "\n"]))
            for i in range(150)] + [(1000 + i, f"single{i}", "en", 1, "x\ny") for i in range(8)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = verified_manifest(docs.withColumn("pos", docs.doc_id), without_line_ends(), levels=levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(5, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    row, = verified_manifest(docs, without_line_ends()).collect()
    assert row.leaf == row.subroot == row.root == H("1:5", "-", "-", "-", "-") and row.proof_sha256 == H() and row.verified
    assert verified_manifest(docs.limit(0), without_line_ends()).count() == 0


def test_a_version_copies_only_ancestors():
    nodes = [H(str(i)) for i in range(100)]
    block = HashBlock(nodes, 5)
    before = [list(level) for level in block.levels]
    copies = block.version(41, H("changed"))
    assert len(copies) == len(block.levels) == 6 and block.levels == before
    assert copies[-1] == HashBlock([*nodes[:41], H("changed"), *nodes[42:]], 5).levels[-1][0]
    assert continue_version(H("changed"), block.siblings(41)) == copies[-1]
