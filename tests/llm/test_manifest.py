"""Manifest digests and proofs, held against a tree built whole in memory."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mediatag.llm import manifest


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for every leaf its siblings as (is the sibling on the left, digest)."""
    proofs = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(owners):
            other = i - 1 if i % 2 else i + 1
            for leaf in leaves:
                proofs[leaf].append((other < i, nodes[other]) if other < len(nodes) else None)
        owners = [sum(owners[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows):
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for part in parts:
        leaves = sorted((r for r in rows if r[1] == part), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[part] = leaves, *tree([r[2] for r in leaves])
    root, upper = tree([trees[part][1] for part in parts])
    for part, above in zip(parts, upper, strict=True):
        leaves, subroot, proofs = trees[part]
        for (doc_id, _, leaf, claimed), proof in zip(leaves, proofs, strict=True):
            steps, node = [*proof, *above], claimed
            for step in steps:
                node = sha(node) if step is None else sha(step[1], node) if step[0] else sha(node, step[1])
            yield (doc_id, leaf, subroot, root, sha(*[s[1] for s in steps if s]), node, node == root)


@pytest.mark.parametrize("every", [1, 3, 10])
def test_manifest_matches_a_whole_tree(spark, every):
    rng = random.Random(every)
    rows = []
    for part, size in ((None, 1), ("", 2), ("de", 17), ("en", 41), ("é", 8), ("z", 5)):
        for _ in range(size):
            leaf = sha(str(rng.random()))
            rows.append((rng.randrange(10_000), part, leaf, sha(leaf) if rng.random() < 0.2 else leaf))
    rows += [(None, "en", sha("a"), sha("a")), (None, "en", sha("b"), sha("b")), rows[-1], rows[-1]]
    table = spark.createDataFrame(rows, "doc_id long, part string, leaf string, claimed string").withColumn(
        "tree", F.lit("x")).repartition(5)
    found = manifest.build_manifest(table, every).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)


def test_one_row_and_none(spark):
    schema = "doc_id long, part string, leaf string, claimed string"
    [only] = manifest.build_manifest(spark.createDataFrame([(1, "a", sha("x"), sha("x"))], schema)).collect()
    assert tuple(only) == (1, sha("x"), sha("x"), sha("x"), sha(), sha("x"), True)
    assert manifest.build_manifest(spark.createDataFrame([], schema)).count() == 0


def test_record_digest_keeps_fields_apart(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (1, None, "é"), (None, "", "-")]
    table = spark.createDataFrame(rows, "n long, a string, b string")
    found = [r[0] for r in table.select(manifest.record_digest(["n", "a", "b"])).collect()]
    assert found == [sha("1:12:ab1:c"), sha("1:11:a2:bc"), sha("1:1-2:é"), sha("-0:1:-")]
