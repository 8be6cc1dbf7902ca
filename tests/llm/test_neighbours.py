"""Recall and order of the nearest neighbours, against all distances."""

from __future__ import annotations

import math

import numpy as np

from mediatag.llm.neighbours import nearest_neighbours

FIELDS = "vec_id long, embedding array<float>, label int"


def true_neighbours(rows, queries, k):
    good = [(i, np.array(v, np.float64)) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    found = {}
    for query_id, query in good:
        if query_id in queries:
            near = sorted((float(np.sqrt(((v - query) ** 2).sum())), i) for i, v in good
                          if i != query_id and len(v) == len(query))
            found[query_id] = near[:k]
    return found


def search(spark, rows, queries, k=10):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], FIELDS)
    found = {}
    for row in nearest_neighbours(table, table.where(table.vec_id.isin(list(queries))), k).orderBy(
            "query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(found[row.query_id])
    return found


def test_recall(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(30, 32))
    data = np.float32(centres[random.integers(0, 30, 3000)] + 0.4 * random.normal(size=(3000, 32)))
    rows = list(enumerate(data.tolist()))
    queries = set(range(0, 3000, 50))
    expected, found = true_neighbours(rows, queries, 10), search(spark, rows, queries)
    hits = sum(len(set(expected[q]) & set(found[q])) for q in queries)
    assert hits >= 0.9 * 10 * len(queries)
    assert all(found[q] == sorted(found[q]) and len(found[q]) == 10 for q in queries)


def test_odd_vectors(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 6)] + [(i, [3.0, 3.0]) for i in range(10, 40)]
    rows += [(50, None), (51, [0.0, 0.0]), (52, [math.nan, 1.0]), (53, [math.inf, 1.0]), (54, [None, 1.0]),
             (55, [1.0, 2.0, 3.0]), (56, []), (57, [2.0**100, 1.0]), (None, [1.0, 1.0])]
    queries = {1, 3, 10, 50, 51, 52, 55, 57}
    expected = true_neighbours(rows, queries, 4)
    assert search(spark, rows, queries, 4) == {q: near for q, near in expected.items() if near}


def test_empty_table(spark):
    assert search(spark, [], {1}) == {}
