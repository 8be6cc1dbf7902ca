"""Ranked search, held against a score of every document by the formula."""

from __future__ import annotations

import math
import re
from collections import Counter

from tests.llm.rows import documents, odd_documents, prose

from mediatag.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, best=10):
    counts = [(doc_id, Counter(found), len(found)) for doc_id, text in rows if (found := terms(text))]
    total, length = len(counts), sum(n for _, _, n in counts)
    held = Counter(term for _, found, _ in counts for term in found)
    for item_id, text in items:
        scores = []
        for doc_id, found, n in counts:
            m = 100 - 75 + 75 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * found[t] // (1000 * found[t] + 8 * m)) for t in terms(text) if found[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:best], 1):
            yield item_id, rank, doc_id, -score


def test_search_matches_scoring_every_document(spark, monkeypatch):
    rows = odd_documents() + [(1000 + i, prose(i % 70, 5 + i % 90)) for i in range(600)]
    items = [(i, prose(1000 + i, 12)) for i in range(25)]
    items += [(50, rows[3][1]), (51, ""), (52, None), (53, "unseen! words?"), (54, "TWO-words, Ünï\tWORD7 word7"),
              (None, "word1 word2"), (54, "word9")]
    table = documents(spark, rows).repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    wanted = sorted(expected(rows, items), key=str)
    assert sorted(map(tuple, lexical_search.search(table, asked).collect()), key=str) == wanted
    monkeypatch.setattr(lexical_search, "BLOCK_LETTERS", 1500)
    assert sorted(map(tuple, lexical_search.search(table, asked).collect()), key=str) == wanted


def test_nothing_to_find(spark):
    items = spark.createDataFrame([(1, "word1")], "item_id long, text string")
    for rows in ([], [(1, None), (2, "...")], [(1, "other")]):
        assert lexical_search.search(documents(spark, rows), items).count() == 0
    assert lexical_search.search(documents(spark, [(1, "word1")]), items.where("false")).count() == 0
