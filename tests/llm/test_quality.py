"""Text counts by hand, and rules learned from labelled documents."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.rows import documents, odd_documents, prose

from mediatag.llm import quality


def plain_counts(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = {w for w, times in Counter(windows).items() if times > 1}
    inside = {i + k for i, w in enumerate(windows) if w in many for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    return (len(words), len("".join(words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_counts_match_a_plain_count():
    texts = [t for _, t in odd_documents() if len(t or "") < 50_000]
    texts += ["a b c a b c a", "a b c d a b c", "x x x x", "a b\na b\n a b\n\n#$ | b"]
    for text in texts:
        assert quality.text_counts(text) == plain_counts(text)
    assert quality.text_counts("a b c d a b c")[4] == 6


def labelled(seed, count):
    """Made-up documents: bad ones carry symbols or are made of very long words."""
    chance = random.Random(seed)
    rows = []
    for i in range(count):
        text, bad = prose(seed + i, chance.randint(60, 120)), i % 4 == 0
        if bad:
            text = text.replace(" ", "## " if i % 8 else "extremelylong ")
        rows.append((i, text, int(not bad)))
    return rows


def test_rules_reject_unseen_bad_documents(spark):
    train, test = labelled(0, 400), labelled(10_000, 200)
    labels = spark.createDataFrame(
        [(i, q) for i, _, q in train] + [(None, 0), (3, None), (9999, 1)], "doc_id long, quality int")
    rules = quality.fit_rules(documents(spark, [(i, t) for i, t, _ in train]), labels)
    found = quality.judge(documents(spark, [(i, t) for i, t, _ in test]), rules)
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert sum(kept[i] == bool(q) for i, _, q in test) >= 0.97 * len(test)


def test_without_labels_only_the_base_rules_hold(spark):
    docs = documents(spark, odd_documents())
    rules = quality.fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules == []
    for row in quality.judge(docs, rules).collect():
        failed = row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        assert row.base_failed == failed and row.kept != failed
    kept = quality.keep_good(docs, rules)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {
        r.doc_id for r in quality.judge(docs, rules).where("kept").collect()}
    assert quality.judge(documents(spark, []), rules).count() == 0
