"""Shards are even, gapless and keep equal texts together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from tests.llm.rows import documents, odd_documents, prose

from mediatag.llm import sharding


def checked(spark, rows, shards):
    found = sharding.assign_shards(documents(spark, rows), shards).collect()
    expected = [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows]
    assert sorted((tuple(r[:3]) for r in found), key=str) == sorted(expected, key=str)
    slots = defaultdict(list)
    for row in found:
        assert row.law == "rows" and row.grown_shard is None and 0 <= row.shard < shards
        slots[row.shard].append(row.slot)
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return found


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_odd_rows(spark, shards):
    checked(spark, odd_documents(), shards)


def test_equal_texts_stay_together(spark):
    rows = [(i, prose(i, 9)) for i in range(1200)]
    rows += [(2000 + i, prose(i // 4 + 5000, 9)) for i in range(400)]
    rows += [(3000 + i, "one text in a third of the rows") for i in range(800)]
    found = checked(spark, rows, 12)
    shards = defaultdict(Counter)
    for row in found:
        shards[row.text_crc32][row.shard] += 1
    small = [c for c in shards.values() if 2 <= sum(c.values()) <= 4]
    assert len(small) == 100 and sum(len(c) == 1 for c in small) >= 90
    # A shard holds 200 rows, about 33 of them from the small groups.
    large = shards[zlib.crc32(b"one text in a third of the rows")]
    assert sum(n for _, n in large.most_common(5)) >= 0.95 * 800


def test_many_tight_groups_are_all_placed(spark):
    # Three groups of 30 fit into a shard of 100; the others have to be split.
    rows = [(i, f"text {i // 30}") for i in range(3000)]
    shards = defaultdict(Counter)
    for row in checked(spark, rows, 30):
        shards[row.text_crc32][row.shard] += 1
    assert sum(c.most_common(1)[0][1] for c in shards.values()) >= 0.75 * len(rows)


def test_empty_table(spark):
    assert sharding.assign_shards(documents(spark, [])).count() == 0
