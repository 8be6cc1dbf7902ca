"""Near-duplicates by fingerprint, against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash
from tests.llm.rows import documents, odd_documents

from mediatag.llm import simhash
from mediatag.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = odd_documents()
    prints = [plain_fingerprint(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if
             (prints[i] ^ prints[j]).bit_count() <= 2]
    root = groups(links, range(len(rows)))
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in root if root[j] == root[i] and rows[j][0] is not None]
        expected.append((doc_id, prints[i], min(ids, default=None)))
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id)
             for r in simhash.near_duplicates(documents(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_links_of_close_fingerprints_are_complete(spark):
    chance = random.Random(1)
    prints = {0, 2**64 - 1, 1 << 63, 1 << 31, (1 << 31) | (1 << 63)}
    for _ in range(60):
        start = chance.getrandbits(64)
        prints |= {start ^ sum(1 << b for b in chance.sample(range(64), k)) for k in (0, 1, 1, 2, 3)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in range(5):
        found = {(r.src, r.dst) for r in simhash.linked_fingerprints(table, distance).collect()}
        assert found == {(a, b) for a in signed for b in signed
                         if a < b and ((a ^ b) % 2**64).bit_count() <= distance}


def test_one_document_of_each_group_stays(spark):
    rows = [*odd_documents(), (5, "another text under an id that stays elsewhere"),
            (400, "another text under an id that stays elsewhere"), (400, None),
            (None, "nobody named this text"), (None, "nobody named this text")]
    prints = [plain_fingerprint(t) for _, t in rows]
    root = groups([(i, j) for i in range(len(rows)) for j in range(i)
                   if (prints[i] ^ prints[j]).bit_count() <= 2], range(len(rows)))
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest.setdefault(root[i], []).append((doc_id is None, doc_id or 0))
    docs = documents(spark, rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = kept.collect()
    place = {print_: root[i] for i, print_ in enumerate(prints)}
    assert sorted((place[plain_fingerprint(r.text)], r.doc_id is None, r.doc_id or 0) for r in found) == sorted(
        (group, *min(ids)) for group, ids in smallest.items())


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [
        (7, 7), (200, 150), (200, 150)]
    table = spark.createDataFrame(links + [(None, 3)], "src long, dst long")
    found = {r.node: r.root for r in connected_components(table).collect()}
    assert found == groups([x for x in links if x != (7, 7)],
                           {n for link in links for n in link})
