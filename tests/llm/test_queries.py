"""The queries over a small set of tables, each against a plain version of its result."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest
import sentencepiece
import xxhash
from tests.llm import test_lexical_search, test_manifest, test_quality
from tests.llm.test_personal_data import searched
from tokenizers import Tokenizer

import corpus_pipeline
from mediatag.llm import queries

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(tables_odd):
    """The documents' columns by id."""
    rows = duckdb.sql(f"SELECT doc_id, source, lang, n_chars, text FROM '{tables_odd}/documents.parquet'").fetchall()
    return {row[0]: row for row in rows}


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def crc(text):
    return zlib.crc32((text or "").encode())


def test_near_duplicates(spark, tables_odd, docs):
    found = by_id(queries.near_duplicate_documents(spark, tables_odd))
    prints = {}
    for doc_id, row in docs.items():
        words = (row[-1] or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    low = {doc_id: doc_id for doc_id in docs}
    close = [(a, b) for a in docs for b in docs if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in close:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    assert {i: r.component_id for i, r in found.items()} == low


def test_quality_counts(spark, tables_odd, docs):
    found = by_id(queries.document_quality(spark, tables_odd))
    assert {i: tuple(r)[1:6] for i, r in found.items()} == {
        i: tuple(test_quality.plain_counts(row[-1])) for i, row in docs.items()}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found.values())
    assert not any(r.kept and r.base_failed for r in found.values())


def test_nearest_vectors(spark, tables_odd):
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM '{tables_odd}/embeddings.parquet'").fetchall()
    vectors = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    found = defaultdict(list)
    for row in queries.nearest_vectors(spark, tables_odd).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
        assert np.isclose(row.score, np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]), rtol=1e-9)
    right = total = 0
    for query in (i for i in vectors if i % 100 == 0):
        near = sorted((np.linalg.norm(vectors[query] - v), i) for i, v in vectors.items() if i != query)[:10]
        right, total = right + len({i for _, i in near} & set(found[query])), total + len(near)
    assert right >= 0.9 * total > 0


def test_shards(spark, tables_odd, docs):
    found, slots = by_id(queries.sharded_documents(spark, tables_odd)), defaultdict(list)
    assert {i: (r.size, r.text_crc32) for i, r in found.items()} == {
        i: (len((row[-1] or "").encode()) + 16, crc(row[-1])) for i, row in docs.items()}
    for row in found.values():
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(40)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())


def test_tokens_and_codec(spark, tables_odd, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    ids = {i: model.encode(row[-1] or "") for i, row in docs.items()}
    counted = by_id(queries.document_token_counts(spark, tables_odd))
    assert {i: r.n_tokens for i, r in counted.items()} == {i: len(found) for i, found in ids.items()}
    coded = by_id(queries.encoded_documents(spark, tables_odd))
    some = [i for i in coded if docs[i][-1]]
    assert {i: (coded[i].n_tokens, coded[i].text_crc32) for i in some} == {
        i: (len(ids[i]), crc(model.decode(ids[i]))) for i in some}


def test_lines_are_kept_once(spark, tables_odd, docs):
    found = by_id(queries.documents_without_repeated_lines(spark, tables_odd))
    assert found.keys() == docs.keys()
    lines = {line.strip() for row in docs.values() for line in (row[-1] or "").split("\n") if line.strip()}
    blank = sum(not line.strip() for row in docs.values() for line in (row[-1] or "").split("\n"))
    assert 0.8 * len(lines) <= sum(r.n_kept_lines or 0 for r in found.values()) <= len(lines) + blank


def check_packed(placed, texts):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in placed:
        pieces[row.doc_id].append((row.start, row.length, row.ids_crc32))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, own in pieces.items():
        if texts is not None:
            ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
            assert sum(length for _, length, _ in own) == len(ids)
            assert all(zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) == check for a, n, check in own)
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 1024
    return pieces.keys()


def test_packing(spark, tables_odd, docs):
    placed = queries.packed_documents(spark, tables_odd).collect()
    assert check_packed(placed, {i: row[-1] for i, row in docs.items()}) == docs.keys()


def test_licenses_have_a_row_a_document(spark, tables_odd, docs):
    assert by_id(queries.document_licenses(spark, tables_odd)).keys() == docs.keys()


def test_search(spark, tables_odd, docs):
    items = duckdb.sql(f"SELECT DISTINCT item_id, text FROM '{tables_odd}/benchmark.parquet'").fetchall()
    expected = test_lexical_search.expected([(i, row[-1]) for i, row in docs.items()], items)
    found = queries.best_documents_for_items(spark, tables_odd).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_personal_data(spark, tables_odd, docs):
    for doc_id, row in by_id(queries.personal_data_in_documents(spark, tables_odd)).items():
        spans = searched(docs[doc_id][-1] or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, places in spans.items() for a, b in places)
        assert tuple(row)[1:6] == (*map(len, spans.values()), sha256(listed.encode()).hexdigest())


def test_manifest_of_documents(spark, tables_odd, docs):
    def leaf(row):
        return test_manifest.sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    rows = []
    for doc_id, row in docs.items():
        altered = zlib.crc32(str(doc_id).encode()) % 7 == 0 and row[3] is not None
        rows.append((doc_id, row[2], leaf(row), leaf((*row[:3], row[3] + 1, row[4])) if altered else leaf(row)))
    found = queries.documents_against_manifest(spark, tables_odd).collect()
    assert sorted(map(tuple, found)) == sorted(test_manifest.expected(rows))


def test_pipeline_keeps_good_documents_once(spark, tables_odd, docs):
    placed = corpus_pipeline.run(spark, tables_odd).collect()
    left = check_packed(placed, None)
    kept = {i for i, row in by_id(queries.document_quality(spark, tables_odd)).items() if row.kept}
    assert left <= kept and len(left) >= 0.7 * len({docs[i][-1] for i in kept})
    copies = defaultdict(set)
    for doc_id in kept:
        copies[docs[doc_id][-1]].add(doc_id)
    assert all(len(same & left) <= 1 for same in copies.values())


def test_sources_add_up(spark, tables_odd, docs):
    found = corpus_pipeline.removed_by_source(spark, tables_odd).collect()
    first = {r.source: r.documents for r in found if r.stage == "quality rules"}
    assert first == Counter(row[1] for row in docs.values())
    kept = sum(row.kept for row in queries.document_quality(spark, tables_odd).collect())
    assert sum(r.documents - r.removed for r in found if r.stage == "quality rules") == kept
    assert {r.stage for r in found} == {"quality rules", "line dedup", "near-duplicates"}
    assert all(0 <= r.removed <= r.documents and 0 <= r.removed_text <= 1 for r in found)
