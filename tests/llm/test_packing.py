"""Packed pieces, held against the tokenizer library and the rules of packing."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tests.llm.rows import documents, odd_documents, prose
from tokenizers import Tokenizer

from mediatag.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_id_has_one_place(spark):
    rows = odd_documents()
    capacity, tokenizer = 256, Tokenizer.from_file(TOKENIZER)
    placed = packing.pack_documents(documents(spark, rows), TOKENIZER, capacity, 20).collect()
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for piece, length in enumerate(packing.piece_lengths(len(ids), capacity)):
            data = np.array(ids[start:start + length], "<u4").tobytes()
            expected.append((doc_id, piece, start, length, zlib.crc32(data)))
            start += length
        assert start == len(ids)
    assert sorted((tuple(r[:5]) for r in placed), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity


def test_sequences_are_nearly_full(spark):
    rows = [(i, prose(i, 3 + (i * 37) % 150)) for i in range(1500)]
    placed = packing.pack_documents(documents(spark, rows), TOKENIZER, 1024)
    tokens = placed.groupBy().sum("length").first()[0]
    assert placed.select("sequence_id").distinct().count() <= 1.02 * tokens / 1024 + 1


def test_repeated_rows_spread_over_all_groups(spark):
    rows = [(1, "the same text")] * 300 + [(None, "a text without an id")] * 300
    placed = packing.pack_documents(documents(spark, rows), TOKENIZER, 1024, 60).collect()
    sizes = Counter(row.sequence_id >> 32 for row in placed)
    assert len(placed) == 600 and len(sizes) == 10 and max(sizes.values()) < 120


def test_place_has_the_smallest_sum_of_squares():
    lengths, capacity, gaps = np.random.default_rng(3).integers(1, 21, 400), 20, {}
    places, offsets = packing.sum_of_squares(lengths, capacity)

    def squares(state):
        open_gaps = [g for g in state.values() if 0 < g < capacity]
        return sum(open_gaps.count(g) ** 2 for g in set(open_gaps))

    for length, place, offset in zip(lengths.tolist(), places.tolist(), offsets.tolist(), strict=True):
        choices = {squares(gaps | {b: g - length}) for b, g in gaps.items() if g >= length}
        choices.add(squares(gaps | {-1: capacity - length}))
        assert capacity - gaps.get(place, capacity) == offset
        gaps[place] = gaps.get(place, capacity) - length
        assert gaps[place] >= 0 and squares(gaps) == min(choices)


def test_long_white_space_has_the_library_s_ids():
    encoder, library = packing.Encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for text in (" " * 2_000_000, "a" + "\n" * 1_200_000 + "b <|endoftext|> c"):
        assert encoder.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER).count() == 0
