"""Token counts and ids, held against the ``sentencepiece`` library."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor
from tests.llm.rows import documents, odd_documents

from mediatag.llm import piece_codec, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    """Made-up texts of odd letters, marks, runs of spaces and special strings."""
    chance = random.Random(4)
    letters = "aaeeiinnrsttthh  .,▁\n\té漢字🎉ا<>/s0129' "
    rows = odd_documents() + [(1000 + i, "".join(chance.choices(letters, k=chance.randint(1, 60))))
                              for i in range(400)]
    return rows + [(2000 + n, " " * n + "x" + " " * n) for n in range(1, 40)] + [
        (3000, "<s> </s> <unk> <0x0A>"), (3001, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"),
        (3002, "internationalization " * 50), (3003, "    "), (3004, "▁▁ a")]


def test_counts_match_the_library(spark):
    model = SentencePieceProcessor(model_file=MODEL)
    rows = texts()
    found = token_counts.count_tokens(documents(spark, rows), MODEL, 30).collect()
    expected = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 30) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_ids_match_the_library_and_decode_to_the_text(spark):
    model = SentencePieceProcessor(model_file=MODEL)
    rows = texts()
    coded = piece_codec.encode(documents(spark, rows), MODEL)
    found = coded.select("doc_id", "ids", piece_codec.decode(coded["ids"], MODEL)).collect()
    expected = [(i, model.encode(t or ""), (t or "").replace("▁", " ")) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert token_counts.count_tokens(documents(spark, []), MODEL).count() == 0
    assert piece_codec.encode(documents(spark, []), MODEL).count() == 0
