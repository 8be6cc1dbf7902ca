"""SentencePiece encoding and decoding with a trie of the words at hand.

The distinct marked words of a batch are sorted, which lays them out as a trie
in depth-first order. A forward pass over the pieces runs along each word, and
what it found for the prefix shared with the word before is used again.

In a BPE model scores rank merges; they do not add up along a path. So the
forward pass keeps, for each prefix, the path whose neighbouring pieces BPE
would leave unmerged. There is exactly one, and it is the encoding that the
model's own merges give.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mediatag.llm.pieces import MARK, Vocabulary
from mediatag.llm.token_counts import merged_symbols

REMEMBERED_PAIRS = 2_000_000
REMEMBERED_WORDS = 500_000
# Texts whose distinct words are encoded together, as a number of letters.
LETTERS_PER_TRIE = 4_000_000


class TokenBytes(dict):
    """Token ids of pieces as 32-bit numbers; an unknown letter has those of its bytes."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__({piece: pack("=i", at) for piece, at in vocabulary.ids.items()})
        self.byte_ids = vocabulary.byte_ids

    def __missing__(self, letter: str) -> bytes:
        return b"".join([pack("=i", self.byte_ids[byte]) for byte in letter.encode("utf-8", "replace")])


def _shared_letters(left: str, right: str) -> int:
    """How many letters both words begin with."""
    for at, (a, b) in enumerate(zip(left, right)):
        if a != b:
            return at
    return min(len(left), len(right))


class TrieEncoder:
    """Encodes words in sorted order, sharing the work on common prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.scores = vocabulary.scores
        self.tokens = TokenBytes(vocabulary)
        # By their last three letters, the lengths that pieces can have, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in vocabulary.ids:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], {2}).add(len(piece))
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in lengths.items()}
        self.stays: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the letters of both pieces ends in these two pieces."""
        found = merged_symbols(left + right, self.scores) == [left, right]
        if len(self.stays) >= REMEMBERED_PAIRS:
            self.stays.clear()
        self.stays[left, right] = found
        return found

    def _follow(self, word: str, last: list[str]) -> None:
        """Go on along ``word``: ``last`` gets the piece that each longer prefix ends with."""
        tokens, lengths, stays = self.tokens, self.lengths, self.stays
        for end in range(len(last), len(word) + 1):
            found = word[end - 1]
            for length in lengths.get(word[max(0, end - 3):end], (2,)):
                start = end - length
                if start < 0:
                    continue
                piece = word[start:end]
                if piece in tokens:
                    apart = not start or stays.get((last[start], piece))
                    if apart or apart is None and self._stay_apart(last[start], piece):
                        found = piece
                        break
            last.append(found)

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of at least these words as 32-bit numbers; those met before are kept."""
        if len(self.words) >= REMEMBERED_WORDS:
            self.words = {}
        found, before, last = self.words, "", [""]
        for word in sorted(words - found.keys()):
            marked = MARK + word
            del last[_shared_letters(before, marked) + 1:]
            self._follow(marked, last)
            found[word], before = self._ids(last), marked
        return found

    def _ids(self, last: list[str]) -> bytes:
        pieces, end = [], len(last) - 1
        while end:
            pieces.append(self.tokens[last[end]])
            end -= len(last[end])
        return b"".join(reversed(pieces))


def _runs(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in runs of about ``LETTERS_PER_TRIE`` letters."""
    run, letters = [], 0
    for text in texts:
        run.append(text)
        letters += len(text or "")
        if letters >= LETTERS_PER_TRIE:
            yield run
            run, letters = [], 0
    if run:
        yield run


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, as the ``sentencepiece`` library gives them.

    No begin or end tokens are added. NULL and empty texts have no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_path)
        encoder = TrieEncoder(vocabulary)
        for batch in batches:
            at = 0
            for texts in _runs(batch.column(1).to_pylist()):
                known = encoder.encode({unit for text in texts for unit in vocabulary.units(text)})
                ids = [np.frombuffer(b"".join([known[unit] for unit in vocabulary.units(text)]), "i4")
                       for text in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), lists], ["doc_id", "ids"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(ids: Column, model_path: str) -> Column:
    """The text that token ids stand for.

    This is the text that was encoded, but for the mark itself, which comes
    back as a space. NULL ids give NULL.
    """

    def texts(column: pd.Series) -> pd.Series:
        vocabulary = Vocabulary(model_path)
        parts = [piece.encode() for piece in vocabulary.pieces]
        for byte, at in vocabulary.byte_ids.items():
            parts[at] = bytes([byte])
        return column.map(lambda one: None if one is None else b"".join(
            [parts[i] for i in one.tolist()]).decode("utf-8", "replace").replace(MARK, " ")[1:])

    return pandas_udf(texts, "string")(ids)
