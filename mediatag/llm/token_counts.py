"""Token counts of whole texts without making tokens.

Byte-pair merging with a heap and a linked list: the letters of a word form the
list, the heap holds the adjacent pairs that are a piece of the vocabulary, and
the best pair is merged until none is left. Each merge takes one symbol away,
so the count is that of the first symbols less the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatag.llm.pieces import MARK, Vocabulary

REMEMBERED_WORDS = 1_000_000


def merged_symbols(word: str, scores: dict[str, float]) -> list[str]:
    """The symbols left when no two neighbours make a piece; ties go to the leftmost pair."""
    symbols = list(word)
    count = len(symbols)
    before, after = list(range(-1, count - 1)), list(range(1, count + 1))
    heap = [(-scores[pair], at, pair) for at in range(count - 1)
            if (pair := symbols[at] + symbols[at + 1]) in scores]
    heapify(heap)
    while heap:
        _, left, pair = heappop(heap)
        right = after[left]
        if right >= count or not symbols[left] or symbols[left] + symbols[right] != pair:
            continue  # one of the two has been merged meanwhile
        symbols[left], symbols[right] = pair, ""
        after[left] = after[right]
        if after[left] < count:
            before[after[left]] = left
            new = pair + symbols[after[left]]
            if new in scores:
                heappush(heap, (-scores[new], left, new))
        if before[left] >= 0:
            new = symbols[before[left]] + pair
            if new in scores:
                heappush(heap, (-scores[new], before[left], new))
    return [symbol for symbol in symbols if symbol]


class WordCounts(dict):
    """Tokens per word, counted once; forgotten when there are too many."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        cost = self.vocabulary.cost
        count = sum(map(cost, merged_symbols(MARK + word, self.vocabulary.scores)))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    The count is that of the ``sentencepiece`` library for the model, without
    begin and end tokens; special strings in a text are ordinary text. Each
    worker tokenises a word once. NULL and empty texts have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_path)
        counts = WordCounts(vocabulary)
        for batch in batches:
            found = [sum([counts[unit] for unit in vocabulary.units(text.as_py())])
                     for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    counted = docs.select(F.col("doc_id").cast("long"), n_bytes.alias("n_bytes"), text).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
