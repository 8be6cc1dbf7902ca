"""Ranked search for whole texts: the documents that share the rarest words with each item.

Terms are dealt to a few owners, rarest first, and each owner holds the postings of
its terms only. An item travels from owner to owner as a bundle of accumulators,
the scores so far of the documents it has met, and each stage adds what its own
terms contribute. After the last stage the best documents are selected.

No posting list or bundle grows with the corpus: both are cut by slices of a few
thousand documents, and a stage is one cogroup of bundles and postings by slice.
Between stages a bundle forgets the documents that cannot reach the item's best
ones any more, whatever the terms still to come add; the result stays exact.

Items are searched in blocks of bounded size, so their vocabulary fits in every task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAGES = 3
SLICE_BITS = 12
# Items are searched together up to this many letters in all.
BLOCK_LETTERS = 4_000_000
# A term adds less than its weight times this to a score.
SCALE = 1_000_000

# Terms are what stands between ASCII characters other than letters and digits.
LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

Terms = list[dict[int, int]]


def terms_of(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return (text.encode("utf-8", "replace") if isinstance(text, str) else text or b"").translate(LETTERS).split()


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``line, doc_id, length, terms, counts`` of every document with a term.

    ``length`` counts all terms, the lists hold those of the vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(2):
                words = terms_of(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found.keys()))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["line", "doc_id", "length", "terms", "counts"])

    numbered = docs.select(F.monotonically_increasing_id().alias("line"), F.col("doc_id").cast("long"),
                           F.col("text").cast("string").cast("binary").alias("text"))
    return numbered.mapInArrow(run, "line long, doc_id long, length long, terms array<int>, counts array<int>").where(
        "length > 0")


def _owned(postings: DataFrame, owner: np.ndarray, stage: int) -> DataFrame:
    """The postings with the terms of one owner; the last one keeps every document."""
    last = stage == STAGES - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column(3), batch.column(4)
            mine = owner[terms.flatten().to_numpy()] == stage
            ends = np.concatenate([[0], np.cumsum(mine)])[_ends(terms)].astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, column.flatten().filter(pa.array(mine))) for column in (terms, counts)]
            cut = pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], batch.schema.names)
            yield cut if last else cut.filter(pa.array(np.diff(ends) > 0))

    return postings.mapInArrow(run, postings.schema)


def _ends(lists: pa.ListArray) -> np.ndarray:
    """Where each list of a column starts in its flattened values, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


class Stage:
    """What one owner does to the bundles of a slice."""

    def __init__(self, items: Terms, weights: np.ndarray, owner: np.ndarray, stage: int, docs: int, length: int,
                 best: int):
        self.items = [{t: n for t, n in terms.items() if owner[t] == stage} for terms in items]
        later = [[t for t in terms if owner[t] > stage] for terms in items]
        self.to_come = [sum(terms[t] * int(weights[t]) for t in rest) * SCALE
                        for terms, rest in zip(items, later, strict=True)]
        self.weights, self.docs, self.length, self.best = weights, docs, length, best

    def scores(self, bundles: pa.Table, owned: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Each item's scores by place in the slice, with this owner's terms added."""
        carried = {item: (np.frombuffer(places, np.uint16), np.frombuffer(scores, np.int64)) for item, places, scores in
                   zip(*(bundles[name].to_pylist() for name in ("item", "places", "scores")), strict=True)}
        terms, counts = (owned[name].combine_chunks() for name in ("terms", "counts"))
        sizes = terms.value_lengths().to_numpy()
        flat, times = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length = 100 - 75 + 75 * owned["length"].to_numpy() * self.docs // self.length
        gains = self.weights[flat] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
        order = np.argsort(flat, kind="stable")
        places = np.repeat(owned["line"].to_numpy() & (1 << SLICE_BITS) - 1, sizes)[order]
        gains = gains[order]
        found, starts = np.unique(flat[order], return_index=True)
        runs = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), flat.size]), strict=True))
        for item, mine in enumerate(self.items):
            total = np.zeros(1 << SLICE_BITS, np.int64)
            if item in carried:
                total[carried[item][0]] = carried[item][1]
            for term in mine.keys() & runs.keys():
                start, end = runs[term]
                total[places[start:end]] += mine[term] * gains[start:end]
            yield item, total

    def function(self, last: bool) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
        """What the stage does to each slice, as the plain function that Spark takes."""
        return lambda key, bundles, owned: (self.select if last else self.pass_on)(key, bundles, owned)

    def pass_on(self, key: tuple, bundles: pa.Table, owned: pa.Table) -> pa.Table:
        """The bundles for the next owner, without documents that cannot win any more."""
        rows = []
        for item, total in self.scores(bundles, owned):
            bar = np.partition(total, -self.best)[-self.best] if self.best <= total.size else 0
            places = np.flatnonzero((total > 0) & (total + self.to_come[item] >= bar))
            if places.size:
                rows.append((key[0].as_py(), item, places.astype(np.uint16).tobytes(), total[places].tobytes()))
        return pa.Table.from_pylist([dict(zip(BUNDLES.names, row, strict=True)) for row in rows], BUNDLES)

    def select(self, key: tuple, bundles: pa.Table, owned: pa.Table) -> pa.Table:
        """The best documents of the slice for every item."""
        lines = owned["line"].to_numpy() & (1 << SLICE_BITS) - 1
        ids = owned["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        items, rows, scores = [], [], []
        for item, total in self.scores(bundles, owned):
            own = total[lines]
            bar = max(1, np.partition(own, -self.best)[-self.best]) if self.best <= own.size else 1
            chosen = np.flatnonzero(own >= bar)
            chosen = chosen[np.lexsort((ids[chosen], -own[chosen]))][:self.best]
            items += [item] * chosen.size
            rows += chosen.tolist()
            scores += own[chosen].tolist()
        return pa.table({"item": pa.array(items, pa.int32()), "doc_id": owned["doc_id"].take(pa.array(rows, pa.int64())),
                         "score": pa.array(scores, pa.int64())})


BUNDLES = pa.schema([("slice", pa.int64()), ("item", pa.int32()), ("places", pa.binary()), ("scores", pa.binary())])


def _search_block(docs: DataFrame, items: list[tuple[int | None, str | None]], best: int) -> DataFrame | None:
    """The result for a block of items; None if they share no term with any document."""
    counted = [Counter(terms_of(text)) for _, text in items]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*counted)))}
    wanted = [{vocabulary[term]: times for term, times in terms.items()} for terms in counted]

    postings = _postings(docs, vocabulary).checkpoint()
    total, length = postings.agg(F.count("*"), F.sum("length")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, number in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = number
    if not holders.any():
        return None
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held + 1))) for held in holders.tolist()])
    # Owners take terms from the rarest on, each about as many postings.
    rarest = np.argsort(holders, kind="stable")
    owner = np.empty(len(vocabulary), np.int64)
    owner[rarest] = np.minimum(STAGES - 1, np.cumsum(holders[rarest]) * STAGES // (holders.sum() + 1))

    found = docs.sparkSession.createDataFrame([], "slice long, item int, places binary, scores binary")
    for number in range(STAGES):
        stage = Stage(wanted, weights, owner, number, total, length, best)
        owned = _owned(postings, owner, number)
        last = number == STAGES - 1
        found = found.groupBy("slice").cogroup(owned.groupBy(F.shiftright("line", SLICE_BITS))).applyInArrow(
            stage.function(last),
            "item int, doc_id long, score long" if last else found.schema)
    first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
    names = docs.sparkSession.createDataFrame(
        [(number, item_id) for number, (item_id, _) in enumerate(items)], "item int, item_id long")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """The distinct items in blocks of bounded size."""
    block, letters = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        if letters and letters + len(row.text or "") > BLOCK_LETTERS:
            yield block
            block, letters = [], 0
        block.append(tuple(row))
        letters += len(row.text or "")
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each of ``items`` (``item_id, text``) by shared terms.

    A term counts for more the fewer documents hold it, and for less the longer the
    document is; scores are whole numbers, so they are the same in any order of
    adding. Returns ``item_id, rank, doc_id, score`` for scores above zero; equal
    scores rank by ``doc_id``, NULL last. Repeated documents are documents of their
    own, repeated items count once, and items that only share their id have a result
    each. A NULL or empty text has no terms. Other columns are ignored.
    """
    results = [found for block in _blocks(items) if (found := _search_block(docs, block, best)) is not None]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results)
