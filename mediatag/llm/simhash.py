"""Near-duplicate documents by SimHash, found through anchor points.

Each document becomes a 64-bit fingerprint of its word shingles. Fingerprints
within a few bits of each other are linked, and linked documents form groups.

Links are found without comparing all fingerprints. A fingerprint is read as
two halves of 32 bits; if two fingerprints differ in at most ``d`` bits, one of
the halves differs in at most ``d // 2``. The anchors of a half are the words
of a covering code: a Hamming code on 31 bits beside one free bit, so every
half lies within one bit (the covering radius) of an anchor. A fingerprint is
sent to all anchors within the covering radius plus ``d // 2`` of either half,
about 17 copies a half for ``d`` = 2, and compared there with the fingerprints
whose nearest anchor this is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatag.llm.components import connected_components

HASH_SEED = 42
HALF_BITS = 32
COVERING_RADIUS = 1
# Parity checks of the code, as the column each bit of a half adds to the
# syndrome: 1 to 31 for the Hamming code, none for the free bit.
CHECK_COLUMNS = [*range(1, HALF_BITS), 0]
SHINGLES_PER_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of one text as an unsigned 64-bit integer.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A text of fewer words than ``shingle`` is one shingle; one without words
    (or None) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    total = len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_PER_BLOCK):
        stop = min(total, start + SHINGLES_PER_BLOCK)
        runs = zip(*(words[start + i:stop + i] for i in range(shingle)), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs),
                             ">u8", stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long), one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)],
                             np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _patterns(radius: int) -> list[list[int]]:
    """By syndrome, all changes of at most ``radius`` bits that lead to an anchor."""
    found: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(HALF_BITS), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= CHECK_COLUMNS[bit]
            found[syndrome].append(sum(1 << bit for bit in bits))
    return found


def _syndrome(half: Column) -> Column:
    result = F.lit(0)
    for check in range(5):
        mask = sum(1 << bit for bit, column in enumerate(CHECK_COLUMNS) if column >> check & 1)
        parity = F.bit_count(half.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1))
        result = result + parity * (1 << check)
    return result


def _anchors(prints: DataFrame, radius: int) -> DataFrame:
    """``anchor, fingerprint`` for the anchors within ``radius`` of either half."""
    patterns = F.lit(_patterns(radius))
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF_BITS)
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), low.alias("half")),
        F.struct(F.lit(1).alias("side"), high.alias("half")))).alias("h"))
    found = halves.select("fingerprint", "h.side", "h.half", F.explode(
        F.element_at(patterns, _syndrome(F.col("h.half")) + 1)).alias("change"))
    anchor = F.col("half").bitwiseXOR(F.col("change"))
    return found.select(
        (anchor + F.col("side") * F.lit(1 << HALF_BITS)).alias("anchor"), "fingerprint")


def linked_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``src < dst`` of distinct fingerprints at most ``max_distance`` bits apart."""
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must lie between 0 and 5 bits")
    nearest = _anchors(prints, COVERING_RADIUS).alias("a")
    within = _anchors(prints, COVERING_RADIUS + max_distance // 2).alias("b")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    close = F.bit_count(a.bitwiseXOR(b)) <= max_distance
    return (nearest.join(within, (F.col("a.anchor") == F.col("b.anchor")) & (a < b) & close)
            .select(a.alias("src"), b.alias("dst")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns ``doc_id, fingerprint, component_id``, one row per input row:
    ``component_id`` is the smallest ``doc_id`` of the group. Documents without
    words share fingerprint zero, which is linked like any other. Rows with a
    NULL ``doc_id`` belong to their group but never name it; a group of only
    such rows has a NULL ``component_id``. An empty input gives no rows.

    Copies are collapsed to one fingerprint before anything is compared, so a
    group of any size costs as much as one document.
    """
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(linked_fingerprints(distinct, max_distance))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest ``doc_id``.

    Columns are those of ``docs``. A NULL ``doc_id`` comes last; of rows with
    equal ids in a group any one stays, so repeated rows leave one as well.
    """
    # Stored, since a row must keep its number when it is read again.
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")).checkpoint()
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text"), shingle, max_distance)
    ids = rows.select("row_id", F.col("row.doc_id").alias("id"))
    kept = (groups.join(ids, groups["doc_id"] == ids["row_id"]).groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_id")).alias("first"))
            .select("first.row_id"))
    return rows.join(kept, "row_id", "left_semi").select("row.*")
