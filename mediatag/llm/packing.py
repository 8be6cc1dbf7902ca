"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. What is left is
placed by the sum-of-squares rule: among the open sequences, and a new one,
the document goes where the squared counts of open sequences per remaining gap
have the smallest sum afterwards, which keeps gaps of all sizes at hand for
documents to come. Documents are packed in groups of bounded size, dealt row by
row, so no task holds more than one group, however often a document repeats.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_OF_DOCUMENT = 2
DOCS_PER_GROUP = 20_000
# How the tokenizer splits a text before it merges bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + at): byte for at, byte in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its JSON file.

    It gives the ids of the ``tokenizers`` library for the same file, special
    tokens inside a text included, at several times the speed.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[letter] for letter in piece): rank
             for piece, rank in stored["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Ids of texts by the tokenizer in a JSON file."""

    def __init__(self, path: str):
        self.path, self.fast = path, load_encoding(path)

    @cached_property
    def whole(self) -> Tokenizer:
        """The library's own tokenizer, slower but at home with any text."""
        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:  # white space too long for the fast one's pattern
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Full pieces at the end and what is left over in front."""
    full, rest = divmod(tokens, capacity)
    return [rest] * (rest > 0) + [capacity] * full


def tokenised(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``doc_id, first_length, checksums``: the first piece's tokens and a CRC-32 per piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        for batch in batches:
            firsts, sums = [], []
            for text in batch.column(1):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(END_OF_DOCUMENT))
                lengths = piece_lengths(len(ids), capacity)
                firsts.append(lengths[0])
                sums.append([zlib.crc32(piece.tobytes())
                             for piece in np.split(ids, np.cumsum(lengths)[:-1])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(firsts, pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
                ["doc_id", "first_length", "checksums"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, first_length long, checksums array<long>")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths of 1 to ``capacity``, in the order given; returns bin numbers and offsets.

    Of equally good places the one with the smallest gap is taken.
    """
    counts = np.zeros(capacity + 1, np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    places, offsets, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for at, length in enumerate(lengths.tolist()):
        # How the sum changes for each gap from ``length`` to that of a new bin.
        change = 2 * (counts[:capacity + 1 - length] - counts[length:] + 1)
        change[0] -= 1   # a filled bin has no gap to count
        change[-1] -= 1  # nor has a new one
        usable = counts[length:] > 0
        usable[-1] = True
        gap = length + int(np.argmin(np.where(usable, change, np.iinfo(np.int64).max)))
        if gap == capacity:
            place, opened = opened, opened + 1
        else:
            place = bins[gap].pop()
            counts[gap] -= 1
        places[at], offsets[at] = place, capacity - gap
        if gap > length:
            bins[gap - length].append(place)
            counts[gap - length] += 1
    return places, offsets


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Sequence numbers within one group, the longest documents first."""
    group = group.sort_by([("first_length", "descending"), ("doc_id", "ascending")])
    places, offsets = sum_of_squares(group["first_length"].to_numpy(), capacity)
    full = pc.list_value_length(group["checksums"]).to_numpy() - 1
    full_from = places.max() + 1 + np.cumsum(full) - full
    return (group.append_column("place", pa.array(places)).append_column("offset", pa.array(offsets))
            .append_column("full_from", pa.array(full_from.astype(np.int64))))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                   docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Give every piece of every document its place in a sequence of ``capacity`` tokens.

    A document is its token ids and an end-of-document id. One longer than
    ``capacity`` is cut into full pieces with the remainder in front; all others
    stay whole. Returns a row per piece: ``doc_id, piece`` (from 0), ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (the place in
    that sequence, without gaps from 0). NULL and empty texts are one id long;
    rows that repeat a document are packed once each.
    """
    groups = max(1, round(docs.count() / docs_per_group))
    # Stored, since a row must stay in its group when it is read again.
    tokens = tokenised(docs, tokenizer_path, capacity).withColumn(
        "group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))).checkpoint()
    fields = ("doc_id long, first_length long, checksums array<long>, group long, "
              "place long, offset long, full_from long")
    placed = tokens.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity), fields)
    pieces = placed.select("*", F.posexplode("checksums").alias("piece", "ids_crc32"))
    first = F.col("piece") == 0
    place = F.when(first, F.col("place")).otherwise(F.col("full_from") + F.col("piece") - 1)
    return pieces.select(
        "doc_id", "piece",
        F.when(first, 0).otherwise(
            F.col("first_length") + (F.col("piece") - 1) * capacity).cast("long").alias("start"),
        F.when(first, F.col("first_length")).otherwise(capacity).cast("long").alias("length"),
        "ids_crc32", (F.col("group") * F.lit(1 << 32) + place).alias("sequence_id"),
        F.when(first, F.col("offset")).otherwise(0).cast("long").alias("offset"))
