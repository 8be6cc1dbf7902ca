"""WARC archives of web pages, and a fixity audit of their replicas.

An archive is a gzip file of WARC records. For an audit every record is hashed
where it lies, and the hashes are joined into a tree: a node covers an ordered
range of offsets and hashes its children in order. Replicas with equal roots
are equal. Below unequal roots only the branches that differ are followed, down
to the records that are damaged, missing or added.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
RECORD_END = "\r\n\r\n"
PAGES_PER_ARCHIVE = 2000
# A task holds one unpacked archive, at most this long but for its last record.
BYTES_PER_ARCHIVE = 64 << 20
RUNS_WITHOUT_ID = 256
# Bytes that a node of the lowest level covers, and children of a node above.
LEAF_RANGE = 1 << 17
FANOUT = 16
PACKED_BLOCK = 1 << 16
RECORD_SCHEMA = "archive string, offset long, length long, record_id string, digest string"


def _record(archived_at: str) -> Column:
    """A page as a WARC record, without the two line ends that close it."""
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    hashed = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), url).cast("binary"))
    uuid = F.regexp_replace(hashed, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), uuid, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url), F.lit(f"WARC-Date: {archived_at}"),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit(""), body)


def as_records(pages: DataFrame, archived_at: str, pages_per_archive: int = PAGES_PER_ARCHIVE,
               bytes_per_archive: int = BYTES_PER_ARCHIVE) -> DataFrame:
    """``archive, page_id, record`` for ``pages`` (``page_id, url, html``).

    An archive holds a run of page ids and is cut where it would grow beyond
    ``bytes_per_archive`` (a longer record has one to itself). Every row becomes a
    record, repeated ones too; NULL pages are empty. Pages without an id are dealt
    to runs of their own.
    """
    run = F.coalesce(F.floor(F.col("page_id") / pages_per_archive).cast("string"),
                     F.concat(F.lit("none-"), F.pmod(F.xxhash64("url", "html"), F.lit(RUNS_WITHOUT_ID)).cast("string")))
    records = pages.select(run.alias("run"), "page_id", _record(archived_at).alias("record"))
    ordered = Window.partitionBy("run").orderBy("page_id", F.xxhash64("record"))
    so_far = F.sum(F.octet_length("record").cast("long")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return records.select(F.concat_ws("-", "run", F.floor((so_far - 1) / bytes_per_archive).cast("string")).alias(
        "archive"), "page_id", "record")


def write_records(records: DataFrame, path: str) -> None:
    """Write ``records`` (``archive, page_id, record``) as one gzip file an archive.

    ``as_records`` leaves the records of an archive in one task. They may be filtered
    or changed since, but must not have been dealt anew.
    """
    (records.sortWithinPartitions("archive", "page_id", F.xxhash64("record"))
     .select("archive", "record").write.partitionBy("archive")
     .option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _records(content: bytes) -> Iterator[tuple[int, int, str, str]]:
    """``offset, length, record_id, digest`` of the records of one unpacked archive.

    A record that breaks off, or bytes that are none, are taken as one record
    that goes on to the end.
    """
    at = 0
    while at < len(content):
        head_end = content.find(b"\r\n\r\n", at)
        head = content[at:head_end] if head_end >= 0 else b""
        length = re.search(rb"\r\nContent-Length: *(\d+)", head, re.IGNORECASE)
        name = re.search(rb"\r\nWARC-Record-ID: *(\S+)", head, re.IGNORECASE)
        end = len(content)
        if head.startswith(VERSION) and length:
            end = min(end, head_end + 8 + int(length[1]))
        yield (at, end - at, name[1].decode("utf-8", "replace") if name else "",
               hashlib.sha256(content[at:end]).hexdigest())
        at = end


def _unpacked(content: bytes) -> bytes:
    """As much of a gzip file of one or more members as can be read."""
    found, member = [], zlib.decompressobj(wbits=31)
    try:
        for at in range(0, len(content), PACKED_BLOCK):
            block = content[at:at + PACKED_BLOCK]
            while block:
                found.append(member.decompress(block))
                block = member.unused_data
                if member.eof:
                    member = zlib.decompressobj(wbits=31)
    except zlib.error:
        pass
    return b"".join(found)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Place, id and SHA-256 of every record of the archives in ``path``.

    Offsets count unpacked bytes. A task holds one archive at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = [(archive.as_py(), *row) for row in _records(_unpacked(content.as_py()))]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        list(map(pa.array, zip(*rows, strict=True))),
                        ["archive", "offset", "length", "record_id", "digest"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    name = F.regexp_extract("path", r"archive=([^/]+)/", 1)
    return files.select(name.alias("archive"), "content").mapInArrow(run, RECORD_SCHEMA)


def _parents(nodes: DataFrame, size: int) -> DataFrame:
    """Join the hashes of all nodes within ranges of ``size`` bytes, in order."""
    child = F.concat_ws(":", F.lpad(F.col("start").cast("string"), 20, "0"), F.col("hash"))
    return nodes.groupBy("archive", (F.col("start") - F.col("start") % size).alias("start")).agg(
        F.sha2(F.array_join(F.sort_array(F.collect_list(child)), "\n"), 256).alias("hash"))


def hash_tree(records: DataFrame, height: int) -> list[DataFrame]:
    """Levels ``archive, start, hash`` of the trees, from the records up to the roots."""
    levels = [records.select("archive", F.col("offset").alias("start"), F.col("digest").alias("hash"))]
    for level in range(height):
        levels.append(_parents(levels[-1], LEAF_RANGE * FANOUT ** level).checkpoint())
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """``archive, start`` of the nodes that only one side has, or whose hashes differ."""
    there = right.withColumnRenamed("hash", "other")
    return left.join(there, ["archive", "start"], "full").where(
        ~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "start")


def _unmatched(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``left`` beyond those that ``right`` holds as well, by ``keys``."""
    def counted(rows: DataFrame) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy("offset")))

    return counted(left).join(counted(right).select(*keys, "copy"), [*keys, "copy"], "left_anti").drop("copy")


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which two copies of the same archives differ.

    Both come from ``read_records``. Returns ``archive, offset, record_id,
    finding``: ``changed`` or ``missing`` in the replica, at the offset in the
    original, or ``added`` at that in the replica. Records that have only moved,
    since one before them was lost or has grown, are intact and no finding. Equal
    copies, and two empty ones, give no rows.
    """
    original, replica = original.checkpoint(), replica.checkpoint()
    longest = original.union(replica).agg(F.max("offset")).first()[0] or 0
    height = 1
    while LEAF_RANGE * FANOUT ** (height - 1) <= longest:
        height += 1
    left, right = hash_tree(original, height), hash_tree(replica, height)
    branches = _differing(left[height], right[height])
    for level in range(height - 1, -1, -1):
        start = F.col("start") - F.col("start") % (LEAF_RANGE * FANOUT ** level)
        parents = branches.withColumnRenamed("start", "parent")
        below = [side[level].withColumn("parent", start).join(
            parents, ["archive", "parent"], "left_semi").drop("parent") for side in (left, right)]
        branches = _differing(*below)
    places = branches.withColumnRenamed("start", "offset").checkpoint()
    ours, theirs = (side.join(places, ["archive", "offset"], "left_semi").select(
        "archive", "offset", "record_id", "digest") for side in (original, replica))
    same = ["archive", "record_id", "digest"]
    lost, new = _unmatched(ours, theirs, same).checkpoint(), _unmatched(theirs, ours, same).checkpoint()
    # A record that is there under its id, but not as it was, has changed.
    gone, added = (_unmatched(*sides, same[:2]).checkpoint() for sides in ((lost, new), (new, lost)))
    changed = _unmatched(lost, gone, same[:2] + ["digest", "offset"])
    return reduce(DataFrame.union, [rows.select("archive", "offset", "record_id", F.lit(finding).alias("finding"))
                                    for rows, finding in ((changed, "changed"), (gone, "missing"), (added, "added"))])
