"""Archives read back whole, and audits that name exactly the damaged records."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F
from tests.llm.rows import prose

from mediatag.llm import warc

DATE = "2026-01-02T03:04:05Z"
FIELDS = "page_id long, url string, html string"


def pages():
    """Made-up pages, with record ends and headers inside them."""
    rows = [(i, f"https://host/{i}", f"<p>{prose(i, 30 + i)}</p>") for i in range(300)]
    return rows + [(301, None, None), (302, "a b", ""), (303, "u", "x\r\n\r\nWARC/1.1\r\n\r\ny"),
                   (304, "ü", "漢字 🎉"), (305, "long", prose(1, 90_000)), (306, "same", "s"),
                   (306, "same", "s"), (None, None, "no id")]


def archived(spark, rows, path):
    warc.write_records(warc.as_records(spark.createDataFrame(rows, FIELDS), DATE, 100, 1 << 20), str(path))
    return warc.read_records(spark, str(path))


def test_records_read_back(spark, tmp_path):
    found = archived(spark, pages(), tmp_path / "a").collect()
    assert len(found) == len(pages())
    by_place = {(r.archive, r.offset): r for r in found}
    for file in (tmp_path / "a").glob("archive=*/*.gz"):
        content, at = gzip.decompress(file.read_bytes()), 0
        while at < len(content):
            row = by_place.pop((file.parent.name.split("=")[1], at))
            record = content[at:at + row.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert hashlib.sha256(record).hexdigest() == row.digest
            at += row.length
    assert not by_place


def test_audit_names_what_differs(spark, tmp_path):
    rows = pages()
    damaged = [(i, u, h.replace("word", "w0rd", 1)) if i in (5, 150, 299) else (i, u, h)
               for i, u, h in rows if i != 199]
    first, same = archived(spark, rows, tmp_path / "a"), archived(spark, rows, tmp_path / "b")
    other = archived(spark, damaged, tmp_path / "c")
    assert warc.audit(first, same).count() == 0
    places = {r.record_id: r for r in first.collect()}
    ids = {i: warc_id for i, warc_id in zip(
        (5, 150, 299, 199), [r.record_id for i in (5, 150, 299, 199) for r in archived(
            spark, [rows[i]], tmp_path / f"only{i}").collect()], strict=True)}
    expected = [(places[name].archive, places[name].offset, name, "missing" if i == 199 else "changed")
                for i, name in ids.items()]
    assert sorted(map(tuple, warc.audit(first, other).collect())) == sorted(expected)
    back = {(r.record_id, r.finding) for r in warc.audit(other, first).collect()}
    assert back == {(name, "added" if i == 199 else "changed") for i, name in ids.items()}


def test_one_record_lost_inside_an_archive_is_one_finding(spark, tmp_path):
    rows = [*pages()[:100], *pages()[20:23]]  # three pages are there twice
    records = warc.as_records(spark.createDataFrame(rows, FIELDS), DATE, 100)
    warc.write_records(records, str(tmp_path / "a"))
    warc.write_records(records.where("page_id <> 40"), str(tmp_path / "b"))
    found = warc.audit(*(warc.read_records(spark, str(tmp_path / side)) for side in "ab")).collect()
    assert [r.finding for r in found] == ["missing"]


def test_archives_are_bounded_by_bytes(spark):
    rows = [(i % 7, "u", "x" * 900) for i in range(400)] + [(None, str(i), "y" * 900) for i in range(400)]
    records = warc.as_records(spark.createDataFrame(rows, FIELDS), DATE, 100, 20_000)
    sizes = [r.size for r in records.groupBy("archive").agg(F.sum(F.length("record")).alias("size")).collect()]
    assert sum(sizes) > 800 * 900 and max(sizes) <= 20_000 + 1_200


def test_broken_file_ends_where_it_can_be_read(spark, tmp_path):
    first = archived(spark, pages(), tmp_path / "a")
    archived(spark, pages(), tmp_path / "b")
    file = next((tmp_path / "b").glob("archive=1-0/*.gz"))
    file.write_bytes(file.read_bytes()[:4000])
    for crc in file.parent.glob(".*.crc"):
        crc.write_bytes(b"")
        crc.unlink()
    found = warc.audit(first, warc.read_records(spark, str(tmp_path / "b"))).collect()
    assert {r.archive for r in found} == {"1-0"} and {r.finding for r in found} == {"changed", "missing"}


def test_empty_table(spark, tmp_path):
    nothing = archived(spark, pages()[:1], tmp_path / "a").where("false")
    assert warc.audit(nothing, nothing).count() == 0
