"""Take-downs, suspect categories, stored delay sketches and live audit counts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from mediatag.plans import models, requests, takedown
from mediatag.schemas import CATEGORY_AUDIT, EXTRACTION_AUDIT
from mediatag.sources.tables import read_table
from mediatag.streaming.counts import close_hours, closed_hours, start_hourly_counts
from mediatag.streaming.runner import Layout, finish
from tests.compare import _norm, duck, rows_of


def test_taken_down_videos_leave_no_row(spark, tables_small, tables_odd):
    for tables in (tables_small, tables_odd):
        out = tempfile.mkdtemp(prefix="mediatag-takedown-test-") + "/tables"
        found = {r[0]: r[1:] for r in rows_of(takedown.take_down_videos(spark, tables, out=out))}
        accepted = requests.accepted_messages(spark, tables)
        gone = accepted.where("video_id in (7, 42)").count()
        assert found.pop("queue_messages") == (gone, read_table(spark, tables, "queue_messages").count() - gone)
        assert found == {name: tuple(counts) for name, *counts in duck(takedown.TAKEN_DOWN_ROWS_SQL, tables)[1]}
        files = [r.frames_s3_key for r in read_table(spark, out, takedown.FRAMES_FILES).collect()]
        assert sorted(files) == ["s3://scd-tfrecords/42.tfrecord", "s3://scd-tfrecords/7.tfrecord"]
        kept, all_rows = read_table(spark, out, "category_audits"), read_table(spark, tables, "category_audits")
        assert kept.schema == all_rows.schema and kept.exceptAll(all_rows).isEmpty()
        again = takedown.take_down_videos(spark, out)
        assert {r.removed for r in again.collect()} == {0}


def test_wrong_categories_are_suspect(spark, tables_small):
    """Some videos get another category, drawn by a hash; the report must name them."""
    details = read_table(spark, tables_small, "video_details").withColumn(
        "category", F.lower(F.trim("category")))
    names = sorted(r[0] for r in details.where("category <> ''").select("category").distinct().collect())
    pick = F.pmod(F.xxhash64("video_id", F.lit("other")), F.lit(len(names) - 1)).cast("int")
    others = F.array_except(F.array(*map(F.lit, names)), F.array("category"))
    wrong = (F.pmod(F.xxhash64("video_id", F.lit("wrong")), F.lit(50)) == 0) & (F.col("category") != "")
    changed = details.withColumn("old", F.when(wrong, F.col("category"))).withColumn(
        "category", F.when(wrong, F.get(others, pick)).otherwise(F.col("category"))).checkpoint()
    planted = {r.video_id: r.old for r in changed.where("old is not null").collect()}
    found = {r.video_id: r for r in models.misfits(changed.drop("old")).collect()}
    caught = [v for v in planted if v in found]
    assert len(caught) >= 0.8 * len(planted) > 0
    assert sum(found[v].suggested == planted[v] for v in caught) >= 0.7 * len(planted)
    assert len(found) <= 0.1 * changed.where("category <> ''").count()
    assert all(r.category != r.suggested and 0 <= r.doubt <= 100 for r in found.values())


def test_no_categories_no_suspects(spark, tables_tiny):
    details = read_table(spark, tables_tiny, "video_details")
    assert models.misfits(details.withColumn("category", F.lit(" "))).isEmpty()
    assert models.misfits(details.limit(0)).isEmpty()


def test_merged_sketches_keep_their_rank(spark, tables_small):
    """Each estimate's true rank lies within 1% of the wanted one."""
    first = requests.messages(spark, tables_small).where("receive_count = 1").select(
        "sent_at", "received_at").collect()
    waits = [(r.sent_at.date(), (r.received_at - r.sent_at).total_seconds()) for r in first]
    found = requests.weekly_intake_delays(spark, tables_small).collect()
    assert {r.last_date for r in found} == {day for day, _ in waits}
    for row in found:
        week = [s for day, s in waits if row.last_date - dt.timedelta(days=6) <= day <= row.last_date]
        assert row.n == len(week)
        for rank in (50, 90, 99):
            value = row[f"p{rank}"]
            below, upto = sum(s < value - 1e-7 for s in week), sum(s <= value + 1e-7 for s in week)
            assert below - 0.01 * len(week) <= rank / 100 * len(week) <= upto + 0.01 * len(week)


def test_an_hour_is_written_once_when_it_closes(spark):
    """Late audits count until their hour closes, also after a restart. All rows are made up."""
    layout = Layout(tempfile.mkdtemp(prefix="mediatag-counts-test-"))
    noon = dt.datetime(2026, 3, 1, 12)

    def after(*minutes):
        rows = [("t", noon + dt.timedelta(minutes=m), "extraction", 16, "memory") for m in minutes]
        spark.createDataFrame(rows, EXTRACTION_AUDIT.struct).write.mode("append").parquet(f"{layout.root}/e")
        spark.createDataFrame([], CATEGORY_AUDIT.struct).write.mode("append").parquet(f"{layout.root}/c")
        finish(start_hourly_counts(spark.readStream.schema(EXTRACTION_AUDIT.struct).parquet(f"{layout.root}/e"),
                                   spark.readStream.schema(CATEGORY_AUDIT.struct).parquet(f"{layout.root}/c"), layout))
        return sorted((_norm(r.hour), r.audits) for r in closed_hours(spark, layout).collect())

    assert after(0, 59, 60) == []
    assert after(2 * 24 * 60, 30) == []
    close_hours(spark, layout, noon + dt.timedelta(hours=1))
    assert after(61) == [(noon, 3)]
    close_hours(spark, layout, noon + dt.timedelta(hours=2))
    assert after() == [(noon, 3), (noon + dt.timedelta(hours=1), 2)]
