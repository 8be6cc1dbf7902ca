"""Streams: landing folders, restarts, and stream-equals-batch.

The messages below are made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from mediatag.operators.ingest import intake_videos, reject_requests
from mediatag.schemas import QUEUE_MESSAGES
from mediatag.sources.audit_store import read_audits, store_audits
from mediatag.sources.landing import ingest_requests, land_messages
from mediatag.sources.tables import read_table, stream_table
from mediatag.streaming.extraction import forwarded_attempts, tee
from mediatag.streaming.flow import run_pipeline, stored_audit_trail
from mediatag.streaming.intake import accepted_videos, quarantined_messages, start_request_intake
from mediatag.streaming.runner import Layout, finish, read_written, write_stage
from mediatag.schemas import EXTRACTION_AUDIT

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def run_dir():
    return tempfile.mkdtemp(prefix="mediatag-stream-test-")


def messages(spark, rows):
    return spark.createDataFrame(rows, QUEUE_MESSAGES)


def good(i, video=9):
    return (f"m{i}", T0, T0 + dt.timedelta(minutes=i), 1,
            f'{{"video_id": {video}, "video_url": "dummy_{video}.mp4"}}')


def ingest_once(spark, landing, out, checkpoint):
    finish(write_stage(ingest_requests(spark, landing), out, checkpoint))
    return read_written(spark, out, QUEUE_MESSAGES)


def test_landing_folder_reads_each_file_once(spark):
    root = run_dir()
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    os.makedirs(landing)
    assert ingest_once(spark, landing, out, ck).count() == 0
    land_messages(messages(spark, [good(1), good(2)]), landing)
    assert ingest_once(spark, landing, out, ck).count() == 2
    land_messages(messages(spark, [good(3)]), landing)
    assert ingest_once(spark, landing, out, ck).count() == 3
    assert ingest_once(spark, landing, out, ck).count() == 3


def test_landed_bodies_round_trip_exactly(spark):
    root = run_dir()
    landing = f"{root}/landing"
    bodies = [None, "", "  ", "not json", '{"video_url": "café über"}', "x" * 5000,
              '{"video_id": 1, "video_url": "a"}\n{"second": "line"}']
    rows = [(f"b{i}", T0, T0 + dt.timedelta(microseconds=i + 1), 1, b) for i, b in enumerate(bodies)]
    land_messages(messages(spark, rows), landing)
    got = ingest_once(spark, landing, f"{root}/out", f"{root}/ck").collect()
    assert sorted((r.message_id, r.received_at, r.body) for r in got) == sorted(
        (m, r, b) for m, _s, r, _c, b in rows)


def test_pipeline_restart_adds_nothing_and_bad_batch_gives_no_audit(spark):
    layout = Layout(run_dir())
    landing = f"{layout.root}/landing"
    # Two messages with the same body make two traces; the second file holds
    # only bad messages.
    land_messages(messages(spark, [good(1), good(2)]), landing)
    run_pipeline(spark, ingest_requests(spark, landing), layout)
    trail = stored_audit_trail(spark, layout)
    assert trail.count() == 6
    assert trail.select("trace_id").distinct().count() == 2
    land_messages(messages(spark, [("bad1", T0, T0, 1, "{"), ("bad2", T0, T0, 1, None)]), landing)
    run_pipeline(spark, ingest_requests(spark, landing), layout)
    run_pipeline(spark, ingest_requests(spark, landing), layout)
    assert stored_audit_trail(spark, layout).count() == 6
    rejected = quarantined_messages(spark, layout)
    assert sorted(map(tuple, rejected.collect())) == [("bad1", T0, T0, 1, "{", "malformed"),
                                                      ("bad2", T0, T0, 1, None, "malformed")]


def test_stream_equals_batch(spark, tables_odd):
    layout = Layout(run_dir())
    finish(start_request_intake(stream_table(spark, tables_odd, "queue_messages"), layout))
    cols = ["msg_key", "video_id", "video_url", "trace_id", "retry_counter", "message_id", "received_at"]
    streamed = accepted_videos(spark, layout).select(*cols)
    messages = read_table(spark, tables_odd, "queue_messages")
    batch = intake_videos(messages).select(*cols)
    assert collections.Counter(map(tuple, streamed.collect())) == collections.Counter(map(tuple, batch.collect()))
    rejected = quarantined_messages(spark, layout)
    assert collections.Counter(map(tuple, rejected.collect())) == collections.Counter(
        map(tuple, reject_requests(messages).collect()))


def test_flow_parses_each_body_once(spark, tables_tiny):
    layout = Layout(run_dir())
    started = run_pipeline(spark, stream_table(spark, tables_tiny, "queue_messages"), layout)
    plans = [q._jsq.explainInternal(False) for q in started]
    assert sum(plan.count("from_json(StructField(video_id,LongType,true)") for plan in plans) == 1


def test_audit_store_restart_is_exactly_once(spark, tables_tiny):
    root = run_dir()
    src, store, ck = f"{root}/src", f"{root}/store", f"{root}/ck"
    audits = read_table(spark, tables_tiny, "extraction_audits")
    audits.limit(100).write.parquet(src)

    def stream():
        return spark.readStream.schema(EXTRACTION_AUDIT.struct).parquet(src)

    finish(store_audits(stream(), store, ck))
    finish(store_audits(stream(), store, ck))
    assert read_audits(spark, store, EXTRACTION_AUDIT.names).count() == 100
    audits.write.mode("append").parquet(src)
    finish(store_audits(stream(), store, ck))
    stored = read_audits(spark, store, EXTRACTION_AUDIT.names)
    assert stored.count() == 100 + audits.count()
    dates = stored.where(F.col("timestamp").isNotNull()).select(
        (F.to_date("timestamp") == F.col("audit_date")).alias("ok")).distinct().collect()
    assert [r.ok for r in dates] == [True]


def test_tee_branches_share_the_stage_values(spark, tables_tiny):
    layout = Layout(run_dir())
    attempts = read_table(spark, tables_tiny, "extraction_attempts")
    src = f"{layout.root}/attempts"
    attempts.write.parquet(src)
    stage = forwarded_attempts(spark.readStream.schema(attempts.schema).parquet(src)) \
        .withColumn("stage_time", F.current_timestamp()).withColumn("token", F.uuid())
    finish(write_stage(stage, layout.forwarded, layout.checkpoint("stage")))
    keep = ["attempt_id", "stage_time", "token", "retry_counter"]
    branches = {
        "a": lambda rows: write_stage(rows.select(*keep), layout.table("a"), layout.checkpoint("a")),
        "b": lambda rows: write_stage(rows.select(*keep), layout.table("b"), layout.checkpoint("b")),
    }
    finish(*tee(spark, layout.forwarded, stage.schema, branches))
    a = sorted(map(tuple, spark.read.parquet(layout.table("a")).collect()))
    b = sorted(map(tuple, spark.read.parquet(layout.table("b")).collect()))
    assert a == b and len(a) == attempts.count()


def test_stream_dedupe_keeps_one_row_per_message(spark):
    from mediatag.streaming.intake import dedupe_redeliveries
    root = run_dir()
    src, out, ck = f"{root}/src", f"{root}/out", f"{root}/ck"
    # Message a is redelivered an hour later, b is copied exactly, c is new.
    rows = [good(1), ("m1", T0, T0 + dt.timedelta(hours=1), 2, good(1)[4]), good(2), good(2), good(3)]
    messages(spark, rows[:3]).write.parquet(src)

    def stream():
        return dedupe_redeliveries(spark.readStream.schema(QUEUE_MESSAGES).parquet(src))

    finish(write_stage(stream(), out, ck))
    messages(spark, rows[3:]).write.mode("append").parquet(src)
    finish(write_stage(stream(), out, ck))
    ids = [r.message_id for r in read_written(spark, out, QUEUE_MESSAGES).collect()]
    assert sorted(ids) == ["m1", "m2", "m3"]


def test_late_new_message_survives_the_stream_dedupe(spark):
    from mediatag.streaming.intake import dedupe_redeliveries
    root = run_dir()
    late = ("old", T0, T0 - dt.timedelta(days=30), 1, "{}")
    for rows in ([good(1)], [late, good(1)]):
        messages(spark, rows).write.mode("append").parquet(f"{root}/src")
        stream = spark.readStream.schema(QUEUE_MESSAGES).parquet(f"{root}/src")
        finish(write_stage(dedupe_redeliveries(stream), f"{root}/out", f"{root}/ck"))
    found = read_written(spark, f"{root}/out", QUEUE_MESSAGES).collect()
    assert sorted(r.message_id for r in found) == ["m1", "old"]


def test_old_files_and_broken_lines_are_ingested(spark):
    root = run_dir()
    landing = f"{root}/landing"
    land_messages(messages(spark, [good(1)]), landing)
    old = time.time() - 30 * 86400
    broken = '{"message_id": "cut off", "bo'
    with open(f"{landing}/old.json", "w") as file:
        file.write(broken + "\n")
    os.utime(f"{landing}/old.json", (old, old))
    for _ in range(2):
        finish(write_stage(ingest_requests(spark, landing, 1), f"{root}/out", f"{root}/ck"))
    found = read_written(spark, f"{root}/out", QUEUE_MESSAGES).collect()
    assert sorted(r.body for r in found) == sorted([good(1)[4], broken])


def fails_twice(record, frames_key):
    """A stand-in extractor: the first two attempts at an odd video fail."""
    if record["video_id"] % 2 and record["retry_counter"] < 2:
        raise OSError("no frames")


def one_category():
    return lambda videos: (["news"] * len(videos), [50] * len(videos))


def test_flow_with_user_code_feeds_every_predictor_topic(spark):
    from mediatag.sources import topics
    layout = Layout(run_dir())
    landing = f"{layout.root}/landing"
    for batch in ([good(1, 9), good(2, 10)], [good(3, 11)]):
        land_messages(messages(spark, batch), landing)
        run_pipeline(spark, ingest_requests(spark, landing), layout, extractor=fails_twice,
                     models={"autotag": one_category})
    # Three attempts at each odd video and one at the even one.
    trail = stored_audit_trail(spark, layout)
    counts = collections.Counter((r.audit_type, r.strategy, r.category) for r in trail.collect())
    assert counts == {("extraction", "memory", None): 7, ("category", "autotag", "news"): 7,
                      ("category", "scaleai", "commedy"): 7}
    for topic in (topics.AUTOTAG_TOPIC, topics.SCALE_AI_TOPIC):
        assert topics.read_topic(spark, layout.topics, topic).count() == 7
    # A video that another job puts back on the topic is taken up after a restart.
    back = topics.read_topic(spark, layout.topics, topics.AUTOTAG_TOPIC).where("video_id = 10")
    topics.publish_keyed(back, layout.topics)
    run_pipeline(spark, ingest_requests(spark, landing), layout, extractor=fails_twice)
    assert stored_audit_trail(spark, layout).count() == 24
