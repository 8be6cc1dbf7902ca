"""Record contracts, Avro export and import, and topic folders.

The records below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from mediatag.operators.conform import conform, conform_records, write_split
from mediatag.schemas import CATEGORY_AUDIT, EXTRACTION_AUDIT, VIDEO
from mediatag.sources import topics
from mediatag.sources.audit_store import store_audits
from mediatag.sources.avro import export_avro, import_avro
from mediatag.streaming.runner import finish, write_stage

T0 = dt.datetime(2026, 3, 2, 8, 30, 0, 123456)
CAT = "trace_id string, timestamp timestamp, stage string, category string, confidence int, strategy string"


def test_avro_schema_declares_defaults_and_symbols():
    schema = json.loads(CATEGORY_AUDIT.avro_schema())
    assert schema["name"] == "CategoryTagAudit" and schema["namespace"] == "com.avro"
    fields = {f["name"]: f for f in schema["fields"]}
    assert fields["trace_id"]["type"] == "string" and "default" not in fields["trace_id"]
    assert fields["timestamp"]["type"] == {"type": "long", "logicalType": "timestamp-micros"}
    assert fields["stage"]["type"]["symbols"] == ["extraction", "prediction"]
    assert fields["stage"]["default"] == "extraction"
    assert fields["category"]["type"] == ["null", "string"] and fields["category"]["default"] is None
    assert fields["confidence"]["default"] == 0
    assert fields["strategy"]["type"]["symbols"] == ["autotag", "scaleai"]
    video = {f["name"]: f for f in json.loads(VIDEO.avro_schema())["fields"]}
    assert video["video_id"]["type"] == "long" and video["retry_counter"]["default"] == 0


def test_conform_category_audits(spark):
    rows = [
        ("t1", T0, "prediction", "commedy", 90, "autotag"),
        ("t2", T0, None, None, None, None),
        (None, T0, "prediction", "x", 1, "autotag"),
        ("t4", None, "prediction", "x", 1, "autotag"),
        ("t5", T0, "upload", "x", 1, "autotag"),
        ("t6", T0, "prediction", "x", 1, "scale_ai"),
        ("t7", T0, "prediction", "x", 1000, "AutoTag"),
        ("t8", T0, "Prediction", "x", -1, "memory"),
    ]
    out = {r.trace_id: r for r in conform(spark.createDataFrame(rows, CAT), CATEGORY_AUDIT).collect()}
    assert out["t1"].invalid_field is None
    assert (out["t2"].stage, out["t2"].category, out["t2"].confidence, out["t2"].strategy,
            out["t2"].invalid_field) == ("extraction", None, 0, "autotag", None)
    assert out[None].invalid_field == "trace_id"
    assert out["t4"].invalid_field == "timestamp"
    assert out["t5"].invalid_field == "stage"
    assert out["t6"].invalid_field == "strategy"
    assert out["t7"].invalid_field == "strategy" and out["t7"].confidence == 1000
    assert out["t8"].invalid_field == "stage"


def test_conform_splits_every_row_once(spark, tables_odd):
    from mediatag.sources.tables import read_table
    df = read_table(spark, tables_odd, "extraction_audits")
    valid, invalid = conform_records(df, EXTRACTION_AUDIT)
    assert valid.count() + invalid.count() == df.count()
    path = tempfile.mkdtemp(prefix="mediatag-split-") + "/t"
    write_split(conform(df, EXTRACTION_AUDIT), path)
    stored = spark.read.parquet(path)
    assert stored.where("is_valid = 'true'").count() == valid.count()
    assert stored.where("is_valid = 'false'").count() == invalid.count()


def test_avro_round_trip_and_older_files(spark):
    rows = [("t1", T0, "prediction", "commedy", 90, "autotag"),
            ("t2", T0, None, None, None, None),
            ("t3", T0, "prediction", " Comedy ", 101, "scaleai"),
            ("t4", T0, "prediction", "x", 1, "scale_ai")]
    df = spark.createDataFrame(rows, CAT)
    path = tempfile.mkdtemp(prefix="mediatag-avro-") + "/a"
    export_avro(df, CATEGORY_AUDIT, path)
    back = sorted(tuple(r) for r in import_avro(spark, CATEGORY_AUDIT, path).collect())
    assert back == [("t1", T0, "prediction", "commedy", 90, "autotag"),
                    ("t2", T0, "extraction", None, 0, "autotag"),
                    ("t3", T0, "prediction", " Comedy ", 101, "scaleai")]
    old = tempfile.mkdtemp(prefix="mediatag-avro-old-") + "/a"
    export_avro(df, CATEGORY_AUDIT, old, only=["trace_id", "timestamp", "stage", "category"])
    back = {r.trace_id: r for r in import_avro(spark, CATEGORY_AUDIT, old).collect()}
    assert (back["t3"].confidence, back["t3"].strategy, back["t3"].category) == (0, "autotag", " Comedy ")


def test_topics_are_append_only_and_separate(spark):
    root = tempfile.mkdtemp(prefix="mediatag-topics-")
    v = spark.createDataFrame([(1, "u1", "t1", None, 0), (-2, "u2", "t2", "k", 3), (None, "u3", "t3", None, 1)],
                              VIDEO.struct)
    topics.publish_keyed(v, root, topics.IMAGE_EXTRACTION, producer="intake")
    topics.publish_keyed(v.limit(1), root, topics.IMAGE_EXTRACTION, producer="extraction")
    topics.publish_keyed(v, root, topics.AUTOTAG_TOPIC)
    got = topics.read_topic(spark, root, topics.IMAGE_EXTRACTION).collect()
    assert len(got) == 4
    assert sorted((r.msg_key or "", r.video_id or 0) for r in got) == [("", 0), ("-2", -2), ("1", 1), ("1", 1)]
    topics.publish_keyed(v, root, topics.IMAGE_EXTRACTION, producer="intake")
    assert topics.read_topic(spark, root, topics.IMAGE_EXTRACTION).count() == 7
    assert topics.read_topic(spark, root, "missing-topic", schema=topics.topic_schema(VIDEO)).count() == 0


def test_stored_trace_ids_take_half_their_length(spark):
    """What streams and backfills write is mostly trace ids, so their size decides the disk a flow needs."""
    root, n = tempfile.mkdtemp(prefix="mediatag-size-test-"), 20_000
    videos = spark.range(n).selectExpr("id video_id", "'u' video_url", "uuid() trace_id", "'' frames_s3_key", "0 retry_counter")
    videos.coalesce(1).write.parquet(f"{root}/videos")
    stored = spark.read.parquet(f"{root}/videos")
    streamed = spark.readStream.schema(stored.schema).parquet(f"{root}/videos")
    audits = "trace_id", F.lit(T0).alias("timestamp")
    topics.append(stored.select("trace_id"), root, topics.AUTOTAG_TOPIC, topics.BACKFILL)
    store_audits(stored.select(*audits), f"{root}/backfilled")
    finish(topics.append(streamed.select("trace_id"), root, topics.AUTOTAG_TOPIC, "extraction", f"{root}/c1"),
           store_audits(streamed.select(*audits), f"{root}/stored", f"{root}/c2"),
           write_stage(streamed.select("trace_id"), f"{root}/stage", f"{root}/c3"))
    written = [topics.topic_path(root, topics.AUTOTAG_TOPIC, producer) for producer in (topics.BACKFILL, "extraction")]
    for path in (*written, f"{root}/backfilled", f"{root}/stored", f"{root}/stage"):
        assert 0 < sum(file.stat().st_size for file in Path(path).rglob("*.parquet")) < 0.65 * 36 * n
