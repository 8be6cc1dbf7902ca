"""User extraction functions and category models."""

from __future__ import annotations

import collections

import pandas as pd
from pyspark.sql import functions as F

from mediatag.operators.extraction import expand_retries, forward_attempts
from mediatag.operators.user_code import extract_with, predict_with

SCHEMA = ("record_offset bigint, video_id bigint, video_url string, trace_id string, "
          "frames_s3_key string, retry_counter int")


def flaky(record, frames_key):
    """Fails the first (video_id mod 4) attempts; raises a different error type each time."""
    v = record["video_id"]
    f = 0 if v is None or pd.isna(v) else int(v) % 4
    if record["attempt"] < f:
        raise (ValueError if record["attempt"] % 2 else OSError)(f"boom {record['attempt']}")


def test_raising_rows_do_not_fail_and_match_the_closed_form(spark):
    rows = [(i, v, f"u{i}", f"t{i}", None, c) for i, (v, c) in
            enumerate([(1, 0), (2, 0), (3, 0), (7, 1), (None, None), (-1, 0), (11, 5), (4, 2)])]
    videos = spark.createDataFrame(rows, SCHEMA).repartition(3)
    attempts = extract_with(videos, flaky)
    forwarded = forward_attempts(attempts).select("record_offset", "attempt", "failed", "frames_s3_key",
                                                  "retry_counter")
    f = F.coalesce(F.pmod("video_id", F.lit(4)), F.lit(0)).cast("int")
    closed = expand_retries(videos, f).select("record_offset", "attempt", "failed", "frames_s3_key",
                                              "retry_counter")
    assert collections.Counter(map(tuple, forwarded.collect())) == collections.Counter(map(tuple, closed.collect()))
    errors = {r.error for r in attempts.where("failed").collect()}
    assert errors <= {"boom 0", "boom 1", "boom 2", "boom 3"}


def test_model_loads_once_per_task_and_sees_its_rows(spark):
    loads = spark.sparkContext.accumulator(0)

    def load():
        loads.add(1)
        return lambda batch: (["c%d" % (v % 3) for v in batch["video_id"]],
                              [int(v) % 101 for v in batch["video_id"]])

    rows = [(i, i * 7, f"u{i}", f"t{i}", None, 0) for i in range(500)]
    videos = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = predict_with(videos, load, "autotag").collect()
    assert len(out) == 500
    by_trace = {r.trace_id: r for r in out}
    assert by_trace["t10"].category == "c%d" % (70 % 3) and by_trace["t10"].confidence == 70
    assert {r.strategy for r in out} == {"autotag"} and {r.stage for r in out} == {"prediction"}
    assert loads.value <= 4


def test_large_ids_stay_exact_beside_a_null(spark):
    large = 2**53 + 1
    seen = spark.sparkContext.accumulator(0)

    def check(record, frames_key):
        if record["video_id"] == large and frames_key.endswith(f"/{large}.tfrecord"):
            seen.add(1)

    def load():
        return lambda batch: ([str(v) for v in batch["video_id"]], [1] * len(batch))

    rows = [(1, large, "u", "t1", None, 0), (2, None, None, None, None, None)]
    videos = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assert {r.video_id for r in extract_with(videos, check).collect()} == {large, None}
    assert seen.value == 1
    assert {r.category for r in predict_with(videos, load, "autotag").collect()} == {str(large), "<NA>"}
