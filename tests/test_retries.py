"""The bounded retry rule: one pass, the closed form, and the round loop."""

from __future__ import annotations

import collections

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediatag.operators.extraction import (
    expand_retries,
    forward_attempts,
    requeue_failed,
    settle_retries,
)

SCHEMA = ("record_offset bigint, video_id bigint, video_url string, trace_id string, "
          "frames_s3_key string, retry_counter int, f int")
KEY = "s3://scd-tfrecords/9.tfrecord"


def videos(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("f,counters,keys", [
    (0, [0], [KEY]),
    (1, [1, 1], [None, KEY]),
    (2, [1, 2, 2], [None, None, KEY]),
    (3, [1, 2, 3, 3], [None, None, None, KEY]),
    (4, [1, 2, 3, 3], [None, None, None, None]),
    (7, [1, 2, 3, 3], [None, None, None, None]),
])
def test_fresh_video_forwards(spark, f, counters, keys):
    df = videos(spark, [(1, 9, "u", "t", None, 0, f)])
    rows = expand_retries(df, F.col("f")).orderBy("attempt").collect()
    assert [r.retry_counter for r in rows] == counters
    assert [r.frames_s3_key for r in rows] == keys
    assert [r.attempt for r in rows] == list(range(len(counters)))
    assert [r.failed for r in rows] == [i < f for i in range(len(counters))]


@pytest.mark.parametrize("c_in,key_in,failed,requeued,c_out,key_out", [
    (0, None, False, False, 0, KEY),
    (0, None, True, True, 1, None),
    (2, None, True, True, 3, None),
    (3, None, True, False, 3, None),
    (3, None, False, False, 3, KEY),
    (4, None, True, False, 4, None),
    (0, "old", False, False, 0, KEY),
    (0, "old", True, True, 1, "old"),
    (0, "old", None, True, 1, "old"),
])
def test_one_attempt(spark, c_in, key_in, failed, requeued, c_out, key_out):
    df = spark.createDataFrame([(1, 9, "u", "t", key_in, c_in, failed)],
                               "attempt_id bigint, video_id bigint, video_url string, trace_id string, "
                               "frames_s3_key string, retry_counter int, failed boolean")
    fwd = forward_attempts(df).collect()
    assert len(fwd) == 1
    assert (fwd[0].retry_counter, fwd[0].frames_s3_key, fwd[0].failed) == (c_out, key_out, failed is not False)
    req = requeue_failed(df).collect()
    assert len(req) == (1 if requeued else 0)
    if requeued:
        assert req[0].retry_counter == c_in + 1 and req[0].frames_s3_key == key_in


def test_null_and_negative_inputs(spark):
    df = videos(spark, [(1, None, "u", "t", "stale", None, 0), (2, -3, "u", "t", None, -1, 2)])
    rows = expand_retries(df, F.col("f")).collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r.record_offset].append(r)
    assert [(r.frames_s3_key, r.retry_counter) for r in by[1]] == [(None, 0)]
    assert sorted(r.retry_counter for r in by[2]) == [0, 1, 1]
    assert any(r.frames_s3_key == "s3://scd-tfrecords/-3.tfrecord" for r in by[2])


row = st.tuples(st.integers(0, 50), st.one_of(st.none(), st.integers(-20, 2000)),
                st.one_of(st.none(), st.integers(-2, 6)), st.integers(0, 6),
                st.one_of(st.none(), st.just("old")))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=12))
def test_closed_form_equals_round_loop(spark, rows):
    df = videos(spark, [(o, v, "u", "t", k, c, f) for o, v, c, f, k in rows])
    cols = ["record_offset", "failed", "video_id", "frames_s3_key", "retry_counter"]
    closed = collections.Counter(tuple(r) for r in expand_retries(df, F.col("f"))
                                 .select(*cols, F.col("attempt").alias("n")).collect())
    looped = collections.Counter(tuple(r) for r in settle_retries(df, F.col("f"))
                                 .select(*cols, F.col("round").alias("n")).collect())
    assert closed == looped


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=12))
def test_forwarded_and_requeued_counts(spark, rows):
    """V fresh records give V + R forwarded rows, with R <= 3V requeues."""
    fresh = [(o, v, "u", "t", None, 0, f) for o, v, _c, f, _k in rows]
    df = videos(spark, fresh)
    out = expand_retries(df, F.col("f")).collect()
    requeues = sum(min(f, 3) for *_x, f in fresh)
    assert len(out) == len(fresh) + requeues
    assert requeues <= 3 * len(fresh)
