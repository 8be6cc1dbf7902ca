"""Reports: estimates within their bounds, and tie rules on small rows.

The audit rows below are made up for the test.
"""

from __future__ import annotations

import bisect
import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from mediatag.plans import audits, requests
from mediatag.plans.audits import latest_tags_of
from mediatag.functions import micro_seconds_between

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
CAT = "trace_id string, timestamp timestamp, stage string, category string, confidence int, strategy string"


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_distinct_videos_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    est = {r.received_date: r.approx_videos
           for r in requests.distinct_videos_per_day_approx(spark, tables).collect()}
    exact = {r.d: r.n for r in requests.accepted_messages(spark, tables)
             .groupBy(F.to_date("received_at").alias("d")).agg(F.count_distinct("video_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def _rank_ok(values, q, got, tolerance):
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_intake_delay_quantile_ranks(spark, request, which):
    tables = request.getfixturevalue(which)
    firsts = requests.messages(spark, tables).where(F.col("receive_count") == 1)
    delays = collections.defaultdict(list)
    for r in firsts.select(F.to_date("sent_at").alias("d"),
                           micro_seconds_between("received_at", "sent_at").alias("x")).collect():
        delays[r.d].append(r.x)
    for r in requests.intake_delay_quantiles(spark, tables).collect():
        assert r.n == len(delays[r.sent_date])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            assert _rank_ok(delays[r.sent_date], q, got, 0.005)


def _utc_day(ts):
    return ts.date()


def _first_per_trace(rows, key):
    first = {}
    for r in rows:
        if r.trace_id is None or r.timestamp is None:
            continue
        k = key(r)
        if k is not None and (k not in first or r.timestamp < first[k]):
            first[k] = r.timestamp
    return first


def test_trace_latency_quantile_ranks(spark, tables_small):
    start, end = {}, {}
    for r in audits.read_table(spark, tables_small, "video_records").select("trace_id", "published_at").collect():
        if r.trace_id is not None and r.published_at is not None:
            start[r.trace_id] = min(start.get(r.trace_id, r.published_at), r.published_at)
    for name in ("extraction_audits", "category_audits"):
        for r in audits.read_table(spark, tables_small, name).select("trace_id", "timestamp").collect():
            if r.trace_id is not None and r.timestamp is not None:
                end[r.trace_id] = max(end.get(r.trace_id, r.timestamp), r.timestamp)
    lat = collections.defaultdict(list)
    for t, s in start.items():
        if t in end:
            lat[_utc_day(s)].append((end[t] - s).total_seconds())
    out = audits.trace_latency_quantiles(spark, tables_small).collect()
    assert {r.publish_date: r.traces for r in out} == {d: len(v) for d, v in lat.items()}
    for r in out:
        for q, got in ((0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(lat[r.publish_date], q, got, 0.005)


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_predictor_lag_quantile_ranks(spark, request, which):
    tables = request.getfixturevalue(which)
    ext_rows = audits.extraction_audits(spark, tables).select("trace_id", "timestamp").collect()
    cat_rows = audits.category_audits(spark, tables).select("trace_id", "timestamp", "strategy").collect()
    extracted = _first_per_trace(ext_rows, lambda r: r.trace_id)
    predicted = _first_per_trace(
        cat_rows, lambda r: (r.trace_id, r.strategy) if r.strategy in ("autotag", "scaleai") else None)
    lags = collections.defaultdict(list)
    for (t, strategy), at in predicted.items():
        if t in extracted:
            lags[(_utc_day(extracted[t]), strategy)].append((at - extracted[t]).total_seconds())
    out = audits.predictor_lag_quantiles(spark, tables).collect()
    assert {(r.extraction_date, r.strategy): r.traces for r in out} == {k: len(v) for k, v in lags.items()}
    for r in out:
        values = lags[(r.extraction_date, r.strategy)]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got, 0.005)


def test_latest_tags_tie_rules(spark):
    later = T0 + dt.timedelta(minutes=5)
    rows = [
        ("t1", T0, "prediction", "old", 99, "autotag"),
        ("t1", later, "prediction", "b", 50, "autotag"),
        ("t1", later, "prediction", "a", 50, "autotag"),
        ("t1", later, "prediction", "z", None, "autotag"),
        ("t2", T0, "prediction", None, 80, "scaleai"),
        ("t2", T0, "prediction", "b", 80, "scaleai"),
        ("t3", T0, "prediction", "x", 1, "AutoTag"),
        (None, T0, "prediction", "x", 1, "autotag"),
        ("t4", None, "prediction", "x", 1, "autotag"),
    ]
    got = {(r.trace_id, r.strategy): (r.category, r.confidence, r.tagged_at)
           for r in latest_tags_of(spark.createDataFrame(rows, CAT)).collect()}
    assert got == {("t1", "autotag"): ("a", 50, later), ("t2", "scaleai"): ("b", 80, T0)}


def test_predictor_agreement_normalizes_case_and_spaces(spark, tmp_path):
    rows = [("t1", T0, "prediction", " Commedy\t", 90, "autotag"), ("t1", T0, "prediction", "commedy", 90, "scaleai"),
            ("t2", T0, "prediction", "comedy", 90, "autotag"), ("t2", T0, "prediction", "commedy", 90, "scaleai"),
            ("t3", T0, "prediction", None, 90, "autotag"), ("t3", T0, "prediction", "x", 90, "scaleai"),
            ("t4", T0, "prediction", "x", 90, "autotag")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, CAT).write.parquet(f"{folder}/category_audits.parquet")
    got = {r.trace_id: r.agree for r in audits.predictor_agreement(spark, folder).collect()}
    assert got == {"t1": True, "t2": False, "t3": None}


def test_redelivered_rejects_on_built_rows(spark, tmp_path):
    # Made-up queue messages: a bad body received three times (one receive
    # copied), a bad body first seen at its second receive, a bad body received
    # once, and a valid request received twice.
    schema = "message_id string, sent_at timestamp, received_at timestamp, receive_count int, body string"
    bad, lost_first, once, good = "m-bad", "m-lost-first", "m-once", "m-good"
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    rows = [
        (bad, T0, at(1), 1, '{"video_id": 1'),
        (bad, T0, at(5), 2, '{"video_id": 1'),
        (bad, T0, at(5), 2, '{"video_id": 1'),
        (bad, T0, at(9), 3, '{"video_id": 1'),
        (lost_first, T0, at(2), 2, '{"video_url": "u"}'),
        (once, T0, at(3), 1, "null"),
        (good, T0, at(1), 1, '{"video_id": 2, "video_url": "v"}'),
        (good, T0, at(4), 2, '{"video_id": 2, "video_url": "v"}'),
    ]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "queue_messages.parquet"))
    got = {r.message_id: r for r in requests.redelivered_rejects(spark, str(tmp_path)).collect()}
    assert set(got) == {bad, lost_first}
    b = got[bad]
    assert (b.reason, b.receives, b.delivery_rows, b.highest_receive_count) == ("malformed", 3, 4, 3)
    assert (b.first_received_at, b.last_received_at, b.redelivery_span_sec) == (at(1), at(9), 480.0)
    f = got[lost_first]
    assert (f.reason, f.receives, f.delivery_rows, f.highest_receive_count, f.redelivery_span_sec) == \
        ("missing_video_id", 1, 1, 2, 0.0)
