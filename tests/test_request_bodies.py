"""Acceptance and quarantine of request bodies, case by case.

The bodies below are made up for the test; several are deliberately broken.
"""

from __future__ import annotations

import datetime as dt

import pytest

from mediatag.operators.ingest import annotate_requests, intake_videos, reject_requests
from mediatag.plans import requests
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

DEEP = "[" * 20_000 + "]" * 20_000

CASES = [
    ('{"video_id":1,"video_url":"a"}', None, 1, "a"),
    ('{"video_id":1,"video_url":"a","x":2}', None, 1, "a"),
    ('{"video_id":1,"video_id":2,"video_url":"a"}', None, 2, "a"),
    ('{"video_id":1}', "missing_video_url", None, None),
    ('{"video_url":"a"}', "missing_video_id", None, None),
    ('{"video_id":', "malformed", None, None),
    ('[{"video_id":1,"video_url":"a"}]', "malformed", None, None),
    ("{'video_id':1,'video_url':'a'}", "malformed", None, None),
    ("null", "malformed", None, None),
    ("", "malformed", None, None),
    ("   \n", "malformed", None, None),
    (None, "malformed", None, None),
    ("not json at all: video 9", "malformed", None, None),
    ('{"video_id":1,"video_url":"a"} trailing', None, 1, "a"),
    ('{"video_id":null,"video_url":"a"}', "missing_video_id", None, None),
    ('{"video_id":"7","video_url":"a"}', "malformed", None, None),
    ('{"video_id":1.5,"video_url":"a"}', "malformed", None, None),
    ('{"video_id":1e3,"video_url":"a"}', "malformed", None, None),
    ('{"video_id":99999999999999999999,"video_url":"a"}', "malformed", None, None),
    ('{"video_id":9223372036854775808,"video_url":"a"}', "malformed", None, None),
    ('{"video_id":9223372036854775807,"video_url":"a"}', None, 9223372036854775807, "a"),
    ('{"video_id":-5,"video_url":"a"}', None, -5, "a"),
    ('{"video_id":0,"video_url":""}', None, 0, ""),
    ('{"video_id":1,"video_url":5}', None, 1, "5"),
    ('{"video_id":1,"video_url":{"a":[1, 2]}}', None, 1, '{"a":[1,2]}'),
    ('{"video_id":1,"video_url":"\\u00e9t\\u00e9"}', None, 1, "été"),
    ('{"video_id":1,"video_url":" Padded URL "}', None, 1, " Padded URL "),
    ('{"Video_ID":1,"Video_URL":"a"}', "missing_video_id", None, None),
    ("{}", "missing_video_id", None, None),
    ('{"video_id":"7"}', "malformed", None, None),
    ('{"video_id":1,"video_url":null}', "missing_video_url", None, None),
    ('{"video_id":1,"video_url":"a","video_url":null}', "missing_video_url", None, None),
    ('  \n{ "video_id" : 3 ,\t"video_url" : "u" }\n', None, 3, "u"),
    # A repeated key takes its last value, whatever the type of an earlier one.
    ('{"video_id":"7","video_id":7,"video_url":"a"}', None, 7, "a"),
    ('{"video_id":1.5,"video_id":-2,"video_url":"a"}', None, -2, "a"),
    ('{"video_id":7,"video_id":"7","video_url":"a"}', "malformed", None, None),
    ('{"video_id":7,"video_id":null,"video_url":"a"}', "missing_video_id", None, None),
    ('{"video_id":null,"video_id":7,"video_url":"a"}', None, 7, "a"),
    ('{"video_id":true,"video_url":"a"}', "malformed", None, None),
    ('{"video_id":[7],"video_url":"a"}', "malformed", None, None),
    ('{"video_id":{"v":7},"video_url":"a"}', "malformed", None, None),
    ('{"video_id":-9223372036854775808,"video_url":"a"}', None, -9223372036854775808, "a"),
    ('{"video_id":-9223372036854775809,"video_url":"a"}', "malformed", None, None),
    ('{"video_id":7.0,"video_url":"a"}', "malformed", None, None),
    ('{"video_id":1,"video_url":"a","x":NaN}', "malformed", None, None),
    ('{"video_id":1,"video_url":"a","x":Infinity}', "malformed", None, None),
    ('{"video_id":1,"video_url":"a","x":' + "9" * 1200 + "}", None, 1, "a"),
    ('{"video_id":1,"video_url":"a","x":' + "[" * 1100 + "]" * 1100 + "}", None, 1, "a"),
    ('{"video_id":{"a":1,"a":2},"video_id":7,"video_url":"a"}', None, 7, "a"),
    # A URL that is a number keeps its text; one that only looks like it is unescaped.
    ('{"video_id":1,"video_url":1.50}', None, 1, "1.50"),
    ('{"video_id":1,"video_url": 1e20 }', None, 1, "1e20"),
    ('{"video_id":1,"video_url":"1.50"}', None, 1, "1.50"),
    ('{"video_id":1,"video_url":"[\\u00e9 \\" 1]"}', None, 1, '[é " 1]'),
    ('{"video_id":1,"video_url":[1.50, "a \\" b" , {"x" :null}]}', None, 1, '[1.50,"a \\" b",{"x":null}]'),
    # Keys and values in odd places: in strings, below the top, escaped, after the object.
    ('{"x":{"video_id":2,"video_url":"b"},"video_id":"1","video_id":1,"video_url":"a"}', None, 1, "a"),
    ('{"video_id":1.5,"x":"\\"video_id\\":2","video\\u005fid":3,"video_url":"a"}', None, 3, "a"),
    ('{"video_id":"1","video_id":1,"video_url":"a"}, "video_id": 5} "', None, 1, "a"),
    # Nesting deeper than any stack.
    ('{"video_id":' + DEEP + ',"video_url":"a"}', "malformed", None, None),
    ('{"video_id":' + DEEP + ',"video_id":4,"video_url":"a"}', None, 4, "a"),
    ('{"video_id":1,"video_url":' + DEEP + "}", None, 1, DEEP),
    ('{"video_id":1,"video_url":"a","x":' + DEEP + "}", None, 1, "a"),
    ('{"video_id":1,"video_url":"a","x":' + DEEP[:-1] + "}", "malformed", None, None),
    ('{"video_id":' + '{"a":' * 20_000 + "1" + "}" * 20_000 + ',"video_url":"a"}', "malformed", None, None),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(f"m{i}", T0, T0 + dt.timedelta(seconds=i), 1, body) for i, (body, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(
        rows, "message_id string, sent_at timestamp, received_at timestamp, receive_count int, body string")


def test_each_body_gets_its_reason(messages):
    got = {r.message_id: (r.reason, r.video_id, r.video_url)
           for r in annotate_requests(messages).collect()}
    for i, (body, reason, video_id, url) in enumerate(CASES):
        if reason is None:
            assert got[f"m{i}"] == (None, video_id, url), body
        else:
            assert got[f"m{i}"][0] == reason, body


def test_accepted_and_rejected_split_the_input_exactly(messages):
    accepted = intake_videos(messages)
    rejected = reject_requests(messages)
    ids_a = [r.message_id for r in accepted.collect()]
    ids_r = [r.message_id for r in rejected.collect()]
    assert len(ids_a) + len(ids_r) == messages.count()
    assert not set(ids_a) & set(ids_r)
    assert rejected.columns == ["message_id", "sent_at", "received_at", "receive_count", "body", "reason"]


def test_rejected_rows_keep_their_columns_unchanged(messages):
    original = {r.message_id: r for r in messages.collect()}
    for r in reject_requests(messages).collect():
        o = original[r.message_id]
        assert (r.sent_at, r.received_at, r.receive_count, r.body) == (
            o.sent_at, o.received_at, o.receive_count, o.body)


def test_video_records_from_requests(messages):
    v = {r.message_id: r for r in intake_videos(messages).collect()}
    r = v["m0"]
    assert (r.msg_key, r.video_id, r.video_url, r.frames_s3_key, r.retry_counter) == ("1", 1, "a", None, 0)
    assert v["m21"].msg_key == "-5"


def test_trace_ids_follow_the_message_not_the_body(spark):
    # Two messages with equal bodies, one delivered twice.
    body = '{"video_id": 9, "video_url": "dummy_9.mp4"}'
    rows = [("a", T0, T0, 1, body), ("a", T0, T0 + dt.timedelta(hours=1), 2, body), ("b", T0, T0, 1, body)]
    df = spark.createDataFrame(
        rows, "message_id string, sent_at timestamp, received_at timestamp, receive_count int, body string")
    traces = {(r.message_id, r.received_at): r.trace_id for r in intake_videos(df).collect()}
    assert traces[("a", T0)] == traces[("a", T0 + dt.timedelta(hours=1))]
    assert traces[("a", T0)] != traces[("b", T0)]
    import hashlib
    h = hashlib.md5(b"requests:a").hexdigest()
    assert traces[("a", T0)] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_body_is_parsed_once(messages):
    plan = intake_videos(messages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField(video_id,LongType,true)") == 1


def test_bodies_match_the_reference_sql(messages, tmp_path):
    folder = str(tmp_path)
    # The reference SQL's own parser takes NaN and Infinity for numbers and rewrites
    # fractions, and its search for the object's end is misled by a brace behind it.
    messages.where("body is null or not body rlike 'NaN|Infinity|}, .video_id. *: 5|:.?1[.]50|1e20'").write.parquet(
        f"{folder}/queue_messages.parquet")
    assert_same(requests.quarantined_messages(messages.sparkSession, folder),
                requests.REJECTED_REQUESTS_SQL, folder)
    assert_same(requests.request_videos(messages.sparkSession, folder),
                requests.ACCEPTED_VIDEOS_SQL, folder)
