"""Generated request bodies: intake and quarantine split every input exactly,
and both agree with the reference SQL of the acceptance rule.

The bodies are made up for the test; many are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mediatag.operators.ingest import annotate_requests
from mediatag.plans import requests
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = "message_id string, sent_at timestamp, received_at timestamp, receive_count int, body string"

KEYS = st.sampled_from(["video_id", "video_url", "Video_ID", "video_URL", "x"])
SCALARS = st.one_of(
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.sampled_from([0, -1, 9223372036854775807, -9223372036854775808, 9223372036854775808]),
    st.text(max_size=6),
    st.sampled_from(["7", "", " a b ", "été"]),
    st.booleans(),
    st.none(),
    # Decimals in plain notation only: a URL that is a number is written back
    # in Spark's notation, which differs from the SQL's for exponent forms.
    st.floats(min_value=-1e6, max_value=1e6).filter(lambda x: "e" not in repr(x)),
)
VALUES = st.one_of(SCALARS, st.lists(st.integers(-5, 5), max_size=3),
                   st.dictionaries(st.sampled_from(["a", "b"]), st.integers(-5, 5), max_size=2))
PAIRS = st.lists(st.tuples(KEYS, VALUES), max_size=5)


def render(pairs, space, tail):
    """A JSON object written pair by pair, so keys may repeat."""
    sep = "," + space
    text = "{" + space + sep.join(f"{json.dumps(k)}:{space}{json.dumps(v)}" for k, v in pairs) + space + "}"
    if tail == "truncate":
        return text[:-1]
    if tail == "trailing":
        return text + " trailing words"
    if tail == "array":
        return "[" + text + "]"
    return space + text + space


BODIES = st.one_of(
    st.builds(render, PAIRS, st.sampled_from(["", " ", "\n\t"]),
              st.sampled_from(["none", "none", "none", "truncate", "trailing", "array"])),
    st.sampled_from(["", "   ", "null", "[]", "{'video_id': 1, 'video_url': 'a'}", "plain text"]),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BODIES, min_size=1, max_size=30))
def test_generated_bodies_split_exactly_and_match_sql(spark, bodies):
    rows = [(f"m{i}", T0, T0 + dt.timedelta(seconds=i), 1, b) for i, b in enumerate(bodies)]
    messages = spark.createDataFrame(rows, SCHEMA)
    annotated = annotate_requests(messages).collect()
    assert sorted(r.message_id for r in annotated) == sorted(r[0] for r in rows)
    accepted = [r for r in annotated if r.reason is None]
    assert all(r.video_id is not None and r.video_url is not None for r in accepted)
    folder = tempfile.mkdtemp(prefix="mediatag-bodies-")
    messages.write.parquet(f"{folder}/queue_messages.parquet")
    assert_same(requests.quarantined_messages(spark, folder), requests.REJECTED_REQUESTS_SQL, folder)
    assert_same(requests.request_videos(spark, folder), requests.ACCEPTED_VIDEOS_SQL, folder)
