"""Retries that wait, and predictions that are overdue. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from mediatag.schemas import CATEGORY_AUDIT, EXTRACTION_ATTEMPTS
from mediatag.streaming import overdue
from mediatag.streaming.overdue import overdue_reports, start_overdue_reports
from mediatag.streaming.runner import Layout, finish

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def attempt(number, minute, counter=0, failed=True):
    return (number, T0 + dt.timedelta(minutes=minute), "w", f"t{number}", 2**60 + number, "u\n\"é", None, counter,
            failed, None)


def groups_kept(query):
    """How many groups of state the query holds, each of which costs calls into Python."""
    finish(query)
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_overdue_predictions_are_reported_live_and_once(spark):
    layout = Layout(tempfile.mkdtemp(prefix="mediatag-overdue-test-"))
    sources = {"attempts": EXTRACTION_ATTEMPTS, "audits": CATEGORY_AUDIT.struct}

    def reported(attempts, audits):
        """The reports after these rows, with a restart before them."""
        for (name, schema), rows in zip(sources.items(), (attempts, audits), strict=True):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{layout.root}/{name}")
        streamed = [spark.readStream.schema(schema).parquet(f"{layout.root}/{name}") for name, schema in sources.items()]
        finish(start_overdue_reports(*streamed, layout))
        found = [(r.trace_id, r.strategy, r.video_id - 2**60) for r in overdue_reports(spark, layout).collect()]
        assert len(found) == len(set(found))
        return set(found)

    def audit(trace, minute, strategy):
        return trace, T0 + dt.timedelta(minutes=minute), "prediction", "news", 90, strategy

    assert reported([attempt(1, 0), attempt(2, 0), attempt(3, 30)],
                    [audit("t1", 60, "autotag"), audit("t1", 61, "scaleai"), audit("t3", 900, "autotag")]) == set()
    # An hour after the first attempts, two predictors are late for t2 and one for t1.
    late = {("t1", "scaleai", 1), ("t2", "autotag", 2), ("t2", "scaleai", 2)}
    assert reported([attempt(4, 61)], [audit("t3", 40, "scaleai")]) == late
    # Neither a late audit nor another attempt changes what was reported.
    again = (12, *attempt(2, 62)[1:])
    assert reported([again, attempt(5, 95)], [audit("t2", 59, "autotag")]) == late | {("t3", "autotag", 3)}


def test_traces_share_groups_of_state(spark, monkeypatch):
    monkeypatch.setattr(overdue, "GROUPS", 4, raising=False)
    layout = Layout(tempfile.mkdtemp(prefix="mediatag-overdue-test-"))
    sources = {"attempts": (EXTRACTION_ATTEMPTS, [attempt(i, i) for i in range(100)]), "audits": (CATEGORY_AUDIT.struct, [])}
    for name, (schema, rows) in sources.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{layout.root}/{name}")
    streamed = [spark.readStream.schema(schema).parquet(f"{layout.root}/{name}") for name, (schema, _) in sources.items()]
    assert groups_kept(start_overdue_reports(*streamed, layout)) == 4
    # The last attempt is at minute 99, so the hours of the first 40 are over.
    found = [(r.trace_id, r.strategy) for r in overdue_reports(spark, layout).collect()]
    assert sorted(found) == sorted((f"t{i}", s) for i in range(40) for s in ("autotag", "scaleai"))
