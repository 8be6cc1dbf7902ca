"""Physical plans: pushdown, pruning, no needless shuffles, no Python in the
default path."""

from __future__ import annotations

from mediatag.operators.ingest import intake_videos
from mediatag.operators.prediction import audit_fan_out
from mediatag.plans import audits, extraction, requests
from mediatag.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_intake_and_audits_are_narrow_and_jvm_only(spark, tables_small):
    df = audit_fan_out(intake_videos(read_table(spark, tables_small, "queue_messages")))
    plan = plan_of(df)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert plan.count("from_json(StructField(video_id,LongType,true)") == 1


def test_scan_reads_only_needed_columns(spark, tables_small):
    plan = plan_of(requests.video_request_counts(spark, tables_small))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "sent_at" not in read_schema and "receive_count" not in read_schema
    assert "body" in read_schema and "message_id" in read_schema


def test_trace_literal_reaches_every_scan(spark, tables_small):
    plan = plan_of(audits.trace_history(spark, tables_small))
    assert plan.count("PushedFilters: [IsNotNull(trace_id), EqualTo(trace_id,") == 4


def test_latest_tags_shuffle_once_with_map_side_combine(spark, tables_small):
    plan = plan_of(audits.latest_tags(spark, tables_small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan


def test_expand_retries_needs_no_shuffle(spark, tables_small):
    plan = plan_of(extraction.expand_retries(spark, tables_small))
    assert "Exchange" not in plan and "Generate" in plan


def test_invariant_check_meets_in_one_aggregate(spark, tables_small):
    plan = plan_of(audits.audit_invariant_breaks(spark, tables_small))
    # One shuffle to deduplicate record offsets, one for the per-trace counts.
    assert plan.count("Exchange hashpartitioning") == 2
