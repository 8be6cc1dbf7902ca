"""Command line: run the dataflow or a named report.

    python -m mediatag flow --landing LANDING --root ROOT [--every SECONDS]
    python -m mediatag report NAME --tables TABLES --out OUT
    python -m mediatag list

``flow`` starts (or resumes) the whole dataflow over a landing folder of
JSON-lines request messages; without ``--every`` it works off what has landed
and exits. ``report`` runs one job over a folder of stored tables and writes
its result as Parquet to a new folder (an existing folder is never
overwritten).
"""

from __future__ import annotations

import argparse
import sys

from mediatag.plans import audits, extraction, models, requests

REPORTS = {
    "quarantine_summary": requests.quarantine_summary,
    "redelivered_rejects": requests.redelivered_rejects,
    "dedupe_redeliveries": requests.dedupe_redeliveries,
    "video_request_counts": requests.video_request_counts,
    "top_requested_videos": requests.top_requested_videos,
    "distinct_videos_per_day_approx": requests.distinct_videos_per_day_approx,
    "intake_delay_quantiles": requests.intake_delay_quantiles,
    "exhausted_retries": extraction.exhausted_retries,
    "repeated_extractions": extraction.repeated_extractions,
    "retry_depth_daily": extraction.retry_depth_daily,
    "extraction_failures_by_worker": extraction.extraction_failures_by_worker,
    "trace_retry_outcomes": extraction.trace_retry_outcomes,
    "extraction_error_kinds": extraction.extraction_error_kinds,
    "latest_tags": audits.latest_tags,
    "predictor_agreement": audits.predictor_agreement,
    "daily_audit_counts": audits.daily_audit_counts,
    "trace_audit_summary": audits.trace_audit_summary,
    "audit_invariant_breaks": audits.audit_invariant_breaks,
    "orphan_audits": audits.orphan_audits,
    "trace_latency_quantiles": audits.trace_latency_quantiles,
    "predictor_lag_quantiles": audits.predictor_lag_quantiles,
    "tag_videos_with_model": models.tag_videos_with_model,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mediatag")
    sub = parser.add_subparsers(dest="command", required=True)
    flow = sub.add_parser("flow", help="run the dataflow over a landing folder")
    flow.add_argument("--landing", required=True)
    flow.add_argument("--root", required=True, help="folder for topics, tables and checkpoints")
    flow.add_argument("--every", type=int, help="run continuously, one micro-batch every N seconds")
    report = sub.add_parser("report", help="run one report over stored tables")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0

    from mediatag.session import build_session
    spark = build_session("mediatag")
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return 0

    from mediatag.sources.landing import ingest_requests
    from mediatag.streaming.flow import run_pipeline
    from mediatag.streaming.runner import Layout, continuous
    trigger = continuous(args.every) if args.every else None
    queries = run_pipeline(spark, ingest_requests(spark, args.landing), Layout(args.root), trigger)
    if args.every:
        spark.streams.awaitAnyTermination()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    return 0


if __name__ == "__main__":
    sys.exit(main())
