"""Column expressions shared by the operators: keys, trace ids, dates and
request-body parsing. All of them are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from mediatag.functions.keys import (
    FRAMES_BUCKET,
    decimal_key,
    frames_key,
    micro_seconds_between,
    trace_id_of,
    utc_date,
)
from mediatag.functions.requests import needs_scan, parse_body, rejection_reason, request_of, scan_body

__all__ = [
    "FRAMES_BUCKET",
    "decimal_key",
    "frames_key",
    "micro_seconds_between",
    "trace_id_of",
    "utc_date",
    "needs_scan",
    "parse_body",
    "rejection_reason",
    "request_of",
    "scan_body",
]
