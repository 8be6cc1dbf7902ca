"""From queue messages to video records.

``annotate_requests`` parses each body once and tags it with the reason it is
rejected, if any; ``accepted_requests`` and ``reject_requests`` are the two
exact halves of that result, and ``requests_to_videos`` builds the video
records the extraction topic carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatag.functions import (
    decimal_key,
    needs_scan,
    parse_body,
    rejection_reason,
    request_of,
    scan_body,
    trace_id_of,
)
from mediatag.functions.keys import REQUEST_TRACE_SOURCE

MESSAGE_COLUMNS = ["message_id", "sent_at", "received_at", "receive_count", "body"]


def annotate_requests(messages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``video_id``, ``video_url`` and ``reason`` to every message.

    Each reading of the body stands in a one-element ``explode``: the generator
    keeps the optimizer from copying it into each filter that later selects
    accepted or rejected rows, so no body is read again. Only bodies that the
    first reading may have got wrong reach the second.
    """
    parsed = messages.select("*", F.explode(F.array(parse_body(body))).alias("_parsed"))
    doubtful = parsed.withColumn("_doubtful", F.when(needs_scan(F.col("_parsed")), F.col(f"`{body}`")))
    scanned = doubtful.select("*", F.explode(F.array(scan_body("_doubtful"))).alias("_scanned"))
    read = scanned.select(*[F.col(f"`{c}`") for c in messages.columns],
                          request_of(F.col("_parsed"), F.col("_scanned")).alias("_request"))
    return read.select(
        *[F.col(f"`{c}`") for c in messages.columns],
        F.col("_request.video_id").alias("video_id"),
        F.col("_request.video_url").alias("video_url"),
        rejection_reason(F.col("_request")).alias("reason"),
    )


def accepted_requests(annotated: DataFrame) -> DataFrame:
    """Messages that are valid requests, with their ``video_id`` and ``video_url``."""
    return annotated.where(F.col("reason").isNull()).drop("reason")


def rejected_requests(annotated: DataFrame) -> DataFrame:
    """Messages that are not valid requests, with the first reason that applies."""
    return annotated.where(F.col("reason").isNotNull()).drop("video_id", "video_url")


def reject_requests(messages: DataFrame) -> DataFrame:
    """The quarantine: every message that is not a valid request, plus ``reason``."""
    return rejected_requests(annotate_requests(messages))


def parse_requests(messages: DataFrame) -> DataFrame:
    """Every valid request with its ``video_id`` and ``video_url``."""
    return accepted_requests(annotate_requests(messages))


def assign_trace_id(requests: DataFrame, source: str = REQUEST_TRACE_SOURCE,
                    message_id: str = "message_id") -> DataFrame:
    """Give every request the trace id derived from its message id."""
    return requests.withColumn("trace_id", trace_id_of(message_id, source))


def video_record_columns(video_id: Column | str = "video_id") -> list[Column]:
    """Key plus the fields of a fresh video record, built from a request."""
    return [
        decimal_key(video_id).alias("msg_key"),
        F.col("video_id").cast("bigint").alias("video_id"),
        F.col("video_url"),
        F.col("trace_id"),
        F.lit(None).cast("string").alias("frames_s3_key"),
        F.lit(0).cast("int").alias("retry_counter"),
    ]


def requests_to_videos(requests: DataFrame, keep: tuple[str, ...] = ("message_id", "received_at")) -> DataFrame:
    """Fresh video records: no frames key yet and a retry counter of 0.

    ``keep`` names request columns carried along (the message id and arrival
    time by default), so later stages can use arrival time as their clock.
    """
    return requests.select(*video_record_columns(), *[F.col(c) for c in keep])


def intake_videos(messages: DataFrame) -> DataFrame:
    """The whole intake step on a batch or a stream of messages."""
    return requests_to_videos(assign_trace_id(parse_requests(messages)))
