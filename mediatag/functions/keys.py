"""Keys, locations, trace ids and dates as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket and file suffix of extracted frames: s3://scd-tfrecords/{video_id}.tfrecord
FRAMES_BUCKET = "scd-tfrecords"
FRAMES_SUFFIX = ".tfrecord"

# Prefix hashed with the message id to make a request's trace id.
REQUEST_TRACE_SOURCE = "requests"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_key(video_id: Column | str) -> Column:
    """Message key of a video: its id in decimal, NULL for a NULL id.

    A bigint cast to string gives a leading minus and no padding.
    """
    return _col(video_id).cast("string")


def frames_key(video_id: Column | str, bucket: str = FRAMES_BUCKET) -> Column:
    """Where the frames of a video are written.

    ``concat`` is NULL when the id is NULL, so no text such as ``null`` ever
    appears in a location.
    """
    return F.concat(F.lit(f"s3://{bucket}/"), decimal_key(video_id), F.lit(FRAMES_SUFFIX))


def trace_id_of(message_id: Column | str, source: str = REQUEST_TRACE_SOURCE) -> Column:
    """Deterministic trace id of a message, in UUID layout.

    The lower-case hex MD5 of ``source:message_id`` laid out 8-4-4-4-12. Every
    delivery of one message gets the same trace, and two messages with equal
    bodies get different ones. A NULL message id gives a NULL trace.
    """
    h = F.md5(F.concat(F.lit(source + ":"), _col(message_id)))
    return F.when(h.isNotNull(), F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    ))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone.

    Days since the epoch are counted from the instant itself, so no time-zone
    rule is involved.
    """
    micros, day = F.unix_micros(_col(ts)), F.lit(86_400_000_000)
    days = F.call_function("div", micros - F.pmod(micros, day), day)
    return F.date_from_unix_date(days.cast("int"))


def micro_seconds_between(end: Column | str, start: Column | str) -> Column:
    """``end - start`` in fractional seconds, exact to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
