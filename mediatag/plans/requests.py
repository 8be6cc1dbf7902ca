"""Jobs over the received queue messages.

Each job takes the session and the folder holding the stored tables. Request
acceptance is the intake rule of ``mediatag.functions.requests`` everywhere,
so these reports count exactly what the dataflow would accept or quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.functions import micro_seconds_between, utc_date
from mediatag.operators.ingest import (
    MESSAGE_COLUMNS,
    accepted_requests,
    annotate_requests,
    intake_videos,
)
from mediatag.operators.ingest import reject_requests as rejected_requests
from mediatag.operators.prediction import audit_fan_out
from mediatag.session import new_work_dir
from mediatag.sources.tables import read_table

# Size of the distinct-video sketch (log2 of its buckets): 2^14 buckets give a
# relative standard error of about 0.8%, so every daily estimate stays well
# within 5% of the exact count.
DISTINCT_VIDEOS_LG_K = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Size of the stored delay sketches: ranks are off by about 0.4% of the rows.
DELAY_SKETCH_K = 1000


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "queue_messages")


def accepted_messages(spark: SparkSession, tables: str) -> DataFrame:
    return accepted_requests(annotate_requests(messages(spark, tables)))


def request_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Video records the intake makes from every accepted message (batch)."""
    return intake_videos(messages(spark, tables))


def quarantined_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every message that is not a valid request, with its reason."""
    return rejected_requests(messages(spark, tables)).select(*MESSAGE_COLUMNS, "reason")


def reject_requests(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the quarantine table (every message that is not a valid request,
    with its reason) to the new folder ``out``, by default one under the shared
    checkpoint folder, and return it as stored."""
    quarantined = quarantined_messages(spark, tables)
    path = out or f"{new_work_dir(spark, 'reject-requests')}/quarantine"
    quarantined.write.parquet(path)
    return spark.read.schema(quarantined.schema).parquet(path)


def request_audit_trail(spark: SparkSession, tables: str) -> DataFrame:
    """Audits a set of requests produces when extraction always succeeds,
    stamped with each message's arrival time: one extraction audit and one
    audit per predictor for every accepted row."""
    videos = request_videos(spark, tables)
    trail = audit_fan_out(videos, clock=F.col("received_at"))
    return trail.drop("audit_type")


def dedupe_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """One row per message id: its first delivery, and how many rows it had.

    The earliest delivery is the minimum of (receive_count, received_at); an
    aggregate with map-side combining keeps one candidate per id and task, so
    repeated ids never pile up in one task.
    """
    first = F.min(F.struct("receive_count", "received_at", "sent_at", "body")).alias("first")
    return (messages(spark, tables).groupBy("message_id")
            .agg(first, F.count(F.lit(1)).alias("deliveries"))
            .select("message_id", "first.sent_at", "first.received_at",
                    "first.receive_count", "first.body", "deliveries"))


def video_request_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted requests per video: rows, distinct messages, first and last arrival."""
    return (accepted_messages(spark, tables).groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("request_rows"),
                 F.count_distinct("message_id").alias("requests"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))


TOP_VIDEOS = 10


def top_requested_videos(spark: SparkSession, tables: str, top: int = TOP_VIDEOS) -> DataFrame:
    """The most requested videos, the hot keys downstream stages must absorb.

    Requests count distinct message ids. The ranking is a top-k (no global
    sort); the share's denominator is a scalar subquery over all accepted
    messages.
    """
    accepted = accepted_messages(spark, tables).select("video_id", "message_id")
    # One row per (video, message) first: the hot video's rows are spread over
    # many tasks by message id before they are counted per video.
    pairs = accepted.distinct()
    per_video = pairs.groupBy("video_id").agg(F.count(F.lit(1)).alias("requests"))
    # Counted from the same (video, message) pairs, so the scalar subquery
    # reuses their shuffle instead of parsing every body a second time.
    total = pairs.select(F.count_distinct("message_id").alias("total"))
    ranked = per_video.orderBy(F.col("requests").desc(), F.col("video_id").asc()).limit(top)
    return ranked.select(
        F.row_number().over(_rank_window()).cast("int").alias("video_rank"),
        "video_id", "requests",
        (F.col("requests") / total.scalar()).alias("share"),
    )


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.col("requests").desc(), F.col("video_id").asc())


def daily_video_sketches(spark: SparkSession, tables: str,
                         lg_k: int = DISTINCT_VIDEOS_LG_K) -> DataFrame:
    """One HyperLogLog sketch of the requested video ids per day.

    Sketches are small, fixed-size and mergeable: stored once per day, any
    range of days is estimated by merging them, without rereading requests.
    """
    return (accepted_messages(spark, tables)
            .groupBy(utc_date("received_at").alias("received_date"))
            .agg(F.hll_sketch_agg("video_id", lg_k).alias("sketch")))


def distinct_videos_per_day_approx(spark: SparkSession, tables: str,
                                   lg_k: int = DISTINCT_VIDEOS_LG_K) -> DataFrame:
    """Estimated distinct videos requested per day."""
    return daily_video_sketches(spark, tables, lg_k).select(
        "received_date", F.hll_sketch_estimate("sketch").cast("double").alias("approx_videos"))


def intake_delay_quantiles(spark: SparkSession, tables: str,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day sent, how long first deliveries waited on the queue (seconds)."""
    first = messages(spark, tables).where(F.col("receive_count") == 1)
    delay = micro_seconds_between("received_at", "sent_at")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.95], accuracy)
    return (first.groupBy(utc_date("sent_at").alias("sent_date"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sent_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p95")))


def daily_delay_sketches(messages: DataFrame, k: int = DELAY_SKETCH_K) -> DataFrame:
    """``sent_date, sketch``: a KLL sketch of how long first deliveries waited, in microseconds."""
    waited = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return messages.where("receive_count = 1 and sent_at is not null").groupBy(
        utc_date("sent_at").alias("sent_date")).agg(F.kll_sketch_agg_bigint(waited, k).alias("sketch"))


def delays_over_days(sketches: DataFrame, days: int = 7) -> DataFrame:
    """``last_date, n, p50, p90, p99`` (seconds) of the ``days`` up to each day in ``sketches``.

    Only sketches are merged, so any range costs the same however many
    messages it saw.
    """
    ranges = sketches.select(F.explode(F.sequence(
        "sent_date", F.date_add("sent_date", days - 1))).alias("last_date"), "sketch")
    merged = ranges.join(sketches.select(F.col("sent_date").alias("last_date")), "last_date", "left_semi").groupBy(
        "last_date").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select("last_date", F.kll_sketch_get_n_bigint("sketch").alias("n"), *(
        (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank / 100)) / 1e6).alias(f"p{rank}")
        for rank in (50, 90, 99)))


def weekly_intake_delays(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """How long messages waited on the queue, over the week up to each day.

    The daily sketches are stored in the new folder ``out`` (by default one under
    the shared checkpoint folder), where ``delays_over_days`` can answer other
    ranges without the messages.
    """
    path = out or f"{new_work_dir(spark, 'delay-sketches')}/sketches"
    daily_delay_sketches(messages(spark, tables)).write.parquet(path)
    return delays_over_days(spark.read.parquet(path))


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined messages per day and reason: rows and distinct messages."""
    return (quarantined_messages(spark, tables)
            .groupBy(utc_date("received_at").alias("received_date"), "reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows"),
                 F.count_distinct("message_id").alias("rejected_messages")))


def redelivered_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected messages the queue delivered more than once.

    A queue hands a message out again until its consumer deletes it; a
    consumer that fails on a bad body never deletes it, so the message keeps
    coming back with a rising receive count. Per rejected message id whose
    highest receive count is above one: the reason of its earliest receive,
    how many distinct receives and rows it has, its highest receive count, its
    first and last receive, and the seconds between them.

    One aggregate per message id; a message's rows are its own deliveries, so
    no group grows with the table.
    """
    earliest = F.min(F.struct("receive_count", "received_at", "reason")).alias("earliest")
    return (quarantined_messages(spark, tables)
            .groupBy("message_id")
            .agg(earliest,
                 F.count_distinct("receive_count").alias("receives"),
                 F.count(F.lit(1)).alias("delivery_rows"),
                 F.max("receive_count").alias("highest_receive_count"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("highest_receive_count") > 1)
            .select("message_id", F.col("earliest.reason").alias("reason"), "receives",
                    "delivery_rows", "highest_receive_count", "first_received_at",
                    "last_received_at",
                    micro_seconds_between("last_received_at", "first_received_at")
                    .alias("redelivery_span_sec")))


# Reference SQL (DuckDB) over the stored tables, used by the tests as an
# independent statement of what the jobs above return. Request acceptance is
# written out from the rule itself: the first JSON object of the body, the
# last value of a repeated key, and 64-bit integer ids.
REQUEST_REASONS_SQL = r"""
WITH docs AS (
  SELECT m.*,
         CASE WHEN json_valid(body) THEN body
              ELSE NULLIF(regexp_extract(body, '(?s)^\s*(\{.*\})', 1), '') END AS doc
  FROM queue_messages m
), objs AS (
  SELECT *,
         CASE WHEN try(json_type(doc)) = 'OBJECT' THEN try(json_keys(doc)) END AS ks,
         CASE WHEN try(json_type(doc)) = 'OBJECT' THEN try(json_extract(doc, '$.*')) END AS vs
  FROM docs
), picked AS (
  SELECT *,
         vs[len(ks) - list_position(list_reverse(ks), 'video_id') + 1] AS id_json,
         vs[len(ks) - list_position(list_reverse(ks), 'video_url') + 1] AS url_json
  FROM objs
)
SELECT message_id, sent_at, received_at, receive_count, body,
       CASE WHEN json_type(id_json) IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(id_json AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN TRY_CAST(id_json AS BIGINT) END AS video_id,
       CASE WHEN url_json IS NULL OR json_type(url_json) = 'NULL' THEN NULL
            WHEN json_type(url_json) = 'VARCHAR' THEN json_extract_string(url_json, '$')
            ELSE CAST(url_json AS VARCHAR) END AS video_url,
       CASE WHEN ks IS NULL THEN 'malformed'
            WHEN id_json IS NOT NULL AND json_type(id_json) <> 'NULL'
                 AND NOT (json_type(id_json) IN ('BIGINT', 'UBIGINT')
                          AND TRY_CAST(id_json AS HUGEINT) <= 9223372036854775807) THEN 'malformed'
            WHEN id_json IS NULL OR json_type(id_json) = 'NULL' THEN 'missing_video_id'
            WHEN url_json IS NULL OR json_type(url_json) = 'NULL' THEN 'missing_video_url'
       END AS reason
FROM picked
"""

TRACE_ID_SQL = """concat_ws('-', substr(md5('requests:' || message_id), 1, 8),
  substr(md5('requests:' || message_id), 9, 4), substr(md5('requests:' || message_id), 13, 4),
  substr(md5('requests:' || message_id), 17, 4), substr(md5('requests:' || message_id), 21, 12))"""

REJECTED_REQUESTS_SQL = f"""
SELECT message_id, sent_at, received_at, receive_count, body, reason
FROM ({REQUEST_REASONS_SQL}) r WHERE reason IS NOT NULL
"""

ACCEPTED_VIDEOS_SQL = f"""
SELECT CAST(video_id AS VARCHAR) AS msg_key, video_id, video_url, {TRACE_ID_SQL} AS trace_id,
       CAST(NULL AS VARCHAR) AS frames_s3_key, CAST(0 AS INTEGER) AS retry_counter,
       message_id, received_at
FROM ({REQUEST_REASONS_SQL}) r WHERE reason IS NULL
"""

REQUEST_AUDIT_TRAIL_SQL = f"""
WITH v AS ({ACCEPTED_VIDEOS_SQL})
SELECT trace_id, received_at AS timestamp, 'extraction' AS stage, CAST(16 AS INTEGER) AS num_frames,
       CAST(NULL AS VARCHAR) AS category, CAST(NULL AS INTEGER) AS confidence, 'memory' AS strategy FROM v
UNION ALL
SELECT trace_id, received_at, 'prediction', NULL, 'commedy', 90, 'autotag' FROM v
UNION ALL
SELECT trace_id, received_at, 'prediction', NULL, 'commedy', 90, 'scaleai' FROM v
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT message_id, arg_min_null(sent_at, (receive_count, received_at)) AS sent_at,
       min(received_at) FILTER (WHERE receive_count = min_rc) AS received_at,
       min(receive_count) AS receive_count,
       arg_min_null(body, (receive_count, received_at)) AS body, count(*) AS deliveries
FROM (SELECT *, min(receive_count) OVER (PARTITION BY message_id) AS min_rc FROM queue_messages) q
GROUP BY message_id
"""

VIDEO_REQUEST_COUNTS_SQL = f"""
SELECT video_id, count(*) AS request_rows, count(DISTINCT message_id) AS requests,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({REQUEST_REASONS_SQL}) r WHERE reason IS NULL GROUP BY video_id
"""

TOP_REQUESTED_VIDEOS_SQL = f"""
WITH a AS (SELECT video_id, message_id FROM ({REQUEST_REASONS_SQL}) r WHERE reason IS NULL),
per AS (SELECT video_id, count(DISTINCT message_id) AS requests FROM a GROUP BY video_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, video_id) AS INTEGER) AS video_rank,
       video_id, requests,
       requests / (SELECT count(DISTINCT message_id) FROM a) AS share
FROM per ORDER BY requests DESC, video_id LIMIT 10
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, reason,
       count(*) AS rejected_rows, count(DISTINCT message_id) AS rejected_messages
FROM ({REQUEST_REASONS_SQL}) r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

QUEUE_MESSAGES_SQL = """
SELECT message_id, sent_at, received_at, receive_count, body FROM queue_messages
"""

REDELIVERED_REJECTS_SQL = f"""
SELECT message_id,
       min(struct_pack(rc := receive_count, ra := received_at, reason := reason)).reason AS reason,
       count(DISTINCT receive_count) AS receives, count(*) AS delivery_rows,
       max(receive_count) AS highest_receive_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000000.0 AS redelivery_span_sec
FROM ({REQUEST_REASONS_SQL}) r WHERE reason IS NOT NULL
GROUP BY message_id HAVING max(receive_count) > 1
"""
