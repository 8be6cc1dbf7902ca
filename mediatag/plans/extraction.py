"""Jobs over video records and extraction attempts: the extraction stage,
the retry rule, the fan-out to predictors, and reports on retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.functions import utc_date
from mediatag.operators.conform import conform, store_split
from mediatag.operators.extraction import (
    VIDEO_FIELDS,
    attach_frames_key as _attach_frames_key,
    expand_retries as _expand_retries,
    failed_flag,
    forward_attempts,
    forward_succeeded as _forward_succeeded,
    merge_retries as _merge_retries,
    requeue_failed as _requeue_failed,
    settle_retries,
    stand_in_failures,
)
from mediatag.operators.prediction import audit_extraction as _audit_extraction
from mediatag.operators.prediction import audit_fan_out, fan_out_predictions as _fan_out
from mediatag.plans.requests import ACCEPTED_VIDEOS_SQL, request_videos
from mediatag.schemas import VIDEO
from mediatag.session import new_work_dir
from mediatag.sources.tables import read_table

ATTEMPT_COLUMNS = ["attempt_id", "trace_id", "video_id", "video_url", "frames_s3_key", "retry_counter"]


def video_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "video_records")


def extraction_attempts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "extraction_attempts")


def attach_frames_key(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record with the frames location its extraction writes to."""
    return _attach_frames_key(video_records(spark, tables)).select("record_offset", *VIDEO_FIELDS)


def audit_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """One extraction audit per record the stage forwards."""
    return _audit_extraction(video_records(spark, tables))


def conform_video_records(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The video record contract applied to every topic record; valid and
    invalid records are stored as two outputs in one pass, and both are
    returned."""
    conformed = conform(video_records(spark, tables), VIDEO, keep=("record_offset",))
    return store_split(spark, conformed, "conform-video-records", out)


def requeue_failed(spark: SparkSession, tables: str) -> DataFrame:
    """Failed attempts that may be retried, with their raised counters."""
    return _requeue_failed(extraction_attempts(spark, tables)).select(*ATTEMPT_COLUMNS)


def forward_succeeded(spark: SparkSession, tables: str) -> DataFrame:
    """Successful attempts only, each with its frames key."""
    return _forward_succeeded(extraction_attempts(spark, tables)).select(*ATTEMPT_COLUMNS)


def frame_extraction_forwarded(spark: SparkSession, tables: str) -> DataFrame:
    """One extraction pass over the reported attempts: every attempt forwarded."""
    return forward_attempts(extraction_attempts(spark, tables)).select(*ATTEMPT_COLUMNS, "failed")


def expand_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Every row the bounded retry loop forwards, with stand-in failures
    (the remainder of the video id by 5)."""
    out = _expand_retries(video_records(spark, tables), stand_in_failures())
    return out.select("record_offset", "attempt", "failed", *VIDEO_FIELDS)


def retry_until_settled(spark: SparkSession, tables: str) -> DataFrame:
    """Extraction rounds that feed requeued records back until none is left."""
    videos = video_records(spark, tables).select("record_offset", *VIDEO_FIELDS)
    out = settle_retries(videos, stand_in_failures())
    return out.select("record_offset", "round", "failed", *VIDEO_FIELDS)


def retry_audit_trail(spark: SparkSession, tables: str) -> DataFrame:
    """Audits the retry loop produces: three per forwarded row, failed or not."""
    forwarded = _expand_retries(video_records(spark, tables), stand_in_failures())
    return audit_fan_out(forwarded, keep=("record_offset", "attempt")).drop("audit_type")


def fan_out_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Every forwarded record copied to both prediction topics, stored
    partitioned by topic; the stored rows are returned."""
    routed = _fan_out(video_records(spark, tables)).select("topic", "msg_key", "record_offset", *VIDEO_FIELDS)
    path = f"{new_work_dir(spark, 'fan-out-predictions')}/routed"
    routed.write.partitionBy("topic").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def merge_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Fresh request videos and requeued failures as one extraction input."""
    fresh = request_videos(spark, tables)
    requeued = _requeue_failed(extraction_attempts(spark, tables))
    return _merge_retries(fresh, requeued)


def exhausted_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Dead letters: traces that never succeeded and used up their retries.

    One aggregate per trace; the latest attempt (ties to the larger id) is
    picked with ``max`` over a struct, which combines map-side.
    """
    a = extraction_attempts(spark, tables).where(F.col("trace_id").isNotNull())
    failed = failed_flag()
    agg = a.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("retry_counter").alias("max_counter"),
        F.max(F.struct("attempted_at", "attempt_id", "video_id", "error")).alias("last"),
        F.sum(F.when(~failed, 1).otherwise(0)).alias("successes"),
        F.sum(F.when(failed & (F.col("retry_counter") >= 3), 1).otherwise(0)).alias("exhausting"),
    )
    return (agg.where((F.col("successes") == 0) & (F.col("exhausting") > 0))
            .select("trace_id", F.col("last.video_id").alias("video_id"), "attempts",
                    "max_counter", F.col("last.error").alias("last_error")))


def repeated_extractions(spark: SparkSession, tables: str) -> DataFrame:
    """Per video: traces, attempts, successes and redundant re-extractions."""
    a = extraction_attempts(spark, tables).where(F.col("video_id").isNotNull())
    successes = F.sum(F.when(F.col("failed") == F.lit(False), 1).otherwise(0))
    return (a.groupBy("video_id")
            .agg(F.count_distinct("trace_id").alias("traces"),
                 F.count(F.lit(1)).alias("attempts"),
                 successes.cast("bigint").alias("successes"))
            .withColumn("redundant", F.greatest(F.col("successes") - 1, F.lit(0)).cast("bigint")))


def retry_depth_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Records published per day at each retry counter."""
    v = video_records(spark, tables)
    return (v.groupBy(utc_date("published_at").alias("published_date"), "retry_counter")
            .agg(F.count_distinct("record_offset").alias("records"),
                 F.count(F.lit(1)).alias("row_count")))


def extraction_failures_by_worker(spark: SparkSession, tables: str) -> DataFrame:
    """Each worker's daily attempts, failures (no outcome counts) and failure rate."""
    a = extraction_attempts(spark, tables)
    return (a.groupBy("worker", utc_date("attempted_at").alias("attempt_date"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum(F.when(failed_flag(), 1).otherwise(0)).cast("bigint").alias("failures"))
            .withColumn("failure_rate", F.col("failures") / F.col("attempts")))



def trace_retry_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """How each trace's extraction ended: 'succeeded' when an attempt
    succeeded, 'exhausted' when none did and a failure met the retry limit,
    'pending' otherwise; with its attempts, successes, highest counter, first
    and last attempt times and the video of its latest attempt."""
    a = extraction_attempts(spark, tables).where(F.col("trace_id").isNotNull())
    failed = failed_flag()
    agg = a.groupBy("trace_id").agg(
        F.max(F.struct("attempted_at", "attempt_id", "video_id")).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(~failed, 1).otherwise(0)).cast("bigint").alias("successes"),
        F.max("retry_counter").alias("max_counter"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.max(failed & (F.col("retry_counter") >= 3)).alias("hit_limit"),
    )
    outcome = (F.when(F.col("successes") > 0, F.lit("succeeded"))
               .when(F.col("hit_limit"), F.lit("exhausted")).otherwise(F.lit("pending")))
    return agg.select("trace_id", F.col("last.video_id").alias("video_id"), "attempts", "successes",
                      "max_counter", "first_attempt_at", "last_attempt_at", outcome.alias("outcome"))


def error_kind(error: str = "error"):
    """The error's class: the first line up to its first colon, trimmed."""
    return F.trim(F.substring_index(F.substring_index(F.col(error), "\n", 1), ":", 1))


def extraction_error_kinds(spark: SparkSession, tables: str) -> DataFrame:
    """Failed attempts per worker, day and error class, to tell decoding,
    transport, storage and time-out failures apart; a failure with no error
    text has a NULL class."""
    a = extraction_attempts(spark, tables).where(failed_flag())
    return (a.groupBy("worker", utc_date("attempted_at").alias("attempt_date"),
                      error_kind().alias("error_kind"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("trace_id").alias("traces")))

# Reference SQL (DuckDB) over the stored tables, used by the tests as an
# independent statement of what the jobs above return.
FRAMES_KEY_SQL = "'s3://scd-tfrecords/' || CAST(video_id AS VARCHAR) || '.tfrecord'"

ATTACH_FRAMES_KEY_SQL = f"""
SELECT record_offset, video_id, video_url, trace_id, {FRAMES_KEY_SQL} AS frames_s3_key, retry_counter
FROM video_records
"""

CONFORM_VIDEO_RECORDS_SQL = """
SELECT record_offset, video_id, video_url, trace_id, frames_s3_key,
       CAST(coalesce(retry_counter, 0) AS INTEGER) AS retry_counter,
       CASE WHEN video_id IS NULL THEN 'video_id' WHEN video_url IS NULL THEN 'video_url'
            WHEN trace_id IS NULL THEN 'trace_id' END AS invalid_field
FROM video_records
"""

REQUEUE_FAILED_SQL = """
SELECT attempt_id, trace_id, video_id, video_url, frames_s3_key, retry_counter + 1 AS retry_counter
FROM extraction_attempts WHERE coalesce(failed, true) AND retry_counter < 3
"""

FORWARD_SUCCEEDED_SQL = f"""
SELECT attempt_id, trace_id, video_id, video_url, {FRAMES_KEY_SQL} AS frames_s3_key, retry_counter
FROM extraction_attempts WHERE failed = false
"""

FRAME_EXTRACTION_SQL = f"""
SELECT attempt_id, trace_id, video_id, video_url,
       CASE WHEN coalesce(failed, true) THEN frames_s3_key ELSE {FRAMES_KEY_SQL} END AS frames_s3_key,
       CASE WHEN coalesce(failed, true) AND retry_counter < 3 THEN retry_counter + 1
            ELSE retry_counter END AS retry_counter,
       coalesce(failed, true) AS failed
FROM extraction_attempts
"""

EXPAND_RETRIES_SQL = f"""
WITH v AS (
  SELECT *, coalesce(((video_id % 5) + 5) % 5, 0) AS f, coalesce(retry_counter, 0) AS c
  FROM video_records
), a AS (
  SELECT v.*, CAST(i AS INTEGER) AS attempt
  FROM v, range(0, least(f, greatest(3 - c, 0)) + 1) t(i)
)
SELECT record_offset, attempt, attempt < f AS failed, video_id, video_url, trace_id,
       CASE WHEN attempt < f THEN frames_s3_key ELSE {FRAMES_KEY_SQL} END AS frames_s3_key,
       CAST(CASE WHEN attempt < f AND c + attempt < 3 THEN c + attempt + 1 ELSE c + attempt END
            AS INTEGER) AS retry_counter
FROM a
"""

RETRY_UNTIL_SETTLED_SQL = f"""
SELECT record_offset, attempt AS round, failed, video_id, video_url, trace_id, frames_s3_key,
       retry_counter
FROM ({EXPAND_RETRIES_SQL}) e
"""

FAN_OUT_PREDICTIONS_SQL = """
SELECT t.topic, CAST(video_id AS VARCHAR) AS msg_key, record_offset, video_id, video_url, trace_id,
       frames_s3_key, retry_counter
FROM video_records, (VALUES ('autotag'), ('scale_ai')) t(topic)
"""

EXHAUSTED_RETRIES_SQL = """
SELECT trace_id, arg_max_null(video_id, (attempted_at, attempt_id)) AS video_id, count(*) AS attempts,
       max(retry_counter) AS max_counter, arg_max_null(error, (attempted_at, attempt_id)) AS last_error
FROM extraction_attempts WHERE trace_id IS NOT NULL
GROUP BY trace_id
HAVING count(*) FILTER (WHERE failed = false) = 0
   AND count(*) FILTER (WHERE coalesce(failed, true) AND retry_counter >= 3) > 0
"""

REPEATED_EXTRACTIONS_SQL = """
SELECT video_id, count(DISTINCT trace_id) AS traces, count(*) AS attempts,
       count(*) FILTER (WHERE failed = false) AS successes,
       greatest(count(*) FILTER (WHERE failed = false) - 1, 0) AS redundant
FROM extraction_attempts WHERE video_id IS NOT NULL GROUP BY video_id
"""

RETRY_DEPTH_DAILY_SQL = """
SELECT CAST(timezone('UTC', published_at) AS DATE) AS published_date, retry_counter,
       count(DISTINCT record_offset) AS records, count(*) AS row_count
FROM video_records GROUP BY 1, 2
"""

EXTRACTION_FAILURES_BY_WORKER_SQL = """
SELECT worker, CAST(timezone('UTC', attempted_at) AS DATE) AS attempt_date, count(*) AS attempts,
       count(*) FILTER (WHERE coalesce(failed, true)) AS failures,
       count(*) FILTER (WHERE coalesce(failed, true)) / count(*) AS failure_rate
FROM extraction_attempts GROUP BY 1, 2
"""

MERGE_RETRIES_SQL = f"""
SELECT 'fresh' AS source, video_id, video_url, trace_id, frames_s3_key, retry_counter
FROM ({ACCEPTED_VIDEOS_SQL}) v
UNION ALL
SELECT 'requeued', video_id, video_url, trace_id, frames_s3_key, retry_counter
FROM ({REQUEUE_FAILED_SQL}) r
"""

TRACE_RETRY_OUTCOMES_SQL = """
SELECT trace_id, arg_max_null(video_id, (attempted_at, attempt_id)) AS video_id, count(*) AS attempts,
       count(*) FILTER (WHERE failed = false) AS successes, max(retry_counter) AS max_counter,
       min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at,
       CASE WHEN count(*) FILTER (WHERE failed = false) > 0 THEN 'succeeded'
            WHEN count(*) FILTER (WHERE coalesce(failed, true) AND retry_counter >= 3) > 0 THEN 'exhausted'
            ELSE 'pending' END AS outcome
FROM extraction_attempts WHERE trace_id IS NOT NULL GROUP BY trace_id
"""

EXTRACTION_ERROR_KINDS_SQL = """
SELECT worker, CAST(timezone('UTC', attempted_at) AS DATE) AS attempt_date,
       trim(split_part(split_part(error, chr(10), 1), ':', 1)) AS error_kind,
       count(*) AS failures, count(DISTINCT trace_id) AS traces
FROM extraction_attempts WHERE coalesce(failed, true) GROUP BY 1, 2, 3
"""

# The audits below carry the processing time, which no SQL can state; these
# statements give every other column and leave ``timestamp`` NULL.
AUDIT_EXTRACTION_SQL = """
SELECT trace_id, CAST(NULL AS TIMESTAMP) AS timestamp, 'extraction' AS stage,
       CAST(16 AS INTEGER) AS num_frames, 'memory' AS strategy
FROM video_records
"""

RETRY_AUDIT_TRAIL_SQL = f"""
SELECT e.record_offset, e.attempt, e.trace_id, CAST(NULL AS TIMESTAMP) AS timestamp, a.stage,
       CAST(a.num_frames AS INTEGER) AS num_frames, a.category,
       CAST(a.confidence AS INTEGER) AS confidence, a.strategy
FROM ({EXPAND_RETRIES_SQL}) e,
     (VALUES ('extraction', 16, NULL, NULL, 'memory'),
             ('prediction', NULL, 'commedy', 90, 'autotag'),
             ('prediction', NULL, 'commedy', 90, 'scaleai')) a(stage, num_frames, category, confidence, strategy)
"""
