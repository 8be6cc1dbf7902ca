"""Jobs that write topics and Avro files and return what was written, read back.

Each run writes under a fresh folder of the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.schemas import CATEGORY_AUDIT, EXTRACTION_AUDIT, VIDEO
from mediatag.session import new_work_dir
from mediatag.sources import topics
from mediatag.sources.avro import export_avro, import_avro
from mediatag.sources.tables import read_table, stream_table
from mediatag.streaming.runner import finish


def _export(spark: SparkSession, tables: str, table: str, record, name: str) -> DataFrame:
    path = f"{new_work_dir(spark, name)}/avro"
    export_avro(read_table(spark, tables, table), record, path)
    return import_avro(spark, record, path)


def export_avro_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Conforming topic records exported as Avro, read back."""
    return _export(spark, tables, "video_records", VIDEO, "export-avro-videos")


def export_avro_extraction_audits(spark: SparkSession, tables: str) -> DataFrame:
    """Conforming extraction audits exported as Avro, read back."""
    return _export(spark, tables, "extraction_audits", EXTRACTION_AUDIT, "export-avro-extraction-audits")


def export_avro_category_audits(spark: SparkSession, tables: str) -> DataFrame:
    """Conforming category audits exported as Avro, read back."""
    return _export(spark, tables, "category_audits", CATEGORY_AUDIT, "export-avro-category-audits")


def publish_keyed(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records appended to the extraction topic, keyed by decimal video id.

    The append is a stream with a checkpoint; it is started twice, and the
    second run adds nothing. The topic is returned as read back.
    """
    root = new_work_dir(spark, "publish-keyed")
    checkpoint = f"{root}/checkpoints/publish"
    for _ in range(2):
        videos = stream_table(spark, tables, "video_records")
        finish(topics.publish_keyed(videos, f"{root}/topics", topics.IMAGE_EXTRACTION,
                                    checkpoint=checkpoint))
    stored = topics.read_topic(spark, f"{root}/topics", topics.IMAGE_EXTRACTION)
    return stored.select(F.lit(topics.IMAGE_EXTRACTION).alias("topic"), "msg_key", *VIDEO.names)


def publish_unkeyed(spark: SparkSession, tables: str) -> DataFrame:
    """Extraction audits appended to the extraction-audit topic with no key."""
    root = new_work_dir(spark, "publish-unkeyed")
    audits = stream_table(spark, tables, "extraction_audits")
    finish(topics.publish_unkeyed(audits, EXTRACTION_AUDIT, f"{root}/topics",
                                  topics.EXTRACTION_AUDIT_TOPIC,
                                  checkpoint=f"{root}/checkpoints/publish"))
    stored = topics.read_topic(spark, f"{root}/topics", topics.EXTRACTION_AUDIT_TOPIC)
    return stored.select(F.lit(topics.EXTRACTION_AUDIT_TOPIC).alias("topic"), "msg_key",
                         *EXTRACTION_AUDIT.names)


# Reference SQL (DuckDB) over the stored tables, used by the tests as an
# independent statement of what the jobs above return.
EXPORT_AVRO_VIDEOS_SQL = """
SELECT video_id, video_url, trace_id, frames_s3_key, CAST(coalesce(retry_counter, 0) AS INTEGER) AS retry_counter
FROM video_records
WHERE video_id IS NOT NULL AND video_url IS NOT NULL AND trace_id IS NOT NULL
"""

EXPORT_AVRO_EXTRACTION_AUDITS_SQL = """
SELECT * FROM (
  SELECT trace_id, timestamp, coalesce(stage, 'extraction') AS stage,
         CAST(coalesce(num_frames, 0) AS INTEGER) AS num_frames, coalesce(strategy, 'memory') AS strategy
  FROM extraction_audits) d
WHERE trace_id IS NOT NULL AND timestamp IS NOT NULL
  AND stage IN ('extraction', 'prediction') AND strategy IN ('memory', 'legacy')
"""

EXPORT_AVRO_CATEGORY_AUDITS_SQL = """
SELECT * FROM (
  SELECT trace_id, timestamp, coalesce(stage, 'extraction') AS stage, category,
         CAST(coalesce(confidence, 0) AS INTEGER) AS confidence, coalesce(strategy, 'autotag') AS strategy
  FROM category_audits) d
WHERE trace_id IS NOT NULL AND timestamp IS NOT NULL
  AND stage IN ('extraction', 'prediction') AND strategy IN ('autotag', 'scaleai')
"""

PUBLISH_KEYED_SQL = """
SELECT 'image-extraction' AS topic, CAST(video_id AS VARCHAR) AS msg_key, video_id, video_url, trace_id,
       frames_s3_key, retry_counter
FROM video_records
"""

PUBLISH_UNKEYED_SQL = """
SELECT 'extraction-audit' AS topic, CAST(NULL AS VARCHAR) AS msg_key, trace_id, timestamp, stage,
       num_frames, strategy
FROM extraction_audits
"""
