"""The extraction stage as streams, and the tee that feeds its branches.

The stage runs once per attempt and writes its forwarded rows once, to a
file-sink table. Each branch (requeue, audit, prediction routing) is its own
query reading that table as a stream, with its own checkpoint. Values the
stage makes once, such as its time, are therefore the same in every branch,
and a branch can be restarted without running the stage again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mediatag.operators.extraction import RETRY_MAX, attach_frames_key, failed_flag, forward_attempts
from mediatag.operators.prediction import audit_extraction
from mediatag.operators.user_code import Extractor, extract_with
from mediatag.schemas import EXTRACTION_AUDIT
from mediatag.sources import topics
from mediatag.streaming.runner import AVAILABLE_NOW, Layout, write_stage


def read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stage's stored output as a stream (only committed files are seen)."""
    return spark.readStream.schema(schema).parquet(path)


def tee(spark: SparkSession, stage_path: str, schema: T.StructType,
        branches: dict[str, Callable[[DataFrame], StreamingQuery]]) -> list[StreamingQuery]:
    """Start one reader per branch over a stage's stored output."""
    return [start(read_stage(spark, stage_path, schema)) for start in branches.values()]


def forwarded_attempts(attempts: DataFrame, retry_max: int = RETRY_MAX) -> DataFrame:
    """One extraction pass: every attempt forwarded, with ``requeued`` telling
    which failures go back to the extraction topic."""
    requeued = failed_flag() & (F.col("retry_counter") < retry_max)
    return forward_attempts(attempts.withColumn("requeued", requeued), retry_max)


def start_frame_extraction(spark: SparkSession, attempts: DataFrame, layout: Layout,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """Run the stage over reported attempts and feed its three outputs.

    The stage query writes the forwarded rows once. After it has finished
    (``availableNow``) or while it runs (a continuous trigger), three branch
    queries read them: the requeued videos go back to the extraction topic,
    every forwarded row gets an extraction audit, and every forwarded row is
    copied to both prediction topics.
    """
    trigger = trigger or AVAILABLE_NOW
    stage = forwarded_attempts(attempts)
    stage_query = write_stage(stage, layout.forwarded, layout.checkpoint("frame_extraction"),
                              trigger, "frame_extraction")
    if "availableNow" in trigger:
        stage_query.awaitTermination()
    schema = stage.schema

    def requeue(rows: DataFrame) -> StreamingQuery:
        return start_requeue(rows, layout, trigger)

    def audit(rows: DataFrame) -> StreamingQuery:
        return topics.publish_unkeyed(audit_extraction(rows), EXTRACTION_AUDIT, layout.topics,
                                      topics.EXTRACTION_AUDIT_TOPIC, "extraction",
                                      layout.checkpoint("extraction_audit"), trigger)

    branches = tee(spark, layout.forwarded, schema, {"requeue": requeue, "audit": audit})
    forwarded = read_stage(spark, layout.forwarded, schema)
    return [stage_query, *branches, *start_routing(forwarded, layout, trigger)]


def start_requeue(forwarded: DataFrame, layout: Layout, trigger: dict | None = None) -> StreamingQuery:
    """Put failed videos that have retries left back on the extraction topic."""
    return topics.publish_keyed(forwarded.where("requeued"), layout.topics, topics.IMAGE_EXTRACTION,
                                "extraction", layout.checkpoint("requeue"), trigger)


def start_routing(forwarded: DataFrame, layout: Layout, trigger: dict | None = None) -> list[StreamingQuery]:
    """Copy every forwarded video to the topic of each predictor."""
    return [topics.publish_keyed(forwarded, layout.topics, topic, "extraction",
                                 layout.checkpoint(f"routing_{topic}"), trigger)
            for topic in (topics.AUTOTAG_TOPIC, topics.SCALE_AI_TOPIC)]


def start_extraction(videos: DataFrame, layout: Layout, trigger: dict | None = None,
                     extractor: Extractor | None = None) -> StreamingQuery:
    """Extract frames and write the forwarded records once to the forwarded table.

    A user's ``extractor`` is tried once a record, and every attempt is
    forwarded; ``start_requeue`` sends those that failed round again. Without
    an extractor every record succeeds and gets its frames key.
    """
    if extractor is None:
        forwarded = attach_frames_key(videos).withColumn("failed", F.lit(False))
    else:
        forwarded = forwarded_attempts(extract_with(videos, extractor, once=True))
    return write_stage(forwarded, layout.forwarded, layout.checkpoint("extraction"),
                       trigger, "extraction")
