"""Request intake as a stream: queue messages to video records.

One query reads the messages, parses each body once and writes every message to
one table: accepted requests as keyed video records, which readers of the
extraction topic receive, and rejected messages with their reason, which make up
the quarantine. The two lie in partitions of their own, so neither reader scans
the other's files, and one checkpoint covers both: no message is lost or counted
on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mediatag.functions import decimal_key, trace_id_of
from mediatag.operators.ingest import MESSAGE_COLUMNS, annotate_requests
from mediatag.schemas import QUEUE_MESSAGES, VIDEO
from mediatag.session import ensure_dir
from mediatag.sources import topics
from mediatag.streaming.runner import Layout, write_stage

INTAKE_EXTRA = ("message_id", "received_at")
# Message columns that only the quarantine keeps.
REJECTED_ONLY = [c for c in (*MESSAGE_COLUMNS, "reason") if c not in INTAKE_EXTRA]


def sorted_requests(messages: DataFrame) -> DataFrame:
    """Every message with ``accepted``, as a video record or with its reason.

    Columns of the other kind are NULL.
    """
    read = annotate_requests(messages).withColumn("accepted", F.col("reason").isNull())
    video = {"msg_key": decimal_key("video_id"), "video_id": F.col("video_id"), "video_url": F.col("video_url"),
             "trace_id": trace_id_of("message_id"), "frames_s3_key": F.lit(None).cast("string"),
             "retry_counter": F.lit(0)}
    return read.select(
        *[F.when(F.col("accepted"), value).alias(name) for name, value in video.items()], *INTAKE_EXTRA,
        *[F.when(~F.col("accepted"), F.col(name)).alias(name) for name in REJECTED_ONLY], "accepted")


def start_request_intake(messages: DataFrame, layout: Layout, trigger: dict | None = None) -> StreamingQuery:
    """Start the intake query over a stream of messages."""
    return write_stage(sorted_requests(messages), topics.topic_path(
        layout.topics, topics.IMAGE_EXTRACTION, topics.INTAKE), layout.checkpoint("request_intake"), trigger,
        "request_intake", partition_by=(topics.ACCEPTED,))


def accepted_videos(spark: SparkSession, layout: Layout) -> DataFrame:
    """The video records that the intake has put on the extraction topic."""
    extra = T.StructType([QUEUE_MESSAGES[name] for name in INTAKE_EXTRA])
    return topics.read_producer(spark, layout.topics, topics.IMAGE_EXTRACTION, topics.INTAKE,
                                topics.topic_schema(VIDEO, extra))


def quarantined_messages(spark: SparkSession, layout: Layout) -> DataFrame:
    """The messages that the intake has rejected, each with its reason."""
    path = topics.topic_path(layout.topics, topics.IMAGE_EXTRACTION, topics.INTAKE)
    ensure_dir(spark, path)
    schema = T.StructType([*QUEUE_MESSAGES.fields, T.StructField("reason", T.StringType()),
                           T.StructField(topics.ACCEPTED, T.BooleanType())])
    return spark.read.schema(schema).parquet(path).where(~F.col(topics.ACCEPTED)).drop(topics.ACCEPTED)


# How long a message id is remembered: redeliveries arrive within days.
REDELIVERY_WINDOW = "4 days"


def dedupe_redeliveries(messages: DataFrame, window: str = REDELIVERY_WINDOW) -> DataFrame:
    """A stream of messages with redeliveries and copies dropped.

    Each message id is remembered for ``window`` from when the stream read it,
    which bounds the state. The clock is that of the stream, not the arrival
    time in the message, so a new message is kept however late it comes.
    """
    return (messages.withColumn("_seen_at", F.current_timestamp())
            .withWatermark("_seen_at", window)
            .dropDuplicatesWithinWatermark(["message_id"]).drop("_seen_at"))
