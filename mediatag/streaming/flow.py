"""The whole dataflow, from queue messages to the stored audit tables.

Checkpointed queries, each with one writer:

1. ``request_intake``: accepted messages to the extraction topic, rejected ones
   with their reason to the quarantine.
2. ``extraction``: extraction-topic videos through the extractor, forwarded
   rows written once. With a user's extractor, ``requeue`` puts failed videos
   back on the extraction topic.
3. ``routing``: forwarded rows copied to the topic of each predictor, which
   outside consumers may read too (one query a topic).
4. ``extraction_audit_store``: one extraction audit per forwarded row.
5. ``category_audit_store``: each predictor over its topic's rows, merged into
   the category audit table.

With ``availableNow`` each layer is drained before the next starts, so a run
ends idle with every landed message processed. With a continuous trigger all
queries run side by side. Stopping at any point and starting again resumes
every query from its checkpoint: nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mediatag.operators.prediction import TRAIL_COLUMNS, TRAIL_TYPES, audit_extraction
from mediatag.operators.user_code import Extractor, Model
from mediatag.schemas import VIDEO
from mediatag.session import ensure_dir
from mediatag.sources import topics
from mediatag.sources.audit_store import read_audits, store_audits
from mediatag.streaming.extraction import start_extraction, start_requeue, start_routing
from mediatag.streaming.intake import start_request_intake
from mediatag.streaming.prediction import predict_topics
from mediatag.streaming.runner import AVAILABLE_NOW, Layout, finish

FORWARDED_COLUMNS = [*VIDEO.names, "failed", "requeued"]


def _requeued_videos(spark: SparkSession, layout: Layout) -> int:
    """How many videos extraction has put back on its topic so far."""
    path = topics.topic_path(layout.topics, topics.IMAGE_EXTRACTION, "extraction")
    ensure_dir(spark, path)
    return spark.read.schema(topics.topic_schema(VIDEO)).parquet(path).count()


def run_pipeline(spark: SparkSession, messages: DataFrame, layout: Layout,
                 trigger: dict | None = None, extractor: Extractor | None = None,
                 models: dict[str, Callable[[], Model]] | None = None) -> list[StreamingQuery]:
    """Start (or resume) the dataflow over a stream of queue messages.

    ``extractor`` and ``models`` (by strategy) are a user's code; without them
    every extraction succeeds and each predictor gives its fixed category. A
    video on which the extractor fails goes back to the extraction topic until
    it succeeds or has no retries left.
    Videos that other jobs put back on the extraction topic are extracted too.

    With the default ``availableNow`` trigger the call returns once every
    query has drained its input and stopped.
    """
    trigger = trigger or AVAILABLE_NOW
    drain = "availableNow" in trigger
    started: list[StreamingQuery] = []

    def layer(*qs):
        started.extend(qs)
        if drain:
            finish(*qs)

    ensure_dir(spark, layout.forwarded)
    layer(start_request_intake(messages, layout, trigger))

    fwd_schema = topics.topic_schema(VIDEO).add("failed", "boolean").add("requeued", "boolean")
    forwarded = spark.readStream.schema(fwd_schema).parquet(layout.forwarded).select(*FORWARDED_COLUMNS)
    before = None
    while before is None or _requeued_videos(spark, layout) > before:
        before = _requeued_videos(spark, layout)
        videos = topics.read_topic(spark, layout.topics, topics.IMAGE_EXTRACTION, streaming=True)
        layer(start_extraction(videos.select(*VIDEO.names), layout, trigger, extractor))
        if extractor:
            layer(start_requeue(forwarded, layout, trigger))
        if not (extractor and drain):
            break  # without retries there is one pass, and running queries feed each other
    layer(*start_routing(forwarded, layout, trigger),
          store_audits(audit_extraction(forwarded), layout.extraction_audits,
                       layout.checkpoint("extraction_audit_store"), trigger, "extraction_audit_store"))

    layer(store_audits(predict_topics(spark, layout, models), layout.category_audits,
                       layout.checkpoint("category_audit_store"), trigger, "category_audit_store"))
    return started


def stored_audit_trail(spark: SparkSession, layout: Layout) -> DataFrame:
    """Both stored audit tables as one, tagged with ``audit_type``."""
    def trail(path, present, audit_type):
        stored = read_audits(spark, path, present)
        return stored.select(F.lit(audit_type).alias("audit_type"),
                             *[(F.col(n) if n in present else F.lit(None)).cast(TRAIL_TYPES[n]).alias(n)
                               for n in TRAIL_COLUMNS])

    return trail(layout.extraction_audits,
                 ["trace_id", "timestamp", "stage", "num_frames", "strategy"], "extraction") \
        .unionByName(trail(layout.category_audits,
                           ["trace_id", "timestamp", "stage", "category", "confidence", "strategy"],
                           "category"))
