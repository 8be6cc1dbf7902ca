"""Topics stored as folders of Parquet files.

A topic is an append-only folder ``{root}/{topic}``. Each producer appends to
its own sub-folder ``{root}/{topic}/producer={name}``, because a streaming file
sink must be the only writer of its folder; readers of the topic take the
union of its producers. A streaming producer writes through the file sink, so
its checkpoint makes every append exactly-once and readers only see committed
files; a batch producer appends with ``mode('append')``.

Records carry their message key as ``msg_key`` (the decimal video id on video
topics, NULL on audit topics) and the record fields as columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mediatag.functions import decimal_key
from mediatag.schemas import CATEGORY_AUDIT, EXTRACTION_AUDIT, VIDEO, Record
from mediatag.session import COMPRESSION, ensure_dir

TOPIC_FORMAT = "parquet"

# The dataflow's topics and the record each carries.
IMAGE_EXTRACTION = "image-extraction"
AUTOTAG_TOPIC = "autotag"
SCALE_AI_TOPIC = "scale_ai"
EXTRACTION_AUDIT_TOPIC = "extraction-audit"
CATEGORY_AUDIT_TOPIC = "category-audit"

TOPIC_RECORDS = {
    IMAGE_EXTRACTION: VIDEO,
    AUTOTAG_TOPIC: VIDEO,
    SCALE_AI_TOPIC: VIDEO,
    EXTRACTION_AUDIT_TOPIC: EXTRACTION_AUDIT,
    CATEGORY_AUDIT_TOPIC: CATEGORY_AUDIT,
}

# Who may write to each topic. A stream over a topic has one source for each of
# them from its first start, so it can restart whichever writes next. A topic
# not listed here has backfills only.
BACKFILL = "backfill"
INTAKE = "intake"
# The intake stores the messages it rejects beside its records, under ``accepted=false``.
ACCEPTED = "accepted"
PRODUCERS = {
    IMAGE_EXTRACTION: (INTAKE, "extraction", BACKFILL),
    AUTOTAG_TOPIC: ("extraction", BACKFILL),
    SCALE_AI_TOPIC: ("extraction", BACKFILL),
    EXTRACTION_AUDIT_TOPIC: ("extraction", BACKFILL),
    CATEGORY_AUDIT_TOPIC: ("autotag", "scaleai", "merged", BACKFILL),
}


def producers_of(topic: str) -> tuple[str, ...]:
    return PRODUCERS.get(topic, (BACKFILL,))


def topic_path(root: str, topic: str, producer: str | None = None) -> str:
    if producer is not None and producer not in producers_of(topic):
        raise ValueError(f"{producer!r} is not among the producers of {topic!r}: {producers_of(topic)}")
    base = f"{root.rstrip('/')}/{topic}"
    return base if producer is None else f"{base}/producer={producer}"


def topic_schema(record: Record, extra: T.StructType | None = None) -> T.StructType:
    fields = [T.StructField("msg_key", T.StringType())] + list(record.struct.fields)
    if extra is not None:
        fields += list(extra.fields)
    return T.StructType(fields)


def keyed(videos: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Video records keyed by their decimal id, as a video topic stores them."""
    return videos.select(decimal_key("video_id").alias("msg_key"),
                         *[F.col(c) for c in VIDEO.names], *[F.col(c) for c in extra])


def unkeyed(records: DataFrame, record: Record, extra: tuple[str, ...] = ()) -> DataFrame:
    """Records with no message key, as audit topics store them."""
    return records.select(F.lit(None).cast("string").alias("msg_key"),
                          *[F.col(c) for c in record.names], *[F.col(c) for c in extra])


def append(records: DataFrame, root: str, topic: str, producer: str,
           checkpoint: str | None = None, trigger: dict | None = None,
           query_name: str | None = None) -> StreamingQuery | None:
    """Append records to a topic. A stream needs a checkpoint and returns its
    running query; a batch append returns None once written."""
    path = topic_path(root, topic, producer)
    if records.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming append needs a checkpoint folder")
        writer = (records.writeStream.format(TOPIC_FORMAT).outputMode("append")
                  .option("checkpointLocation", checkpoint).option("compression", COMPRESSION))
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start(path)
    records.write.mode("append").format(TOPIC_FORMAT).option("compression", COMPRESSION).save(path)
    return None


def publish_keyed(videos: DataFrame, root: str, topic: str = IMAGE_EXTRACTION,
                  producer: str = BACKFILL, checkpoint: str | None = None,
                  trigger: dict | None = None, extra: tuple[str, ...] = ()) -> StreamingQuery | None:
    """Append video records to a topic under the key ``str(video_id)``."""
    return append(keyed(videos, extra), root, topic, producer, checkpoint, trigger)


def publish_unkeyed(records: DataFrame, record: Record, root: str, topic: str,
                    producer: str = BACKFILL, checkpoint: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery | None:
    """Append records to a topic with no message key."""
    return append(unkeyed(records, record), root, topic, producer, checkpoint, trigger)


def read_producer(spark: SparkSession, root: str, topic: str, producer: str,
                  schema: T.StructType | None = None, streaming: bool = False) -> DataFrame:
    """The records that one producer has put on a topic."""
    schema = schema or topic_schema(TOPIC_RECORDS[topic])
    path = topic_path(root, topic, producer)
    ensure_dir(spark, path)
    reader = (spark.readStream if streaming else spark.read).format(TOPIC_FORMAT)
    if producer != INTAKE:
        return reader.schema(schema).load(path)
    stored = T.StructType([*schema.fields, T.StructField(ACCEPTED, T.BooleanType())])
    # Records published without the mark are accepted ones.
    return reader.schema(stored).load(path).where(F.coalesce(ACCEPTED, F.lit(True))).drop(ACCEPTED)


def read_topic(spark: SparkSession, root: str, topic: str, streaming: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Every record of a topic, as a batch backfill or as a stream.

    A stream reads all producers of the topic, those that write later included.
    """
    return reduce(DataFrame.unionByName, [read_producer(spark, root, topic, producer, schema, streaming)
                                          for producer in producers_of(topic)])
