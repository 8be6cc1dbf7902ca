"""Starting and finishing checkpointed streaming queries.

Every query of the dataflow has its own name and checkpoint folder under one
run root, so a restart resumes each query where it stopped. ``AVAILABLE_NOW``
works off everything that has arrived and stops (backfills, tests, scheduled
runs); ``continuous(seconds)`` keeps a query running on a fixed interval.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mediatag.session import COMPRESSION

AVAILABLE_NOW = {"availableNow": True}

# Spark drops rows older than a stream's watermark. Where no row is too old to
# matter, the watermark trails the stream's clock by a fixed, long time instead.
TRAIL_DAYS = 14_600
TRAIL = f"{TRAIL_DAYS} days"
TRAIL_MS = TRAIL_DAYS * 86_400_000


def continuous(seconds: int = 10) -> dict:
    """A trigger that starts a micro-batch every ``seconds``."""
    return {"processingTime": f"{seconds} seconds"}


@dataclass(frozen=True)
class Layout:
    """Folders of one deployment of the dataflow under a shared root."""

    root: str

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def forwarded(self) -> str:
        return f"{self.root}/tables/forwarded"

    @property
    def extraction_audits(self) -> str:
        return f"{self.root}/tables/extraction_audits"

    @property
    def category_audits(self) -> str:
        return f"{self.root}/tables/category_audits"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def write_stage(stage: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                query_name: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Write a stream to a Parquet table once, through the exactly-once file sink."""
    writer = (stage.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("compression", COMPRESSION))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start(path)


def read_written(spark, path: str, schema) -> DataFrame:
    """A table a stream wrote, read with its known schema, so a run that
    wrote no file yet gives an empty table instead of a schema error."""
    return spark.read.schema(schema).parquet(path)


def finish(*queries: StreamingQuery | None) -> None:
    """Wait for ``availableNow`` queries to drain their input and stop; the
    first failure is raised."""
    for q in queries:
        if q is not None:
            q.awaitTermination()
    for q in queries:
        if q is not None and q.exception() is not None:
            raise q.exception()


def stop(*queries: StreamingQuery | None) -> None:
    """Stop running queries (each resumes from its checkpoint on restart)."""
    for q in queries:
        if q is not None and q.isActive:
            q.stop()
