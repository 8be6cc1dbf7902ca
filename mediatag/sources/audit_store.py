"""The queryable audit store: audits appended to Parquet tables partitioned by
their UTC date.

Rows are stored as they arrive, with no validation, trimming or case change.
Late rows land in the partition of their own timestamp; a row with no
timestamp lands in the NULL-date partition. The stream's checkpoint makes a
restart neither lose nor repeat rows, and queries on a date range read only
that range's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mediatag.functions import utc_date
from mediatag.schemas import CATEGORY_AUDIT, EXTRACTION_AUDIT
from mediatag.session import COMPRESSION

AUDIT_DATE = "audit_date"


def with_audit_date(audits: DataFrame) -> DataFrame:
    return audits.withColumn(AUDIT_DATE, utc_date("timestamp"))


def store_audits(audits: DataFrame, path: str, checkpoint: str | None = None,
                 trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery | None:
    """Append audits to the store at ``path``, partitioned by ``audit_date``."""
    rows = with_audit_date(audits)
    if rows.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming audit store needs a checkpoint folder")
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .partitionBy(AUDIT_DATE).option("checkpointLocation", checkpoint)
                  .option("compression", COMPRESSION))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.trigger(**(trigger or {"availableNow": True})).start(path)
    rows.write.mode("append").partitionBy(AUDIT_DATE).parquet(path, compression=COMPRESSION)
    return None


def save_extraction_audits(audits: DataFrame, path: str, checkpoint: str | None = None,
                           trigger: dict | None = None) -> StreamingQuery | None:
    return store_audits(audits, path, checkpoint, trigger, "extraction_audit_store")


def save_category_audits(audits: DataFrame, path: str, checkpoint: str | None = None,
                         trigger: dict | None = None) -> StreamingQuery | None:
    return store_audits(audits, path, checkpoint, trigger, "category_audit_store")


def read_audits(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The stored audits, with ``audit_date`` last."""
    return spark.read.schema(_schema(columns)).parquet(path).select(*columns, AUDIT_DATE)


def _schema(columns: list[str]) -> T.StructType:
    types = {f.name: f.dataType for r in (EXTRACTION_AUDIT, CATEGORY_AUDIT) for f in r.struct.fields}
    return T.StructType([T.StructField(c, types[c]) for c in columns]
                        + [T.StructField(AUDIT_DATE, T.DateType())])
