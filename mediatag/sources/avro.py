"""Bulk export and import of records as Avro files.

Files are written under the record's declared schema (``Record.avro_schema``),
so a reader holding only that schema decodes them. A record is conformed
before it is written: rows that break the contract would fail the write (an
unknown enum symbol, a NULL in a required field), so they are left out, and
NULLs take the declared defaults. On import the full schema is given to the
reader, so files written before later fields existed come back with those
fields' defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediatag.operators.conform import conform, valid_rows
from mediatag.schemas import Record

# Spark's Avro source, by short name and by class name (the class name works
# when the short name is not registered).
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")
_resolved: dict[str, str] = {}


def avro_format(spark: SparkSession) -> str:
    """The first Avro source name this installation resolves.

    Resolving a source happens before any path is looked at, so loading a
    path that does not exist tells a missing source from a present one.
    """
    if "fmt" not in _resolved:
        for fmt in AVRO_FORMATS:
            try:
                spark.read.format(fmt).schema("x int").load("/mediatag-avro-source-probe").schema
            except Exception as e:
                message = str(e)
                if "Failed to find data source" in message or "DATA_SOURCE_NOT_FOUND" in message:
                    continue
            _resolved["fmt"] = fmt
            break
        else:
            raise RuntimeError("no Avro data source is available in this Spark installation")
    return _resolved["fmt"]


def exportable(df: DataFrame, record: Record) -> DataFrame:
    """The rows of ``df`` that conform to the record, with defaults applied,
    as exactly the record's fields."""
    return valid_rows(conform(df, record)).select(*record.names)


def export_avro(df: DataFrame, record: Record, path: str, mode: str = "append",
                only: list[str] | None = None) -> None:
    """Write conforming rows as Avro under the record's declared schema.

    ``only`` writes a subset of the fields under the matching older schema.
    """
    rows = exportable(df, record)
    if only is not None:
        rows = rows.select(*only)
    (rows.write.mode(mode).format(avro_format(df.sparkSession))
     .option("avroSchema", record.avro_schema(only)).save(path))


def import_avro(spark: SparkSession, record: Record, path: str) -> DataFrame:
    """Typed records from Avro files, read with the full declared schema."""
    return (spark.read.format(avro_format(spark))
            .option("avroSchema", record.avro_schema()).load(path)
            .select(*record.names))
