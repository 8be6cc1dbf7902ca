"""Applying a record contract to a whole table.

NULLs (and missing columns) take the field defaults first; then each row is
checked in field order, and ``invalid_field`` names the first field that is
required but NULL, or outside its enum domain. Domain checks are exact: case
and white space count. One pass over the input produces both outputs, which a
writer can store apart with ``write_split``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediatag.schemas import Record
from mediatag.session import new_work_dir

INVALID_FIELD = "invalid_field"


def _field_value(df: DataFrame, field) -> Column:
    if field.name in df.columns:
        value = F.col(field.name)
        if dict(df.dtypes)[field.name] != field.spark_type.simpleString():
            value = value.try_cast(field.spark_type)
    else:
        value = F.lit(None).cast(field.spark_type)
    if field.has_default:
        value = F.coalesce(value, F.lit(field.default).cast(field.spark_type))
    return value


def conform(df: DataFrame, record: Record, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep``, the record's fields after defaults, and ``invalid_field``."""
    values = {f.name: _field_value(df, f) for f in record.fields}
    reason = None
    for f in record.fields:
        bad = None
        if f.required:
            bad = values[f.name].isNull()
        if f.symbols is not None:
            outside = ~values[f.name].isin(*f.symbols)
            # With a default the value is never NULL here; without one, NULL is
            # only a break when the field is required.
            outside = F.coalesce(outside, F.lit(False))
            bad = outside if bad is None else (bad | outside)
        if bad is None:
            continue
        reason = (F.when(bad, F.lit(f.name)) if reason is None
                  else reason.when(bad, F.lit(f.name)))
    if reason is None:
        reason = F.lit(None).cast("string")
    return df.select(*[F.col(c) for c in keep],
                     *[v.alias(n) for n, v in values.items()],
                     reason.alias(INVALID_FIELD))


def valid_rows(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col(INVALID_FIELD).isNull())


def invalid_rows(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col(INVALID_FIELD).isNotNull())


def conform_records(df: DataFrame, record: Record,
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The contract applied to ``df``, as ``(valid, invalid)``."""
    conformed = conform(df, record, keep)
    return valid_rows(conformed), invalid_rows(conformed)


VALID_PART = "valid"
INVALID_PART = "invalid"


def write_split(conformed: DataFrame, path: str, mode: str = "append") -> None:
    """Store valid and invalid rows apart in one pass: ``{path}/valid`` and
    ``{path}/invalid`` are the two outputs (the partitions ``is_valid=true``
    and ``is_valid=false`` of one Parquet table)."""
    (conformed.withColumn("is_valid", F.col(INVALID_FIELD).isNull())
     .write.mode(mode).partitionBy("is_valid").parquet(path))


def read_split(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """The two outputs of ``write_split``, as ``(valid, invalid)``."""
    stored_schema = T.StructType([*schema.fields, T.StructField("is_valid", T.BooleanType())])
    stored = spark.read.schema(stored_schema).parquet(path)
    return (stored.where(F.col("is_valid")).drop("is_valid"),
            stored.where(~F.col("is_valid")).drop("is_valid"))


def store_split(spark: SparkSession, conformed: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Store conformed rows as the valid and invalid outputs (one pass) in the
    new folder ``out``, by default one under the shared root, and return both,
    read back, as one table."""
    path = out or f"{new_work_dir(spark, name)}/conformed"
    write_split(conformed, path, "errorifexists")
    valid, invalid = read_split(spark, path, conformed.schema)
    return valid.unionByName(invalid)
