"""Record contracts of the dataflow.

One field list per record drives everything derived from it: the Spark struct,
the defaults and required fields applied by ``operators.conform``, the enum
domains, and the Avro schema written with exported files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

# Enum symbols, in declared order.
STAGES = ("extraction", "prediction")
EXTRACTION_STRATEGIES = ("memory", "legacy")
PREDICTION_STRATEGIES = ("autotag", "scaleai")

AVRO_NAMESPACE = "com.avro"


@dataclass(frozen=True)
class Field:
    """One record field.

    A field is required when it has no default and is not optional. An enum
    field carries its symbols and is checked against them exactly.
    """

    name: str
    kind: str  # "long", "int", "string", "timestamp" or "enum"
    required: bool = False
    default: object = None
    symbols: tuple[str, ...] | None = None
    enum_name: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return {
            "long": T.LongType(),
            "int": T.IntegerType(),
            "string": T.StringType(),
            "enum": T.StringType(),
            "timestamp": T.TimestampType(),
        }[self.kind]

    @property
    def has_default(self) -> bool:
        return self.default is not None

    def avro_type(self):
        if self.kind == "enum":
            base = {"type": "enum", "name": self.enum_name, "symbols": list(self.symbols)}
        elif self.kind == "timestamp":
            base = {"type": "long", "logicalType": "timestamp-micros"}
        else:
            base = self.kind
        if not self.required and not self.has_default:
            return ["null", base]
        return base


@dataclass(frozen=True)
class Record:
    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    def avro_schema(self, only: list[str] | None = None) -> str:
        """The Avro schema as JSON text; ``only`` keeps a subset of fields, as
        in files written before later fields were added."""
        out = []
        for f in self.fields:
            if only is not None and f.name not in only:
                continue
            entry = {"name": f.name, "type": f.avro_type()}
            if f.has_default:
                entry["default"] = f.default
            elif not f.required:
                entry["default"] = None
            out.append(entry)
        return json.dumps({"type": "record", "name": self.name,
                           "namespace": AVRO_NAMESPACE, "fields": out})


VIDEO = Record("VideoModel", (
    Field("video_id", "long", required=True),
    Field("video_url", "string", required=True),
    Field("trace_id", "string", required=True),
    Field("frames_s3_key", "string"),
    Field("retry_counter", "int", default=0),
))

EXTRACTION_AUDIT = Record("ExtractionAudit", (
    Field("trace_id", "string", required=True),
    Field("timestamp", "timestamp", required=True),
    Field("stage", "enum", default="extraction", symbols=STAGES, enum_name="Stages"),
    Field("num_frames", "int", default=0),
    Field("strategy", "enum", default="memory", symbols=EXTRACTION_STRATEGIES,
          enum_name="ExtractionStrategy"),
))

CATEGORY_AUDIT = Record("CategoryTagAudit", (
    Field("trace_id", "string", required=True),
    Field("timestamp", "timestamp", required=True),
    Field("stage", "enum", default="extraction", symbols=STAGES, enum_name="Stages"),
    Field("category", "string"),
    Field("confidence", "int", default=0),
    Field("strategy", "enum", default="autotag", symbols=PREDICTION_STRATEGIES,
          enum_name="PredictionStrategy"),
))

RECORDS = {"video": VIDEO, "extraction_audit": EXTRACTION_AUDIT, "category_audit": CATEGORY_AUDIT}

# Declared schemas of the stored tables, used for every streaming read so that
# no schema is ever inferred from the files.
QUEUE_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("receive_count", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

VIDEO_RECORDS = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    *VIDEO.struct.fields,
])

EXTRACTION_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("worker", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("video_id", T.LongType()),
    T.StructField("video_url", T.StringType()),
    T.StructField("frames_s3_key", T.StringType()),
    T.StructField("retry_counter", T.IntegerType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

TABLE_SCHEMAS = {
    "queue_messages": QUEUE_MESSAGES,
    "video_records": VIDEO_RECORDS,
    "extraction_attempts": EXTRACTION_ATTEMPTS,
    "extraction_audits": EXTRACTION_AUDIT.struct,
    "category_audits": CATEGORY_AUDIT.struct,
}

# The request body keeps two keys; the extra column receives the raw text of a
# body that is not one well-formed JSON object of these types.
CORRUPT_COLUMN = "_corrupt_record"
REQUEST_BODY = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("video_url", T.StringType()),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# Columns of the combined audit trail: both audit kinds in one table.
AUDIT_TRAIL_COLUMNS = ["trace_id", "timestamp", "stage", "num_frames", "category",
                       "confidence", "strategy"]
