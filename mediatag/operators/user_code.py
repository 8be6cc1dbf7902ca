"""Running user code where the dataflow has placeholders.

``extract_with`` runs a user's frame-extraction function on every video with
the bounded retry rule: an exception marks that attempt failed, the record is
tried again while its counter is below ``retry_max``, and the job goes on.
``predict_with`` runs a user's category model over batches of videos.

Both run in Python workers over Arrow batches. Only the columns the user
code needs cross into Python; everything else stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediatag.functions.keys import FRAMES_BUCKET, FRAMES_SUFFIX
from mediatag.operators.extraction import RETRY_MAX
from mediatag.operators.prediction import category_audit_values
from mediatag.schemas import VIDEO

# fn(record, frames_key) writes the frames of one video; it raises on failure.
# The record holds the video fields as the worker sees them (the counter is
# the one before this attempt) and ``attempt``, counted from 0.
Extractor = Callable[[dict, str], None]
# model(videos) -> (category, confidence), one pair per row of the batch.
Model = Callable[[pd.DataFrame], tuple[pd.Series, pd.Series]]


def _frames_key(video_id, bucket: str) -> str | None:
    if video_id is None:
        return None
    return f"s3://{bucket}/{video_id}{FRAMES_SUFFIX}"


def extract_with(videos: DataFrame, fn: Extractor, retry_max: int = RETRY_MAX,
                 bucket: str = FRAMES_BUCKET, once: bool = False) -> DataFrame:
    """Every extraction attempt made on every video: the input columns plus
    ``attempt``, ``failed`` and ``error``, with ``retry_counter`` as it was
    before the attempt. A record with ``c`` as its counter (NULL as 0) is
    tried until an attempt succeeds or a failure finds ``c + attempt`` at the
    limit. With ``once`` each record is tried once, and trying it again is left to
    the caller. The function must be idempotent: a lost task runs its rows again.
    """
    kept = [f for f in videos.schema.fields if f.name != "retry_counter"]
    added = [("retry_counter", T.IntegerType(), pa.int32()), ("attempt", T.IntegerType(), pa.int32()),
             ("failed", T.BooleanType(), pa.bool_()), ("error", T.StringType(), pa.string())]
    out_schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind, _ in added)])

    def attempts(rec: dict) -> Iterator[dict]:
        first = rec.get("retry_counter") or 0
        key = _frames_key(rec.get("video_id"), bucket)
        for attempt in range(1 if once else max(1, retry_max - first + 1)):
            seen = dict(rec, retry_counter=first + attempt, attempt=attempt)
            try:
                fn(seen, key)
            except Exception as e:
                yield dict(seen, failed=True, error=str(e))
            else:
                yield dict(seen, failed=False, error=None)
                return

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow = pa.schema([*(batch.schema.field(f.name) for f in kept),
                               *((name, kind) for name, _, kind in added)])
            rows = [row for rec in batch.to_pylist() for row in attempts(rec)]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return videos.mapInArrow(run, out_schema)


def _exact(batch: pa.Array) -> pd.DataFrame:
    """A batch as pandas columns in which integers stay integers beside NULLs."""
    exact = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}
    return pa.Table.from_struct_array(batch).to_pandas(types_mapper=exact.get)


def model_udf(load_model: Callable[[], Model], columns: list[str]):
    """An iterator Arrow UDF that loads the model once per task and returns
    ``struct<category string, confidence int>`` for each row."""
    result = T.StructType([T.StructField("category", T.StringType()),
                           T.StructField("confidence", T.IntegerType())])

    @F.arrow_udf(result)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            category, confidence = model(_exact(batch)[columns])
            yield pa.StructArray.from_arrays(
                [pa.array(category, pa.string(), from_pandas=True),
                 pa.array(confidence, pa.int32(), from_pandas=True)], ["category", "confidence"])

    return predict


def predict_with(videos: DataFrame, load_model: Callable[[], Model], strategy: str,
                 clock: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """One category audit per video from a user's model."""
    columns = columns or VIDEO.names
    predicted = videos.withColumn("_p", model_udf(load_model, columns)(F.struct(*columns)))
    values = category_audit_values(F.col("trace_id"), strategy, clock,
                                   F.col("_p.category"), F.col("_p.confidence"))
    return predicted.select(*[c.alias(n) for n, c in values.items()])
