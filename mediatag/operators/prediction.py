"""Audits, predictions and the fan-out of forwarded videos.

Each audit is also available as a struct expression, so a stage that produces
several audits per row (the extraction audit and both predictions) emits them
with one ``inline`` over a single scan instead of a union of three scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatag.functions import decimal_key

# What the built-in stages emit: an extraction audit says 16 frames with the
# 'memory' strategy; both stand-in predictors say 'commedy' (spelling as
# emitted) with confidence 90.
EXTRACTION_STAGE = "extraction"
PREDICTION_STAGE = "prediction"
NUM_FRAMES = 16
EXTRACTION_STRATEGY = "memory"
DEFAULT_CATEGORY = "commedy"
DEFAULT_CONFIDENCE = 90
AUTOTAG = "autotag"
SCALEAI = "scaleai"

# Topics the forwarded videos are copied to, one per predictor.
PREDICTION_ROUTES = ("autotag", "scale_ai")

TRAIL_COLUMNS = ["trace_id", "timestamp", "stage", "num_frames", "category", "confidence", "strategy"]


def processing_time() -> Column:
    """Processing time: one value per batch query or per micro-batch."""
    return F.current_timestamp()


def _clock(clock: Column | None) -> Column:
    return processing_time() if clock is None else clock.cast("timestamp")


def extraction_audit_values(trace_id: Column, clock: Column | None = None,
                            num_frames: int = NUM_FRAMES,
                            strategy: str = EXTRACTION_STRATEGY) -> dict[str, Column]:
    """Fields of an extraction audit, by name."""
    return {
        "trace_id": trace_id,
        "timestamp": _clock(clock),
        "stage": F.lit(EXTRACTION_STAGE),
        "num_frames": F.lit(num_frames).cast("int"),
        "strategy": F.lit(strategy),
    }


def category_audit_values(trace_id: Column, strategy: str, clock: Column | None = None,
                          category: Column | str | None = DEFAULT_CATEGORY,
                          confidence: Column | int | None = DEFAULT_CONFIDENCE) -> dict[str, Column]:
    """Fields of a category audit, by name."""
    cat = category if isinstance(category, Column) else F.lit(category)
    conf = confidence if isinstance(confidence, Column) else F.lit(confidence)
    return {
        "trace_id": trace_id,
        "timestamp": _clock(clock),
        "stage": F.lit(PREDICTION_STAGE),
        "category": cat.cast("string"),
        "confidence": conf.cast("int"),
        "strategy": F.lit(strategy),
    }


def _named(values: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in values.items()]


def audit_extraction(videos: DataFrame, clock: Column | None = None) -> DataFrame:
    """One extraction audit per forwarded row."""
    return videos.select(*_named(extraction_audit_values(F.col("trace_id"), clock)))


def predict_constant(videos: DataFrame, strategy: str, clock: Column | None = None,
                     category: str = DEFAULT_CATEGORY,
                     confidence: int = DEFAULT_CONFIDENCE) -> DataFrame:
    """A predictor that gives every video the same category and confidence."""
    return videos.select(*_named(category_audit_values(F.col("trace_id"), strategy, clock,
                                                       category, confidence)))


def predict_autotag(videos: DataFrame, clock: Column | None = None) -> DataFrame:
    return predict_constant(videos, AUTOTAG, clock)


def predict_scaleai(videos: DataFrame, clock: Column | None = None) -> DataFrame:
    return predict_constant(videos, SCALEAI, clock)


def merge_category_audits(*audits: DataFrame) -> DataFrame:
    """UNION ALL of the predictors' audits: duplicates kept, no winner picked."""
    return reduce(lambda a, b: a.unionByName(b), audits)


def fan_out_predictions(videos: DataFrame, routes: tuple[str, ...] = PREDICTION_ROUTES) -> DataFrame:
    """Every forwarded row once per prediction topic, keyed by decimal video id.

    The copy is unconditional: failed, keyless and invalid rows go too.
    """
    rest = [F.col(f"`{c}`") for c in videos.columns if c not in ("topic", "msg_key")]
    return videos.select(
        F.explode(F.array(*[F.lit(r) for r in routes])).alias("topic"),
        decimal_key("video_id").alias("msg_key"),
        *rest,
    )


TRAIL_TYPES = {"trace_id": "string", "timestamp": "timestamp", "stage": "string",
               "num_frames": "int", "category": "string", "confidence": "int",
               "strategy": "string"}


def trail_struct(values: dict[str, Column], audit_type: str) -> Column:
    """An audit as a row of the combined trail; fields it lacks are NULL."""
    cols = [F.lit(audit_type).alias("audit_type")]
    for name, kind in TRAIL_TYPES.items():
        cols.append((values[name] if name in values else F.lit(None)).cast(kind).alias(name))
    return F.struct(*cols)


def audit_fan_out(videos: DataFrame, clock: Column | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """All audits of each forwarded row, in one pass: the extraction audit and
    one prediction per predictor, as rows of the combined audit trail
    (``audit_type`` plus ``TRAIL_COLUMNS``). ``keep`` carries input columns."""
    trace = F.col("trace_id")
    audits = F.array(
        trail_struct(extraction_audit_values(trace, clock), "extraction"),
        trail_struct(category_audit_values(trace, AUTOTAG, clock), "category"),
        trail_struct(category_audit_values(trace, SCALEAI, clock), "category"),
    )
    return videos.select(*[F.col(c) for c in keep], F.inline(audits))
