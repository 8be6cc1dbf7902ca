"""Audits counted per hour while they arrive.

An hour's counts are final, and written, once the stream's clock is
``LATENESS`` past its end. The clock is the latest audit time read so far; where
no more audits come, ``close_hours`` moves it on. The state held is one number
per open hour and kind of audit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mediatag.session import ensure_dir
from mediatag.streaming.runner import Layout, read_written, write_stage

# Audits arrive up to three days late, and some are stamped hours ahead.
LATENESS = "4 days"
COUNTS = "hour timestamp, audit_type string, stage string, strategy string, audits long"
TICKS = "audit_count_ticks"


def hourly_counts(extraction: DataFrame, category: DataFrame, ticks: DataFrame,
                  lateness: str = LATENESS) -> DataFrame:
    """``hour, audit_type, stage, strategy, audits`` of two audit streams.

    Audits without a time belong to no hour. Those later than ``lateness`` come
    after their hour was written and are not counted.
    """
    events = [rows.select("timestamp", F.lit(kind).alias("audit_type"), "stage", "strategy")
              for kind, rows in (("extraction", extraction), ("category", category))]
    nothing = F.lit(None).cast("string")
    clock = ticks.select(F.col("at").alias("timestamp"), F.lit("").alias("audit_type"), nothing.alias("stage"),
                         nothing.alias("strategy"))
    # Ticks count as none. A filter on their type would be moved ahead of the clock and stop it.
    counts = events[0].union(events[1]).union(clock).withWatermark("timestamp", lateness).groupBy(
        F.window("timestamp", "1 hour"), "audit_type", "stage", "strategy").agg(
            F.count_if(F.col("audit_type") != "").alias("audits"))
    return counts.where("audits > 0").select(
        F.col("window.start").alias("hour"), "audit_type", "stage", "strategy", "audits")


def start_hourly_counts(extraction: DataFrame, category: DataFrame, layout: Layout,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append the counts of every hour that closes to the ``hourly_audit_counts`` table."""
    ensure_dir(extraction.sparkSession, layout.table(TICKS))
    ticks = extraction.sparkSession.readStream.schema("at timestamp").parquet(layout.table(TICKS))
    return write_stage(hourly_counts(extraction, category, ticks), layout.table("hourly_audit_counts"),
                       layout.checkpoint("hourly_audit_counts"), trigger, "hourly_audit_counts")


def close_hours(spark: SparkSession, layout: Layout, before: dt.datetime) -> None:
    """Let the next run write every hour that ended by the time ``before``."""
    at = F.lit(before) + F.expr(f"INTERVAL {LATENESS}")
    spark.range(1).select(at.alias("at")).write.mode("append").parquet(layout.table(TICKS))


def closed_hours(spark: SparkSession, layout: Layout) -> DataFrame:
    """The counts written so far."""
    return read_written(spark, layout.table("hourly_audit_counts"), COUNTS)
