"""Forwarded videos that a predictor has not tagged in time, reported live.

Extraction attempts and category audits are read as one stream. Traces are kept in
a fixed number of groups, as calling Python for each trace would take most of the time.
The clock is the latest attempt read so far; audits do not move it, as some are
stamped by clocks that run ahead. An hour after a trace was first forwarded, its
group's timer looks for the audits of that hour and reports each predictor without
one. What has been decided is remembered for a month, so nothing is reported twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from mediatag.operators.prediction import AUTOTAG, SCALEAI
from mediatag.session import ensure_dir
from mediatag.streaming.runner import TRAIL, TRAIL_MS, Layout, read_written, write_stage

ALLOWED_MICROS = 3_600_000_000
REMEMBERED_DAYS = 30
DAY_MS = 86_400_000
# More groups take more time to call; fewer make each change of state larger.
GROUPS = 2048
STRATEGIES = (AUTOTAG, SCALEAI)
EVENT = ("trace_id", "strategy", "at", "attempt_id", "video_id")
REPORT = "trace_id string, strategy string, video_id bigint, forwarded_at timestamp"


def _judge(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a group's events and report the missing predictors of each trace whose hour is over.

    ``waiting`` has the first attempt, the audits and the last day of each trace still
    open, ``decided`` the last day of the others.
    """
    if key[0] is None:
        return  # ticks only move the clock
    waiting, decided = json.loads(state.get[0]) if state.exists else ({}, {})
    now = state.getCurrentWatermarkMs() + TRAIL_MS
    today = now // DAY_MS
    for rows in arrived:
        for trace, strategy, *event in zip(*(rows[c].tolist() for c in EVENT), strict=True):
            if trace in decided:
                decided[trace] = today
                continue
            seen = waiting.setdefault(trace, [None, [], today])
            seen[2] = max(seen[2], today, event[0] // (DAY_MS * 1000))
            if strategy:
                seen[1].append([strategy, event[0]])
            elif seen[0] is None or event[:2] < seen[0][:2]:
                seen[0] = event
    late: list[tuple] = []
    for trace, (first, audits, _) in list(waiting.items()):
        if first and now * 1000 >= first[0] + ALLOWED_MICROS:
            in_time = {strategy for strategy, at in audits if first[0] <= at <= first[0] + ALLOWED_MICROS}
            late += [(trace, s, first[2], first[0]) for s in STRATEGIES if s not in in_time]
            del waiting[trace]
            decided[trace] = today
    waiting = {trace: seen for trace, seen in waiting.items() if seen[0] or seen[2] + REMEMBERED_DAYS >= today}
    decided = {trace: day for trace, day in decided.items() if day + REMEMBERED_DAYS >= today}
    if waiting or decided:
        state.update((json.dumps([waiting, decided], separators=(",", ":")),))
        over = [-(-(first[0] + ALLOWED_MICROS) // 1000) - 1 for first, _, _ in waiting.values() if first]
        days = [*decided.values(), *(day for _, _, day in waiting.values())]
        state.setTimeoutTimestamp(max(min(over or [(min(days) + REMEMBERED_DAYS + 1) * DAY_MS]), now + 1) - TRAIL_MS)
    elif state.exists:
        state.remove()
    if late:
        yield pd.DataFrame(late, columns=["trace_id", "strategy", "video_id", "forwarded_at"])


def overdue_predictions(attempts: DataFrame, audits: DataFrame, ticks: DataFrame) -> DataFrame:
    """``trace_id, strategy, video_id, forwarded_at`` of every forwarded trace and
    predictor without an audit from the trace's first attempt to an hour later.

    All three inputs are streams; ``ticks`` (``at``) move the clock where no more
    attempts do.
    """
    long_ago = F.lit("2000-01-01").cast("timestamp")
    events = attempts.where("trace_id is not null").select(
        "trace_id", F.lit("").alias("strategy"), F.unix_micros("attempted_at").alias("at"), "attempt_id",
        F.col("video_id").cast("string").alias("video_id"), F.col("attempted_at").alias("clock"))
    events = events.union(audits.where(F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull()
                                       & F.col("strategy").isin(*STRATEGIES)).select(
        "trace_id", "strategy", F.unix_micros("timestamp"), F.lit(0).cast("long"), F.lit(None).cast("string"), long_ago))
    events = events.union(ticks.select(
        F.lit(None).cast("string"), F.lit(""), F.unix_micros("at"), F.lit(0).cast("long"), F.lit(None).cast("string"), "at"))
    part = F.when(F.col("trace_id").isNotNull(), F.pmod(F.xxhash64("trace_id"), F.lit(GROUPS)))
    found = events.withWatermark("clock", TRAIL).withColumn("part", part).groupBy("part").applyInPandasWithState(
        _judge, "trace_id string, strategy string, video_id string, forwarded_at long", "traces string", "append",
        "EventTimeTimeout")
    return found.select("trace_id", "strategy", F.col("video_id").cast("long"), F.timestamp_micros("forwarded_at").alias(
        "forwarded_at"))


def start_overdue_reports(attempts: DataFrame, audits: DataFrame, layout: Layout,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append every overdue prediction to the ``overdue_predictions`` table."""
    spark = attempts.sparkSession
    ensure_dir(spark, layout.table("ticks"))
    ticks = spark.readStream.schema("at timestamp").parquet(layout.table("ticks"))
    return write_stage(overdue_predictions(attempts, audits, ticks), layout.table("overdue_predictions"),
                       layout.checkpoint("overdue_predictions"), trigger, "overdue_predictions")


def advance_clock(spark: SparkSession, layout: Layout, to: Column) -> None:
    """Move the clock of the reports, for when attempts have stopped coming."""
    spark.range(1).select(to.alias("at")).write.mode("append").parquet(layout.table("ticks"))


def overdue_reports(spark: SparkSession, layout: Layout) -> DataFrame:
    """What has been reported so far."""
    return read_written(spark, layout.table("overdue_predictions"), REPORT)
