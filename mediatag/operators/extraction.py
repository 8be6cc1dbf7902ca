"""Frame extraction with a bounded retry rule.

An attempt either succeeds, which sets the frames key, or fails. A failure
whose counter is still below ``retry_max`` is requeued with the counter raised
by one, and the raised counter is also what goes downstream. Every attempt is
forwarded, failed or not, to the predictors and to the extraction audit.

The retry loop is a cycle in the dataflow. Because it is bounded, its output
can be written without any loop: ``expand_retries`` lists every forwarded row
of a video from the number of leading failures alone, with one ``explode``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatag.functions import frames_key

RETRY_MAX = 3
VIDEO_FIELDS = ["video_id", "video_url", "trace_id", "frames_s3_key", "retry_counter"]


def attach_frames_key(videos: DataFrame) -> DataFrame:
    """Success path: every record gets the frames key of its video."""
    return videos.withColumn("frames_s3_key", frames_key("video_id"))


def failed_flag(failed: Column | str = "failed") -> Column:
    """An attempt without a recorded outcome counts as failed."""
    return F.coalesce(F.col(failed) if isinstance(failed, str) else failed, F.lit(True))


def requeue_failed(attempts: DataFrame, retry_max: int = RETRY_MAX) -> DataFrame:
    """Failed attempts that may run again, with their counter raised by one."""
    return (attempts.where(failed_flag() & (F.col("retry_counter") < retry_max))
            .withColumn("retry_counter", F.col("retry_counter") + 1))


def forward_attempts(attempts: DataFrame, retry_max: int = RETRY_MAX,
                     forward: str = "all") -> DataFrame:
    """One forwarded row per attempt.

    A success gets the frames key and keeps its counter; a failure keeps its
    old key and carries the counter as the requeue left it. ``failed`` is set
    to true for attempts with no outcome. ``forward='succeeded'`` keeps only
    successes.
    """
    failed = failed_flag()
    out = attempts.withColumns({
        "frames_s3_key": F.when(failed, F.col("frames_s3_key")).otherwise(frames_key("video_id")),
        "retry_counter": F.when(failed & (F.col("retry_counter") < retry_max),
                                F.col("retry_counter") + 1).otherwise(F.col("retry_counter")),
        "failed": failed,
    })
    if forward == "succeeded":
        out = out.where(~F.col("failed"))
    elif forward != "all":
        raise ValueError(f"forward must be 'all' or 'succeeded', not {forward!r}")
    return out


def forward_succeeded(attempts: DataFrame) -> DataFrame:
    """Only successful attempts, each with its frames key."""
    return forward_attempts(attempts, forward="succeeded").drop("failed")


def stand_in_failures(video_id: Column | str = "video_id", modulus: int = 5) -> Column:
    """A deterministic number of leading failures per video, for test runs:
    the non-negative remainder of the id, 0 for a NULL id."""
    return F.coalesce(F.pmod(F.col(video_id) if isinstance(video_id, str) else video_id,
                             F.lit(modulus)), F.lit(0)).cast("int")


def expand_retries(videos: DataFrame, fail_count: Column, retry_max: int = RETRY_MAX) -> DataFrame:
    """Every row the retry loop forwards for each video.

    With ``c`` the incoming counter (NULL as 0) and ``f`` the number of leading
    failures there are ``n = min(f, max(retry_max - c, 0)) + 1`` attempts.
    Attempt ``i`` fails when ``i < f``; a failure is forwarded with counter
    ``c + i + 1`` while ``c + i < retry_max`` and ``c + i`` after that, and
    keeps its old key; a success gets the frames key and counter ``c + i``.
    One narrow ``explode``; no loop and no state.
    """
    c = F.coalesce(F.col("retry_counter"), F.lit(0))
    n = F.least(fail_count, F.greatest(F.lit(retry_max) - c, F.lit(0))) + 1
    rows = videos.withColumns({"_c": c, "_f": fail_count}).withColumn(
        "attempt", F.explode(F.sequence(F.lit(0), n - 1)))
    counter = F.col("_c") + F.col("attempt")
    failed = F.col("attempt") < F.col("_f")
    return rows.withColumns({
        "failed": failed,
        "frames_s3_key": F.when(failed, F.col("frames_s3_key")).otherwise(frames_key("video_id")),
        "retry_counter": F.when(failed & (counter < retry_max), counter + 1).otherwise(counter)
                          .cast("int"),
        "attempt": F.col("attempt").cast("int"),
    }).drop("_c", "_f")


def settle_retries(videos: DataFrame, fail_count: Column, retry_max: int = RETRY_MAX) -> DataFrame:
    """Run extraction rounds until nothing is requeued; all forwarded rows.

    Round 0 takes every record; each later round takes the rows the previous
    round requeued, with their raised counters. A record fails in a round while
    fewer than its ``fail_count`` attempts have been made. Each round's requeued
    rows are checkpointed to the shared checkpoint folder, which cuts the
    lineage and makes the emptiness test cheap; the loop stops at the first
    round that requeues nothing.
    """
    c0 = F.coalesce(F.col("retry_counter"), F.lit(0)).cast("int")
    current = videos.withColumns({"_f": fail_count, "retry_counter": c0, "round": F.lit(0)})
    forwarded = []
    while True:
        failed = F.col("round") < F.col("_f")
        requeue = failed & (F.col("retry_counter") < retry_max)
        step = current.withColumns({
            "failed": failed,
            "_requeue": requeue,
            "frames_s3_key": F.when(failed, F.col("frames_s3_key")).otherwise(frames_key("video_id")),
            "retry_counter": F.when(requeue, F.col("retry_counter") + 1).otherwise(F.col("retry_counter")),
        })
        forwarded.append(step.drop("_requeue", "_f"))
        requeued = (step.where(F.col("_requeue")).drop("failed", "_requeue")
                    .withColumn("round", F.col("round") + 1))
        requeued = requeued.checkpoint(eager=True)
        if requeued.isEmpty():
            break
        current = requeued
    return reduce(lambda a, b: a.unionByName(b), forwarded).withColumn("round", F.col("round").cast("int"))


def merge_retries(fresh: DataFrame, requeued: DataFrame) -> DataFrame:
    """UNION ALL of new and requeued videos, the single extraction input.

    ``source`` tells them apart; nothing is deduplicated.
    """
    cols = [F.col(c) for c in VIDEO_FIELDS]
    return (fresh.select(F.lit("fresh").alias("source"), *cols)
            .unionByName(requeued.select(F.lit("requeued").alias("source"), *cols)))
