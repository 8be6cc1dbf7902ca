"""Jobs that follow videos and workers through time.

One video can hold a tenth of all requests. Its history is therefore cut into
hours that are worked through apart, and only what crosses an hour's border is
looked at again, a few rows an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediatag.operators.periods import steady_periods
from mediatag.operators.prediction import AUTOTAG, SCALEAI
from mediatag.plans.requests import REQUEST_REASONS_SQL, accepted_messages
from mediatag.sources.tables import read_table

HOUR_MICROS = 3_600_000_000
# Requests at most this far apart belong to one burst.
BURST_GAP_MICROS = 10 * 60 * 1_000_000


def _hour(time: str) -> Column:
    return F.floor(F.unix_micros(time) / HOUR_MICROS)


def _joined_runs(runs: DataFrame, within: list[str]) -> DataFrame:
    """Runs (``started, ended, requests``) of the same keys joined where the gap allows."""
    ordered = Window.partitionBy(*within).orderBy("started", "ended")
    before = F.max("ended").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("started") - before <= BURST_GAP_MICROS, 0).otherwise(1)
    numbered = runs.withColumn("new", new).withColumn("run", F.sum("new").over(ordered))
    return numbered.groupBy(*within, "run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests")).drop("run")


def bursts_of(requests: DataFrame) -> DataFrame:
    """Bursts of two or more requests for one video, from ``video_id, message_id, sent_at``."""
    sent = F.unix_micros("sent_at")
    messages = requests.groupBy("video_id", "message_id").agg(F.min(sent).alias("started")).select(
        "video_id", "started", F.col("started").alias("ended"), F.lit(1).cast("long").alias("requests"),
        F.floor(F.col("started") / HOUR_MICROS).alias("hour"))
    hourly = _joined_runs(messages, ["video_id", "hour"])
    # Only the first and the last run of an hour can go on beyond it.
    hour = Window.partitionBy("video_id", "hour")
    edge = (F.col("started") == F.min("started").over(hour)) | (F.col("ended") == F.max("ended").over(hour))
    marked = hourly.withColumn("edge", edge)
    columns = ["video_id", "started", "ended", "requests"]
    joined = _joined_runs(marked.where("edge").select(columns), ["video_id"]).select(columns)
    return marked.where("not edge").select(columns).union(joined).where("requests > 1").select(
        "video_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "requests")


def request_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """When each video was suddenly in demand, for how long and by how many requests."""
    return bursts_of(accepted_messages(spark, tables).select("video_id", "message_id", "sent_at"))


def categories_at(requests: DataFrame, traces: DataFrame, audits: DataFrame) -> DataFrame:
    """Each request with the category that either predictor had last given its video.

    ``requests`` holds ``message_id, received_at, video_id``, ``traces`` the distinct
    ``video_id, trace_id``. Within an hour, requests and audits are read in order of
    time; a request that comes before the hour's first audit takes the value that
    stood at the hour's start.
    """
    # The later tag wins, then the higher confidence and the smaller category. The
    # category comes inverted, so that one ordering serves a plain maximum.
    stamped = audits.where(F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull()
                           & F.col("strategy").isin(AUTOTAG, SCALEAI)).select(
        "trace_id", "strategy", "category", F.col("timestamp").alias("at"),
        F.coalesce(F.col("confidence").cast("long"), F.lit(-(1 << 40))).alias("confidence"))
    tags = traces.join(stamped.distinct(), "trace_id").select(
        "video_id", _hour("at").alias("hour"), "at", F.lit(False).alias("asks"), "strategy", "confidence",
        F.struct("category").alias("tag"), F.lit(None).cast("string").alias("message_id"))
    asked = requests.select(
        "video_id", _hour("received_at").alias("hour"), F.col("received_at").alias("at"), F.lit(True).alias("asks"),
        F.lit(None).cast("string").alias("strategy"), F.lit(None).cast("long").alias("confidence"),
        F.lit(None).cast("struct<category:string>").alias("tag"), "message_id")
    in_time = Window.partitionBy("video_id", "hour").orderBy(
        "at", "asks", F.asc("confidence"), F.desc_nulls_first("tag.category")).rowsBetween(Window.unboundedPreceding, 0)

    def latest(strategy: str, window: Window) -> Column:
        return F.last(F.when(F.col("strategy") == strategy, F.col("tag")), ignorenulls=True).over(window)

    events = tags.union(asked).select("*", latest(AUTOTAG, in_time).alias("a"), latest(SCALEAI, in_time).alias("s"))
    # What stood at an hour's end is the last row's value: one row an hour and video.
    last = Window.partitionBy("video_id", "hour").orderBy(F.desc("at"), F.desc("asks"), F.desc("confidence"),
                                                          F.asc_nulls_last("tag.category"))
    ends = events.select("video_id", "hour", "a", "s", F.row_number().over(last).alias("n")).where("n = 1")
    earlier = Window.partitionBy("video_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("video_id", "hour", F.last("a", ignorenulls=True).over(earlier).alias("a0"),
                         F.last("s", ignorenulls=True).over(earlier).alias("s0"))
    return events.where("asks").join(starts, ["video_id", "hour"]).select(
        "message_id", F.col("at").alias("received_at"), "video_id",
        F.coalesce("a", "a0")["category"].alias("autotag_category"),
        F.coalesce("s", "s0")["category"].alias("scaleai_category"))


def category_at_request(spark: SparkSession, tables: str) -> DataFrame:
    """The category that each predictor had given a video when it was requested."""
    traces = read_table(spark, tables, "video_records").where(
        "video_id is not null and trace_id is not null").select("video_id", "trace_id").distinct()
    return categories_at(accepted_messages(spark, tables).select("message_id", "received_at", "video_id"), traces,
                         read_table(spark, tables, "category_audits"))


def worker_failure_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Each extraction worker's history in periods of steady failure rate."""
    return steady_periods(read_table(spark, tables, "extraction_attempts"))


# Reference SQL (DuckDB) over the stored tables, used by the tests as an
# independent statement of what the jobs above return.
REQUEST_BURSTS_SQL = f"""
WITH m AS (SELECT video_id, message_id, min(sent_at) AS t FROM ({REQUEST_REASONS_SQL}) r
           WHERE reason IS NULL GROUP BY ALL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 10 MINUTES THEN 0 ELSE 1 END AS new
      FROM m WINDOW w AS (PARTITION BY video_id ORDER BY t)),
b AS (SELECT *, sum(new) OVER (PARTITION BY video_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS burst FROM g)
SELECT video_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS requests
FROM b GROUP BY video_id, burst HAVING count(*) > 1
"""

CATEGORY_AT_REQUEST_SQL = f"""
WITH q AS (SELECT row_number() OVER () AS n, message_id, received_at, video_id
           FROM ({REQUEST_REASONS_SQL}) r WHERE reason IS NULL),
t AS (SELECT DISTINCT video_id, a.strategy, a.timestamp, a.confidence, a.category
      FROM video_records v JOIN category_audits a USING (trace_id)
      WHERE a.timestamp IS NOT NULL AND a.strategy IN ('autotag', 'scaleai')),
best AS (SELECT q.n, t.strategy, t.category FROM q JOIN t ON t.video_id = q.video_id AND t.timestamp <= q.received_at
         QUALIFY row_number() OVER (PARTITION BY q.n, t.strategy
           ORDER BY t.timestamp DESC, t.confidence DESC NULLS LAST, t.category ASC NULLS LAST) = 1)
SELECT message_id, received_at, video_id, a.category AS autotag_category, s.category AS scaleai_category
FROM q LEFT JOIN best a ON a.n = q.n AND a.strategy = 'autotag'
       LEFT JOIN best s ON s.n = q.n AND s.strategy = 'scaleai'
"""
