"""Taking videos down: every stored table again, without anything about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.functions.keys import frames_key
from mediatag.operators.ingest import annotate_requests
from mediatag.session import new_work_dir
from mediatag.sources.tables import read_table, table_path

# The videos taken down where the caller names none.
TAKEN_DOWN = (7, 42)
NAMED = ("video_records", "extraction_attempts", "video_details")
TRACED = ("video_records", "extraction_attempts", "extraction_audits", "category_audits")
FRAMES_FILES = "frames_files"


def kept_rows(spark: SparkSession, tables: str, videos: tuple[int, ...]) -> dict[str, DataFrame]:
    """What is left of each stored table without ``videos`` and their traces.

    Audits know a video only by trace, so its traces are taken from the video
    records and extraction attempts that name it. Rows without a video or trace
    id stay, and so do messages that are no valid request.
    """
    named = F.coalesce(F.col("video_id").isin(*videos), F.lit(False))
    traces = read_table(spark, tables, "video_records").where(named).select("trace_id").union(
        read_table(spark, tables, "extraction_attempts").where(named).select("trace_id"))
    traces = traces.where("trace_id is not null").distinct().checkpoint()

    messages = read_table(spark, tables, "queue_messages")
    kept = {"queue_messages": annotate_requests(messages).where(
        F.col("reason").isNotNull() | ~named).select(*messages.columns)}
    for name in dict.fromkeys(NAMED + TRACED):
        rows = read_table(spark, tables, name)
        left = rows.where(~named) if name in NAMED else rows
        if name in TRACED:
            left = left.join(traces, "trace_id", "left_anti")
        kept[name] = left.select(*rows.columns)
    return kept


def take_down_videos(spark: SparkSession, tables: str, videos: tuple[int, ...] = TAKEN_DOWN,
                     out: str | None = None) -> DataFrame:
    """Write all stored tables without ``videos``; return the rows removed and kept.

    The new folder ``out`` (by default one under the shared checkpoint folder)
    gets the tables under their own names, and ``frames_files``: where the
    frames of these videos lie, to be deleted there. The tables read are left
    as they are, so a run that is stopped can be repeated into another folder.
    """
    path = out or f"{new_work_dir(spark, 'take-down')}/tables"
    counts = []
    for name, rows in kept_rows(spark, tables, videos).items():
        rows.write.parquet(table_path(path, name))
        total = read_table(spark, tables, name).agg(F.count("*")).scalar()
        counts.append(read_table(spark, path, name).agg(F.count("*").alias("kept")).select(
            F.lit(name).alias("table_name"), (total - F.col("kept")).alias("removed"), "kept"))
    ids = spark.range(1).select(F.explode(F.array(*(F.lit(v).cast("long") for v in videos))).alias("video_id"))
    ids.select("video_id", frames_key("video_id").alias("frames_s3_key")).write.parquet(table_path(path, FRAMES_FILES))
    return reduce(DataFrame.union, counts)


# Reference SQL (DuckDB) over the stored tables. Messages are left out: which
# of them are valid requests is stated with the intake.
TAKEN_DOWN_ROWS_SQL = """
WITH t AS (SELECT trace_id FROM video_records WHERE video_id IN (7, 42) AND trace_id IS NOT NULL
           UNION SELECT trace_id FROM extraction_attempts WHERE video_id IN (7, 42) AND trace_id IS NOT NULL),
r AS (SELECT 'video_records' AS table_name, video_id, trace_id FROM video_records
      UNION ALL SELECT 'extraction_attempts', video_id, trace_id FROM extraction_attempts
      UNION ALL SELECT 'video_details', video_id, NULL FROM video_details
      UNION ALL SELECT 'extraction_audits', NULL, trace_id FROM extraction_audits
      UNION ALL SELECT 'category_audits', NULL, trace_id FROM category_audits),
g AS (SELECT table_name, coalesce(video_id IN (7, 42), false)
             OR (trace_id IS NOT NULL AND trace_id IN (SELECT trace_id FROM t)) AS gone FROM r)
SELECT table_name, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS kept
FROM g GROUP BY table_name
"""
