"""Jobs about videos rather than traces: their catalogue, the work still to be
done on them, and how well the predictors tag them.

One video can hold a large share of all records. Records are therefore reduced
to distinct traces, or with map-side aggregates, before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.functions import frames_key
from mediatag.operators.prediction import AUTOTAG, SCALEAI, category_audit_values
from mediatag.plans.audits import LATEST_TAGS_SQL, latest_tags_by_trace, latest_tags_of
from mediatag.schemas import VIDEO
from mediatag.session import new_work_dir
from mediatag.sources import topics
from mediatag.sources.audit_store import store_audits
from mediatag.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def _extracted_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of videos with a successful attempt under any trace: they share one frames file."""
    attempts = read_table(spark, tables, "extraction_attempts")
    return attempts.where("video_id is not null and not failed").select("video_id").distinct()


def _tagged_videos(records: DataFrame, audits: DataFrame) -> DataFrame:
    """``video_id, traces`` and each predictor's current category, for every video."""
    traces = records.where("video_id is not null").select("video_id", "trace_id").distinct()
    return traces.join(latest_tags_by_trace(audits), "trace_id", "left").groupBy("video_id").agg(
        F.count("trace_id").alias("traces"), F.min(AUTOTAG)["category"].alias("autotag_category"),
        F.min(SCALEAI)["category"].alias("scaleai_category"))


def video_catalogue(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One row per video: its URL, traces, frames location and current categories.

    The catalogue is written to the new folder ``out`` (by default one under the
    shared checkpoint folder) and returned as read back.
    """
    records = read_table(spark, tables, "video_records").where("video_id is not null")
    url = F.when(F.col("video_url").isNotNull(), F.struct("record_offset", "video_url"))
    videos = records.groupBy("video_id").agg(F.max(url)["video_url"].alias("video_url"))
    tagged = _tagged_videos(records, read_table(spark, tables, "category_audits"))

    extracted = _extracted_videos(spark, tables).withColumn("frames_s3_key", frames_key("video_id"))
    catalogue = videos.join(tagged, "video_id").join(extracted, "video_id", "left").select(
        "video_id", "video_url", "traces",
        "frames_s3_key", "autotag_category", "scaleai_category")
    path = out or f"{new_work_dir(spark, 'video-catalogue')}/catalogue"
    catalogue.write.parquet(path)
    return spark.read.parquet(path)


def unextracted_videos(spark: SparkSession, tables: str) -> DataFrame:
    """A fresh video record for every video whose frames no attempt has extracted.

    It is made from the latest record that names the video, its URL and its
    trace; a video without such a record cannot be extracted.
    """
    complete = read_table(spark, tables, "video_records").where(
        "video_id is not null and video_url is not null and trace_id is not null")
    latest = complete.groupBy("video_id").agg(
        F.max(F.struct("record_offset", "video_url", "trace_id")).alias("latest"))
    return latest.join(_extracted_videos(spark, tables), "video_id", "left_anti").select(
        "video_id", "latest.video_url", "latest.trace_id",
        F.lit(None).cast("string").alias("frames_s3_key"), F.lit(0).alias("retry_counter"))


def redrive_unextracted_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Videos never extracted, put back on the extraction topic with all their retries."""
    root = f"{new_work_dir(spark, 'redrive')}/topics"
    topics.publish_keyed(unextracted_videos(spark, tables), root)
    return topics.read_topic(spark, root, topics.IMAGE_EXTRACTION).select("msg_key", *VIDEO.names)


def missing_predictions(videos: DataFrame, audits: DataFrame) -> DataFrame:
    """The default predictor's audit for each trace and predictor that has none in ``audits``."""
    wanted = videos.where("trace_id is not null").select("trace_id").distinct().select(
        "trace_id", F.explode(F.array(F.lit(AUTOTAG), F.lit(SCALEAI))).alias("strategy"))
    missing = wanted.join(audits.select("trace_id", "strategy"), ["trace_id", "strategy"], "left_anti")
    values = category_audit_values(F.col("trace_id"), AUTOTAG) | {"strategy": F.col("strategy")}
    return missing.select(*(value.alias(name) for name, value in values.items()))


def backfill_missing_predictions(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Category predictions that published videos never got, appended to the audit store.

    ``store`` is the folder of the live category audit table, by default a new
    one. Audits in it count as stored, so a second run adds nothing. Returns
    the audits that this run added.
    """
    audits = read_table(spark, tables, "category_audits").select("trace_id", "strategy")
    if store:
        audits = audits.union(spark.read.schema("trace_id string, strategy string").parquet(store)
                              .select("trace_id", "strategy"))
    path = store or f"{new_work_dir(spark, 'prediction-backfill')}/category_audits"
    # Stored and returned rows must have the same time, and reading the store
    # again must not change what is missing.
    added = missing_predictions(read_table(spark, tables, "video_records"), audits).checkpoint()
    store_audits(added, path)
    return added


def compared_category(category: str) -> Column:
    """A category without outer spaces and in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(category)), F.lit(""))


def predictor_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Precision and recall of both predictors per category, against the editors' categories."""
    truth = read_table(spark, tables, "video_details").select(
        "video_id", compared_category("category").alias("truth")).where("truth is not null")
    traces = read_table(spark, tables, "video_records").where(
        "trace_id is not null and video_id is not null").select("trace_id", "video_id").distinct()
    tags = latest_tags_of(read_table(spark, tables, "category_audits")).select(
        "trace_id", "strategy", compared_category("category").alias("guess"))
    # Counting pairs of categories first leaves few rows for the rest.
    pairs = traces.join(truth, "video_id").join(tags, "trace_id").groupBy(
        "strategy", "truth", "guess").agg(F.count("*").alias("n"))
    right, none = F.when(F.col("truth") == F.col("guess"), F.col("n")).otherwise(0), F.lit(0).cast("long")
    counts = pairs.select("strategy", F.inline(F.array(
        F.struct(F.col("truth").alias("category"), F.col("n").alias("actual"),
                 none.alias("predicted"), right.alias("correct")),
        F.struct(F.col("guess").alias("category"), none.alias("actual"),
                 F.col("n").alias("predicted"), none.alias("correct")))))
    sums = counts.where("category is not null").groupBy("strategy", "category").agg(
        *(F.sum(name).alias(name) for name in ("actual", "predicted", "correct")))
    return sums.select("*", F.try_divide("correct", "predicted").alias("precision"),
                       F.try_divide("correct", "actual").alias("recall"))


def settled_categories(videos: DataFrame, known: DataFrame) -> DataFrame:
    """The most likely category of every video that has predictions but no editors' one.

    ``videos`` holds ``video_id, autotag_category, scaleai_category``, ``known`` the
    ``video_id, category`` that editors gave, both in compared form. A predictor's
    word counts as far as it was right, or wrong in the same way, on known videos.
    Only the editors' vocabulary is gathered into one row, a few numbers a category.
    """
    guesses = {s: f"{s}_category" for s in (AUTOTAG, SCALEAI)}
    videos = videos.join(known.select("video_id", "category"), "video_id", "left")
    judged = videos.where("category is not null")
    counts = judged.groupBy("category").agg(
        F.count("*").alias("videos"), *[F.count(guess).alias(s) for s, guess in guesses.items()])
    kinds = videos.agg(*[F.count_distinct(guess).alias(s) for s, guess in guesses.items()])
    model = counts.agg(F.collect_list(F.struct("*")).alias("known")).scalar()

    open_videos = videos.where("category is null and coalesce(autotag_category, scaleai_category) is not null")
    # Many videos share a pair of predictions, so each pair is weighed once.
    pairs = open_videos.select(*guesses.values()).distinct().withColumn("known", model)
    weigh = [F.lit(1.0)]
    for s, guess in guesses.items():
        seen = judged.where(F.col(guess).isNotNull()).groupBy(guess, "category").count().groupBy(guess).agg(
            F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias(f"{s}_seen"))
        pairs = pairs.join(seen, guess, "left").withColumn(f"{s}_kinds", kinds.select(s).scalar())
    weight = F.expr(f"""transform(known, k -> named_struct('category', k.category, 'weight', k.videos * {" * ".join(
        f"if({guess} is null, 1D, (coalesce({s}_seen[k.category], 0) + 1) / (k.{s} + {s}_kinds))"
        for s, guess in guesses.items())}))""")
    best = F.expr("""array_min(transform(filter(weights,
        w -> w.weight >= array_max(weights.weight) * (1 - 1e-9)), w -> struct(w.category, w.weight)))""")
    chosen = pairs.withColumn("weights", weight).withColumn("best", best).select(
        *guesses.values(), F.col("best.category").alias("category"),
        (F.col("best.weight") / F.expr("aggregate(weights.weight, 0D, (a, w) -> a + w)")).alias("probability"))
    same = [open_videos[guess].eqNullSafe(chosen[guess]) for guess in guesses.values()]
    return open_videos.join(chosen, same[0] & same[1]).where(chosen["category"].isNotNull()).select(
        "video_id", chosen["category"], "probability")


def settle_categories(spark: SparkSession, tables: str) -> DataFrame:
    """One category for each video where only predictors have spoken."""
    tagged = _tagged_videos(read_table(spark, tables, "video_records"), read_table(spark, tables, "category_audits"))
    known = read_table(spark, tables, "video_details").select("video_id", compared_category("category").alias("category"))
    return settled_categories(tagged.select("video_id", *[
        compared_category(f"{s}_category").alias(f"{s}_category") for s in (AUTOTAG, SCALEAI)]),
        known.where("category is not null"))


def extraction_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour, traces published, picked up, and still waiting at the hour's end."""

    def hour(time: str) -> Column:
        return F.floor(F.unix_micros(time) / HOUR_MICROS)

    published = read_table(spark, tables, "video_records").where("trace_id is not null").groupBy(
        "trace_id").agg(F.min("published_at").alias("published_at"))
    picked = read_table(spark, tables, "extraction_attempts").where("trace_id is not null").groupBy(
        "trace_id").agg(F.min("attempted_at").alias("picked_at"))
    traces = published.join(picked, "trace_id", "left").select(
        hour("published_at").alias("came"), hour("picked_at").alias("picked"))
    # A trace picked up before its publication leaves in the hour in which it comes.
    left = F.when(F.col("picked").isNotNull(), F.greatest("came", "picked"))
    zero, one = F.lit(0), F.lit(1)

    def event(at: Column, came: Column, taken: Column, gone: Column) -> Column:
        return F.struct(at.alias("at"), came.alias("came"), taken.alias("picked"), gone.alias("left"))

    events = traces.select(F.inline(F.array(
        event(F.col("came"), one, zero, zero), event(F.col("picked"), zero, one, zero),
        event(left, zero, zero, one)))).where("at is not null")
    per_hour = events.groupBy("at").agg(*(F.sum(name).alias(name) for name in ("came", "picked", "left")))
    hours = traces.agg(F.min("came").alias("first"), F.greatest(F.max("came"), F.max("picked")).alias("last")).where(
        "first is not null").select(F.explode(F.sequence("first", "last")).alias("at"))
    # One row an hour is left here, so a running sum over all of them is small.
    waiting = F.expr("sum(came - left) over (order by at)")
    return hours.join(per_hour, "at", "left").na.fill(0).select(
        F.timestamp_seconds(F.col("at") * 3600).alias("hour"), F.col("came").alias("published"),
        F.col("picked").alias("picked_up"), waiting.alias("waiting"))


# Reference SQL (DuckDB) over the stored tables, used by the tests as an
# independent statement of what the jobs above return.
VIDEO_CATALOGUE_SQL = """
WITH v AS (SELECT video_id, arg_max(video_url, record_offset) FILTER (WHERE video_url IS NOT NULL) AS video_url,
                  count(DISTINCT trace_id) AS traces
           FROM video_records WHERE video_id IS NOT NULL GROUP BY video_id),
ranked AS (
  SELECT t.video_id, a.strategy, a.category, row_number() OVER (PARTITION BY t.video_id, a.strategy
      ORDER BY a.timestamp DESC, a.confidence DESC NULLS LAST, a.category ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT video_id, trace_id FROM video_records) t JOIN category_audits a USING (trace_id)
  WHERE a.timestamp IS NOT NULL)
SELECT v.video_id, v.video_url, v.traces,
       CASE WHEN v.video_id IN (SELECT video_id FROM extraction_attempts WHERE NOT failed AND video_id IS NOT NULL)
            THEN 's3://scd-tfrecords/' || v.video_id || '.tfrecord' END AS frames_s3_key,
       a.category AS autotag_category, s.category AS scaleai_category
FROM v LEFT JOIN ranked a ON a.video_id = v.video_id AND a.strategy = 'autotag' AND a.rn = 1
       LEFT JOIN ranked s ON s.video_id = v.video_id AND s.strategy = 'scaleai' AND s.rn = 1
"""

SETTLE_CATEGORIES_SQL = f"""
WITH v AS (SELECT c.video_id, nullif(lower(trim(autotag_category)), '') AS a, nullif(lower(trim(scaleai_category)), '') AS s,
                  nullif(lower(trim(d.category)), '') AS c
           FROM ({VIDEO_CATALOGUE_SQL}) c LEFT JOIN video_details d USING (video_id)),
n AS (SELECT c, count(*) AS n, count(a) AS na, count(s) AS ns FROM v WHERE c IS NOT NULL GROUP BY c),
w AS (SELECT v.video_id, n.c, n.n
        * CASE WHEN v.a IS NULL THEN 1.0::DOUBLE ELSE ((SELECT count(*) FROM v x WHERE x.c = n.c AND x.a = v.a) + 1)::DOUBLE
               / (n.na + (SELECT count(DISTINCT a) FROM v)) END
        * CASE WHEN v.s IS NULL THEN 1.0::DOUBLE ELSE ((SELECT count(*) FROM v x WHERE x.c = n.c AND x.s = v.s) + 1)::DOUBLE
               / (n.ns + (SELECT count(DISTINCT s) FROM v)) END AS weight
      FROM v, n WHERE v.c IS NULL AND (v.a IS NOT NULL OR v.s IS NOT NULL)),
r AS (SELECT *, max(weight) OVER p AS top, sum(weight) OVER p AS total FROM w WINDOW p AS (PARTITION BY video_id))
SELECT video_id, c AS category, weight / total AS probability FROM r WHERE weight >= top * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY c) = 1
"""

REDRIVE_UNEXTRACTED_VIDEOS_SQL = """
SELECT CAST(video_id AS VARCHAR) AS msg_key, video_id, video_url, trace_id,
       CAST(NULL AS VARCHAR) AS frames_s3_key, 0 AS retry_counter
FROM (SELECT DISTINCT * FROM video_records
      WHERE video_id IS NOT NULL AND video_url IS NOT NULL AND trace_id IS NOT NULL) r
WHERE video_id NOT IN (SELECT video_id FROM extraction_attempts WHERE NOT failed AND video_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY record_offset DESC) = 1
"""

BACKFILL_MISSING_PREDICTIONS_SQL = """
SELECT DISTINCT trace_id, CAST(NULL AS TIMESTAMP) AS timestamp, 'prediction' AS stage,
       'commedy' AS category, 90 AS confidence, strategy
FROM video_records, (VALUES ('autotag'), ('scaleai')) s(strategy)
WHERE trace_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM category_audits a WHERE a.trace_id = video_records.trace_id AND a.strategy = s.strategy)
"""

PREDICTOR_SCORECARD_SQL = f"""
WITH cases AS (
  SELECT g.strategy, lower(trim(d.category)) AS truth, nullif(lower(trim(g.category)), '') AS guess
  FROM (SELECT DISTINCT trace_id, video_id FROM video_records) v
  JOIN video_details d USING (video_id) JOIN ({LATEST_TAGS_SQL}) g USING (trace_id)
  WHERE trim(d.category) <> ''),
c AS (SELECT strategy, truth AS category FROM cases UNION SELECT strategy, guess FROM cases WHERE guess IS NOT NULL),
n AS (
  SELECT c.strategy, c.category, count(*) FILTER (WHERE truth = category) AS actual,
         count(*) FILTER (WHERE guess = category) AS predicted,
         count(*) FILTER (WHERE truth = category AND guess = category) AS correct
  FROM c JOIN cases USING (strategy) GROUP BY ALL)
SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(actual, 0) AS recall FROM n
"""

EXTRACTION_BACKLOG_SQL = """
WITH t AS (
  SELECT min(v.published_at) AS published_at, min(a.attempted_at) AS picked_at
  FROM video_records v LEFT JOIN extraction_attempts a USING (trace_id)
  WHERE v.trace_id IS NOT NULL GROUP BY trace_id),
h AS (
  SELECT unnest(generate_series(date_trunc('hour', min(published_at)),
    date_trunc('hour', greatest(max(published_at), max(picked_at))), INTERVAL 1 HOUR)) AS hour FROM t)
SELECT hour, count(*) FILTER (WHERE published_at >= hour AND published_at < hour + INTERVAL 1 HOUR) AS published,
       count(*) FILTER (WHERE picked_at >= hour AND picked_at < hour + INTERVAL 1 HOUR) AS picked_up,
       count(*) FILTER (WHERE published_at < hour + INTERVAL 1 HOUR
                        AND (picked_at IS NULL OR picked_at >= hour + INTERVAL 1 HOUR)) AS waiting
FROM h, t GROUP BY hour
"""
