"""Jobs over the stored audit tables: current tags, trail summaries,
invariant checks and latency.

Picking "the latest row per key" is an aggregate of ``min``/``max`` over a
struct whose leading fields encode the ordering. Unlike a window, it combines
map-side, so a trace with very many audits never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.functions import micro_seconds_between, utc_date
from mediatag.operators.conform import conform, store_split
from mediatag.operators.prediction import AUTOTAG, SCALEAI
from mediatag.schemas import CATEGORY_AUDIT, EXTRACTION_AUDIT
from mediatag.sources.tables import read_table

QUANTILE_ACCURACY = 10_000
LONG_MAX = 9_223_372_036_854_775_807


def extraction_audits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "extraction_audits")


def category_audits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "category_audits")


def conform_extraction_audits(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The extraction audit contract applied to every stored audit; valid and
    invalid rows are stored as two outputs, and both are returned."""
    return store_split(spark, conform(extraction_audits(spark, tables), EXTRACTION_AUDIT),
                       "conform-extraction-audits", out)


def conform_category_audits(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The category audit contract applied to every stored audit; valid and
    invalid rows are stored as two outputs, and both are returned."""
    return store_split(spark, conform(category_audits(spark, tables), CATEGORY_AUDIT),
                       "conform-category-audits", out)


def _latest_first_key() -> Column:
    """Sort key whose minimum is the current tag of a (trace, strategy):
    latest timestamp, then higher confidence (NULL lowest), then the smaller
    category by code point (NULL last)."""
    return F.struct(
        (-F.unix_micros("timestamp")).alias("k_time"),
        F.coalesce(-F.col("confidence").cast("bigint"), F.lit(LONG_MAX)).alias("k_conf"),
        F.col("category").isNull().alias("k_null"),
        F.col("category").alias("category"),
        F.col("confidence").alias("confidence"),
        F.col("timestamp").alias("tagged_at"),
    )


def latest_tags_of(audits: DataFrame) -> DataFrame:
    tagged = audits.where(F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("strategy").isin(AUTOTAG, SCALEAI))
    return (tagged.groupBy("trace_id", "strategy").agg(F.min(_latest_first_key()).alias("t"))
            .select("trace_id", "strategy", "t.category", "t.confidence", "t.tagged_at"))


def latest_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Each trace's current category from each predictor."""
    return latest_tags_of(category_audits(spark, tables))


def latest_tags_by_trace(audits: DataFrame) -> DataFrame:
    """``trace_id`` with the current tag of each predictor as a struct, or NULL, in one aggregate."""
    stamped = audits.where(F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull())
    return stamped.groupBy("trace_id").agg(*(
        F.min(F.when(F.col("strategy") == strategy, _latest_first_key())).alias(strategy)
        for strategy in (AUTOTAG, SCALEAI)))


def _normalized(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def predictor_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Whether both predictors' current categories agree, per trace.

    Case and surrounding white space do not matter; spelling does. The two
    tags of a trace meet in one aggregate, with no join.
    """
    both = latest_tags_by_trace(category_audits(spark, tables)).where(
        F.col(AUTOTAG).isNotNull() & F.col(SCALEAI).isNotNull())
    a, s = F.col(AUTOTAG)["category"], F.col(SCALEAI)["category"]
    agree = F.when(a.isNull() | s.isNull(), F.lit(None).cast("boolean")) \
        .otherwise(_normalized(a) == _normalized(s))
    return both.select("trace_id", a.alias("autotag_category"), s.alias("scaleai_category"),
                       agree.alias("agree"))


def _audit_union(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    """Both audit tables as one, tagged with ``audit_type``."""
    e = extraction_audits(spark, tables).select(F.lit("extraction").alias("audit_type"), *columns)
    c = category_audits(spark, tables).select(F.lit("category").alias("audit_type"), *columns)
    return e.unionByName(c)


def daily_audit_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored audits per day, audit type, stage and strategy, as stored."""
    both = _audit_union(spark, tables, ["timestamp", "stage", "strategy"])
    return (both.groupBy(utc_date("timestamp").alias("audit_date"), "audit_type", "stage", "strategy")
            .agg(F.count(F.lit(1)).alias("audits")))


def trace_audit_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Audits of each kind per trace, and the time span they cover."""
    e = (extraction_audits(spark, tables).where(F.col("trace_id").isNotNull())
         .select("trace_id", "timestamp", F.lit(1).alias("x"), F.lit(0).alias("a"),
                 F.lit(0).alias("s"), F.lit(0).alias("o")))
    strategy = F.col("strategy")
    is_a = F.coalesce(strategy == AUTOTAG, F.lit(False))
    is_s = F.coalesce(strategy == SCALEAI, F.lit(False))
    c = (category_audits(spark, tables).where(F.col("trace_id").isNotNull())
         .select("trace_id", "timestamp", F.lit(0).alias("x"), is_a.cast("int").alias("a"),
                 is_s.cast("int").alias("s"), (~is_a & ~is_s).cast("int").alias("o")))
    return (e.unionByName(c).groupBy("trace_id")
            .agg(F.sum("x").cast("bigint").alias("extraction_audits"),
                 F.sum("a").cast("bigint").alias("autotag_audits"),
                 F.sum("s").cast("bigint").alias("scaleai_audits"),
                 F.sum("o").cast("bigint").alias("other_category_audits"),
                 F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at")))


def audit_invariant_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Traces whose trail breaks the rule of one extraction audit and one audit
    per predictor for every forwarded record.

    Distinct record offsets are deduplicated per trace first; then all three
    tables meet in one aggregate over their union, keyed by trace.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    v = (read_table(spark, tables, "video_records").where(F.col("trace_id").isNotNull())
         .select("trace_id", "record_offset").distinct()
         .select("trace_id", one.alias("r"), zero.alias("x"), zero.alias("a"), zero.alias("s")))
    e = (extraction_audits(spark, tables).where(F.col("trace_id").isNotNull())
         .select("trace_id", zero.alias("r"), one.alias("x"), zero.alias("a"), zero.alias("s")))
    strategy = F.col("strategy")
    # Every category row makes its trace known, even with a strategy that
    # counts for neither predictor.
    c = (category_audits(spark, tables).where(F.col("trace_id").isNotNull())
         .select("trace_id", zero.alias("r"), zero.alias("x"),
                 F.coalesce(strategy == AUTOTAG, F.lit(False)).cast("bigint").alias("a"),
                 F.coalesce(strategy == SCALEAI, F.lit(False)).cast("bigint").alias("s")))
    counts = (v.unionByName(e).unionByName(c).groupBy("trace_id")
              .agg(F.sum("r").alias("records"), F.sum("x").alias("extraction"),
                   F.sum("a").alias("autotag"), F.sum("s").alias("scaleai")))
    keeps = ((F.col("records") >= 1) & (F.col("extraction") >= 1)
             & (F.col("extraction") == F.col("autotag")) & (F.col("autotag") == F.col("scaleai")))
    return counts.where(~keeps)


def orphan_audits(spark: SparkSession, tables: str) -> DataFrame:
    """Stored audits whose trace no video record knows.

    An anti join against the distinct trace ids of the topic records; the
    planner (with adaptive execution) picks broadcast or sort-merge from the
    measured size of that side.
    """
    both = _audit_union(spark, tables, ["trace_id", "timestamp", "stage", "strategy"]) \
        .where(F.col("trace_id").isNotNull())
    known = read_table(spark, tables, "video_records").select("trace_id") \
        .where(F.col("trace_id").isNotNull()).distinct()
    return both.join(known, "trace_id", "left_anti") \
        .select("audit_type", "trace_id", "timestamp", "stage", "strategy")


def first_trace(spark: SparkSession, tables: str) -> str | None:
    """Trace id of the topic record with the smallest offset."""
    row = (read_table(spark, tables, "video_records").where(F.col("trace_id").isNotNull())
           .select(F.min(F.struct("record_offset", "trace_id")).alias("m")).first())
    return None if row is None or row.m is None else row.m.trace_id


def trace_history_of(spark: SparkSession, tables: str, trace_id: str | None) -> DataFrame:
    """Everything recorded about one trace across the four tables.

    The trace id is a literal, so each scan pushes it into Parquet and skips
    row groups that cannot hold it.
    """
    def pick(df, source, time_col, **cols):
        names = ["retry_counter", "failed", "stage", "strategy", "num_frames", "category",
                 "confidence"]
        kinds = dict(retry_counter="int", failed="boolean", stage="string", strategy="string",
                     num_frames="int", category="string", confidence="int")
        return df.where(F.col("trace_id") == F.lit(trace_id)).select(
            F.lit(source).alias("source"), F.col(time_col).alias("event_time"),
            *[(F.col(n) if n in cols else F.lit(None)).cast(kinds[n]).alias(n) for n in names])

    v = pick(read_table(spark, tables, "video_records"), "video_records", "published_at",
             retry_counter=1)
    a = pick(read_table(spark, tables, "extraction_attempts"), "extraction_attempts", "attempted_at",
             retry_counter=1, failed=1)
    e = pick(extraction_audits(spark, tables), "extraction_audits", "timestamp",
             stage=1, strategy=1, num_frames=1)
    c = pick(category_audits(spark, tables), "category_audits", "timestamp",
             stage=1, strategy=1, category=1, confidence=1)
    return v.unionByName(a).unionByName(e).unionByName(c)


def trace_history(spark: SparkSession, tables: str) -> DataFrame:
    """History of the trace of the earliest topic record."""
    return trace_history_of(spark, tables, first_trace(spark, tables))


def trace_latency_quantiles(spark: SparkSession, tables: str,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per publication day, how long traces take from first publication to
    their last audit (seconds), as estimated quantiles.

    Both sides are reduced to one row per trace before the join, so the join
    moves one row per trace and reuses the aggregates' partitioning.
    """
    start = (read_table(spark, tables, "video_records").where(F.col("trace_id").isNotNull())
             .groupBy("trace_id").agg(F.min("published_at").alias("start")))
    audits = _audit_union(spark, tables, ["trace_id", "timestamp"]) \
        .where(F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull())
    end = audits.groupBy("trace_id").agg(F.max("timestamp").alias("end"))
    joined = start.join(end, "trace_id").where(F.col("start").isNotNull())
    latency = micro_seconds_between("end", "start")
    q = F.percentile_approx(latency, [0.5, 0.75], accuracy)
    return (joined.groupBy(utc_date("start").alias("publish_date"))
            .agg(F.count(F.lit(1)).alias("traces"), q.alias("q"))
            .select("publish_date", "traces", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p75")))


def predictor_lag_quantiles(spark: SparkSession, tables: str,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per extraction day and predictor, how long after a trace's first
    extraction audit that predictor's first category audit arrived (seconds),
    as estimated quantiles. A slow predictor shows apart from a slow
    extraction stage; a negative lag is a prediction stored before its
    extraction audit.

    Both sides are reduced to one row per trace first (the category side with
    one minimum per predictor), so they share their partitioning by trace id
    and the join adds no shuffle; a trace with many audits is combined map-side.
    """
    ext = (extraction_audits(spark, tables)
           .where(F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull())
           .groupBy("trace_id").agg(F.min("timestamp").alias("extracted_at")))
    predicted = (category_audits(spark, tables)
                 .where(F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull())
                 .groupBy("trace_id")
                 .agg(*[F.min(F.when(F.col("strategy") == s, F.col("timestamp"))).alias(s)
                        for s in (AUTOTAG, SCALEAI)]))
    per_predictor = ext.join(predicted, "trace_id").select(
        "extracted_at",
        F.inline(F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(s).alias("predicted_at"))
                           for s in (AUTOTAG, SCALEAI)])))
    lag = micro_seconds_between("predicted_at", "extracted_at")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (per_predictor.where(F.col("predicted_at").isNotNull())
            .groupBy(utc_date("extracted_at").alias("extraction_date"), "strategy")
            .agg(F.count(F.lit(1)).alias("traces"), q.alias("q"))
            .select("extraction_date", "strategy", "traces", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# Reference SQL (DuckDB) over the stored tables, used by the tests as an
# independent statement of what the jobs above return.
CONFORM_EXTRACTION_AUDITS_SQL = """
WITH d AS (
  SELECT trace_id, timestamp, coalesce(stage, 'extraction') AS stage,
         CAST(coalesce(num_frames, 0) AS INTEGER) AS num_frames,
         coalesce(strategy, 'memory') AS strategy
  FROM extraction_audits)
SELECT *, CASE WHEN trace_id IS NULL THEN 'trace_id' WHEN timestamp IS NULL THEN 'timestamp'
               WHEN stage NOT IN ('extraction', 'prediction') THEN 'stage'
               WHEN strategy NOT IN ('memory', 'legacy') THEN 'strategy' END AS invalid_field
FROM d
"""

CONFORM_CATEGORY_AUDITS_SQL = """
WITH d AS (
  SELECT trace_id, timestamp, coalesce(stage, 'extraction') AS stage, category,
         CAST(coalesce(confidence, 0) AS INTEGER) AS confidence,
         coalesce(strategy, 'autotag') AS strategy
  FROM category_audits)
SELECT *, CASE WHEN trace_id IS NULL THEN 'trace_id' WHEN timestamp IS NULL THEN 'timestamp'
               WHEN stage NOT IN ('extraction', 'prediction') THEN 'stage'
               WHEN strategy NOT IN ('autotag', 'scaleai') THEN 'strategy' END AS invalid_field
FROM d
"""

LATEST_TAGS_SQL = """
SELECT trace_id, strategy, category, confidence, timestamp AS tagged_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY trace_id, strategy
      ORDER BY timestamp DESC, confidence DESC NULLS LAST, category ASC NULLS LAST) AS rn
  FROM category_audits
  WHERE trace_id IS NOT NULL AND timestamp IS NOT NULL AND strategy IN ('autotag', 'scaleai')) t
WHERE rn = 1
"""

PREDICTOR_AGREEMENT_SQL = f"""
WITH tags AS ({LATEST_TAGS_SQL}),
a AS (SELECT trace_id, category FROM tags WHERE strategy = 'autotag'),
s AS (SELECT trace_id, category FROM tags WHERE strategy = 'scaleai')
SELECT a.trace_id, a.category AS autotag_category, s.category AS scaleai_category,
       CASE WHEN a.category IS NULL OR s.category IS NULL THEN NULL
            ELSE lower(regexp_replace(a.category, '^\\s+|\\s+$', '', 'g'))
               = lower(regexp_replace(s.category, '^\\s+|\\s+$', '', 'g')) END AS agree
FROM a JOIN s USING (trace_id)
"""

DAILY_AUDIT_COUNTS_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS audit_date, audit_type, stage, strategy,
       count(*) AS audits
FROM (SELECT 'extraction' AS audit_type, timestamp, stage, strategy FROM extraction_audits
      UNION ALL
      SELECT 'category', timestamp, stage, strategy FROM category_audits) u
GROUP BY ALL
"""

TRACE_AUDIT_SUMMARY_SQL = """
SELECT trace_id,
       count(*) FILTER (WHERE kind = 'x') AS extraction_audits,
       count(*) FILTER (WHERE kind = 'c' AND strategy = 'autotag') AS autotag_audits,
       count(*) FILTER (WHERE kind = 'c' AND strategy = 'scaleai') AS scaleai_audits,
       count(*) FILTER (WHERE kind = 'c' AND strategy IS DISTINCT FROM 'autotag'
                        AND strategy IS DISTINCT FROM 'scaleai') AS other_category_audits,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM (SELECT 'x' AS kind, trace_id, timestamp, strategy FROM extraction_audits
      UNION ALL SELECT 'c', trace_id, timestamp, strategy FROM category_audits) u
WHERE trace_id IS NOT NULL
GROUP BY trace_id
"""

AUDIT_INVARIANT_BREAKS_SQL = """
WITH ids AS (
  SELECT trace_id FROM video_records UNION SELECT trace_id FROM extraction_audits
  UNION SELECT trace_id FROM category_audits),
r AS (SELECT trace_id, count(DISTINCT record_offset) AS n FROM video_records GROUP BY trace_id),
x AS (SELECT trace_id, count(*) AS n FROM extraction_audits GROUP BY trace_id),
a AS (SELECT trace_id, count(*) AS n FROM category_audits WHERE strategy = 'autotag' GROUP BY trace_id),
s AS (SELECT trace_id, count(*) AS n FROM category_audits WHERE strategy = 'scaleai' GROUP BY trace_id),
c AS (
  SELECT ids.trace_id, coalesce(r.n, 0) AS records, coalesce(x.n, 0) AS extraction,
         coalesce(a.n, 0) AS autotag, coalesce(s.n, 0) AS scaleai
  FROM ids LEFT JOIN r USING (trace_id) LEFT JOIN x USING (trace_id)
           LEFT JOIN a USING (trace_id) LEFT JOIN s USING (trace_id)
  WHERE ids.trace_id IS NOT NULL)
SELECT * FROM c
WHERE NOT (records >= 1 AND extraction >= 1 AND extraction = autotag AND autotag = scaleai)
"""

ORPHAN_AUDITS_SQL = """
SELECT audit_type, trace_id, timestamp, stage, strategy
FROM (SELECT 'extraction' AS audit_type, trace_id, timestamp, stage, strategy FROM extraction_audits
      UNION ALL
      SELECT 'category', trace_id, timestamp, stage, strategy FROM category_audits) u
WHERE trace_id IS NOT NULL
  AND trace_id NOT IN (SELECT trace_id FROM video_records WHERE trace_id IS NOT NULL)
"""

TRACE_HISTORY_SQL = """
WITH t AS (SELECT arg_min(trace_id, record_offset) AS tid FROM video_records WHERE trace_id IS NOT NULL)
SELECT 'video_records' AS source, published_at AS event_time, retry_counter,
       CAST(NULL AS BOOLEAN) AS failed, CAST(NULL AS VARCHAR) AS stage,
       CAST(NULL AS VARCHAR) AS strategy, CAST(NULL AS INTEGER) AS num_frames,
       CAST(NULL AS VARCHAR) AS category, CAST(NULL AS INTEGER) AS confidence
FROM video_records WHERE trace_id = (SELECT tid FROM t)
UNION ALL
SELECT 'extraction_attempts', attempted_at, retry_counter, failed, NULL, NULL, NULL, NULL, NULL
FROM extraction_attempts WHERE trace_id = (SELECT tid FROM t)
UNION ALL
SELECT 'extraction_audits', timestamp, NULL, NULL, stage, strategy, num_frames, NULL, NULL
FROM extraction_audits WHERE trace_id = (SELECT tid FROM t)
UNION ALL
SELECT 'category_audits', timestamp, NULL, NULL, stage, strategy, NULL, category, confidence
FROM category_audits WHERE trace_id = (SELECT tid FROM t)
"""
