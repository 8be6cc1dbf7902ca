"""Tagging videos with a category model trained on the stored audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.operators.model import (
    LABEL_TEXT,
    apply_category_model,
    tag_with_model,
    text_tokens,
    train_category_model,
    training_examples,
)
from mediatag.plans.audits import latest_tags_of
from mediatag.plans.catalogue import compared_category
from mediatag.sources.tables import read_table

# Texts are short beside the vocabulary, so unseen words must weigh little.
TEXT_SMOOTHING = 0.1
# A video's own category must not speak for itself, so each part of the videos is
# judged by a model learned from the others.
PARTS = 5
# Sureness (percent) from which another category makes the editors' one suspect.
LEAST_DOUBT = 50


def labeled_examples(spark: SparkSession, tables: str) -> DataFrame:
    videos = read_table(spark, tables, "video_records")
    tags = latest_tags_of(read_table(spark, tables, "category_audits"))
    return training_examples(videos, tags)


def tag_videos_with_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record tagged by the model trained on all labelled traces."""
    examples = labeled_examples(spark, tables)
    model = train_category_model(examples)
    return tag_with_model(read_table(spark, tables, "video_records"), model)


def categorise(details: DataFrame) -> DataFrame:
    """``video_id, category, confidence`` for the videos without a category.

    Learned from the title, description and tags of those that have one. A
    video without any text gets the most likely category; without a single
    categorised video the category is NULL and the confidence 0.
    """
    details = details.withColumn(LABEL_TEXT, compared_category("category"))
    examples = details.where(F.col(LABEL_TEXT).isNotNull())
    uncategorised = details.where(F.col(LABEL_TEXT).isNull())
    if examples.isEmpty():
        return uncategorised.select("video_id", F.lit(None).cast("string").alias("category"),
                                    F.lit(0).alias("confidence"))
    model = train_category_model(examples, smoothing=TEXT_SMOOTHING, tokens=text_tokens())
    return apply_category_model(uncategorised, model, text_tokens()).select(
        "video_id", F.col("predicted_category").alias("category"),
        F.col("predicted_confidence").alias("confidence"))


def categorise_videos(spark: SparkSession, tables: str) -> DataFrame:
    """A category for every video that the editors have left without one."""
    return categorise(read_table(spark, tables, "video_details"))


def misfits(details: DataFrame, least_doubt: int = LEAST_DOUBT) -> DataFrame:
    """``video_id, category, suggested, doubt`` of the videos whose texts fit another category.

    ``doubt`` is how sure the model is of the suggested category, in percent.
    Videos without a category are not judged, nor are those without any text.
    """
    judged = details.select("video_id", "title", "description", "tags", compared_category("category").alias(
        LABEL_TEXT), F.pmod(F.xxhash64("video_id"), F.lit(PARTS)).alias("part")).where(F.col(LABEL_TEXT).isNotNull())
    found = judged.select("video_id", F.col(LABEL_TEXT).alias("category"), F.col(LABEL_TEXT).alias("suggested"),
                          F.lit(0).alias("doubt")).limit(0)
    for part in range(PARTS):
        others = judged.where(F.col("part") != part)
        if others.isEmpty():
            continue
        model = train_category_model(others, smoothing=TEXT_SMOOTHING, tokens=text_tokens())
        worded = judged.where((F.col("part") == part) & (F.size(text_tokens()) > 0))
        found = found.union(apply_category_model(worded, model, text_tokens()).select(
            "video_id", LABEL_TEXT, "predicted_category", "predicted_confidence"))
    return found.where((F.col("category") != F.col("suggested")) & (F.col("doubt") >= least_doubt))


def suspect_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Videos whose editors' category does not fit their texts, for editors to look at."""
    return misfits(read_table(spark, tables, "video_details"))
