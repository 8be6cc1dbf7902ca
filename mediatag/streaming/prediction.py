"""Predictors as streams.

A predictor reads the videos of its topic and appends one category audit per
record to the category-audit topic, under its own query name and checkpoint
(and its own producer folder of that topic). ``start_merged_predictions``
runs both predictors in one query with a single writer instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mediatag.operators.prediction import (
    AUTOTAG,
    SCALEAI,
    merge_category_audits,
    predict_autotag,
    predict_scaleai,
)
from mediatag.operators.user_code import Model, predict_with
from mediatag.schemas import CATEGORY_AUDIT
from mediatag.sources import topics
from mediatag.streaming.runner import AVAILABLE_NOW, Layout

Predictor = Callable[[DataFrame, Column | None], DataFrame]

PREDICTORS: dict[str, Predictor] = {AUTOTAG: predict_autotag, SCALEAI: predict_scaleai}
# The topic each predictor reads; the topic is spelled scale_ai, the strategy scaleai.
PREDICTOR_TOPICS = {AUTOTAG: topics.AUTOTAG_TOPIC, SCALEAI: topics.SCALE_AI_TOPIC}


def start_predictor(videos: DataFrame, strategy: str, layout: Layout,
                    trigger: dict | None = None,
                    predictor: Predictor | None = None) -> StreamingQuery:
    """Run one predictor over a stream of videos into the category-audit topic."""
    predict = predictor or PREDICTORS[strategy]
    audits = predict(videos, None)
    name = f"{strategy}_prediction"
    return topics.append(topics.unkeyed(audits, CATEGORY_AUDIT), layout.topics,
                         topics.CATEGORY_AUDIT_TOPIC, strategy, layout.checkpoint(name),
                         trigger or AVAILABLE_NOW, name)


def start_merged_predictions(videos: DataFrame, layout: Layout,
                             trigger: dict | None = None) -> StreamingQuery:
    """Both predictors over every video, merged and written by one writer."""
    audits = merge_category_audits(predict_autotag(videos), predict_scaleai(videos))
    return topics.append(topics.unkeyed(audits, CATEGORY_AUDIT), layout.topics,
                         topics.CATEGORY_AUDIT_TOPIC, "merged",
                         layout.checkpoint("merge_category_audits"), trigger or AVAILABLE_NOW,
                         "merge_category_audits")


def predict_topics(spark: SparkSession, layout: Layout,
                   models: dict[str, Callable[[], Model]] | None = None) -> DataFrame:
    """Category audits of both predictors, each over the stream of its own topic.

    ``models`` gives the loader of a user's model for a predictor, by strategy.
    """
    parts = []
    for strategy, topic in PREDICTOR_TOPICS.items():
        videos = topics.read_topic(spark, layout.topics, topic, streaming=True)
        load = (models or {}).get(strategy)
        parts.append(predict_with(videos, load, strategy) if load else PREDICTORS[strategy](videos, None))
    return merge_category_audits(*parts)
