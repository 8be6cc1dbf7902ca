"""A trained category model in place of the constant predictors.

Labels come from the stored audit trail: each trace's current tag (the
latest category audit per predictor), with case and surrounding white space
removed, joined to the trace's video record. Features are the tokens of the
video URL plus a token for the video id, hashed into a fixed-width term
frequency vector. The model is multinomial naive Bayes, trained in one
distributed aggregation pass; its size depends only on the number of hashed
features and of categories, never on the number of videos. Categories are free
text, so those with fewer than one in ``MAX_CATEGORIES`` examples are not learned:
at most that many are left. Prediction runs in the JVM, inside the scan of the
videos.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediatag.operators.prediction import AUTOTAG, category_audit_values

# Hashed features of a video. The fitted model holds one number per category
# and feature.
NUM_FEATURES = 1 << 14
MAX_CATEGORIES = 1000
TOKENS = "_tokens"
LABEL_TEXT = "label_text"


def video_tokens() -> Column:
    """URL tokens (lower case, split on anything but letters and digits) and
    one token for the video id."""
    url = F.split(F.lower(F.coalesce(F.col("video_url"), F.lit(""))), r"[^\p{L}\p{N}]+")
    url = F.filter(url, lambda t: F.length(t) > 0)
    vid = F.array(F.concat(F.lit("vid:"), F.coalesce(F.col("video_id").cast("string"), F.lit("none"))))
    return F.concat(url, vid)


def text_tokens() -> Column:
    """Words of a video's title, description and tags."""
    text = F.concat_ws(" ", "title", "description", "tags")
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 0)


def normalized_category(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def training_examples(videos: DataFrame, tags: DataFrame) -> DataFrame:
    """One example per tagged trace and predictor: its video's fields and the
    normalized current category as ``label_text``."""
    labels = (tags.where(F.col("category").isNotNull())
              .select("trace_id", normalized_category(F.col("category")).alias(LABEL_TEXT))
              .where(F.length(LABEL_TEXT) > 0))
    per_trace = (videos.where(F.col("trace_id").isNotNull())
                 .groupBy("trace_id")
                 .agg(F.min(F.struct("record_offset", "video_id", "video_url")).alias("v"))
                 .select("trace_id", "v.video_id", "v.video_url"))
    return per_trace.join(labels, "trace_id")


def common_categories(examples: DataFrame, most: int = MAX_CATEGORIES) -> DataFrame:
    """The examples whose category has at least one in ``most`` of them all."""
    counts = examples.groupBy(LABEL_TEXT).agg(F.count("*").alias("n"))
    total = examples.agg(F.count("*").alias("total")).scalar()
    return examples.join(counts.where(F.col("n") * most >= total), LABEL_TEXT, "left_semi")


def train_category_model(examples: DataFrame, smoothing: float = 1.0,
                         num_features: int = NUM_FEATURES, tokens: Column | None = None) -> PipelineModel:
    """Fit a label index, hashed features and naive Bayes; the returned model
    hashes, classifies and maps the class back to its category name. It learns
    from ``tokens``, by default those of the video's URL and id.
    """
    # The label index and the classifier each pass over the examples; keeping
    # them (memory, then disk) saves recomputing the label join. A lost block
    # is recomputed from its lineage.
    prepared = common_categories(examples).withColumn(
        TOKENS, video_tokens() if tokens is None else tokens).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        index = StringIndexer(inputCol=LABEL_TEXT, outputCol="label", handleInvalid="skip").fit(prepared)
        hashing = HashingTF(inputCol=TOKENS, outputCol="features",
                            numFeatures=num_features)
        classifier = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                                modelType="multinomial").fit(index.transform(hashing.transform(prepared)))
    finally:
        prepared.unpersist()
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=index.labels)
    return PipelineModel(stages=[hashing, classifier, to_name])


def apply_category_model(videos: DataFrame, model: PipelineModel,
                         tokens: Column | None = None) -> DataFrame:
    """The videos with ``predicted_category`` and ``predicted_confidence``
    (the model's probability of that category, as a percentage)."""
    scored = model.transform(videos.withColumn(TOKENS, video_tokens() if tokens is None else tokens))
    confidence = F.round(F.array_max(vector_to_array("probability")) * 100).cast("int")
    return scored.withColumn("predicted_confidence", confidence).drop(
        TOKENS, "features", "rawPrediction", "probability", "prediction")


def tag_with_model(videos: DataFrame, model: PipelineModel, strategy: str = AUTOTAG,
                   clock: Column | None = None) -> DataFrame:
    """One category audit per video, from the trained model."""
    scored = apply_category_model(videos, model)
    values = category_audit_values(F.col("trace_id"), strategy, clock,
                                   F.col("predicted_category"), F.col("predicted_confidence"))
    return scored.select(*[c.alias(n) for n, c in values.items()])
