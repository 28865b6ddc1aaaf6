"""Learn a video's category from its text, and label every video with a predicted category.

A Spark ML pipeline: each word of title and tags counts once per video, words seen in
fewer than three training videos are left out, and IDF weights are scaled to unit
length for multinomial naive Bayes.  Descriptions and channel names say little about
the category and are not used.  Training and scoring are distributed; the fitted
model is stored with the lake.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, IndexToString, Normalizer, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import Lake
from vidlake.operators.categories import KEY, category_items, with_category_key
from vidlake.operators.joins import broadcast_if_small
from vidlake.operators.snapshot import latest_snapshot
from vidlake.sources.tables import read_table, video_stats

TEXT_COLUMNS = ["title", "tags"]


def labelled_examples(stats: DataFrame, lists: DataFrame) -> DataFrame:
    """Latest snapshot per (region, video) whose category id is a listed category; holdout marked.

    The held-out fifth is chosen by a hash of the video id, never by label,
    so every snapshot of one video falls on the same side.
    """
    snap = latest_snapshot(stats, payload=[*TEXT_COLUMNS, "category_id"])
    ids = broadcast_if_small(with_category_key(category_items(lists)).select(KEY).distinct())
    known = snap.join(ids, snap["category_id"] == ids[KEY], "left_semi")
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS])
    return known.withColumn("text", text).withColumn("holdout", F.pmod(F.xxhash64("video_id"), F.lit(5)) == 0)


def category_pipeline(vocabulary: int = 8192) -> Pipeline:
    """Words, weights and classifier; labels and words are learned from the training rows only."""
    return Pipeline(stages=[
        StringIndexer(inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\s\|\"',.!?()\[\]:;/#]+", toLowercase=True),
        CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=vocabulary, minDF=3, binary=True),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial"),
    ])


def train_and_label(examples: DataFrame, model_path: str) -> DataFrame:
    """Fit on non-held-out examples, store the model, and label every example."""
    labelled = examples.withColumn("known_category", F.col("category_id").cast("string"))
    category_pipeline().fit(labelled.where(~F.col("holdout"))).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    scored = back.transform(model.transform(labelled))
    return scored.select("region", "video_id", "category_id", F.col("predicted").cast("long").alias("predicted"), "holdout")


def predict_video_category(spark: SparkSession, folder: str) -> DataFrame:
    """Label every (region, video) latest snapshot with a category learned from its text."""
    lake = Lake.fresh(spark, "predict_video_category")
    examples = labelled_examples(video_stats(spark, folder), read_table(spark, folder, "category_lists"))
    return train_and_label(examples, lake.path("models", "category_classifier"))
