"""Forecast a video's views on its next trending day from how views grew so far."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.config import Lake
from vidlake.plans.trends import daily_view_growth

FEATURES = ["by_age", "by_rows", "last_growth", "is_first"]
HELD_OUT = (0.1, 1 / 3)


def growth_features(daily: DataFrame) -> DataFrame:
    """Features of every (region, video_id, day, views) row from its video's rows up to that day, and the next row's day and views.

    A video gains the less the longer it has trended, about in proportion to one
    over its days; the last growth tells how far it departs from that.
    """
    own = Window.partitionBy("region", "video_id").orderBy("day")
    age = F.datediff("day", F.min("day").over(own)) + 1
    seen = F.row_number().over(own)
    before = F.lag("views").over(own)
    days = F.greatest(F.datediff("day", F.lag("day").over(own)), F.lit(1))
    rows = daily.select(
        "region", "video_id", "day", "views",
        F.lead("day").over(own).alias("next_day"),
        F.lead("views").over(own).alias("next_views"),
        F.log1p(1 / age).alias("by_age"),
        F.log1p(1 / seen).alias("by_rows"),
        F.coalesce((F.log1p("views") - F.log1p(before)) / days, F.lit(0.0)).alias("last_growth"),
        F.when(before.isNull(), 1.0).otherwise(0.0).alias("is_first"),
    )
    return rows.withColumn("growth", F.log1p("next_views") - F.log1p("views"))


def cutoff_day(rows: DataFrame) -> dt.date | None:
    """The day after which about a fifth of the next days lie; between a tenth and a third wherever the days allow."""
    per_day = sorted((r["next_day"], r["count"]) for r in rows.where("next_day is not null").groupBy("next_day").count().collect())  # calendar days
    total = later = sum(n for _, n in per_day)
    best = None
    for day, n in per_day:
        later -= n
        share = later / total
        outside = max(HELD_OUT[0] - share, share - HELD_OUT[1], 0)
        if best is None or (outside, abs(share - 0.2)) < best[0]:
            best = ((outside, abs(share - 0.2)), day)
    return best[1] if best else None


def fit_growth(rows: DataFrame) -> PipelineModel | None:
    """Learn the logarithm of growth from rows with a next day; the loss bears with outliers, such as ids shared by many videos."""
    known = rows.where("growth is not null")
    if known.limit(10).count() < 10:
        return None
    regression = LinearRegression(labelCol="growth", predictionCol="expected_growth", loss="huber", regParam=1e-6, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(known)


def forecast(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_views``; without a model, views stay as they are."""
    expected = model.transform(rows) if model else rows.withColumn("expected_growth", F.lit(0.0))
    return expected.withColumn("predicted_views", F.greatest(F.expm1(F.log1p("views") + F.col("expected_growth")), F.lit(0.0)))


def forecast_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every video's forecast views on its next trending day, by a model of the days up to a cutoff.

    Rows whose next day lies after the cutoff are held out, to measure the model.
    It is stored under the lake for later scoring.
    """
    lake = Lake.fresh(spark, "forecast_views")
    rows = growth_features(daily_view_growth(spark, folder).where("views >= 0").select("region", "video_id", "day", "views")).checkpoint()
    cutoff = cutoff_day(rows)
    model = fit_growth(rows.where(F.col("next_day") <= F.lit(cutoff)))
    if model:
        model.write().save(lake.path("models", "view_growth"))
    held_out = F.coalesce(F.col("next_day") > F.lit(cutoff), F.lit(False))
    return forecast(rows, model).select("region", "video_id", "day", "views", "next_day", "next_views", "predicted_views", held_out.alias("holdout"))
