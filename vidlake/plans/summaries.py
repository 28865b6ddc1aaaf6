"""Distinct videos of any span of months, from stored sketches that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.config import Lake
from vidlake.operators.snapshot import with_day
from vidlake.sources.tables import video_stats

# 2^14 registers give a standard error of 0.8 %, at 16 KB or less a sketch.
REGISTERS_LOG2 = 14
SUMMARY_SCHEMA = "region string, videos binary, month date"


def monthly_sketches(statistics: DataFrame) -> DataFrame:
    """One sketch of the distinct video ids per region and trending month."""
    dated = with_day(statistics).where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
    return dated.groupBy("region", F.trunc("day", "month").alias("month")).agg(F.hll_sketch_agg("video_id", REGISTERS_LOG2).alias("videos"))


def add_to_summaries(statistics: DataFrame, path: str) -> None:
    """Add new statistics to the stored summaries: a further sketch in each month they hold.

    Sketches of a month are merged when read, and rows added twice count
    once, so an interrupted run is simply repeated.
    """
    monthly_sketches(statistics).hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)


def videos_by_span(summaries: DataFrame) -> DataFrame:
    """Approximate distinct videos for every region and span of its months; region NULL is all regions together."""
    per_region = summaries.groupBy("region", "month").agg(F.hll_union_agg("videos").alias("videos"))
    everywhere = summaries.groupBy("month").agg(F.hll_union_agg("videos").alias("videos")).withColumn("region", F.lit(None).cast("string"))
    monthly = per_region.unionByName(everywhere).checkpoint()  # a row per region and month
    first, later = monthly.select("region", F.col("month").alias("from_month")).alias("a"), monthly.alias("b")
    spans = first.join(later, F.col("a.region").eqNullSafe(F.col("b.region")) & (F.col("from_month") <= F.col("month")))
    upto = Window.partitionBy("a.region", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("videos").over(upto))
    return spans.select("a.region", "from_month", F.col("month").alias("to_month"), estimate.alias("videos"))


def distinct_videos_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise statistics once per region and month, then answer every span of months from the summaries alone."""
    path = Lake.fresh(spark, "distinct_videos_by_span").path("analytics", "monthly_videos")
    add_to_summaries(video_stats(spark, folder), path)
    return videos_by_span(spark.read.schema(SUMMARY_SCHEMA).parquet(path))
