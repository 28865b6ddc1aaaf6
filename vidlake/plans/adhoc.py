"""The lake's ad hoc queries: previews, region filters and statistics-category joins.

Category documents of several countries list the same ids, and these joins
keep every matching item: a statistics row matched by n documents appears n
times.  The analytics table (see :mod:`vidlake.plans.lake`) keeps one
category per id instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators.categories import (
    KEY,
    category_items,
    flatten_category_lists as flatten_lists,
    join_categories,
    unmatched_statistics,
    with_category_key,
)
from vidlake.operators.cleanse import select_regions
from vidlake.schemas import CLEAN_REGIONS, CLEAN_STATISTICS_COLUMNS
from vidlake.sources.tables import read_table, video_stats


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return category_items(read_table(spark, folder, "category_lists"))


def preview_limit(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the raw statistics table (a preview; which rows is left open)."""
    return video_stats(spark, folder).select(*CLEAN_STATISTICS_COLUMNS).limit(n)


def filter_region_eq(spark: SparkSession, folder: str, region: str = "ca") -> DataFrame:
    """All raw statistics rows whose region equals ``region`` exactly (case counts)."""
    return video_stats(spark, folder).where(F.col("region") == region).select(*CLEAN_STATISTICS_COLUMNS)


def join_cast_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every statistics row with every category item whose integer id equals its category_id."""
    stats = video_stats(spark, folder).select(*CLEAN_STATISTICS_COLUMNS)
    return join_categories(stats, _items(spark, folder))


def join_filter_project(spark: SparkSession, folder: str, region: str = "ca") -> DataFrame:
    """Title, category id and category title of one region's rows joined to category items."""
    stats = video_stats(spark, folder).where(F.col("region") == region).select("title", "category_id")
    return join_categories(stats, _items(spark, folder), ["title", "category_id", "snippet_title"])


def join_clean_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean statistics (ca, gb, us) with every clean category item on category id."""
    stats = select_regions(video_stats(spark, folder), CLEAN_REGIONS).select(*CLEAN_STATISTICS_COLUMNS)
    return join_categories(stats, _items(spark, folder))


def flatten_category_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One clean category row per listed item of every crawled category document."""
    return flatten_lists(read_table(spark, folder, "category_lists"))


def category_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per integer category id: items listing it, countries, and its distinct titles.

    ``items`` is the factor by which the fan-out joins multiply a matching row.
    """
    flat = with_category_key(flatten_lists(read_table(spark, folder, "category_lists")))
    return flat.groupBy(F.col(KEY).alias("category_id")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("country").alias("countries"),
        F.array_sort(F.collect_set("snippet_title")).alias("titles"),
    )


def uncategorized_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and category id, statistics rows that match no category item."""
    lost = unmatched_statistics(video_stats(spark, folder), _items(spark, folder))
    return lost.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos")
    )


def dedup_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The raw statistics table without exact repeated rows (all 18 columns equal)."""
    return video_stats(spark, folder).dropDuplicates()


