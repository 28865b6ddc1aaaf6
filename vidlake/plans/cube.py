"""Dashboard totals at every level of region, month and category."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import Lake
from vidlake.operators.snapshot import with_day
from vidlake.plans.lake import build_analytics
from vidlake.sinks.tables import qualified, write_table

LEVELS = ["region", "month", "category_id"]
COUNTERS = {"views": "views", "likes": "likes", "dislikes": "dislikes", "comment_count": "comments"}
CUBE_TABLE = "dashboard_totals"


def _once_per_group(rows: DataFrame, unit: str) -> DataFrame:
    """One row per distinct ``unit`` in every group of every level, with its greatest counters there.

    Rows are reduced to one per finest group and unit first, so that only
    those, not all rows, are repeated for the eight levels.
    """
    known = rows.where(F.col(unit).isNotNull())
    greatest = [F.max(c).alias(c) for c in (*COUNTERS, "snippet_title")]
    cells = known.groupBy(*LEVELS, unit).agg(*greatest)
    sets = [[*chosen, unit] for n in range(len(LEVELS) + 1) for chosen in combinations(LEVELS, n)]
    return cells.groupingSets(sets, *LEVELS, unit).agg(F.grouping_id().alias("level"), *greatest)


def cube_totals(analytics: DataFrame) -> DataFrame:
    """Distinct videos and channels, and counters summed over videos, per combination of region, month and category.

    Counters are cumulative, so a video counts once in each group, with its
    greatest value there.  NULL in a level's column means all; rows without a
    video id or a real trending day are left out.
    """
    dated = with_day(analytics).where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
    rows = dated.withColumn("month", F.trunc("day", "month"))
    videos = _once_per_group(rows, "video_id").select("level", *LEVELS, "snippet_title", F.lit(1).alias("videos"), F.lit(0).alias("channels"), *COUNTERS)
    nothing = [F.lit(None).cast("long").alias(c) for c in COUNTERS]
    channels = _once_per_group(rows, "channel_title").select("level", *LEVELS, "snippet_title", F.lit(0).alias("videos"), F.lit(1).alias("channels"), *nothing)
    totals = videos.unionByName(channels).groupBy("level", *LEVELS).agg(
        F.max("snippet_title").alias("title"),
        F.sum("videos").alias("videos"),
        F.sum("channels").alias("channels"),
        *[F.sum(c).alias(name) for c, name in COUNTERS.items()],
    )
    category = F.when(F.col("category_id").isNotNull(), F.col("title")).alias("category")
    return totals.select(*LEVELS, category, "videos", "channels", *COUNTERS.values())


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the totals of the analytics table for every combination of region, month and category."""
    lake = Lake.fresh(spark, "dashboard_cube")
    analytics = spark.table(build_analytics(spark, folder, lake))
    table = qualified(lake.analytics_db, CUBE_TABLE)
    totals = cube_totals(analytics)
    return spark.table(table) if write_table(totals, table, lake.path("analytics", CUBE_TABLE), "overwrite") else totals
