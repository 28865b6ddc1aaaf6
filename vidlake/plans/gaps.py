"""Days missing from a video's history: lost in landing, or days on which it didn't trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.functions.dates import trending_day
from vidlake.operators.joins import broadcast_if_small
from vidlake.plans.raw_statistics import parse_raw_statistics_files
from vidlake.plans.restore import with_restored_ids
from vidlake.sources.tables import video_stats

HISTORY_KEY = ["region", "video_id", "day"]


def trending_days(rows: DataFrame) -> DataFrame:
    """Distinct region, video and day of statistics rows, under restored ids.

    Rows without a region, a recoverable id or a real date belong to no history.
    """
    known = with_restored_ids(rows).where("restored is not null and region is not null")
    return known.select("region", "video_id", trending_day().alias("day")).where("day is not null").distinct()


def missing_days(landed: DataFrame, recorded: DataFrame) -> DataFrame:
    """Every day between a video's first and last of ``landed`` on which it has no row.

    Both inputs are distinct days as of :func:`trending_days`; ``recorded`` are those
    of the raw records.  ``landing_gap`` tells that the day was lost on its way: the
    raw records have the video on it, or no video of the region landed that day.
    """
    order = Window.partitionBy("region", "video_id").orderBy("day")
    jumps = landed.withColumn("next", F.lead("day").over(order)).where(F.datediff("next", "day") > 1)
    missing = jumps.select("region", "video_id", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"))
    videos = landed.groupBy("region", "day").agg(F.count("*").alias("region_videos"))
    found = missing.join(recorded.withColumn("in_raw_files", F.lit(True)), HISTORY_KEY, "left")
    counted = found.join(broadcast_if_small(videos), ["region", "day"], "left")
    in_raw, others = F.coalesce("in_raw_files", F.lit(False)), F.coalesce("region_videos", F.lit(0).cast("long"))
    return counted.select(*HISTORY_KEY, in_raw.alias("in_raw_files"), others.alias("region_videos"), (in_raw | (others == 0)).alias("landing_gap"))


def video_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The missing days of every video's history, and whether each is a gap in landing.

    Tells a data team which objects to land again, and which holes in a chart are real.
    """
    return missing_days(trending_days(video_stats(spark, folder)), trending_days(parse_raw_statistics_files(spark, folder)))
