"""Analyses of trending behaviour: spans, growth, tags, overlap, lateness and data quality.

All run over the raw statistics table (or the analytics table where a
category title is needed).  Per-video reductions are aggregates, which Spark
combines inside each task before shuffling, so a placeholder id shared by a
large share of rows never lands whole in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.functions import iso_instant, trending_day, utc_date, utc_hour, utc_midnight
from vidlake.operators.categories import KEY, category_items, with_category_key
from vidlake.operators.joins import broadcast_if_small
from vidlake.operators.snapshot import keep_greatest, latest_snapshot, top_k, with_day
from vidlake.plans.analytics import analytics_rows, video_snapshots
from vidlake.sources.tables import read_table, video_stats

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics rows with a video id and a parsable trending day."""
    return with_day(video_stats(spark, folder)).where(F.col("video_id").isNotNull() & F.col("day").isNotNull())


def trending_days_per_video(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and video: first and last trending day, distinct days, rows and gaps."""
    per = _dated(spark, folder).groupBy("region", "video_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"),
        F.count(F.lit(1)).alias("rows"),
    )
    gaps = F.datediff("last_day", "first_day").cast("long") + 1 - F.col("days")
    return per.withColumn("gaps", gaps)


def time_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and video: days from publishing (earliest parsable publish time) to first trending."""
    per = _dated(spark, folder).groupBy("region", "video_id").agg(
        F.min(iso_instant("publish_time")).alias("publish_at"), F.min("day").alias("first_day")
    )
    return per.withColumn("days_to_trend", F.datediff("first_day", utc_date("publish_at")).cast("int"))


def cross_region_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos that trended in two or more regions, with where they trended first."""
    per = _dated(spark, folder).groupBy("video_id").agg(
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.min(F.struct("day", "region")).alias("_first"),
    )
    return per.where(F.size("regions") >= 2).select(
        "video_id", "regions", F.size("regions").cast("int").alias("n_regions"),
        F.col("_first")["day"].alias("first_day"), F.col("_first")["region"].alias("first_region"),
    )


def daily_view_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per video, region and trending day: views gained since the previous trending day."""
    daily = keep_greatest(
        _dated(spark, folder), ["region", "video_id", "day"], [F.col("views"), F.col("landed_at")], ["views"]
    )
    w = Window.partitionBy("region", "video_id").orderBy("day")
    return daily.select(
        "region", "video_id", "day", "views",
        F.lag("day").over(w).alias("prev_day"),
        (F.col("views") - F.lag("views").over(w)).alias("views_gain"),
    )


def normalized_tags(tags: str = "tags") -> F.Column:
    """Tags split on ``|``: trimmed, one pair of surrounding quotes removed, trimmed again, lower-cased."""
    pieces = F.split(F.coalesce(F.col(tags), F.lit("")), r"\|")
    cleaned = F.transform(
        pieces, lambda p: F.lower(F.trim(F.regexp_replace(F.trim(p), r'(?s)^"(.*)"\z', "$1")))
    )
    return F.array_distinct(F.filter(cleaned, lambda t: t != ""))


def tag_frequencies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most used tags per region over each video's latest snapshot."""
    snap = latest_snapshot(video_stats(spark, folder), payload=["tags"])
    tags = snap.select("region", F.explode(normalized_tags()).alias("tag"))
    per = tags.groupBy("region", "tag").agg(F.count(F.lit(1)).alias("videos"))
    ranked = top_k(per, ["region"], [F.desc("videos"), F.asc("tag")], k)
    return ranked.select("region", F.col("rank").cast("int"), "tag", "videos")


def category_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's daily share of a region's distinct trending videos (analytics table)."""
    rows = with_day(analytics_rows(spark, folder)).where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
    per = rows.groupBy("region", "day", "category_id").agg(
        F.max("snippet_title").alias("category"), F.count_distinct("video_id").alias("videos")
    )
    totals = rows.groupBy("region", "day").agg(F.count_distinct("video_id").alias("_all"))
    return per.join(totals, ["region", "day"]).select(
        "region", "day", "category_id", "category", "videos", (F.col("videos") / F.col("_all")).alias("share")
    )


def disabled_features_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and category: videos with comments or ratings disabled, or removed."""
    base = video_snapshots(analytics_rows(spark, folder), ["category_id", "comments_disabled", "ratings_disabled", "video_error_or_removed"])
    def on(c: str) -> F.Column:
        return F.count(F.when(F.col(c), 1))

    per = base.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("videos"),
        on("comments_disabled").alias("comments_off"),
        on("ratings_disabled").alias("ratings_off"),
        on("video_error_or_removed").alias("removed"),
    )
    return per.withColumn("comments_off_share", F.col("comments_off") / F.col("videos")).withColumn(
        "ratings_off_share", F.col("ratings_off") / F.col("videos")
    )


def regional_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of regions: videos trending in both, in either, and their Jaccard similarity.

    Video pairs come from a self-join on video_id of the distinct
    (region, video) rows, so each video yields at most one row per pair of its
    regions.  The pair list itself joins the per-region counts, one row per region.
    """
    vr = _dated(spark, folder).select("region", "video_id").distinct()
    a, b = vr.alias("a"), vr.alias("b")
    shared = (
        a.join(b, (F.col("a.video_id") == F.col("b.video_id")) & (F.col("a.region") < F.col("b.region")))
        .groupBy(F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b"))
        .agg(F.count(F.lit(1)).alias("both"))
    )
    sizes = vr.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    pairs = sa.join(F.broadcast(sb), F.col("sa.region") < F.col("sb.region")).select(
        F.col("sa.region").alias("region_a"), F.col("sb.region").alias("region_b"),
        F.col("sa.n").alias("na"), F.col("sb.n").alias("nb"),
    )
    out = pairs.join(shared, ["region_a", "region_b"], "left").withColumn("both", F.coalesce("both", F.lit(0)).cast("long"))
    either = F.col("na") + F.col("nb") - F.col("both")
    return out.select("region_a", "region_b", "both", either.alias("either"), (F.col("both") / either).alias("jaccard"))


def late_arrivals_report(spark: SparkSession, folder: str, threshold_hours: float = 48) -> DataFrame:
    """Per region and trending day: rows, rows landed late, and the longest lag in hours."""
    rows = with_day(video_stats(spark, folder)).where(F.col("day").isNotNull())
    lag = (F.unix_micros("landed_at") - F.unix_micros(utc_midnight("day"))) / F.lit(3.6e9)
    return rows.withColumn("_lag", lag).groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_lag") > threshold_hours, 1)).alias("late_rows"),
        F.max("_lag").alias("max_lag_hours"),
    )


def publish_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and UTC publish hour: trending videos (latest snapshots) and their views."""
    snap = latest_snapshot(video_stats(spark, folder), payload=["publish_time", "views"])
    hour = utc_hour(iso_instant("publish_time"))
    return snap.where(hour.isNotNull()).groupBy("region", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views")
    )


def statistics_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: rows, exact repeats, repeated keys, bad dates, NULL views, unknown categories, bad ids."""
    stats = video_stats(spark, folder)
    keys = broadcast_if_small(with_category_key(category_items(read_table(spark, folder, "category_lists"))).select(KEY).distinct())
    flagged = stats.join(keys, stats["category_id"] == keys[KEY], "left").withColumn("_known", F.col(KEY).isNotNull())
    counts = flagged.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(trending_day("trending_date").isNull(), 1)).alias("bad_dates"),
        F.count(F.when(F.col("views").isNull(), 1)).alias("null_views"),
        F.count(F.when(~F.col("_known"), 1)).alias("unknown_category"),
        F.count(F.when(~F.coalesce(F.col("video_id").rlike(r"^[A-Za-z0-9_-]{11}\z"), F.lit(False)), 1)).alias("invalid_ids"),
    )
    distinct_rows = stats.groupBy(*stats.columns).count().groupBy("region").agg(F.count(F.lit(1)).alias("_distinct"))
    repeated = (
        stats.where(F.col("video_id").isNotNull() & F.col("trending_date").isNotNull())
        .groupBy("region", "video_id", "trending_date").count().where(F.col("count") > 1)
        .groupBy("region").agg(F.count(F.lit(1)).alias("repeated_keys"))
    )
    out = counts.join(distinct_rows, "region").join(repeated, "region", "left")
    return out.select(
        "region", "rows", (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        "bad_dates", "null_views", "unknown_category", "invalid_ids",
    )


def approx_distinct_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month: exact rows and an approximate distinct video count (HyperLogLog++, 1% rsd)."""
    rows = _dated(spark, folder).withColumn("month", F.trunc("day", "month"))
    return rows.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("video_id", rsd=0.01).alias("videos")
    )


def views_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of latest views per region and category."""
    snap = latest_snapshot(video_stats(spark, folder), payload=["views", "category_id"])
    base = snap.where(F.col("views").isNotNull() & F.col("category_id").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], 10000)
    per = base.groupBy("region", "category_id").agg(F.count(F.lit(1)).alias("videos"), q.alias("_q"))
    return per.select("region", "category_id", "videos", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---- least squares ------------------------------------------------------------------------

TERMS = ["intercept", "likes", "dislikes", "comments"]


def _solve(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve the normal equations of each region from its moment sums."""
    for g in groups:
        for row in g.itertuples(index=False):
            n = int(row.n)
            xtx = np.array(row.xtx, dtype=float).reshape(4, 4)
            xty = np.array(row.xty, dtype=float)
            if n < 5 or np.linalg.matrix_rank(xtx) < 4:
                continue
            beta = np.linalg.solve(xtx, xty)
            sse = row.yy - 2 * beta @ xty + beta @ xtx @ beta
            sst = row.yy - row.y ** 2 / n
            r2 = float(1 - sse / sst) if sst > 0 else None
            yield pd.DataFrame(
                {"region": row.region, "term": TERMS, "coefficient": beta, "r2": [r2] * 4, "n": [n] * 4}
            )


def popularity_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, least-squares fit of ln(1+views) on ln(1+likes), ln(1+dislikes), ln(1+comments).

    The moment sums (X'X, X'y, y'y) are aggregated by Spark per region; only
    those few numbers per region reach the small solver.
    """
    snap = latest_snapshot(video_stats(spark, folder), payload=["views", "likes", "dislikes", "comment_count"])
    cols = ["views", "likes", "dislikes", "comment_count"]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & (F.col(c) >= 0)
    logs = snap.where(ok).select("region", *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols])
    x = [F.lit(1.0), F.col("likes"), F.col("dislikes"), F.col("comment_count")]
    moments = logs.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(a * b) for a in x for b in x]).alias("xtx"),
        F.array(*[F.sum(a * F.col("views")) for a in x]).alias("xty"),
        F.sum(F.col("views") * F.col("views")).alias("yy"),
        F.sum("views").alias("y"),
    )
    schema = "region string, term string, coefficient double, r2 double, n long"
    return moments.mapInPandas(_solve, schema)


def channel_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and channel, the share of its videos in each known category over latest snapshots."""
    stats = with_day(video_stats(spark, folder)).where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
    order = [F.col(c) for c in ("day", "views", "landed_at", "category_id", "channel_title")]
    snap = keep_greatest(stats, ["region", "video_id"], order, ["category_id", "channel_title"])
    ids = broadcast_if_small(with_category_key(category_items(read_table(spark, folder, "category_lists"))).select(KEY).distinct())
    known = snap.join(ids, snap["category_id"] == ids[KEY], "left_semi").where(F.col("channel_title").isNotNull())
    per = known.groupBy("region", "channel_title", "category_id").agg(F.count(F.lit(1)).alias("videos"))
    total = F.sum("videos").over(Window.partitionBy("region", "channel_title"))
    return per.withColumn("channel_videos", total).withColumn("share", F.col("videos") / F.col("channel_videos"))
