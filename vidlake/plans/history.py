"""Enrich statistics with the category data that was valid when each row landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators.joins import broadcast_if_small
from vidlake.plans.categories import category_candidates, category_history_of
from vidlake.schemas import CLEAN_STATISTICS_COLUMNS
from vidlake.sources.tables import read_table, video_stats

# Versions are matched within periods of this many days, counted from 1970, so that a row
# meets only the versions of its own period, however long the history grows.
PERIOD_DAYS = 30


def _period(instant: str | Column) -> Column:
    return F.floor(F.unix_micros(instant) / F.lit(PERIOD_DAYS * 86_400_000_000)).cast("int")


def enrich_as_of(statistics: DataFrame, versions: DataFrame) -> DataFrame:
    """Every statistics row with the version of its country's category that held at ``landed_at``.

    ``versions`` are rows of :func:`vidlake.plans.categories.category_history_of`.
    Intervals of one category don't overlap, so a row meets one version at most;
    without any, its category columns are NULL.  A version is listed under each
    period it spans up to the last landing, and rows meet it by an equality join on
    country, category and period, which Spark can broadcast or split where a
    category is frequent.
    """
    last = statistics.agg(F.max(_period("landed_at"))).first()[0]
    starts, ends = _period("valid_from"), F.least(F.coalesce(_period("valid_to"), F.lit(last)), F.lit(last))
    spans = versions.where(starts <= ends).select(
        "country", F.col("category_id").alias("version_category"), F.explode(F.sequence(starts, ends)).alias("period"),
        F.col("valid_from").alias("category_valid_from"), "valid_to", "snippet_title", "snippet_assignable",
    )
    holds = (
        (F.upper("region") == F.col("country"))
        & (F.col("category_id") == F.col("version_category"))
        & (_period("landed_at") == F.col("period"))
        & (F.col("category_valid_from") <= F.col("landed_at"))
        & (F.col("valid_to").isNull() | (F.col("landed_at") < F.col("valid_to")))
    )
    return statistics.join(broadcast_if_small(spans), holds, "left").select(
        *[statistics[c] for c in statistics.columns], "snippet_title", "snippet_assignable", "category_valid_from"
    )


def enrich_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every statistics row with the category title that its own country's documents gave when it landed.

    A later upload never changes what earlier rows were given, so reports made
    from the result stay reproducible.
    """
    stats = video_stats(spark, folder).select(*CLEAN_STATISTICS_COLUMNS, "landed_at")
    return enrich_as_of(stats, category_history_of(category_candidates(read_table(spark, folder, "category_docs"))))
