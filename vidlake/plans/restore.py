"""Give videos their real id back where a spreadsheet mangled it, and merge their history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import Lake
from vidlake.operators.snapshot import keep_greatest
from vidlake.plans.lake import MERGE_COLUMNS, MERGE_KEY, QUARANTINE_TABLE, parsed_with_landing
from vidlake.sinks.tables import ensure_database, qualified, write_table
from vidlake.sources.tables import video_stats


def is_video_id(c: Column) -> Column:
    """Whether a text is a video id: 11 letters, digits, ``-`` or ``_``."""
    return F.coalesce(c.rlike(r"^[A-Za-z0-9_-]{11}\z"), F.lit(False))


def with_restored_ids(rows: DataFrame) -> DataFrame:
    """Replace a broken ``video_id`` by the one in the row's thumbnail address, and tell so in ``restored``.

    ``restored`` is NULL where the address has no id either; such rows keep
    the id they came with.
    """
    linked = F.regexp_extract("thumbnail_link", r"(?s)^.*?/vi/([^/]*)/", 1)
    restored = F.when(is_video_id(F.col("video_id")), F.lit(False)).when(is_video_id(linked), F.lit(True))
    return rows.withColumn("restored", restored).withColumn("video_id", F.when(F.col("restored"), linked).otherwise(F.col("video_id")))


def merged_history(rows: DataFrame) -> DataFrame:
    """One row per video, region and trending date: the latest landed, then records of objects, then the greatest values."""
    values = [c for c in [*MERGE_COLUMNS, "restored"] if c not in MERGE_KEY]
    dated = rows.where(F.col("trending_date").isNotNull() & F.col("region").isNotNull())
    return keep_greatest(dated, MERGE_KEY, [F.col("landed_at"), F.col("from_object")], values).select(*MERGE_COLUMNS, "restored")


def restore_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all statistics under restored video ids; rows whose id can't be restored go to a quarantine table.

    A mangled id such as ``#NAME?`` is shared by many videos, which would
    otherwise overwrite each other in the merge.
    """
    lake = Lake.fresh(spark, "restore_video_ids")
    records = parsed_with_landing(spark, folder).select(*MERGE_COLUMNS).checkpoint()  # parsed once, read twice
    both = video_stats(spark, folder).select(*MERGE_COLUMNS, F.lit(False).alias("from_object")).unionByName(records.withColumn("from_object", F.lit(True)))
    tagged = with_restored_ids(both)
    ensure_database(spark, lake.clean_db)
    write_table(tagged.where("restored is null").select(*MERGE_COLUMNS), qualified(lake.clean_db, QUARANTINE_TABLE), lake.quarantine)
    return merged_history(tagged.where("restored is not null"))
