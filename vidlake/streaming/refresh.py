"""Keep the analytics table current while statistics and category documents land.

Raw CSV objects and category uploads are consumed as one stream, so both have one
order of batches and one checkpoint.  Each batch merges its records into the current
statistics and its uploads into the current categories, then rewrites the analytics
partitions (region, category) whose statistics or category changed.

Every step can be repeated.  A batch's merged statistics are stored complete before
they replace the partitions they were made from; a batch that runs again after a crash
takes them from there.  Categories are kept as one small snapshot for each batch that
brought uploads, each made from the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import Lake, ensure_checkpoint_dir
from vidlake.operators.joins import broadcast_if_small
from vidlake.plans.categories import category_candidates, current_categories
from vidlake.plans.lake import (
    ANALYTICS_SCHEMA,
    ANALYTICS_TABLE,
    MAX_RECORDS_PER_FILE,
    MERGE_COLUMNS,
    MERGE_KEY,
    merge_partition,
    partition_filter,
    replace_partitions,
)
from vidlake.schemas import ANALYTICS_COLUMNS, CATEGORY_COLUMNS, CATEGORY_SCHEMA, CLEAN_REGIONS, CLEAN_STATISTICS_SCHEMA
from vidlake.sinks.catalog import register_external_table
from vidlake.sinks.tables import is_complete, qualified
from vidlake.sources.csv_objects import parse_statistics_objects
from vidlake.sources.tables import read_table, video_stats
from vidlake.streaming.jobs import _replace_batch, _run, table_stream

_VALUES = [c for c in MERGE_COLUMNS if c not in MERGE_KEY and c != "landed_at"]
CURRENT_SCHEMA = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEAN_STATISTICS_SCHEMA) + ", landed_at timestamp, from_object boolean, _month string"
SNAPSHOT_SCHEMA = "country string, category_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATEGORY_SCHEMA) + ", upload_id long, landed_at timestamp, batch_id long"
SNAPSHOT_COLUMNS = ["country", "category_id", *CATEGORY_COLUMNS, "upload_id", "landed_at"]


def ranked_row() -> Column:
    """What a key's rows are compared by: the latest landing, records of objects before rows of the crawled table, then the greatest values in column order."""
    return F.struct("landed_at", "from_object", *_VALUES)


def keyed_statistics(rows: DataFrame, from_object: bool) -> DataFrame:
    """Merge columns of rows with a whole key, and whether they come from a raw CSV object."""
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in MERGE_KEY])
    return rows.where(whole).select(*MERGE_COLUMNS, F.lit(from_object).alias("from_object"))


# ---- current categories ----------------------------------------------------------------------


def category_snapshots(spark: SparkSession, lake: Lake) -> str:
    """The folder of category snapshots, made if it doesn't exist."""
    path = lake.path("clean", "current_categories")
    spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(path)
    return path


def categories_after(spark: SparkSession, lake: Lake, batch_id: int | None = None) -> DataFrame:
    """The current categories after batch ``batch_id``; after the last one if none is given."""
    stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(category_snapshots(spark, lake))
    if batch_id is not None:
        stored = stored.where(F.col("batch_id") <= batch_id)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == F.lit(last)).select(*SNAPSHOT_COLUMNS)


def merge_category_batch(uploads: DataFrame, batch_id: int, lake: Lake) -> DataFrame:
    """Store the categories after this batch; returns the (region, category_id) pairs whose category is new or changed."""
    spark = uploads.sparkSession
    before = categories_after(spark, lake, batch_id - 1)
    fresh = category_candidates(uploads).select(*SNAPSHOT_COLUMNS)
    _replace_batch(current_categories(before.unionByName(fresh)), category_snapshots(spark, lake), batch_id)
    after = categories_after(spark, lake, batch_id)
    held = before.select("country", "category_id", F.struct(*CATEGORY_COLUMNS).alias("held"))
    changed = after.join(held, ["country", "category_id"], "left").where(~F.struct(*CATEGORY_COLUMNS).eqNullSafe(F.col("held")))
    return changed.select(F.lower("country").alias("region"), "category_id")


# ---- current statistics ------------------------------------------------------------------------


def _write_current(rows: DataFrame, path: str, replace: str = "dynamic") -> None:
    """Write current statistics by region and month; ``replace`` is ``dynamic`` for the partitions held, ``static`` for everything.

    Files are sorted by category, so that reading one category skips most of them.
    """
    (
        rows.hint("rebalance", "region", "_month")
        .sortWithinPartitions("region", "_month", "category_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("region", "_month")
        .parquet(path)
    )


def merge_with_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per key of both frames, with ``changed`` and the category its stored row had."""
    both = stored.withColumn("stored", F.lit(True)).unionByName(fresh.withColumn("stored", F.lit(False)), allowMissingColumns=True)
    merged = both.groupBy(*MERGE_KEY).agg(F.max(ranked_row()).alias("best"), F.max(F.when(F.col("stored"), ranked_row())).alias("old"))
    return merged.select(
        *MERGE_KEY, "best.*", (~F.col("best").eqNullSafe(F.col("old"))).alias("changed"), F.col("old.category_id").alias("old_category")
    )


def merge_statistics_batch(records: DataFrame, batch_id: int, lake: Lake) -> DataFrame:
    """Merge a batch's records into the current statistics; returns the (region, category_id) pairs whose rows changed."""
    spark = records.sparkSession
    current, staged = lake.path("clean", "current_statistics"), lake.path("state", "merged_statistics")
    if not is_complete(spark, staged) or spark.read.parquet(staged).where(F.col("batch_id") == batch_id).isEmpty():
        fresh = keyed_statistics(records, True).withColumn("_month", merge_partition()).checkpoint()  # parsed once
        held = spark.read.schema(CURRENT_SCHEMA).parquet(current).where(partition_filter(fresh, "region", "_month"))
        merged = merge_with_changes(held, fresh).withColumns({"_month": merge_partition(), "batch_id": F.lit(batch_id)})
        merged.write.mode("overwrite").parquet(staged)  # takes the place of the batch before
    merged = spark.read.parquet(staged).where(F.col("batch_id") == batch_id).drop("batch_id")
    if not merged.isEmpty():
        _write_current(merged.drop("changed", "old_category"), current)
    moved = merged.where("changed").select("region", F.explode(F.array("category_id", "old_category")).alias("category_id"))
    return moved.where(F.col("category_id").isNotNull())


# ---- analytics ---------------------------------------------------------------------------------------


def join_current_categories(statistics: DataFrame, categories: DataFrame) -> DataFrame:
    """Statistics of the cleansed regions with the current category of their own country; others drop out."""
    named = broadcast_if_small(categories.select("country", F.col("category_id").alias("listed_id"), *CATEGORY_COLUMNS))
    known = statistics.where(F.col("region").isin(CLEAN_REGIONS))
    same = (F.upper("region") == F.col("country")) & (F.col("category_id") == F.col("listed_id"))
    return known.join(named, same).drop("country", "listed_id")


def rebuild_partitions(spark: SparkSession, touched: DataFrame, lake: Lake) -> None:
    """Write the touched (region, category_id) partitions of the analytics table anew; others keep their files."""
    touched = touched.where(F.col("region").isin(CLEAN_REGIONS)).distinct().checkpoint()
    name = qualified(lake.analytics_db, ANALYTICS_TABLE)
    current = spark.read.schema(CURRENT_SCHEMA).parquet(lake.path("clean", "current_statistics"))
    rows = join_current_categories(current.where(partition_filter(touched, "region", "category_id")), categories_after(spark, lake))
    replace_partitions(rows.select(*ANALYTICS_COLUMNS), lake.analytics, name, ("region", "category_id"))
    # A partition whose rows all moved elsewhere isn't in the result, so it is emptied by name.
    stored = spark.table(name).select("region", "category_id").distinct().join(touched, ["region", "category_id"])
    for row in stored.join(rows.select("region", "category_id").distinct(), ["region", "category_id"], "left_anti").collect():
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in ANALYTICS_SCHEMA if f.name not in ("region", "category_id"))
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (region = '{row['region']}', category_id = {row['category_id']}) "
            f"SELECT {columns} WHERE false"
        )


# ---- the stream ----------------------------------------------------------------------------------------


def start_lake(stats: DataFrame, lake: Lake) -> str:
    """Store the crawled statistics as the first current ones, unless done before, and declare the analytics table."""
    spark = stats.sparkSession
    ensure_checkpoint_dir(spark)
    current = lake.path("clean", "current_statistics")
    if not is_complete(spark, current):
        seed = keyed_statistics(stats, False)
        first = seed.groupBy(*MERGE_KEY).agg(F.max(ranked_row()).alias("best")).select(*MERGE_KEY, "best.*")
        _write_current(first.withColumn("_month", merge_partition()), current, "static")  # leaves the marker looked for above
    keys = ["region", "category_id"]
    spark.createDataFrame([], ANALYTICS_SCHEMA).write.mode("ignore").partitionBy(*keys).parquet(lake.analytics)
    return register_external_table(spark, lake.analytics_db, ANALYTICS_TABLE, ANALYTICS_SCHEMA, lake.analytics, keys)


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw CSV objects and category uploads as one stream; ``area`` tells them apart."""
    objects = table_stream(spark, folder, "raw_csv_files", files_per_batch).select(F.lit("statistics").alias("area"), "file_key", "content", "landed_at")
    uploads = table_stream(spark, folder, "category_docs", files_per_batch).select(F.lit("categories").alias("area"), "upload_id", "object_key", "body", "landed_at")
    return objects.unionByName(uploads, allowMissingColumns=True)


def refresh_writer(lake: Lake):
    """foreachBatch function: merge a batch's uploads and records, then rewrite the analytics partitions they touch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        uploads = batch.where("area = 'categories'").select("upload_id", "object_key", "body", "landed_at")
        objects = batch.where("area = 'statistics'").select("file_key", "content", "landed_at")
        retitled = merge_category_batch(uploads, batch_id, lake)
        moved = merge_statistics_batch(parse_statistics_objects(objects, landing=("landed_at",)), batch_id, lake)
        rebuild_partitions(spark, retitled.unionByName(moved), lake)

    return write


def refresh_lake(spark: SparkSession, folder: str, lake: Lake, files_per_batch: int | None = 1) -> DataFrame:
    """Consume every file that this lake's checkpoint hasn't yet, and return the analytics table.

    With ``files_per_batch=None`` one batch takes them all, which suits a backlog.
    """
    name = start_lake(video_stats(spark, folder), lake)
    _run(landing_stream(spark, folder, files_per_batch).writeStream.foreachBatch(refresh_writer(lake)), lake.path("_checkpoints", "refresh"))
    spark.catalog.refreshTable(name)  # batches write in a session of their own
    return spark.table(name).select(*ANALYTICS_COLUMNS)


def stream_lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics table kept current from both streams, each video with its own country's current category; a restart adds nothing."""
    lake = Lake.fresh(spark, "stream_lake_refresh")
    refresh_lake(spark, folder, lake, None)
    return refresh_lake(spark, folder, lake, None)


# ---- current category titles ---------------------------------------------------------------------------


def category_titles_writer(lake: Lake):
    """foreachBatch function: merge a batch of uploads into the current categories."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_category_batch(batch, batch_id, lake)

    return write


def follow_category_titles(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Consume every upload file that this lake's checkpoint hasn't yet, and return the current titles."""
    stream = table_stream(spark, folder, "category_docs")
    _run(stream.writeStream.foreachBatch(category_titles_writer(lake)), lake.path("_checkpoints", "titles"))
    return categories_after(spark, lake).select("country", "category_id", "snippet_title", "upload_id", "landed_at")


def stream_category_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's current category titles, kept from the stream of uploads.

    Between batches, enrichment reads the last complete snapshot (``categories_after``).
    """
    lake = Lake.fresh(spark, "stream_category_titles")
    follow_category_titles(spark, folder, lake)
    return follow_category_titles(spark, folder, lake)


# ---- what changed since an instant -------------------------------------------------------------------------


def analytics_changes(stats: DataFrame, records: DataFrame, docs: DataFrame, since: str) -> DataFrame:
    """Rows of the refreshed analytics table that differ from those of what had landed by ``since`` (a UTC instant).

    Both versions of a key come from one aggregate, so statistics are shuffled once.
    """
    early = F.col("landed_at") <= F.to_timestamp(F.lit(since))
    rows = keyed_statistics(stats, False).unionByName(keyed_statistics(records, True)).where(F.col("region").isin(CLEAN_REGIONS))
    versions = rows.groupBy(*MERGE_KEY).agg(F.max(ranked_row()).alias("now"), F.max(F.when(early, ranked_row())).alias("then"))
    newest = F.struct("landed_at", "upload_id", "snippet_title")
    titles = broadcast_if_small(category_candidates(docs).groupBy("country", "category_id").agg(F.max(newest).alias("now"), F.max(F.when(early, newest)).alias("then")))
    for version in ("now", "then"):
        listed = titles.where(F.col(version).isNotNull()).select(
            F.col("country"), F.col("category_id").alias("listed_id"), F.struct(F.col(version)["snippet_title"].alias("snippet_title")).alias(f"{version}_category")
        )
        same = (F.upper("region") == F.col("country")) & (F.col(version)["category_id"] == F.col("listed_id"))
        versions = versions.join(listed, same, "left").drop("country", "listed_id")

    def row(version: str):
        value = F.struct(*[F.col(version)[c].alias(c) for c in _VALUES], F.col(f"{version}_category")["snippet_title"].alias("snippet_title"))
        return F.when(F.col(f"{version}_category").isNotNull(), value)

    both = versions.select(*MERGE_KEY, row("now").alias("now"), row("then").alias("then")).where(~F.col("now").eqNullSafe(F.col("then")))
    change = F.when(F.col("then").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    shown = both.select(change.alias("change"), *MERGE_KEY, F.coalesce("now", "then").alias("row")).select("change", *MERGE_KEY, "row.*")
    return shown.select("change", *CLEAN_STATISTICS_SCHEMA.names, "snippet_title")


def analytics_change_feed(spark: SparkSession, folder: str, since: str = "2018-04-01T00:00:00Z") -> DataFrame:
    """Analytics rows added, changed or removed since an instant, so that dashboards needn't reload the whole table."""
    records = parse_statistics_objects(read_table(spark, folder, "raw_csv_files"), landing=("landed_at",))
    return analytics_changes(video_stats(spark, folder), records, read_table(spark, folder, "category_docs"), since)
