"""The statistics pipeline: clean table, catalog registration, analytics table, maintenance.

Raw statistics are cleansed into Parquet partitioned by region and exposed as
a typed external table; enriched with one category row per id into the
analytics table, partitioned by region and category; and maintained by
partition-level replacement, merges and compaction.  Every job writes under
the lake root it is given and never over the files it is reading.
"""

from __future__ import annotations

import csv
import io

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.config import Lake, ensure_checkpoint_dir
from vidlake.functions import trending_day
from vidlake.operators.categories import category_dimension, category_items, enrich, with_category_key
from vidlake.operators.cleanse import apply_mapping, select_regions
from vidlake.operators.snapshot import keep_greatest
from vidlake.schemas import (
    ANALYTICS_COLUMNS,
    CATEGORY_SCHEMA,
    CLEAN_REGIONS,
    CLEAN_STATISTICS_COLUMNS,
    CLEAN_STATISTICS_SCHEMA,
    STATISTICS_FIELDS,
)
from vidlake.sinks.catalog import register_external_table
from vidlake.sinks.tables import qualified, write_table
from vidlake.sources.csv_objects import data_lines, named_header, parse_statistics_objects
from vidlake.sources.tables import read_table, video_stats

STATISTICS_TABLE = "raw_statistics"
ANALYTICS_TABLE = "final_analytics"
QUARANTINE_TABLE = "quarantined_statistics"
ANALYTICS_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in STATISTICS_FIELDS if n != "category_id"]
    + list(CATEGORY_SCHEMA.fields)
    + [T.StructField("region", T.StringType()), T.StructField("category_id", T.LongType())]
)
# Rows per written file; bounds file size whatever the partition skew.
MAX_RECORDS_PER_FILE = 1_000_000


def write_by_region(df: DataFrame, path: str, mode: str = "append", keys: tuple[str, ...] = ("region",)) -> None:
    """Write Parquet partitioned by ``keys``, a few files per partition.

    The rebalance hint shuffles rows to tasks by partition key, and adaptive
    execution splits a key holding too many rows across several tasks, so a
    dominant region neither lands in one task nor spreads over every task's
    files.  Files are also capped at ``MAX_RECORDS_PER_FILE`` rows.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*keys)
        .parquet(path)
    )


def clean_statistics(stats: DataFrame, regions=CLEAN_REGIONS) -> DataFrame:
    """Rows of the cleansed regions, the 17 clean columns with their input values."""
    return select_regions(stats, regions).select(*CLEAN_STATISTICS_COLUMNS)


STATISTICS_MAPPING = [(f.name, f.dataType.simpleString(), f.name, f.dataType.simpleString()) for f in CLEAN_STATISTICS_SCHEMA.fields]


def load_statistics(spark: SparkSession, table: str, path: str, regions=CLEAN_REGIONS, mapping=STATISTICS_MAPPING) -> DataFrame:
    """Raw statistics of ``regions`` from the catalog table if it exists, else from the files under ``path``.

    Only a missing table or database leads to the files; any other catalog
    error is passed on.  Files may lie at any depth; a record without a region
    takes that of its ``region=xx`` folder.  ``mapping`` lists source name and
    type, target name and type.
    """
    try:
        stats = spark.table(table)
        stats.schema  # resolves the table now
    except AnalysisException as error:
        if error.getCondition() not in ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND"):
            raise
        stats = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(path)
        folder_region = F.nullif(F.regexp_extract(F.col("_metadata.file_path"), r"/region=([^/]+)/", 1), F.lit(""))
        stats = stats.withColumn("region", F.coalesce("region", folder_region) if "region" in stats.columns else folder_region)
    return apply_mapping(select_regions(stats, regions), mapping)


def load_raw_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw statistics of ca, gb and us; without a catalog table, from the files of the input folder."""
    return load_statistics(spark, "lake_raw.video_stats", f"{folder.rstrip('/')}/video_stats.parquet")


def register_statistics(spark: SparkSession, lake: Lake) -> str:
    """Declare the clean statistics table over its folder and register its partitions."""
    return register_external_table(
        spark, lake.clean_db, STATISTICS_TABLE, CLEAN_STATISTICS_SCHEMA, lake.clean_statistics, ["region"]
    )


def cleanse_into(stats: DataFrame, lake: Lake) -> str:
    """Write the clean statistics of a lake and expose them as a table; returns its name."""
    write_by_region(clean_statistics(stats), lake.clean_statistics)
    return register_statistics(stats.sparkSession, lake)


def cleanse_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse raw statistics of ca, gb and us into clean Parquet partitioned by region."""
    lake = Lake.fresh(spark, "cleanse_statistics")
    return spark.table(cleanse_into(video_stats(spark, folder), lake)).select(*CLEAN_STATISTICS_COLUMNS)


def register_clean_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the typed external table over the clean folder, register partitions, count per region."""
    lake = Lake.fresh(spark, "register_clean_statistics")
    write_by_region(clean_statistics(video_stats(spark, folder)), lake.clean_statistics)
    name = register_external_table(
        spark, lake.clean_db, STATISTICS_TABLE, CLEAN_STATISTICS_SCHEMA, lake.clean_statistics, ["region"], repair=False
    )
    if spark.table(name).limit(1).count() != 0:
        raise RuntimeError("an unrepaired partitioned table should read as empty")
    register_statistics(spark, lake)
    register_statistics(spark, lake)
    return spark.table(name).groupBy("region").agg(F.count(F.lit(1)).alias("rows"))


def write_analytics(enriched: DataFrame, lake: Lake, mode: str = "append") -> str:
    """Store analytics rows by (region, category_id) and register the analytics table."""
    spark = enriched.sparkSession
    write_by_region(enriched.select(*ANALYTICS_COLUMNS), lake.analytics, mode, ("region", "category_id"))
    return register_external_table(
        spark, lake.analytics_db, ANALYTICS_TABLE, ANALYTICS_SCHEMA, lake.analytics, ["region", "category_id"]
    )


def build_analytics(spark: SparkSession, folder: str, lake: Lake) -> str:
    """Cleanse statistics, enrich them with one category per id, and store the analytics table."""
    clean = spark.table(cleanse_into(video_stats(spark, folder), lake))
    return write_analytics(enrich(clean, read_table(spark, folder, "category_lists")), lake)


def enrich_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the analytics table: clean statistics of ca, gb and us with their category row."""
    lake = Lake.fresh(spark, "enrich_analytics")
    return spark.table(build_analytics(spark, folder, lake)).select(*ANALYTICS_COLUMNS)


def compact_table(spark: SparkSession, table: str, target: str, keys: tuple[str, ...] = ("region",)) -> str:
    """Rewrite a partitioned table into a few large files per partition at a new location.

    Files are written to ``target``, never over those being read, and the
    catalog entry is then pointed at ``target``.
    """
    schema = spark.table(table).schema
    write_by_region(spark.table(table), target, "overwrite", keys)
    db, name = [p.strip("`") for p in table.split(".")]
    return register_external_table(spark, db, name, schema, target, list(keys))


def compact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the clean statistics table (written as many small files) into a few files per region."""
    lake = Lake.fresh(spark, "compact_partitions")
    small = clean_statistics(video_stats(spark, folder)).repartition(64)
    small.write.partitionBy("region").parquet(lake.clean_statistics)
    name = register_statistics(spark, lake)
    compact_table(spark, name, lake.path("clean", "raw_statistics_compacted"))
    return spark.table(name).select(*CLEAN_STATISTICS_COLUMNS)


def new_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed raw CSV records of the cleansed regions, as clean statistics rows."""
    parsed = parse_statistics_objects(read_table(spark, folder, "raw_csv_files"))
    return clean_statistics(parsed)


def replace_partitions(batch: DataFrame, path: str, table: str | None = None, keys: tuple[str, ...] = ("region",)) -> None:
    """Overwrite only the partitions present in ``batch``; other partitions' files are untouched."""
    if batch.isEmpty():
        return
    (
        batch.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*keys)
        .parquet(path)
    )
    if table is not None:
        batch.sparkSession.sql(f"MSCK REPAIR TABLE {table}")
        batch.sparkSession.catalog.refreshTable(table)


def replace_region_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite only the region partitions of the clean table that a batch of raw CSV objects holds."""
    lake = Lake.fresh(spark, "replace_region_partitions")
    name = cleanse_into(video_stats(spark, folder), lake)
    replace_partitions(new_clean_rows(spark, folder), lake.clean_statistics, name)
    return spark.table(name).select(*CLEAN_STATISTICS_COLUMNS)


def refresh_analytics(spark: SparkSession, lake: Lake, new_rows: DataFrame, lists: DataFrame) -> None:
    """Append new clean rows and rebuild only the analytics partitions they touch.

    Touched partitions are the (region, category_id) pairs of new rows with a
    known category.  Their rows are recomputed from the clean table and the
    category dimension and swapped in by dynamic partition overwrite; every
    other partition keeps its files.
    """
    ensure_checkpoint_dir(spark)
    clean_name = qualified(lake.clean_db, STATISTICS_TABLE)
    new_rows = new_rows.checkpoint()  # parsed once, written and looked at below
    new_rows.hint("rebalance", "region").write.mode("append").partitionBy("region").parquet(lake.clean_statistics)
    spark.sql(f"MSCK REPAIR TABLE {clean_name}")
    spark.catalog.refreshTable(clean_name)
    dim = category_dimension(category_items(lists))
    touched = (
        with_category_key(new_rows.select("region", "category_id").distinct().withColumn("id", F.col("category_id").cast("string")))
        .join(dim.select("_category_key"), "_category_key", "left_semi")
        .select("region", "category_id")
    )
    affected = spark.table(clean_name).where(partition_filter(touched, "region", "category_id"))
    rebuilt = enrich(affected, dim.drop("_category_key")).select(*ANALYTICS_COLUMNS)
    replace_partitions(rebuilt, lake.analytics, qualified(lake.analytics_db, ANALYTICS_TABLE), ("region", "category_id"))


def refresh_analytics_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """After new raw CSV objects arrive, rebuild only the analytics partitions their rows touch."""
    lake = Lake.fresh(spark, "refresh_analytics_partitions")
    lists = read_table(spark, folder, "category_lists")
    name = build_analytics(spark, folder, lake)
    refresh_analytics(spark, lake, new_clean_rows(spark, folder), lists)
    return spark.table(name).select(*ANALYTICS_COLUMNS)


# ---- merge (upsert) -------------------------------------------------------------

MERGE_KEY = ["video_id", "region", "trending_date"]
MERGE_COLUMNS = [*CLEAN_STATISTICS_COLUMNS, "landed_at"]


def merge_partition() -> F.Column:
    # Rows of one key always share a month partition, so a merge rewrites only months it touches.
    return F.coalesce(F.date_format(trending_day("trending_date"), "yyyy-MM"), F.lit("unparsed"))


def current_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """One row per (video_id, region, trending_date): the latest landed_at, source winning ties."""
    both = target.select(*MERGE_COLUMNS, F.lit(0).alias("_src")).unionByName(
        source.select(*MERGE_COLUMNS, F.lit(1).alias("_src"))
    )
    keyed = both.where(F.col("video_id").isNotNull() & F.col("region").isNotNull() & F.col("trending_date").isNotNull())
    payload = [c for c in MERGE_COLUMNS if c not in MERGE_KEY]
    return keep_greatest(keyed, MERGE_KEY, [F.col("landed_at"), F.col("_src")], payload).select(*MERGE_COLUMNS)


def partition_filter(rows: DataFrame, outer: str, inner: str) -> F.Column:
    """A condition that names the partitions (outer, inner) holding ``rows``, so that a scan lists no others.

    Partitions are folders of one table, so their names fit in a filter.
    """
    held = rows.groupBy(outer).agg(F.collect_set(inner).alias("inner")).collect()
    condition = F.lit(False)
    for r in held:
        condition = condition | ((F.col(outer) == F.lit(r[outer])) & F.col(inner).isin(r["inner"]))
    return condition


def merge_statistics(spark: SparkSession, path: str, source: DataFrame) -> None:
    """Merge ``source`` rows into the stored current table at ``path`` (partitioned by region, month).

    Only (region, month) partitions that hold source rows are read, merged and
    rewritten.  The source is stored once, so that it is parsed once and its
    partitions can be named in the filter; the merged rows are checkpointed
    before the overwrite so the write never reads the files it replaces.
    """
    ensure_checkpoint_dir(spark)
    src = source.withColumn("_month", merge_partition()).checkpoint()
    stored = spark.read.parquet(path).where(partition_filter(src, "region", "_month"))
    merged = current_rows(stored, src).withColumn("_month", merge_partition()).checkpoint()
    replace_partitions(merged, path, None, ("region", "_month"))


def upsert_statistics_into(spark: SparkSession, lake: Lake, target: DataFrame, source: DataFrame) -> DataFrame:
    """Store ``target`` as the current table, merge ``source`` into it, and read it back."""
    path = lake.path("clean", "current_statistics")
    seed = current_rows(target, target.limit(0)).withColumn("_month", merge_partition())
    seed.hint("rebalance", "region", "_month").write.partitionBy("region", "_month").parquet(path)
    merge_statistics(spark, path, source)
    return spark.read.parquet(path).select(*MERGE_COLUMNS)


def parsed_with_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed raw CSV records, each with its object's landed_at."""
    objects = read_table(spark, folder, "raw_csv_files")
    return parse_statistics_objects(objects, landing=("landed_at",)).drop("source_key")


def upsert_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge parsed raw CSV records into the statistics: one current row per video, region and day."""
    lake = Lake.fresh(spark, "upsert_statistics")
    return upsert_statistics_into(spark, lake, video_stats(spark, folder), parsed_with_landing(spark, folder))


# ---- quarantine -------------------------------------------------------------------

QUARANTINE_CHECKS = [
    "null_video_id",
    "bad_trending_date",
    "null_category",
    "negative_counter",
    "bad_publish_time",
    "published_after_trending",
]


def quarantine_reason() -> F.Column:
    """The first failing basic check of a statistics row, NULL for a valid row."""
    from vidlake.functions import iso_instant, utc_date

    day = trending_day("trending_date")
    published = iso_instant("publish_time")
    negative = F.lit(False)
    for c in ("views", "likes", "dislikes", "comment_count"):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return (
        F.when(F.col("video_id").isNull() | (F.trim("video_id") == ""), F.lit("null_video_id"))
        .when(day.isNull(), F.lit("bad_trending_date"))
        .when(F.col("category_id").isNull(), F.lit("null_category"))
        .when(negative, F.lit("negative_counter"))
        .when(published.isNull(), F.lit("bad_publish_time"))
        .when(utc_date(published) > day, F.lit("published_after_trending"))
    )


def quarantine_bad_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw statistics into valid rows and a quarantine tagged with the first failed check.

    Valid rows go to the clean table, by region, and the others to a quarantine
    table with their reason; the quarantine is returned.
    """
    lake = Lake.fresh(spark, "quarantine_bad_statistics")
    tagged = video_stats(spark, folder).withColumn("reason", quarantine_reason())
    write_by_region(tagged.where(F.col("reason").isNull()).select(*CLEAN_STATISTICS_COLUMNS), lake.clean_statistics)
    register_statistics(spark, lake)
    bad = tagged.where(F.col("reason").isNotNull())
    name = qualified(lake.clean_db, QUARANTINE_TABLE)
    return spark.table(name) if write_table(bad, name, lake.quarantine) else bad


# ---- discovery and the whole lake in one run -----------------------------------------------

# Columns kept as text even when their values look like numbers or times.
TEXT_TIME_COLUMNS = ["trending_date", "publish_time"]


def infer_csv_area(spark: SparkSession, root: str) -> T.StructType:
    """Discover the columns and types of landed regional CSV files (partition ``region`` included).

    Integers are widened to BIGINT and time-like columns stay text, so the
    inferred schema agrees with the clean schema where names overlap.  Names are
    those of the first file with a record; types hold for the records of all files.

    Spark infers from the records, not from the files: its reader of whole files
    carries the list of all paths along with each, so its work is their number squared.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(root)
    folders = [f for f in files.schema.fields if f.name not in ("path", "modificationTime", "length", "content")]
    contents = files.select("path", "content").rdd
    header = io.StringIO()
    for _, names in contents.map(named_header).filter(lambda found: found[1]).takeOrdered(1):
        csv.writer(header, lineterminator="").writerow(names)
    lines = spark.sparkContext.parallelize([header.getvalue()], 1).union(contents.flatMap(data_lines))
    inferred = spark.read.option("header", True).option("escape", '"').option("inferSchema", True).csv(lines).schema
    fields = []
    for f in [*inferred.fields, *folders]:
        dtype = f.dataType
        if isinstance(dtype, T.IntegerType):
            dtype = T.LongType()
        if f.name in TEXT_TIME_COLUMNS or isinstance(dtype, (T.TimestampType, T.DateType, T.TimestampNTZType)):
            dtype = T.StringType()
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


def register_csv_area(spark: SparkSession, db: str, table: str, root: str) -> str:
    """Expose landed CSV files (``region=xx`` folders) as a partitioned table with the discovered schema.

    Spark reads CSV columns by position, so each file's header is compared with the
    schema: a file with other columns, or in another order, fails the query that
    reads it instead of giving values under wrong names.
    """
    from vidlake.sinks.tables import ensure_database

    schema = infer_csv_area(spark, root)
    ensure_database(spark, db)
    name = qualified(db, table)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv "
        f"OPTIONS (header 'true', enforceSchema 'false', multiLine 'true', escape '\"') PARTITIONED BY (region) LOCATION '{root}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return name


def register_json_area(spark: SparkSession, db: str, table: str, root: str) -> str:
    """Expose landed JSON documents (any depth, ``*.json``) as a table with the inferred schema."""
    from vidlake.sinks.tables import ensure_database

    ensure_database(spark, db)
    name = qualified(db, table)
    files = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
    # As for CSV files, the schema is inferred from the documents' texts, not from the files.
    texts = spark.read.options(**files).text(root, wholetext=True).select(F.regexp_replace("value", "^\uFEFF", ""))
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, root, "json", spark.read.json(texts.rdd.map(lambda row: row[0])).schema, multiLine="true", **files)
    spark.catalog.refreshTable(name)
    return name


def land_documents(docs: DataFrame, root: str) -> None:
    """Write each upload's latest body under ``<root>/<object_key>``, bytes as UTF-8 text."""
    from vidlake.plans.raw_statistics import _copier

    latest = keep_greatest(docs, ["object_key"], [F.col("landed_at"), F.col("upload_id")], ["body"])
    files = latest.select(
        F.col("object_key").alias("file_key"), F.lit(None).cast("string").alias("region"),
        F.col("object_key").alias("target_key"), F.lit(False).alias("moved"), F.encode("body", "UTF-8").alias("content"),
    )
    files.mapInPandas(_copier(root), "file_key string, region string, target_key string, moved boolean, n_bytes long").write.format("noop").mode("overwrite").save()


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of each table: table, column, type, and whether it is a partition column."""
    frames = [
        spark.sql(f"SHOW COLUMNS IN {n}").withColumnRenamed("col_name", "column").withColumn("table", F.lit(n))
        for n in names
    ]
    cols = frames[0]
    for f in frames[1:]:
        cols = cols.unionByName(f)
    types = {n: dict(spark.table(n).dtypes) for n in names}
    parts = {n: {c.name for c in spark.catalog.listColumns(n.replace("`", "")) if c.isPartition} for n in names}
    mapping = F.create_map(*[x for n in names for c, t in types[n].items() for x in (F.lit(f"{n}.{c}"), F.lit(t))])
    pmap = F.create_map(*[x for n in names for c in types[n] for x in (F.lit(f"{n}.{c}"), F.lit(c in parts[n]))])
    key = F.concat_ws(".", "table", "column")
    return cols.select("table", "column", mapping[key].alias("type"), pmap[key].alias("partition"))


def infer_and_register(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw CSV and JSON areas, discover their schemas and partitions, and register both as tables."""
    lake = Lake.fresh(spark, "infer_and_register")
    tables = register_raw_area(spark, read_table(spark, folder, "raw_csv_files"), read_table(spark, folder, "category_docs"), lake)
    return describe_tables(spark, tables)


def register_raw_area(spark: SparkSession, objects: DataFrame, docs: DataFrame, lake: Lake) -> list[str]:
    """Land CSV objects and category documents and expose each area as a table; returns the tables' names."""
    from vidlake.plans.raw_statistics import land_objects

    land_objects(objects, lake.landing).write.format("noop").mode("overwrite").save()
    land_documents(docs, lake.landing)
    csv_table = register_csv_area(spark, lake.raw_db, "raw_statistics", lake.path("raw", "landing", "media", "raw_statistics"))
    json_table = register_json_area(
        spark, lake.raw_db, "raw_statistics_reference_data", lake.path("raw", "landing", "media", "raw_statistics_reference_data")
    )
    return [csv_table, json_table]


def lake_end_to_end(spark: SparkSession, folder: str, region: str = "ca") -> DataFrame:
    """Land raw files, register them, cleanse statistics and categories, enrich, store, and answer top videos.

    Statistics come from the landed CSV objects (regions ca, gb and us);
    categories are ingested from the uploads, and the analytics table joins
    the statistics with one crawled category row per id.
    """
    from vidlake.plans.analytics import top_videos_of
    from vidlake.plans.categories import ingest_categories

    lake = Lake.fresh(spark, "lake_end_to_end")
    docs = read_table(spark, folder, "category_docs")
    register_raw_area(spark, read_table(spark, folder, "raw_csv_files"), docs, lake)
    landed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
        .load(lake.path("raw", "landing", "media", "raw_statistics"))
        .select(F.regexp_extract("path", r"(media/raw_statistics/.*)$", 1).alias("file_key"), "content")
    )
    write_by_region(clean_statistics(parse_statistics_objects(landed)), lake.clean_statistics)
    clean = spark.table(register_statistics(spark, lake))
    ingest_categories(docs, lake)
    lists = read_table(spark, folder, "category_lists")
    name = write_analytics(enrich(clean, lists), lake)
    return top_videos_of(spark.table(name).select(*CLEAN_STATISTICS_COLUMNS), category_items(lists), region)
