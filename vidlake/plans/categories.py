"""Category reference data jobs: validate and ingest uploads, report, keep a current table.

Uploads arrive as whole JSON texts.  Each body is parsed once on the
executors; a bad body gives a report row (``empty`` with a reason) and never
fails the job.  Valid items are flattened to six typed columns and appended to
the clean category table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.config import Lake
from vidlake.functions import country_code, integer_key
from vidlake.operators.nested import flatten_struct, resolve_choice, variant_struct_type
from vidlake.operators.snapshot import keep_greatest
from vidlake.schemas import CATEGORY_COLUMNS, CATEGORY_SCHEMA
from vidlake.sinks.tables import ensure_database, pin_types, qualified, write_parquet, write_table
from vidlake.sources.documents import item_columns, json_suffix, upload_items, upload_report, validate_uploads
from vidlake.sources.tables import read_table

CATEGORY_TABLE = "cleaned_statistics_reference_data"
ROW_COLUMNS = ["upload_id", "object_key", *CATEGORY_COLUMNS]


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_docs")


def select_json_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose key ends in ``.json`` at any depth (case-sensitive suffix)."""
    return json_suffix(_docs(spark, folder)).select("upload_id", "object_key")


def category_rows(docs: DataFrame) -> DataFrame:
    """Clean category rows of every valid ``.json`` upload: one per item, six typed columns."""
    validated = validate_uploads(json_suffix(docs))
    rows = upload_items(validated, ["upload_id", "object_key"])
    return rows.select("upload_id", "object_key", *pin_types(rows, CATEGORY_SCHEMA).columns)


def ingest_report(docs: DataFrame) -> DataFrame:
    """Per ``.json`` upload: ``written`` with its row count, or ``empty`` and why."""
    return upload_report(validate_uploads(json_suffix(docs)))


def ingest_categories(docs: DataFrame, lake: Lake, mode: str = "append") -> DataFrame:
    """Validate, flatten and write a batch of uploads to the clean category table.

    The mode (``append``, ``overwrite`` or ``overwrite_partitions``) applies
    once to the whole batch.  A batch without a valid upload writes no rows,
    so it cannot erase the table; its report is still written.  Returns the
    batch's report.
    """
    spark = docs.sparkSession
    ensure_database(spark, lake.clean_db, lake.path("clean", "_db"))
    validated = validate_uploads(json_suffix(docs))
    rows = upload_items(validated, ["upload_id", "object_key"]).drop("pos")
    write_table(rows, qualified(lake.clean_db, CATEGORY_TABLE), lake.clean_categories, mode)
    report = upload_report(validated)
    write_parquet(report, lake.category_report, "append")
    return report


def _clean_table(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.table(qualified(lake.clean_db, CATEGORY_TABLE)).select(*ROW_COLUMNS)


def cleanse_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every category upload into a new clean category table and return its rows."""
    lake = Lake.fresh(spark, "cleanse_categories")
    ingest_categories(_docs(spark, folder), lake)
    return _clean_table(spark, lake)


def category_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each category upload was written, with how many rows, or why not."""
    return ingest_report(_docs(spark, folder))


def overwrite_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the clean category table from one batch, replacing its earlier rows.

    The table first receives an earlier load (the uploads landed before the
    median landing time); the batch of all uploads then overwrites it once.
    """
    lake = Lake.fresh(spark, "overwrite_categories")
    docs = _docs(spark, folder)
    cut = docs.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    ingest_categories(docs.where(F.col("landed_at") <= F.lit(cut)), lake, "append")
    ingest_categories(docs, lake, "overwrite")
    return _clean_table(spark, lake)


def evolve_category_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Append uploads whose items carry more fields, widening the table additively.

    The first batch writes the six clean columns; the second flattens every
    item field (as the basic handler does) and appends, so new columns are
    added and earlier rows read NULL for them.  A field whose type differs
    from the table's is rejected before writing.
    """
    lake = Lake.fresh(spark, "evolve_category_schema")
    docs = _docs(spark, folder)
    cut = docs.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    ingest_categories(docs.where(F.col("landed_at") <= F.lit(cut)), lake, "append")
    wide = flatten_items(docs.where(F.col("landed_at") > F.lit(cut)), clean_columns=True).drop("pos")
    write_table(wide, qualified(lake.clean_db, CATEGORY_TABLE), lake.clean_categories, "append")
    return spark.table(qualified(lake.clean_db, CATEGORY_TABLE))


# ---- basic handler ----------------------------------------------------------------------


def flatten_items(docs: DataFrame, clean_columns: bool = False) -> DataFrame:
    """Every field of every item of valid ``.json`` uploads, flattened to path-named columns.

    The item schema is the merge of all items' schemas, found in one
    aggregate pass; fields with mixed types stay JSON text.  With
    ``clean_columns`` the six known fields take their clean types and the
    other fields follow as found.
    """
    validated = validate_uploads(json_suffix(docs)).where(F.col("reason").isNull())
    items = validated.select("upload_id", "object_key", F.posexplode("items").alias("pos", "item"))
    ddl = variant_struct_type(items, "item")
    keep = ["upload_id", "object_key", "pos"]
    typed = items.select(*keep, F.try_variant_get("item", "$", ddl).alias("_fields"), F.col("item"))
    flat = flatten_struct(typed.drop("item"), "_fields", keep=keep) if ddl.startswith("STRUCT<") else typed.select(*keep)
    if not clean_columns:
        return flat
    extra = [c for c in flat.columns if c not in keep and c not in CATEGORY_COLUMNS]
    six = typed.select(*keep, *item_columns(F.col("item")))
    return six.join(flat.select(*keep, *extra), keep, "left") if extra else six


def cleanse_categories_basic(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The basic handler: flatten all fields of one category document into Parquet.

    ``key`` names the document (its latest upload is used) and a bad document
    fails the job.  Without ``key``, the latest upload with a valid body is taken.
    """
    docs = json_suffix(_docs(spark, folder))
    validated = validate_uploads(docs)
    if key is not None:
        validated = validated.where(F.col("object_key") == key)
    else:
        validated = validated.where(F.col("reason").isNull())
    latest = validated.orderBy(F.desc("landed_at"), F.desc("upload_id")).limit(1).cache()
    bad = latest.where(F.col("reason").isNotNull()).select("object_key", "reason").first()
    if bad is not None:
        latest.unpersist()
        raise ValueError(f"category document {bad[0]} is not valid: {bad[1]}")
    flat = flatten_items(latest.select("upload_id", "object_key", "body"))
    lake = Lake.fresh(spark, "cleanse_categories_basic")
    write_parquet(flat, lake.clean_categories, "append")
    latest.unpersist()
    return spark.read.parquet(lake.clean_categories)


# ---- current table and history -------------------------------------------------------


def category_candidates(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per (country, integer category id, upload): the upload's last item with that id.

    ``keep`` names further columns of the uploads to carry along.
    """
    validated = validate_uploads(json_suffix(docs))
    rows = upload_items(validated, ["upload_id", "object_key", "landed_at"])
    rows = rows.select(
        country_code("object_key").alias("country"),
        integer_key("id").alias("category_id"),
        "upload_id", "landed_at", "pos", *keep, *CATEGORY_COLUMNS,
    ).where(F.col("country").isNotNull() & F.col("category_id").isNotNull())
    payload = ["landed_at", *keep, *CATEGORY_COLUMNS]
    return keep_greatest(rows, ["country", "category_id", "upload_id"], [F.col("pos")], payload)


def current_categories(candidates: DataFrame) -> DataFrame:
    """Per (country, category id), the row of the latest upload (landed_at, then upload_id)."""
    payload = [*CATEGORY_COLUMNS, "upload_id", "landed_at"]
    order = [F.col("landed_at"), F.col("upload_id")]
    return keep_greatest(candidates, ["country", "category_id"], order, payload)


def merge_current_categories(current: DataFrame | None, batch_docs: DataFrame) -> DataFrame:
    """Merge a batch of uploads into a stored current category table."""
    fresh = category_candidates(batch_docs).select("country", "category_id", *CATEGORY_COLUMNS, "upload_id", "landed_at")
    both = fresh if current is None else current.unionByName(fresh)
    return current_categories(both)


def upsert_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a current category table: per country and id, the latest valid upload's row.

    Uploads are merged in two batches (split at the median landing time), and
    the stored table is rewritten from the merge of its rows and the batch.
    """
    lake = Lake.fresh(spark, "upsert_categories")
    docs = _docs(spark, folder)
    cut = docs.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    path = lake.path("clean", "current_categories")
    current = None
    for n, batch in enumerate([docs.where(F.col("landed_at") <= F.lit(cut)), docs.where(F.col("landed_at") > F.lit(cut))]):
        merged = merge_current_categories(current, batch)
        target = f"{path}/v{n}"
        merged.write.mode("overwrite").parquet(target)
        current = spark.read.parquet(target)
    return current.select("country", "category_id", *CATEGORY_COLUMNS, "upload_id", "landed_at")


def category_title_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per category id, the uploads whose title differs from the most common one, for review.

    Titles are counted per id before rows meet them, so a frequent id is only
    ever a few rows per title.
    """
    uploads = category_candidates(_docs(spark, folder), ["object_key"])
    titles = uploads.groupBy("category_id", F.col("snippet_title").alias("title")).agg(F.count("*").alias("title_uploads"))
    known = titles.where(F.col("title").isNotNull())
    common = keep_greatest(known, ["category_id"], [F.col("title_uploads")], ["title_uploads"])
    tied = known.join(common.withColumnRenamed("title_uploads", "common_uploads"), "category_id").where("title_uploads = common_uploads")
    chosen = tied.groupBy("category_id", "common_uploads").agg(F.min("title").alias("common_title"))
    other = titles.join(chosen, "category_id").where(~F.col("title").eqNullSafe(F.col("common_title")))
    same = (F.col("u.category_id") == F.col("o.category_id")) & F.col("u.snippet_title").eqNullSafe(F.col("o.title"))
    return uploads.alias("u").join(other.alias("o"), same).select(
        "u.category_id", "upload_id", "country", "object_key", "landed_at", "title", "title_uploads", "common_title", "common_uploads"
    )


def category_history_of(candidates: DataFrame) -> DataFrame:
    """Validity intervals of each country's category title and assignable flag.

    A new version starts where the title or flag differs from the previous
    upload's (NULL equals NULL).  Windows are per (country, category id), so
    a group holds at most one row per upload of that country's document.
    """
    w = Window.partitionBy("country", "category_id").orderBy("landed_at", "upload_id")
    changed = (
        F.lag("upload_id").over(w).isNull()
        | ~F.col("snippet_title").eqNullSafe(F.lag("snippet_title").over(w))
        | ~F.col("snippet_assignable").eqNullSafe(F.lag("snippet_assignable").over(w))
    )
    starts = candidates.withColumn("_start", changed).where("_start")
    v = Window.partitionBy("country", "category_id").orderBy("landed_at", "upload_id")
    return starts.select(
        "country", "category_id", F.col("landed_at").alias("valid_from"), "snippet_title", "snippet_assignable",
        F.lead("landed_at").over(v).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def category_history(spark: SparkSession, folder: str) -> DataFrame:
    return category_history_of(category_candidates(_docs(spark, folder)))


def resolve_choice_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed-type ``id`` of uploaded items as one column per JSON type (long, string)."""
    validated = validate_uploads(json_suffix(_docs(spark, folder))).where(F.col("items").isNotNull())
    items = validated.select("upload_id", F.posexplode("items").alias("pos", "item"))
    ids = items.select(
        "upload_id", F.col("pos").cast("int").alias("pos"), F.try_variant_get("item", "$.id", "variant").alias("id")
    ).where(F.col("id").isNotNull())
    return resolve_choice(ids, "id", types=["long", "string"])
