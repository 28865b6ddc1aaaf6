"""Category reference documents: parse whole JSON texts, validate, explode items.

Each upload body is parsed once into a VARIANT on the executors.  Validation
and flattening are column expressions over that variant, so one bad document
yields a status row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.schemas import CATEGORY_FIELDS

# JSON paths inside an item whose presence makes the item "known".
KNOWN_ITEM_PATHS = [path for _, path, _ in CATEGORY_FIELDS]


def parse_json_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: ``source`` parsed as a VARIANT, NULL when it is not one JSON document.

    Spark's parser stops after the first document.  Parsed inside an array, with
    an element after it, a text followed by anything else gives no array or
    one of another length.

    Duplicate keys in one object are accepted and the last one wins.  The
    setting is read while Spark analyses this projection, so it is switched
    on for that moment only and the session's own value is restored.
    """
    spark = df.sparkSession
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(source), F.lit(',"end"]')))
        parts = df.withColumn(target, F.try_variant_get(wrapped, "$", "array<variant>"))
        return parts.withColumn(target, F.when(F.size(target) == 2, F.get(F.col(target), F.lit(0))))
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _present(item: Column, path: str) -> Column:
    # Untyped extraction gives SQL NULL for a missing key and a variant null for a JSON null.
    return F.try_variant_get(item, path, "variant").isNotNull()


def _has_known_field(item: Column) -> Column:
    cond = F.lit(False)
    for path in KNOWN_ITEM_PATHS:
        cond = cond | _present(item, path)
    return cond


def json_suffix(df: DataFrame, column: str = "object_key") -> DataFrame:
    """Uploads whose key ends exactly in ``.json`` (case-sensitive), at any depth."""
    return df.where(F.col(column).endswith(".json"))


def validate_uploads(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc``, ``items`` (array of variant) and ``reason`` to each upload.

    ``reason`` is NULL for a valid document, else the first failing check:
    ``invalid_json``, ``bad_envelope`` (not an object with an ``items`` list),
    ``no_items`` (the list is empty) or ``no_known_fields`` (no item has any
    of the six category fields).
    """
    parsed = parse_json_column(docs, body, "doc")
    parsed = parsed.withColumn("items", F.try_variant_get(F.col("doc"), "$.items", "array<variant>"))
    reason = (
        F.when(F.col("doc").isNull(), F.lit("invalid_json"))
        .when(F.col("items").isNull(), F.lit("bad_envelope"))
        .when(F.size("items") == 0, F.lit("no_items"))
        .when(~F.exists("items", _has_known_field), F.lit("no_known_fields"))
    )
    return parsed.withColumn("reason", reason)


def item_columns(item: Column) -> list[Column]:
    """The six clean category columns of one item variant.

    Text columns take a JSON string as is and any other value as its JSON
    text; ``snippet_assignable`` is a JSON boolean or ``true``/``false`` text
    in any case.  Missing keys, JSON nulls and a non-object snippet give NULL.
    """
    cols = []
    for name, path, dtype in CATEGORY_FIELDS:
        text = F.try_variant_get(item, path, "string")
        if dtype.typeName() == "boolean":
            low = F.lower(text)
            value = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
            cols.append(value.alias(name))
        else:
            cols.append(text.alias(name))
    return cols


def upload_items(validated: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item of every valid upload, with ``keep`` columns and ``pos``."""
    valid = validated.where(F.col("reason").isNull())
    exploded = valid.select(*keep, F.posexplode("items").alias("pos", "item"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), *item_columns(F.col("item")))


def upload_report(validated: DataFrame, key: str = "object_key") -> DataFrame:
    """Per upload: ``written`` with its item count, or ``empty`` with the reason."""
    ok = F.col("reason").isNull()
    return validated.select(
        "upload_id",
        F.col(key).alias("key"),
        F.when(ok, F.lit("written")).otherwise(F.lit("empty")).alias("status"),
        F.when(ok, F.size("items").cast("long")).alias("rows"),
        "reason",
    )
