"""Store uploaded category items without the fields that are null everywhere."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import Lake, ensure_checkpoint_dir
from vidlake.sources.documents import json_suffix, validate_uploads
from vidlake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Number(str):
    """A JSON number as it was written."""


def parsed(text: str):
    return json.loads(text, parse_int=Number, parse_float=Number)


def written(value) -> str:
    """JSON text of a parsed value, numbers as they came."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)


def path_of(parent: str, name: str) -> str:
    """A field's path: names joined by ``/``, with ``~`` and ``/`` inside a name written ``~0`` and ``~1``."""
    own = name.replace("~", "~0").replace("/", "~1")
    return f"{parent}/{own}" if parent else own


def fields_of(value, found: dict[str, bool], parent: str = "") -> bool:
    """Note every field in ``value`` and whether it is filled; returns whether the value itself is.

    Lists are plain values.  An object is filled if a field inside it is.
    """
    if not isinstance(value, dict):
        return value is not None
    filled = False
    for name, inner in value.items():
        path = path_of(parent, name)
        found[path] = fields_of(inner, found, path)
        filled |= found[path]
    return filled


def without(value, dropped: frozenset[str], parent: str = ""):
    """``value`` without the fields whose paths are ``dropped``."""
    if not isinstance(value, dict):
        return value
    paths = {name: path_of(parent, name) for name in value}
    return {name: without(inner, dropped, paths[name]) for name, inner in value.items() if paths[name] not in dropped}


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["item"]:
            found: dict[str, bool] = {}
            fields_of(parsed(text), found)
            counts.update({path: int(filled) for path, filled in found.items()})
        yield pd.DataFrame({"field": list(counts), "filled": list(counts.values())})


def field_report(items: DataFrame) -> DataFrame:
    """Per field at any depth of the JSON texts ``item``: in how many it holds a value, and whether that is any."""
    counted = items.select("item").mapInPandas(_count_fields, "field string, filled long")
    return counted.groupBy("field").agg(F.sum("filled").alias("filled")).withColumn("kept", F.col("filled") > 0)


def drop_fields(items: DataFrame, dropped: list[str]) -> DataFrame:
    """``items`` with the fields named in ``dropped`` left out of the JSON texts ``item``; every item stays."""
    gone = frozenset(dropped)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(item=[written(without(parsed(text), gone)) for text in batch["item"]])

    return items.mapInPandas(run, items.schema) if gone else items


def drop_null_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Store the items of all valid category uploads without the fields that are null in every one, and report on all fields."""
    return store_filled_fields(read_table(spark, folder, "category_docs"), Lake.fresh(spark, "drop_null_fields").path("clean", "category_items"))


def store_filled_fields(docs: DataFrame, path: str) -> DataFrame:
    """Write the items of ``docs``' valid uploads to ``path`` as VARIANT without their null-only fields; returns the report."""
    valid = validate_uploads(json_suffix(docs)).where("reason is null")
    items = valid.select("upload_id", F.posexplode("items").alias("pos", "item")).select("upload_id", "pos", F.coalesce(F.to_json("item"), F.lit("null")).alias("item"))
    ensure_checkpoint_dir(docs.sparkSession)
    report = field_report(items).checkpoint()
    dropped = [r["field"] for r in report.where("not kept").select("field").collect()]  # names of fields, not data
    stored = drop_fields(items, dropped).withColumn("item", F.parse_json("item"))
    stored.write.parquet(path)
    return report
