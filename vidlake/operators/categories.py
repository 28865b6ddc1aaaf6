"""Category reference data: flatten documents, pick one row per id, join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.functions import country_code, integer_key
from vidlake.operators.joins import broadcast_if_small
from vidlake.operators.snapshot import keep_greatest
from vidlake.schemas import CATEGORY_COLUMNS, CLEAN_STATISTICS_COLUMNS

KEY = "_category_key"


def flatten_category_lists(lists: DataFrame) -> DataFrame:
    """One row per element of ``items`` of every category document.

    ``kind``, ``etag`` and ``id`` come from the element, not the envelope;
    the three snippet fields come from its ``snippet``.  A NULL element gives
    a row of NULLs; a NULL ``items`` list gives no row.  ``country`` is the
    first two letters of the file name, upper-cased.
    """
    exploded = lists.select("source_key", F.posexplode("items").alias("pos", "item"))
    item = F.col("item")
    return exploded.select(
        "source_key",
        F.col("pos").cast("int").alias("pos"),
        country_code("source_key").alias("country"),
        item["kind"].alias("kind"),
        item["etag"].alias("etag"),
        item["id"].alias("id"),
        item["snippet"]["channelId"].alias("snippet_channelid"),
        item["snippet"]["title"].alias("snippet_title"),
        item["snippet"]["assignable"].alias("snippet_assignable"),
    )


def category_items(lists: DataFrame) -> DataFrame:
    """The six clean category columns of every listed item, nothing deduplicated."""
    return flatten_category_lists(lists).select(*CATEGORY_COLUMNS)


def with_category_key(categories: DataFrame) -> DataFrame:
    """Add the integer join key and drop items whose id is not an integer."""
    return categories.withColumn(KEY, integer_key("id")).where(F.col(KEY).isNotNull())


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def category_dimension(categories: DataFrame) -> DataFrame:
    """One whole category row per integer id: the least by (snippet_title, etag), NULLs last.

    Documents of several countries list the same ids, so joining on all items
    would multiply every statistics row; this keeps exactly one.  The choice is
    a min over a struct, which Spark aggregates partially before the shuffle.
    """
    keyed = with_category_key(categories)
    order = _nulls_last("snippet_title") + _nulls_last("etag")
    return keep_greatest(keyed, [KEY], order, CATEGORY_COLUMNS, least=True)


def join_categories(
    statistics: DataFrame,
    categories: DataFrame,
    columns: list[str] | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Inner join of statistics with category rows on ``category_id`` = integer id.

    Every matching category row gives one output row, so pass the output of
    :func:`category_dimension` for one row per statistics row, or all items to
    keep the fan-out.  Statistics rows with a NULL or unmatched id drop out.
    The category side is broadcast when its row count is within the bound.
    """
    keyed = categories if KEY in categories.columns else with_category_key(categories)
    keyed = broadcast_if_small(keyed) if max_broadcast_rows is None else broadcast_if_small(keyed, max_broadcast_rows)
    joined = statistics.join(keyed, statistics["category_id"] == keyed[KEY], "inner")
    cols = columns if columns is not None else [c for c in statistics.columns] + CATEGORY_COLUMNS
    return joined.select(*cols)


def unmatched_statistics(statistics: DataFrame, categories: DataFrame) -> DataFrame:
    """Statistics rows that the category join drops: NULL or unknown ``category_id``."""
    keys = broadcast_if_small(with_category_key(categories).select(KEY).distinct())
    return statistics.join(keys, statistics["category_id"] == keys[KEY], "left_anti")


def enrich(statistics: DataFrame, lists_or_items: DataFrame) -> DataFrame:
    """Statistics rows with their one chosen category: the analytics table's rows."""
    items = category_items(lists_or_items) if "items" in lists_or_items.columns else lists_or_items
    cols = [c for c in CLEAN_STATISTICS_COLUMNS if c in statistics.columns]
    extra = [c for c in statistics.columns if c not in cols]
    return join_categories(statistics, category_dimension(items), cols + extra + CATEGORY_COLUMNS)
