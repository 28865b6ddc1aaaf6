"""Per-key "keep one row" reductions and the latest-snapshot rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.functions import trending_day


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str], least: bool = False
) -> DataFrame:
    """Per ``keys``, keep the row whose ``order`` values are greatest (NULL lowest).

    With ``least=True`` the row with the least ``order`` values is kept (NULL first).

    Implemented as ``max(struct(order..., payload...))``: an aggregate, so
    Spark reduces each key inside every map task before shuffling.  A key
    holding a large share of all rows (a placeholder id) therefore ships one
    row per task, not all of its rows to one task.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    pick = F.min if least else F.max
    best = pick(F.struct(*order_fields, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def with_day(df: DataFrame, source: str = "trending_date", name: str = "day") -> DataFrame:
    """Add the parsed trending day (NULL when unparsable)."""
    return df.withColumn(name, trending_day(source))


def latest_snapshot(df: DataFrame, payload: Sequence[str] | None = None) -> DataFrame:
    """One latest row per (region, video_id): greatest day, then views, then landed_at.

    Rows with a NULL video_id or an unparsable trending date are left out.
    The counters are cumulative, so summing every trending day of a video
    would count it many times; analyses sum this snapshot instead.
    """
    base = df if "day" in df.columns else with_day(df)
    base = base.where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
    keys = ["region", "video_id"]
    if payload is None:
        payload = [c for c in base.columns if c not in keys]
    payload = [c for c in payload if c not in keys]
    order = [F.col("day"), F.col("views")]
    if "landed_at" in base.columns:
        order.append(F.col("landed_at"))
    return keep_greatest(base, keys, order, payload)


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial per-task group limit
    before the shuffle, so each task ships at most ``k`` rows per group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
