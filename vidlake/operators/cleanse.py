"""Cleansing steps for statistics: region filter, typed mapping, choice and null-field handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_regions(df: DataFrame, regions: Iterable[str], column: str = "region") -> DataFrame:
    """Keep rows whose region is one of ``regions`` (exact, case-sensitive).

    On a table partitioned by region this becomes a partition filter, so only
    those folders are listed and read.  A frame without the column has no row
    that could qualify, so it yields none.
    """
    regions = list(regions)
    if column not in df.columns:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(regions))


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and cast in one projection: ``(source, source type, target, target type)``.

    Missing source columns become typed NULLs, values that do not cast become
    NULL, and columns not in the mapping are dropped.
    """
    cols = []
    for src, read_as, dst, typ in mapping:
        if src in df.columns:
            cols.append(F.col(src).try_cast(read_as).try_cast(typ).alias(dst))
        else:
            cols.append(F.lit(None).cast(typ).alias(dst))
    return df.select(*cols)
