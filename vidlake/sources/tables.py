"""Read the input tables of a lake snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def video_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The crawled raw statistics table: 16 statistics columns, region, landed_at."""
    return read_table(spark, folder, "video_stats")
