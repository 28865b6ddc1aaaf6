"""Write DataFrames to Parquet tables with explicit modes and additive evolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """A batch would change the type of an existing column."""


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it is absent; a second call is a no-op."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended: Spark then leaves a marker file there."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def qualified(db: str, table: str) -> str:
    return f"`{db}`.`{table}`"


def pin_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to ``schema``'s columns and types; absent columns become typed NULLs."""
    cols = [
        (F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def _evolve(spark: SparkSession, table: str, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Widen ``table`` by the batch's new columns and pad the batch to the table's columns."""
    current = spark.table(table).schema
    have = {f.name: f.dataType for f in current.fields}
    for f in df.schema.fields:
        if f.name in have and have[f.name] != f.dataType and not isinstance(f.dataType, T.NullType):
            raise SchemaConflict(f"column {f.name} is {have[f.name].simpleString()}, batch has {f.dataType.simpleString()}")
    new = [f for f in df.schema.fields if f.name not in have and f.name not in partition_by]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
        current = spark.table(table).schema
    return pin_types(df, current)


def write_table(
    df: DataFrame,
    table: str,
    path: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    evolve: bool = True,
) -> bool:
    """Write ``df`` to the catalog table ``table`` stored at ``path``.

    ``mode`` is ``append``, ``overwrite`` (replace everything) or
    ``overwrite_partitions`` (replace only the partitions present in ``df``).
    An empty batch writes nothing, so it can never erase a table; the return
    value says whether anything was written.  With ``evolve``, new columns
    are added to the table and absent ones are written as NULL; a changed type
    is rejected before any file is written.
    """
    if df.isEmpty():
        return False
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists and evolve and mode != "overwrite":
        df = _evolve(spark, table, df, partition_by)
    if mode == "overwrite_partitions":
        if not exists:
            return write_table(df, table, path, "append", partition_by, evolve)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
        if partition_by:
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
        return True
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}")
    df.write.format("parquet").mode(mode).option("path", path).partitionBy(*partition_by).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return True


def write_parquet(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` to a Parquet folder; an empty batch writes nothing."""
    if df.isEmpty():
        return False
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return True
