"""Uniform shuffle into shards of exact size.

Rows lie in hashed partitions.  A communication matrix, drawn from the
multivariate hypergeometric law, says how many rows each partition sends to each
block of each shard, so that every block gets exactly its planned number.  Each
partition permutes its rows and deals them out by the matrix; each block then
permutes what it received.  The result is a uniform random permutation whose
shard sizes differ by at most one row.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.llm.text import documents

# numpy draws hypergeometric numbers below this population only.
_NUMPY_POPULATION = 10**9


def _by_inversion(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """A hypergeometric number of any population: the law's chances around its mode, and a uniform draw from them.

    Chances follow from their ratios.  Those beyond 12 standard deviations, and
    40 more steps, add up to less than a double can tell from 0.
    """
    total = good + bad
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = 40 + int(12 * (draws * (good / total) * (bad / total) * ((total - draws) / (total - 1))) ** 0.5)
    least, most = max(draws - bad, 0, mode - reach), min(draws, good, mode + reach)
    k = np.arange(least, most, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    sums = np.cumsum(np.exp(logs - logs.max()))
    return least + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows come from ``good``, drawn from the exact law at any size."""
    if draws == 0 or good == 0:
        return 0
    if bad == 0:
        return draws
    if good < _NUMPY_POPULATION and bad < _NUMPY_POPULATION:
        return int(rng.hypergeometric(good, bad, draws))
    return _by_inversion(rng, good, bad, draws)


def communication_matrix(sent: list[int], received: list[int], seed: int) -> np.ndarray:
    """Counts with row sums ``sent`` and column sums ``received``, drawn uniformly over all deals."""
    rng = np.random.default_rng(seed)
    left = list(received)
    matrix = np.zeros((len(sent), len(received)), dtype=np.int64)
    for i, draws in enumerate(sent):
        population = sum(left)
        for j, capacity in enumerate(left):
            population -= capacity
            taken = _hypergeometric(rng, capacity, population, draws)
            matrix[i, j] = taken
            left[j] -= taken
            draws -= taken
    return matrix


def _even(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffle_into_shards(
    rows: DataFrame, id_column: str = "doc_id", shards: int = 16, seed: int = 17, rows_per_block: int = 1_000_000, least_blocks: int = 4
) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in its shard) to every row.

    Shard sizes differ by at most one.  The deal depends on the ids, the other
    plain columns and ``seed``, so a rerun or a recomputed task gives the same
    answer; rows equal in all of them are interchangeable.  Null ids are dealt
    like any other value.  Columns already named ``shard`` or ``slot`` are
    replaced.  ``rows_per_block`` bounds what one task permutes at a time.
    Pass only the columns needed: they all travel through two exchanges.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    plain = [F.col(f"`{c}`") for c, kind in rows.dtypes if not kind.startswith(("map", "array", "struct", "variant", "void"))]
    total = rows.count()
    partitions = max(64, -(-total // rows_per_block))
    partition = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_column}`")), F.lit(partitions))
    counted = dict(rows.groupBy(partition.alias("p")).count().collect())  # one number per partition
    sent = [counted.get(p, 0) for p in range(partitions)]
    blocks = max(least_blocks, -(-total // (shards * rows_per_block)))
    received = [n for shard in _even(total, shards) for n in _even(shard, blocks)]
    matrix = communication_matrix(sent, received, seed)
    # Position p * total order: the ends of each partition's runs, one run per block.
    ends = spark.sparkContext.broadcast(np.cumsum(matrix.ravel()))
    before = np.cumsum([0, *sent])[:-1]
    starts = spark.sparkContext.broadcast(before)
    width = len(received)

    @F.pandas_udf("int")
    def block_of(p: pd.Series, rank: pd.Series) -> pd.Series:
        p = p.to_numpy()
        run = np.searchsorted(ends.value, starts.value[p] + rank.to_numpy(), side="right")
        return pd.Series((run - p * width).astype(np.int32))

    block_start = np.concatenate([np.cumsum([0, *received[s * blocks : (s + 1) * blocks]])[:-1] for s in range(shards)])
    offsets = F.array(*[F.lit(int(x)) for x in block_start]) if width <= 256 else None
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), partition.alias("p"), F.xxhash64(F.lit(seed + 1), *plain).alias("first"), F.xxhash64(F.lit(seed + 2), *plain).alias("second"))
    dealt = packed.withColumn("rank", F.row_number().over(Window.partitionBy("p").orderBy("first", "second")) - 1)
    dealt = dealt.select("row", "second", "first", block_of("p", "rank").alias("block"))
    placed = dealt.withColumn("place", (F.row_number().over(Window.partitionBy("block").orderBy("second", "first")) - 1).cast("long"))
    if offsets is not None:
        start = F.element_at(offsets, F.col("block") + 1)
    else:
        table = spark.createDataFrame([(i, int(x)) for i, x in enumerate(block_start)], "block int, start long")
        placed, start = placed.join(F.broadcast(table), "block"), F.col("start")  # one row per block
    return placed.select("row.*", F.expr(f"cast(block div {blocks} as int)").alias("shard"), (start + F.col("place")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards whose row counts differ by at most one.

    Returns doc_id, size (UTF-8 bytes plus 1; 1 for a null text), text_crc32,
    law ('rows'), shard, slot and grown_shard (null: this law doesn't keep
    rows in place when a shard is added).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
