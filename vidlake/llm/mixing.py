"""Mix sources to target weights by systematic sampling, in DataFrame operations only.

Within each source every document has the same expected number of copies: the
source's target over its size.  Documents are ranked by size, expected copies are
summed along the ranking, and with one random offset per source a document is
emitted once for each whole number its interval of the sum crosses.  Ranking by
size spreads the choice over short and long documents, so the words taken come
close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.llm.text import documents, word_count


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Give each source its target, from one row per source (key, source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by weight.  A target stops at ``most`` times its source's
    size; what is cut off goes to the other sources by weight.  In order of
    cap over weight, the level at which sources fill is the largest share per
    weight that is left after the caps of the earlier ones.
    """
    ordered = sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    choices = F.array(*[F.lit(float(w)) for w in weights])
    weighed = ordered.select("key", "source_size", F.element_at(choices, (F.col("turn") % len(weights) + 1).cast("int")).alias("weight"), (F.col("source_size") * F.lit(most)).alias("cap"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    every = Window.partitionBy()
    earlier = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    shared = weighed.withColumn("level", (F.sum("source_size").over(every) - earlier) / later)
    return shared.select("key", "source_size", F.least("cap", F.col("weight") * F.max("level").over(every)).alias("target"))


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 23, spread: int = 64) -> DataFrame:
    """Decide how often each document is emitted.

    ``sized`` has doc_id, source and size (long, in any unit).  Returns one row
    per input row: doc_id, size, source_size, target and copies (0 to ``most``).
    A null source is a source of its own.  Documents of size 0 add nothing and
    repeated rows count as documents of their own.  ``spread`` is the number of
    parts that each source's documents of like size are ranked in, so that no
    task ranks a whole source.
    """
    rows = sized.select(
        "doc_id",
        "source",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key"),
    )
    rows = rows.withColumn("length_class", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int")).withColumn("part", F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(spread)).cast("int"))
    group = ["key", "length_class", "part"]
    groups = rows.groupBy(*group).agg(F.first("source").alias("source"), F.count("*").alias("n"), F.sum("size").alias("group_size"))
    targets = source_targets(groups.groupBy("key").agg(F.first("source").alias("source"), F.sum("group_size").alias("source_size")), weights, float(most))
    along = Window.partitionBy("key").orderBy("length_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0))).join(targets, "key").select(*group, "before", "source_size", "target")
    ranked = rows.drop("source").withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("size", "doc_id")))
    joined = ranked.join(starts, group)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("key")), F.lit(1 << 30)) / float(1 << 30)

    def crossed(documents_so_far: Column) -> Column:
        return F.floor(documents_so_far * rate + offset)

    position = F.col("before") + F.col("rank")
    copies = F.least(crossed(position) - crossed(position - 1), F.lit(most)).cast("int")
    return joined.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` (doc_id, text, source, ...) zero to ``most`` times.

    Sizes are word counts.  Rows that share a doc_id are all emitted as often as
    the most emitted of them.  All columns stay as they are.
    """
    plan = plan_mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), weights, most)
    chosen = plan.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies")).where("mixed_copies > 0")
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    joined = docs.alias("d").join(chosen.alias("m").hint("shuffle_hash"), F.col("d.doc_id").eqNullSafe(F.col("m.mixed_id")))
    return joined.select(*columns, F.explode(F.sequence(F.lit(1), F.col("m.mixed_copies"))).alias("copy_number_of_mix")).drop("copy_number_of_mix")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes.

    Returns doc_id, size (words), source_size, target (words its source should
    give) and taken (words taken, repeats counted).
    """
    docs = documents(spark, folder)
    plan = plan_mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
