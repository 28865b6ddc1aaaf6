"""Group spelling variants: words one edit apart, found by pivotal grams.

A word's bigrams are ordered by how rare they are.  Its prefix is its three rarest, and
among them two that don't overlap, its pivots, are chosen by dynamic programming.  One
edit spoils one pivot at most.  So of two near words, the one whose prefix ends with the
rarer gram has a pivot among the other's prefix grams.  The edit lies behind the first
pivot or before the second, so up to the one or from the other on the words are equal.
This part and its place, with two more letters next to it or at the far end, are the keys
by which pivots meet prefix grams.  Pairs that meet are then compared exactly.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.config import ensure_checkpoint_dir
from vidlake.llm.text import documents, slices

PIVOTS = 2


def spoiled(run: bytes, doc_id, one_in: int) -> bytes:
    """A Latin-1 run of letters, less one of them where the CRC-32 of id and run is divisible by ``one_in``."""
    crc = zlib.crc32(f"{doc_id}:".encode() + (run if run.isascii() else run.decode("latin-1").encode()))
    at = crc % len(run)
    return run if crc % one_in else run[:at] + run[at + 1 :]


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, one_in: int = 31) -> DataFrame:
    """word and n: the words of all texts in ``docs`` (doc_id, text) with their number of occurrences.

    Words are runs of letters up to U+00FF, A-Z lower-cased, some of them spoiled by
    :func:`spoiled` so that typing errors are among them; shorter and rarer ones
    are left out.  A null text has no words; a null id is written as 'null'.
    """
    letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words: Counter[bytes] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                # Letters up to U+00FF are one byte in Latin-1, and all others become '?'.
                runs = Counter(letters.findall((text or "").encode("latin-1", "replace").lower()))
                name = "null" if doc_id is None else doc_id
                for found, n in runs.items():
                    words[spoiled(found, name, one_in)] += n
            kept = [(word.decode("latin-1"), n) for word, n in words.items() if len(word) >= least_length]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def prefix_and_pivots(word: str, rank: dict[str, int]) -> tuple[list[int], list[int]]:
    """Places of a word's prefix grams and of its pivots, by the ranks of bigrams, rarest first.

    The prefix is the shortest run of the ranked grams from which two disjoint
    ones can be taken, with all further occurrences of its last gram.
    """
    ranks = [rank[word[i : i + 2]] for i in range(len(word) - 1)]
    order = sorted(range(len(ranks)), key=lambda i: (ranks[i], i))
    last = ranks[order[min(2 * PIVOTS - 2, len(order) - 1)]]
    prefix = [i for i in range(len(ranks)) if ranks[i] <= last]
    # best[k]: the least sum of ranks of k disjoint grams that begin before place i, and their places.
    best: list[tuple[int, list[int]] | None] = [(0, []), None, None]
    ready = list(best)  # the same, for grams that end before place i
    for i in range(len(ranks)):
        now = list(best)
        if ranks[i] <= last:
            for k in range(PIVOTS, 0, -1):
                if ready[k - 1] is not None:
                    option = (ready[k - 1][0] + ranks[i], [*ready[k - 1][1], i])
                    now[k] = option if now[k] is None or option < now[k] else now[k]
        ready, best = best, now
    return prefix, best[PIVOTS][1] if best[PIVOTS] else prefix


def sides(word: str, at: int) -> tuple[list[str], list[str]]:
    """Keys of a gram for an edit behind it, and for one before it.

    Of the rest, where the edit is, the two letters next to the gram or the two
    at the far end are equal too, if it has four letters; a rest of four may
    also meet one of three.
    """
    head, tail, behind = word[: at + 2], word[at:], len(word) - at - 2
    after = ["<" + word[: at + 4], f"({head}|{word[-2:]}"] if behind >= 4 else []
    before = [">" + word[at - 2 :], f"){word[:2]}|{tail}"] if at >= 4 else []
    return after + ["[" + head] * (behind <= 4), before + ["]" + tail] * (at <= 4)


def _keys(ranks: list[tuple[str, int]]):
    """For every word, keys of its pivots (role 0) and its prefix grams (role 1)."""
    rank = {gram: place for place, (gram, _) in enumerate(sorted(ranks, key=lambda r: (r[1], r[0])))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list, list] = ([], [], [], [])
            for word in batch.column("word").to_pylist():
                prefix, pivots = prefix_and_pivots(word, rank)
                last = max(rank[word[i : i + 2]] for i in prefix)
                if len(pivots) == PIVOTS:
                    found = [(0, key) for key in sides(word, pivots[0])[0] + sides(word, pivots[1])[1]]
                else:
                    found = [(0, key) for i in pivots for side in sides(word, i) for key in side]
                found += [(1, key) for i in prefix for side in sides(word, i) for key in side]
                for role, key in found:
                    for column, value in zip(out, (word, last, role, key)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32()), pa.array(out[3], pa.string())], ["word", "last", "role", "key"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of distinct ``words`` that one inserted, deleted or replaced code point tells apart, both ways round.

    Words need two disjoint bigrams, so at least four code points.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    ranks = [(r["gram"], r["count"]) for r in grams.groupBy("gram").count().collect()]  # pairs of letters of one alphabet
    keyed = words.select("word").mapInArrow(_keys(ranks), "word string, last int, role int, key string").checkpoint()
    pivots = keyed.where("role = 0").select("key", F.col("word").alias("a"), F.col("last").alias("a_last"))
    prefixes = keyed.where("role = 1").select("key", F.col("word").alias("b"), F.col("last").alias("b_last"))
    close = (
        (pivots["key"] == prefixes["key"])
        & (F.col("a_last") <= F.col("b_last"))
        & (F.abs(F.length("a") - F.length("b")) <= 1)
        & (F.levenshtein("a", "b", 1) == 1)
    )
    pairs = pivots.join(prefixes, close).select("a", "b").distinct()
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*").distinct()


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of every row of ``words`` (word, n; each word once).

    ``form`` is the most frequent near word (ties: the least by code point), if
    it occurs ``times`` as often, else null; ``root`` is where forms lead in the
    end, the word itself without one.  Also returns n_near and form_n.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.max("near_n").alias("most"), F.min(F.struct(-F.col("near_n"), "near"))["near"].alias("usual"))
    known = words.join(best, "word", "left").withColumn("is_variant", F.coalesce(F.col("most") >= times * F.col("n"), F.lit(False)))
    formed = known.select(
        "word", F.when(F.col("is_variant"), F.col("usual")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("is_variant"), F.col("most")).alias("form_n"),
    ).checkpoint()
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step leads to a word ``times`` as frequent, so chains are short; every round doubles the steps taken.
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents: word, form, root, n, n_near and form_n."""
    return spelling_variants(count_words(documents(spark, folder)))
