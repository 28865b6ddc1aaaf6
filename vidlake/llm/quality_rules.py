"""Quality rules as a short-circuit cascade, in DataFrame operations only.

Base measures are taken of every text.  The further rules run in the order of
rejections per cost, both measured on a sample, and a document that one rule
rejects is not shown to the next.  The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.text import SPACES, WORD, documents

SYMBOLS = "#*$%&|<>"
WINDOW = 5
REPEATS = 20
LEAST_SECONDS = 0.01  # differences below this are noise
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A named condition over ``text``, ``n_words`` and the base measures that rejects a document when true."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules that ordinary prose passes: few symbols, some lower case, and words of usual length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > words * 3),
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.regexp_count("text", F.lit("\n")) + 1),
        Rule("no_letters", ~F.col("text").rlike(r"\p{L}")),
        # Scripts without case equal their upper case too: their letters must not outnumber the capitals.
        Rule("all_capitals", (F.col("text") == F.upper("text")) & (F.regexp_count("text", F.lit(r"\p{Lu}")) > F.regexp_count("text", F.lit(r"\p{Lo}")))),
        Rule("exclamations", F.regexp_count("text", F.lit("!!")) * 10 > words * 3),
    ]


def _covered_words(windows: Column) -> Column:
    """How many words lie in repeated windows, given (hash, position) pairs sorted by hash.

    Windows equal to a neighbour repeat.  Each covers five words, less those
    that the next repeated window covers too.
    """

    def repeats(pair: Column, k: Column) -> Column:
        return (F.get(windows, k + 1)["hash"] == pair["hash"]) | (F.get(windows, k - 1)["hash"] == pair["hash"])

    at = F.sort_array(F.transform(F.filter(windows, repeats), lambda pair: pair["position"]))
    summed = F.aggregate(
        at,
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda so_far, p: F.struct((so_far["words"] + F.least(p - so_far["last"], F.lit(WINDOW))).alias("words"), p.alias("last")),
    )
    return summed["words"]


def measure(docs: DataFrame) -> DataFrame:
    """Add the base measures (all long) to ``docs``; a null text has none of anything.

    n_words; word_chars: code points in words; n_symbols: characters of
    ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words within five-word windows that the text holds twice or
    more, compared by 64-bit hash.  Texts without any repeat, found with one
    hash set, are not looked at further.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    # Each step is a projection of its own, so that a value used twice is computed once.
    split = docs.select(F.struct(*kept).alias("row"), words.alias("words"), lines.alias("lines"))
    windows = F.transform("words", lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WINDOW)]))
    hashed = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(windows, 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))).alias("hashes"),
    )
    numbered = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("position")))
    repeated = F.size(F.array_distinct("hashes")) < F.size("hashes")
    sorted_windows = hashed.select(*hashed.drop("hashes").columns, F.when(repeated, F.sort_array(numbered)).alias("windows"))
    measured = sorted_windows.select(
        "row",
        "n_words",
        "word_chars",
        F.coalesce(F.regexp_count("row.text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(_covered_words(F.col("windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    # A later filter on a measure would be moved below the projections and repeat
    # their work for each mention; it can't pass a generated row.
    return measured.select("row.*", F.inline(F.array(F.struct(*MEASURES))))


def _seconds(sample: DataFrame, condition: Column) -> tuple[float, int]:
    """Time to count the rows where ``condition`` is true, the better of two runs, and the count."""
    times = []
    for _ in range(2):
        start = time.perf_counter()
        found = sample.select(F.count_if(condition)).first()[0]
        times.append(time.perf_counter() - start)
    return min(times), found


def order_by_rejection_per_cost(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """Sort rules by share of sampled documents rejected per second.

    About ``sample_rows`` rows are drawn from the whole table before anything is
    measured, and kept in memory with their measures while each rule is timed.
    A rule runs ``REPEATS`` times on every row, and the time of a rule that looks
    at nothing is taken off, so that the job's own cost doesn't hide the rule's.
    An empty sample leaves the order as it is.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = measure(docs.sample(fraction, seed=7)).cache()
    rows = sample.count()
    gain = {}
    if rows:
        repeated = sample.select("text", *MEASURES, F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))
        idle, _ = _seconds(repeated, F.col("n_words") < 0)
        for rule in rules:
            spent, rejected = _seconds(repeated, rule.rejects)
            gain[rule.name] = (rejected / REPEATS + 0.5) / rows / max(spent - idle, LEAST_SECONDS)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gain.get(rule.name, 0))


def apply_cascade(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Add the base measures, ``base_failed`` and ``kept`` to every row of ``docs``.

    base_failed: under 10 words, or over a fifth of the words in repeated
    windows.  kept: passed the base and every rule.  Null and empty texts fail
    the base.  Columns of ``docs`` that have a measure's name are replaced, others
    are kept; repeated rows are each judged, and an empty table gives no rows.
    """
    measured = measure(docs)
    ordered = order_by_rejection_per_cost(docs, rules or default_rules(), sample_rows)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = reduce(lambda later, rule: F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(False)).otherwise(later), reversed(ordered), F.lit(True))
    return measured.withColumn("base_failed", failed).withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(verdict))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept.
    """
    judged = apply_cascade(documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
